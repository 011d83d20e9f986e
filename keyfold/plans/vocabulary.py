"""The words of the free-text files: where they stand, what follows them, and which the dictionaries lack.

Tokens are those of the word count. Everything is counted before it is joined or put into a window, so the
commonest word (a tenth of all tokens) is a row per file or per following word, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.text import cut_first, has_letter, plain_word, tokens
from keyfold.operators import aggregates
from keyfold.plans.text import TEXT_LINES_SQL, text_lines
from keyfold.sources.tables import LINE_KEY, distinct_lines, read_table


def search_index(lines: DataFrame) -> DataFrame:
    """An inverted index of ``lines(file_name, line)``: ``word, file_name, n, weight``.

    ``weight`` ranks the files that hold a word: its count there times the logarithm of how many times rarer than
    the files themselves the files with the word are. A word in every file weighs 0.
    """
    held = lines.select("file_name", F.explode(tokens("line")).alias("word")).groupBy("word", "file_name").agg(F.count("*").alias("n"))
    holders = held.groupBy("word").agg(F.count("*").alias("_holders"))
    files = lines.select("file_name").distinct().agg(F.count("*")).scalar()
    weight = F.col("n") * F.ln(files / F.col("_holders"))
    return held.join(holders, "word").select("word", "file_name", "n", weight.alias("weight"))


def search(index: DataFrame, words: list[str], most: int = 10) -> DataFrame:
    """The ``most`` best files for some words: ``file_name, n_words, score``, best first.

    Files with more of the words come first, then those with the higher sum of weights, then by name.
    """
    found = index.where(F.col("word").isin(words)).groupBy("file_name")
    found = found.agg(F.count("*").alias("n_words"), F.sum("weight").alias("score"))
    return found.orderBy(F.desc("n_words"), F.desc("score"), "file_name").limit(most)


def corpus_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`search_index` over all distinct free-text lines; files without a word count as files."""
    return search_index(text_lines(spark, tables_dir))


def next_words(lines: DataFrame) -> DataFrame:
    """Neighbouring tokens of each line: ``word, next_word, n, share``, where the shares of a first word add up to 1."""
    words = lines.select(tokens("line").alias("_words"))
    pairs = F.arrays_zip(F.col("_words").alias("word"), F.slice("_words", F.lit(2), F.size("_words")).alias("next_word"))
    pairs = words.select(F.inline(pairs)).where(F.col("next_word").isNotNull())
    counts = pairs.groupBy("word", "next_word").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("word")))


def next_word_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`next_words` over all distinct free-text lines."""
    return next_words(text_lines(spark, tables_dir))


def headwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct headwords of all word lists, without punctuation at their ends, in lower case: ``word``."""
    lines = distinct_lines(read_table(spark, tables_dir, "dictionary_lines").select(*LINE_KEY, "line"))
    return lines.select(plain_word(cut_first("line")[0]).alias("word")).distinct()


def plain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word stands in the text files, without case and punctuation at its ends: ``word, n``."""
    counts = aggregates.word_count(text_lines(spark, tables_dir), "line")
    counts = counts.groupBy(plain_word("word").alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(has_letter("word"))


def missing_headwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the text files that no dictionary has as a headword, with their count: ``word, n``.

    Case and punctuation at the ends don't matter; what has no letter is no word.
    """
    return plain_counts(spark, tables_dir).join(headwords(spark, tables_dir), "word", "left_anti")


def _around(word: str, at: Column) -> tuple[Column, Column, Column]:
    """What stands before a place in a word, the character there, and what follows."""
    return F.substr(word, F.lit(1), at - 1), F.substr(word, at, F.lit(1)), F.substr(word, at + 1)


def corrections(counts: DataFrame, known: DataFrame) -> DataFrame:
    """Probable misspellings among ``counts(word, n)``: ``word, n, correction, correction_n``.

    A word that isn't in ``known(word)`` is one if a known word is more frequent and one step away: a character
    added, removed or replaced, or two neighbours swapped. The most frequent such word is the correction, on a tie
    the first by UTF-8 bytes.

    Words meet by patterns in which a space stands for any one character, and each pattern first keeps its most
    frequent known word. So a word gives a few rows for each of its characters, and no words are paired otherwise.
    """
    counts = counts.join(known.select("word", F.lit(True).alias("known")).distinct(), "word", "left")
    right = counts.where("known").select("word", "n")
    longest = right.agg(F.max(F.length("word"))).scalar()
    wrong = counts.where(F.col("known").isNull() & (F.length("word") <= longest + 1)).select("word", "n")

    def of_known(at: Column) -> Column:
        before, _, after = _around("word", at)
        return F.concat(before, F.lit(" "), after)

    def of_wrong(at: Column) -> Column:
        before, char, after = _around("word", at)
        swapped = F.concat(before, F.substr(after, F.lit(1), F.lit(1)), char, F.substr(after, F.lit(2)))
        return F.array(F.concat(before, F.lit(" "), after), F.concat(before, F.lit(" "), char, after), F.concat(before, after), swapped)

    places = F.sequence(F.lit(1), F.length("word"))
    right = right.select("word", "n", F.explode(F.concat(F.array("word"), F.transform(places, of_known))).alias("pattern"))
    best = right.groupBy("pattern").agg(F.min(F.struct((-F.col("n")).alias("minus_n"), "word")).alias("best"))
    places = F.sequence(F.lit(1), F.length("word") + 1)
    wrong = wrong.select("word", "n", F.explode(F.array_distinct(F.flatten(F.transform(places, of_wrong)))).alias("pattern"))
    found = wrong.join(best, "pattern").where(-F.col("best.minus_n") > F.col("n"))
    found = found.groupBy("word", "n").agg(F.min("best").alias("best"))
    return found.select("word", "n", F.col("best.word").alias("correction"), (-F.col("best.minus_n")).alias("correction_n"))


def spelling_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`corrections` of the words of the text files by the headwords of the dictionaries."""
    return corrections(plain_counts(spark, tables_dir), headwords(spark, tables_dir))


# DuckDB statements stating what the plans above return; the tests compare against them.

CORPUS_SEARCH_INDEX_SQL = TEXT_LINES_SQL.rstrip() + """, held AS (
  SELECT word, file_name, count(*) AS n FROM (SELECT file_name, unnest(t) AS word FROM tk) GROUP BY word, file_name
)
SELECT word, file_name, n,
       n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / CAST(count(*) OVER (PARTITION BY word) AS DOUBLE)) AS weight
FROM held
"""

NEXT_WORD_SHARES_SQL = TEXT_LINES_SQL.rstrip() + """, pairs AS (
  SELECT unnest(t[:-2]) AS word, unnest(t[2:]) AS next_word FROM tk WHERE len(t) > 1
), counts AS (
  SELECT word, next_word, count(*) AS n FROM pairs GROUP BY word, next_word
)
SELECT word, next_word, n, n / CAST(sum(n) OVER (PARTITION BY word) AS DOUBLE) AS share FROM counts
"""


def _plain_sql(x: str) -> str:
    """Letters, marks, numbers and what stands between them, in lower case with final sigmas."""
    core = rf"regexp_extract({x}, '(?s)[\p{{L}}\p{{M}}\p{{N}}](.*[\p{{L}}\p{{M}}\p{{N}}])?')"
    return rf"lower(regexp_replace({core}, '(\p{{L}})Σ([^\p{{L}}]|$)', '\1ς\2', 'g'))"


MISSING_HEADWORDS_SQL = TEXT_LINES_SQL.rstrip() + rf""", heads AS (
  SELECT {_plain_sql("CASE WHEN line_no = 1 THEN ltrim(split_part(line, chr(9), 1), chr(65279)) ELSE split_part(line, chr(9), 1) END")} AS word
  FROM dictionary_lines
), words AS (
  SELECT {_plain_sql("word")} AS word FROM (SELECT unnest(t) AS word FROM tk)
)
SELECT word, count(*) AS n FROM words
WHERE regexp_matches(word, '\p{{L}}') AND word NOT IN (SELECT word FROM heads) GROUP BY word
"""
