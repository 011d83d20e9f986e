"""Dictionary phrases in running text, with their usual translation in each language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.text import cut_first, java_trim, plain_word, tokens
from keyfold.plans.text import text_lines
from keyfold.session import work_folder
from keyfold.sources.tables import LINE_KEY, distinct_lines, read_table

#: Rows of 64 bits in the filter that tells which phrases may be known.
FILTER_ROWS = 1 << 20


def _words(c: Column | str) -> Column:
    return F.transform(tokens(c), lambda token: plain_word(token))


def usual_translations(entries: DataFrame) -> DataFrame:
    """The most frequent item of each headword: ``language, phrase, n_tokens, translation``.

    ``entries(file_name, line)`` are lines of word lists; the language is the folder below the first one. Headwords
    are compared word by word, without case and punctuation at the words' ends. A headword without items, or with a
    word of nothing but punctuation, is left out. On a tie the first item by UTF-8 bytes wins.
    """
    head, items = cut_first("line")
    language = F.get(F.split("file_name", "/"), F.lit(1))
    items = entries.select(language.alias("language"), _words(head).alias("words"), F.explode(F.split(items, ",")).alias("item"))
    items = items.withColumn("item", java_trim("item")).where((F.col("item") != "") & (F.size("words") > 0) & ~F.array_contains("words", ""))
    items = items.select("language", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n_tokens"), "item")
    counts = items.groupBy("language", "phrase", "n_tokens", "item").agg(F.count("*").alias("n"))
    most = F.min(F.struct(-F.col("n"), F.col("item").alias("item")))
    return counts.groupBy("language", "phrase", "n_tokens").agg(most["item"].alias("translation"))


def _leftmost(matches: Column) -> Column:
    """Of sorted matches those that start behind the one taken before."""
    nothing = F.struct(F.lit(0).alias("free"), F.slice(matches, 1, 0).alias("taken"))

    def take(state: Column, match: Column) -> Column:
        taken = F.struct((match.token_no - match.minus_tokens).alias("free"), F.concat(state.taken, F.array(match)).alias("taken"))
        return F.when(match.token_no >= state.free, taken).otherwise(state)

    return F.aggregate(matches, nothing, take, lambda state: state.taken)


def _maybe_known(runs: DataFrame, translations: DataFrame) -> DataFrame:
    """``runs`` without most of those whose ``phrase`` isn't in ``translations``; all others stay.

    Each known phrase sets one bit of a table of bounded size, which every task gets whole.
    """
    row = F.xxhash64("phrase").bitwiseAND(F.lit(FILTER_ROWS - 1)).alias("filter_row")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(phrase), 58) as int))").alias("bit")
    known = translations.select(row, bit).groupBy("filter_row").agg(F.bit_or("bit").alias("bits"))
    runs = runs.select("*", row, bit).join(F.broadcast(known), "filter_row")
    return runs.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).drop("filter_row", "bit", "bits")


def gloss(lines: DataFrame, translations: DataFrame) -> DataFrame:
    """The phrases of ``translations`` in each line: ``file_name, line_no, language, token_no, n_tokens, translation``.

    For each language a line is read from left to right: the longest phrase that starts at a token is taken, and the
    search goes on behind it. Only runs as long as some phrase are looked up, and a filter drops most unknown ones
    before they would be shuffled to meet the phrases. Matches that overlap none are final at once and aren't gathered,
    so the search in order only sees a few overlapping ones at a time, however long the line.
    """
    lengths = translations.agg(F.collect_set("n_tokens")).scalar()
    words = lines.select(*LINE_KEY, _words("line").alias("words"), lengths.alias("lengths"))
    words = words.select(*LINE_KEY, "words", F.explode("lengths").alias("n_tokens")).where(F.col("n_tokens") <= F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("n_tokens") + 1)
    runs = F.transform(starts, lambda start: F.array_join(F.slice("words", start, F.col("n_tokens")), " "))
    runs = words.select(*LINE_KEY, "n_tokens", F.posexplode(runs).alias("place", "phrase")).where("phrase != ''")
    found = _maybe_known(runs, translations).join(translations, ["phrase", "n_tokens"]).withColumn("token_no", F.col("place") + 1)

    line = [*LINE_KEY, "language"]
    in_order = Window.partitionBy(*line).orderBy("token_no", F.desc("n_tokens"))
    covered = F.max(F.col("token_no") + F.col("n_tokens")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("opens", F.when(covered > F.col("token_no"), 0).otherwise(1))
    found = found.withColumn("block", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.withColumn("alone", (F.col("opens") == 1) & (F.lead("opens", 1, 1).over(in_order) == 1))
    match = F.struct("token_no", (-F.col("n_tokens")).alias("minus_tokens"), "translation")
    # dealt out again, so that no task gathers them while it still holds the rows that it sorted
    overlapping = found.where(~F.col("alone")).repartition(*line, "block")
    blocks = overlapping.groupBy(*line, "block").agg(F.array_sort(F.collect_list(match)).alias("matches"))
    taken = blocks.select(*line, F.explode(_leftmost(F.col("matches"))).alias("match"))
    taken = taken.select(*line, "match.token_no", (-F.col("match.minus_tokens")).alias("n_tokens"), "match.translation")
    return found.where("alone").select(*taken.columns).unionByName(taken)


def gloss_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`gloss` over all distinct free-text lines, with the translations of all word lists.

    The translations are written to a new folder under the session's work folder first: their size is known then, and
    where they are few, they go to the lines rather than the lines to them.
    """
    entries = distinct_lines(read_table(spark, tables_dir, "dictionary_lines").select(*LINE_KEY, "line"))
    folder = work_folder(spark, "translations")
    usual_translations(entries).write.parquet(folder)
    return gloss(text_lines(spark, tables_dir), spark.read.parquet(folder))
