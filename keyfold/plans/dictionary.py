"""Bilingual word lists: merge all translations of each headword into one string.

A word-list line is ``headword TAB item, item, ...``. The headword and every
item are trimmed of U+0000..U+0020; the list is cut at every comma by Java's
split rules (trailing empty items dropped, an empty value is one empty item, a
value of only commas none). A headword's translations are all its items from
every line and file, sorted by UTF-8 bytes, duplicates kept, each preceded by
a pipe: ``|Fluss|Strom|fiume|fiume``.

The merge counts each distinct ``(headword, item)`` pair first, with a
map-side combine, so repeated items of a popular headword shrink before the
shuffle; only the distinct items of one headword are then gathered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import java_trim
from keyfold.operators import aggregates, records
from keyfold.plans.purchases import JAVA_TRIM_SET_SQL
from keyfold.sources.tables import LINE_KEY, dedupe_lines, read_table, strip_line_bom


def merge_pairs(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(headword, translations)`` from key-value rows, one row per headword with an item."""
    items = records.explode_list(pairs, key, value, ",", keep=())
    return aggregates.concat_by_key(items, "headword", "item", out="translations")


def dictionary_items(lines: DataFrame) -> DataFrame:
    """Lines cut into ``file_name, line_no, key, value`` (BOM already dropped)."""
    return records.cut_key_value(lines, "line", "\t", keep=LINE_KEY)


def _distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = strip_line_bom(read_table(spark, tables_dir, "dictionary_lines"))
    return dedupe_lines(dictionary_items(lines))


def merge_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged translations per headword over the distinct dictionary lines."""
    return merge_pairs(_distinct_pairs(spark, tables_dir))


def explode_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per list item: ``file_name, line_no, headword, item``."""
    return records.explode_list(_distinct_pairs(spark, tables_dir), "key", "value", ",", keep=LINE_KEY)


def concat_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All brands of each part type in one pipe-led string: ``p_type, value_list``."""
    part = read_table(spark, tables_dir, "part")
    return aggregates.concat_by_key(part, "p_type", "p_brand", out="value_list")



def headword_stats(pairs: DataFrame) -> DataFrame:
    """Per headword: lines, files, items and distinct items, to find entries that need review.

    ``pairs`` holds distinct lines as ``file_name, line_no, key, value``. Each
    line becomes one row per item (one row with no item if its list is
    empty), and both branches below start from that same plan, so Spark reads
    and dedupes the lines once and reuses the shuffle. Every count is a
    two-level aggregate combining map-side, so a headword on a large share of
    the lines adds only partial rows to each shuffle. Output: ``headword,
    n_lines, n_files, n_items, n_distinct_items``.
    """
    items = pairs.select(
        "file_name",
        "line_no",
        java_trim("key").alias("headword"),
        F.explode_outer(records.split_list("value", ",")).alias("item"),
    )
    per_line = items.groupBy("headword", "file_name", "line_no").agg(F.count("item").alias("n_items"))
    per_file = per_line.groupBy("headword", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n_items").alias("n_items")
    )
    counts = per_file.groupBy("headword").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_items").alias("n_items"),
    )
    distinct_items = (
        items.groupBy("headword", "item").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("headword").agg(F.count("item").alias("n_distinct_items"))
    )
    return counts.join(distinct_items, "headword").select(
        "headword", "n_lines", "n_files", "n_items", F.col("n_distinct_items").cast("bigint")
    )


def dictionary_headword_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review statistics per headword over the distinct word-list lines."""
    return headword_stats(_distinct_pairs(spark, tables_dir))

# DuckDB statements stating what the plans above return, over the tables
# registered as views under their own names; the tests compare against them.

_TRIM_SQL = JAVA_TRIM_SET_SQL

DICTIONARY_ITEMS_SQL = f"""
WITH dl AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM dictionary_lines
), kv AS (
  SELECT file_name, line_no,
         CASE WHEN strpos(line, chr(9)) = 0 THEN line ELSE substr(line, 1, strpos(line, chr(9)) - 1) END AS k,
         CASE WHEN strpos(line, chr(9)) = 0 THEN '' ELSE substr(line, strpos(line, chr(9)) + 1) END AS v
  FROM dl
), it AS (
  SELECT file_name, line_no, trim(k, {_TRIM_SQL}) AS headword,
         trim(unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ',') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(v, ','), ',') END), {_TRIM_SQL}) AS item
  FROM kv
)
"""

MERGE_DICTIONARY_SQL = DICTIONARY_ITEMS_SQL + """
SELECT headword, '|' || string_agg(item, '|' ORDER BY item) AS translations FROM it GROUP BY headword
"""

EXPLODE_LIST_SQL = DICTIONARY_ITEMS_SQL + """
SELECT file_name, line_no, headword, item FROM it
"""

CONCAT_BY_KEY_SQL = """
SELECT p_type, '|' || string_agg(coalesce(p_brand, ''), '|' ORDER BY coalesce(p_brand, '')) AS value_list
FROM part GROUP BY p_type
"""

DICTIONARY_HEADWORD_STATS_SQL = DICTIONARY_ITEMS_SQL.rstrip() + f""", ln AS (
  SELECT file_name, line_no, trim(k, {_TRIM_SQL}) AS headword,
         len(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ',') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(v, ','), ',') END) AS n_items
  FROM kv
), di AS (
  SELECT headword, count(DISTINCT item) AS n_distinct_items FROM it GROUP BY headword
)
SELECT ln.headword, count(*) AS n_lines, count(DISTINCT file_name) AS n_files, sum(n_items) AS n_items,
       coalesce(any_value(di.n_distinct_items), 0) AS n_distinct_items
FROM ln LEFT JOIN di ON ln.headword = di.headword
GROUP BY ln.headword
"""
