"""Text exports of table rows: new folders, replaced folders, shards, sorted files.

Each function writes into a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and returns the written lines read back, so
the result shows exactly what landed on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import aggregates
from keyfold.plans.jobs import numbered_output
from keyfold.plans.text import TEXT_LINES_SQL, text_lines
from keyfold.session import work_folder
from keyfold.sources import export
from keyfold.sources.tables import read_table

URGENT = "1-URGENT"


def _order_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "orders")
    return orders.select(
        F.col("o_orderkey").cast("string").alias("key"),
        F.coalesce(F.col("o_orderpriority"), F.lit("")).alias("value"),
    )


def write_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders as ``o_orderkey TAB o_orderpriority`` lines in a new folder."""
    target = work_folder(spark, "orders-export")
    export.write_key_values(_order_pairs(spark, tables_dir), target)
    return export.read_back(spark, target)


def replace_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all orders, then replace the folder with the urgent ones only."""
    target = work_folder(spark, "orders-replace")
    pairs = _order_pairs(spark, tables_dir)
    export.replace_output(pairs, target)
    export.replace_output(pairs.where(F.col("value") == URGENT), target)
    return export.read_back(spark, target)


def write_sharded(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """Orders in at most ``shards`` files, each key in one file, files key-sorted."""
    target = work_folder(spark, "orders-sharded")
    export.write_sharded(_order_pairs(spark, tables_dir), target, shards)
    return export.read_back(spark, target)


def _word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.word_count(text_lines(spark, tables_dir), "line")


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts in one file in byte order of the token: ``position, word, n``."""
    target = work_folder(spark, "word-count-sorted")
    export.write_sorted(_word_counts(spark, tables_dir), target, "word", "n", single_file=True)
    out = numbered_output(spark, target, "word", "n", "string")
    return out.withColumn("n", F.col("n").cast("bigint"))


def sharded_word_count_export(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Token counts in at most ``shards`` files, each token in one key-sorted file."""
    target = work_folder(spark, "word-count-sharded")
    export.write_sharded(_word_counts(spark, tables_dir), target, shards, "word", "n")
    back = export.read_back(spark, target, "word", "n")
    return back.withColumn("n", F.col("n").cast("bigint"))


# DuckDB statements stating what the exports return read back; the tests
# compare against them.
ORDER_PAIRS_SQL = """
SELECT CAST(o_orderkey AS VARCHAR) AS key, coalesce(o_orderpriority, '') AS value FROM orders
"""

URGENT_ORDER_PAIRS_SQL = """
SELECT CAST(o_orderkey AS VARCHAR) AS key, o_orderpriority AS value FROM orders WHERE o_orderpriority = '1-URGENT'
"""

SORTED_WORD_COUNT_SQL = TEXT_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY encode(word)) AS BIGINT) AS position, word, n
FROM (SELECT word, count(*) AS n FROM (SELECT unnest(t) AS word FROM tk) GROUP BY word)
"""
