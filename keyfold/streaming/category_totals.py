"""Category totals kept current while register-log lines keep landing.

Lines arrive in any order and batching, redelivered copies included. The
stream keeps the key of every counted line in its state store and drops a copy
it has seen, so a line counts once however often it is delivered and however
late it lands; there is no watermark, because a copy may come back at any
time. Totals are a running double sum per category in the state store; each
micro-batch upserts the categories it changed into the output table. The
checkpoint holds source offsets and state, so a restart resumes where the last
committed batch ended.

State grows with the number of distinct counted lines; on a cluster use the
RocksDB state store provider so it lives on local disk instead of the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.plans.purchases import COUNTED, PURCHASE_LINES_SCHEMA, parse_register_lines
from keyfold.session import work_folder
from keyfold.sources.tables import LINE_KEY, strip_line_bom
from keyfold.streaming import upsert


def category_totals(lines: DataFrame) -> DataFrame:
    """The streaming aggregate: ``category, total`` over distinct counted lines.

    Copies are dropped before the status filter, so the filter cannot be
    pushed below the parse (which would run it twice).
    """
    parsed = parse_register_lines(strip_line_bom(lines)).select(*LINE_KEY, "category", "amount", "status")
    counted = parsed.dropDuplicates(LINE_KEY).where(F.col("status") == COUNTED)
    return counted.groupBy("category").agg(F.sum("amount").alias("total"))


def start_category_totals(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the register-log parquet files in ``source`` into ``table_dir``."""
    lines = upsert.read_source(spark, source, PURCHASE_LINES_SCHEMA, table, max_files_per_trigger)
    return upsert.start(category_totals(lines), table_dir, checkpoint, ["category"], available_now)


def category_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the register-log table until caught up; return the totals."""
    work = work_folder(spark, "category-totals")
    query = start_category_totals(
        spark, tables_dir, f"{work}/totals", f"{work}/checkpoint", table="purchase_lines.parquet"
    )
    query.awaitTermination()
    return upsert.read_current_or_empty(spark, f"{work}/totals", "category string, total double")
