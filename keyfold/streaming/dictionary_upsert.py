"""A merged dictionary kept current as new word-list files land.

Each micro-batch of new lines touches some headwords; their merged rows are
replaced in the output table and all other rows stay. The state store
remembers every applied line key, so a redelivered copy adds no item, and it
holds each headword's items so the replaced row is the merge over all lines
seen so far. A restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators import records
from keyfold.plans.dictionary import dictionary_items
from keyfold.session import work_folder
from keyfold.sources.tables import LINE_KEY, strip_line_bom
from keyfold.streaming import upsert
from keyfold.streaming.token_counts import TEXT_LINES_SCHEMA


def merged_translations(lines: DataFrame) -> DataFrame:
    """The streaming aggregate: ``headword, translations`` over distinct lines."""
    pairs = dictionary_items(strip_line_bom(lines.select(*LINE_KEY, "line"))).dropDuplicates(LINE_KEY)
    items = records.explode_list(pairs, "key", "value", ",", keep=())
    joined = F.concat(F.lit("|"), F.array_join(F.sort_array(F.collect_list("item")), "|"))
    return items.groupBy("headword").agg(joined.alias("translations"))


def start_dictionary_upsert(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the word-list parquet files in ``source`` into ``table_dir``."""
    lines = upsert.read_source(spark, source, TEXT_LINES_SCHEMA, table, max_files_per_trigger)
    return upsert.start(merged_translations(lines), table_dir, checkpoint, ["headword"], available_now)


def dictionary_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the upsert stream over the word-list table until caught up; return the table."""
    work = work_folder(spark, "dictionary-upsert")
    query = start_dictionary_upsert(
        spark, tables_dir, f"{work}/merged", f"{work}/checkpoint", table="dictionary_lines.parquet"
    )
    query.awaitTermination()
    return upsert.read_current_or_empty(spark, f"{work}/merged", "headword string, translations string")
