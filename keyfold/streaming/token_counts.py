"""Token counts kept current while free-text lines keep arriving.

As for category totals: the state store remembers every line key it has
counted, so a redelivered copy adds nothing; counts per token are running
aggregates in state, and each micro-batch upserts the tokens it changed into
the output table. A restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyfold.operators.aggregates import word_count
from keyfold.session import work_folder
from keyfold.sources.tables import LINE_KEY, strip_line_bom
from keyfold.streaming import upsert

# Declared layout of a landed free-text (or word-list) line table.
TEXT_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
        StructField("line_end", StringType(), False),
    ]
)


def token_counts(lines: DataFrame) -> DataFrame:
    """The streaming aggregate: ``word, n`` over distinct lines."""
    distinct = strip_line_bom(lines.select(*LINE_KEY, "line")).dropDuplicates(LINE_KEY)
    return word_count(distinct, "line")


def start_token_counts(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the text-line parquet files in ``source`` into ``table_dir``."""
    lines = upsert.read_source(spark, source, TEXT_LINES_SCHEMA, table, max_files_per_trigger)
    return upsert.start(token_counts(lines), table_dir, checkpoint, ["word"], available_now)


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the free-text table until caught up; return the counts."""
    work = work_folder(spark, "token-counts")
    query = start_token_counts(spark, tables_dir, f"{work}/counts", f"{work}/checkpoint", table="text_lines.parquet")
    query.awaitTermination()
    return upsert.read_current_or_empty(spark, f"{work}/counts", "word string, n bigint")
