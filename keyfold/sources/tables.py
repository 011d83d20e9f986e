"""Raw line tables: one row per physical line of a landed file.

Such a table holds ``file_name``, ``line_no``, ``line`` and ``line_end`` and
may deliver a row more than once, always as an exact copy. The helpers here
turn it into the lines a file reader would have seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyfold.functions.text import drop_bom

LINE_KEY = ["file_name", "line_no"]

#: Rows that one task should sort, as long as that takes no more than so many tasks. With more, Spark would also sort
#: the rows that each task sends.
ROWS_A_TASK, MOST_TASKS = 250_000, 200


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def strip_line_bom(df: DataFrame) -> DataFrame:
    """Remove the byte-order mark that can open line 1 of a file."""
    return df.withColumn("line", drop_bom("line", "line_no"))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``, BOM removed from line 1.

    Rows equal in the key are copies of one line, so keeping any one of them
    is exact. Callers that parse the line first and only keep a few derived
    columns should call :func:`dedupe_lines` after parsing instead, so that the
    shuffle carries those columns rather than the whole text.
    """
    return strip_line_bom(dedupe_lines(df))


def deal_out(df: DataFrame, n_rows: int, *cols: str) -> DataFrame:
    """Bring rows with equal ``cols`` together, in more tasks the more rows there are.

    Spark's own number of partitions is fixed by the session, so that what a task has to sort would grow with the
    table. ``n_rows`` may be an estimate. Small tables are left to Spark.
    """
    tasks = min(MOST_TASKS, n_rows // ROWS_A_TASK)
    return df.repartition(tasks, *cols) if tasks > 1 else df.repartition(*cols)


def dedupe_lines(df: DataFrame, key: list[str] | None = None, n_rows: int | None = None) -> DataFrame:
    """Drop redelivered copies of a line; one shuffle on the line key.

    Copies agree in every column; rows that share a key but differ in a text
    column all stay. Nearly all lines are distinct, so a hash table of them would
    hold as much as a whole input split. The lines are sorted instead, and each is
    compared with the one before: a task then needs room for its share of the
    shuffle at most, and can sort it on disk. The rows are counted first, which
    reads no columns of a stored table; pass ``n_rows`` where ``df`` is filtered.
    """
    key = list(key or LINE_KEY)
    text = [f.name for f in df.schema.fields if f.name not in key and isinstance(f.dataType, StringType)]
    copies = Window.partitionBy(*key, *text).orderBy(key[-1])
    dealt = deal_out(df, df.count() if n_rows is None else n_rows, *key, *text)
    marked = dealt.withColumn("_copy", F.lag(F.lit(True)).over(copies))
    return marked.where(F.col("_copy").isNull()).drop("_copy")
