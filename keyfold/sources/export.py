"""Writing key-value rows as ``key TAB value`` text lines.

The output has no header, quoting, escaping or padding removal: each row is
written verbatim, NULL as empty text. Numbers print as Spark casts them to
text, which is Java's notation (``1.25E7`` from 10^7 up).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import _col, cut_first
from keyfold.session import work_folder

PIECE = 8 << 20


class OutputPathError(ValueError):
    """The output path may not be written: it exists, or it holds the input."""


def _as_text(c: Column | str) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def kv_line(key: Column | str, value: Column | str) -> Column:
    """``key TAB value`` with NULL written as empty text."""
    return F.concat(_as_text(key), F.lit("\t"), _as_text(value))


def _default_store() -> str:
    """Where the session looks up paths without a scheme, such as ``hdfs://namenode:8020``."""
    spark = SparkSession.getActiveSession()
    try:
        return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    except Exception:  # a remote client, or no session at all
        return "file:///"


def _normalise(path: str, default_store: str) -> tuple[str, str, str]:
    """Store, host and folder of a path; what the path leaves out comes from the default store."""
    parsed, default = urlparse(path), urlparse(default_store)
    scheme = parsed.scheme or default.scheme
    folder = unquote(parsed.path) if parsed.scheme else path
    if scheme == "file":
        return ("file", "", os.path.realpath(os.path.normpath(os.path.abspath(folder))))
    host = parsed.netloc or (default.netloc if scheme == default.scheme else "")
    if scheme == "hdfs":
        host = host.removesuffix(":8020")  # the port that is meant without one
    return (scheme, host, os.path.normpath(folder))


def check_not_input(target: str, inputs: list[str]) -> None:
    """Refuse a target folder that equals or contains any input file or folder."""
    default = _default_store()
    t_scheme, t_host, t_path = _normalise(target, default)
    for src in inputs:
        s_scheme, s_host, s_path = _normalise(src, default)
        if (s_scheme, s_host) != (t_scheme, t_host):
            continue
        if s_path == t_path or s_path.startswith(t_path.rstrip("/") + "/"):
            raise OutputPathError(f"output path {target!r} holds the input {src!r}")


def _may_exist(spark: SparkSession, path: str) -> bool:
    """Whether something stands at ``path``; also true where that can't be found out."""
    try:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
    except Exception:  # a remote client, or a store that doesn't answer
        return True


def _check_output(df: DataFrame, target: str, inputs: list[str] | None) -> None:
    """Refuse a target folder that holds anything that ``df`` reads.

    A folder that isn't there yet holds none of it, so the files, of which there may be very many, are looked through
    only if something is to be replaced.
    """
    check_not_input(target, list(inputs or []))
    if _may_exist(df.sparkSession, target):
        check_not_input(target, df.inputFiles())


def _lines(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(kv_line(key, value).alias("value"))


def write_key_values(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write ``key TAB value`` lines to a new folder; an existing path fails.

    The writer's own existence check runs before any task starts, so the
    existing path is left unchanged.
    """
    _lines(df, key, value).write.mode("errorifexists").text(path)


def replace_output(
    df: DataFrame, path: str, key: str = "key", value: str = "value", inputs: list[str] | None = None
) -> None:
    """Write ``key TAB value`` lines, replacing whatever ``path`` held before.

    A path that equals or contains any file the job reads is refused before
    anything is deleted, since overwriting it would destroy the input.
    ``inputs`` adds paths the plan cannot report itself (a source folder).
    """
    _check_output(df, path, inputs)
    _lines(df, key, value).write.mode("overwrite").text(path)


def write_sharded(
    df: DataFrame, path: str, n: int, key: str = "key", value: str = "value", inputs: list[str] | None = None
) -> None:
    """Export into at most ``n`` files, each key in one file, each file key-sorted.

    Rows are hash-partitioned on the key (one shuffle) and sorted inside each
    partition, so no task ever sees more than its share of the keys. Sorting
    compares the key's text, so numeric keys sort by their digits.
    """
    _check_output(df, path, inputs)
    k = F.col(key).cast("string")
    shards = df.withColumn(key, k).repartition(n, key).sortWithinPartitions(key)
    _lines(shards, key, value).write.mode("overwrite").text(path)


def write_sorted(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    sort_by: list[str] | None = None,
    single_file: bool = False,
    inputs: list[str] | None = None,
) -> None:
    """Export lines in ascending byte order of ``sort_by`` (default: the key).

    The sort is a range-partitioned parallel sort, so the part files, taken in
    name order, form one sorted sequence. ``single_file`` joins them into one
    file: a single task then copies the sorted parts, but sorts nothing.
    """
    _check_output(df, path, inputs)
    lines = _lines(df.orderBy(*(sort_by or [key])), key, value)
    if not single_file:
        lines.write.mode("overwrite").text(path)
        return
    parts = work_folder(df.sparkSession, "sorted-parts")
    lines.write.text(parts)
    joined = df.sparkSession.range(1).coalesce(1).mapInArrow(lambda _: _copied(parts), "value binary")
    joined.select(F.col("value").cast("string")).write.mode("overwrite").text(path)
    store, folder = open_store(parts)
    store.delete_dir(folder)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path there; nothing in ``path`` is percent-encoded."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@") if urlparse(path).scheme else os.path.abspath(path))


def _copied(folder: str) -> Iterator[pa.RecordBatch]:
    """The lines of all part files in name order, many at a time, without the line end after the last of them."""
    store, root = open_store(folder)
    parts = [f for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith("part-")]
    for part in sorted(parts, key=lambda f: f.base_name):
        with store.open_input_stream(part.path, compression=None) as source:
            rest = b""
            while piece := source.read(PIECE):
                whole, end, rest = (rest + piece).rpartition(b"\n")
                if end:
                    yield pa.RecordBatch.from_arrays([pa.array([whole], pa.binary())], ["value"])


def read_back(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Exported lines cut at their first TAB into two text columns."""
    k, v = cut_first(F.col("value"), "\t")
    return spark.read.text(path).select(k.alias(key), v.alias(value))
