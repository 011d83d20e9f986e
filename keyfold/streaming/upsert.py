"""A keyed result table kept current by upserting micro-batches.

The table is a folder of parquet versions, ``<table>/version=<batch id>``.
Each micro-batch writes a new version: the previous version minus the keys
the batch touches, plus the batch's rows. Readers take the highest version.

A micro-batch may run twice (a restart replays the last uncommitted batch).
The rows handed to :func:`upsert` are the current full values of the touched
keys, not increments, and a replay rewrites the same version from the same
previous one, so applying a batch twice leaves the same table. The writer
keeps the newest versions it wrote and prunes older ones it wrote itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "version"


def _versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        return None


def _latest(all_versions: DataFrame, below: int | None = None) -> int | None:
    versions = all_versions.select(VERSION)
    if below is not None:
        versions = versions.where(F.col(VERSION) < below)
    return versions.agg(F.max(VERSION)).first()[0]


def read_current(spark: SparkSession, table_dir: str, below: int | None = None) -> DataFrame | None:
    """The newest version of the table (older than ``below`` if given), or None."""
    all_versions = _versions(spark, table_dir)
    if all_versions is None:
        return None
    latest = _latest(all_versions, below)
    if latest is None:
        return None
    return all_versions.where(F.col(VERSION) == latest).drop(VERSION)


def read_current_or_empty(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """:func:`read_current`, or an empty frame of ``schema`` before the first batch."""
    current = read_current(spark, table_dir)
    return spark.createDataFrame([], schema) if current is None else current


def _version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION}={version}"


def _previous(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """The version the batch builds on.

    Micro-batch ids are consecutive and every batch writes a version, so it
    is normally ``batch_id - 1``, read straight from its folder without
    listing the others; only when that folder is missing (the first batch, or
    a table started by another query) are the versions listed.
    """
    if batch_id > 0:
        try:
            return spark.read.parquet(_version_path(table_dir, batch_id - 1))
        except AnalysisException:
            pass
    return read_current(spark, table_dir, below=batch_id)


def upsert(batch: DataFrame, batch_id: int, table_dir: str, key: Sequence[str]) -> None:
    """Replace the rows of the keys in ``batch`` and add its new keys."""
    spark = batch.sparkSession
    current = _previous(spark, table_dir, batch_id)
    if current is None:
        merged = batch
    else:
        touched = batch.select(*key).distinct()
        cond = [current[k].eqNullSafe(touched[k]) for k in key]
        merged = current.join(touched, cond, "left_anti").unionByName(batch)
    merged.write.mode("overwrite").parquet(_version_path(table_dir, batch_id))


def _remove_folder(path: str) -> None:
    """Delete a folder through pyarrow's filesystems; skip stores it cannot open."""
    try:
        import pyarrow.fs as pafs

        fs, inner = pafs.FileSystem.from_uri(path)
        fs.delete_dir(inner)
    except Exception:
        return


def upsert_writer(table_dir: str, key: Sequence[str], keep_versions: int = 2):
    """A ``foreachBatch`` function upserting each micro-batch into ``table_dir``.

    Versions this writer wrote itself in this run are pruned once
    ``keep_versions`` newer ones exist, so a long-running stream does not pile
    up copies of its table; versions from earlier runs are left alone.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table_dir, key)
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > keep_versions:
            _remove_folder(_version_path(table_dir, written.pop(0)))

    return write


def read_source(
    spark: SparkSession, folder: str, schema, table: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A parquet folder as a stream; ``table`` picks one table in it, a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a stream can't start from a single file, but from a pattern that matches it
    return reader.parquet(f"{folder}/{table[:-1]}[{table[-1]}]" if table else folder)


def start(
    result: DataFrame, table_dir: str, checkpoint: str, key: Sequence[str], available_now: bool = True, name: str | None = None
):
    """Start the upserting query for an aggregated stream ``result``."""
    writer = (
        result.writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table_dir, key))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
