"""Whole path-to-path jobs: read a folder of text files, compute, write text.

Every job takes exactly two paths, an input folder and an output folder, and
fails otherwise. It refuses an output that equals the input, lies inside it or
contains it (each would destroy or re-read the input), replaces any earlier
output at that path, and writes ``key TAB value`` lines with no header or
quoting. Each job returns the written lines read back, so a caller sees what
landed on disk.

Run one from the command line (for example through ``spark-submit``)::

    python -m keyfold.plans.jobs category-sales <input> <output>
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import cut_first
from keyfold.operators import aggregates, custom
from keyfold.plans import dictionary, purchases
from keyfold.sources import export, files


class UsageError(ValueError):
    """A job was not given exactly an input and an output path."""


def _paths(job: str, args: Sequence[str]) -> tuple[str, str]:
    if isinstance(args, str) or len(args) != 2:
        raise UsageError(f"usage: {job} <input> <output>")
    source, target = args
    export.check_not_input(target, [source])
    export.check_not_input(source, [target])
    return source, target


def _typed(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    back = export.read_back(spark, path, key, value)
    return back.withColumn(value, F.col(value).cast(value_type))


def category_sales_export(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Register logs to ``category TAB total`` lines sorted by category.

    Totals are double sums, printed the Java way (``1.25E7``, ``NaN``).
    """
    source, target = _paths("category-sales", args)
    totals = purchases.category_totals(_register_lines(spark, source))
    export.write_sorted(totals, target, "category", "total", inputs=[source])
    return _typed(spark, target, "category", "total", "double")


def category_whole_units_export(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Register logs to whole-unit category totals, sorted by category."""
    source, target = _paths("category-whole-units", args)
    totals = purchases.category_totals(_register_lines(spark, source), "whole_units")
    export.write_sorted(totals, target, "category", "total", inputs=[source])
    return _typed(spark, target, "category", "total", "double")


def category_map_only_export(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """The category mapper alone: one ``category TAB amount`` line per counted line.

    No grouping and no sorting, so no shuffle: each input split is written
    by the task that read it.
    """
    source, target = _paths("category-map-only", args)
    counted = purchases.counted_lines(_register_lines(spark, source))
    export.replace_output(counted, target, "category", "amount", inputs=[source])
    return _typed(spark, target, "category", "amount", "double")


def dictionary_merge_export(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Word-list files to ``headword TAB |t1|t2...`` lines sorted by headword."""
    source, target = _paths("dictionary-merge", args)
    merged = dictionary.merge_pairs(files.read_key_values(spark, source))
    export.write_sorted(merged, target, "headword", "translations", inputs=[source])
    return export.read_back(spark, target, "headword", "translations")


def word_count_export(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Text files to ``word TAB n`` lines sorted by word."""
    source, target = _paths("word-count", args)
    counts = aggregates.word_count(files.read_lines(spark, source), "line")
    export.write_sorted(counts, target, "word", "n", inputs=[source])
    return _typed(spark, target, "word", "n", "bigint")


def index_lines(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """The identity job: every line as ``byte_offset TAB line`` in offset order.

    Offsets restart in every file, so lines of different files interleave;
    ties are ordered by the line's bytes. The output is one file, read back as
    ``position, byte_offset, line`` with ``position`` its 1-based line number.
    """
    source, target = _paths("index-lines", args)
    lines = files.read_numbered_lines(spark, source)
    order = ["byte_offset", "line"]
    export.write_sorted(lines, target, *order, sort_by=order, single_file=True, inputs=[source])
    return numbered_output(spark, target, "byte_offset", "line", "bigint")


def numbered_output(spark: SparkSession, path: str, key: str, value: str, key_type: str) -> DataFrame:
    """A one-file export read back as ``position, key, value`` (value kept as text)."""
    back = files.read_numbered_lines(spark, path)
    k, v = cut_first(F.col("line"), "\t")
    return back.select(
        F.col("line_no").alias("position"), k.cast(key_type).alias(key), v.alias(value)
    )


def custom_job_export(
    spark: SparkSession,
    args: Sequence[str],
    mapper: custom.Mapper | None = None,
    reducer: custom.Reducer | None = None,
    map_schema: str | None = None,
    out_schema: str | None = None,
    combiner: custom.Reducer | None = None,
) -> DataFrame:
    """A user job: records ``(byte_offset, line)``, mapper, reducer, sorted text.

    A missing mapper or reducer is the identity, so with neither this is the
    identity job. Output lines are ``key TAB value`` in ascending key order.
    """
    source, target = _paths("custom-job", args)
    records = files.read_line_offsets(spark, source).select(
        F.col("byte_offset").alias("key"), F.col("line").alias("value")
    )
    out = custom.map_reduce(records, mapper, reducer, map_schema, out_schema, "key", "value", combiner)
    key, value = out.columns[0], out.columns[1]
    export.write_sorted(out, target, key, value, inputs=[source])
    return export.read_back(spark, target, "key", "value")


def _register_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines of a folder as the register-log parser takes them."""
    return files.read_lines(spark, source)


JOBS: dict[str, Callable[[SparkSession, Sequence[str]], DataFrame]] = {
    "category-sales": category_sales_export,
    "category-whole-units": category_whole_units_export,
    "category-map-only": category_map_only_export,
    "dictionary-merge": dictionary_merge_export,
    "word-count": word_count_export,
    "index-lines": index_lines,
    "identity": custom_job_export,
}


def main(argv: Sequence[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in JOBS:
        print(f"usage: jobs {{{'|'.join(JOBS)}}} <input> <output>", file=sys.stderr)
        return -1
    from keyfold.session import build_session

    spark = build_session()
    try:
        JOBS[argv[0]](spark, argv[1:])
    except UsageError as e:
        print(e, file=sys.stderr)
        return -1
    return 0


if __name__ == "__main__":
    sys.exit(main())
