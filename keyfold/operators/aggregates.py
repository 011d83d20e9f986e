"""Keyed aggregations: sums, counts and ordered concatenation.

Sums and counts are plain ``groupBy`` aggregates, so Spark combines map-side
before the shuffle and a hot key costs one partial row per task.
Concatenation first counts each distinct ``(key, value)`` pair, which also
combines map-side, and only then gathers one key's distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.operators.records import words


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Double sum of ``value`` per ``key``; NULLs skipped, an all-NULL group is NULL."""
    return df.groupBy(key).agg(F.sum(value).alias(out))


def pipe_join(pairs: Column, sep: str = "|") -> Column:
    """``|v1|v2...`` from a sorted array of ``(_v, _n)`` structs, each value ``_n`` times."""
    repeated = F.flatten(F.transform(pairs, lambda s: F.array_repeat(s["_v"], s["_n"].cast("int"))))
    return F.concat(F.lit(sep), F.array_join(repeated, sep))


def concat_by_key(df: DataFrame, key: str, value: str, out: str = "value_list", sep: str = "|") -> DataFrame:
    """All values of each key in one string, each preceded by ``sep``.

    Values are sorted by their UTF-8 bytes; duplicates and empty values stay,
    NULL counts as an empty value and NULL keys form one group. Separators
    inside values are not escaped.
    """
    pairs = (
        df.select(F.col(key), F.coalesce(F.col(value).cast("string"), F.lit("")).alias("_v"))
        .groupBy(key, "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return pairs.groupBy(key).agg(
        pipe_join(F.sort_array(F.collect_list(F.struct("_v", "_n"))), sep).alias(out)
    )


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each whitespace token: ``(word, n: bigint)``."""
    return words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_double(df: DataFrame, col: str = "line") -> DataFrame:
    """:func:`word_count` with ``n`` as a double."""
    return word_count(df, col).withColumn("n", F.col("n").cast("double"))


def add_medians(counts: DataFrame, by: list[str], value: str, n: str, out: str = "median") -> DataFrame:
    """``counts`` with the exact median of each group, never interpolated.

    ``counts`` has a row for each distinct value of a group with its number ``n``. The median is the smallest value
    that at least half of the group doesn't exceed.
    """
    group = Window.partitionBy(*by)
    up_to_here = F.sum(n).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.withColumn("_reached", up_to_here * 2 >= F.sum(n).over(group))
    return counts.withColumn(out, F.min(F.when(F.col("_reached"), F.col(value))).over(group)).drop("_reached")
