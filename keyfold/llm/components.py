"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The rows of `df`, written to the cluster's shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `links(a, b)`; a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, under its smallest
    neighbour, so that chains shorten by half and each component ends as a star. Only links travel,
    and a node with very many of them is split by the joins like any skewed key. Links that have a
    null end are left out; no links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = saved(links.filter("a is not null and b is not null and high > low").distinct())
    before = None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        before = digest
        smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        under = links.join(smallest, F.col("low") == F.col("node"), "left")
        larger = under.select("high", F.coalesce("least", "low").alias("low")).union(
            smallest.select("node", "least")
        )
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = saved(smaller.filter("high > low").union(smallest).distinct())
