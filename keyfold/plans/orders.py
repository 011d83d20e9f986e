"""Typed-table aggregates over the order tables, without passing through text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators import aggregates
from keyfold.sources.tables import read_table


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total extended price per return flag of the order line items.

    NULL flags form one group; NULL prices are skipped; NaN gives NaN.
    """
    lineitem = read_table(spark, tables_dir, "lineitem").select("l_returnflag", "l_extendedprice")
    return aggregates.sum_by_key(lineitem, "l_returnflag", "l_extendedprice")


# DuckDB statement stating what sum_by_key returns; the tests compare against it.
SUM_BY_KEY_SQL = """
SELECT l_returnflag, sum(l_extendedprice) AS total FROM lineitem GROUP BY l_returnflag
"""
