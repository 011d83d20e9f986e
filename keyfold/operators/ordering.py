"""Ordering operators: byte-order sorts and the identity job's line order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """The same rows in ascending order of ``key``.

    Text compares by its UTF-8 bytes (``CDs`` before ``Cameras``, ``247.18``
    before ``25.38``), numbers by value. The sort is range-partitioned, so it
    runs in parallel and partition ``i`` holds the ``i``-th range.
    """
    return df.orderBy(F.col(key).asc_nulls_first())
