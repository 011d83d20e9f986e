"""Jobs written as user callbacks: a mapper and a reducer in plain Python.

The word-count callbacks here are the model for user jobs; the native
``word_count`` computes the same rows without leaving the JVM and is the one
to use when no custom logic is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators import custom
from keyfold.plans.text import TEXT_LINES_SQL, text_lines
from keyfold.sources.tables import read_table

_TOKEN = re.compile(r"[^ \t\n\r\f]+")


def token_mapper(key: object, line: str | None) -> Iterable[tuple[str, int]]:
    """Word-count mapper: ``(token, 1)`` for each whitespace token of the line."""
    return ((t, 1) for t in _TOKEN.findall(line or ""))


def sum_reducer(key: object, values: Iterator[int]) -> Iterable[tuple[object, int]]:
    """Word-count reducer: ``(key, sum of values)``."""
    return [(key, sum(values))]


def count_reducer(key: object, values: Iterator[object]) -> Iterable[tuple[object, int]]:
    """``(key, number of values)``, NULL values included."""
    n = 0
    for _ in values:
        n += 1
    return [(key, n)]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_lines(spark, tables_dir).select("line_no", "line")


def flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count mapper over every distinct free-text line: ``word, one``."""
    return custom.flat_map(
        _records(spark, tables_dir), token_mapper, "word string, one int", key="line_no", value="line"
    )


def map_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count as mapper and reducer callbacks: ``key, value``.

    The reducer is associative, so it also runs as a map-side combiner.
    """
    return custom.map_reduce(
        _records(spark, tables_dir),
        mapper=token_mapper,
        reducer=sum_reducer,
        map_schema="key string, value bigint",
        out_schema="key string, value bigint",
        key="line_no",
        value="line",
        combiner=sum_reducer,
    )


def reduce_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user reducer counting the events of each user: ``user_id, n``."""
    events = read_table(spark, tables_dir, "events").select("user_id", "event_type")
    return custom.reduce_groups(events, "user_id", count_reducer, "user_id bigint, n bigint", value="event_type")


# DuckDB statements stating what the callback jobs return; the tests compare
# against them. The callbacks must agree with the native token rules.
FLAT_MAP_SQL = TEXT_LINES_SQL + """
SELECT unnest(t) AS word, 1 AS one FROM tk
"""

MAP_REDUCE_SQL = TEXT_LINES_SQL + """
SELECT word AS key, count(*) AS value FROM (SELECT unnest(t) AS word FROM tk) GROUP BY word
"""

REDUCE_GROUPS_SQL = """
SELECT user_id, count(*) AS n FROM events GROUP BY user_id
"""
