"""User mappers and reducers over keyed records.

A mapper is ``fn(key, value) -> iterable of rows`` and a reducer is
``fn(key, values) -> iterable of rows`` where ``values`` is an iterator over
all values of one key. Records travel to the Python workers in Arrow batches;
only the callbacks themselves run per record.

A reducer sees its keys the way a sort-based shuffle delivers them: rows are
hash-partitioned on the key, sorted within each partition, and streamed
through the reducer in Arrow batches, so the values of one key arrive as an
iterator and a key with very many values never has to fit in memory at once.
An optional combiner (a reducer whose output has the mapper's shape) runs on
each partition before the shuffle, as a map-side combine, which shrinks hot
keys to a few rows per task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Mapper = Callable[[Any, Any], Iterable[tuple]]
Reducer = Callable[[Any, Iterator[Any]], Iterable[tuple]]


def _ship_by_value() -> None:
    """Send keyfold's own functions to the Python workers inside each task.

    The functions these operators hand to Spark refer to helpers of this
    package (and the library's example callbacks live in it too). Pickling
    the package by value lets workers run them without keyfold installed or
    on their path; a user's own callbacks follow the usual rule and must be
    importable there or defined in ``__main__``.
    """
    import keyfold
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(keyfold)


_ship_by_value()


def _schema(schema: StructType | str, df: DataFrame) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def _batch(rows: list[tuple], names: list[str], arrow_schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema
    )


def flat_map(
    df: DataFrame,
    fn: Mapper,
    schema: StructType | str,
    key: str = "key",
    value: str = "value",
    batch_rows: int = 10_000,
) -> DataFrame:
    """Call ``fn(key, value)`` on every record and emit all rows it returns.

    No grouping takes place; a record may yield no rows at all.
    """
    out = _schema(schema, df)
    arrow_schema = to_arrow_schema(out)
    names = out.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            keys = batch.column(key).to_pylist()
            values = batch.column(value).to_pylist()
            for k, v in zip(keys, values):
                rows.extend(tuple(r) for r in fn(k, v))
                if len(rows) >= batch_rows:
                    yield _batch(rows, names, arrow_schema)
                    rows = []
        if rows:
            yield _batch(rows, names, arrow_schema)

    return df.select(key, value).mapInArrow(run, out)


def combine_partitions(
    df: DataFrame,
    combiner: Reducer,
    key: str = "key",
    value: str = "value",
    max_values: int = 1024,
    max_keys: int = 100_000,
) -> DataFrame:
    """Run ``combiner(key, values)`` on each partition before a shuffle.

    Its rows must have the input's ``(key, value)`` shape, so it may be applied
    again to its own output. Values of a key are folded whenever
    ``max_values`` have gathered, and everything is flushed whenever
    ``max_keys`` keys are held, so memory per task stays bounded however large
    the partition.
    """
    out = df.select(key, value).schema
    arrow_schema = to_arrow_schema(out)
    names = out.fieldNames()

    def flush(groups: dict[Any, list]) -> list[tuple]:
        return [tuple(r) for k, vs in groups.items() for r in combiner(k, iter(vs))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[Any, list] = {}
        moved: list[tuple] = []  # rows that the combiner gave another key
        for batch in batches:
            for k, v in zip(batch.column(key).to_pylist(), batch.column(value).to_pylist()):
                vs = groups.setdefault(k, [])
                vs.append(v)
                if len(vs) >= max_values:
                    folded = [tuple(r) for r in combiner(k, iter(vs))]
                    groups[k] = [r[1] for r in folded if r[0] == k]
                    moved += [r for r in folded if r[0] != k]
            if len(groups) >= max_keys:
                yield _batch(flush(groups) + moved, names, arrow_schema)
                groups, moved = {}, []
        rows = flush(groups) + moved
        if rows:
            yield _batch(rows, names, arrow_schema)

    return df.select(key, value).mapInArrow(run, out)


def reduce_groups(
    df: DataFrame,
    key: str,
    fn: Reducer,
    schema: StructType | str,
    value: str = "value",
    combiner: Reducer | None = None,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Call ``fn(key, values)`` once per key over an iterator of all its values.

    NULL keys form one group. The output type may differ from the input type.

    Rows are hash-partitioned on the key and sorted within each partition (one
    shuffle, spilling to disk as needed), then each partition streams through
    the reducer in Arrow batches: a key's values are handed over as an
    iterator while they are read, so a key with very many values is never held
    in memory, and there is no per-key call overhead.
    """
    out = _schema(schema, df)
    arrow_schema = to_arrow_schema(out)
    names = out.fieldNames()
    data = df.select(key, value)
    if combiner is not None:
        data = combine_partitions(data, combiner, key, value)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Any]]:
        for batch in batches:
            # one NaN object for all NaN keys: equal to itself by identity, so they form one group
            keys = (math.nan if k != k else k for k in batch.column(key).to_pylist())
            yield from zip(keys, batch.column(value).to_pylist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for k, group in itertools.groupby(pairs(batches), key=lambda kv: kv[0]):
            for r in fn(k, (v for _, v in group)):
                rows.append(tuple(r))
            if len(rows) >= batch_rows:
                yield _batch(rows, names, arrow_schema)
                rows = []
        if rows:
            yield _batch(rows, names, arrow_schema)

    return data.repartition(key).sortWithinPartitions(key).mapInArrow(run, out)


def map_reduce(
    df: DataFrame,
    mapper: Mapper | None = None,
    reducer: Reducer | None = None,
    map_schema: StructType | str | None = None,
    out_schema: StructType | str | None = None,
    key: str = "key",
    value: str = "value",
    combiner: Reducer | None = None,
) -> DataFrame:
    """A user job: mapper, then reducer over each key; a missing step is the identity.

    With a reducer, output rows come grouped by key; sorting them is left to
    the writer so that it is paid for once.
    """
    mapped = df.select(key, value)
    if mapper is not None:
        mapped = flat_map(mapped, mapper, map_schema or mapped.schema, key, value)
        key, value = mapped.columns[0], mapped.columns[1]
    if reducer is None:
        return mapped
    return reduce_groups(mapped, key, reducer, out_schema or mapped.schema, value, combiner)
