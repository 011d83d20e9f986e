"""User mappers, reducers and combiners."""

from __future__ import annotations

from conftest import assert_same_rows
from keyfold.operators import custom
from keyfold.plans import callbacks


def test_reduce_groups_hot_and_null_keys(spark):
    rows = [(1, "x")] * 30000 + [(2, None), (2, "y")] + [(None, "z")] * 3
    df = spark.createDataFrame(rows, "k long, v string").repartition(5)
    got = custom.reduce_groups(df, "k", callbacks.count_reducer, "k long, n bigint", value="v")
    assert_same_rows([tuple(r) for r in got.collect()], [(1, 30000), (2, 2), (None, 3)])


def test_reducer_may_stop_early(spark):
    def first_only(key, values):
        return [(key, next(values))]

    df = spark.createDataFrame([(i % 3, i) for i in range(3000)], "k long, v long")
    got = custom.reduce_groups(df, "k", first_only, "k long, v long", value="v").collect()
    assert sorted(r.k for r in got) == [0, 1, 2]
    assert all(r.v % 3 == r.k for r in got)


def test_combiner_matches_plain_reduce(spark):
    df = spark.createDataFrame([(f"w{i % 7}", 1) for i in range(20000)], "key string, value bigint")
    plain = custom.reduce_groups(df, "key", callbacks.sum_reducer, "key string, value bigint")
    combined = custom.reduce_groups(
        df, "key", callbacks.sum_reducer, "key string, value bigint", combiner=callbacks.sum_reducer
    )
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, combined.collect()))
    partial = custom.combine_partitions(df.coalesce(1), callbacks.sum_reducer, max_values=100, max_keys=3)
    assert sum(r.value for r in partial.collect()) == 20000


def test_map_reduce_identity_steps(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "")], "key long, value string")
    assert sorted(map(tuple, custom.map_reduce(df).collect())) == [(1, "a b"), (2, "")]
    mapped = custom.map_reduce(df, mapper=callbacks.token_mapper, map_schema="word string, one int")
    assert sorted(map(tuple, mapped.collect())) == [("a", 1), ("b", 1)]
    counted = custom.map_reduce(
        df, mapper=callbacks.token_mapper, reducer=callbacks.sum_reducer,
        map_schema="key string, value bigint", out_schema="key string, value bigint",
    )
    assert sorted(map(tuple, counted.collect())) == [("a", 1), ("b", 1)]


def test_template_cases(spark):
    """The template's cases: cat cat dog gives cat 2.0 and dog 1.0."""
    df = spark.createDataFrame([(1, "cat cat dog")], "key long, value string")
    got = custom.map_reduce(
        df, mapper=callbacks.token_mapper, reducer=lambda k, vs: [(k, float(sum(vs)))],
        map_schema="key string, value bigint", out_schema="key string, value double",
    )
    assert sorted(map(tuple, got.collect())) == [("cat", 2.0), ("dog", 1.0)]


def test_callbacks_run_where_workers_cannot_import_the_package(scratch):
    """A driver started outside the source tree still runs callback jobs."""
    import os
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        from keyfold.operators import custom
        from keyfold.plans import callbacks
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        df = spark.createDataFrame([(1, "a b a")], "key long, value string")
        out = custom.map_reduce(df, callbacks.token_mapper, callbacks.sum_reducer,
                                "key string, value bigint", "key string, value bigint")
        print(sorted(map(tuple, out.collect())))
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True,
                          timeout=300)
    assert "[('a', 2), ('b', 1)]" in done.stdout, done.stderr[-2000:]
