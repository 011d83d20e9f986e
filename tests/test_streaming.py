"""Streaming jobs: any order and batching, redelivered copies, stop and restart."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_dir
from keyfold.plans import dictionary, purchases, text
from keyfold.streaming import category_totals, dictionary_upsert, token_counts, upsert


def _deliver(table_path: str, folder: str, start: int, stop: int, parts: int = 4, seed: int = 7) -> None:
    """Write chunk files ``start..stop-1`` of a shuffled copy of the table.

    Every chunk after the first also repeats a slice of the rows before it,
    as a source that redelivers lines would.
    """
    table = pq.read_table(table_path)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        idx = order[bounds[i]:bounds[i + 1]]
        if i:
            idx = np.concatenate([idx, order[: bounds[1] // 3]])
        pq.write_table(table.take(idx), os.path.join(folder, f"chunk-{i}.parquet"))


CASES = [
    ("purchase_lines", category_totals.start_category_totals, purchases.sales_by_category),
    ("text_lines", token_counts.start_token_counts, text.word_count),
    ("dictionary_lines", dictionary_upsert.start_dictionary_upsert, dictionary.merge_dictionary),
]


@pytest.mark.parametrize("table,start,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_equals_batch(spark, scratch, table, start, batch):
    tables = data_dir("sf0.001")
    source, out, ckpt = (os.path.join(scratch, n) for n in ("source", "out", "ckpt"))
    _deliver(os.path.join(tables, f"{table}.parquet"), source, 0, 2)
    start(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = upsert.read_current(spark, out)
    assert first is not None and first.count() > 0
    _deliver(os.path.join(tables, f"{table}.parquet"), source, 2, 4)
    start(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = [tuple(r) for r in upsert.read_current(spark, out).collect()]
    want = [tuple(r) for r in batch(spark, tables).collect()]
    assert_same_rows(got, want, rel=1e-7)


def test_replayed_batch_is_idempotent(spark, scratch):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "category string, total double")
    table = os.path.join(scratch, "t")
    upsert.upsert(df, 0, table, ["category"])
    change = spark.createDataFrame([("b", 5.0), ("c", 1.0)], "category string, total double")
    upsert.upsert(change, 1, table, ["category"])
    upsert.upsert(change, 1, table, ["category"])
    got = sorted(tuple(r) for r in upsert.read_current(spark, table).collect())
    assert got == [("a", 1.0), ("b", 5.0), ("c", 1.0)]


def test_command_line_runs_once(spark, scratch):
    from keyfold.streaming import run

    source, out, ckpt = (os.path.join(scratch, n) for n in ("source", "out", "ckpt"))
    _deliver(os.path.join(data_dir("sf0.001"), "text_lines.parquet"), source, 0, 4)
    assert run.main(["token-counts", source, out, ckpt, "--once", "--max-files", "2"]) == 0
    got = [tuple(r) for r in upsert.read_current(spark, out).collect()]
    assert_same_rows(got, [tuple(r) for r in text.word_count(spark, data_dir("sf0.001")).collect()])


def test_writer_prunes_its_own_old_versions(spark, scratch):
    table = os.path.join(scratch, "t")
    old = spark.createDataFrame([("z", 9.0)], "category string, total double")
    upsert.upsert(old, 0, table, ["category"])
    write = upsert.upsert_writer(table, ["category"], keep_versions=2)
    for batch_id in range(1, 6):
        write(spark.createDataFrame([(f"k{batch_id}", float(batch_id))], "category string, total double"), batch_id)
    assert sorted(os.listdir(table)) == ["version=0", "version=4", "version=5"]
    got = sorted(tuple(r) for r in upsert.read_current(spark, table).collect())
    assert got == [("k1", 1.0), ("k2", 2.0), ("k3", 3.0), ("k4", 4.0), ("k5", 5.0), ("z", 9.0)]
