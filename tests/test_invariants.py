"""Invariants that hold across operators, on the sf0.01 tables."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keyfold.plans import callbacks, dictionary, purchases, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsIn", "PythonUDTF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_counts_add_up_to_tokens(spark, tables):
    total = text.word_count(spark, tables).agg(F.sum("n")).first()[0]
    assert total == text.explode_tokens(spark, tables).count()


def test_callback_job_reproduces_native_count(spark, tables):
    native = sorted(map(tuple, text.word_count(spark, tables).collect()))
    callback = sorted(map(tuple, callbacks.map_reduce(spark, tables).collect()))
    assert native == callback


@pytest.mark.parametrize(
    "plan",
    [text.word_count, text.word_count_double, purchases.sales_by_category, purchases.sales_whole_units,
     purchases.sales_by_category_cents, dictionary.merge_dictionary],
    ids=lambda p: p.__name__,
)
def test_native_plans_stay_in_the_jvm(spark, tables, plan):
    physical = _plan(plan(spark, tables))
    assert not any(node in physical for node in PYTHON_NODES), physical


def test_exact_totals_ignore_partitioning(spark, tables):
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(map(tuple, purchases.sales_by_category_cents(spark, tables).collect())))
            results.append(sorted(map(tuple, purchases.sales_whole_units(spark, tables).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[2] and results[1] == results[3]


def test_python_nodes_are_recognised(spark, tables):
    assert any(node in _plan(callbacks.map_reduce(spark, tables)) for node in PYTHON_NODES)
