"""What a task has to hold or send on may not grow faster than the tables."""

import re

import pytest

from helpers import line_table
from keyfold.plans import forecasts, purchases, sales_reports
from keyfold.plans.glosses import _maybe_known, gloss
from keyfold.sources import tables
from keyfold.sources.tables import dedupe_lines


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def below_the_shuffle(df):
    """The part of the plan that runs where the lines are read."""
    return plan(df).rpartition("Exchange hashpartitioning(file_name")[2]


def test_unknown_phrases_are_not_shuffled(spark):
    known = spark.range(1000).selectExpr("concat('known ', id) phrase")
    runs = known.union(spark.range(20_000).selectExpr("concat('unknown ', id) phrase"))
    left = {r.phrase for r in _maybe_known(runs, known).collect()}
    assert {r.phrase for r in known.collect()} <= left
    assert len(left) < 1100


def test_only_overlapping_phrases_are_gathered(spark):
    lines = spark.createDataFrame([("t", 1, "a b c d e"), ("t", 2, "e, e"), ("t", 3, None), ("t", 4, "")], "file_name string, line_no long, line string")
    phrases = [("en", p, len(p.split()), p.upper()) for p in ("a b", "b c", "c d", "d", "e")] + [("fr", "b c", 2, "f")]
    found = gloss(lines, spark.createDataFrame(phrases, "language string, phrase string, n_tokens int, translation string"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (1, "en", 1, 2, "A B"), (1, "en", 3, 2, "C D"), (1, "en", 5, 1, "E"), (1, "fr", 2, 2, "f"), (2, "en", 1, 1, "E"), (2, "en", 2, 1, "E"),
    ]
    initial = plan(found).rpartition("partial_collect_list(struct(token_no")[2].splitlines()
    assert "Exchange" in initial[1] and "block" in initial[1]
    assert any("Filter NOT" in line or "Filter (NOT" in line for line in initial[2:5])


def test_copies_are_dropped_without_a_table_of_all_lines(spark):
    rows = [("a", 1, "x", 1.5), ("a", 1, "x", 1.5), ("a", 2, "x", None), ("a", 2, "x", None), ("b", 1, None, 2.0), ("b", 1, None, 2.0)]
    unique = dedupe_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string, amount double"))
    assert sorted(map(tuple, unique.collect()), key=str) == [("a", 1, "x", 1.5), ("a", 2, "x", None), ("b", 1, None, 2.0)]
    assert "Aggregate" not in plan(unique)


@pytest.mark.parametrize(
    "query",
    [
        sales_reports.refunds_without_sale,
        forecasts.category_sales_forecast,
        purchases.drop_non_numeric,
        purchases.project_fields,
        purchases.sales_by_store,
        purchases.sales_by_category_and_day,
        purchases.store_category_matrix,
        purchases.sales_by_payment,
    ],
)
def test_lines_are_not_gathered_before_the_shuffle(spark, scratch, query):
    lines = ["2016-01-01\t10:00\tRome\tToys\t2.50\tCash", "2016-01-01\t11:00\tRome\tToys\t-2.50\tCash"]
    line_table(scratch, "purchase_lines", {"landing/2016-01-01/store1-reg1.tsv": lines}, copies=2, with_received=True)
    found = below_the_shuffle(query(spark, scratch))
    assert "Scan parquet" in found and "Aggregate" not in found


@pytest.mark.parametrize(("query", "shuffles"), [
    (sales_reports.refunds_without_sale, 2),
    (forecasts.category_sales_forecast, 1),
    (purchases.drop_non_numeric, 1),
    (purchases.project_fields, 1),
    (purchases.sales_by_store, 1),
    (purchases.sales_by_category_and_day, 1),
    (purchases.store_category_matrix, 1),
    (purchases.sales_by_payment, 1),
])
def test_more_lines_are_sorted_by_more_tasks(spark, scratch, monkeypatch, query, shuffles):
    monkeypatch.setattr(tables, "ROWS_A_TASK", 2)
    lines = [f"2016-01-01\t10:00\tRome\tToys\t{i}.50\tCash" for i in range(26)]
    line_table(scratch, "purchase_lines", {"landing/2016-01-01/store1-reg1.tsv": lines}, with_received=True)
    dealt = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan(query(spark, scratch)))
    assert len(dealt) >= shuffles and set(dealt) == {"13"}


def test_counted_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("2016-01-01\t10:00\tRome\tToys\t2.50\tCash",), ("short",)], "line string")
    counted = purchases.counted_lines(lines).select("category", "amount")
    assert [tuple(r) for r in counted.collect()] == [("Toys", 2.5)]
    assert plan(counted).count("RLIKE") == 1
