"""Very large amounts, many lines, tables of several files, and NaN keys."""

import math
import random
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

import pytest

from keyfold.operators.custom import reduce_groups
from keyfold.plans.purchases import category_totals
from keyfold.plans.text import line_offsets
from keyfold.streaming.category_totals import category_sales_stream


@pytest.mark.parametrize("rounding", ["cents", "whole_units"])
def test_large_amounts_stay_in_exact_totals(spark, rounding):
    amounts = {"a": ["1e40", "2"], "b": ["1e40"], "c": ["9e35"] * 3, "d": ["1.5", "NaN"], "e": ["NaN"]}
    lines = [(f"2016-01-01\t10:00\tRome\t{c}\t{x}\tCash",) for c, xs in amounts.items() for x in xs]
    got = dict(map(tuple, category_totals(spark.createDataFrame(lines, "line string"), rounding).collect()))
    assert got == {"a": 1e40, "b": 1e40, "c": 2.7e36, "d": 1.5 if rounding == "cents" else 1.0}


@pytest.mark.parametrize(("places", "rounding"), [(2, "cents"), (0, "whole_units")])
def test_exact_totals_of_any_doubles(spark, places, rounding):
    rng = random.Random(places)
    kinds = [lambda: rng.uniform(-200, 200), lambda: 0.5 + rng.randrange(99), lambda: rng.uniform(-1, 1) * 10.0 ** rng.randrange(309)]
    groups = {str(i): [rng.choice(kinds)() for _ in range(rng.randrange(1, 30))] for i in range(60)}
    groups |= {"cancels": [1e40, 1e24, -1e40], "all gone": [1.5e300, -1.5e300], "largest": [1.7976931348623157e308, -1e24, -0.01], "below": [-1e30, 0.25]}
    lines = [(f"2016-01-01\t10:00\tRome\t{c}\t{x!r}\tCash",) for c, xs in groups.items() for x in xs]
    got = dict(map(tuple, category_totals(spark.createDataFrame(lines, "line string"), rounding).collect()))
    with localcontext(prec=700):
        way = ROUND_HALF_UP if places else ROUND_DOWN
        assert got == {c: float(sum(Decimal(repr(x)).quantize(Decimal(10) ** -places, way) for x in xs)) for c, xs in groups.items()}


def test_stream_reads_a_table_of_part_files(spark, scratch):
    line = lambda c: f"2016-01-01\t10:00\tRome\t{c}\t2.5\tCash"
    rows = [("f", i, line("ab"[i % 2]), "\n", None) for i in range(30)]
    kinds = "file_name string, line_no long, line string, line_end string, received_at timestamp"
    spark.createDataFrame(rows, kinds).repartition(3).write.parquet(f"{scratch}/purchase_lines.parquet")
    assert sorted(map(tuple, category_sales_stream(spark, scratch).collect())) == [("a", 37.5), ("b", 37.5)]


def test_many_lines(spark):
    texts = spark.createDataFrame([(1, "é\n" * 200_000), (2, "a"), (3, ""), (4, None)], "doc_id long, text string")
    got = line_offsets(texts).selectExpr("count(*)", "max(byte_offset)").first()
    assert tuple(got) == (200_003, 600_000)


def test_nan_keys_form_one_group(spark):
    rows = spark.createDataFrame([(math.nan, 1), (math.nan, 2), (1.0, 3)], "key double, value long")
    got = reduce_groups(rows, "key", lambda key, values: [(key, sum(values))], "key double, value long")
    assert sorted(r.value for r in got.collect()) == [3, 3]
