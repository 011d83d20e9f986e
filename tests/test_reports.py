"""Sales reports and vocabulary plans on hand-worked lines, made up for these tests."""

from __future__ import annotations

import datetime as dt
from math import log

from helpers import line_table
from keyfold.plans import sales_reports, vocabulary


def sold(spark, folder, rows, files=None):
    """A register-log table from `(day, category, amount, payment, landed on)`, every line delivered twice."""
    lines = [(f"f{i}", 1, "\t".join([day, "10:00", "Rome", category, amount, *([payment] if payment is not None else [])]), "\n",
              dt.datetime(2017, 1, landed, 23, 59, 59, tzinfo=dt.timezone.utc)) for i, (day, category, amount, payment, landed) in enumerate(rows)]
    kinds = "file_name string, line_no long, line string, line_end string, received_at timestamp"
    spark.createDataFrame(lines * 2, kinds).write.parquet(f"{folder}/purchase_lines.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_restatements(spark, scratch):
    folder = sold(spark, scratch, [
        ("d1", "a", "0.1", "x", 2), ("d1", "a", "0.2", "x", 2), (" d1", "a", "-1", "x", 5), ("d1", "a", "1e30", "x", 7), ("d1", "a", "-1e30", "x", 8),
        ("d1", "a", "NaN", "x", 9), ("d2", "a", "2.675", "x", 9), ("d2", "a", "two", "x", 9),
    ])
    day = lambda n: dt.date(2017, 1, n)
    assert rows(sales_reports.daily_sales_restatements(spark, folder)) == [
        ("d1", day(2), 0.3, 0.3), ("d1", day(5), -1.0, -0.7), ("d1", day(7), 1e30, 1e30), ("d1", day(8), -1e30, -0.7), ("d2", day(9), 2.68, 2.68),
    ]


def test_payment_mix(spark, scratch):
    folder = sold(spark, scratch, [
        ("d1", "a", "30", "Cash", 1), ("d1", "a", "-10", "Card ", 1), ("d1", "b", "20", None, 1), ("d2", "a", "5", "Cash", 1), ("d2", "a", "-5", "Card", 1),
    ])
    assert rows(sales_reports.payment_mix_by_day(spark, folder)) == sorted([
        ("d1", "Cash", 30.0, 0.75), ("d1", "Card", -10.0, -0.25), ("d1", None, 20.0, 0.5), ("d2", "Cash", 5.0, None), ("d2", "Card", -5.0, None),
    ], key=str)


def test_missing_decimal_points(spark, scratch):
    amounts = {"a": ["0.07", "-0.07", "0.05", "7", "-6.99", "7.001"], "even": ["1", "2", "100", "200"], "zero": ["0", "0", "500"], "huge": ["1e30", "-1e33", "1e30"]}
    folder = sold(spark, scratch, [("d", c, x, "Cash", 1) for c, xs in amounts.items() for x in xs])
    got = [r[2:] for r in rows(sales_reports.missing_decimal_points(spark, folder))]
    # half of a's six sizes are 0.07 or less, half of the even ones 2 or less
    assert sorted(got) == [("a", 7.0, 0.07), ("a", 7.001, 0.07), ("even", 200.0, 2.0), ("huge", -1e33, 1e30)]


def test_spelling_map(spark, scratch):
    names = ["Tea", "Tea", "TEA", " tea ", "tea\u00a0", "tea", "Café", "CAFÉ", "cafe", ""]
    folder = sold(spark, scratch, [("d", c, "NaN", "Cash", 1) for c in names])
    assert rows(sales_reports.category_spelling_map(spark, folder)) == sorted([
        ("Tea", "Tea", 2), ("TEA", "Tea", 1), ("tea", "Tea", 2), ("tea\u00a0", "Tea", 1), ("Café", "CAFÉ", 1), ("CAFÉ", "CAFÉ", 1), ("cafe", "cafe", 1), ("", "", 1),
    ], key=str)


def test_search_index(spark, scratch):
    files = {"one": ["﻿a b", "a a"], "two": ["a c"], "empty": [""], "three": ["c b a"]}
    line_table(scratch, "text_lines", files, copies=2)
    index = vocabulary.corpus_search_index(spark, scratch)
    weights = {(r.word, r.file_name): (r.n, round(r.weight, 9)) for r in index.collect()}
    assert weights == {
        (word, name): (n, round(n * log(4 / holders), 9))
        for word, holders, held in [("a", 3, {"one": 3, "two": 1, "three": 1}), ("b", 2, {"one": 1, "three": 1}), ("c", 2, {"two": 1, "three": 1})]
        for name, n in held.items()
    }
    best = vocabulary.search(index, ["a", "b", "none"], 2).collect()
    assert [(r.file_name, r.n_words) for r in best] == [("one", 2), ("three", 2)]
    everywhere = vocabulary.search_index(spark.createDataFrame([("x", "w"), ("y", "w w")], "file_name string, line string"))
    assert rows(everywhere) == [("w", "x", 1, 0.0), ("w", "y", 2, 0.0)]


def test_next_words(spark):
    lines = spark.createDataFrame([("a a a",), ("a b",), ("b",), ("",), ("c\tb",)], "line string")
    assert rows(vocabulary.next_words(lines)) == [("a", "a", 2, 2 / 3), ("a", "b", 1, 1 / 3), ("c", "b", 1, 1.0)]


def test_missing_headwords(spark, scratch):
    line_table(scratch, "text_lines", {"t": ["﻿«Oak's» oak, OAK! 12 -- x2", "ΟΔΟΣ οδος ice cream Straße", "..." * 30_000 + "é" + "." * 90_000]})
    line_table(scratch, "dictionary_lines", {"d": ["﻿(Oak)\tEiche", "ice cream\tEis", "# x2 #", "straße,\t"]}, copies=2)
    assert rows(vocabulary.missing_headwords(spark, scratch)) == sorted(
        [("oak's", 1), ("οδος", 2), ("ice", 1), ("cream", 1), ("é", 1)], key=str
    )


def landed(spark, folder, lines):
    """A register-log table from `(file, day, time, store, amount)`, every line delivered twice."""
    landing = dt.datetime(2017, 1, 2, tzinfo=dt.timezone.utc)
    lines = [(file, i, "\t".join([day, time, store, "tea", amount]), "\n", landing) for i, (file, day, time, store, amount) in enumerate(lines, 2)]
    kinds = "file_name string, line_no long, line string, line_end string, received_at timestamp"
    spark.createDataFrame(lines * 2, kinds).write.parquet(f"{folder}/purchase_lines.parquet")
    return folder


def test_like_for_like(spark, scratch):
    sales = [("2016-02-01", "Rome", "0.1"), ("2016-02-29", " Rome", "0.2"), ("2017-02-03", "Rome", "0.6"), ("2017-02-03", "Oslo", "9"), ("2016-02-30", "Oslo", "9"),
             ("2017-02-1", "Rome", "9"), ("2016-12-31", "Oslo", "0"), ("2017-12-01", "Oslo", "1e30"), ("2016-02-01", "Bern", "1"), ("2017-02-01", "Bern", "NaN"),
             ("2017-12-01", "Bern", "3"), ("2016-12-01", "Bern", "0"), ("2017-12-02", "Oslo", "-1e30")]
    folder = landed(spark, scratch, [("f", day, "10:00", store, amount) for day, store, amount in sales])
    assert rows(sales_reports.like_for_like_sales(spark, folder)) == [("2017-02", 1, 0.6, 0.3, 2.0), ("2017-12", 2, 3.0, 0.0, None)]


def test_missing_store_days(spark, scratch):
    files = ["landing/2017-02-27/Rome-1.txt", "landing/2017-03-02/Rome-1.txt", "landing/2017-03-02/Rome-2.txt", "landing/2017-02-28/Oslo-East-1.txt",
             "landing/2017-03-04/Bern-1", "landing/2017-02-30/Rome-1", "landing/2017-03-09/-1", "landing/2017-03-09/a/b-1", "old/landing/2017-03-09/Rome-1"]
    folder = landed(spark, scratch, [(file, "2017-03-01", "10:00", "Rome", "1") for file in files])
    assert rows(sales_reports.missing_store_days(spark, folder)) == [
        ("Oslo", dt.date(2017, 3, 1), dt.date(2017, 3, 4), 4), ("Rome", dt.date(2017, 2, 28), dt.date(2017, 3, 1), 2), ("Rome", dt.date(2017, 3, 3), dt.date(2017, 3, 4), 2),
    ]


def test_refunds_without_sale(spark, scratch):
    steps = [("09:00", "-5"), ("10:00", "5"), ("10:00", "-5.0"), ("11:00", "-5"), ("12:00", "5"), ("12:30", "5"), ("13:00", "-5"), ("14:00", "-5"), ("15:00", "-5"),
             ("15:00", "-7"), ("16:00", "7"), ("17:00", "-Infinity"), ("18:00", "-0")]
    folder = landed(spark, scratch, [("f", "d", time, "Rome", amount) for time, amount in steps] + [("f", "d", "08:00", "Oslo", "7")])
    # the lines are numbered from 2
    assert [r[1] for r in sorted(sales_reports.refunds_without_sale(spark, folder).collect())] == [2, 5, 10, 11]
