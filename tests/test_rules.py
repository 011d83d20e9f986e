"""The Java string and number rules, on small hand-built rows with odd cases."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from helpers import line_table
from keyfold.functions.numbers import java_double, to_cents, whole_units
from keyfold.functions.text import java_split, java_trim, tokens
from keyfold.plans import dictionary, purchases, text

ACCEPTED = {
    "12.5": 12.5, " 12.5 ": 12.5, "+3.10": 3.1, "-4.99": -4.99, "7.": 7.0, ".99": 0.99, "1e2": 100.0,
    "12.5d": 12.5, "12.5F": 12.5, "0x1p3": 8.0, "0X1.8P1": 3.0, "NaN": math.nan, "-Infinity": -math.inf,
    "Infinity": math.inf, "\t5\x00": 5.0,
}
REJECTED = ["inf", "nan", "INFINITY", "1,50", "1 000.00", "$12.00", "12.50 EUR", "n/a", "", "12..5", "0x1p", "1e", "."]


def test_java_double(spark):
    texts = list(ACCEPTED) + REJECTED + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = dict(df.select("s", java_double("s").alias("d")).collect())
    for t, want in ACCEPTED.items():
        assert got[t] == want or (math.isnan(want) and math.isnan(got[t])), t
    for t in REJECTED + [None]:
        assert got[t] is None, t


def test_cents_and_whole_units(spark):
    vals = [2.675, 0.125, -0.125, 1.005, 12.99, -4.99, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select(to_cents("x").cast("string"), whole_units("x").cast("string")).collect()
    assert [tuple(r) for r in rows] == [
        ("2.68", "2"), ("0.13", "0"), ("-0.13", "0"), ("1.01", "1"), ("12.99", "12"), ("-4.99", "-4"), ("0.30", "0")
    ]


def test_java_split_and_trim(spark):
    cases = {
        "a,": ["a"], "a, ": ["a", " "], ",": [], ",,": [], "": [""], "a,,b": ["a", "", "b"],
        "a,,": ["a"], "go (he, she)": ["go (he", " she)"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", java_split("s", ",")).collect())
    assert got == cases
    trimmed = spark.createDataFrame([("\x00\x01 a\xa0 \x1f",)], "s string").select(java_trim("s")).first()[0]
    assert trimmed == "a\xa0"


def test_tokens(spark):
    df = spark.createDataFrame([("  oak\toak  Oak ",), ("",), ("oak, elm's\fash",), ("a\x0bb c\xa0d e　f",)], "s string")
    got = [r[0] for r in df.select(tokens("s")).collect()]
    assert got == [["oak", "oak", "Oak"], [], ["oak,", "elm's", "ash"], ["a\x0bb", "c\xa0d", "e　f"]]


# Register-log lines made up for the test, with every kind of damage.
PURCHASES = [
    "d\tt\ts\tTea\t10.75\tCash", "d\tt\ts\t Tea \t 2.5 ", "d\tt\ts\tTea\t-1.5\tCash\textra",
    "d\tt\ts\ttea\t1e2\tCash", "d\tt\ts\t\t3d\tCash",
    "d\tt\ts\tTea\t1,5\tCash", "d\tt\ts\tTea\tinf\tCash", "d\tt\ts\tTea\t", "d\tt\ts\tTea", "",
]


@pytest.fixture
def purchase_dir(scratch):
    files = {"landing/a.tsv": ["﻿" + PURCHASES[0]] + PURCHASES[1:5], "landing/b.tsv": PURCHASES[5:]}
    line_table(scratch, "purchase_lines", files, copies=2, with_received=True)
    return scratch


def test_sales_by_category(spark, purchase_dir):
    got = [tuple(r) for r in purchases.sales_by_category(spark, purchase_dir).collect()]
    assert_same_rows(got, [("", 3.0), ("Tea", 11.75), ("tea", 100.0)])


def test_sales_whole_units_and_cents(spark, purchase_dir):
    got = [tuple(r) for r in purchases.sales_whole_units(spark, purchase_dir).collect()]
    assert_same_rows(got, [("", 3.0), ("Tea", 11.0), ("tea", 100.0)])
    got = [tuple(r) for r in purchases.sales_by_category_cents(spark, purchase_dir).collect()]
    assert_same_rows(got, [("", 3.0), ("Tea", 11.75), ("tea", 100.0)])


def test_rejected_and_report(spark, purchase_dir):
    rejected = {(r.file_name, r.line_no): r.reason for r in purchases.rejected_purchase_lines(spark, purchase_dir).collect()}
    assert rejected == {
        ("landing/b.tsv", 1): "bad_amount", ("landing/b.tsv", 2): "bad_amount",
        ("landing/b.tsv", 3): "too_few_fields", ("landing/b.tsv", 4): "too_few_fields",
        ("landing/b.tsv", 5): "too_few_fields",
    }
    report = {r.file_name: tuple(r)[2:] for r in purchases.purchase_load_report(spark, purchase_dir).collect()}
    assert report == {"landing/a.tsv": (5, 5, 0, 0), "landing/b.tsv": (5, 0, 3, 2)}


def test_payment_needs_six_fields(spark, purchase_dir):
    got = [tuple(r) for r in purchases.sales_by_payment(spark, purchase_dir).collect()]
    assert_same_rows(got, [("Cash", 10.75 - 1.5 + 100.0 + 3.0)])


# Word-list lines made up for the test.
DICTIONARY = [
    "river\tFluss, Strom", " river \tfiume", "river\tfiume", "River\tRio", "# note", "# note",
    "tail\ta,,", "pad\ta, ", "gap\ta,,b", "gone\t,", "tabs\ta\tb", "paren\tgo (he, she)", "",
]


def test_merge_dictionary(spark, scratch):
    line_table(scratch, "dictionary_lines", {"dict/x/1.txt": DICTIONARY[:6], "dict/y/2.txt": DICTIONARY[6:]}, copies=3)
    got = [tuple(r) for r in dictionary.merge_dictionary(spark, scratch).collect()]
    assert_same_rows(got, [
        ("", "|"), ("# note", "||"), ("River", "|Rio"), ("gap", "||a|b"), ("pad", "||a"),
        ("paren", "|go (he|she)"), ("river", "|Fluss|Strom|fiume|fiume"), ("tabs", "|a\tb"), ("tail", "|a"),
    ])


def test_word_count_and_tokens(spark, scratch):
    lines = ["﻿  oak\toak  Oak ", "", "oak, elm's\fash", "a\x0bb c\xa0d"]
    line_table(scratch, "text_lines", {"corpus/a.txt": lines}, copies=2)
    got = [tuple(r) for r in text.word_count(spark, scratch).collect()]
    assert_same_rows(got, [("Oak", 1), ("a\x0bb", 1), ("ash", 1), ("c\xa0d", 1), ("elm's", 1), ("oak", 2), ("oak,", 1)])
    toks = [tuple(r) for r in text.explode_tokens(spark, scratch).where(F.col("line_no") == 1).collect()]
    assert sorted(toks) == [("corpus/a.txt", 1, 1, "oak"), ("corpus/a.txt", 1, 2, "oak"), ("corpus/a.txt", 1, 3, "Oak")]


def test_document_line_offsets(spark):
    docs = spark.createDataFrame(
        [(1, "ab\r\né\n\nlast\n"), (2, ""), (3, None)], "doc_id long, text string"
    )
    got = [tuple(r) for r in text.line_offsets(docs).collect()]
    assert sorted(got) == [(1, 0, "ab\r"), (1, 4, "é"), (1, 7, ""), (1, 8, "last"), (1, 13, ""), (2, 0, "")]


def test_data_folder_is_given():
    assert os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_concat_by_key_any_column_names(spark):
    from keyfold.operators.aggregates import concat_by_key

    df = spark.createDataFrame([("k", "b"), ("k", None), ("k", "a"), (None, "x"), ("k", "a")], "v string, n string")
    got = sorted((r[0] or "", r[1]) for r in concat_by_key(df, "v", "n").collect())
    assert got == [("", "|x"), ("k", "||a|a|b")]
