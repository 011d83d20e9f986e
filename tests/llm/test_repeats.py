"""Removed repeats against a plain scan over all strings, and suffix order against sorted()."""

import random

import numpy as np
import pytest
from conftest import data_dir

from keyfold.llm.repeats import remove_repeats
from keyfold.llm.suffixes import same_as_next, suffix_order


def by_hand(rows, length):
    seen, out = {}, []
    for doc, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at : at + length], (doc, at)) != (doc, at):
                gone[at : at + length] = b"\x01" * length
        runs = [part for part in bytes(gone).split(b"\x00") if part]
        out.append((doc, len(runs), bytes(b for b, g in zip(data, gone) if not g)))
    return out


def made_up_texts():
    """Random letters with copies, shared passages, runs and periods, made up for the test."""
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [letters(n) for n in (30, 60, 95, 130, 400)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "x" * 300), (4, "ab" * 200 + "c"), (5, "from " * 60)]
    for i in range(6, 120):
        parts = [rng.choice([letters(rng.randrange(1, 150)), rng.choice(passages)]) for _ in range(rng.randrange(1, 7))]
        rows.append((i, "".join(parts)))
    return rows + [(i + 200, text) for i, text in rows[:40]]


@pytest.mark.parametrize(("length", "largest_group"), [(100, 50_000), (40, 50_000), (60, 1)])
def test_matches_plain_scan(spark, length, largest_group):
    rows = made_up_texts()
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = remove_repeats(table, length, largest_group).collect()
    assert sorted((r.doc_id, len(r.spans), bytes(r.kept)) for r in got) == by_hand(rows, length)


def test_short_periodic_runs(spark):
    """Words that repeat right after each other, up to a few bytes beyond the shortest repeat, made up for the test."""
    rng, rows = random.Random(8), []
    for size in range(101, 171):
        for period in (1, rng.randrange(2, 12), rng.randrange(12, 45), rng.randrange(45, 70)):
            word = "".join(rng.choices("abcdefghijk", k=period))
            before, after = ("".join(rng.choices("lmnopqrs", k=rng.randrange(150))) for _ in range(2))
            rows.append((len(rows), before + (word * size)[:size] + after))
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r.doc_id, len(r.spans), bytes(r.kept)) for r in got) == by_hand(rows, 100)


def test_shared_table(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"]).filter("doc_id is not null")
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    got = remove_repeats(docs).collect()
    assert sorted((r.doc_id, len(r.spans), bytes(r.kept)) for r in got) == by_hand(list(map(tuple, docs.collect())), 100)


def test_odd_tables(spark):
    text = "".join(random.Random(1).choices("abcdef", k=150))
    table = spark.createDataFrame([(5, text, 1), (5, text, 2), (None, text, 3), (None, None, 4)], "doc_id long, text string, gram int")
    got = sorted((str(r.doc_id), len(r.kept)) for r in remove_repeats(table).collect())
    assert got == [("5", 150), ("5", 150), ("None", 0), ("None", 0)]
    assert remove_repeats(table.limit(0)).count() == 0


def test_suffix_order():
    rng = np.random.default_rng(0)
    for letters in (1, 2, 4, 200):
        data = rng.integers(0, letters, 3000).astype(np.uint8)
        padded = np.concatenate([data, np.zeros(60, np.uint8)])
        wanted = np.zeros(len(padded), bool)
        wanted[:2900] = rng.random(2900) < 0.7
        raw, order = padded.tobytes(), suffix_order(padded, wanted, 40)
        assert sorted(order) == list(np.flatnonzero(wanted))
        strings = [raw[i : i + 40] for i in order]
        assert strings == sorted(strings)
        assert list(same_as_next(padded, order, 40)) == [a == b for a, b in zip(strings, strings[1:])]
