"""Similar documents against a plain comparison of every pair."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm.near_copies import differences, near_copies, parity


def by_hand(rows, size, percent):
    def shingles(text):
        words = text.lower().split() if text else []
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [(i, shingles(text)) for i, text in rows]
    group = {i: i for i, _ in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, x) in enumerate(sets):
        for j, y in sets[:n]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return sorted((i, len(x), root(i)) for i, x in sets)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_matches_all_pairs(spark, size, percent):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two"), (6, "ONE  two")]
    for length in (4, 11, 25, 80, 300, 900):
        for _ in range(4):
            base = rng.choices(vocabulary, k=length)
            for _ in range(12):
                text = list(base)
                for _ in range(rng.choice([0, 0, 1, 1, 2, length // 30, length // 12])):
                    text[rng.randrange(length)] = rng.choice(vocabulary)
                rows.append((len(rows), " ".join(text)))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size, percent)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, size, percent)


def test_shared_template(spark):
    """Texts that share half of their words in one piece, and near copies of some of them, made up for the test."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(5000)]
    template = rng.choices(vocabulary, k=150)
    rows = []
    for i in range(150):
        text = template + rng.choices(vocabulary, k=150)
        rows.append((i, " ".join(text)))
        if i % 5 == 0:
            for at in rng.sample(range(300), 5):
                text[at] = "x"
            rows.append((1000 + i, " ".join(text)))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 5, 80)


@pytest.mark.parametrize(("common", "left", "right"), [(0, 0, 1), (60, 1, 9), (4000, 50, 200), (900, 0, 7000), (0, 5000, 5000)])
def test_sketches_bound_the_difference(common, left, right):
    items = np.random.default_rng(3).integers(0, 1 << 63, common + left + right, dtype=np.uint64)
    apart = differences(parity(items[: common + left]), parity(np.delete(items, slice(common, common + left))))
    # sets of very different sizes are told apart by size, so the sketch need only be as telling as the smaller one
    assert min(left + right, 2 * (common + min(left, right))) / 5 <= apart <= left + right


def test_odd_tables(spark):
    rows = [(7, "a b c d e f", 1), (7, "a b c d e f", 2), (None, "a b c d e f", 3), (None, None, 4), (3, "x y", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id int").withColumn("a", F.lit(1))
    got = near_copies(table)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        ["(7, 2, 7)", "(7, 2, 7)", "(None, 2, 7)", "(None, 0, None)", "(3, 1, 3)"]
    )
    assert near_copies(table.limit(0)).count() == 0
