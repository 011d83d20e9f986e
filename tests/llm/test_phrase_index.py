"""Benchmark matches against a plain search at every place."""

import random
import re

from keyfold.llm.phrase_index import find_benchmarks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, size):
    out = []
    for doc, text in docs:
        mine, hit, found = words(text), set(), set()
        for item, phrase in items:
            own = words(phrase)
            for window in {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else ():
                for at in range(len(mine) - len(window) + 1):
                    if tuple(mine[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        out.append((doc, len(mine), len(hit), sorted(found)))
    return sorted(out)


def test_matches_plain_search(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(["the", "Of", "é1", "x", "and"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randrange(0, 14))) for i in range(30)] + [(99, None), (98, "."), (5, "x")]
    docs = [(0, None), (1, ""), (2, "x"), (3, "The the")]
    for i in range(4, 150):
        docs.append((i, text(rng.randrange(60)) + rng.choice(items)[1].__str__() + text(rng.randrange(9))))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    marks = spark.createDataFrame(items, "item_id int, text string")
    for size, at_once in ((4, 10_000), (10, 7)):
        got = find_benchmarks(table, marks, size=size, at_once=at_once).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.items) for r in got) == by_hand(docs, items, size)


def test_near_matches(spark):
    marks = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    docs = [(1, "one two three four"), (2, "zero one two big three four"), (3, "one three two four"), (4, "one two"), (5, "four three two one")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = find_benchmarks(docs, marks, size=4, slop=1).orderBy("doc_id").collect()
    assert [(r.n_hit, r.n_near > 0) for r in got] == [(4, False), (0, True), (0, True), (0, False), (0, False)]


def test_odd_tables(spark):
    marks = spark.createDataFrame([(None, "a b"), ("i", None), ("j", "a b"), ("j", "a b")], "item_id string, text string")
    docs = spark.createDataFrame([(None, "a b", 1), (7, "a b", 2), (7, "a b", 3)], "doc_id long, text string, items int")
    got = sorted((str(r.doc_id), r.n_hit, r.items) for r in find_benchmarks(docs, marks).collect())
    assert got == [("7", 2, ["j"]), ("7", 2, ["j"]), ("None", 2, ["j"])]
    assert [r.n_hit for r in find_benchmarks(docs, marks.limit(0)).collect()] == [0, 0, 0]
    assert find_benchmarks(docs.limit(0), marks).count() == 0
