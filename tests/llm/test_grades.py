"""Counted quality rules against plain Python; held-out accuracy of the trained models."""

import random
import re

import pyarrow as pa

from keyfold.llm import words as w
from keyfold.llm.quality import COUNTS, judge_quality
from keyfold.llm.severity import judge_severity


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(often)


def test_counts(spark):
    rng = random.Random(4)
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "a"), (4, "é é é é\né é\né é\n"), (5, "x y z" * 900)]
    for i in range(6, 200):
        rows.append((i, "".join(rng.choice(["a", "B", "é#", "|", " ", " ", "\n", "\t", "日 "]) for _ in range(rng.randrange(90)))))
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(3)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = sorted(judge_quality(table, labels).collect())
    assert [tuple(r[c] for c in COUNTS) for r in got] == [by_hand(text) for _, text in rows]
    assert all(r.kept == (r.n_words >= 50 and r.n_repeat_words * 2 <= r.n_words) for r in got)
    assert judge_quality(table.limit(0), labels).count() == 0


def made_up_documents(spark):
    """Random words; every fifth text has made-up junk signs, every seventh made-up insults."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(800)]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=rng.randrange(60, 200))
        words = [word + "$$$" for word in words] if i % 5 == 0 else words
        for _ in range(4 if i % 7 == 0 else 0):
            words[rng.randrange(len(words))] = rng.choice(["dunderhead", "nitwit"])
        rows.append((i, " ".join(words), int(i % 5 > 0), int(i % 7 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table, table.filter("doc_id < 600").select("doc_id", "quality", "toxic")


def test_held_out_accuracy(spark):
    table, labels = made_up_documents(spark)
    unseen = table.filter("doc_id >= 600").select("doc_id", "quality", "toxic")
    good = judge_quality(table.drop("quality"), labels).join(unseen, "doc_id").selectExpr("avg(int(kept = (quality = 1)))")
    assert good.first()[0] > 0.97
    judged = judge_severity(table, labels)
    toxic = judged.withColumnRenamed("toxic", "found").join(unseen, "doc_id")
    assert toxic.selectExpr("avg(int(found = (toxic = 1)))").first()[0] > 0.97
    assert toxic.filter("severity < 0 or severity > 2 or grade not in (0, 1, 2)").count() == 0


def test_given_grades_stay(spark):
    """Made-up insults: one kind in texts of grade 1, another in those of grade 2."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(500)]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=100) + [["fine"], ["nitwit"] * 3, ["nitwit", "dunderhead"] * 5][i % 3]
        rows.append((i, " ".join(words), i % 3))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = judge_severity(table.drop("toxic"), table.filter("doc_id < 600")).filter("doc_id >= 600").collect()
    assert {r.grade for r in found} == {0, 1, 2} and all(0 <= r.severity <= 2 for r in found)
    assert sum(r.grade == r.doc_id % 3 for r in found) > 0.9 * len(found)


def test_inflected_insults(spark):
    """The made-up insults share a stem, and clean texts may hold that stem alone."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randrange(2, 9))) for _ in range(800)]
    rows = []
    for i in range(1200):
        words = rng.choices(vocabulary, k=rng.randrange(100, 300))
        for _ in range(3 if i % 8 == 0 else 0):
            words[rng.randrange(len(words))] = "gédabec" + "".join(rng.choices("abcdefg", k=3))
        if i % 8 == 1:
            words[0] = "gédabec"
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = judge_severity(table.drop("toxic"), table.filter("doc_id < 800").select("doc_id", "toxic")).filter("toxic and doc_id >= 800")
    found = {r.doc_id for r in found.collect()}
    assert len([i for i in found if i % 8 == 0]) >= 45 and len([i for i in found if i % 8]) <= 5


def test_beginnings():
    column = pa.array(["Gébcd gébcde", "", "ab géb", "日本語日本"])
    texts = next(w.slices(column))
    code, cuts = w.beginnings(texts, w.split(texts, w.PLAIN), 5)
    assert cuts.tolist() == [0, 2, 2, 2, 3] and code[0] == code[1] != code[2]


def test_severity_without_labels(spark):
    table = spark.createDataFrame([(None, "a"), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    assert [r.toxic for r in judge_severity(table, labels).collect()] == [None, None]
    assert judge_severity(table.limit(0), labels).count() == 0
