"""Glosses, spelling corrections and forecasts: hand-worked rows, and plain Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from helpers import line_table
from keyfold.plans import forecasts, glosses, vocabulary


def plain(token: str) -> str:
    kept = [i for i, c in enumerate(token) if unicodedata.category(c)[0] in "LMN"]
    return token[kept[0] : kept[-1] + 1].lower() if kept else ""


def lines(folder: str, name: str) -> dict[tuple[str, int], str]:
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=["file_name", "line_no", "line"]).to_pylist()
    return {(r["file_name"], r["line_no"]): r["line"].removeprefix("﻿") if r["line_no"] == 1 else r["line"] for r in rows}


def words(text: str) -> list[str]:
    return [plain(token) for token in re.findall(r"[^ \t\n\r\f]+", text)]


def plain_gloss(folder: str) -> list[tuple]:
    items = defaultdict(Counter)
    for (name, _), line in lines(folder, "dictionary_lines").items():
        head, _, rest = line.partition("\t")
        for item in rest.split(","):
            if item := item.strip("".join(map(chr, range(33)))):
                items[(name.split("/") + [None])[1], tuple(words(head))][item] += 1
    usual = {key: min(found, key=lambda item: (-found[item], item.encode())) for key, found in items.items() if key[1] and "" not in key[1]}
    most, out = max((len(head) for _, head in usual), default=0), []
    for (name, number), line in lines(folder, "text_lines").items():
        text = words(line)
        for language in {language for language, _ in usual}:
            at = 0
            while at < len(text):
                size = next((n for n in range(min(most, len(text) - at), 0, -1) if (language, tuple(text[at : at + n])) in usual), 0)
                if size:
                    out.append((name, number, language, at + 1, size, usual[language, tuple(text[at : at + size])]))
                at += size or 1
    return out


def plain_corrections(folder: str) -> list[tuple]:
    heads = {plain(line.partition("\t")[0]) for line in lines(folder, "dictionary_lines").values()}
    counts = Counter(w for line in lines(folder, "text_lines").values() for w in words(line) if any(unicodedata.category(c)[0] == "L" for c in w))
    known = {w: n for w, n in counts.items() if w in heads}
    letters, out = {c for w in known for c in w}, []
    for word, n in counts.items():
        if word in heads:
            continue
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        near = {a + b[1:] for a, b in cuts} | {a + b[1:2] + b[:1] + b[2:] for a, b in cuts}
        near |= {a + c + rest for a, b in cuts for c in letters for rest in (b, b[1:])}
        if found := [w for w in near if known.get(w, 0) > n]:
            best = min(found, key=lambda w: (-known[w], w.encode()))
            out.append((word, n, best, known[best]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan, version", [(glosses.gloss_text_files, plain_gloss), (vocabulary.spelling_corrections, plain_corrections)])
def test_whole_tables(spark, plan, version, folder):
    found, expected = [tuple(r) for r in plan(spark, data_dir(folder)).collect()], version(data_dir(folder))
    assert expected and sorted(found, key=str) == sorted(expected, key=str)


def test_gloss(spark, scratch):
    line_table(scratch, "text_lines", {"t": ["﻿The ICE cream, van!", "a b c d e", "ice - cream", "", "b c " * 3000]}, copies=2)
    entries = ["﻿ice cream\tEis, Eis, Gelato", "ice\tb,a", "van\t , ", "cream van\tWagen", "a b\t1", "b c d\t2", "c d e\t3", "d\t4", "-\tStrich"]
    line_table(scratch, "dictionary_lines", {"dict/en-x/1": entries, "dict/en-y/1": ["cream van\ty"], "z": ["ice\tz"]}, copies=2)
    found = {tuple(r) for r in glosses.gloss_text_files(spark, scratch).collect()}
    assert found == {
        ("t", 1, "en-x", 2, 2, "Eis"), ("t", 1, "en-y", 3, 2, "y"), ("t", 1, None, 2, 1, "z"),
        ("t", 2, "en-x", 1, 2, "1"), ("t", 2, "en-x", 3, 3, "3"), ("t", 3, "en-x", 1, 1, "a"), ("t", 3, None, 1, 1, "z"),
    }


def test_corrections(spark):
    counts = {"tree": 9, "three": 9, "there": 4, "tre": 1, "thre": 2, "tere": 1, "trees": 9, "etre": 1, "x": 1, "é": 2, "tr\U0001f600e": 1, "rteee": 1}
    known = spark.createDataFrame([(w,) for w in ("tree", "three", "there", "é", "never", "")], "word string")
    found = vocabulary.corrections(spark.createDataFrame(list(counts.items()), "word string, n long"), known)
    assert {tuple(r) for r in found.collect()} == {
        ("tre", 1, "tree", 9), ("thre", 2, "three", 9), ("tere", 1, "tree", 9), ("x", 1, "é", 2), ("tr\U0001f600e", 1, "tree", 9),
    }
    assert vocabulary.corrections(spark.createDataFrame([("a", 1)], "word string, n long"), known.limit(0)).collect() == []


def test_forecast(spark):
    end = dt.date(2017, 3, 5)
    day = lambda age: end - dt.timedelta(age)
    # bread sells on three weekdays and doubled ten weeks ago, tea always sells alike, milk is new
    bread = [("bread", day(age), (100.0 if age < 126 else 50.0) * (1 + age % 7)) for age in range(400) if age % 7 < 3]
    tea = [("tea", day(age), 7.0) for age in range(900)]
    sales = spark.createDataFrame([*bread, *tea, ("milk", day(0), 5.0)], "category string, day date, total double")
    found = {(r.category, (r.day - end).days): (r.expected, r.usual_error) for r in forecasts.forecast(sales).collect()}
    assert {ahead for name, ahead in found if name == "tea"} == set(range(1, 29)) and all(v == (7.0, 0.0) for (name, _), v in found.items() if name == "tea")
    for ahead in range(1, 29):
        weekday = -ahead % 7
        real = 100 * (1 + weekday) if weekday < 3 else 0
        assert abs(found["bread", ahead][0] - real) <= 0.02 * real
    assert {ahead: v for (name, ahead), v in found.items() if name == "milk"} == {7: (5.0, None), 14: (5.0, None), 21: (5.0, None), 28: (5.0, None)}
    assert forecasts.forecast(sales.limit(0)).collect() == []


def test_forecast_of_register_lines(spark, scratch):
    """Spellings count together; days that don't exist or lie after the landing are left out."""
    sold = [("2017-01-01", "Tea", "1.10"), ("2017-01-01", " tea", "2.20"), ("2017-01-01", "Tea", "0.1"), ("2071-01-01", "Tea", "9"), ("2017-02-30", "Tea", "9"), ("2017-01-01", "Tea", "NaN")]
    text = ["\t".join([day, "10:00", "Rome", category, amount, "Cash"]) for day, category, amount in sold]
    line_table(scratch, "purchase_lines", {"f": text}, copies=2, with_received=True)
    found = {tuple(r) for r in forecasts.category_sales_forecast(spark, scratch).collect()}
    assert found == {("Tea", dt.date(2017, 1, day), 3.4, None) for day in (8, 15, 22, 29)}
