"""Secrets and personal data in made-up texts; all credentials and people here are invented."""

import random
import re

from pyspark.sql import functions as F

from keyfold.llm.places import sums_before
from keyfold.llm.secret_scan import find_candidates, redact_secrets, scan_secrets
from keyfold.llm.surrogates import HINT, MEN, TITLE, WOMEN, permuted, replace_personal_data


def made_up_rows():
    rng = random.Random(3)
    rows, secrets = [], {}
    for i in range(300):
        words = ["".join(rng.choices("abcdeft", k=rng.randrange(2, 20))) for _ in range(30)]
        if i % 6 == 0:
            secrets[i] = "".join(rng.choices("0123456789abcdef", k=40))
            words.insert(rng.randrange(30), f'token = "{secrets[i]}"')
        if i % 5 == 0:
            words.insert(3, "".join(rng.choices("0123456789", k=16)))
        rows.append((i, " ".join(words), "src1"))
    return rows + [(900, None, None), (901, "", "x"), (None, "a" * 5000, "x")], secrets


def test_secrets(spark):
    rows, secrets = made_up_rows()
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("findings", F.lit(1))
    found = scan_secrets(table).select("doc_id", "text", F.inline("findings").alias("found", "start", "p", "is_secret"))
    found = found.collect()
    assert all(r.text[r.start : r.start + len(r.found)] == r.found for r in found)
    assert {r.doc_id: r.found for r in found if r.is_secret} == secrets
    clean = redact_secrets(table)
    assert clean.columns == table.columns
    for row in clean.collect():
        before = next(text for i, text, _ in rows if i == row.doc_id)
        assert row.text == (before.replace(secrets[row.doc_id], "<SECRET>") if row.doc_id in secrets else before)
    assert redact_secrets(table.limit(0)).count() == 0


def test_keys_without_a_name(spark):
    """All keys are made up."""
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=n))
    keys = ["AKIA" + some(16), "ghp_" + some(36), f"eyJ{some(20)}.eyJ{some(30)}.{some(43)}"]
    rows = made_up_rows()[0] + [(1000 + i, f"use Bearer {key} from now on") for i, key in enumerate(keys)]
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact_secrets(table).filter("doc_id >= 1000").collect()}
    assert clean == {1000 + i: "use Bearer <SECRET> from now on" for i in range(3)}
    # with a sample that holds none of them
    assert redact_secrets(table, sample=1).filter("doc_id >= 1000 and text like '%<SECRET>%'").count() == 3


def test_dictionary_of_all_documents(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("keyfold.llm.secret_scan.find_candidates", lambda docs, words: seen.append(words) or find_candidates(docs, words))
    scan_secrets(spark.createDataFrame([(i, f"word{'abcdef'[i]}") for i in range(6)], "doc_id long, text string"), sample=1)
    assert seen[-1] == [f"word{c}" for c in "abcdef"]


def test_harmless_words(spark):
    """Only whole words beside the made-up token count, and those of addresses don't."""
    token = "0123456789abcdef0123"
    cases = {
        f"edshat latest token = {token} ": 0, f"a.b@mail6.example.com token = {token} www.example.org": 0,
        f"x{'y' * 20} contest token = {token} {'z ' * 18}shadow": 0, f"example token = {token}": 1, f"token = {token} (test)": 1,
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    rows = find_candidates(table, ["the"]).orderBy("doc_id").collect()
    assert [r.candidates[-1].features[6] for r in rows] == list(cases.values())


def test_surrogates(spark):
    texts = [
        "mail ción.9@mail7.example.com, or +1 (017) 555-7713 or 10.0.255.1. Card 4111111111111111!! 4111 1111 1111 1112",
        "+1 (017) 555-7713 and 10.0.255.1 again: ción.9@mail7.example.com$$$",
        "Mrs Anna Weber met Mr Weber and Frau Berta Adler; госпожа Анна Седых.", "nothing 1.2 here 12", "", None,
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("entities", F.lit(0))
    rows = replace_personal_data(table, "key").orderBy("doc_id").collect()
    assert [[e.type for e in r.entities or []] for r in rows] == [
        ["mail", "phone", "ip", "card", "card"], ["phone", "ip", "mail"], ["name"] * 4, [], [], []]
    assert [r.text for r in rows[3:]] == texts[3:]
    first, second = ({e.type: e.surrogate for e in r.entities} for r in rows[:2])
    assert all(first[k] == second[k] for k in ("mail", "phone", "ip"))
    assert all(r.text[e.start : e.start + len(e.surrogate)] == e.surrogate for r in rows[:3] for e in r.entities)
    assert not re.search("9@mail7|555-7713|10.0.255.1|1111 1111", rows[0].text + rows[1].text)
    assert re.fullmatch(r"\\+1 \\(\\d{3}\\) \\d{3}-\\d{4}".replace("\\\\", "\\"), first["phone"])
    luhn = lambda n: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(n))) % 10
    cards = [e.surrogate.replace(" ", "") for e in rows[0].entities if e.type == "card"]
    assert [luhn(c) == 0 for c in cards] == [True, False]
    anna, weber, berta, cyrillic = (e.surrogate for e in rows[2].entities)
    assert anna.split()[1] == weber and len({*anna.split(), *berta.split()}) == 4 and re.match("[А-Я]", cyrillic)
    assert replace_personal_data(table.limit(0), "key").count() == 0


def test_names_and_numbers_in_plain_text(spark):
    """People and numbers are made up."""
    texts = ["John Smith called Dr Weber at (030) 123 4567.", "Mrs Anna Weber came. Later Weber left, and Anna's bag stayed.",
             "Call 555-123-4567 or 030/1234567 on 2020-10-12."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = replace_personal_data(table, "key").orderBy("doc_id").collect()
    assert [[e.type for e in r.entities] for r in rows] == [["name", "name", "phone"], ["name"] * 3, ["phone"] * 2]
    assert not re.search("John|Smith|Weber|Anna|123.?4567", " ".join(r.text for r in rows))
    assert all(r.text[e.start : e.start + len(e.surrogate)] == e.surrogate for r in rows for e in r.entities)
    first, family = rows[1].entities[0].surrogate.split()
    assert rows[1].text == f"Mrs {first} {family} came. Later {family} left, and {first}'s bag stayed."
    assert rows[2].text.endswith(" on 2020-10-12.")


def test_names_across_documents(spark):
    """One person keeps one surrogate everywhere, and different people never share one. All are made up."""
    rng = random.Random(9)
    families = sorted({"".join(rng.choice(part) for part in ("BDFGKLM", "aeiou", "lmnrst", "aeiou", "cdhklrs")) for _ in range(400)})
    texts = [f"Mr {name} came." for name in families] + [f"Then Mrs {name} left." for name in families]
    texts += ["Anna Weber", "Mrs Anna Weber", "Weber met nobody, said Dr Weber"]
    texts += ["Rajesh Kumar wrote to Li Wei.", "My name is Tuva Brekke.", "Dr Նարեկ came", "Κα Μαρία, signed Νίκος Παππάς"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r.text for r in replace_personal_data(table, "key").orderBy("doc_id").collect()]
    n = len(families)
    new = [text.split()[1] for text in rows[:n]]
    assert len(set(new)) == n and [text.split()[2] for text in rows[n : 2 * n]] == new
    first, family = rows[2 * n].split()
    assert rows[2 * n + 1 : 2 * n + 3] == [f"Mrs {first} {family}", f"{family} met nobody, said Dr {family}"]
    assert first.endswith("a") and family.endswith("er")
    assert not re.search("Rajesh|Kumar|Li |Wei|Tuva|Brekke|Նարեկ|Νίκος|Παππάς", " ".join(rows[2 * n + 3 :]))


def test_sums_before(spark):
    sizes = [None, 0, 1, 255, 256, 257, 1000]
    table = spark.createDataFrame([(n, None if n is None else list(range(n))) for n in sizes], "n int, v array<int>")
    for row in table.select("v", sums_before(F.col("v")).alias("sums")).collect():
        assert row.sums == (None if row.v is None else [sum(row.v[:i]) for i in range(len(row.v))])


def test_permutation_has_no_collisions(spark):
    numbers = spark.range(0, 10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("n"))
    assert numbers.select(permuted(F.col("n"), F.lit("k")).alias("m")).filter("m rlike '^[0-9]{4}$'").distinct().count() == 10_000


def test_texts_are_searched_for_names_only_where_one_may_begin(spark):
    begins = re.search(r"\(\?=\[.*?\]\)", HINT)[0]
    titles = re.sub(r"[?]|\\.*", "", TITLE.removeprefix("(?:").rpartition(")")[0]).split("|")
    words = [*titles, *WOMEN.split("|"), *MEN.split("|")]
    texts = spark.createDataFrame([(f"so {w} Xx",) for w in words] + [("my name is Xx Yy",), ("no one here",), ("",), (None,)], "text string")
    found = [tuple(r) for r in texts.select(F.col("text").rlike(HINT), F.col("text").rlike(f"so {begins}")).collect()]
    assert found == [(True, True)] * len(words) + [(True, False), (False, False), (False, False), (None, None)]
