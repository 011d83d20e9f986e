"""Exact round trips, and best segmentations against all segmentations."""

import random

import pyarrow as pa
import pytest
from conftest import data_dir
from sentencepiece import SentencePieceProcessor

from keyfold.llm.jobs import piece_ids
from keyfold.llm.pieces import SPACE, Vocabulary, decode_pieces, default_model, encode_texts


def vocabulary(count):
    with open(default_model(), "rb") as file:
        return Vocabulary(file.read(), count)


def all_paths(known, text):
    def rest(end):
        if not end:
            yield 0.0, ()
        else:
            for _, start, score, piece in known.edges(text, end, [0.0] * end):
                for before, path in rest(start):
                    yield before + score, path + known.ids(text, start, piece)

    return dict((path, score) for score, path in rest(len(text)))


def test_best_of_all_segmentations():
    texts = ["a", "hello", "help", "the cat", "  two é", "aaa bb", "日本 x", "\x00a\n", "\U0001f600", " ", "x, y", None, "a b a"]
    rng = random.Random(2)
    texts += ["".join(rng.choice("thean o") for _ in range(rng.randrange(1, 11))) for _ in range(60)]
    for count in (1, 2, 5):
        known = vocabulary(count)
        for text, found in zip(texts, known.encode(pa.array(texts, pa.string()))[1]):
            paths = all_paths(known, SPACE + text.replace(" ", SPACE) if text else "")
            best = sorted(paths.values(), reverse=True)[:count]
            assert [score for score, _ in found] == pytest.approx(best), text
            ids = [tuple(path.tolist()) for _, path in found]
            assert len(set(ids)) == len(found) and [paths[path] for path in ids] == pytest.approx(best)


def test_long_words():
    texts = ["ab" * 3000, "x" * 50 + " the", "the " * 5]
    for text, ((score, ids), _) in zip(texts, vocabulary(2).encode(pa.array(texts))[1]):
        assert vocabulary(1).decode(ids.tolist()) == text


def test_round_trip(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "   ", "a", " a  b ", "\n\t\r\n", "word " * 5000, "x" * 3000]
    texts += ["".join(rng.choice("ab the é日🙂\n\t #<s>") for _ in range(rng.randrange(60))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "pieces long, text string").withColumnRenamed("pieces", "doc_id")
    encoded = encode_texts(table.selectExpr("*", "1 segmentations"))
    back = decode_pieces(encoded).collect()
    assert {r.doc_id: r.text for r in back} == {i: text or "" for i, text in enumerate(texts)}
    assert encode_texts(table.limit(0)).count() == 0


def test_ids_of_the_model(spark):
    texts = ["and the other thing", "  understanding and  misunderstanding, 1234 times ", "naïve 日本語 🙂\n", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = encode_texts(table).orderBy("doc_id").collect()
    source = SentencePieceProcessor(model_file=default_model())
    assert [r.pieces for r in rows] == [source.encode(text or "") for text in texts]
    assert source.id_to_piece(rows[0].pieces[0]) == "▁and"
    assert all(r.segmentations[0].score >= r.segmentations[-1].score for r in rows)
    assert [len(r.segmentations) for r in rows] == [2, 2, 2, 1, 1]


def test_frequent_pieces_score_best():
    known = vocabulary(1)
    assert [known.text[i] for i in known.encode(pa.array(["and the"]))[1][0][0][1]] == ["▁and", "▁the"]


def test_job_reads_its_ids_back(spark):
    assert piece_ids(spark, data_dir("odd")).filter("restored is not true").count() == 0


def test_only_ids_travel_to_the_decoder(spark):
    texts = spark.createDataFrame([(1, "a small  text"), (2, ""), (3, None)], "doc_id long, text string")
    back = decode_pieces(encode_texts(texts), name="decoded")
    assert [r.decoded for r in back.orderBy("doc_id").collect()] == ["a small  text", "", ""]
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
