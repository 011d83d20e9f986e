"""Token alignment against a plain version that compares all ranges; ids against the tokenizer libraries."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from conftest import data_dir

from keyfold.llm import alignment
from keyfold.llm.alignment import align_tokens
from keyfold.llm.tokens import ByteTokens, PieceTokens, tokenizer_file

ODD = [None, "", " ", "a", "  two  spaces ", "tab\tand\nline \n\n end", "é́ 日本語 \U0001f600", "▁ lower one eighth", "<s> </s> <|endoftext|> <0x41>",
       "a" * 5000, "word " * 3000, "don't 12,000.50", "\x00\x01", "  "]


def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def some_texts():
    rng = random.Random(4)
    words = ["the", "und", "Straße", "x1", "\n", "été,", "...", "", "", "日本", "internationalization"]
    return [t for t in ODD if t is not None] + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(300)]


def test_ids_are_those_of_the_libraries():
    first, second = libraries()
    texts = some_texts()
    wanted = [[e.ids for e in first.encode_batch(texts, add_special_tokens=False)], second.encode(texts)]
    for kind, name, lists in zip((ByteTokens, PieceTokens), ("byte_bpe_50k.json", "piece_bpe_32k.model"), wanted):
        with open(tokenizer_file(name), "rb") as file:
            ids, size = kind(file.read()).encode(pa.array(texts))
        assert ids.tolist() == [i for x in lists for i in x] and size.tolist() == list(map(len, lists))


def by_hand(texts):
    first, second = libraries()
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}

    def ranges(ids, spell):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(spell(i))))
        return out

    def spell_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    spell_a = lambda i: bytes(byte[c] for c in first.id_to_token(i))
    rows, linked = [], []
    for text in texts:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(map(spell, ids)) != f" {text}".encode() for spell, ids in ((spell_a, a), (spell_b, b)) if text):
            a = b = []
        a, b = ranges(a, spell_a), ranges(b, spell_b)
        ends, groups, start = sorted({x[2] for x in a} & {x[2] for x in b}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start < e <= end) for side in (a, b)))
            start = end
        linked.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(a) < 2000 else
                      [(i, j) for i, s, e in a for j, t, f in b[max(0, s // 5 - 3) : s // 5 + 4] if s < f and t < e])
        rows.append([len(a), len(b), len(groups), len(linked[-1]), sha256(";".join(groups).encode()).hexdigest() if a else ""])
    count = Counter(pair for links in linked for pair in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(*row, sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links)) for row, links in zip(rows, linked)]


@pytest.mark.parametrize("fan", [16, 2])
def test_matches_plain_alignment(spark, monkeypatch, fan):
    monkeypatch.setattr(alignment, "FAN", fan)
    texts = [None, *some_texts()]
    texts += texts[-5:]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    got = sorted(map(tuple, align_tokens(table.repartition(40 if fan == 2 else 2)).collect()))
    assert [r[1:] for r in got] == by_hand(texts)


def test_empty_table(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    assert align_tokens(docs.limit(0)).count() == 0
    assert align_tokens(docs).count() == docs.count()
