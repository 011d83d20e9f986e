"""SentencePiece encoding and decoding, with the N best segmentations of each text.

A segmentation's score is the sum of its pieces' scores. A forward pass over the lattice of pieces finds the
best score up to every position. These scores are exact heuristics for an A* search from the end: a partial
path is ranked by its own score plus the best that can stand before it, so complete paths come out best first.

No piece holds a space after another character, so each word with the spaces before it is a lattice of its
own. The forward pass goes over all distinct words of some texts at once, a position at a time. It also tells
how much worse the next best way through each word is. A text's best segmentations differ in the words where
that costs least, so only those few are searched.

The model's own ids are returned too. A model that merges pairs (BPE) has no scores but the order of its
merges, most frequent first. There a piece's frequency is taken to be inversely proportional to its place in
that order, as word frequencies are, and its logarithm is the score. The merges themselves don't always give
the segmentation that scores best.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain
from math import inf, log
from operator import itemgetter
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm import words as w

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
LOOSE_SPACE = f"^ |  | $|{SPACE}"
#: Characters of texts whose words are looked up together, and of words that are searched alone.
SLICE_CHARS = 3 << 19
LONG_WORD = 40
BYTE_SCORE = -1e6
FILTER_BITS = 22
COST = itemgetter(0)
Path = tuple[float, tuple[int, ...]]
SEGMENTATIONS = T.ArrayType(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("pieces", T.ArrayType(T.IntegerType()))]))


class Found(NamedTuple):
    """For distinct words: all ids in a row, where each word's begin and how many it has, its score, and how
    much worse its second best segmentation is."""

    ids: np.ndarray
    start: np.ndarray
    size: np.ndarray
    score: np.ndarray
    gap: np.ndarray


def processor(model: bytes) -> SentencePieceProcessor:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def piece_scores(source: SentencePieceProcessor) -> list[float]:
    """The score of each piece: the model's own, or for a model that merges pairs one from the order of merges."""
    scores = [source.get_score(i) for i in range(source.get_piece_size())]
    try:
        source.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return [-log(1 + abs(score)) for score in scores]
    return scores


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Spelling:
    """The bytes of each piece of a SentencePiece model file, which is all that decoding needs."""

    def __init__(self, model: bytes) -> None:
        self.source = processor(model)
        self.spelled = [self._bytes(i) for i in range(self.source.get_piece_size())]

    def _bytes(self, piece: int) -> bytes:
        if self.source.is_control(piece) or self.source.is_unknown(piece):
            return b""
        text = self.source.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.source.is_byte(piece) else text.replace(SPACE, " ").encode()

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; control pieces are left out, broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


class Vocabulary(Spelling):
    """The pieces of a SentencePiece model file with byte fallback."""

    def __init__(self, model: bytes, count: int = 1) -> None:
        super().__init__(model)
        source = self.source
        ids = range(source.get_piece_size())
        self.text = [source.id_to_piece(i) for i in ids]
        self.bytes = {int(self.text[i][3:5], 16): i for i in ids if source.is_byte(i)}
        special = {i for i in ids if source.is_control(i) or source.is_unknown(i)}
        fallback = set(self.bytes.values())
        scores = piece_scores(source)
        pieces = {self.text[i]: (i, scores[i]) for i in ids if i not in special and i not in fallback}
        # every ending of a piece, so that a search can stop early; empty where it is no piece itself
        self.endings = {text[start:]: () for text in pieces for start in range(1, len(text))} | pieces
        self.count = count

        # a line break, say, is a single byte in most models
        pieces = {chr(value): (i, BYTE_SCORE) for value, i in self.bytes.items() if value < 0x80} | pieces
        self.longest = max(map(len, pieces))
        length = np.fromiter(map(len, pieces), np.int64)
        begin = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(begin, length)
        char = w.mix(_codes("".join(pieces)).astype(np.uint64) + np.uint64(1))
        code = np.add.reduceat(char * w.powers(w._BASE, self.longest)[place], begin)
        order = np.argsort(code)
        self.code, self.id, self.score = code[order], *(np.array(column)[order] for column in zip(*pieces.values()))
        self.slot = np.zeros(1 << FILTER_BITS, np.int32)  # one more than the place of a piece in `code`
        self.slot[self.code >> np.uint64(64 - FILTER_BITS)] = np.arange(1, len(code) + 1)
        self.single = np.zeros(0x110000, bool)
        self.single[[ord(text) for text in pieces if len(text) == 1]] = True

    def edges(self, word: str, end: int, ahead: list[float]) -> list[tuple[float, int, float, int | None]]:
        """Cost, start, score and id of every piece of `word` up to `end`; no id for a character in bytes.

        The cost counts the piece and the best score `ahead` of it.
        """
        get, found, start = self.endings.get, [], end - 1
        while start >= 0:
            piece = get(word[start:end])
            if piece is None:
                break
            if piece:
                number, score = piece
                found.append((-score - ahead[start], start, score, number))
            start -= 1
        if not found or found[0][1] != end - 1:
            score = len(word[end - 1].encode()) * BYTE_SCORE
            found.append((-score - ahead[end - 1], end - 1, score, None))
        return found

    def ids(self, word: str, start: int, piece: int | None) -> tuple[int, ...]:
        return (piece,) if piece is not None else tuple(self.bytes[b] for b in word[start].encode())

    def search(self, word: str, count: int) -> list[Path]:
        """The `count` best segmentations of a word: a forward pass, then A* from its end."""
        ahead, into = [0.0], []
        for end in range(1, len(word) + 1):
            # only the best `count` pieces into a position can be part of the best `count` paths
            into.append(heapq.nsmallest(count, self.edges(word, end, ahead), key=COST))
            ahead.append(-into[-1][0][0])
        end, done, ids, queue, out, order = len(word), 0.0, None, [], [], 0
        while True:
            while end:
                # the best piece comes first: nothing in the queue can be ahead of it
                best, *others = into[end - 1]
                for cost, start, score, piece in others:
                    order += 1
                    heapq.heappush(queue, (cost - done, order, start, done + score, (self.ids(word, start, piece), ids)))
                _, end, score, piece = best
                done, ids = done + score, (self.ids(word, end, piece), ids)
            path = []
            while ids:
                path.extend(ids[0])
                ids = ids[1]
            out.append((done, tuple(path)))
            if len(out) == count or not queue:
                return out
            _, _, end, done, ids = heapq.heappop(queue)

    def best(self, words: list[str]) -> Found:
        """The best segmentation of every word; long ones, and those with characters of several byte pieces, are searched alone."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        code = _codes("".join(words))
        begin = np.cumsum(length) - length
        alone = (np.add.reduceat(~self.single[code], begin, dtype=np.int64) > 0) | (length > LONG_WORD)
        order = np.flatnonzero(~alone)
        order = order[np.argsort(-length[order], kind="stable")]
        ids, size, score, gap = self._forward(code, begin[order], length[order])
        found = [np.zeros(len(words), kind) for kind in (np.int64, np.int64, float, float)]
        for column, values in zip(found, (np.cumsum(size) - size, size, score, gap)):
            column[order] = values
        more, total = [], len(ids)
        for at in np.flatnonzero(alone).tolist():
            paths = self.search(words[at], 2)
            for column, value in zip(found, (total, len(paths[0][1]), paths[0][0], paths[0][0] - paths[1][0] if len(paths) > 1 else inf)):
                column[at] = value
            more.append(paths[0][1])
            total += len(paths[0][1])
        return Found(np.concatenate([ids, np.fromiter(chain.from_iterable(more), np.int64)]), *found)

    def _forward(self, code: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids, their numbers, scores and gaps of words that come longest first, a position at a time."""
        n, last = len(begin), int(length[0]) if len(begin) else 0
        active = np.searchsorted(-length, -np.arange(last + 2), side="right")  # words that reach each position
        power, inverse = w.powers(w._BASE, last + 1), w.powers(w._INVERSE, last + 1)
        sums, ahead, taken, edges = [np.zeros(n, np.uint64)], [np.zeros(n)], [None], []
        for end in range(1, last + 1):
            here = active[end]
            char = w.mix(code[begin[:here] + end - 1].astype(np.uint64) + np.uint64(1))
            sums.append(sums[-1][:here] + char * power[end - 1])
            top, size, piece = np.full(here, -inf), np.zeros(here, np.int8), np.zeros(here, np.int64)
            for back in range(1, min(end, self.longest) + 1):
                part = (sums[end] - sums[end - back][:here]) * inverse[end - back]
                at = self.slot[part >> np.uint64(64 - FILTER_BITS)]
                row = np.flatnonzero(at)
                at, part = at[row] - 1, part[row]
                real = self.code[at] == part
                if not real.all():  # another piece has that slot, or it is none
                    other = np.flatnonzero(~real)
                    at[other] = np.minimum(np.searchsorted(self.code, part[other]), len(self.code) - 1)
                    real[other] = self.code[at[other]] == part[other]
                    row, at = row[real], at[real]
                score = self.score[at]
                total = ahead[end - back][row] + score
                edges.append((end, back, row, score))
                better = total > top[row]
                row = row[better]
                top[row], size[row], piece[row] = total[better], back, self.id[at[better]]
            ahead.append(top)
            taken.append((size, piece))

        behind = [np.full(active[end], -inf) for end in range(last + 1)]
        on = [np.zeros(active[end], bool) for end in range(last + 1)]
        score, second = np.zeros(n), np.full(n, -inf)
        for end in range(1, last + 1):
            ends = slice(active[end + 1], active[end])
            behind[end][ends], on[end][ends], score[ends] = 0, True, ahead[end][ends]
        for end, back, row, value in reversed(edges):
            chosen = on[end][row] & (taken[end][0][row] == back)
            on[end - back][row[chosen]] = True
            rest = behind[end][row] + value
            behind[end - back][row] = np.maximum(behind[end - back][row], rest)
            other = ~chosen
            second[row[other]] = np.maximum(second[row[other]], (ahead[end - back][row] + rest)[other])

        size = np.zeros(n, np.int64)
        for end in range(1, last + 1):
            size[: active[end]] += on[end]
        place = np.cumsum(size) - size
        ids = np.zeros(size.sum(), np.int64)
        for end in range(1, last + 1):
            row = np.flatnonzero(on[end])
            ids[place[row]] = taken[end][1][row]
            place[row] += 1
        return ids, size, score, score - second

    def own_ids(self, words: list[str]) -> Found:
        """What the model itself gives for every word."""
        ids = self.source.encode([word[1:].replace(SPACE, " ") for word in words], num_threads=1)
        ids = [found or [self.source.piece_to_id(SPACE)] for found in ids]  # only a single space gives none
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return Found(np.fromiter(chain.from_iterable(ids), np.int64, size.sum()), np.cumsum(size) - size, size, size, size)

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[list[tuple[float, np.ndarray]]]]:
        """The model's own ids of each whole text, and its `count` best segmentations, best first."""
        own, best = [np.zeros(0, np.int64)] * len(texts), [[(0.0, np.zeros(0, np.int64))]] * len(texts)
        texts = texts.fill_null("")
        there = pa.compute.greater(pa.compute.binary_length(texts), 0)
        loose = pa.compute.match_substring_regex(texts, LOOSE_SPACE)
        for by_hand, group in ((False, pa.compute.and_not(there, loose)), (True, pa.compute.and_(there, loose))):
            rows = np.flatnonzero(group.to_numpy(zero_copy_only=False)).tolist()
            if not rows:
                continue
            if by_hand:
                split = [WORD.findall(SPACE + text.replace(" ", SPACE)) for text in texts.filter(group).to_pylist()]
                cuts = np.cumsum([0, *map(len, split)])
                words = pa.array(list(chain.from_iterable(split)), pa.string()).dictionary_encode()
                known = words.dictionary.to_pylist()
            else:
                split = pa.compute.split_pattern(texts.filter(group), " ")
                cuts = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(split).to_numpy())])
                words = split.flatten().dictionary_encode()
                known = [SPACE + word for word in words.dictionary.to_pylist()]
            for row, ids, paths in zip(rows, *self._encode(known, words.indices.to_numpy(), cuts)):
                own[row], best[row] = ids, paths
        return own, best

    def _encode(self, words: list[str], at: np.ndarray, cuts: np.ndarray) -> tuple[list[np.ndarray], list[list[tuple[float, np.ndarray]]]]:
        """The same for texts that consist of the words `at`, from one of the `cuts` to the next."""
        own, own_end = _spread(self.own_ids(words), at)
        best = self.best(words)
        ids, end = _spread(best, at)
        gap, score = best.gap[at], np.concatenate([[0], np.cumsum(best.score[at])])
        searched: dict[int, list[Path]] = {}
        out = []
        for first, last in zip(cuts.tolist(), cuts[1:].tolist()):
            # other segmentations change the words in which that costs least
            near = gap[first:last]
            change = np.argpartition(near, self.count - 2)[: self.count - 1] if 1 < self.count <= len(near) else np.arange(len(near) if self.count > 1 else 0)
            found: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
            change = sorted(first + i for i in change.tolist() if near[i] < inf)
            ways = []
            for word in change:
                if at[word] not in searched:
                    searched[at[word]] = self.search(words[at[word]], self.count)
                ways.append(searched[at[word]])
                grown = [(cost + ways[-1][0][0] - value, (*taken, k)) for cost, taken in found for k, (value, _) in enumerate(ways[-1])]
                found = heapq.nsmallest(self.count, grown, key=COST)
            paths = []
            for cost, taken in found:
                parts, start = [], end[first]
                for word, way, k in zip(change, ways, taken):
                    parts += ids[start : end[word]], np.array(way[k][1], np.int64)
                    start = end[word + 1]
                paths.append((score[last] - score[first] - cost, np.concatenate([*parts, ids[start : end[last]]])))
            out.append(paths)
        return [own[own_end[a] : own_end[b]] for a, b in zip(cuts, cuts[1:])], out


def _spread(found: Found, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of words `at` in a row, and where each word's begin, with the end of the last."""
    size = found.size[at]
    end = np.concatenate([[0], np.cumsum(size)])
    return found.ids[np.repeat(found.start[at] - end[:-1], size) + np.arange(end[-1])], end


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int64), *arrays]).astype(np.int32)))


def _rows(lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The ids of each row, a row at a time."""
    ids, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    for there, start, stop in zip(lists.is_valid().to_numpy(zero_copy_only=False), bounds, bounds[1:]):
        yield ids[start:stop] if there else None


def encode_texts(docs: DataFrame, model: str | None = None, count: int = 2) -> DataFrame:
    """The rows of `docs` with `segmentations` and `pieces`.

    `segmentations` has score and ids of the best `count` segmentations of `text`, best first; fewer if a text
    has no more. Where some score the same, any of them come first. `pieces` has the ids that the model's own
    encoder gives. `model` is the path of a SentencePiece model file on the driver (a file of the
    folder TOKENIZER_DIR by default). Null and empty texts have one empty segmentation with score 0. Repeated
    rows stay. Existing columns of those names are replaced.
    """
    with open(model or default_model(), "rb") as file:
        content = file.read()
    docs = docs.drop("pieces", "segmentations")
    at = docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(content, count)
        for batch in batches:
            ends = np.cumsum(pa.compute.utf8_length(batch.column(at).fill_null("")).to_numpy().astype(np.int64))
            start = 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_CHARS)))
                part = batch.slice(start, stop - start)
                own, found = vocabulary.encode(part.column(at))
                paths = list(chain.from_iterable(found))
                fields = pa.array([score for score, _ in paths], pa.float64()), _lists([ids for _, ids in paths])
                bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                best = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["score", "pieces"]))
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(own), best], [*part.schema.names, "pieces", "segmentations"])
                start = stop

    added = [T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("segmentations", SEGMENTATIONS)]
    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *added]))


def decode_pieces(encoded: DataFrame, model: str | None = None, name: str = "text") -> DataFrame:
    """The rows of `encoded` with a text read back from `pieces`, as column `name`; null pieces give a null text."""
    with open(model or default_model(), "rb") as file:
        content = file.read()

    # only the ids travel to Python, not the texts and segmentations beside them
    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelling = Spelling(content)
        for pieces in columns:
            yield pa.array((None if ids is None else spelling.decode(ids.tolist()) for ids in _rows(pieces)), pa.string())

    return encoded.drop(name).withColumn(name, decode("pieces"))
