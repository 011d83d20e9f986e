"""Finding benchmark text in training text with a positional inverted index.

The index is split by documents: each row holds, for some whole documents, every occurrence of every
indexed word as a place in their joint word sequence. A phrase is looked up from its rarest word: the
places of that word, moved by its offset in the phrase, are intersected with those of the next rarest
word, and so on. Each index row answers alone, so nothing is shuffled and no word is too frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm import words as w
from keyfold.llm.components import saved

BLOCK_BYTES = 8 << 20
GAP = 64
FILTER_BITS = 1 << 22
INDEX = "doc_ids binary, no_ids binary, starts binary, n_words binary, terms binary, bounds binary, places binary"
FOUND = "row long, at long, doc_id long, n_words long, n_near long, spans array<struct<start long, stop long>>, items array<string>"


def word_filter(phrases: np.ndarray) -> np.ndarray:
    """A bit map, of the same size whatever the phrases, in which each of their words has its bit set."""
    bits = np.zeros(FILTER_BITS, bool)
    bits[phrases.ravel() & np.uint64(FILTER_BITS - 1)] = True
    return np.packbits(bits)


def _index(batches: Iterator[pa.RecordBatch], indexed: np.ndarray) -> Iterator[pa.RecordBatch]:
    bits = np.unpackbits(indexed).astype(bool)
    for batch in batches:
        for texts in w.slices(batch.column(1), BLOCK_BYTES):
            count, code, place, base = [], [], [], 0
            starts = []
            column = batch.column(1).slice(texts.first, len(texts))
            for part in w.slices(column):
                found = w.split(part, w.PLAIN)
                size = np.diff(found.cuts)
                start = base + np.cumsum(size + GAP) - size - GAP
                known = np.flatnonzero(bits[found.hash & np.uint64(FILTER_BITS - 1)])
                text = np.searchsorted(found.cuts, known, side="right") - 1
                code.append(found.hash[known])
                place.append((known - found.cuts[text] + start[text]).astype(np.int32))
                count.append(size)
                starts.append(start)
                base = int(start[-1] + size[-1] + GAP)
            code, place = np.concatenate(code), np.concatenate(place)
            order = np.argsort(code, kind="stable")
            code, place = code[order], place[order]
            terms, bounds = np.unique(code, return_index=True)
            ids = batch.column(0).slice(texts.first, len(texts))
            columns = [
                ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False),
                np.concatenate(starts).astype(np.int64), np.concatenate(count).astype(np.int64),
                terms, np.append(bounds, len(code)).astype(np.int64), place,
            ]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                             [field.split()[0] for field in INDEX.split(", ")])


def build_index(docs: DataFrame, indexed: np.ndarray) -> DataFrame:
    """The positional index of `docs(doc_id, text)` for the words in the filter `indexed`."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(lambda rows: _index(rows, indexed), INDEX)


def look_up(terms: np.ndarray, bounds: np.ndarray, places: np.ndarray, phrases: np.ndarray, slop: int) -> tuple:
    """Phrase number, place and exactness of every match in one index row.

    `phrases` has a row of word hashes for each phrase, zero after its last word. A match has each word
    within `slop` places of where the phrase would have it, counted from its rarest word.
    """
    used = phrases != 0
    term = np.minimum(np.searchsorted(terms, phrases), max(0, len(terms) - 1))
    there = (terms[term] == phrases) if len(terms) else np.zeros(phrases.shape, bool)
    frequency = np.where(used, np.diff(bounds)[term] if len(terms) else 0, np.iinfo(np.int64).max)
    number, place, exact = [], [], []
    for i in np.flatnonzero((there | ~used).all(axis=1) & used[:, 0]):
        offsets = np.argsort(frequency[i], kind="stable")[: used[i].sum()]
        start = places[bounds[term[i, offsets[0]]] : bounds[term[i, offsets[0]] + 1]] - offsets[0]
        same = np.ones(len(start), bool)
        for offset in offsets[1:]:
            posting = places[bounds[term[i, offset]] : bounds[term[i, offset] + 1]]
            wanted = start + offset
            after = np.searchsorted(posting, wanted)
            distance = np.abs(posting[np.minimum(after, len(posting) - 1)] - wanted)
            if slop:
                distance = np.minimum(distance, np.abs(posting[np.maximum(after - 1, 0)] - wanted))
            near = distance <= slop
            start, same = start[near], same[near] & (distance[near] == 0)
            if not len(start):
                break
        number.append(np.full(len(start), i))
        place.append(start)
        exact.append(same)
    if not number:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return np.concatenate(number), np.concatenate(place).astype(np.int64), np.concatenate(exact)


def _search(batches: Iterator[pa.RecordBatch], phrases: np.ndarray, owner: np.ndarray, names: list[str], slop: int) -> Iterator[pa.RecordBatch]:
    """Per document of each index row: exact matches as word spans, their items, and the near matches."""
    length = (phrases != 0).sum(axis=1)
    kinds = (np.int64, bool, np.int64, np.int64, np.uint64, np.int64, np.int32)
    names = pa.array(names, pa.string())
    for batch in batches:
        for row in range(len(batch)):
            ids, no_id, starts, count, terms, bounds, places = (
                np.frombuffer(batch.column(i + 1)[row].as_buffer(), kind) for i, kind in enumerate(kinds)
            )
            number, place, exact = look_up(terms, bounds, places, phrases, slop)
            doc = np.maximum(np.searchsorted(starts, place, side="right") - 1, 0)
            near = np.bincount(doc[~exact], minlength=len(ids))
            number, place, doc = number[exact], place[exact], doc[exact]
            order = np.lexsort((place, doc))
            spans = pa.StructArray.from_arrays(
                [pa.array((x - starts[doc])[order], pa.int64()) for x in (place, place + length[number])], ["start", "stop"]
            )
            cuts = np.searchsorted(doc[order], np.arange(len(ids) + 1)).astype(np.int32)
            pairs = np.unique(np.stack([doc, owner[number]]), axis=1)
            of_doc = np.searchsorted(pairs[0], np.arange(len(ids) + 1)).astype(np.int32)
            columns = [
                pa.array(np.full(len(ids), batch.column(0)[row].as_py())), pa.array(np.arange(len(ids))),
                pa.array(ids, mask=no_id), pa.array(count), pa.array(near.astype(np.int64)),
                pa.ListArray.from_arrays(cuts, spans), pa.ListArray.from_arrays(of_doc, names.take(pa.array(pairs[1]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "at", "doc_id", "n_words", "n_near", "spans", "items"])


def phrase_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each distinct window of `size` words, zero-padded, and the text it is from."""
    rows, owner = [np.zeros((0, size), np.uint64)], [np.zeros(0, np.int64)]
    for part in w.slices(texts):
        found = w.split(part, w.PLAIN)
        for i in range(len(part)):
            code = found.hash[found.cuts[i] : found.cuts[i + 1]]
            if len(code):
                code = np.pad(code, (0, max(0, size - len(code))))
                rows.append(np.unique(np.lib.stride_tricks.sliding_window_view(code, size), axis=0))
                owner.append(np.full(len(rows[-1]), part.first + i))
    return np.concatenate(rows), np.concatenate(owner)


def find_benchmarks(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 1, at_once: int = 10_000
) -> DataFrame:
    """Per document: `doc_id, n_words, n_hit, n_near, items`.

    A phrase is a window of `size` consecutive words of a `benchmark(item_id, text)` text, or the whole
    text if that is shorter. `n_hit` counts the document's words inside exact matches, `items` lists the
    matched `item_id`s as sorted strings, and `n_near` counts proximity matches: all words of a phrase,
    each at most `slop` words from its place, but not all in place. Words are runs of letters, digits and
    non-ASCII characters; A-Z count as a-z. Null texts have no words, items without an id are skipped,
    repeated items count once, and each row of `docs` gives one row. Other columns are ignored.

    The index is stored once. Items are then looked up `at_once` at a time, which bounds the memory of a
    task for any benchmark.
    """
    named = benchmark.filter("item_id is not null and text is not null")
    named = named.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()

    def blocks() -> Iterator[list]:
        rows = named.toLocalIterator()
        while block := list(islice(rows, at_once)):
            yield block

    indexed = np.zeros(FILTER_BITS // 8, np.uint8)
    for block in blocks():
        indexed |= word_filter(phrase_windows(pa.array([r.text for r in block]), size)[0])
    index = saved(build_index(docs, indexed).select(F.monotonically_increasing_id().alias("row"), "*"))
    nothing = np.zeros((0, size), np.uint64), np.zeros(0, np.int64), []
    searches = [(*phrase_windows(pa.array([r.text for r in b]), size), [r.item_id for r in b]) for b in blocks()]
    found = reduce(
        DataFrame.union,
        [
            index.mapInArrow(lambda rows, p=phrases, o=owner, n=names: _search(rows, p, o, n, slop), FOUND)
            for phrases, owner, names in searches or [nothing]
        ],
    )
    found = found.groupBy("row", "at", "doc_id", "n_words").agg(
        F.sum("n_near").alias("n_near"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    none = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("stop"))
    add = lambda done, span: F.struct(
        (done.hit + F.greatest(F.lit(0), span.stop - F.greatest(span.start, done.stop))).alias("hit"),
        F.greatest(span.stop, done.stop).alias("stop"),
    )
    return found.select("doc_id", "n_words", F.aggregate("spans", none, add).hit.alias("n_hit"), "n_near", "items")
