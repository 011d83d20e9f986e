"""How the tokens of two tokenizers lie over each other, and how many documents link each pair of ids.

Two tokens of one text are linked if their byte ranges overlap. Counting the documents of every pair works
by external merging, with Spark moving the data:

1. Tasks align blocks of documents. The pair-document records of a block are dealt into parts by the id of
   the first tokenizer and packed as sorted, compressed runs.
2. The runs' pairs, with their numbers of documents, are merged through a heap, a few runs at a time, until
   each part has one list. A pair that all documents hold is a single entry of a run.
3. In these lists all pairs of a first id are neighbours, which gives each id's highest count. The lists go
   back to the runs, and what a pair contributes to a document is added up for its block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import saved
from keyfold.llm.tokens import ByteTokens, PieceTokens, tokenizer_file

PARTS = 64
#: Runs that are merged, or get their counts, at a time.
FAN = 16
#: Documents that share runs, and those whose tokens are held at once. A longer text comes alone.
BLOCK_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
BLOCK_ROWS = 1 << 16
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
DOC = "struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>"
RUN = f"block long, part int, pairs binary, docs binary, rows array<{DOC}>"


def pack(*arrays: np.ndarray) -> bytes:
    """Some arrays as one compressed value."""
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.large_binary()) for a in arrays], [str(i) for i in range(len(arrays))])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(value: bytes, *kinds: type) -> list[np.ndarray]:
    batch = pa.ipc.open_stream(value).read_next_batch()
    return [np.frombuffer(column[0].as_buffer(), kind) for column, kind in zip(batch.columns, kinds)]


def same_bytes(ids: np.ndarray, size: np.ndarray, spelled: list[bytes], texts: list[bytes]) -> np.ndarray:
    """Whether each text's tokens spell that text."""
    pieces = list(map(spelled.__getitem__, ids.tolist()))
    if b"".join(pieces) == b"".join(texts):
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])
        return np.diff(ends[np.concatenate([[0], np.cumsum(size)])]) == np.fromiter(map(len, texts), np.int64, len(texts))
    cuts = np.concatenate([[0], np.cumsum(size)]).tolist()
    return np.array([b"".join(pieces[a:b]) == text for a, b, text in zip(cuts, cuts[1:], texts)], bool)


class Aligner:
    """Both tokenizers, and the text of each id in a list of groups."""

    def __init__(self, first: bytes, second: bytes) -> None:
        self.first, self.second = ByteTokens(first), PieceTokens(second)
        self.length = [np.fromiter(map(len, t.bytes), np.int64, len(t.bytes)) for t in (self.first, self.second)]
        self.width = max(map(len, self.length))
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.width)], object)

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each text its four counts and the digest of its groups; for each link text, first and second id."""
        counts, digests = np.zeros((4, len(texts)), np.int64), [""] * len(texts)
        there = np.flatnonzero(pa.compute.greater(pa.compute.binary_length(texts.fill_null("")), 0).to_numpy(zero_copy_only=False))
        texts = texts.take(pa.array(there))
        spaced = pa.compute.binary_join_element_wise(pa.scalar(""), texts, " ")
        content = spaced.cast(pa.binary()).to_pylist()
        (a, size_a), (b, size_b) = self.first.encode(spaced), self.second.encode(texts)
        good = same_bytes(a, size_a, self.first.bytes, content) & same_bytes(b, size_b, self.second.bytes, content)
        a, b = a[np.repeat(good, size_a)], b[np.repeat(good, size_b)]
        size_a, size_b, there = size_a[good], size_b[good], there[good]
        if not len(there):
            return counts, digests, np.zeros((3, 0), np.int64)

        # all texts in a row: both tokenizers end a token at each text's end
        end_a, end_b = np.cumsum(self.length[0][a]), np.cumsum(self.length[1][b])
        ends = np.zeros((2, end_a[-1] + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        text_end = end_a[np.cumsum(size_a) - 1]
        shared = np.cumsum(ends[0] & ends[1])
        group_a, group_b = shared[end_a - 1], shared[end_b - 1]
        cuts = np.flatnonzero(ends[0] | ends[1])
        links = np.stack([
            np.searchsorted(text_end, cuts), a[np.cumsum(ends[0])[cuts - 1]], b[np.cumsum(ends[1])[cuts - 1]],
        ])

        # a group's first ids follow all groups before it, its second ids follow its first ones
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
        last_a, last_b = np.append(group_a[1:] != group_a[:-1], True), np.append(group_b[1:] != group_b[:-1], True)
        order = np.empty(len(a) + len(b), np.int64)
        order[place_a], order[place_b] = a + self.width * last_a, b + 2 * self.width * last_b
        names, cut = self.names[order].tolist(), np.concatenate([[0], np.cumsum(size_a + size_b)]).tolist()
        for row, start, stop in zip(there.tolist(), cut, cut[1:]):
            digests[row] = sha256("".join(names[start:stop])[:-1].encode()).hexdigest()
        groups = np.diff(shared[text_end], prepend=0)
        counts[:, there] = size_a, size_b, groups, np.bincount(links[0], minlength=len(there))
        links[0] = there[links[0]]
        return counts, digests, links


def _slices(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(pa.compute.binary_length(column.fill_null("")).to_numpy().astype(np.int64))
    start = 0
    while start < len(column):
        done = ends[start - 1] if start else 0
        stop = min(max(start + 1, int(np.searchsorted(ends, done + size))), start + BLOCK_ROWS)
        yield start, stop
        start = stop


def _runs(batches: Iterator[pa.RecordBatch], first: bytes, second: bytes) -> Iterator[pa.RecordBatch]:
    """Per block a row with its documents, and a row for every part that its pairs fall into."""
    aligner, number = Aligner(first, second), TaskContext.get().partitionId() << 32
    names = ["doc_id", *COUNTS, "groups_sha256"]
    width = aligner.width
    for batch in batches:
        for start, stop in _slices(batch.column(1), BLOCK_BYTES):
            ids, texts = (column.slice(start, stop - start) for column in batch.columns)
            counts, digests, found = [], [], []
            for low, high in _slices(texts, SLICE_BYTES):
                numbers, named, (doc, a, b) = aligner.align(texts.slice(low, high - low))
                counts.append(numbers)
                digests += named
                record = (((a % PARTS) * width + a) * width + b) * BLOCK_ROWS + doc + low
                found.append(np.unique(record, return_counts=True))
            records, times = map(np.concatenate, zip(*found))
            order = np.argsort(records, kind="stable")
            records, times = records[order], times[order].astype(np.uint32)
            rows = pa.StructArray.from_arrays([ids, *map(pa.array, np.concatenate(counts, axis=1)), pa.array(digests, pa.string())], names)
            block = [(None, None, None, rows)]
            pairs, at = np.unique(records // BLOCK_ROWS, return_index=True)
            size = np.diff(np.append(at, len(records)))
            part = pairs // (width * width)
            for value in np.unique(part).tolist():
                low, high = np.searchsorted(part, [value, value + 1])
                inside = slice(at[low], at[high] if high < len(at) else len(records))
                docs = (records[inside] % BLOCK_ROWS).astype(np.uint16)
                packed = pack(pairs[low:high], size[low:high]), pack(docs, times[inside])
                block.append((value, *packed, None))
            parts, heads, bodies, tables = zip(*block)
            offsets = pa.array([0] + [len(rows)] * len(block), pa.int32())
            columns = [pa.array([number] * len(block)), pa.array(parts, pa.int32()), pa.array(heads, pa.binary()), pa.array(bodies, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, tables[0])], [f.split()[0] for f in RUN.split(", ", 4)])
            number += 1


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted list of pairs and counts from several, for each row."""
    for batch in batches:
        out = []
        for lists in batch.column("lists"):
            pairs, counts = zip(*(unpack(value.as_buffer(), np.int64, np.int64) for value in lists))
            size = len(pairs)
            merged = np.fromiter(merge(*((p * size + i).tolist() for i, p in enumerate(pairs))), np.int64, sum(map(len, pairs)))
            pair, source = merged // size, merged % size
            count = np.empty(len(merged), np.int64)
            for i, own in enumerate(counts):
                count[source == i] = own
            starts = np.flatnonzero(np.diff(pair, prepend=-1))
            out.append(pack(pair[starts], np.add.reduceat(count, starts)))
        yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("bucket"), pa.array(out, pa.binary())], ["part", "bucket", "pairs"])


def _contributions(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """What the pairs of each run add to its documents: links with the highest count of their first id, and counts."""
    for batch in batches:
        for row in range(len(batch)):
            pairs, counts = unpack(batch.column("pairs")[row].as_buffer(), np.int64, np.int64)
            starts = np.flatnonzero(np.diff(pairs // width, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(pairs)))) == counts
            blocks, out = [], []
            for run in batch.column("runs")[row]:
                own, size = unpack(run["pairs"].as_buffer(), np.int64, np.int64)
                docs, times = unpack(run["docs"].as_buffer(), np.uint16, np.uint32)
                at = np.repeat(np.searchsorted(pairs, own), size)
                there, doc = np.unique(docs, return_inverse=True)
                best, total = np.zeros((2, len(there)), np.int64)
                np.add.at(best, doc, times * highest[at])
                np.add.at(total, doc, times * counts[at])
                blocks.append(run["block"].as_py())
                out.append(pack(there, best, total))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(out, pa.binary())], ["block", "added"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block with the sums of what its runs add."""
    for batch in batches:
        for rows, runs in zip(batch.column("rows"), batch.column("added")):
            rows = rows.values
            sums = np.zeros((2, len(rows)), np.int64)
            for run in runs.values or ():
                there, best, total = unpack(run.as_buffer(), np.uint16, np.int64, np.int64)
                sums[:, there] += best, total
            names = [field.name for field in rows.type]
            yield pa.RecordBatch.from_arrays([*rows.flatten(), *map(pa.array, sums)], [*names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """One row per row of `docs`: how the tokens of its `text` in two tokenizers lie over each other.

    `first` is the path of a byte-level BPE file (JSON), `second` that of a SentencePiece model, both on the
    driver and by default from the folder TOKENIZER_DIR. Both read the text with a space before it.

    `n_a` and `n_b` count the tokens, `n_groups` the pieces between places where both tokenizers end a token,
    and `n_links` the pairs of tokens that overlap. `groups_sha256` digests the ids of all groups, written as
    `a1,a2|b1;a3|b2,b3`. A pair of ids counts once for each row of `docs` that links it: `count_sum` adds up
    these counts over all links, and `n_best` counts the links with the highest count of their first id.

    A text that is null or empty, or that a tokenizer doesn't spell exactly, has zeros and an empty digest.
    Repeated rows count repeatedly; a null `doc_id` is kept. Other columns are ignored.
    """
    content = []
    for path in (first or tokenizer_file("byte_bpe_50k.json"), second or tokenizer_file("piece_bpe_32k.model")):
        with open(path, "rb") as file:
            content.append(file.read())
    width = Aligner(*content).width
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = saved(docs.mapInArrow(lambda batches: _runs(batches, *content), RUN))
    runs = blocks.filter("part is not null").select("block", "part", "pairs", "docs")

    number = blocks.filter("part is null").count()
    buckets = math.ceil(number / FAN)
    bucket = lambda column, among: F.pmod(F.xxhash64(column), F.lit(max(1, among)))
    lists, left = runs.select("part", F.col("block").alias("bucket"), "pairs"), number
    while True:
        left = math.ceil(left / FAN)
        lists = lists.groupBy("part", bucket("bucket", left).alias("bucket")).agg(F.collect_list("pairs").alias("lists"))
        lists = lists.mapInArrow(_merge, "part int, bucket long, pairs binary")
        if left <= 1:
            break
    lists = saved(lists)

    # every so many buckets get a copy of the lists of their own, so that more documents mean more tasks
    lanes = math.ceil(buckets / FAN)
    copies = lists.select("part", "pairs", F.explode(F.sequence(F.lit(0), F.lit(max(0, lanes - 1)))).alias("lane"))
    grouped = runs.groupBy("part", bucket("block", buckets).alias("bucket")).agg(F.collect_list(F.struct("block", "pairs", "docs")).alias("runs"))
    grouped = grouped.withColumn("lane", F.pmod("bucket", F.lit(max(1, lanes))))
    added = grouped.join(copies, ["part", "lane"]).select("pairs", "runs")
    added = added.mapInArrow(lambda batches: _contributions(batches, width), "block long, added binary")
    added = added.groupBy("block").agg(F.collect_list("added").alias("added"))
    rows = blocks.filter("part is null").select("block", "rows").join(added, "block", "left")
    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return rows.select("rows", "added").mapInArrow(_documents, kinds)
