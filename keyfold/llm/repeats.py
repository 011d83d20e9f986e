"""Removal of long byte strings that already stand earlier in the corpus.

Every string of `length` bytes belongs to the smallest hash among its short grams. Neighbouring strings
mostly share that gram, so a text falls into segments, each with all strings of one gram, and equal
strings always lie in segments of the same gram. Segments that are equal as a whole are settled by
their hashes. Where different segments share a gram (the borders of a repeated passage, mostly), their
texts are brought together and their suffixes sorted: equal strings are then neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm import words as w
from keyfold.llm.components import saved
from keyfold.llm.suffixes import eight_bytes, same_as_next, suffix_order

GRAM = 32
NO_ID = (1 << 63) - 1
SEGMENT = "gram long, code long, doc long, version int, start int, strings int, again boolean, inner boolean"
INTERVAL = "doc long, version int, start int, stop int"


def _segments(texts: w.Texts, length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, number of strings, gram and content hash of every segment, and whether its gram
    stands in it more than once, without which it can't hold a string twice."""
    size = len(texts.data)
    if size < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    words = eight_bytes(texts.data, "<u8")
    least = words[: size - GRAM + 1] * np.uint64(w._BASE)
    for skip in range(8, GRAM, 8):
        least += words[skip : size - GRAM + 1 + skip]
        least *= np.uint64(w._BASE)
    grams = least = w.mix(least)
    span, wide = length - GRAM + 1, 1
    while wide * 2 <= span:
        least, wide = np.minimum(least[:-wide], least[wide:]), wide * 2
    if wide < span:
        least = np.minimum(least[: wide - span], least[span - wide :])
    steps = np.zeros(size + 1, np.int32)
    long = np.flatnonzero(np.diff(texts.bounds) >= length)
    steps[texts.bounds[long]] += 1
    np.add.at(steps, texts.bounds[long + 1] - length + 1, -1)
    inside = np.cumsum(steps[: len(least)]) > 0
    opens = inside.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    opens[texts.bounds[long]] = True
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(w._CODES[texts.data] * w.powers(w._BASE, size), out=total[1:])
    code = w.mix((total[stop + length - 1] - total[start]) * w.powers(w._INVERSE, size)[start])
    text = np.searchsorted(texts.bounds, start, side="right") - 1
    wide = stop - start + span - 1
    first = np.cumsum(wide) - wide
    same = grams[np.repeat(start - first, wide) + np.arange(wide.sum())] == np.repeat(least[start], wide)
    inner = np.add.reduceat(same, first, dtype=np.int64) > 1 if len(first) else np.zeros(0, bool)
    return text, start - texts.bounds[text], stop - start, least[start], code, inner


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Segments of all texts; one that has an equal earlier one in its batch is marked `again`."""
    for batch in batches:
        doc, version = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        parts = []
        for texts in w.slices(batch.column(2)):
            text, *rest = _segments(texts, length)
            parts.append((text + texts.first, *rest))
        if not parts:
            continue
        text, start, strings, gram, code, inner = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, doc[text], code, gram))
        text, start, strings, gram, code, inner = (x[order] for x in (text, start, strings, gram, code, inner))
        again = np.zeros(len(text), bool)
        again[1:] = (gram[1:] == gram[:-1]) & (code[1:] == code[:-1])
        again[1:] &= (doc[text[1:]] != doc[text[:-1]]) | (start[1:] != start[:-1])
        place = w.mix(start.astype(np.uint64) ^ w.mix(doc[text].astype(np.uint64)))
        gram = np.where(again, place, gram)  # settled: any task can pass it on
        columns = [gram.view(np.int64), code.view(np.int64), doc[text], version[text]]
        columns += [start.astype(np.int32), strings.astype(np.int32), again, inner]
        names = [field.split()[0] for field in SEGMENT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Of segments sorted by gram, code and place: those that repeat an earlier one, and open cases.

    A segment is open if it is the first of its content and its gram has other contents too, or stands
    in it more than once. The last first one is held back until the
    next shows whether the gram goes on, so no group is ever gathered.
    """
    held, last, lead, mixed = None, None, None, False

    def result(table: pa.Table, is_open: np.ndarray) -> Iterator[pa.RecordBatch]:
        table = table.select(["gram", "doc", "version", "start", "strings"])
        yield from table.append_column("open", pa.array(is_open)).combine_chunks().to_batches()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        passed = table.filter(table["again"])
        yield from result(passed, np.zeros(len(passed), bool))
        table = table.filter(pa.compute.invert(table["again"]))
        if not len(table):
            continue
        gram, code, doc, start = (table[c].to_numpy() for c in ("gram", "code", "doc", "start"))
        known = np.zeros(len(table), bool)
        known[1:] = (gram[1:] == gram[:-1]) & (code[1:] == code[:-1])
        known[0] = last == (gram[0], code[0])
        last = (gram[-1], code[-1])
        at = np.maximum.accumulate(np.where(known, -1, np.arange(len(table))))
        earlier = known & ((doc != doc[at]) | (start != start[at]))
        if known[0]:
            earlier[at < 0] = ((doc != lead[0]) | (start != lead[1]))[at < 0]
        lead = (doc[at[-1]], start[at[-1]]) if at[-1] >= 0 else lead
        repeated = table.filter(pa.array(earlier))
        yield from result(repeated, np.zeros(len(repeated), bool))
        firsts = table.filter(pa.array(~known))
        firsts = pa.concat_tables([held, firsts]) if held is not None else firsts
        gram = firsts["gram"].to_numpy()
        goes_on = gram[1:] == gram[:-1]
        many = np.concatenate([[mixed], goes_on])
        many[:-1] |= goes_on
        is_open = (many | firsts["inner"].to_numpy())[:-1]
        done = firsts.slice(0, len(firsts) - 1).filter(pa.array(is_open))
        yield from result(done, np.ones(len(done), bool))
        held, mixed = firsts.slice(len(firsts) - 1), bool(many[-1])
    if held is not None and (mixed or held["inner"][0].as_py()):
        yield from result(held, np.ones(1, bool))


def _texts_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of every open segment, from rows `doc, version, text, cases`."""
    for batch in batches:
        cases = batch.column("cases")
        row = np.repeat(np.arange(len(batch)), cases.value_lengths().to_numpy())
        cases = cases.flatten()
        start, strings = (cases.field(c).to_numpy() for c in ("start", "strings"))
        texts = batch.column("text").cast(pa.binary())
        for at in range(0, len(row), 50_000):
            part = slice(at, at + 50_000)
            cut, known = [], (-1, b"")
            for i, begin, count in zip(row[part].tolist(), start[part].tolist(), strings[part].tolist()):
                if known[0] != i:
                    known = (i, texts[i].as_py())
                cut.append(known[1][begin : begin + count + length - 1])
            rows = pa.array(row[part])
            columns = [cases.field("gram")[part], batch.column("doc").take(rows), batch.column("version").take(rows)]
            columns += [cases.field("start")[part], cases.field("strings")[part], pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "doc", "version", "start", "strings", "text"])


def _sorted_repeats(table: pa.Table, length: int) -> pa.RecordBatch:
    """Strings that stand earlier in one of the given segments, as byte intervals of their documents."""
    table = table.combine_chunks()
    text = table["text"].chunk(0)
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    data = np.concatenate([data, np.zeros(length + 16, np.uint8)])
    doc, version, start, strings = (table[c].to_numpy() for c in ("doc", "version", "start", "strings"))
    begin = bounds[:-1] - bounds[0]
    steps = np.zeros(len(data) + 1, np.int32)
    np.add.at(steps, begin, 1)
    np.add.at(steps, begin + strings, -1)
    order = suffix_order(data, np.cumsum(steps[:-1]) > 0, length)
    same = same_as_next(data, order, length)
    group = np.cumsum(np.concatenate([[True], ~same]))
    tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    at, group = order[tied], group[tied]
    segment = np.searchsorted(begin, at, side="right") - 1
    where = start[segment] + at - begin[segment]
    order = np.lexsort((where, doc[segment], group))
    at, group, segment, where = (x[order] for x in (at, group, segment, where))
    lead = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(at) else np.zeros(0, np.int64)
    lead = np.repeat(lead, np.diff(np.append(lead, len(at))))
    later = (doc[segment] != doc[segment[lead]]) | (where != where[lead])
    order = np.argsort(at[later])
    at, segment, where = at[later][order], segment[later][order], where[later][order]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(segment) != 0))
    first, last = np.concatenate([[0], breaks + 1]), np.append(breaks, len(at) - 1)
    if not len(at):
        first = last = breaks
    columns = [doc[segment[first]], version[segment[first]], where[first], where[last] + length]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc", "version", "start", "stop"])


def _sort_groups(batches: Iterator[pa.RecordBatch], length: int, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Suffix-sort segments that come sorted by gram, whole groups at a time."""
    kept: list[pa.Table] = []
    for batch in batches:
        kept.append(pa.Table.from_batches([batch]))
        if sum(t.nbytes for t in kept) < size:
            continue
        table = pa.concat_tables(kept)
        gram = table["gram"].to_numpy()
        last = int(np.searchsorted(gram, gram[-1]))
        if last:
            yield _sorted_repeats(table.slice(0, last), length)
        kept = [table.slice(last)]
    if kept and sum(map(len, kept)):
        yield _sorted_repeats(pa.concat_tables(kept), length)


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A 64-bit hash and the place of every string of the given segments."""
    for batch in batches:
        strings, start = (batch.column(c).to_numpy() for c in ("strings", "start"))
        for texts in w.slices(batch.column("text")):
            count = strings[texts.first : texts.first + len(texts)]
            segment = np.repeat(np.arange(len(texts)), count)
            skip = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
            at = texts.bounds[segment] + skip
            total = np.zeros(len(texts.data) + 1, np.uint64)
            np.cumsum(w._CODES[texts.data] * w.powers(w._BASE, len(texts.data)), out=total[1:])
            code = w.mix((total[at + length] - total[at]) * w.powers(w._INVERSE, len(texts.data) + 1)[at])
            rows = pa.array(segment + texts.first)
            columns = [pa.array(code.view(np.int64)), batch.column("doc").take(rows), batch.column("version").take(rows)]
            columns.append(pa.array((start[segment + texts.first] + skip).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, ["code", "doc", "version", "start"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed intervals out of each text."""
    for batch in batches:
        cuts = batch.column("cuts")
        size = pa.compute.fill_null(pa.compute.list_value_length(cuts), 0).to_numpy()
        flat, at = cuts.flatten(), np.concatenate([[0], np.cumsum(size)])
        start, stop = flat.field("start").to_numpy(), flat.field("stop").to_numpy()
        spans, kept = [], []
        for i, text in enumerate(batch.column("text").cast(pa.binary())):
            text = text.as_py() or b""
            if not size[i]:
                spans.append([])
                kept.append(text)
                continue
            first, last = start[at[i] : at[i + 1]], stop[at[i] : at[i + 1]]
            order = np.argsort(first)
            first, last = first[order], np.maximum.accumulate(last[order])
            gap = np.flatnonzero(first[1:] > last[:-1])
            first, last = first[np.append(0, gap + 1)].tolist(), last[np.append(gap, len(last) - 1)].tolist()
            spans.append([{"start": a, "stop": b} for a, b in zip(first, last)])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *last], [*first, len(text)])))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        columns = [batch.column("doc"), pa.array(spans, kind), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100, largest_group: int = 50_000) -> DataFrame:
    """One row per document: `doc_id`, removed byte `spans` and the `kept` bytes of its text.

    A byte goes if a string of `length` bytes (40 or more) covers it that also starts earlier: in a
    document with a smaller `doc_id`, or earlier in the same one. Strings overlap freely, never cross
    documents, and are judged on the input. A null text is empty. A row without `doc_id` counts as the
    last document. Rows that share a `doc_id` count as one document, so the same place in both is not
    earlier; if their texts differ, a repeat at such a place may stay in one of them. Other columns are ignored. `kept` is binary, as a cut may split a character.

    Suffixes of one gram are sorted in one task up to `largest_group` segments. Beyond that (a phrase
    that very many texts continue differently) every string of the group is hashed instead, and its
    first place is found by an aggregation that combines before its shuffle.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    docs = docs.select(doc.alias("doc"), F.hash("text").alias("version"), "text")
    segments = docs.mapInArrow(lambda rows: _cut(rows, length), SEGMENT)
    segments = segments.repartition("gram").sortWithinPartitions("gram", "code", "doc", "start")
    kinds = "gram long, doc long, version int, start int, strings int, open boolean"
    found = segments.mapInArrow(lambda rows: _compare(rows, length), kinds)
    # one row per document, with places packed into numbers, is all that has to be kept
    place = F.shiftleft(F.col("start").cast("long"), 32) + F.col("strings")
    found = found.groupBy("doc", "version").agg(
        F.collect_list(F.when(~F.col("open"), place)).alias("again"),
        F.collect_list(F.when(F.col("open"), place)).alias("places"),
        F.collect_list(F.when(F.col("open"), F.col("gram"))).alias("grams"),
    )
    found = saved(found)

    cases = found.filter(F.size("places") > 0).select("doc", "version", F.inline(F.arrays_zip("grams", "places")).alias("gram", "place"))
    large = cases.groupBy("gram").count().filter(F.col("count") > largest_group).select("gram", F.lit(True).alias("large"))
    cases = cases.join(large, "gram", "left")
    start, strings = F.shiftright("place", 32).cast("int"), F.col("place").bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    case = F.struct("gram", start.alias("start"), strings.alias("strings"))

    def texts(cases: DataFrame) -> DataFrame:
        cases = cases.groupBy("doc", "version").agg(F.collect_list(case).alias("cases"))
        kinds = "gram long, doc long, version int, start int, strings int, text binary"
        return docs.join(cases.hint("shuffle_hash"), ["doc", "version"]).mapInArrow(lambda rows: _texts_of(rows, length), kinds)

    groups = texts(cases.filter("large is null")).repartition("gram").sortWithinPartitions("gram")
    later = groups.mapInArrow(lambda rows: _sort_groups(rows, length), INTERVAL)
    hashed = texts(cases.filter("large"))
    hashed = hashed.mapInArrow(lambda rows: _strings(rows, length), "code long, doc long, version int, start int")
    first = hashed.groupBy("code").agg(F.min(F.struct("doc", "start")).alias("first"))
    others = hashed.join(first, "code").filter(F.struct("doc", "start") > F.col("first"))
    later = later.union(others.select("doc", "version", "start", (F.col("start") + length).alias("stop")))

    cuts = later.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "stop")).alias("later"))
    span = lambda p: F.struct(
        F.shiftright(p, 32).cast("int").alias("start"),
        (F.shiftright(p, 32) + p.bitwiseAND(F.lit((1 << 31) - 1)) + length - 1).cast("int").alias("stop"),
    )
    none = F.expr("cast(array() as array<struct<start int, stop int>>)")
    cuts = found.select("doc", "version", F.transform("again", span).alias("known")).join(cuts, ["doc", "version"], "left")
    cuts = cuts.select("doc", "version", F.concat("known", F.coalesce("later", none)).alias("cuts"))
    marked = docs.join(cuts.hint("shuffle_hash"), ["doc", "version"], "left")
    kept = marked.mapInArrow(_remove, "doc long, spans array<struct<start int, stop int>>, kept binary")
    return kept.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "spans", "kept")
