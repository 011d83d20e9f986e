"""Documents whose word shingles overlap: an exact Jaccard join on parity sketches.

Every shingle flips one place of a document's sketch, so a shingle that two documents share cancels
out, and the number of places in which their sketches differ never exceeds the number of shingles
they don't share. A Jaccard similarity bounds that number by the sizes of the two sets. If a sketch is
cut into more pieces than shingles may differ, a similar pair agrees on a whole piece: pieces are
therefore the join keys. Documents of similar size use the same cut (a size band), and a document near
the lower edge of its band also takes the cuts of the bands its smaller partners are in.

A few keys of each document find most near copies. All keys then only have to be joined across the groups
found so far, and of these a document leaves out the ones that most documents have: two similar documents
still share their rarest common piece.

Pairs that agree on a piece are first compared by a sketch of fixed size. A long text fills that one up,
so pairs that pass are compared by sketches that grow with the text, and only then by their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm import words as w
from keyfold.llm.components import components, saved

BAND_GROWTH = 1.3
#: Share of further pieces that lets a document leave out those which most others have.
COMMON_SHARE = 0.08
#: Keys by which most near copies find each other before all keys are compared.
FIRST_KEYS = 8
#: The last bits of a key tell its band.
BANDS = 64
SKETCH = [f"s{i}" for i in range(16)]


def band(size: int) -> int:
    return int(math.log(size) / math.log(BAND_GROWTH) + 1e-9)


def cut(level: int, percent: int) -> tuple[int, int, int]:
    """Number of pieces of a band, how many thin ones a document may leave out, and how many others.

    The first number exceeds the most differences of a similar pair by the other two, so such a pair
    agrees on more pieces than may be left out. Thin pieces (one shingle at most) say little and would
    bring unlike documents together; so would pieces that very many documents have. All documents leave out
    pieces in the same order, so the last of those that a pair shares is kept by both.
    """
    small = max(1, math.ceil(BAND_GROWTH ** (level + 1)))
    differences = (small + small * 100 // percent) * (100 - percent) // (100 + percent)
    if differences < 2:
        return differences + 1, 0, 0
    load = BAND_GROWTH**level / (differences + 1)
    thin = (differences + 1) * math.exp(-load) * (1 + load)
    thin, common = math.ceil(thin + 2 * math.sqrt(thin)), math.ceil((differences + 1) * COMMON_SHARE)
    return differences + 1 + thin + common, thin, common


def piece_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of one document's sorted, distinct shingle hashes."""
    size, keys = len(shingles), []
    for level in range(band(max(1, -(-size * percent // 100))), band(size) + 1):
        pieces, thin, _ = cut(level, percent)
        place = ((shingles >> np.uint64(32)) * np.uint64(pieces)) >> np.uint64(32)
        filled, first, count = np.unique(place, return_index=True, return_counts=True)
        parity = np.zeros(pieces, np.uint64)
        parity[filled] = np.bitwise_xor.reduceat(shingles, first)
        shingles_in = np.zeros(pieces, np.int64)
        shingles_in[filled] = count
        name = np.arange(pieces, dtype=np.uint64) + np.uint64(level << 32)
        key = w.mix(parity ^ w.mix(name)) // np.uint64(BANDS) * np.uint64(BANDS) + np.uint64(level % BANDS)
        sparse = np.flatnonzero(shingles_in < 2)
        out = sparse[np.lexsort((key[sparse], shingles_in[sparse]))[:thin]]
        keys.append(np.delete(key, out))
    return np.concatenate(keys)


def _shingle_sets(texts: w.Texts, size: int) -> Iterator[np.ndarray]:
    code, cuts = w.windows(w.split(texts, w.SPACED), size)
    for i in range(len(texts)):
        yield np.unique(code[cuts[i] : cuts[i + 1]])


def parity(shingles: np.ndarray) -> np.ndarray:
    """A sketch with a place or more for each shingle, as bytes; the number of places is a power of two."""
    places = 1 << max(6, len(shingles).bit_length())
    found = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((found & 1).astype(bool))


def differences(x: np.ndarray, y: np.ndarray) -> int:
    """Places in which two such sketches differ, after the longer one is folded to the other's length."""
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.unpackbits(x ^ y).sum())


def _signatures(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in w.slices(batch.column(1)):
            count, code, sketches, parities, keys = [], [], [], [], []
            for shingles in _shingle_sets(texts, size):
                count.append(len(shingles))
                code.append(np.bitwise_xor.reduce(w.mix(shingles)) if len(shingles) else np.uint64(0))
                places = np.bincount((shingles & np.uint64(1023)).astype(np.int64), minlength=1024)
                sketches.append(np.packbits((places & 1).astype(bool)).view(np.int64))
                parities.append(parity(shingles).tobytes())
                keys.append(np.sort(piece_keys(shingles, percent))[:FIRST_KEYS] if len(shingles) else shingles)
            bounds = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, len(texts)),
                    pa.array(count, pa.int64()),
                    pa.array(np.array(code, np.uint64).view(np.int64)),
                    *(pa.array(column) for column in np.array(sketches).T.copy()),
                    pa.array(parities, pa.binary()),
                    pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(keys).view(np.int64))),
                ],
                ["doc_id", "n_shingles", "code", *SKETCH, "parity", "keys"],
            )


def _keys(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """All join keys of each document."""
    for batch in batches:
        for texts in w.slices(batch.column(1)):
            keys = [piece_keys(shingles, percent) if len(shingles) else shingles for shingles in _shingle_sets(texts, size)]
            bounds = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            found = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), found], ["id", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in w.slices(batch.column(1)):
            blobs = [shingles.tobytes() for shingles in _shingle_sets(texts, size)]
            ids = batch.column(0).slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(blobs, pa.binary())], ["id", "shingles"])


def _verified(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            x = np.frombuffer(left.as_buffer(), np.uint64)
            y = np.frombuffer(right.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _close(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for total, left, right in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
            apart = differences(np.frombuffer(left.as_buffer(), np.uint8), np.frombuffer(right.as_buffer(), np.uint8))
            keep.append(apart * (100 + percent) <= total * (100 - percent))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _similar(docs: DataFrame, parities: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of `pairs(a, b)` whose shingle sets are really that similar."""
    pairs = pairs.join(parities.toDF("a", "n", "x"), "a").join(parities.toDF("b", "m", "y"), "b")
    pairs = pairs.select("a", "b", F.col("n") + F.col("m"), "x", "y")
    pairs = saved(pairs.mapInArrow(lambda rows: _close(rows, percent), "a long, b long"))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.join(ids, "doc_id", "left_semi").select("doc_id", "text")
    sets = saved(sets.mapInArrow(lambda rows: _sets(rows, size), "id long, shingles binary"))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return both.mapInArrow(lambda rows: _verified(rows, percent), "a long, b long").distinct()


def _near(left: str, right: str, percent: int) -> F.Column:
    """Whether sizes and sketches allow the wanted similarity."""
    x, y = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    apart = sum(F.bit_count(F.col(f"{left}.{s}").bitwiseXOR(F.col(f"{right}.{s}"))) for s in SKETCH)
    fits = (F.least(x, y) * 100 >= F.greatest(x, y) * percent)
    return fits & (apart * (100 + percent) <= (x + y) * (100 - percent))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `doc_id, n_shingles, component_id`.

    Two documents link when their sets of `size`-word shingles have a Jaccard similarity of `percent`
    hundredths or more; `component_id` is the smallest `doc_id` reachable by links. Words end at ASCII
    white space, and A-Z count as a-z. A shorter text is one shingle; a null or empty text has none and
    links with nothing. Rows that share a `doc_id` count as one node; a row without one gets the
    component of its copies, if any. Other columns are ignored.

    Equal sets are merged first, so copies cost one row each. Then every group of documents with one of a few
    pieces in common is compared with its smallest member. That joins large groups of near copies without
    pairing their members; only pairs which are still in different components are compared after that.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kinds = "doc_id long, n_shingles long, code long, " + "".join(f"{s} long, " for s in SKETCH)
    signed = saved(docs.mapInArrow(lambda rows: _signatures(rows, size, percent), kinds + "parity binary, keys array<long>"))
    members = signed.select("doc_id", "n_shingles", "code")
    sets = members.filter("n_shingles > 0").groupBy("n_shingles", "code").agg(F.min("doc_id").alias("id"))
    own = saved(signed.join(sets.withColumn("doc_id", F.col("id")), ["doc_id", "n_shingles", "code"], "left_semi"))
    sketches = own.select(F.col("doc_id").alias("id"), "n_shingles", *SKETCH)
    parities = own.select("doc_id", "n_shingles", "parity")

    first = own.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    heads = first.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last")
    stars = first.join(heads, "key").filter("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    stars = stars.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
    stars = stars.join(sketches.alias("y"), (F.col("b") == F.col("y.id")) & _near("x", "y", percent))
    stars = stars.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = saved(_similar(docs, parities, stars, size, percent))

    # all keys are worked out again from the texts rather than kept
    nodes = own.select(F.col("doc_id").alias("id")).distinct().join(components(links), F.col("id") == F.col("node"), "left")
    nodes = nodes.select("id", F.coalesce("component", "id").alias("component"))
    keys = docs.mapInArrow(lambda rows: _keys(rows, size, percent), "id long, keys array<long>")
    # a component is mostly named by the document itself: a difference of 0 takes no room in the shuffle
    keys = keys.join(nodes, "id").select(F.explode("keys").alias("key"), "id", (F.col("component") - F.col("id")).alias("step"))
    same, component = Window.partitionBy("key"), F.col("id") + F.col("step")
    mixed = keys.select(
        "key", "id", component.alias("component"), F.min(component).over(same).alias("low"), F.max(component).over(same).alias("high"),
        F.count("*").over(same).alias("rows"),
    ).filter("low < high")
    level = F.pmod("key", F.lit(BANDS))
    place = F.dense_rank().over(Window.partitionBy("id", level).orderBy(F.desc("rows"), "key"))
    spare = F.get(F.array(*(F.lit(cut(number, percent)[2]) for number in range(BANDS))), level.cast("int"))
    mixed = saved(mixed.select("key", "id", "component", place.alias("place")).filter(F.col("place") > spare).select("key", "id", "component"))
    mixed = mixed.join(sketches, "id")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id"))
    apart &= F.col("x.component") != F.col("y.component")
    rest = mixed.alias("x").join(mixed.alias("y"), apart & _near("x", "y", percent))
    rest = rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    links = links.union(_similar(docs, parities, rest, size, percent))

    named = sets.join(components(links), F.col("id") == F.col("node"), "left")
    named = named.select("n_shingles", "code", F.coalesce("component", "id").alias("component_id"))
    members = members.join(named, ["n_shingles", "code"], "left")
    return members.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
