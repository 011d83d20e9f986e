"""Merkle manifests: one digest for a whole table, and for every row a witness that it belongs to it.

The rows of a group, in order, are the leaves of a tree: every 16 neighbours become the digest of their
digests until one is left. The roots of all groups, in order, form a tree of the same kind above them.

Trees grow by appends. Each leaf keeps the digests that it has been hashed with so far, and every run of
siblings that fills up extends the witnesses below it. A block of 4,096 leaves is aligned with the tree,
so blocks are built apart from each other, and their roots are appended to the next tree like leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.components import saved

RUN = 16
BLOCK = RUN**3
STEPS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
Step = tuple[str, str]


class Tree:
    """Digests appended so far: for each level the nodes of its open run, with the witnesses below them."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, list[list[Step]]]]] = []

    def append(self, digest: str, witnesses: list[list[Step]], level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, witnesses))
        if len(self.open[level]) == RUN:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Hash the open run of a level, and extend the witnesses below by each node's siblings."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for at, (_, below) in enumerate(run):
            step = "".join(digests[:at]), "".join(digests[at + 1 :])
            for witness in below:
                witness.append(step)
        joined = sha256("".join(digests).encode()).hexdigest()
        self.append(joined, [witness for _, below in run for witness in below], level + 1)

    def close(self, height: int) -> str:
        """The root at `height`, after runs that stay short are hashed as they are."""
        for level in range(height):
            if self.open[level]:
                self.complete(level)
        return self.open[height][0][0]


def _height(total: int, block: int) -> int:
    """Levels that a block of a tree with `total` leaves rises: all that a full block has if there are others."""
    height = 0
    while RUN**height < min(total, block):
        height += 1
    return height


def _grown(batch: pa.RecordBatch, block: int) -> Iterator[tuple[int, pa.Array, str, list[list[Step]]]]:
    """For each block: its row, its entries in order, its root, and the entries' witnesses."""
    blocks, totals = batch.column("entries"), batch.column("total").to_pylist()
    for row, total in enumerate(totals):
        entries = blocks[row].values
        entries = entries.take(pa.array(np.argsort(entries.field("place").to_numpy())))
        tree, witnesses = Tree(), [[] for _ in range(len(entries))]
        for digest, witness in zip(entries.field("digest").to_pylist(), witnesses):
            tree.append(digest, [witness])
        yield row, entries, tree.close(_height(total, block)), witnesses


def _roots(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    names = ["group", "block", "total"]
    for batch in batches:
        roots = pa.array([root for _, _, root, _ in _grown(batch, block)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.select(names).columns, roots], [*names, "digest"])


def _witnessed(batches: Iterator[pa.RecordBatch], names: list[str], block: int) -> Iterator[pa.RecordBatch]:
    """The entries of all blocks, each with its witness in the block and then that of the block."""
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for batch in batches:
        for row, entries, _, witnesses in _grown(batch, block):
            above = [(step["before"], step["after"]) for step in batch.column("steps")[row].as_py()]
            steps = [step for witness in witnesses for step in witness + above]
            bounds = pa.array(np.cumsum([0, *(len(witness) + len(above) for witness in witnesses)]), pa.int32())
            sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
            steps = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(sides, ["before", "after"])).cast(kind)
            same = pa.array(np.full(len(entries), row))
            columns = [entries.field(name) for name in names] + [steps]
            yield pa.RecordBatch.from_arrays(columns + batch.select(["subroot", "root"]).take(same).columns, [*names, "steps", "subroot", "root"])


def _blocks(nodes: DataFrame, block: int) -> DataFrame:
    """Rows `group, place, total, digest, ...` gathered into blocks."""
    entry = F.struct(*(c for c in nodes.columns if c not in ("group", "total")))
    gathered = nodes.groupBy("group", F.floor(F.col("place") / block).alias("block"))
    return saved(gathered.agg(F.first("total").alias("total"), F.collect_list(entry).alias("entries")))


def _climb(nodes: DataFrame, block: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each level, and the roots left at the end, one a group."""
    levels = []
    while True:
        levels.append(_blocks(nodes, block))
        roots = saved(levels[-1].mapInArrow(lambda batches: _roots(batches, block), "group string, block long, total long, digest string"))
        left = F.ceil(F.col("total") / block)
        nodes = roots.select("group", F.col("block").alias("place"), left.alias("total"), "digest", F.col("group").alias("of_group"), F.col("block").alias("of_block"))
        if (nodes.agg(F.max("total")).first()[0] or 1) == 1:
            return levels, nodes


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `place`, the number of rows before each in its group, and `total`, the group's size.

    Rows are numbered within ranges of the order, so that no task needs to see a whole group.
    """
    rows = saved(rows.repartitionByRange("group", *order).withColumn("slice", F.spark_partition_id()))
    sizes = rows.groupBy("group", "slice").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "group", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy("group")).alias("total"),
    )
    number = F.row_number().over(Window.partitionBy("group", "slice").orderBy(*order))
    placed = rows.join(sizes, ["group", "slice"]).withColumn("place", F.col("before") + number - 1)
    return placed.drop("slice", "before")


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of some columns, each as its length in bytes, a colon and its text, or `-` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def add_witnesses(rows: DataFrame, group: str, order: list[str], digest: str = "leaf", block: int = BLOCK) -> DataFrame:
    """`rows` with the `root` of all, the `subroot` of their group, and `steps`, the witness of each row.

    `digest` names the column with each row's own digest, `order` the columns that order a group. Groups
    come in the order of their names' UTF-8 bytes, null first; nulls come first in `order` too. Rows that
    tie are ordered by their digests, so equal rows are as many leaves. Each step of a witness has the
    joined digests of the siblings before and after the node that the row lies under; a node without
    siblings has a step with two empty texts. An empty table gives no rows. Existing columns of the new
    names are replaced. A task builds `block` leaves at a time, a power of 16.
    """
    added = ["steps", "subroot", "root"]
    names = [c for c in rows.columns if c not in added]
    own = {f"c{i}": name for i, name in enumerate(names)}
    fields = {rows.schema[name].name: rows.schema[name].dataType for name in names}
    # a prefix tells an empty name from a missing one and keeps the order
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(key.alias("group"), F.col(digest).alias("digest"), *(F.col(f"`{name}`").alias(c) for c, name in own.items()))
    inner = {name: c for c, name in own.items()}
    levels, subroots = _climb(_placed(leaves, [*(inner[name] for name in order), "digest"]), block)

    tops = subroots.select(F.lit("").alias("group"), F.col("of_group").alias("name"), "digest", "of_group", "of_block")
    upper, root = _climb(_placed(tops, ["name"]), block)
    none = F.array().cast(STEPS)
    above = root.select("group", F.col("of_block").alias("block"), none.alias("steps"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def descend(level: DataFrame, above: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
        kinds = columns | {"steps": STEPS, "subroot": T.StringType(), "root": T.StringType()}
        kept = T.StructType([T.StructField(c, kind) for c, kind in kinds.items()])
        return level.join(above, ["group", "block"]).mapInArrow(lambda batches: _witnessed(batches, list(columns), block), kept)

    link = {"of_group": T.StringType(), "of_block": T.LongType(), "digest": T.StringType()}
    for number, level in enumerate([*upper[::-1], *levels[:0:-1]]):
        found = descend(level, above, link)
        subroot = F.col("digest") if number == len(upper) - 1 else F.col("subroot")
        above = found.select(F.col("of_group").alias("group"), F.col("of_block").alias("block"), "steps", subroot.alias("subroot"), "root")
    found = descend(levels[0], above, {c: fields[name] for c, name in own.items()})
    return found.select(*(F.col(c).alias(name) for c, name in own.items()), *added)


def folded_root(digest: Column | str, steps: Column | str = "steps") -> Column:
    """The root that a row's digest and witness lead to; it equals the real one only if the row is unchanged."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def witness_digest(steps: Column | str = "steps") -> Column:
    """The SHA-256 of all sibling digests of a witness, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step.before, step.after)), ""), 256)
