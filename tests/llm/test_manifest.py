"""Manifests against a tree that is built level by level."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from keyfold.llm.manifest import add_witnesses, folded_root, row_digest, witness_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def by_hand(nodes):
    """The root of some digests, and each one's siblings on the way."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def expected(rows):
    """`rows` are `(source, doc_id, leaf)`."""
    groups = {}
    for source, doc_id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(source, []).append((doc_id, leaf))
    trees = [by_hand([leaf for _, leaf in leaves]) for leaves in groups.values()]
    root, upper = by_hand([subroot for subroot, _ in trees])
    return sorted(
        (str(doc_id), leaf, subroot, root, digest(*own, *above))
        for leaves, (subroot, siblings), above in zip(groups.values(), trees, upper) for (doc_id, leaf), own in zip(leaves, siblings)
    )


@pytest.mark.parametrize("block", [16, 256, 4096])
def test_matches_a_plain_tree(spark, block):
    rng, rows = random.Random(block), []
    sizes = {None: 3, "": 17, "a": 1, "B": 16, "é": 600, "zz": 33, "\U0001f600": 2, "￿": 2} | {f"s{i}": 1 for i in range(20)}
    for source, size in sizes.items():
        rows += [(source, rng.randrange(10**6), digest(str(rng.random()))) for _ in range(size)]
    rows += [rows[0], ("a", None, digest("x")), ("a", None, digest("y"))]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("place", F.lit("kept")).withColumn("root", F.lit(0))
    got = add_witnesses(table, "source", ["doc_id"], block=block)
    assert got.columns == ["source", "doc_id", "leaf", "place", "steps", "subroot", "root"]
    got = got.select("*", witness_digest().alias("proof"), folded_root("leaf").alias("folded"), folded_root(F.lit(digest("z"))).alias("other"))
    got = got.collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    assert all(r.folded == r.root != r.other and r.place == "kept" for r in got)


def test_single_row_and_empty_table(spark):
    table = spark.createDataFrame([("a", 1, digest("x"))], "source string, doc_id long, leaf string")
    (row,) = add_witnesses(table, "source", ["doc_id"]).collect()
    assert (row.steps, row.subroot, row.root) == ([], digest("x"), digest("x"))
    assert add_witnesses(table.limit(0), "source", ["doc_id"]).count() == 0


def test_row_digest(spark):
    table = spark.createDataFrame([(12, "é:", None), (None, "", "a" * 100_000)], "a long, b string, c string")
    got = [r[0] for r in table.select(row_digest("a", "b", F.col("c"))).collect()]
    assert got == [digest("2:12", "3:é:", "-"), digest("-", "0:", "100000:", "a" * 100_000)]
