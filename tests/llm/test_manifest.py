"""Proofs beside those of a plain tree built level by level; all rows are made up for these tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from equiscope.llm import manifest as M

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf the digests beside its path, level by level."""
    beside, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // 8 * 8
            beside[leaf] += [*nodes[run:place], *nodes[place + 1 : run + 8]]
        nodes, at = [H(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], [place // 8 for place in at]
    return nodes[0], beside


def plain_proofs(rows):
    """(id, leaf) to root and proof, of rows of (tree, id, leaf)."""
    trees = {}
    for tree, id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(tree, []).append((id, leaf))
    grown = {tree: plain_tree([leaf for _, leaf in leaves]) for tree, leaves in trees.items()}
    root, above = plain_tree([subroot for subroot, _ in grown.values()])
    return {(tree, *leaf): (grown[tree][0], root, H(*own, *top))
            for (tree, leaves), top in zip(trees.items(), above) for leaf, own in zip(leaves, grown[tree][1])}


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, block_levels):
    sizes = {"en": 700, "de": 64, None: 9, "": 8, "é": 1, "z": 2, "a": 513, "b": 1, "c": 1, "d": 1}
    rows = [(tree, id, H(str(tree), str(id))) for tree, size in sizes.items() for id in random.Random(1).sample(range(-5000, 5000), size)]
    rows += [("en", None, H("no id"))]
    leaves = spark.createDataFrame(rows, "tree string, id long, leaf string").withColumn("root", F.lit("replaced"))
    found = M.with_proofs(leaves, "tree", "id", block_levels=block_levels)
    assert found.columns == ["tree", "id", "leaf", "subroot", "root", "witness"]
    found = found.withColumns({"proof": M.witness_digest(F.col("witness")), "folded": M.folded(F.col("leaf"), F.col("witness")),
                               "changed": M.folded(F.lit(H("changed")), F.col("witness"))}).collect()
    assert {(r.tree, r.id, r.leaf): (r.subroot, r.root, r.proof) for r in found} == plain_proofs(rows)
    assert len(found) == len(rows) and all(r.folded == r.root != r.changed for r in found)


def test_repeated_rows_are_leaves_of_their_own_and_no_rows_give_none(spark):
    leaves = spark.createDataFrame([("en", 1, H("x"))] * 10, "tree string, id long, leaf string")
    found = M.with_proofs(leaves, "tree", "id").withColumn("folded", M.folded(F.col("leaf"), F.col("witness"))).collect()
    assert len(found) == 10 and {r.root for r in found} == {plain_tree([H("x")] * 10)[0]} == {r.folded for r in found}
    assert M.with_proofs(leaves.limit(0), "tree", "id").collect() == []


def test_digest_tells_nulls_and_lengths_apart(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a long, b string, c string").select(M.digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == H("1:7", "-", "3:é:")
