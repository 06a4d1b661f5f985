"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

The rows of every tree are its leaves, in order. Each run of ARITY nodes is hashed to a node of the next
level, until one is left; the trees' roots are the leaves of one last tree. A leaf's witness holds the
digests beside its path to the root, so anyone who has the row and the witness can recompute the root.

Trees grow by appending. A new node is given the nodes that its open run has already as the left part of
its witness, and is added to the right part of theirs; a full run becomes a node that is appended one
level up. Every task grows an aligned block of leaves this way. The roots of the blocks are then appended
to the tree above in the same manner, so no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscope.llm.storage import stored

#: Nodes that are hashed together.
ARITY = 8
#: Levels that one task grows, and so the leaves of its block.
BLOCK_LEVELS = 4

WITNESS = T.ArrayType(T.StructType([T.StructField("left", T.BinaryType()), T.StructField("right", T.BinaryType())]))


def digest(*values: Column) -> Column:
    """SHA-256 of the values: each `-` if null, else its UTF-8 length, a colon and itself."""
    text = [value.cast("string") for value in values]
    spelled = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*spelled).cast("binary"), 256)


class OpenTree:
    """A tree that leaves are appended to, with the witness that every node has so far."""

    def __init__(self) -> None:
        self.runs: list[list[str]] = []  # each level's open run
        self.witnesses: list[list[list[str]]] = []  # what is left and right of each node in its run

    def append(self, node: str, level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
            self.witnesses.append([])
        run, witnesses = self.runs[level], self.witnesses[level]
        for open_witness in witnesses[len(witnesses) - len(run):]:
            open_witness[1] += node
        witnesses.append(["".join(run), ""])
        run.append(node)
        if len(run) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        node = hashlib.sha256("".join(self.runs[level]).encode()).hexdigest()
        self.runs[level] = []
        self.append(node, level + 1)

    def close(self, levels: int | None = None) -> str:
        """Complete the open runs and return the root: that `levels` above the leaves, or the first node that is alone."""
        level = 0
        while level < levels if levels is not None else len(self.witnesses[level]) > 1:
            if self.runs[level]:
                self._complete(level)
            level += 1
        del self.witnesses[level:]
        return self.runs[level][0]

    def witness(self, leaf: int) -> list[list[str]]:
        """Of each level from the leaf up, the digests left and right of its path."""
        return [nodes[leaf // ARITY**level] for level, nodes in enumerate(self.witnesses)]


def _grown(block: pa.Table, levels: int) -> pa.Table:
    """A block's rows with the block's root, `levels` up or the tree's, and each leaf's witness within the block."""
    block = block.sort_by("__index")
    tree = OpenTree()
    for leaf in block["__node"].to_pylist():
        tree.append(leaf)
    root = tree.close(None if block["__size"][0].as_py() <= ARITY**levels else levels)
    beside = [level for leaf in range(len(block)) for level in tree.witness(leaf)]
    sides = [pa.array([bytes.fromhex(level[side]) for level in beside], pa.binary()) for side in (0, 1)]
    ends = pa.array([leaf * len(tree.witnesses) for leaf in range(len(block) + 1)], pa.int32())
    witnesses = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"]))
    return block.append_column("__root", pa.array([root] * len(block))).append_column("__witness", witnesses)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """`nodes` with their place in their tree (`__index`, from 0) and the tree's number of leaves (`__size`).

    Rows are put in order by ranges, however many a tree has; the counts of the ranges before give a range's first place.
    """
    placed = stored(nodes.repartitionByRange("__tree", *order).sortWithinPartitions("__tree", *order)
                    .withColumn("__place", F.monotonically_increasing_id()), "ordered-leaves")
    placed = placed.withColumn("__range", F.shiftright("__place", 33))  # the upper bits number the ranges
    tree = Window.partitionBy("__tree")
    ranges = placed.groupBy("__tree", "__range").agg(F.min("__place").alias("first"), F.count("*").alias("many")).select(
        "__tree", "__range", (F.sum("many").over(tree.orderBy("__range")) - F.col("many") - F.col("first")).alias("__shift"),
        F.sum("many").over(tree).alias("__size"))
    return (placed.join(ranges, ["__tree", "__range"]).withColumn("__index", F.col("__place") + F.col("__shift"))
            .drop("__place", "__range", "__shift"))


def _witnessed(nodes: DataFrame, order: Sequence[str], levels: int) -> DataFrame:
    """`nodes` (`__tree`, `__node` and others) with the tree's `__root` and their `__witness` up to it."""
    block = ARITY**levels
    nodes = _numbered(nodes, order)
    largest = nodes.agg(F.max("__size")).first()[0] or 0
    grown = []
    while True:
        schema = T.StructType([*nodes.schema, T.StructField("__root", T.StringType()), T.StructField("__witness", WITNESS)])
        blocks = nodes.groupBy("__tree", F.expr(f"__index div {block}"))
        grown.append(stored(blocks.applyInArrow(lambda rows: _grown(rows, levels), schema), "tree-blocks"))
        if largest <= block:
            break
        largest = -(-largest // block)
        nodes = grown[-1].filter(f"__index % {block} = 0").select(
            "__tree", F.col("__root").alias("__node"), F.expr(f"__index div {block}").alias("__index"),
            F.ceil(F.col("__size") / block).alias("__size"))
    found = grown.pop()
    while grown:
        above = found.select("__tree", F.col("__index").alias("__block"), F.col("__root").alias("__top"), F.col("__witness").alias("__above"))
        found = (grown.pop().withColumn("__block", F.expr(f"__index div {block}")).join(above, ["__tree", "__block"])
                 .withColumns({"__root": F.col("__top"), "__witness": F.concat("__witness", "__above")}).drop("__block", "__top", "__above"))
    return found.drop("__index", "__size")


def with_proofs(leaves: DataFrame, tree: str, id: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """`leaves` with columns subroot (of the row's tree), root (of all) and witness (from the leaf to the root).

    `leaf` holds each row's `digest`. Rows with equal `tree` make a tree, in ascending order of `id`, null first and
    ties by their digests; the trees are in bytewise order of their names, null first. Every row is a leaf, repeated
    ones too. A tree of one row has that leaf as its root. Columns named subroot, root or witness are replaced, others
    stay; without rows there is no root. The rows travel, so leave long texts out.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # never null, in the same order
    rows = leaves.drop("subroot", "root", "witness")
    grown = _witnessed(rows.withColumns({"__tree": name, "__node": F.col(leaf)}), [id, leaf], block_levels).withColumnsRenamed(
        {"__root": "subroot", "__witness": "__own"})
    subroots = grown.select(F.col("__tree").alias("__name"), F.lit("").alias("__tree"), F.col("subroot").alias("__node")).distinct()
    roots = _witnessed(subroots, ["__name"], block_levels).select(F.col("__name").alias("__tree"), F.col("__root").alias("root"), "__witness")
    return grown.join(roots, "__tree").select(*rows.columns, "subroot", "root", F.concat("__own", "__witness").alias("witness"))


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness; it is the manifest's if neither was changed."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(
        F.concat(_hex(level["left"]), node, _hex(level["right"])).cast("binary"), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of a witness's digests, from the leaf's level up and from left to right."""
    spelled = F.transform(witness, lambda level: F.concat(_hex(level["left"]), _hex(level["right"])))
    return F.sha2(F.array_join(spelled, "").cast("binary"), 256)
