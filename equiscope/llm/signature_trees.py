"""Texts that share most of their word shingles, joined by signature trees.

A signature tree holds a group of texts. Each text has a bitmap with a bit for every shingle, longer for
longer texts; each node above has the bits of all its texts combined, and the range of their sizes. Walking down a tree against
itself drops a pair of nodes as soon as the bits that both have are too few for any two of their texts to
be similar. Texts that are joined already, directly or through others, are passed over.

There is one tree for each rare shingle that several texts have among their first few. Shingles are taken
in one fixed order, common ones last: two similar texts always meet in a tree this way, while passages that
many texts share bring none together. Pairs that the bitmaps let through are clusters, and trees over the
clusters' whole shingle sets find the links.

Trees have a bounded size. A cluster that is larger is split: each part is joined by itself and to the
cluster's first text; only texts that are still apart from that one then meet all the other parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope.llm.components import components
from equiscope.llm.id_filter import rows_with_ids
from equiscope.llm.storage import stored
from equiscope.llm.word_hashes import mixed, shingle_hashes, text_batches

#: Words of a shingle, and the percentage of common shingles (of all that either text has) that links two texts.
SHINGLE_WORDS, PERCENT = 5, 80
#: Bytes of the shortest bitmap, and nodes below each node of a tree.
LEAST_BYTES, FAN = 32, 8
#: A shingle is common if it makes up more than one in so many of all; so there are fewer common ones than this.
COMMON = 500_000
#: Shingles that are counted together when looking for common ones.
COUNTED = 2_000_000
#: Texts in a tree of bitmaps, and shingles in a tree of whole sets.
TREE_TEXTS, TREE_SHINGLES = 20_000, 1_000_000


def bitmaps(hashes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A bitmap for each text, from the shingle hashes of one after another; it has two to four bits for each shingle."""
    found = []
    for end, count in zip(np.cumsum(counts), counts, strict=True):
        bits = np.zeros(max(8 * LEAST_BYTES, 2 << int(count - 1).bit_length()) if count else 8 * LEAST_BYTES, bool)
        bits[hashes[end - count : end] & np.uint64(len(bits) - 1)] = True
        found.append(np.packbits(bits, bitorder="little").tobytes())
    return found


class SignatureTree:
    """Texts with their bitmaps and sizes (shingles), and above them nodes with combined bits and ranges of sizes."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray, asking: np.ndarray, percent: int) -> None:
        """`bits` has the bitmaps as rows of 64-bit words. Texts with equal `groups` are joined already.

        `asking` has some columns of flags; of each, one text of a link has the flag at least.
        """
        # Similar texts stand together: by size class, then by the first bits of their bitmaps.
        self.order = np.lexsort((bits[:, 0], np.log(sizes) // np.log(1.25)))
        self.groups, self.percent = groups[self.order], percent
        bits, sizes = bits[self.order], sizes[self.order].astype(np.int64)
        spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)  # shingles that found their bit taken
        self.levels = [(bits, sizes, sizes, spare, asking[self.order])]
        while len(bits) > 1:
            heads = np.arange(0, len(bits), FAN)
            over = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.logical_or)
            self.levels.append(tuple(combined.reduceat(column, heads, axis=0) for combined, column in zip(over, self.levels[-1], strict=True)))
            bits = self.levels[-1][0]

    def _hopeful(self, level: int, a: int, b: int) -> list[tuple[int, int, int]]:
        """Pairs of nodes below `a` and `b` that may hold similar texts, by the greatest overlap that is possible."""
        one, other = slice(a * FAN, (a + 1) * FAN), slice(b * FAN, (b + 1) * FAN)
        bits, least, most, spare, asking = self.levels[level]
        common = np.bitwise_count(bits[one, None] & bits[None, other]).sum(axis=2, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(spare[one, None], spare[other]), np.minimum(most[one, None], most[other]))
        hopeful = (100 + self.percent) * overlap >= self.percent * (least[one, None] + least[other])
        hopeful &= (asking[one, None] | asking[other]).all(axis=2)
        if a == b:
            hopeful = np.triu(hopeful, 0 if level else 1)
        return [(level, one.start + i, other.start + j) for i, j in np.argwhere(hopeful)[::-1].tolist()]

    def _joined(self, level: int, a: int, b: int) -> bool:
        width = FAN**level
        one, other = self.groups[a * width : (a + 1) * width], self.groups[b * width : (b + 1) * width]
        return bool((one == one[0]).all() and (other == one[0]).all())

    def links(self, similar: Callable[[int, int], bool]) -> list[tuple[int, int]]:
        """Pairs of texts that the bitmaps allow and `similar` confirms: enough to connect all that are linked."""
        found, pairs = [], [(len(self.levels) - 1, 0, 0)]
        while pairs:
            level, a, b = pairs.pop()
            if self._joined(level, a, b):
                continue
            if level:
                pairs += self._hopeful(level - 1, a, b)
            elif similar(x := int(self.order[a]), y := int(self.order[b])):
                found.append((x, y))
                self.groups[self.groups == self.groups[b]] = self.groups[a]
        return found


def links(maps: list[bytes], sizes: np.ndarray, groups: np.ndarray, asking: np.ndarray, percent: int,
          similar: Callable[[int, int], bool]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links among texts with bitmaps of any length, and the texts' groups after joining them.

    Similar texts have bitmaps of one length or of two that follow each other. So there is a tree for each
    length, with the texts of the next length, whose bitmaps are folded in half.
    """
    lengths, found = np.array([len(own) for own in maps]), []
    for length in np.unique(lengths):
        some = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        words = [np.frombuffer(maps[k], np.uint64).reshape(-1, length // 8) for k in some]
        tree = SignatureTree(np.stack([np.bitwise_or.reduce(own, axis=0) for own in words]), sizes[some], groups[some],
                             np.stack([asking[some], lengths[some] == length], axis=1), percent)
        for a, b in tree.links(lambda a, b: similar(int(some[a]), int(some[b]))):
            found.append((int(some[a]), int(some[b])))
            groups = np.where(groups == groups[some[b]], groups[some[a]], groups)
    return found, groups


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The hashes, in order, of shingles that make up more than one in COMMON of all: fewer than COMMON."""

    def often(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        kept = times > max(1, times.sum() / COMMON)
        return pa.RecordBatch.from_arrays([pa.array([None, *found[kept].view(np.int64).tolist()], pa.int64()),
                                           pa.array([times.sum(), *times[kept]], pa.int64())], ["shingle", "times"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for some in text_batches(x.as_py() for x in batch["text"]):
                held.append(shingle_hashes(some, words, lower=True)[0])
                if sum(map(len, held)) >= COUNTED:
                    yield often(held)
                    held = []
        if held:
            yield often(held)

    times = stored(texts.select("text").mapInArrow(counted, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times")),
                   "shingle-counts")
    total = times.filter("shingle is null").agg(F.sum("times")).first()[0] or 0
    rows = times.filter(F.col("shingle").isNotNull() & (F.col("times") > total / COMMON)).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _signed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each text's n_shingles, a 128-bit name of its set, its bitmap, and its first shingles (none without words)."""
    shared = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, words))

    def first(hashes: np.ndarray) -> np.ndarray:
        """So many shingles, rare ones first, that similar texts have one of them in common."""
        common = shared.value
        late = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes if len(common) else np.zeros(len(hashes), bool)
        return np.concatenate([hashes[~late], hashes[late]])[: len(hashes) + 1 + -len(hashes) * percent // 100]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for some in text_batches(x.as_py() for x in batch["text"]):
                hashes, counts = shingle_hashes(some, words, lower=True)
                ends = np.cumsum(counts)
                names = np.zeros((2, len(some)), np.uint64)
                if len(hashes):
                    names[:, counts > 0] = [np.add.reduceat(mixed(hashes + np.uint64(salt)), (ends - counts)[counts > 0]) for salt in (0, 1)]
                firsts = [first(hashes[end - n : end]) if n else hashes[:0] for end, n in zip(ends, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(at, len(some)), pa.array(counts, pa.int64()), *map(pa.array, names.view(np.int64)),
                     pa.array(bitmaps(hashes, counts), pa.binary()),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, firsts)]).astype(np.int32), np.concatenate(firsts).view(np.int64))],
                    ["doc", "n_shingles", "set_a", "set_b", "bitmap", "firsts"])
                at += len(some)

    return texts.mapInArrow(signed, "doc long, n_shingles long, set_a long, set_b long, bitmap binary, firsts array<long>")


def _clusters(members: DataFrame, percent: int) -> DataFrame:
    """Columns cluster and doc: texts of each tree that the bitmaps connect, a cluster being named after its least text."""

    def connected(rows: pa.Table) -> pa.Table:
        docs, n = rows["doc"].to_numpy(), len(rows)
        _, groups = links(rows["bitmap"].to_pylist(), rows["n_shingles"].to_numpy(), np.arange(n), np.ones(n, bool), percent, lambda a, b: True)
        _, group, sizes = np.unique(groups, return_inverse=True, return_counts=True)
        least = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(least, group, docs)
        kept = sizes[group] > 1
        return pa.table({"cluster": least[group][kept], "doc": docs[kept]})

    return members.groupBy("tree").applyInArrow(connected, "cluster long, doc long")


def _links(tasks: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (high, low) within each cluster's part; `tasks` has cluster, part, doc, group and asking."""

    def linked(rows: pa.Table) -> pa.Table:
        docs = rows["doc"].to_numpy()
        parts = [shingle_hashes(batch, words, lower=True) for batch in text_batches(rows["text"].to_pylist())]
        hashes, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
        ends = np.cumsum(counts)
        own = lambda k: hashes[ends[k] - counts[k] : ends[k]]

        def similar(a: int, b: int) -> bool:
            common = len(np.intersect1d(own(a), own(b), assume_unique=True))
            return 100 * common >= percent * (counts[a] + counts[b] - common)

        filled = np.flatnonzero(counts)
        maps = bitmaps(hashes, counts)
        found, _ = links([maps[k] for k in filled], counts[filled], rows["group"].to_numpy()[filled], rows["asking"].to_numpy()[filled],
                         percent, lambda a, b: similar(filled[a], filled[b]))
        pairs = docs[filled[np.array(found, np.int64).reshape(-1, 2)]]
        return pa.table({"high": pairs.max(axis=1), "low": pairs.min(axis=1)})

    return texts.join(tasks, "doc").groupBy("cluster", "part").applyInArrow(linked, "high long, low long")


def _parts(shingles: Column) -> Column:
    return F.greatest(F.ceil(shingles / F.lit(TREE_SHINGLES)), F.lit(1)).cast("int")


def _place(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc"), parts).cast("int")


def _every(parts: Column) -> Column:
    return F.sequence(F.lit(0), parts - 1)


def _within_parts(clusters: DataFrame) -> DataFrame:
    """Tasks that join each part of a cluster, and the cluster's first text with it."""
    part = F.when(F.col("doc") == F.col("cluster"), _every(F.col("parts"))).otherwise(F.array(_place(F.col("parts"))))
    return clusters.select("cluster", "doc", F.col("doc").alias("group"), F.lit(True).alias("asking"),
                           F.explode(F.transform(part, lambda p: F.struct(p.alias("a"), F.lit(0).alias("b")))).alias("part"))


def _across_parts(clusters: DataFrame, reached: DataFrame) -> DataFrame:
    """Tasks that join texts still apart from their cluster's first one to every part of the cluster."""
    large = clusters.filter("parts > 1")
    own, first = (reached.select(F.col("node").alias(key), F.col("component").alias(name)) for key, name in (("doc", "group"), ("cluster", "main")))
    large = (large.join(own, "doc", "left").join(first, "cluster", "left")
             .withColumns({"group": F.coalesce("group", "doc"), "main": F.coalesce("main", "cluster")})
             .withColumn("apart", F.col("group") != F.col("main")))
    apart = large.filter("apart").groupBy("cluster").agg(_parts(F.sum("n_shingles")).alias("parts_apart"))
    task = lambda a, b, asking: F.struct(F.struct(a.alias("a"), b.alias("b")).alias("part"), asking.alias("asking"))
    met = F.transform(_every(F.col("parts_apart")), lambda a: task(a, _place(F.col("parts")), F.lit(False)))
    asks = F.transform(_every(F.col("parts")), lambda b: task(_place(F.col("parts_apart")), b, F.lit(True)))
    return (large.join(apart, "cluster").select("cluster", "doc", "group", F.explode(F.when(F.col("apart"), F.concat(met, asks)).otherwise(met)).alias("task"))
            .select("cluster", "doc", "group", "task.asking", "task.part"))


def linked_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Each row's `id`, n_shingles and component_id, the smallest id that links lead to.

    Two texts are linked if `percent` or more of their distinct `words`-word shingles are common. Words are runs without
    ASCII white space, with A-Z in lower case; a text with fewer words is one shingle. A null text or one without words
    has no shingles and no links: its component is its own id. Rows with a null id have a null component. Repeated rows
    stay repeated. If an id has several texts, the links of each count for it.
    """
    texts = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(_signed(texts, words, percent), "signatures")
    known = signed.filter("n_shingles > 0 and doc is not null")
    # Equal sets are one text from here on.
    sets = known.groupBy("set_a", "set_b").agg(F.min("doc").alias("doc"), F.count("*").alias("size"), *(
        F.first(c).alias(c) for c in ("n_shingles", "bitmap", "firsts")))
    sets = stored(sets, "shingle-sets")
    met = sets.select("doc", F.explode("firsts").alias("shingle"))
    trees = met.groupBy("shingle").agg(F.min("doc").alias("tree"), F.max("doc").alias("last")).filter("last > tree").drop("last")
    members = stored(met.join(trees, "shingle").select("tree", "doc").distinct(), "tree-members")
    large = members.groupBy("tree").count().filter(F.col("count") > TREE_TEXTS).select("tree")
    small = members.join(large, "tree", "left_anti").join(sets.select("doc", "n_shingles", "bitmap"), "doc")
    clusters = _clusters(small, percent).union(members.join(large, "tree", "left_semi")).distinct()
    clusters = stored(clusters.join(known.groupBy("doc").agg(F.sum("n_shingles").alias("n_shingles")), "doc"), "clusters")
    sizes = clusters.groupBy("cluster").agg(_parts(F.sum("n_shingles")).alias("parts"))
    clusters = clusters.join(sizes, "cluster")
    compared = stored(rows_with_ids(texts, "doc", clusters.select("doc")), "clustered-texts")
    several = sets.filter("size > 1").select("set_a", "set_b", F.col("doc").alias("first"))
    nodes = signed.drop("bitmap", "firsts").join(several, ["set_a", "set_b"], "left").withColumn("node", F.coalesce("first", "doc"))
    same_id = known.groupBy("doc").agg(F.count("*").alias("rows")).filter("rows > 1").select("doc")
    same_id = nodes.filter("n_shingles > 0").join(same_id, "doc").select(F.col("doc").alias("high"), F.col("node").alias("low"))
    near = components(_links(_within_parts(clusters), compared, words, percent).union(same_id))
    more = _links(_across_parts(clusters, near), compared, words, percent)
    reached = components(near.select(F.col("node").alias("high"), F.col("component").alias("low")).union(more))
    return nodes.join(reached, "node", "left").select(
        F.col("doc").alias(id), "n_shingles", F.when(F.expr("n_shingles > 0 and doc is not null"), F.coalesce("component", "node"))
        .otherwise(F.col("doc")).alias("component_id"))
