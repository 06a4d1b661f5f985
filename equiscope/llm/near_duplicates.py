"""Near-duplicate documents by min-max hashing of their word shingles.

Each text is the set of its runs of a few words. Under every random permutation of the shingles'
hashes both the least and the greatest value are kept: each agrees between two texts with the
probability that is their similarity, so one permutation gives two signature values. The values are
joined in bands; texts that share a band are candidates, and only exact comparison of whole
shingle sets links them.

Texts with equal sets are first put together as one class. In each group of candidates, classes are
compared with the group's first one, which settles most of them. Only those that ended in another
component than the first are then compared with the rest of their group, so a group of thousands of
near copies costs about as much as its texts are long. Groups are split into blocks of bounded size,
and each task compares one block or one pair of blocks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope.llm.components import components
from equiscope.llm.id_filter import rows_with_ids
from equiscope.llm.storage import stored
from equiscope.llm.word_hashes import mixed, shingle_hashes, text_batches

#: Words of a shingle, and the share of common shingles (of all that either text has) that links two texts.
SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Signature values in a band, and the chance that a linked pair at the lowest similarity shares no band.
BAND_VALUES, MISSED = 6, 1e-6
#: Shingles that a task compares at a time, about.
BLOCK_SHINGLES = 300_000

SIGNATURE_SCHEMA = "doc long, n_shingles long, set_a long, set_b long, bands array<long>"


def n_bands(similarity: float) -> int:
    """So many bands that a pair of this similarity shares none with the chance MISSED; even, half of them of maxima."""
    return 2 * math.ceil(math.log(MISSED) / math.log(1 - similarity**BAND_VALUES) / 2)


@functools.cache
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(4)
    return random.integers(0, 2**31, n, np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 2**32, n, np.uint32)


def signatures(hashes: np.ndarray, counts: np.ndarray, bands: int) -> np.ndarray:
    """Band keys (texts by bands) of texts that each have some of `hashes`."""
    factor, shift = _permutations(bands * BAND_VALUES // 2)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    values = np.empty((len(counts), 2, len(factor)), np.uint32)
    for row, (end, count) in enumerate(zip(np.cumsum(counts), counts, strict=True)):
        least, most = np.full(len(factor), 2**32 - 1, np.uint32), np.zeros(len(factor), np.uint32)
        for at in range(end - count, end, 2048):
            permuted = short[at : min(at + 2048, end), None] * factor + shift
            np.minimum(least, permuted.min(axis=0), out=least)
            np.maximum(most, permuted.max(axis=0), out=most)
        values[row] = least, most
    values = values.reshape(len(counts), bands, BAND_VALUES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), values.shape[:2])
    for k in range(BAND_VALUES):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    return keys


def with_signatures(docs: DataFrame, id: str, text: str, words: int, similarity: float) -> DataFrame:
    """Each document's number of shingles, a 128-bit name of its shingle set, and its band keys (none without words)."""
    bands = n_bands(similarity)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_batches(x.as_py() for x in batch["text"]):
                hashes, counts = shingle_hashes(texts, words, lower=True)
                filled = counts > 0
                starts = (np.cumsum(counts) - counts)[filled]
                names = np.zeros((2, len(texts)), np.uint64)
                keys = np.zeros((0, bands), np.uint64)
                if len(starts):
                    names[:, filled] = [np.add.reduceat(mixed(hashes + np.uint64(salt)), starts) for salt in (0, 1)]
                    keys = signatures(hashes, counts[filled], bands)
                ends = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(at, len(texts)), pa.array(counts, pa.int64()), *map(pa.array, names.view(np.int64)),
                     pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel())],
                    ["doc", "n_shingles", "set_a", "set_b", "bands"])
                at += len(texts)

    return docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(signed, SIGNATURE_SCHEMA)


def linked(texts: list[str], groups: np.ndarray, asking: np.ndarray, words: int, similarity: float) -> list[tuple[int, int]]:
    """Links from `asking` texts to similar ones, by places in `texts`: enough to connect all groups that have any."""
    parts = [shingle_hashes(batch, words, lower=True) for batch in text_batches(texts)]
    _, codes = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
    counts = np.concatenate([count for _, count in parts])
    ends = np.cumsum(counts)
    starts, percent, links = ends - counts, round(100 * similarity), []
    marked = np.zeros(len(codes) + 1, bool)
    for row in np.flatnonzero(asking):
        if (groups == groups[row]).all():
            continue
        own = codes[starts[row] : ends[row]]
        marked[own] = True
        common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        for other in np.flatnonzero(100 * common >= percent * (counts + counts[row] - common)):
            if groups[other] != groups[row]:
                links.append((int(row), int(other)))
                groups = np.where(groups == groups[other], groups[row], groups)
    return links


def _compared(tasks: DataFrame, docs: DataFrame, id: str, text: str, words: int, similarity: float) -> DataFrame:
    """Links (high, low) found by `tasks`: rows of center, part, doc, group and asking; a center's part is one comparison."""

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.dropna().sort_values(["doc", "text"]).drop_duplicates("doc")
        rows = rows[rows["text"].str.strip(" \t\n\v\f\r") != ""]
        found, ids = [], rows["doc"].to_numpy()
        if len(rows) > 1:
            found = linked(list(rows["text"]), rows["group"].to_numpy(), rows["asking"].to_numpy(bool), words, similarity)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["high", "low"], dtype="int64")

    texts = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    return texts.join(tasks, "doc").groupBy("center", "part").applyInPandas(compared, "high long, low long")


def _with_center(members: DataFrame) -> DataFrame:
    """Tasks that compare each group's center with the other members, a block of them at a time."""
    large = members.groupBy("center").agg(_blocks(F.sum("n_shingles")).alias("blocks")).filter("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    part = F.when(F.col("doc") == F.col("center"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc"), blocks).cast("int")))
    return members.join(large, "center", "left").select(
        "center", "doc", F.col("doc").alias("group"), (F.col("doc") == F.col("center")).alias("asking"), F.explode(part).alias("part"))


def _with_rest(members: DataFrame, reached: DataFrame) -> DataFrame:
    """Tasks that compare members outside their center's component with all others of their group but the center.

    A part is a block of these open members (`a`) beside a block of the settled or, after those, of the open ones (`b`).
    """
    own, first = (reached.select(F.col("node").alias(key), F.col("component").alias(name)) for key, name in (("doc", "group"), ("center", "first")))
    grouped = (members.filter("doc <> center").join(own, "doc", "left").join(first, "center", "left")
               .withColumns({"group": F.coalesce("group", "doc"), "first": F.coalesce("first", "center")})
               .withColumn("open", F.col("group") != F.col("first")))
    size = lambda which: F.greatest(_blocks(F.sum(F.when(which, F.col("n_shingles")))), F.lit(1))
    unsettled = grouped.groupBy("center").agg(
        size(F.col("open")).alias("n_open"), size(~F.col("open")).alias("n_settled"), F.max("open").alias("any"),
        F.count("*").alias("many")).filter("any and many > 1").drop("any", "many")
    block = F.pmod(F.xxhash64("doc"), F.when(F.col("open"), F.col("n_open")).otherwise(F.col("n_settled"))).cast("int")
    every = F.sequence(F.lit(0), F.col("n_open") - 1)
    task = lambda a, b, asking: F.struct(a.alias("a"), b.alias("b"), asking.alias("asking"))
    with_settled = F.transform(F.sequence(F.lit(0), F.col("n_settled") - 1), lambda b: task(block, b, F.lit(True)))
    with_open = F.transform(every, lambda o: task(F.least(block, o), F.col("n_settled") + F.greatest(block, o), block <= o))
    tasks = F.when(F.col("open"), F.concat(with_settled, with_open)).otherwise(F.transform(every, lambda a: task(a, block, F.lit(False))))
    return (grouped.join(unsettled, "center").select("center", "doc", "group", F.explode(tasks).alias("task"))
            .select("center", "doc", "group", "task.asking", F.struct("task.a", "task.b").alias("part")))


def _blocks(shingles: Column) -> Column:
    return F.ceil(F.coalesce(shingles, F.lit(0)) / F.lit(BLOCK_SHINGLES)).cast("int")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY) -> DataFrame:
    """Each document's `id`, n_shingles, component_id and kept.

    Documents are linked if `similarity` or more (at least 0.8 is sensible) of their distinct `words`-word
    shingles are common. Words are runs without ASCII white space, with A-Z in lower case; a text with
    fewer words is one shingle. component_id is the smallest id that links lead to, kept tells whether that is
    the document's own. A null text or one without words has no shingles and no links. Rows with a null id
    have a null component and are kept. Repeated rows stay repeated, with equal results; if an id has
    several texts, each is judged by itself, and one of them stands for it in comparisons.
    """
    signed = stored(with_signatures(docs, id, text, words, similarity), "signatures")
    known = signed.filter("n_shingles > 0 and doc is not null")
    # Equal sets have equal bands.
    classes = stored(known.groupBy("set_a", "set_b").agg(F.min("doc").alias("first"), F.count("*").alias("size"), F.first("n_shingles").alias(
        "n_shingles"), F.first("bands").alias("bands")), "classes")
    banded = classes.select(F.col("first").alias("doc"), "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc").alias("center"), F.max("doc").alias("last")).filter("last > center")
    members = stored(banded.join(shared, "band").select("center", "doc", "n_shingles").distinct(), "candidates")
    # Few documents are candidates, so theirs are the only texts that move.
    texts = docs.select(F.col(id).cast("long").alias(id), text)
    texts = stored(rows_with_ids(texts, id, members.select(F.col("doc").alias(id))), "candidate-texts")
    how = (texts, id, text, words, similarity)
    near_first = components(_compared(_with_center(members), *how))
    more = _compared(_with_rest(members, near_first), *how)
    reached = components(near_first.select(F.col("node").alias("high"), F.col("component").alias("low")).union(more))
    several = classes.filter("size > 1").select("set_a", "set_b", "first")
    return (signed.join(several, ["set_a", "set_b"], "left").withColumn("node", F.coalesce("first", "doc"))
            .join(reached, "node", "left")
            .select(F.col("doc").alias(id), "n_shingles",
                    F.when(F.expr("n_shingles > 0 and doc is not null"), F.coalesce("component", "node"))
                    .otherwise(F.col("doc")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                            similarity: float = SIMILARITY) -> DataFrame:
    """One row of `docs`, unchanged, for each group of near duplicates: that with the smallest id.

    Of rows that repeat an id and its text one is kept, and so is one of rows without an id that have equal texts.
    """
    found = near_duplicates(docs, id, text, words, similarity)
    left = docs.join(found.filter("not kept").select(id).distinct(), id, "left_anti").select(docs.columns)
    left = left.withColumn("__key", F.xxhash64(F.col(id).isNull(), id, F.col(text).isNull(), text))
    repeated = stored(left.groupBy("__key").agg(F.count("*").alias("times")).filter("times > 1").select("__key"), "repeated-rows")
    # Only repeated rows are put together, so most texts stay where they are.
    once = left.join(repeated, "__key", "left_semi").dropDuplicates([id, text])
    return left.join(repeated, "__key", "left_anti").unionByName(once).select(docs.columns)
