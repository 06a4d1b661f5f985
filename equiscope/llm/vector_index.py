"""Approximate nearest neighbours by small-world graphs, one for each shard of the vectors.

Rows are dealt to shards of bounded size. Each shard holds a hierarchical navigable small-world
graph over its distinct vectors: every level is a random part of the one below, and a node's
neighbours on a level are the nearest that no closer neighbour already leads to. Levels are kept as
flat arrays of neighbour numbers. A query searches every level with a list of the best nodes so far, and
begins the next one from all of them, as groups of near vectors may have no links between them there. The shards' results are merged by exact distance.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscope.llm.storage import stored

#: Rows of a shard, about; a shard's task compares blocks of its vectors to link them.
SHARD_ROWS = 8192
#: Queries that are searched together; every block of them visits every shard.
BLOCK_QUERIES = 2048
#: Neighbours of a node (twice as many on the lowest level), nearest nodes they are chosen from, and length of the search list.
LINKS, CHOICE, SEARCH = 16, 64, 96
#: Nodes that a search carries from one level down to the next.
CARRIED = 32

GRAPH_SCHEMA = "dims int, shard int, vectors binary, levels array<binary>, ids binary, id_ends binary"


class Graph(NamedTuple):
    """Distinct vectors, levels of (node numbers, neighbours by node number or -1) from the lowest up, and each node's row ids."""

    vectors: np.ndarray
    levels: list[np.ndarray]
    ids: np.ndarray
    id_ends: np.ndarray


def _nearest(vectors: np.ndarray, nodes: np.ndarray, among: int) -> np.ndarray:
    """For each of `nodes`, the places in `nodes` of its nearest others, nearest first."""
    part = vectors[nodes]
    norms = np.einsum("ij,ij->i", part, part)
    among = min(among, len(nodes) - 1)
    found = np.empty((len(nodes), among), np.int32)
    for at in range(0, len(nodes), 512):
        apart = norms[None] - 2 * part[at : at + 512] @ part.T
        rows = np.arange(len(apart))
        apart[rows, at + rows] = np.inf
        near = np.argpartition(apart, among - 1, axis=1)[:, :among] if among else np.zeros((len(apart), 0), int)
        found[at : at + 512] = np.take_along_axis(near, np.argsort(np.take_along_axis(apart, near, 1), axis=1, kind="stable"), 1)
    return found


def _linked(vectors: np.ndarray, nodes: np.ndarray, links: int) -> np.ndarray:
    """Neighbour numbers of each node of one level, -1 where there are fewer; rows of other nodes are empty."""
    near = nodes[_nearest(vectors, nodes, CHOICE)]
    out = np.full((len(vectors), links), -1, np.int32)
    for at in range(0, len(nodes), 256):
        own, close = vectors[nodes[at : at + 256]], near[at : at + 256]
        others = vectors[close]
        to_own = np.sqrt(((others - own[:, None]) ** 2).sum(-1))
        between = np.sqrt(np.maximum(0, (others**2).sum(-1)[:, :, None] + (others**2).sum(-1)[:, None] - 2 * others @ others.transpose(0, 2, 1)))
        chosen = np.zeros(close.shape, bool)
        for k in range(close.shape[1]):
            shadowed = (chosen & (between[:, k] < to_own[:, k, None])).any(axis=1)
            chosen[:, k] = ~shadowed & (chosen.sum(axis=1) < links // 2)
        # The rest of the places go to the nearest that were passed over.
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
        out[nodes[at : at + 256], : order.shape[1]] = np.take_along_axis(close, order, 1)
    return _both_ways(out, links)


def _both_ways(out: np.ndarray, links: int) -> np.ndarray:
    """Give each node the links back from nodes that point to it, in place of its last ones."""
    source, place = np.nonzero(out >= 0)
    target = out[source, place]
    single = ~(out[target] == source[:, None]).any(axis=1)
    source, place, target = source[single], place[single], target[single]
    back = np.lexsort((source, place, target))
    target, source = target[back], source[back]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    few = nth < links // 2
    wide = np.full((len(out), links + links // 2), -1, np.int32)
    wide[:, :links] = out
    wide[target[few], links + nth[few]] = source[few]
    return wide


def build_graph(ids: np.ndarray, vectors: np.ndarray) -> Graph:
    """The graph over the distinct ones of `vectors`; equal vectors share a node with their ids in order."""
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    by_node = np.lexsort((ids, node.ravel()))
    id_ends = np.cumsum(np.bincount(node.ravel(), minlength=len(distinct)))
    height = np.random.default_rng(len(distinct)).exponential(1 / math.log(LINKS), len(distinct)).astype(int)
    height[:1] = max(1, height.max(initial=0))  # node 0 is where every search starts
    levels = [_linked(distinct, np.flatnonzero(height >= level), 2 * LINKS if level == 0 else LINKS)
              for level in range(height.max(initial=0) + 1) if len(distinct)]
    return Graph(distinct, levels, ids[by_node], id_ends)


def search(graph: Graph, queries: np.ndarray, length: int = SEARCH) -> np.ndarray:
    """For each query, the nodes found nearest, nearest first, -1 where there are fewer."""
    found = np.zeros((len(queries), 1), np.int32)
    for level in reversed(graph.levels[1:]):
        found = _searched(graph.vectors, level, queries, found, CARRIED)
    return _searched(graph.vectors, graph.levels[0], queries, found, length)


def _searched(vectors: np.ndarray, level: np.ndarray, queries: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    """The nodes of one level found nearest to each query from its nodes `begin`; all queries advance together."""
    q, n = len(queries), len(vectors)
    rows = np.arange(q)

    def apart(nodes: np.ndarray, of: np.ndarray) -> np.ndarray:
        gap = vectors[nodes] - queries[of][:, None]
        return np.where(nodes >= 0, np.einsum("ijk,ijk->ij", gap, gap), np.inf)

    length = min(length, n)
    begin = begin[:, :length]
    nodes, gaps = np.full((q, length), -1, np.int32), np.full((q, length), np.inf, vectors.dtype)
    nodes[:, : begin.shape[1]], gaps[:, : begin.shape[1]] = begin, apart(begin, rows)
    opened, seen = np.zeros((q, length), bool), np.zeros((q, n + 1), bool)  # the last column stands for no node
    seen[rows[:, None], begin] = True
    moving = rows
    while True:
        waiting = np.where(opened[moving] | (nodes[moving] < 0), np.inf, gaps[moving])
        next_ = waiting.argmin(axis=1)
        going = np.isfinite(waiting[np.arange(len(moving)), next_])
        moving, next_ = moving[going], next_[going]
        if not len(moving):
            return nodes
        opened[moving, next_] = True
        near = level[nodes[moving, next_]]
        near = np.where(seen[moving[:, None], near], -1, near)
        seen[moving[:, None], near] = True
        all_nodes = np.concatenate([nodes[moving], near], axis=1)
        all_gaps = np.concatenate([gaps[moving], apart(near, moving)], axis=1)
        kept = np.argsort(all_gaps, axis=1, kind="stable")[:, :length]
        nodes[moving], gaps[moving] = np.take_along_axis(all_nodes, kept, 1), np.take_along_axis(all_gaps, kept, 1)
        opened[moving] = np.take_along_axis(np.concatenate([opened[moving], np.zeros(near.shape, bool)], axis=1), kept, 1)


def _graph_row(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    graph = build_graph(rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(np.float32))
    return pd.DataFrame({"dims": [key[0]], "shard": [key[1]], "vectors": [graph.vectors.tobytes()],
                         "levels": [[level.tobytes() for level in graph.levels]],
                         "ids": [graph.ids.tobytes()], "id_ends": [graph.id_ends.astype(np.int64).tobytes()]})


def _graph_of(row: pd.Series) -> Graph:
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dims"])
    levels = [np.frombuffer(level, np.int32).reshape(len(vectors), -1) for level in row["levels"]]
    return Graph(vectors, levels, np.frombuffer(row["ids"], np.int64), np.frombuffer(row["id_ends"], np.int64))


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """Columns id, vector and dims of the rows that can be compared: no null, zero or non-finite vectors."""
    wide = F.col("vector")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).dropna()
            .filter(finite & F.exists(wide, lambda x: x != 0)).withColumn("dims", F.size("vector")))


def build_index(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graphs of all usable rows, one row for each shard; vectors of different lengths have shards of their own."""
    rows = usable(vectors, id, vector)
    shards = max(1, math.ceil(rows.count() / shard_rows))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("dims", "shard").applyInPandas(_graph_row, GRAPH_SCHEMA)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding",
            shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The `k` rows of `vectors` found nearest to each of `queries`: query_id, rank, `id`, score.

    Nearness is the smallest Euclidean distance (score), taken in double precision on the original
    vectors; ties go to the smaller id. A row with the query's own id is no result. Rows with a null id
    and vectors that are null, zero or not finite take no part; vectors are compared with those of the
    same length. Repeated rows count once. With fewer than `k` candidates all are returned.
    """
    index = stored(build_index(vectors, id, vector, shard_rows), "vector-index")
    asked = usable(queries, id, vector)
    blocks = max(1, math.ceil(asked.count() / block_queries))
    together = (asked.groupBy("dims", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
                .agg(F.sort_array(F.collect_set(F.struct("id", "vector"))).alias("asked")))
    visits = index.select("dims", "shard").join(together, "dims").join(index, ["dims", "shard"])

    def searched(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        graph = _graph_of(row)
        query_ids = np.array([x["id"] for x in row["asked"]])
        points = np.stack([x["vector"] for x in row["asked"]])
        found = search(graph, points.astype(np.float32), max(SEARCH, k + 1))
        out = []
        for query, point, nodes in zip(query_ids, points.astype(np.float64), found, strict=True):
            nodes = nodes[nodes >= 0]
            gaps = np.sqrt(((graph.vectors[nodes].astype(np.float64) - point) ** 2).sum(axis=1))
            ends = graph.id_ends[nodes]
            begins = np.where(nodes > 0, graph.id_ends[nodes - 1], 0)
            ids = np.concatenate([graph.ids[a : min(b, a + k + 1)] for a, b in zip(begins, ends, strict=True)])
            gaps = np.repeat(gaps, np.minimum(ends - begins, k + 1))
            best = np.lexsort((ids, gaps))
            best = best[ids[best] != query][:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": gaps[best]}))
        return pd.concat(out)

    near = (visits.groupBy("dims", "shard", "block").applyInPandas(searched, "query_id long, id long, score double")
            .groupBy("query_id", "id").agg(F.min("score").alias("score")))
    by_score = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))
