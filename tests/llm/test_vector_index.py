import numpy as np

from equiscope.llm import vector_index as V

SCHEMA = "vec_id long, embedding array<float>, shard string"


def test_finds_nine_in_ten_of_the_nearest_over_several_shards(spark):
    random = np.random.default_rng(1)
    points = (random.normal(size=(3000, 24)) + 3 * random.normal(size=(30, 24))[random.integers(0, 30, 3000)]).astype(np.float32)
    rows = spark.createDataFrame([(k, p.tolist(), "x") for k, p in enumerate(points)], SCHEMA)
    found = V.nearest(rows, rows.filter("vec_id % 50 = 0"), k=10, shard_rows=700, block_queries=25).toPandas()
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        gaps = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        gaps[query] = np.inf
        hits += len(set(np.argsort(gaps)[:10]) & set(own["vec_id"]))
        assert list(own["rank"]) == list(range(1, 11))
        np.testing.assert_allclose(own["score"], gaps[own["vec_id"]], rtol=1e-12)
    assert hits / 600 >= 0.9


def test_finds_the_nearest_among_many_tight_groups():
    random = np.random.default_rng(81)
    points = (0.1 * random.normal(size=(8192, 64)) + random.normal(size=(80, 64))[random.integers(0, 80, 8192)]).astype(np.float32)
    graph = V.build_graph(np.arange(len(points)), points)
    queries = graph.vectors[::32]
    gaps = (graph.vectors**2).sum(axis=1) - 2 * queries @ graph.vectors.T
    found = V.search(graph, queries)[:, :10]
    assert np.mean([np.isin(a, b).mean() for a, b in zip(np.argsort(gaps, axis=1)[:, :10], found)]) >= 0.99


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (9, [1.0, 1.0]), (4, [1.0, 1.0]), (4, [1.0, 1.0]), (5, [3.0, 0.0]), (6, None), (7, [0.0, 0.0]), (8, [nan, 1.0]),
            (10, [inf, 1.0]), (11, [None, 1.0]), (None, [1.0, 0.0]), (12, [1.0, 0.0, 0.0]), (13, [])]
    docs = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    found = V.nearest(docs, docs.filter("vec_id in (0, 6, 7, 8)"), k=10).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 5, 2.0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert V.nearest(docs, docs).collect() == []
