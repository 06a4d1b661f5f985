import random
from collections import Counter

import pytest

from equiscope.llm import source_mixing as M

SCHEMA = "doc_id long, text string, source string, size string"


def made_up_docs(n=3000):
    draw = random.Random(3)
    return [(k, "w " * draw.randint(1, 60), draw.choice("aaaaaabbc"), None) for k in range(n)]


def shared_out(sizes, weights):
    """Targets by sharing the excess again until no source is above three times its size."""
    target, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        share = left / sum(weights[s] for s in free)
        over = {s for s in free if share * weights[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if over else share * weights[s] for s in over or free}
        left, free = left - sum(3 * sizes[s] for s in over), free - over if over else set()
    return target


@pytest.mark.parametrize("group_rows", [50_000, 7])
def test_sources_come_near_their_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(M, "GROUP_ROWS", group_rows)
    rows = made_up_docs()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    docs = spark.createDataFrame(rows, SCHEMA)
    found = M.mixed(docs).toPandas()
    target = shared_out(sizes, {"a": 5, "b": 2, "c": 1})
    assert len(found) == len(rows)
    for source, own in found.groupby("source"):
        assert own["target"].iloc[0] == pytest.approx(target[source])
        assert own["taken"].sum() == pytest.approx(target[source], abs=60)
        assert own["copies"].max() - own["copies"].min() <= 1
    again = M.mixed(docs.repartition(5)).toPandas()
    assert dict(zip(found["doc_id"], found["taken"])) == dict(zip(again["doc_id"], again["taken"]))


def test_limits_reshare_the_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, "d": 30, "e": 5000, None: 7}
    found = M.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = shared_out(sizes, dict(zip(sizes, (5, 2, 1, 5, 2, 1))))
    assert {r.source: r.target for r in found} == pytest.approx(expected)


def test_mixture_has_each_row_as_often_as_drawn(spark):
    rows = [*made_up_docs(300), (None, "no id at all", "b", None), (1000, None, None, None), (1001, "", "c", None), (1002, "twice", "d", None),
            (1002, "twice", "d", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    drawn = {r.doc_id: r.copies for r in M.mixed(docs).collect() if r.doc_id != 1002}
    mix = M.mixture(docs)
    assert mix.columns == docs.columns
    counts = Counter(r.doc_id for r in mix.collect() if r.doc_id != 1002)
    assert counts == {doc: n for doc, n in drawn.items() if n}


def test_repeated_rows_come_as_often_as_they_are_drawn_together(spark):
    rows = [(1, "one two", "a", None)] * 1000 + [(k, "one two", "b", None) for k in range(2, 5002)] + [(6000, "one two", "b", None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    drawn = Counter()
    for r in M.mixed(docs, weights=(1, 14)).collect():
        drawn[r.doc_id] += r.copies
    assert 0 < drawn[1] < 500  # fewer than every second one
    assert Counter(r.doc_id for r in M.mixture(docs, weights=(1, 14)).collect()) == +drawn


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert M.mixed(docs).collect() == [] and M.mixture(docs).collect() == []
