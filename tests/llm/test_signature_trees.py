"""Links beside those of comparing all pairs; the texts are made up for these tests, near copies among them."""

import random
import re

import numpy as np
import pytest

from equiscope.llm import signature_trees as S


def shingles(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def all_pairs(rows):
    """(id, text) to size and least id that links lead to."""
    sets = [shingles(text) for _, text in rows]
    part = {id: id for id, _ in rows}

    def find(id):
        while part[id] != id:
            id = part[id]
        return id

    for a, (one, _) in enumerate(rows):
        for b, (other, _) in enumerate(rows[:a]):
            if one is not None and other is not None and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(one), find(other)))
                part[high] = low
    return sorted((id or 0, len(s), (find(id) if s else id) or 0) for (id, _), s in zip(rows, sets, strict=True))


def made_up_rows(n=260):
    draw = random.Random(8)
    text = lambda k: [f"w{draw.randrange(400)}" for _ in range(k)]
    shared = text(40)
    rows = []
    while len(rows) < n:
        base = text(draw.choice([3, 12, 60, 150]))
        for _ in range(draw.choice([1, 1, 1, 2, 12])):  # a chain of small changes: its ends are hardly alike
            base = list(base)
            base[draw.randrange(len(base))] = draw.choice(["new", "Other"])
            rows.append(" ".join([*base, *(shared if draw.random() < 0.3 else [])]))
    rows += [None, "", " \n", "one", "ONE", "one ", "a b c d", "a  b\tc D", rows[0], rows[0].upper()]
    draw.shuffle(rows)
    return [(3 * k - 50, text) for k, text in enumerate(rows)]


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in S.linked_texts(docs).collect())


@pytest.mark.parametrize("tree_texts, tree_shingles", [(S.TREE_TEXTS, S.TREE_SHINGLES), (3, 150)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, tree_texts, tree_shingles):
    monkeypatch.setattr(S, "TREE_TEXTS", tree_texts)
    monkeypatch.setattr(S, "TREE_SHINGLES", tree_shingles)
    rows = made_up_rows()
    assert found(spark, rows) == all_pairs(rows)


def test_rows_that_share_an_id_or_have_none(spark):
    a, b = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(5, a), (5, a), (5, b), (7, a), (6, b), (8, "else"), (None, a), (9, "")]
    assert found(spark, rows) == sorted([(5, 3, 5), (5, 3, 5), (5, 2, 5), (7, 3, 5), (6, 2, 5), (8, 1, 8), (0, 3, 0), (9, 0, 9)])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert S.linked_texts(docs.limit(0)).collect() == []


def test_tree_drops_no_similar_pair():
    draw = np.random.default_rng(2)
    sets = []
    for size in draw.integers(1, 3000, 60):
        base = draw.integers(0, 2**64, size, np.uint64)
        sets += [np.unique(np.concatenate([base[draw.integers(0, size // 8 + 1):], draw.integers(0, 2**64, size // 30, np.uint64)])) for _ in range(3)]
    sizes = np.array([len(s) for s in sets])
    alike = {(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * (common := len(np.intersect1d(sets[a], sets[b]))) >= 80 * (sizes[a] + sizes[b] - common)}
    asked = set()
    S.links(S.bitmaps(np.concatenate(sets), sizes), sizes, np.arange(len(sets)), np.ones(len(sets), bool), 80,
            lambda a, b: asked.add((max(a, b), min(a, b))))
    assert alike and alike <= asked and len(asked) < 2 * len(alike)
