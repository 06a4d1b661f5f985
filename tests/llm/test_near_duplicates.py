import random

import numpy as np
import pytest

from equiscope.llm import components as C
from equiscope.llm import near_duplicates as N

SCHEMA = "doc_id long, text string, band string, n_shingles int"


def shingles(text, words):
    """The set of runs of `words` lower-case words; a shorter text is one run."""
    found = (text or "").lower().split()
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def smallest_reachable(rows, words, percent):
    """Component ids by comparing every pair."""
    sets, group = [shingles(text, words) for _, text in rows], {doc: doc for doc, _ in rows}
    for i, (a, _) in enumerate(rows):
        for j, (b, _) in enumerate(rows[:i]):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                low, high = sorted([group[a], group[b]])
                group = {doc: low if g == high else g for doc, g in group.items()}
    return group


def edited_texts():
    """Made-up texts: random ones, copies, and copies of copies with ever more changed words."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(40)]
    chain = draw.choices(words, k=200)
    for _ in range(60):
        chain = list(chain)
        chain[draw.randrange(200)] = draw.choice(words)
        texts.append(" ".join(chain))
    texts += [texts[3].upper(), texts[3], texts[50], "one two", "One  two ", "one two three"]
    draw.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("block", [300_000, 400])
def test_components_are_those_of_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_SHINGLES", block)  # small blocks split the group of edited copies
    rows = edited_texts()
    found = N.near_duplicates(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA), words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(rows, 4, 80)
    assert {r.doc_id: r.n_shingles for r in found} == {doc: len(shingles(text, 4)) for doc, text in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows_stand_alone_and_repeats_stay(spark):
    rows = [(1, None, None, 0), (2, "", None, 0), (3, " \n\t", None, 0), (None, "a b c d e f", None, 0), (4, "a b c d e f", None, 0),
            (5, "A b c d e f", None, 0), (5, "A b c d e f", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in N.near_duplicates(docs).collect() if r.doc_id)
    assert found == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 2, 4, True), (5, 2, 4, False), (5, 2, 4, False)]
    left = N.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 4]


def test_one_row_is_left_of_a_table_loaded_twice(spark):
    rows = [(k, " ".join(f"{k}w{n}" for n in range(9)), "x", 1) for k in range(20)] + [(None, "no id", None, 0), (None, "no id either", None, 0), (30, None, None, 0)]
    left = N.without_near_duplicates(spark.createDataFrame([*rows, *rows, *rows], SCHEMA)).collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows, key=str)


def test_empty_table(spark):
    assert N.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_min_and_max_agree_as_often_as_sets_are_similar():
    random_ = np.random.default_rng(2)
    common, one, other = (random_.integers(0, 2**63, n, np.uint64) for n in (600, 200, 200))
    factor, shift = N._permutations(2000)
    extremes = []
    for part in (np.concatenate([common, one]), np.concatenate([common, other])):
        values = (part >> np.uint64(32)).astype(np.uint32)[:, None] * factor + shift
        extremes.append(np.concatenate([values.min(axis=0), values.max(axis=0)]))
    assert abs((extremes[0] == extremes[1]).mean() - 0.6) < 0.05


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 300)] + [(500, 501), (501, 500), (7, 7)], "high long, low long")
    found = {r.node: r.component for r in C.components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 301), 1), 500: 500, 501: 500}
