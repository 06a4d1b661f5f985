import math
import random

from hypothesis import given, settings, strategies as st

from equiscope.operators.ranking import average_rank, row_index, sort_by_key

from helpers import r_rank

# Made-up values covering ties, a null, NaN, an infinity and zero.
EDGE = [(10, 0.5), (20, 0.2), (30, 0.5), (40, None), (50, float("nan")), (60, float("inf")), (70, 0.0)]


def _ranks(spark, rows, descending):
    df = spark.createDataFrame([(2010, k, v) for k, v in rows], "YEAR int, CBSA long, VALUE double")
    out = average_rank(df, ["YEAR"], "VALUE", "CBSA", descending).collect()
    return {r.CBSA: r.RANK for r in out}


def test_ascending_edge_cases(spark):
    assert _ranks(spark, EDGE, False) == {10: 3.5, 20: 2, 30: 3.5, 40: 6, 50: 7, 60: 5, 70: 1}


def test_descending_edge_cases(spark):
    assert _ranks(spark, EDGE, True) == {10: 2.5, 20: 4, 30: 2.5, 40: 7, 50: 6, 60: 1, 70: 5}


def test_negative_zero_ties_with_zero(spark):
    got = _ranks(spark, [(1, 0.0), (2, -0.0), (3, 1.0)], True)
    assert got == {1: 2.5, 2: 2.5, 3: 1}


values = st.lists(st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.25, 0.5, 1.0, float("inf")]),
                            st.floats(-5, 5, allow_nan=False)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(values, st.booleans())
def test_matches_brute_force(spark, vals, descending):
    keys = random.Random(len(vals)).sample(range(1000), len(vals))
    got = _ranks(spark, list(zip(keys, vals)), descending)
    want = r_rank(vals, keys, descending)
    assert [got[k] for k in keys] == want
    n = len(vals)
    assert math.isclose(sum(want), n * (n + 1) / 2)


def test_groups_are_ranked_separately_and_directions_can_differ(spark):
    df = spark.createDataFrame(
        [(2010, "up", 1, 1.0), (2010, "up", 2, 2.0), (2010, "down", 1, 1.0), (2010, "down", 2, 2.0),
         (2011, "up", 1, 5.0)], "YEAR int, M string, CBSA long, VALUE double")
    out = average_rank(df, ["YEAR", "M"], "VALUE", "CBSA", df.M == "down").collect()
    got = {(r.YEAR, r.M, r.CBSA): r.RANK for r in out}
    assert got == {(2010, "up", 1): 1, (2010, "up", 2): 2, (2010, "down", 1): 2, (2010, "down", 2): 1,
                   (2011, "up", 1): 1}


def test_row_index_and_descending_positions(spark):
    df = spark.createDataFrame([(2010, 12060), (2010, 47900), (2010, 33460), (2011, 5)], "YEAR int, CBSA long")
    idx = {(r.YEAR, r.CBSA): r.INDEX for r in row_index(df, ["YEAR"], "CBSA").collect()}
    assert idx == {(2010, 12060): 1, (2010, 33460): 2, (2010, 47900): 3, (2011, 5): 1}
    pos = {(r.YEAR, r.CBSA): r.POSITION for r in sort_by_key(df, ["YEAR"], "CBSA").collect()}
    assert pos[(2010, 47900)] == 1 and pos[(2010, 12060)] == 3


def _split_ranks(spark, rows, descending, split_above, key_type="long"):
    df = spark.createDataFrame([(2010, k, v) for k, v in rows], f"YEAR int, CBSA {key_type}, VALUE double")
    out = average_rank(df, ["YEAR"], "VALUE", "CBSA", descending, split_above=split_above).collect()
    return {r.CBSA: r.RANK for r in out}


@settings(max_examples=10, deadline=None)
@given(values, st.booleans(), st.integers(1, 6))
def test_split_groups_match_brute_force(spark, vals, descending, split_above):
    keys = random.Random(len(vals) + 7).sample(range(1000), len(vals))
    got = _split_ranks(spark, list(zip(keys, vals)), descending, split_above)
    assert [got[k] for k in keys] == r_rank(vals, keys, descending)


def test_big_group_split_into_ranges_is_exact(spark):
    # Made-up rows: many ties, a hot value, missing values and text keys in both directions.
    rng = random.Random(3)
    pool = [0.0, 0.5, 1.0, float("inf"), float("-inf"), None, float("nan")]
    vals = [rng.choice(pool) if rng.random() < 0.4 else round(rng.uniform(-3, 3), 2) for _ in range(3000)]
    keys = [f"{rng.randrange(10**11):011d}" for _ in range(3000)]
    keys = list(dict.fromkeys(keys))
    vals = vals[:len(keys)]
    for descending in (False, True):
        got = _split_ranks(spark, list(zip(keys, vals)), descending, 40, "string")
        want = r_rank(vals, keys, descending)
        assert [got[k] for k in keys] == want


def test_split_keeps_small_groups_whole_and_groups_apart(spark):
    rows = [(2010 + (i % 3), i, float(i % 17)) for i in range(600)] + [(2013, 1, 1.0)]
    df = spark.createDataFrame(rows, "YEAR int, CBSA long, VALUE double")
    got = {(r.YEAR, r.CBSA): r.RANK for r in
           average_rank(df, ["YEAR"], "VALUE", "CBSA", True, split_above=30).collect()}
    for year in (2010, 2011, 2012, 2013):
        mine = [(k, v) for y, k, v in rows if y == year]
        want = r_rank([v for _, v in mine], [k for k, _ in mine], True)
        assert [got[(year, k)] for k, _ in mine] == want


def test_group_sizes_come_with_ranks_whether_split_or_not(spark):
    rows = [(2010 + (i % 3), i, None if i % 11 == 0 else float(i % 17)) for i in range(600)] + [(2013, 1, 1.0)]
    df = spark.createDataFrame(rows, "YEAR int, CBSA long, VALUE double")
    want = {y: sum(1 for r in rows if r[0] == y) for y in (2010, 2011, 2012, 2013)}
    for split_above in (30, None):
        out = average_rank(df, ["YEAR"], "VALUE", "CBSA", False, split_above=split_above, size_col="N").collect()
        assert len(out) == len(rows)
        assert all(r.N == want[r.YEAR] for r in out)
        ranks = {(r.YEAR, r.CBSA): r.RANK for r in out}
        mine = [(k, v) for y, k, v in rows if y == 2011]
        assert [ranks[(2011, k)] for k, _ in mine] == r_rank([v for _, v in mine], [k for k, _ in mine], False)


def test_rows_without_a_group_keep_their_ranks_when_groups_are_split(spark):
    rows = [(None if i % 5 == 0 else 2010, i, float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "YEAR int, CBSA long, VALUE double")
    found = [average_rank(df, ["YEAR"], "VALUE", "CBSA", split_above=n, size_col="N").collect() for n in (10, None)]
    assert len(found[0]) == 100 and {(r.CBSA, r.RANK, r.N) for r in found[0]} == {(r.CBSA, r.RANK, r.N) for r in found[1]}


def test_numbers_and_missing_values_share_one_window(spark, capsys):
    rows = spark.createDataFrame([(1, 3, 0.5), (1, 2, None), (1, 1, None), (1, 4, 0.5), (1, 1, None)], "g int, k long, v double")
    ranked = average_rank(rows, ["g"], "v", "k")
    ranked.explain("simple")
    assert capsys.readouterr().out.count("- Window [") == 1
    assert sorted((r.k, r.RANK) for r in ranked.collect()) == [(1, 3.0), (1, 4.0), (2, 5.0), (3, 1.5), (4, 1.5)]
