"""Margins against hand-worked values; ranges, moves and trends against brute force. The single counts are made up."""

import math

import numpy as np
import pytest

from equiscope import catalogue as K
from equiscope import jobs
from equiscope.functions import cells as C
from equiscope.plans import precision as P

LOADED = "loaded_at timestamp, source_file string, YEAR int, CBSA long"


def panel(spark, rows):
    """Rows of (year, metro, {column: value}) as a panel with those columns."""
    columns = sorted({c for _, _, values in rows for c in values})
    return spark.createDataFrame([(None, f"acs{year}_metros.csv", year, metro, *map(values.get, columns)) for year, metro, values in rows],
                                 LOADED + "".join(f", {c} double" for c in columns))


def margins_of(spark, counts, margins):
    found = P.measure_margins(panel(spark, counts), panel(spark, margins), "CBSA").collect()
    return {(r.CBSA, r.MEASURE_NAME): (r.VALUE, r.MARGIN) for r in found}


def test_rate_margins(spark):
    owners = {"B25007e3": 30.0, "B25007e4": 10.0, "B25007e13": 40.0, "B25007e14": 20.0}
    exact = {"B25007m003": 3.0, "B25007m004": 4.0, "B25007m013": 5.0, "B25007m014": 0.0}
    found = margins_of(spark, [(2012, 1, owners), (2012, 2, owners), (2012, 3, owners), (2012, 4, owners), (2012, 5, dict.fromkeys(owners, 0.0))],
                       [(2012, 1, exact), (2012, 2, exact | {"B25007m003": 1.0, "B25007m004": 0.0, "B25007m013": 10.0}),
                        (2012, 3, exact | {"B25007m014": None}), (2012, 5, exact), (2013, 4, exact)])
    name = "Owner_occ_under_35"
    assert found[1, name] == (0.4, pytest.approx(math.sqrt(25 - 0.16 * 50) / 100))
    assert found[2, name] == (0.4, pytest.approx(math.sqrt(1 + 0.16 * 101) / 100))  # the difference would be negative
    assert found[3, name] == found[4, name] == (0.4, None)  # a missing margin, a missing row
    assert math.isnan(found[5, name][0]) and found[5, name][1] is None
    assert found[1, "Employed_35_64"] == (None, None)


def test_excluded_cells_count_and_complements_keep_the_quotients_margin(spark):
    rent = {"B25072e20": 30.0, "B25072e21": 20.0, "B25072e16": 110.0, "B25072e22": 10.0}
    poor = {f"B17001e{n}": 10.0 for n in (44, 45, 58, 59)} | {f"B17001e{n}": 2.5 for n in (15, 16, 29, 30)}
    margin = {P.margin_name("B25072", n): 2.0 for n in (20, 21, 16, 22)} | {P.margin_name("B17001", int(c[7:])): 1.0 for c in poor}
    found = margins_of(spark, [(2012, 1, rent | poor)], [(2012, 1, margin)])
    assert found[1, "Rburden_35_64"] == (0.5, pytest.approx(math.sqrt(8 - 0.25 * 8) / 100))
    assert found[1, "Prop_below_pov_65"] == (pytest.approx(0.2), pytest.approx(math.sqrt(4 + 0.64 * 8) / 50))


def test_odds_ratio_margins(spark):
    cells = lambda *values: dict(zip([f"B18120e{n}" for n in (4, 13, 22, 11, 20, 29)], map(float, values)))
    margin = {P.margin_name("B18120", n): 2.0 for n in (4, 13, 22, 11, 20, 29)}
    found = margins_of(spark, [(2012, 1, cells(20, 30, 50, 60, 20, 20)), (2012, 2, cells(20, 0, 0, 60, 20, 20)), (2004, 3, cells(1, 1, 1, 1, 1, 1))],
                       [(2012, 1, margin), (2012, 2, margin), (2004, 3, margin)])
    a, b = math.sqrt(4 - 0.04 * 12) / 100, math.sqrt(4 + (-1 if 4 >= 0.36 * 12 else 1) * 0.36 * 12) / 100
    ratio = (0.2 / 0.8) / (0.6 / 0.4)
    assert found[1, "Employ_disparity"] == (pytest.approx(ratio), pytest.approx(ratio * math.hypot(a / 0.16, b / 0.24)))
    assert found[2, "Employ_disparity"] == (math.inf, None)
    assert (3, "Employ_disparity") not in found and (3, "Owner_occ_35_64") in found


def test_sums_of_any_numbered_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, None)], "B18120m004 double, B18120m011 double, B18120m020 double")
    assert df.select(C.column_sum("B18120m", 4, 11, digits=3).col, C.column_sum("B18120m", 4, 20, digits=3).col).first()[:] == (3.0, None)


@pytest.fixture(scope="module")
def measured(spark, tables):
    return jobs.measure_margins(spark, tables).toPandas()


@pytest.fixture(scope="module")
def ranges(spark, tables):
    return jobs.rank_ranges(spark, tables).toPandas()


def test_values_are_those_of_the_ranked_measures(spark, tables, measured):
    ranked = jobs.rank_all_columns(spark, tables).toPandas()
    key = ["YEAR", "CBSA", "MEASURE_NAME"]
    both = measured.merge(ranked, on=key, how="outer", suffixes=("", "_R"))
    assert len(both) == len(ranked) == len(measured)
    assert np.array_equal(both.VALUE, both.VALUE_R, equal_nan=True)


def test_rank_ranges_match_brute_force(measured, ranges):
    both = measured.merge(ranges, on=["YEAR", "CBSA", "MEASURE_NAME"])
    assert len(both) == len(measured)
    for (_, name), group in both.groupby(["YEAR", "MEASURE_NAME"]):
        sign = -1 if K.BY_NAME[name].descending else 1
        known = [(sign * v, m) for v, m in zip(group.VALUE, group.MARGIN) if not math.isnan(m)]
        valued = group.VALUE.notna().sum()
        for r in group.itertuples():
            if math.isnan(r.MARGIN):
                assert math.isnan(r.BEST_RANK) and math.isnan(r.WORST_RANK)
                continue
            gaps = [(sign * r.VALUE - v, math.sqrt(r.MARGIN**2 + m**2)) for v, m in known]
            assert r.BEST_RANK == 1 + sum(gap > clear for gap, clear in gaps)
            assert r.WORST_RANK == valued - sum(-gap > clear for gap, clear in gaps)
            assert r.BEST_RANK <= r.RANK <= r.WORST_RANK


def test_without_margins_only_ties_share_places(spark):
    rows = [(2012, "Hburden_tot", k, v, 0.0) for k, v in enumerate([0.3, 0.1, 0.3, 0.5])] + [(2012, "Hburden_tot", 9, float("nan"), None)]
    found = P.rank_ranges(spark.createDataFrame(rows, "YEAR int, MEASURE_NAME string, CBSA long, VALUE double, MARGIN double"), "CBSA").collect()
    assert {r.CBSA: (r.RANK, r.BEST_RANK, r.WORST_RANK) for r in found} == {
        0: (2.5, 2, 3), 1: (1.0, 1, 1), 2: (2.5, 2, 3), 3: (4.0, 4, 4), 9: (5.0, None, None)}


def test_moves_are_flagged_only_when_ranges_are_apart(spark, tables, ranges):
    got = jobs.rank_stability(spark, tables).toPandas()
    at = {(r.YEAR, r.CBSA, r.MEASURE_NAME): r for r in ranges.itertuples()}
    pairs = [(r, at[r.YEAR - 1, r.CBSA, r.MEASURE_NAME]) for r in at.values() if (r.YEAR - 1, r.CBSA, r.MEASURE_NAME) in at]
    want = {}
    for now, before in pairs:
        places = [{*range(int(r.BEST_RANK), int(r.WORST_RANK) + 1)} if not math.isnan(r.BEST_RANK) else None for r in (now, before)]
        want[now.YEAR, now.CBSA, now.MEASURE_NAME] = (before.RANK - now.RANK, None if None in places else not (places[0] & places[1]))
    assert {(r.YEAR, r.CBSA, r.MEASURE_NAME): (r.PLACES_MOVED, r.BEYOND_NOISE) for r in got.itertuples()} == want
    assert any(flag for _, flag in want.values())


def test_trends_match_weighted_least_squares(spark, tables, measured):
    got = {(r.CBSA, r.MEASURE_NAME): r for r in jobs.long_run_trends(spark, tables).toPandas().itertuples()}
    counted = measured[(measured.YEAR >= 2009) & (measured.MARGIN > 0)]
    groups = {key: g for key, g in counted.groupby(["CBSA", "MEASURE_NAME"]) if len(g) > 1}
    assert got.keys() == groups.keys()
    for key, g in groups.items():
        slope = np.polyfit(g.YEAR - 2013, g.VALUE, 1, w=1 / g.MARGIN)[0]
        x = g.YEAR - np.average(g.YEAR, weights=g.MARGIN**-2)
        margin = (g.MARGIN**-2 * x**2).sum() ** -0.5
        r = got[key]
        assert (r.N_YEARS, r.FIRST_YEAR, r.LAST_YEAR) == (len(g), g.YEAR.min(), g.YEAR.max())
        assert r.SLOPE == pytest.approx(slope, rel=1e-6, abs=1e-10) and r.SLOPE_MARGIN == pytest.approx(margin)
        assert r.BEYOND_NOISE == (abs(r.SLOPE) > r.SLOPE_MARGIN)
