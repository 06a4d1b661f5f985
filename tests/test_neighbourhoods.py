"""Tract figures against brute force over the latest deliveries, with formulas written out here once more."""

import math

import numpy as np
import pandas as pd
import pytest

from equiscope import jobs
from equiscope.plans import neighbourhoods as N

from helpers import r_rank


def deliveries(tables):
    rows = pd.read_parquet(f"{tables}/tract_extracts.parquet")
    rows = rows[rows.source_file.str.endswith("tracts.csv")]
    rows = rows.assign(YEAR=rows.source_file.str[3:7].astype(int)).sort_values(["loaded_at", "source_file"])
    return rows[rows.YEAR >= 2005]


@pytest.fixture(scope="module")
def panel(tables):
    return deliveries(tables).drop_duplicates(["YEAR", "GEOID"], keep="last")


def cells(panel, table, *numbers):
    return panel[[f"{table}e{n}" for n in numbers]].sum(axis=1, skipna=False)


def employed(panel):
    """Numerator and denominator of the employment rate with a disability, and of that without one."""
    old = [(cells(panel, "B18020", 5, 8, 12, 15), cells(panel, "B18020", 2)), (cells(panel, "B18020", 20, 23, 27, 30), cells(panel, "B18020", 17))]
    y2008 = [(cells(panel, "B18120", 4, 11), cells(panel, "B18120", 3, 10)), (cells(panel, "B18120", 7, 14), cells(panel, "B18120", 6, 13))]
    new = [(cells(panel, "B18120", 4), cells(panel, "B18120", 4, 13, 22)), (cells(panel, "B18120", 11), cells(panel, "B18120", 11, 20, 29))]
    pick = lambda a, b, c: np.where(panel.YEAR <= 2007, a, np.where(panel.YEAR == 2008, b, c))
    return [pick(old[k][side], y2008[k][side], new[k][side]) for k in (0, 1) for side in (0, 1)]


def test_pooled_rates_match_brute_force(spark, tables, panel):
    got = jobs.tract_five_year_rates(spark, tables).toPandas()
    assert len(got) == 21 * len(panel) and not got.duplicated(["YEAR", "GEOID", "MEASURE_NAME"]).any()
    n, d, _, _ = employed(panel)
    above = cells(panel, "B17001", 44, 45, 58, 59)
    counts = {"Employed_disability": (n, d, False), "Prop_below_pov_65": (above, above + cells(panel, "B17001", 15, 16, 29, 30), True)}
    for name, (part, universe, complement) in counts.items():
        known = pd.DataFrame({"YEAR": panel.YEAR, "GEOID": panel.GEOID, "n": part, "d": universe})
        by_tract = {geo: g for geo, g in known.dropna().groupby("GEOID")}
        found = got[got.MEASURE_NAME == name]
        for r in found.itertuples():
            g = by_tract.get(r.GEOID, known.iloc[:0])
            g = g[g.YEAR.between(r.YEAR - 4, r.YEAR)]
            assert r.N_YEARS == len(g)
            if len(g) and g.d.sum():
                share = g.n.sum() / g.d.sum()
                assert r.VALUE == (1 - share if complement else share)
        for _, g in found.groupby("YEAR"):
            assert list(g.RANK) == r_rank(list(g.VALUE), list(g.GEOID), True)


def test_counts_are_pooled_across_a_change_of_layout(spark):
    columns = ["B18020e5", "B18020e8", "B18020e12", "B18020e15", "B18020e2", "B18120e4", "B18120e13", "B18120e22"]
    rows = [(2007, 1, 1.0, 0.0, 0.0, 0.0, 10.0, None, None, None), (2009, 1, None, None, None, None, None, 30.0, 10.0, 0.0),
            (2013, 1, None, None, None, None, None, None, 1.0, 1.0)]
    rows = spark.createDataFrame([(None, "f", *r) for r in rows], "loaded_at timestamp, source_file string, YEAR int, GEOID long, " + ", ".join(
        f"{c} double" for c in columns))
    found = N.pooled_rates(rows).where("MEASURE_NAME = 'Employed_disability'").collect()
    assert {r.YEAR: (r.VALUE, r.N_YEARS) for r in found} == {2007: (0.1, 1), 2009: (0.62, 2), 2013: (0.75, 1)}


def test_segregation_matches_brute_force(spark, tables, panel):
    got = {(r.YEAR, r.CBSA, r.PAIR): r for r in jobs.metro_segregation(spark, tables).collect()}
    early = panel.YEAR <= 2007
    sides = {"Poverty": (cells(panel, "B17001", *range(10, 17), *range(24, 31)), cells(panel, "B17001", *range(39, 46), *range(53, 60))),
             "Tenure": (cells(panel, "B25007", *range(13, 22)), cells(panel, "B25007", *range(3, 12))),
             "Disability": tuple(np.where(early, panel[f"B18030e{old}"], cells(panel, "B18130", *(n + 7 * k for k in range(6) for n in new)))
                                 for old, new in ((2, (4, 5)), (29, (7, 8))))}
    groups = panel[panel.CBSA.notna()].groupby(["YEAR", "CBSA"]).ngroups
    assert len(got) == 3 * groups
    for pair, (a, b) in sides.items():
        frame = pd.DataFrame({"YEAR": panel.YEAR, "CBSA": panel.CBSA, "a": a, "b": b}).dropna(subset=["CBSA"])
        for (year, metro), g in frame.groupby(["YEAR", "CBSA"]):
            r, g = got[year, metro, pair], g.dropna()
            assert r.N_TRACTS == len(g)
            if len(g) and g.a.sum() and g.b.sum():
                assert r.DISSIMILARITY == pytest.approx((g.a / g.a.sum() - g.b / g.b.sum()).abs().sum() / 2)
            else:
                assert r.DISSIMILARITY is None


def test_segregation_runs_from_none_to_complete(spark):
    renters, owners = [f"B25007e{n}" for n in range(13, 22)], [f"B25007e{n}" for n in range(3, 12)]
    tract = lambda metro, geo, a, b: (None, "f", 2012, metro, geo, *[float(a)] * 9, *[float(b)] * 9)
    rows = [tract(1, 1, 2, 4), tract(1, 2, 1, 2), tract(2, 3, 5, 0), tract(2, 4, 0, 1), tract(3, 5, 0, 3)]
    rows = spark.createDataFrame(rows, "loaded_at timestamp, source_file string, YEAR int, CBSA long, GEOID long, " + ", ".join(
        f"{c} double" for c in renters + owners))
    found = N.segregation(rows).where("PAIR = 'Tenure'").collect()
    assert {r.CBSA: r.DISSIMILARITY for r in found} == {1: 0.0, 2: 1.0, 3: None}


def test_people_to_close_the_gap(spark, tables, panel):
    got = {(r.YEAR, r.GEOID): r for r in jobs.gap_people_by_tract(spark, tables).where("MEASURE_NAME = 'Employed'").collect()}
    frame = pd.DataFrame(dict(zip("ndme", employed(panel)))).assign(YEAR=panel.YEAR.values, GEOID=panel.GEOID.values, CBSA=panel.CBSA.values).dropna()
    assert got.keys() == set(zip(frame.YEAR, frame.GEOID))
    for _, g in frame.groupby(["YEAR", "CBSA"]):
        target = g.m.sum() / g.e.sum() if g.e.sum() else None
        found = [got[key] for key in zip(g.YEAR, g.GEOID)]
        if target is None:
            assert all(r.TARGET_RATE is r.PEOPLE is r.RANK_IN_METRO is None for r in found)
            continue
        assert [r.PEOPLE for r in found] == pytest.approx(list(target * g.d - g.n))
        assert [r.RANK_IN_METRO for r in found] == r_rank([r.PEOPLE for r in found], list(g.GEOID), True)


def test_revised_figures_match_two_separate_panels(spark, tables):
    raw = jobs.tract_rows(spark, tables)
    rows = deliveries(tables)
    got = jobs.tract_report_revisions(spark, tables).toPandas()
    found = {}
    for version, keep in (("FIRST", "first"), ("CURRENT", "last")):
        chosen = rows.drop_duplicates(["YEAR", "GEOID"], keep=keep)[["YEAR", "GEOID", "source_file", "loaded_at"]]
        ids = spark.createDataFrame([(r.GEOID, r.source_file, str(r.loaded_at)) for r in chosen.itertuples()], "GEOID long, source_file string, at string")
        one = raw.join(ids.selectExpr("GEOID", "source_file", "timestamp(at) loaded_at"), ["GEOID", "source_file", "loaded_at"])
        ranked = jobs.R.rank_long(jobs.latest_measures(one, "GEOID", jobs.K.WIDE_ORDER), "GEOID", jobs.K.WIDE_ORDER).collect()
        found[version] = {(r.YEAR, r.GEOID, r.MEASURE_NAME): (r.VALUE, r.RANK) for r in ranked}
    kind = lambda v: "NaN" if v is not None and math.isnan(v) else v
    want = {key: (*found["FIRST"][key], *now) for key, now in found["CURRENT"].items() if kind(found["FIRST"][key][0]) != kind(now[0])}
    assert len(got) == len(want) > 0
    for r in got.itertuples():
        a, first, b, current = want[r.YEAR, r.GEOID, r.MEASURE_NAME]
        assert (r.FIRST_RANK, r.CURRENT_RANK) == (first, current)
        assert np.array_equal([r.FIRST_VALUE, r.CURRENT_VALUE], np.array([a, b], float), equal_nan=True)
