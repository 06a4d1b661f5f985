"""Comparable metro rates against brute force, with the groups' cells written out here once more."""

import numpy as np
import pandas as pd
import pytest

from equiscope import jobs
from equiscope.plans import comparisons

from helpers import r_rank


def latest(tables, table, key):
    rows = pd.read_parquet(f"{tables}/{table}_extracts.parquet")
    rows = rows[rows.source_file.str.endswith(f"{table}s.csv")]
    rows = rows.assign(YEAR=rows.source_file.str[3:7].astype(int)).sort_values(["loaded_at", "source_file"])
    return rows[rows.YEAR >= 2005].drop_duplicates(["YEAR", key], keep="last")


def same_ranks(found, by, value, rank):
    for _, group in found.groupby(by):
        assert list(group[rank]) == r_rank(list(group[value]), list(group.CBSA), True)


def test_age_adjusted_rates_match_brute_force(spark, tables):
    panel = latest(tables, "metro", "CBSA")
    got = jobs.age_adjusted_rates(spark, tables).toPandas()
    assert len(got) == 2 * len(panel)
    groups = {
        "Employed": [(f"B23001e{c + 1}", [f"B23001e{c}", f"B23001e{c + 3}"]) for c in [*range(6, 70, 7), *range(92, 156, 7)]]
                    + [(f"B23001e{n}", [f"B23001e{n - 2}"]) for n in (75, 80, 85, 161, 166, 171)],
        "Below_poverty": [(f"B17001e{c}", [f"B17001e{c}", f"B17001e{c + 29}"]) for c in [*range(10, 17), *range(24, 31)]],
    }
    assert [len(x) for x in groups.values()] == [26, 14]
    for name, pairs in groups.items():
        found = got[got.MEASURE_NAME == name].set_index(["YEAR", "CBSA"])
        for year, rows in panel.groupby("YEAR"):
            n = rows[[part for part, _ in pairs]].to_numpy(float)
            d = np.array([rows[cells].sum(axis=1, skipna=False) for _, cells in pairs]).T
            whole = ~np.isnan(n + d).any(axis=1) & (d > 0).all(axis=1)
            shares = d[whole].sum(axis=0) / d[whole].sum()
            for k, cbsa in enumerate(rows.CBSA):
                row = found.loc[(year, cbsa)]
                expected = [n[k].sum() / d[k].sum(), (n[k] / d[k] * shares).sum()] if whole[k] else [np.nan, np.nan]
                np.testing.assert_allclose([row.RAW_RATE, row.ADJUSTED_RATE], expected, rtol=1e-12)
    same_ranks(got, ["YEAR", "MEASURE_NAME"], "RAW_RATE", "RAW_RANK")
    same_ranks(got, ["YEAR", "MEASURE_NAME"], "ADJUSTED_RATE", "ADJUSTED_RANK")


def test_same_rates_in_each_group_adjust_to_the_same(spark):
    """Two metros that differ only in their ages, and one that lacks a count."""
    cells = [f"B17001e{k}" for k in (*range(10, 17), *range(24, 31), *range(39, 46), *range(53, 60))]
    def row(metro, old):
        people = {c: float(old if k % 7 > 3 else 100) for k, c in enumerate(cells[:14])}
        return (2010, metro, None, "f", *[people[c] * (1 if k % 7 > 3 else 3) for k, c in enumerate(cells[:14])],
                *[people[c] * (9 if k % 7 > 3 else 7) for k, c in enumerate(cells[:14])])
    rows = [row(1, 10), row(2, 900), (*row(3, 50)[:-1], None)]
    rows = spark.createDataFrame(rows, "YEAR int, CBSA long, loaded_at timestamp, source_file string, " + ", ".join(f"{c} double" for c in cells))
    found = {r.CBSA: r for r in comparisons.age_adjusted(rows).where("MEASURE_NAME = 'Below_poverty'").collect()}
    assert found[1].RAW_RATE > 0.25 > 0.15 > found[2].RAW_RATE
    assert found[1].ADJUSTED_RATE == pytest.approx(found[2].ADJUSTED_RATE, rel=1e-12)
    assert found[3].RAW_RATE is None and found[3].ADJUSTED_RATE is None and found[3].RAW_RANK == 3


def test_boundary_effect_matches_brute_force(spark, tables):
    panel = latest(tables, "tract", "GEOID").drop(columns="CBSA")
    metros = pd.read_parquet(f"{tables}/tract_metros.parquet").sort_values("released_at").drop_duplicates(["GEOID", "DEFINED"], keep="last")
    defined = sorted(metros.DEFINED.unique())
    got = jobs.metro_boundary_effect(spark, tables).toPandas()
    assert not got.duplicated(["YEAR", "CBSA", "MEASURE_NAME"]).any()
    own = panel.assign(DEFINED=[max((d for d in defined if d <= year), default=-1) for year in panel.YEAR])
    fixed = panel.assign(DEFINED=defined[-1])
    members, name = {}, "Owner_occ_35_64"
    owners, renters = [f"B25007e{k}" for k in range(5, 9)], [f"B25007e{k}" for k in range(15, 19)]
    for kind, rows in (("OWN", own), ("FIXED", fixed)):
        rows = rows.merge(metros[["GEOID", "DEFINED", "CBSA"]], on=["GEOID", "DEFINED"]).dropna(subset=["CBSA"])
        members[kind] = rows.groupby(["YEAR", "CBSA"]).GEOID.agg(set)
        sums = rows.groupby(["YEAR", "CBSA"])[owners + renters].sum(min_count=1)
        found = got[(got.MEASURE_NAME == name) & got[f"{kind}_RANK"].notna()].set_index(["YEAR", "CBSA"])
        assert set(found.index) == set(sums.index)
        mine, all_units = sums[owners].sum(axis=1, skipna=False), sums.sum(axis=1, skipna=False)
        expected = (mine / all_units).reindex(found.index)
        np.testing.assert_allclose(found[f"{kind}_VALUE"].astype(float), expected)
        same_ranks(found.reset_index(), "YEAR", f"{kind}_VALUE", f"{kind}_RANK")
    assert set(zip(got.YEAR, got.CBSA)) == set(members["OWN"].index) | set(members["FIXED"].index)
    assert len(got) == 21 * len(set(zip(got.YEAR, got.CBSA)))
    for r in got[got.MEASURE_NAME == name].itertuples():
        assert r.N_MOVED == len(members["OWN"].get((r.YEAR, r.CBSA), set()) ^ members["FIXED"].get((r.YEAR, r.CBSA), set()))
    unmoved = got[got.N_MOVED == 0]
    assert len(unmoved) and (unmoved.OWN_VALUE.eq(unmoved.FIXED_VALUE) | unmoved.OWN_VALUE.isna()).all()
