"""Metro-against-tract consistency and disparity hotspots, checked by brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd

from equiscope import catalogue as K
from equiscope import jobs
from equiscope.plans import tracts as T
from equiscope.plans.indicators import latest_measures


def _runs_brute(rows: pd.DataFrame, share: float, min_years: int) -> pd.DataFrame:
    """Worst-share runs by direct counting, one metro-year and one tract at a time."""
    rows = rows[rows.VALUE.notna()]
    flagged = []
    for _, g in rows.groupby(["YEAR", "CBSA"]):
        vals = g.VALUE.to_numpy(dtype=float)
        n = len(vals)
        for geo, v in zip(g.GEOID, vals):
            rank = (vals < v).sum() + ((vals == v).sum() + 1) / 2
            if rank <= share * n:
                flagged.append((geo, g.CBSA.iloc[0], g.YEAR.iloc[0], v))
    out = []
    by_tract: dict = {}
    for geo, metro, year, v in flagged:
        by_tract.setdefault((geo, metro), []).append((year, v))
    for (geo, metro), years in by_tract.items():
        years.sort()
        run = [years[0]]
        for y in years[1:] + [(None, None)]:
            if y[0] is not None and y[0] == run[-1][0] + 1:
                run.append(y)
                continue
            if len(run) >= min_years:
                out.append((geo, metro, run[0][0], run[-1][0], len(run), min(v for _, v in run)))
            run = [y]
    cols = ["GEOID", "CBSA", "FIRST_YEAR", "LAST_YEAR", "N_YEARS", "LOWEST_VALUE"]
    return pd.DataFrame(out, columns=cols)


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(["GEOID", "CBSA", "FIRST_YEAR"]).reset_index(drop=True)


def test_worst_share_runs_match_brute_force_on_built_rows(spark):
    # Ten tracts in metro 1 over six years, two tracts in metro 2 (too few to flag),
    # ties at the boundary, a missing value, a gap year and a tract moving metro.
    rows = []
    for year in range(2005, 2011):
        for t in range(10):
            value = float(t) if not (t == 0 and year == 2008) else 5.0
            rows.append((year, 1, 100 + t, value))
        rows.append((year, 2, 200, 0.0))
        rows.append((year, 2, 201, 1.0))
    rows += [(2005, 1, 300, None), (2010, 1, 301, 0.0), (2011, 3, 301, 0.0)]
    rows += [(2011, 1, 100 + t, 0.0) for t in range(10)]  # all tied: average rank 5.5 > 1
    pdf = pd.DataFrame(rows, columns=["YEAR", "CBSA", "GEOID", "VALUE"])
    df = spark.createDataFrame(rows, "YEAR int, CBSA long, GEOID long, VALUE double")
    got = _sorted(T.worst_share_runs(df, 0.1, 3).toPandas())
    want = _sorted(_runs_brute(pdf, 0.1, 3))
    # Tract 100 is lowest 2005-2007 and 2009; 2008 breaks the run and a tie in 2010 unflags it.
    assert want[["GEOID", "FIRST_YEAR", "LAST_YEAR"]].values.tolist() == [[100, 2005, 2007]]
    assert got.to_dict("records") == want.astype(got.dtypes.to_dict()).to_dict("records")


def test_disparity_hotspots_match_brute_force(spark, tables):
    rows = jobs.tract_rows(spark, tables)
    got = _sorted(T.disparity_hotspots(rows, share=0.5, min_years=2).toPandas())
    wide = T.latest_tract_measures(rows, ["Employ_disparity"]).toPandas()
    wide = wide[(wide.YEAR >= K.FIRST_DISABILITY_YEAR) & wide.CBSA.notna()]
    value = wide.Employ_disparity.astype(float)
    wide = wide.assign(VALUE=value.where(np.isfinite(value)))
    want = _sorted(_runs_brute(wide[["YEAR", "CBSA", "GEOID", "VALUE"]], 0.5, 2))
    assert len(want) > 0
    assert len(got) == len(want)
    for c in ["GEOID", "CBSA", "FIRST_YEAR", "LAST_YEAR", "N_YEARS"]:
        assert (got[c].astype("int64").to_numpy() == want[c].astype("int64").to_numpy()).all(), c
    assert np.allclose(got.LOWEST_VALUE.to_numpy(dtype=float), want.LOWEST_VALUE.to_numpy(dtype=float))


def test_metro_tract_consistency_lines_up_both_sides(spark, tables):
    got = jobs.metro_tract_consistency(spark, tables).toPandas()
    key = ["YEAR", "CBSA", "MEASURE_NAME"]
    assert not got.duplicated(key).any()
    early = got.YEAR < K.FIRST_DISABILITY_YEAR
    assert not got[early].MEASURE_NAME.isin(K.DISABILITY_NAMES + K.DISPARITY_NAMES).any()

    names = list(K.RATE_NAMES + K.DISPARITY_NAMES)
    metro = latest_measures(jobs.metro_rows(spark, tables), "CBSA", names).toPandas()
    metro_long = metro.melt(["YEAR", "CBSA"], names, "MEASURE_NAME", "WANT_METRO")
    both = got.merge(metro_long, on=key, how="left")
    has_metro = both.WANT_METRO.notna() | both.METRO_VALUE.notna()
    x = both[has_metro].METRO_VALUE.to_numpy(dtype=float)
    y = both[has_metro].WANT_METRO.to_numpy(dtype=float)
    assert ((x == y) | (np.isnan(x) & np.isnan(y))).all()

    merged = T.merge_tract_panel(jobs.tract_rows(spark, tables)).toPandas()
    merged = merged[merged.CBSA.notna()]
    counts = merged.groupby(["YEAR", "CBSA"]).GEOID.nunique().rename("WANT_N").reset_index()
    per_metro = got.drop_duplicates(["YEAR", "CBSA"])[["YEAR", "CBSA", "N_TRACTS"]]
    check = per_metro.merge(counts, on=["YEAR", "CBSA"], how="left").fillna({"WANT_N": 0})
    assert (check.N_TRACTS.to_numpy() == check.WANT_N.to_numpy()).all()

    d = got.ROLLUP_VALUE.to_numpy(dtype=float) - got.METRO_VALUE.to_numpy(dtype=float)
    diff = got.DIFF.to_numpy(dtype=float)
    assert ((d == diff) | (np.isnan(d) & np.isnan(diff))).all()

    # One rate rebuilt by hand from summed tract cells: homeownership under 35 is owner
    # householders under 35 over owner plus renter householders under 35.
    owners = [f"B25007e{i}" for i in (3, 4)]
    renters = [f"B25007e{i}" for i in (13, 14)]
    sums = merged.groupby(["YEAR", "CBSA"])[owners + renters].sum(min_count=1).reset_index()
    rate = got[got.MEASURE_NAME == "Owner_occ_under_35"].merge(sums, on=["YEAR", "CBSA"])
    own = rate[owners].sum(axis=1, min_count=len(owners))
    total = own + rate[renters].sum(axis=1, min_count=len(renters))
    want = (own / total).to_numpy(dtype=float)
    have = rate.ROLLUP_VALUE.to_numpy(dtype=float)
    ok = np.isclose(have, want) | (np.isnan(have) & np.isnan(want))
    assert len(rate) > 0 and ok.all()


def test_worst_share_runs_same_when_metros_are_split(spark):
    # Made-up tract values: one metro large enough that ranking splits it into value ranges.
    rows = [(2005 + y, 7 if t < 400 else 8, t, float((t * 37 + y * 11) % 97)) for y in range(5) for t in range(460)]
    rows += [(2005 + y, 7, 1000, -1.0) for y in range(5)]
    df = spark.createDataFrame(rows, "YEAR int, CBSA long, GEOID long, VALUE double")
    pdf = pd.DataFrame(rows, columns=["YEAR", "CBSA", "GEOID", "VALUE"])
    want = _sorted(_runs_brute(pdf, 0.1, 3))
    assert (want.GEOID == 1000).any()
    spark.conf.set("equiscope.rank.splitRows", "50")
    try:
        got = _sorted(T.worst_share_runs(df, 0.1, 3).toPandas())
    finally:
        spark.conf.unset("equiscope.rank.splitRows")
    assert got.to_dict("records") == want.astype(got.dtypes.to_dict()).to_dict("records")
