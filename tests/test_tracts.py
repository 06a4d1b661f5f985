"""Tract analytics checked against brute-force pandas over the same latest deliveries."""

import math

import numpy as np
import pandas as pd
import pytest

from equiscope import catalogue as K
from equiscope import jobs
from equiscope.plans import tracts as T

from helpers import r_rank, same_rows


@pytest.fixture(scope="module")
def long_rates(spark, tables):
    return T.tract_rates_long(jobs.tract_rows(spark, tables)).toPandas()


def _finite(s):
    return s[np.isfinite(s.astype(float))]


def test_rank_within_metro_matches_brute_force(spark, tables, long_rates):
    got = jobs.tract_rank_within_metro(spark, tables).toPandas()
    base = long_rates[(long_rates.YEAR >= 2005) & long_rates.CBSA.notna()
                      & long_rates.MEASURE_NAME.isin(K.RATE_NAMES)]
    rows = []
    for (y, c, m), g in base.groupby(["YEAR", "CBSA", "MEASURE_NAME"]):
        # null and NaN both rank last, by key, so pandas' NaN for null is enough here
        ranks = r_rank(list(g.VALUE), list(g.GEOID), K.BY_NAME[m].descending)
        for geo, v, r in zip(g.GEOID, g.VALUE, ranks):
            rows.append((y, int(c), geo, m, v, r, len(g)))
    want = pd.DataFrame(rows, columns=got.columns)
    same_rows(got, want.astype(got.dtypes.to_dict()), keys=["YEAR", "GEOID", "MEASURE_NAME"])


def test_spread_by_metro_matches_pandas(spark, tables, long_rates):
    got = jobs.tract_rate_spread_by_metro(spark, tables).toPandas()
    base = long_rates[(long_rates.YEAR >= 2005) & long_rates.CBSA.notna()
                      & long_rates.MEASURE_NAME.isin(K.RATE_NAMES)]
    rows = []
    for (y, c, m), g in base.groupby(["YEAR", "CBSA", "MEASURE_NAME"]):
        f = _finite(g.VALUE.dropna())
        rows.append((y, int(c), m, len(f), f.min() if len(f) else None, f.max() if len(f) else None,
                     f.mean() if len(f) else None, f.std(ddof=1) if len(f) > 1 else None))
    want = pd.DataFrame(rows, columns=got.columns).astype(got.dtypes.to_dict())
    got = got.sort_values(["YEAR", "CBSA", "MEASURE_NAME"]).reset_index(drop=True)
    want = want.sort_values(["YEAR", "CBSA", "MEASURE_NAME"]).reset_index(drop=True)
    assert (got.N_FINITE == want.N_FINITE).all()
    for c in ["MIN", "MAX", "MEAN", "STDDEV"]:
        assert np.allclose(got[c].astype(float), want[c].astype(float), equal_nan=True, rtol=1e-9)


def test_quartiles_are_group_values_within_the_rank_tolerance(spark, tables, long_rates):
    got = jobs.tract_rate_quantiles(spark, tables).toPandas()
    base = long_rates[long_rates.MEASURE_NAME.isin(K.RATE_NAMES)]
    groups = dict(list(base.groupby(["YEAR", "MEASURE_NAME"])))
    assert len(got) == len(groups)
    for r in got.itertuples():
        f = np.sort(_finite(groups[(r.YEAR, r.MEASURE_NAME)].VALUE.dropna()).to_numpy(dtype=float))
        assert r.N_FINITE == len(f)
        for q, v in ((0.25, r.P25), (0.5, r.P50), (0.75, r.P75)):
            if len(f) == 0:
                assert pd.isna(v)
                continue
            target = math.ceil(q * len(f))
            positions = np.where(f == v)[0] + 1
            assert len(positions) and min(abs(positions - target)) <= max(0.01 * len(f), 1)


def test_percentile_rank_is_close_and_monotone(spark, tables):
    got = jobs.tract_percentile_rank_approx(spark, tables).toPandas()
    assert np.isfinite(got.VALUE).all()
    for _, g in got.groupby("YEAR"):
        v = g.VALUE.to_numpy()
        exact = np.array([(v <= x).mean() for x in v])
        assert np.abs(g.PCT.to_numpy() - exact).max() <= 0.01
        order = np.argsort(v, kind="stable")
        assert (np.diff(g.PCT.to_numpy()[order]) >= 0).all()
        assert ((g.PCT >= 0) & (g.PCT <= 1)).all()


def test_distinct_geographies_within_five_percent(spark, tables):
    got = jobs.distinct_geographies_approx(spark, tables).toPandas()
    raw = pd.read_parquet(f"{tables}/tract_extracts.parquet", columns=["GEOID", "CBSA", "source_file"])
    raw = raw[raw.source_file.str.endswith("tracts.csv")]
    raw["YEAR"] = raw.source_file.str[3:7].astype(int)
    exact = raw.groupby(["YEAR", raw.CBSA.fillna(-1)]).GEOID.nunique()
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact[(r.YEAR, -1 if pd.isna(r.CBSA) else r.CBSA)]
        assert abs(r.APPROX_GEOS - e) <= 0.05 * e


def test_duplicate_audit_matches_pandas(spark, tables):
    got = jobs.duplicate_geography_audit(spark, tables).toPandas()
    raw = pd.read_parquet(f"{tables}/tract_extracts.parquet")
    raw["YEAR"] = raw.source_file.str[3:7].astype(int)
    rows = []
    for (y, g), grp in raw.groupby(["YEAR", "GEOID"]):
        if len(grp) > 1:
            distinct = len(grp.astype(str).drop_duplicates())
            rows.append((y, g, len(grp), grp.source_file.nunique(),
                         len(grp[["source_file", "loaded_at"]].drop_duplicates()), len(grp) - distinct))
    want = pd.DataFrame(rows, columns=got.columns).astype(got.dtypes.to_dict())
    same_rows(got, want)


def test_late_releases_match_pandas(spark, tables):
    got = jobs.late_release_rows(spark, tables).toPandas()
    raw = pd.read_parquet(f"{tables}/tract_extracts.parquet", columns=["GEOID", "source_file", "loaded_at"])
    raw = raw[raw.source_file.str.endswith("tracts.csv")]
    raw["YEAR"] = raw.source_file.str[3:7].astype(int)
    per = raw.groupby(["YEAR", "GEOID", "source_file"]).loaded_at.agg(["min", "max"]).reset_index()
    files = raw.groupby("source_file").agg(YEAR=("YEAR", "first"), FIRST_LOADED=("loaded_at", "min"),
                                           GEOS=("GEOID", "nunique")).reset_index()
    rows = []
    for f in files.itertuples():
        late = bool((files[files.YEAR > f.YEAR].FIRST_LOADED < f.FIRST_LOADED).any())
        mine = per[per.source_file == f.source_file]
        others = per[(per.source_file != f.source_file) & (per.YEAR == f.YEAR)]
        earliest = others.groupby("GEOID")["min"].min()
        red = sum(1 for g, last in zip(mine.GEOID, mine["max"]) if g in earliest.index and earliest[g] < last)
        rows.append((f.source_file, f.YEAR, f.FIRST_LOADED, f.GEOS, late, red))
    want = pd.DataFrame(rows, columns=got.columns)
    got = got.sort_values("source_file").reset_index(drop=True)
    want = want.sort_values("source_file").reset_index(drop=True)
    assert list(got.source_file) == list(want.source_file)
    assert list(got.LATE) == list(want.LATE) and list(got.REDELIVERED) == list(want.REDELIVERED)
    assert list(got.GEOS) == list(want.GEOS)
    assert got.LATE.any()


def test_null_audit_counts_are_disjoint_and_complete(spark, tables):
    got = {(r.YEAR, r.MEASURE_NAME): r for r in jobs.rate_null_audit(spark, tables).collect()}
    names = K.DISABILITY_NAMES + K.DISPARITY_NAMES + K.AGE_NAMES
    values = T.tract_rates_long(jobs.tract_rows(spark, tables), names).select("YEAR", "MEASURE_NAME", "VALUE").collect()
    want: dict = {}
    for y, m, v in values:
        c = want.setdefault((y, m), [0, 0, 0, 0])
        c[0] += 1
        if v is None:
            c[1] += 1
        elif math.isnan(v):
            c[2] += 1
        elif math.isinf(v):
            c[3] += 1
    assert set(got) == set(want)
    for k, (n, nul, nan, inf) in want.items():
        r = got[k]
        assert (r.N_ROWS, r.N_NULL, r.N_NAN, r.N_INF) == (n, nul, nan, inf)


def test_metro_rollup_sums_tract_cells(spark, tables):
    panel = T.rollup_to_metros(jobs.tract_rows(spark, tables)).toPandas()
    merged = T.merge_tract_panel(jobs.tract_rows(spark, tables)).toPandas()
    merged = merged[merged.CBSA.notna()]
    want = merged.groupby(["YEAR", "CBSA"])["B25007e3"].agg(lambda s: s.sum() if s.notna().any() else None)
    got = panel.set_index(["YEAR", "CBSA"])["B25007e3"]
    assert np.allclose(got.sort_index().to_numpy(dtype=float), want.sort_index().to_numpy(dtype=float),
                       equal_nan=True)
