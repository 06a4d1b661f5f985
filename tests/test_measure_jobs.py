"""Jobs built on the ranked measures, against plain pandas over the ranks that reference SQL gives."""

import numpy as np
import pandas as pd
import pytest

from equiscope import catalogue as K
from equiscope import jobs
from equiscope.plans import reference_sql as S

from helpers import duck, same_rows

KEY = ["YEAR", "CBSA"]


@pytest.fixture(scope="module")
def ranked(tables):
    return duck(tables).sql(S.RANK_ALL_COLUMNS_SQL).df()


def rate_rows(ranked):
    return ranked[ranked.MEASURE_NAME.isin(K.RATE_NAMES)]


def test_age_and_disability_ranks(spark, tables, ranked):
    want = ranked[ranked.MEASURE_NAME.isin(K.AGE_NAMES)][[*KEY, "MEASURE_NAME", "RANK"]]
    same_rows(jobs.age_measure_ranks(spark, tables).toPandas(), want, keys=[*KEY, "MEASURE_NAME"])
    wide = ranked[ranked.MEASURE_NAME.isin(K.DISABILITY_NAMES)].pivot(index=KEY, columns="MEASURE_NAME", values="RANK").reset_index()
    want = wide[[*KEY, *K.DISABILITY_NAMES]].rename(columns={n: f"{n}_rank" for n in K.DISABILITY_NAMES})
    same_rows(jobs.disability_measure_ranks(spark, tables).toPandas(), want, keys=KEY)


def test_ranks_joined_by_position_are_each_rows_own(spark, tables, ranked):
    got = jobs.join_ranks_by_position(spark, tables).toPandas()
    for name in ("Employed_disability", "Prop_below_poverty_disability"):
        want = ranked[ranked.MEASURE_NAME == name].rename(columns={"VALUE": name, "RANK": f"{name}_rank"})
        same_rows(got[[*KEY, name, f"{name}_rank"]], want[[*KEY, name, f"{name}_rank"]], keys=KEY)


def test_trend_bridges_no_gap(spark, tables, ranked):
    rows = rate_rows(ranked)
    before = rows.assign(YEAR=rows.YEAR + 1).rename(columns={"VALUE": "PREV_VALUE", "RANK": "PREV_RANK"})
    both = rows.merge(before, on=[*KEY, "MEASURE_NAME"])
    both = both.assign(CHANGE=both.VALUE - both.PREV_VALUE, RANK_CHANGE=both.PREV_RANK - both.RANK)
    got = jobs.measure_trend(spark, tables).toPandas()
    same_rows(got, both[list(got.columns)], keys=[*KEY, "MEASURE_NAME"])


def test_focus_metro_beside_the_median_of_the_others(spark, tables, ranked):
    rows = rate_rows(ranked)
    focus = int(rows.CBSA.max())
    got = {(r.YEAR, r.MEASURE_NAME): r for r in jobs.focus_metro_vs_peers(spark, tables, focus).toPandas().itertuples()}
    groups = {key: g for key, g in rows.groupby(["YEAR", "MEASURE_NAME"]) if focus in set(g.CBSA)}
    assert got.keys() == groups.keys()
    for key, g in groups.items():
        own, peers = g[g.CBSA == focus].iloc[0], g[g.CBSA != focus].VALUE.dropna()
        r = got[key]
        assert np.array_equal([r.FOCUS_VALUE, r.FOCUS_RANK], [own.VALUE, own.RANK], equal_nan=True)
        assert r.N_PEERS == len(peers) and r.PEER_MEDIAN == pytest.approx(peers.median())


def test_stacked_reports_keep_every_column_in_place(spark, tables):
    con = duck(tables)
    both = pd.concat([con.sql(S.DISABILITY_REPORT_SQL).df(), con.sql(S.AGE_REPORT_SQL).df()])
    got = jobs.union_reports(spark, tables).toPandas()
    same_rows(got, both[list(got.columns)], keys=["YEAR", "CBSA", "TOPIC_AREA", "EQUITY_GROUP", "EQUITY_CHARACTERISTIC", "MEASURE"])


def test_stamps_layout_labels_and_file_years(spark, tables):
    stamped = jobs.stamp_constants(spark, tables).select("YEAR", "YEAR_LABEL", "EQUITY_CHARACTERISTIC").distinct().collect()
    assert {(r.YEAR_LABEL, r.EQUITY_CHARACTERISTIC) for r in stamped} == {(str(r.YEAR), "Age") for r in stamped} and len(stamped) == 15
    labels = {r.YEAR: r.VINTAGE for r in jobs.vintage_dispatch(spark, tables).select("YEAR", "VINTAGE").distinct().collect()}
    assert labels == {2004: None, **dict.fromkeys(range(2005, 2008), "2005-2007"), 2008: "2008", **dict.fromkeys(range(2009, 2019), "2009+")}
    files = pd.read_parquet(f"{tables}/metro_extracts.parquet").source_file.value_counts().to_dict()
    found = {r.source_file: (r.YEAR, r.STATUS, r.ROWS) for r in jobs.validate_year(spark, tables).collect()}
    assert found == {name: (int(name[3:7]), "ok" if int(name[3:7]) >= 2005 else "year before 2005", n) for name, n in files.items()}


def test_prefix_selections_read_only_their_columns(spark, tables):
    for job in (jobs.select_by_prefix, jobs.drop_by_prefix):
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "B23001e6" not in plan and "B17001e10" not in plan
