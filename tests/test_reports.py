import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope import jobs
from equiscope.plans import reference_sql as S
from equiscope.plans import reports as R
from equiscope.plans.indicators import latest_panel
from equiscope.sources.tables import metro_rows

from helpers import duck, same_rows

ORACLE = [
    (jobs.equity_report, S.EQUITY_REPORT_SQL),
    (jobs.disability_report, S.DISABILITY_REPORT_SQL),
    (jobs.age_report, S.AGE_REPORT_SQL),
    (jobs.rank_all_columns, S.RANK_ALL_COLUMNS_SQL),
    (jobs.wide_measure_table, S.WIDE_MEASURE_TABLE_SQL),
    (jobs.homeownership_by_age, S.HOMEOWNERSHIP_BY_AGE_SQL),
    (jobs.poverty_by_age, S.POVERTY_BY_AGE_SQL),
    (jobs.employment_by_age, S.EMPLOYMENT_BY_AGE_SQL),
    (jobs.owner_burden_by_age, S.OWNER_BURDEN_BY_AGE_SQL),
    (jobs.renter_burden_by_age, S.RENTER_BURDEN_BY_AGE_SQL),
    (jobs.disability_employment_2009, S.DISABILITY_EMPLOYMENT_2009_SQL),
    (jobs.disability_employment_2008, S.DISABILITY_EMPLOYMENT_2008_SQL),
    (jobs.disability_employment_2005, S.DISABILITY_EMPLOYMENT_2005_SQL),
    (jobs.disability_poverty_2008, S.DISABILITY_POVERTY_2008_SQL),
    (jobs.disability_poverty_2005, S.DISABILITY_POVERTY_2005_SQL),
    (jobs.odds, S.ODDS_SQL),
    (jobs.odds_ratio, S.ODDS_RATIO_SQL),
    (jobs.employment_disparity, S.EMPLOYMENT_DISPARITY_SQL),
    (jobs.poverty_disparity, S.POVERTY_DISPARITY_SQL),
    (jobs.average_rank_asc, S.AVERAGE_RANK_ASC_SQL),
    (jobs.average_rank_desc, S.AVERAGE_RANK_DESC_SQL),
    (jobs.sum_cell_range, S.SUM_CELL_RANGE_SQL),
    (jobs.sum_cell_list, S.SUM_CELL_LIST_SQL),
    (jobs.share, S.SHARE_SQL),
    (jobs.complement_share, S.COMPLEMENT_SHARE_SQL),
    (jobs.net_share, S.NET_SHARE_SQL),
    (jobs.row_index_job, S.ROW_INDEX_SQL),
    (jobs.sort_by_key_job, S.SORT_BY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
def test_matches_reference_sql(spark, tables, job, sql):
    same_rows(job(spark, tables).toPandas(), duck(tables).sql(sql).df())


@pytest.mark.parametrize("job,sql", ORACLE[:5], ids=[j.__name__ for j, _ in ORACLE[:5]])
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, job, sql):
    same_rows(job(spark, odd_tables).toPandas(), duck(odd_tables).sql(sql).df())


def test_tract_report_matches_reference_sql(spark, tables):
    report = R.equity_report(jobs.tract_rows(spark, tables), "GEOID")
    same_rows(report.toPandas(), duck(tables).sql(S.TRACT_EQUITY_REPORT_SQL).df())


def test_44_rows_per_metro_year_with_a_unique_key_and_rank_sums(spark, tables):
    rep = jobs.equity_report(spark, tables).toPandas()
    key = ["CBSA", "TOPIC_AREA", "EQUITY_GROUP", "EQUITY_CHARACTERISTIC", "MEASURE", "YEAR"]
    assert not rep.duplicated(key).any()
    assert (rep.groupby(["YEAR", "CBSA"]).size() == 44).all()
    ranks = rep[rep.MEASURE != K.MEASURE_VALUE]
    for _, g in ranks.groupby(["YEAR", "TOPIC_AREA", "EQUITY_GROUP", "EQUITY_CHARACTERISTIC", "MEASURE"]):
        n = len(g)
        assert math.isclose(g.VALUE.sum(), n * (n + 1) / 2)


def test_doubling_every_cell_and_reordering_rows_change_nothing(spark, tables):
    rows = metro_rows(spark, tables)
    doubled = rows.select(*[(F.col(c) * 2).alias(c) if c in K.ALL_CELLS else F.col(c) for c in rows.columns])
    shuffled = doubled.repartition(7, F.rand(3))
    a = R.equity_report(rows).toPandas()
    b = R.equity_report(shuffled).toPandas()
    same_rows(a, b)


def _f4_panel(spark):
    # Hand-worked metros for 2009 (made up for the test); unlisted cells are 0.
    rows = {
        100: dict(B18120e4=1, B18120e13=1, B18120e22=2, B18120e11=3, B18120e20=1, B18120e29=0,
                  B18130e5=2, B18130e4=2, B18130e8=3, B18130e7=1),
        200: dict(B18120e4=2, B18120e13=1, B18120e22=1, B18120e11=3, B18120e20=0, B18120e29=1,
                  B18130e5=3, B18130e4=1, B18130e8=3, B18130e7=1),
        300: dict(B18120e4=2, B18120e13=2, B18120e22=0, B18120e11=4, B18120e20=0, B18120e29=0,
                  B18130e5=1, B18130e4=3, B18130e8=3, B18130e7=1),
        400: dict(B18120e4=0, B18120e13=0, B18120e22=0, B18120e11=2, B18120e20=1, B18120e29=1,
                  B18130e5=2, B18130e4=2, B18130e8=4, B18130e7=0),
    }
    cols = list(K.ALL_CELLS)
    data = [(2009, k, *[float(v.get(c, 0)) for c in cols]) for k, v in rows.items()]
    schema = "YEAR int, CBSA long, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(data, schema)


def test_hand_worked_disability_report(spark):
    rep = R.disability_report(_f4_panel(spark), deduplicate=False).toPandas()
    assert len(rep) == 40
    got = {(r.CBSA, r.TOPIC_AREA, r.EQUITY_GROUP, r.MEASURE): r.VALUE for r in rep.itertuples()}
    E, P = K.TOPIC_EMPLOYMENT, K.TOPIC_POVERTY
    D, N = K.GROUP_DISABILITY, K.GROUP_NO_DISABILITY
    V, RK, RD = K.MEASURE_VALUE, K.MEASURE_RANK, K.MEASURE_DISPARITY_RANK
    expect = {
        100: [(E, D, 0.25, 3), (E, N, 0.75, 2.5), (P, D, 0.5, 2.5), (P, N, 0.25, 2), 2, 2],
        200: [(E, D, 0.5, 1.5), (E, N, 0.75, 2.5), (P, D, 0.25, 4), (P, N, 0.25, 2), 3, 1],
        300: [(E, D, 0.5, 1.5), (E, N, 1.0, 1), (P, D, 0.75, 1), (P, N, 0.25, 2), 1, 3],
        400: [(E, D, float("nan"), 4), (E, N, 0.5, 4), (P, D, 0.5, 2.5), (P, N, 0.0, 4), 4, 4],
    }
    for cbsa, (*rates, emp_or, pov_or) in expect.items():
        for topic, group, value, rank in rates:
            v = got[(cbsa, topic, group, V)]
            assert (math.isnan(v) and math.isnan(value)) or v == value
            assert got[(cbsa, topic, group, RK)] == rank
        assert got[(cbsa, E, D, RD)] == emp_or
        assert got[(cbsa, P, D, RD)] == pov_or


def test_strict_mode_names_the_year_before_2005(spark, tables):
    with pytest.raises(Exception, match="2004"):
        R.disability_report(metro_rows(spark, tables), strict=True).collect()
    assert [r.YEAR for r in R.rejected_years(metro_rows(spark, tables)).collect()] == [2004]


def test_plan_over_a_stored_panel_has_one_shuffle_no_join_no_python(spark, tables, tmp_path):
    panel = latest_panel(metro_rows(spark, tables), "CBSA", list(K.ALL_CELLS))
    path = str(tmp_path / "panel")
    panel.write.parquet(path)
    report = R.equity_report(spark.read.parquet(path), deduplicate=False)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        report.explain()
    plan = text.getvalue()
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan
    assert plan.count("FileScan") == 1
