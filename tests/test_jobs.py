"""Jobs over the metro extracts against values worked out in pandas from the raw table."""

import numpy as np
import pandas as pd
import pytest

from equiscope import jobs


@pytest.fixture(scope="module")
def panel(small_tables):
    """The latest delivery of each metro and year."""
    raw = pd.read_parquet(f"{small_tables}/metro_extracts.parquet")
    raw = raw[raw.source_file.str.endswith("metros.csv")].assign(YEAR=lambda d: d.source_file.str[3:7].astype(int))
    return raw.sort_values(["loaded_at", "source_file"]).drop_duplicates(["YEAR", "CBSA"], keep="last").set_index(["YEAR", "CBSA"]).sort_index()


def by_key(df):
    return df.toPandas().set_index(["YEAR", "CBSA"]).sort_index()


def ranks(values, descending):
    """Average ranks within each year; missing values last, by metro code."""
    out = []
    for _, own in values.groupby(level="YEAR"):
        rank = own.rank(ascending=not descending)
        missing = own[own.isna()].sort_index(ascending=not descending)
        rank[missing.index] = own.notna().sum() + 1.0 + np.arange(len(missing))
        out.append(rank)
    return pd.concat(out).sort_index()


def test_disability_ranks_disparities_and_their_top_ten(spark, small_tables):
    rates = by_key(jobs.odds_ratio(spark, small_tables))
    found = by_key(jobs.employment_disparity(spark, small_tables))
    expected = ranks(rates["ODDS_RATIO"], False)
    np.testing.assert_array_equal(found["Employ_disparity_rank"], expected)
    top = by_key(jobs.worst_disparity_top10(spark, small_tables))
    assert list(top.index) == list(expected[expected <= 10].index)


def test_prefix_selection(spark, small_tables, panel):
    chosen = by_key(jobs.select_by_prefix(spark, small_tables))
    assert list(chosen.columns) == [c for c in panel.columns if c.startswith("B18120")]
    pd.testing.assert_frame_equal(chosen, panel[chosen.columns], check_index_type=False, check_dtype=False)
    left = by_key(jobs.drop_by_prefix(spark, small_tables))
    assert set(left.columns) == {c for c in panel.columns if not c.startswith(("B1", "B23", "B25007", "B25093", "NAME", "source_file", "loaded_at"))}


def test_derived_columns(spark, small_tables, panel):
    found = by_key(jobs.derive_columns(spark, small_tables))
    late = panel.loc[2008:]
    above = sum(late[f"B18130e{c}"] for c in (5, 12, 19, 26, 33, 40))
    below = sum(late[f"B18130e{c}"] for c in (4, 11, 18, 25, 32, 39))
    np.testing.assert_array_equal(found["ABOVE"], above)
    np.testing.assert_array_equal(found["BELOW"], below)
    np.testing.assert_allclose(found["PROP_BELOW"], 1 - above / (above + below), rtol=1e-12)


def test_joined_measure_sets_keep_years_of_either_side(spark, small_tables, panel):
    found = by_key(jobs.join_measure_sets(spark, small_tables))
    assert list(found.index) == list(panel.index)
    assert found.loc[2004, "Employed_disability"].isna().all()
    owners, renters = panel["B25007e3"] + panel["B25007e4"], panel["B25007e13"] + panel["B25007e14"]
    np.testing.assert_allclose(found["Owner_occ_under_35"], owners / (owners + renters), rtol=1e-12)


def test_reports_replace_their_output_and_list_rejected_years(spark, small_tables, tmp_path):
    target, rejects = str(tmp_path / "report"), str(tmp_path / "rejects")
    once = jobs.equity_report(spark, small_tables, target).count()
    assert jobs.equity_report(spark, small_tables, target).count() == once == spark.read.parquet(target).count()
    for _ in range(2):
        report = jobs.disability_report(spark, small_tables, rejects)
    assert "2004" not in {r.YEAR for r in report.select("YEAR").distinct().collect()}
    listed = spark.read.parquet(rejects).collect()
    assert [r.YEAR for r in listed] == [2004] and listed[0].ROWS > 0
    stacked = jobs.union_reports(spark, small_tables)
    assert stacked.count() == report.count() + jobs.age_report(spark, small_tables).count()
