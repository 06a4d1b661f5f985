"""Runnable jobs: each takes a SparkSession and the folder holding the stored tables.

Every job reads its tables from ``tables_dir`` (``metro_extracts.parquet``,
``tract_extracts.parquet``) and returns a DataFrame.  Jobs whose purpose is to
publish (CSV, partitioned report) write under the session's shared folder when
called and return what was stored; all others run when the caller acts on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions import cells as C
from equiscope.functions import labels as L
from equiscope.functions.names import year_from_name
from equiscope.operators import reshape as U
from equiscope.operators.ranking import average_rank, row_index, sort_by_key
from equiscope.plans import audits, comparisons, measures as M, neighbourhoods as N, precision as P, reports as R, tracts as T, typology
from equiscope.plans.indicators import YEAR, latest_columns, latest_measures, latest_panel
from equiscope.session import run_folder, stable_folder
from equiscope.sources.sinks import REPORT_FILES, read_report, read_tidy_csv, write_partitioned, write_tidy_csv
from equiscope.sources.tables import METRO_TABLE, METRO_BY_TRACT_TABLE, margin_rows, metro_rows, read_table, tract_rows
from equiscope.streaming import panel_store

KEY = "CBSA"


def _since_2005(df: DataFrame) -> DataFrame:
    return df.where(F.col(YEAR) >= K.FIRST_DISABILITY_YEAR)


def _wide(spark: SparkSession, tables_dir: str, names, since_2005: bool = False) -> DataFrame:
    rows = metro_rows(spark, tables_dir)
    if since_2005:
        rows = _since_2005(rows)
    return latest_measures(rows, KEY, list(names))


def _sums(spark: SparkSession, tables_dir: str, exprs: dict) -> DataFrame:
    return latest_columns(metro_rows(spark, tables_dir), KEY, exprs)


# -- reports ---------------------------------------------------------------

def equity_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Both equity reports, 2005 on, 44 labelled rows per metro-year, as stored by this run.

    The report is stored by YEAR at ``target`` (by default ``equity_report`` in the shared folder) and
    replaces what an earlier run left there.
    """
    target = target or stable_folder(spark, "equity_report")
    write_partitioned(R.equity_report(metro_rows(spark, tables_dir), KEY), target, "YEAR", open_files=REPORT_FILES)
    return read_report(spark, target, KEY)


def disability_report(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Disability rates, ranks and disparity ranks of the years that have a formula.

    The other years are listed, with their rows and the reason, in a table at ``rejects`` (by default
    ``disability_report_rejects`` in the shared folder), which replaces that of an earlier run.
    """
    rows = metro_rows(spark, tables_dir)
    R.rejected_years(rows).write.mode("overwrite").parquet(rejects or stable_folder(spark, "disability_report_rejects"))
    return R.disability_report(rows, KEY)


def age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age rates and ranks for every year of the panel."""
    return R.age_report(metro_rows(spark, tables_dir), KEY)


def union_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disability and age reports stacked by column name."""
    rows = metro_rows(spark, tables_dir)
    return U.union_reports(R.disability_report(rows, KEY), R.age_report(rows, KEY))


def write_tidy_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the equity report as CSV (header, NA for missing) and read it back."""
    target = run_folder(spark, "equity_report_csv")
    write_tidy_csv(R.equity_report(metro_rows(spark, tables_dir), KEY), target)
    return read_tidy_csv(spark, target, KEY)


# -- rates by age ------------------------------------------------------------

def _age_rates(prefix: str):
    return [n for n in K.AGE_NAMES if n.startswith(prefix)]


def homeownership_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir, _age_rates("Owner_occ"))


def poverty_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir, _age_rates("Prop_below_pov"))


def employment_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir, _age_rates("Employed_"))


def owner_burden_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir, _age_rates("Hburden"))


def renter_burden_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir, _age_rates("Rburden"))


def wide_measure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 21 rates and both odds ratios as columns, one row per metro-year, 2005 on."""
    return _wide(spark, tables_dir, K.WIDE_ORDER, since_2005=True)


# -- rates by disability, per formula layout -------------------------------------

_EMPLOYED = ("Employed_disability", "Employed_no_disability")
_POVERTY = ("Prop_below_poverty_disability", "Prop_below_poverty_no_disability")


def disability_employment_2009(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.vintage_rates(metro_rows(spark, tables_dir), KEY, _EMPLOYED, 2009, None)


def disability_employment_2008(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.vintage_rates(metro_rows(spark, tables_dir), KEY, _EMPLOYED, 2008, 2008)


def disability_employment_2005(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.vintage_rates(metro_rows(spark, tables_dir), KEY, _EMPLOYED, 2005, 2007)


def disability_poverty_2008(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.vintage_rates(metro_rows(spark, tables_dir), KEY, _POVERTY, 2008, None)


def disability_poverty_2005(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.vintage_rates(metro_rows(spark, tables_dir), KEY, _POVERTY, 2005, 2007)


def vintage_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formula layout of each year and the employment rate with a disability under it."""
    rate = M.vintage_column(_wide(spark, tables_dir, ["Employed_disability"]))
    return rate.select(YEAR, KEY, "VINTAGE", F.col("Employed_disability").alias("EMPLOYED_DISABILITY"))


# -- row-wise arithmetic ---------------------------------------------------------------

def sum_cell_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sums(spark, tables_dir, {
        "B23001_7_35": C.cell_range("B23001", 7, 35, 7),
        "B18130_5_40": C.cell_range("B18130", 5, 40, 7),
        "B25093_8_29": C.cell_range("B25093", 8, 29, 7),
    })


def sum_cell_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sums(spark, tables_dir, {
        "B25007_OWN_U35": C.cells("B25007", 3, 4),
        "B25007_ALL_U35": C.cells("B25007", 3, 4, 13, 14),
        "B17001_ABOVE_65": C.cells("B17001", 44, 45, 58, 59),
    })


def share(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = C.cells("B25007", 9, 10, 11)
    d = n + C.cells("B25007", 19, 20, 21)
    return _sums(spark, tables_dir, {"N": n, "D": d, "SHARE": C.share(n, d)})


def complement_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    above = C.cells("B17001", 39, 40, 53, 54)
    below = C.cells("B17001", 10, 11, 24, 25)
    return _sums(spark, tables_dir, {"ABOVE": above, "BELOW": below,
                                     "PROP_BELOW": C.complement_share(above, below)})


def net_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = C.cell_range("B25093", 6, 27, 7) + C.cell_range("B25093", 7, 28, 7)
    d_minus_x = C.cell("B25093", 1) - C.cell_range("B25093", 8, 29, 7)
    return _sums(spark, tables_dir, {"N": n, "D_MINUS_X": d_minus_x,
                                     "SHARE": C.div(n, d_minus_x)})


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABOVE, BELOW, then PROP_BELOW from the two, for years from 2008."""
    rows = metro_rows(spark, tables_dir).where(F.col(YEAR) >= 2008)
    derived = U.derive([
        ("ABOVE", lambda d: C.cell_range("B18130", 5, 40, 7)),
        ("BELOW", lambda d: C.cell_range("B18130", 4, 39, 7)),
        ("PROP_BELOW", lambda d: C.complement_share(d["ABOVE"], d["BELOW"])),
    ])
    return latest_columns(rows, KEY, derived)


def odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _wide(spark, tables_dir, ["Employed_no_disability"], since_2005=True)
    return p.select(YEAR, KEY, F.col("Employed_no_disability").alias("P"),
                    C.odds("Employed_no_disability").alias("ODDS"))


def odds_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wide(spark, tables_dir, _EMPLOYED, since_2005=True)
    p, q = "Employed_disability", "Employed_no_disability"
    return w.select(YEAR, KEY, C.odds(p).alias("ODDS_DISABILITY"), C.odds(q).alias("ODDS_NO_DISABILITY"),
                    C.odds_ratio(p, q).alias("ODDS_RATIO"))


# -- ranks -----------------------------------------------------------------------------

def _rank_all(spark: SparkSession, tables_dir: str, names_2005, names_all) -> DataFrame:
    rows = metro_rows(spark, tables_dir)
    wide = latest_measures(rows, KEY, list(names_2005) + list(names_all))
    long = U.unpivot_measures(wide, [YEAR, KEY], list(names_2005) + list(names_all))
    early = F.col(YEAR) < K.FIRST_DISABILITY_YEAR
    long = long.where(~(early & F.col("MEASURE_NAME").isin(list(names_2005))))
    return average_rank(long, [YEAR, "MEASURE_NAME"], "VALUE", KEY, R.is_descending(F.col("MEASURE_NAME")))


def rank_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure ranked within its year in its own direction, long form."""
    return _rank_all(spark, tables_dir, R.DISABILITY_REPORT_NAMES, K.AGE_NAMES)


def age_measure_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = R.rank_long(_wide(spark, tables_dir, K.AGE_NAMES), KEY, K.AGE_NAMES)
    return ranked.select(YEAR, KEY, "MEASURE_NAME", "RANK")


def disability_measure_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = R.rank_long(_wide(spark, tables_dir, K.DISABILITY_NAMES, True), KEY, K.DISABILITY_NAMES)
    return M.ranks_wide(ranked, KEY, K.DISABILITY_NAMES)


def employment_disparity(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wide(spark, tables_dir, ["Employ_disparity"], since_2005=True)
    return M.measure_with_rank(w, KEY, "Employ_disparity")


def poverty_disparity(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wide(spark, tables_dir, ["Poverty_disparity"], since_2005=True)
    return M.measure_with_rank(w, KEY, "Poverty_disparity")


def worst_disparity_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lowest employment odds ratios of each year (ties across 10 left out)."""
    ranked = employment_disparity(spark, tables_dir)
    return ranked.where(F.col("Employ_disparity_rank") <= 10)


def average_rank_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wide(spark, tables_dir, ["Hburden_tot"])
    return M.measure_with_rank(w, KEY, "Hburden_tot", False, "VALUE", "RANK")


def average_rank_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wide(spark, tables_dir, ["Employed_no_disability"], since_2005=True)
    return M.measure_with_rank(w, KEY, "Employed_no_disability", True, "VALUE", "RANK")


def _panel_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metro_rows(spark, tables_dir).select(YEAR, KEY).distinct()


def row_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_index(_panel_keys(spark, tables_dir), [YEAR], KEY, "INDEX")


def sort_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_key(_panel_keys(spark, tables_dir), [YEAR], KEY, descending=True)


def join_ranks_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["Employed_disability", "Prop_below_poverty_disability"]
    return M.ranks_by_position(_wide(spark, tables_dir, names, since_2005=True), KEY, names)


def join_measure_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disability rates (2005 on) full-outer-joined to homeownership rates (all years)."""
    from equiscope.operators.joins import full_join_on_keys

    left = _wide(spark, tables_dir, K.DISABILITY_NAMES, since_2005=True)
    right = _wide(spark, tables_dir, _age_rates("Owner_occ"))
    return full_join_on_keys(left, right, [YEAR, KEY])


def measure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of each rate and its rank per metro."""
    return M.year_over_year(_rank_all(spark, tables_dir, K.DISABILITY_NAMES, K.AGE_NAMES), KEY)


def focus_metro_vs_peers(spark: SparkSession, tables_dir: str, focus: int | None = None) -> DataFrame:
    """A focus metro against its peers on every rate; by default the smallest metro code."""
    if focus is None:
        focus = read_table(spark, tables_dir, METRO_TABLE).agg(F.min(KEY)).first()[0]
    ranked = _rank_all(spark, tables_dir, K.DISABILITY_NAMES, K.AGE_NAMES)
    return M.focus_vs_peers(ranked, KEY, focus)


# -- figures with the survey's margins of error -----------------------------------------------

def measure_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metro rate and odds ratio with its margin of error at 90% confidence."""
    return P.measure_margins(metro_rows(spark, tables_dir), margin_rows(spark, tables_dir), KEY)


def rank_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metro's rank on each measure, between the best and the worst that the margins allow."""
    return P.rank_ranges(measure_margins(spark, tables_dir), KEY)


def rank_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places each metro moved since the year before, and whether the survey's noise could explain it."""
    return P.rank_moves(rank_ranges(spark, tables_dir), KEY)


def long_run_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro rates and disparities that rose or fell over the years by more than the survey's noise."""
    return P.long_run_trends(measure_margins(spark, tables_dir), KEY)


# -- reshaping and labelling steps ----------------------------------------------------------

def unpivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wide(spark, tables_dir, K.AGE_NAMES)
    return U.unpivot_measures(w, [YEAR, KEY], K.AGE_NAMES, "Topic_group", "VALUE")


def stamp_constants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_measures(spark, tables_dir).withColumns({
        "EQUITY_CHARACTERISTIC": F.lit(K.CHAR_AGE),
        "YEAR_LABEL": L.year_label(F.col(YEAR)),
    })


def _disability_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = R.DISABILITY_REPORT_NAMES
    ranked = R.rank_long(_wide(spark, tables_dir, names, since_2005=True), KEY, names)
    return M.disability_rows_named(ranked, KEY)


def flag_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.flag_rows(_disability_named(spark, tables_dir))


def extract_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.token_columns(M.age_name_rows(_panel_keys(spark, tables_dir), KEY))


def recode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.recoded(extract_tokens(spark, tables_dir)).drop("GROUP_TOKEN", "TOPIC_TOKEN")


def classify_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = _disability_named(spark, tables_dir).select(YEAR, KEY, "Topic_group")
    ages = M.age_name_rows(_panel_keys(spark, tables_dir), KEY)
    both = names.unionByName(ages)
    return both.withColumn("MEASURE", L.measure_kind(F.col("Topic_group")))


def select_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = metro_rows(spark, tables_dir)
    return latest_panel(rows, KEY, U.columns_with_prefix(rows, ["b18120"]))


def drop_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = metro_rows(spark, tables_dir)
    kept = U.drop_by_prefix(rows, ["B1", "B23", "B25007", "B25093"], ["NAME", "source_file", "loaded_at", YEAR, KEY])
    return latest_panel(rows, KEY, kept.columns)


def validate_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and status of every loaded metro file, backups included."""
    return audits.file_years(read_table(spark, tables_dir, METRO_TABLE))


# -- tract grain ----------------------------------------------------------------------

GEO = "GEOID"


def tract_equity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equity report with every tract ranked against all tracts of its year, stored by YEAR."""
    report = R.equity_report(tract_rows(spark, tables_dir), GEO)
    target = run_folder(spark, "tract_equity_report")
    write_partitioned(report, target, "YEAR", open_files=REPORT_FILES)
    return read_report(spark, target, GEO)


def tract_rank_within_metro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.rank_within_metro(tract_rows(spark, tables_dir))


def metro_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.metro_rollup_report(tract_rows(spark, tables_dir))


def tract_rate_spread_by_metro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.rate_spread_by_metro(tract_rows(spark, tables_dir))


def tract_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.rate_quantiles(tract_rows(spark, tables_dir))


def tract_percentile_rank_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.youth_employment_percentile(tract_rows(spark, tables_dir))


def distinct_geographies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.distinct_geographies(tract_rows(spark, tables_dir))


def tract_panel_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivery per tract-year with all cells, stored by YEAR."""
    merged = T.merge_tract_panel(tract_rows(spark, tables_dir))
    target = run_folder(spark, "tract_panel")
    write_partitioned(merged, target, "YEAR")
    return spark.read.parquet(target).select(YEAR, GEO, "CBSA", "source_file", "loaded_at")


def late_release_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_releases(tract_rows(spark, tables_dir))


def rate_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rate_kinds(tract_rows(spark, tables_dir), GEO)


def duplicate_geography_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "tract_extracts")
    return audits.duplicate_geographies(raw.withColumn(YEAR, year_from_name(F.col("source_file"))), GEO)


def dataset_name_from_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset name and year of every extract file, from its name."""
    from equiscope.plans.extract_runs import dataset_names

    return dataset_names(read_table(spark, tables_dir, "extract_files"))


def metro_tract_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro rates as delivered beside the same rates rebuilt from their tracts, with the gap."""
    return T.metro_tract_consistency(metro_rows(spark, tables_dir), tract_rows(spark, tables_dir))


def tract_disparity_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts in their metro's worst tenth on the employment odds ratio three or more years running."""
    return T.disparity_hotspots(tract_rows(spark, tables_dir))


def tract_five_year_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract rates and ranks from the counts of five years together, as one year's are too small to compare."""
    return N.pooled_rates(tract_rows(spark, tables_dir))


def tract_types(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Each tract's type among eight with similar five-year rates; what the types are like is stored at ``target``."""
    tracts, types = typology.types_of(typology.profiles(tract_rows(spark, tables_dir)))
    types.write.parquet(target or run_folder(spark, "tract_types"))
    return tracts


def metro_segregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly poverty, disability and renting are spread over each metro's tracts."""
    return N.segregation(tract_rows(spark, tables_dir))


def age_adjusted_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro employment and poverty as they would be if all metros had the same ages and sexes."""
    return comparisons.age_adjusted(metro_rows(spark, tables_dir))


def metro_boundary_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far redrawn metro boundaries, not people's situation, change each metro's rates and ranks."""
    return comparisons.boundary_effect(tract_rows(spark, tables_dir), read_table(spark, tables_dir, METRO_BY_TRACT_TABLE))


def gap_people_by_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with a disability who would have to be in work or out of poverty to close their metro's gap."""
    return N.people_to_close_gap(tract_rows(spark, tables_dir))


def tract_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract figures that changed because their year was delivered again."""
    return N.revised_figures(tract_rows(spark, tables_dir))


def tract_panel_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge all tract deliveries into a new stored panel, one after another; the log of what each did."""
    rows = tract_rows(spark, tables_dir)
    store = store or run_folder(spark, "tract_panel_store")
    panel_store.create(rows, store)
    return panel_store.merge(spark, store, rows)
