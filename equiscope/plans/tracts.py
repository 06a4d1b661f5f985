"""Analytics at small-area (tract) grain.

A tract panel is large and skewed: one metro can hold a big share of all
tracts and many tracts have no metro.  Everything here is either a grouped
aggregation (combined map-side before the shuffle) or a window whose
groups are (year, metro, measure) or (year, measure), never a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.operators.dedup import latest_per_key
from equiscope.operators.ranking import average_rank
from equiscope.operators.reshape import unpivot_measures
from equiscope.operators.stats import approx_percent_rank, approx_quartiles, finite, finite_summary
from equiscope.plans.indicators import YEAR, latest_measures, latest_panel, measure_frame
from equiscope.plans.reports import equity_report, is_descending

GEO = "GEOID"
METRO = "CBSA"
ORDER = ["loaded_at", "source_file"]


def latest_tract_measures(rows: DataFrame, names) -> DataFrame:
    """Measures and the metro of each tract-year's latest delivery."""
    narrow = measure_frame(rows, GEO, names, carry=(METRO, *ORDER))
    return latest_per_key(narrow, [YEAR, GEO], ORDER, [YEAR, GEO, METRO, *names])


def tract_rates_long(rows: DataFrame, names=K.RATE_NAMES, min_disability_year: bool = True) -> DataFrame:
    """(YEAR, GEOID, CBSA, MEASURE_NAME, VALUE) of the latest deliveries.

    Disability measures exist from 2005; age rates for every year.
    """
    wide = latest_tract_measures(rows, list(names))
    long = unpivot_measures(wide, [YEAR, GEO, METRO], list(names))
    if min_disability_year:
        disability = F.col("MEASURE_NAME").isin(list(K.DISABILITY_NAMES + K.DISPARITY_NAMES))
        long = long.where(~(disability & (F.col(YEAR) < K.FIRST_DISABILITY_YEAR)))
    return long


def rank_within_metro(rows: DataFrame) -> DataFrame:
    """Rank each tract among the tracts of its own metro, per year and rate."""
    long = tract_rates_long(rows).where((F.col(YEAR) >= K.FIRST_DISABILITY_YEAR) & F.col(METRO).isNotNull())
    group = [YEAR, METRO, "MEASURE_NAME"]
    ranked = average_rank(long, group, "VALUE", GEO, is_descending(F.col("MEASURE_NAME")), "RANK_IN_METRO",
                          size_col="N_IN_METRO")
    return ranked.select(YEAR, METRO, GEO, "MEASURE_NAME", "VALUE", "RANK_IN_METRO", "N_IN_METRO")


def rollup_to_metros(rows: DataFrame) -> DataFrame:
    """Metro cells as sums of their tracts' latest cells (null only if all are null)."""
    panel = latest_panel(rows, GEO, [METRO, *ORDER, *K.ALL_CELLS]).where(F.col(METRO).isNotNull())
    return panel.groupBy(YEAR, METRO).agg(*[F.sum(c).alias(c) for c in K.ALL_CELLS])


def metro_rollup_report(rows: DataFrame) -> DataFrame:
    """The equity report for metros built from their tracts."""
    return equity_report(rollup_to_metros(rows), METRO, deduplicate=False)


def rate_spread_by_metro(rows: DataFrame) -> DataFrame:
    long = tract_rates_long(rows).where((F.col(YEAR) >= K.FIRST_DISABILITY_YEAR) & F.col(METRO).isNotNull())
    return finite_summary(long, [YEAR, METRO, "MEASURE_NAME"])


def rate_quantiles(rows: DataFrame) -> DataFrame:
    return approx_quartiles(tract_rates_long(rows), [YEAR, "MEASURE_NAME"])


def youth_employment_percentile(rows: DataFrame) -> DataFrame:
    """Approximate percentile of each tract's youth employment rate within its year."""
    wide = latest_tract_measures(rows, ["Employed_under_35"])
    values = wide.select(YEAR, GEO, F.col("Employed_under_35").alias("VALUE"))
    return approx_percent_rank(values, [YEAR]).select(YEAR, GEO, "VALUE", "PCT")


def distinct_geographies(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct tracts per year and metro (HyperLogLog++ sketches)."""
    est = F.approx_count_distinct(GEO, relative_error).cast("double")
    return rows.groupBy(YEAR, METRO).agg(est.alias("APPROX_GEOS"))


def merge_tract_panel(rows: DataFrame) -> DataFrame:
    """The latest delivery of every tract-year with all of its columns."""
    return latest_panel(rows, GEO)


def tract_equity_report(rows: DataFrame) -> DataFrame:
    return equity_report(rows, GEO)


def _rollup_with_counts(rows: DataFrame) -> DataFrame:
    """Metro cells summed over their tracts' latest deliveries, with the tract count."""
    panel = latest_panel(rows, GEO, [METRO, *ORDER, *K.ALL_CELLS]).where(F.col(METRO).isNotNull())
    sums = [F.sum(c).alias(c) for c in K.ALL_CELLS]
    return panel.groupBy(YEAR, METRO).agg(F.count(F.lit(1)).alias("N_TRACTS"), *sums)


def metro_tract_consistency(metro_rows: DataFrame, tract_rows: DataFrame,
                            names=K.RATE_NAMES + K.DISPARITY_NAMES) -> DataFrame:
    """Each metro rate as delivered beside the same rate rebuilt from its tracts.

    Both sides are one row per metro-year (the metro side its latest
    delivery, the tract side the sums of its tracts' latest cells), so the
    full outer join on (YEAR, CBSA) is between two tables the size of the
    metro panel, whatever the number of tracts.  The result is long, one row
    per metro-year and measure, with ``DIFF = ROLLUP_VALUE - METRO_VALUE``;
    a metro-year present on one side only keeps its row with nulls on the
    other.  Disability measures start in their first published year.
    """
    names = list(names)
    delivered = latest_measures(metro_rows, METRO, names)
    rebuilt = measure_frame(_rollup_with_counts(tract_rows), METRO, names, carry=("N_TRACTS",))
    left = delivered.select(YEAR, METRO, *[F.col(n).alias(f"m_{n}") for n in names])
    right = rebuilt.select(YEAR, METRO, "N_TRACTS", *[F.col(n).alias(f"r_{n}") for n in names])
    both = left.join(right, [YEAR, METRO], "full")
    pairs = ", ".join(f"'{n}', `m_{n}`, `r_{n}`" for n in names)
    long = both.select(YEAR, METRO, F.coalesce("N_TRACTS", F.lit(0)).alias("N_TRACTS"),
                       F.expr(f"stack({len(names)}, {pairs}) AS (MEASURE_NAME, METRO_VALUE, ROLLUP_VALUE)"))
    early = F.col("MEASURE_NAME").isin(list(K.DISABILITY_NAMES + K.DISPARITY_NAMES)) & (
        F.col(YEAR) < K.FIRST_DISABILITY_YEAR)
    return long.where(~early).select(
        YEAR, METRO, "MEASURE_NAME", "N_TRACTS", "METRO_VALUE", "ROLLUP_VALUE",
        (F.col("ROLLUP_VALUE") - F.col("METRO_VALUE")).alias("DIFF"))


def disparity_hotspots(rows: DataFrame, measure: str = "Employ_disparity", share: float = 0.1,
                       min_years: int = 3) -> DataFrame:
    """Tracts in the worst ``share`` of their metro on a disparity for ``min_years``+ years running.

    The disparity is an odds ratio of people with a disability against
    people without one, so the lowest values are the widest gaps.  Measures
    come from each tract-year's latest delivery, from the first year
    disability tables were published; tracts outside any metro and values
    that are not finite numbers are left out.
    """
    wide = latest_tract_measures(rows, [measure])
    value = finite(F.col(measure))
    scored = (wide.where((F.col(YEAR) >= K.FIRST_DISABILITY_YEAR) & F.col(METRO).isNotNull())
              .select(YEAR, METRO, GEO, value.alias("VALUE")))
    return worst_share_runs(scored, share, min_years)


def worst_share_runs(scored: DataFrame, share: float, min_years: int) -> DataFrame:
    """Runs of consecutive years a tract sits in the lowest ``share`` of its metro.

    ``scored`` holds (YEAR, CBSA, GEOID, VALUE), one row per tract-year.  A
    tract-year is in the lowest share when, among the tracts of its metro
    that year with a value, its average rank from the lowest value is at
    most ``share`` times their number; so a metro with fewer than
    1/``share`` such tracts flags none.  Runs are found per tract and metro
    as gaps-and-islands (year minus the flag's position among that tract's
    flagged years), with windows over one tract's own years only, so a metro
    holding a third of all tracts is still spread over many tasks.  One row
    per run of at least ``min_years`` years.
    """
    valued = scored.where(F.col("VALUE").isNotNull())
    group = [YEAR, METRO]
    ranked = average_rank(valued, group, "VALUE", GEO, False, "RANK_FROM_LOWEST", size_col="N_IN_METRO")
    flagged = ranked.where(F.col("RANK_FROM_LOWEST") <= F.lit(share) * F.col("N_IN_METRO"))
    step = F.row_number().over(Window.partitionBy(GEO, METRO).orderBy(YEAR))
    runs = flagged.withColumn("_run", F.col(YEAR) - step)
    out = runs.groupBy(GEO, METRO, "_run").agg(
        F.min(YEAR).alias("FIRST_YEAR"), F.max(YEAR).alias("LAST_YEAR"),
        F.count(F.lit(1)).alias("N_YEARS"), F.min("VALUE").alias("LOWEST_VALUE"))
    return (out.where(F.col("N_YEARS") >= min_years)
            .select(GEO, METRO, "FIRST_YEAR", "LAST_YEAR", "N_YEARS", "LOWEST_VALUE"))
