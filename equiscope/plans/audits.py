"""Data-quality audits of extract deliveries: file years, late releases, duplicates, odd rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions.names import year_from_name
from equiscope.operators.stats import value_kinds
from equiscope.plans.indicators import YEAR
from equiscope.plans.tracts import tract_rates_long

STATUS_OK = "ok"
STATUS_EARLY = "year before 2005"
STATUS_NOT_A_YEAR = "not a year"


def file_years(raw: DataFrame) -> DataFrame:
    """Per loaded file: the year in its name, whether a disability formula covers it, its rows."""
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("ROWS"))
    year = year_from_name(F.col("source_file"))
    status = (F.when(year.isNull(), F.lit(STATUS_NOT_A_YEAR))
              .when(year < K.FIRST_DISABILITY_YEAR, F.lit(STATUS_EARLY))
              .otherwise(F.lit(STATUS_OK)))
    return per_file.select("source_file", year.alias("YEAR"), status.alias("STATUS"), "ROWS")


def late_releases(rows: DataFrame, key: str = "GEOID") -> DataFrame:
    """Per delivery file: first load, geographies, whether it came late, re-delivered geographies.

    A file is late when a file of a later year was first loaded before it.
    A geography is re-delivered by a file when another file holds the same
    year and geography with an earlier load time.  The per-geography step is
    a window over the few files of one (year, geography); the per-file step
    works on one row per file.
    """
    per_geo_file = rows.groupBy(YEAR, key, "source_file").agg(
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    g = Window.partitionBy(YEAR, key)
    staged = per_geo_file.withColumns({
        "_m1": F.min("_first").over(g),
        "_f1": F.min_by("source_file", "_first").over(g),
    })
    staged = staged.withColumn(
        "_m2", F.min(F.when(F.col("source_file") != F.col("_f1"), F.col("_first"))).over(g))
    other_first = F.when(F.col("source_file") == F.col("_f1"), F.col("_m2")).otherwise(F.col("_m1"))
    staged = staged.withColumn("_redelivered", other_first < F.col("_last"))
    files = staged.groupBy("source_file", YEAR).agg(
        F.min("_first").alias("FIRST_LOADED"),
        F.count(F.lit(1)).alias("GEOS"),
        F.count(F.when(F.col("_redelivered"), 1)).alias("REDELIVERED"),
    )
    # One row per file: the earliest first load among files of later years.
    later = Window.orderBy(F.col(YEAR).desc()).rangeBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_later_first", F.min("FIRST_LOADED").over(later))
    late = F.coalesce(F.col("_later_first") < F.col("FIRST_LOADED"), F.lit(False))
    return files.select("source_file", YEAR, "FIRST_LOADED", "GEOS", late.alias("LATE"), "REDELIVERED")


def rate_kinds(rows: DataFrame, key: str = "GEOID") -> DataFrame:
    """Per year and measure: rows, null, NaN and infinite values of the latest deliveries."""
    long = tract_rates_long(rows, K.DISABILITY_NAMES + K.DISPARITY_NAMES + K.AGE_NAMES)
    return value_kinds(long, [YEAR, "MEASURE_NAME"])


def duplicate_geographies(raw: DataFrame, key: str = "GEOID") -> DataFrame:
    """Geography-years delivered more than once, and how: rows, files, loads, exact repeats.

    Exact repeats are counted by grouping on every column (nulls equal to
    nulls), for the few geography-years alone that occur more than once.
    """
    repeated = raw.groupBy(F.col(YEAR).alias("_y"), F.col(key).alias("_k")).count().where("count > 1").drop("count")
    raw = raw.join(repeated, F.col(YEAR).eqNullSafe(F.col("_y")) & F.col(key).eqNullSafe(F.col("_k")), "left_semi")
    whole = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(YEAR, key).agg(
        F.sum("_copies").alias("N_ROWS"),
        F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct("source_file").alias("N_FILES"),
        F.countDistinct("source_file", "loaded_at").alias("N_LOADS"),
    )
    return per_key.where(F.col("N_ROWS") > 1).select(
        YEAR, key, "N_ROWS", "N_FILES", "N_LOADS", (F.col("N_ROWS") - F.col("_distinct")).alias("EXACT_REPEATS"))
