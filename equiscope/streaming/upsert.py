"""Merge a new delivery into a stored, year-partitioned tract report.

The store keeps every delivered row (``raw``, partitioned by YEAR) and the published report (``report``,
partitioned by YEAR).  Merging appends the rows that are not stored yet, recomputes only their years from
all stored rows, and replaces just those report partitions.  A delivery without new rows changes nothing.

The years to recompute are noted (``pending``) before rows are appended, and struck off once they are
published.  A merge that was interrupted in between is repaired by the next one, whatever it brings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.plans import reports as R
from equiscope.plans.indicators import YEAR
from equiscope.sources.sinks import REPORT_FILES, read_report, write_partitioned
from equiscope.sources.tables import TRACT_SUFFIX, panel_rows


def _note(spark: SparkSession, store: str, years: list[int]) -> None:
    spark.createDataFrame([(year,) for year in years], f"{YEAR} int").coalesce(1).write.mode("overwrite").parquet(f"{store}/pending")


def _noted(spark: SparkSession, store: str) -> list[int]:
    return [r[0] for r in spark.read.schema(f"{YEAR} int").parquet(f"{store}/pending").collect()]


def _report(stored: DataFrame, key: str) -> DataFrame:
    return R.equity_report(stored, key, most_rows=R.most_rows_of_a_year(stored))


def build(spark: SparkSession, store: str, rows: DataFrame, key: str = "GEOID",
          suffix: str = TRACT_SUFFIX) -> None:
    """First run: store the rows and publish the report of every year, in place of whatever the store held."""
    kept = panel_rows(rows, suffix)
    kept.write.mode("overwrite").partitionBy(YEAR).parquet(f"{store}/raw")
    stored = spark.read.schema(kept.schema).parquet(f"{store}/raw")
    write_partitioned(_report(stored, key), f"{store}/report", YEAR, open_files=REPORT_FILES)
    _note(spark, store, [])


def merge(spark: SparkSession, store: str, delivery: DataFrame, key: str = "GEOID",
          suffix: str = TRACT_SUFFIX) -> list[int]:
    """Merge ``delivery``; returns the years whose report partitions were replaced.

    A row is new if no stored row of its year has its geography, file and load time.
    """
    rows = panel_rows(delivery, suffix).where(F.col(YEAR).isNotNull())
    raw = spark.read.schema(rows.schema).parquet(f"{store}/raw")
    same = [YEAR, key, "source_file", "loaded_at"]
    stored = raw.select(*[F.col(c).alias(f"_{c}") for c in same])
    new = rows.join(stored, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]), "left_anti")
    # One value per year with new rows.
    years = sorted({r[0] for r in new.select(YEAR).distinct().collect()} | set(_noted(spark, store)))
    if years:
        _note(spark, store, years)
        new.write.mode("append").partitionBy(YEAR).parquet(f"{store}/raw")
        touched = spark.read.schema(rows.schema).parquet(f"{store}/raw").where(F.col(YEAR).isin(years))
        write_partitioned(_report(touched, key), f"{store}/report", YEAR, replace_only_touched=True, open_files=REPORT_FILES)
        _note(spark, store, [])
    return years


def stored_report(spark: SparkSession, store: str, key: str = "GEOID") -> DataFrame:
    return read_report(spark, f"{store}/report", key)
