"""Readers for stored extract tables (Parquet) and the panel rows they hold.

An extract table holds one wide row per geography per delivered file, with
the file's name (``source_file``) and load time (``loaded_at``).  The year is
taken from the file name.  Only names with the extract suffix are panel
rows; backups and other layouts that sit in the same folder are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.functions.names import name_ends_with, year_from_name

METRO_SUFFIX = "metros.csv"
TRACT_SUFFIX = "tracts.csv"

METRO_TABLE = "metro_extracts"
TRACT_TABLE = "tract_extracts"
MARGIN_TABLE = "metro_margins"
METRO_BY_TRACT_TABLE = "tract_metros"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def panel_rows(extracts: DataFrame, suffix: str) -> DataFrame:
    """Rows of files whose name ends with ``suffix``, tagged with their YEAR.

    Repeats and re-deliveries are kept; :func:`equiscope.plans.indicators`
    picks the latest row per geography-year after narrowing to rates.
    """
    rows = extracts.where(name_ends_with("source_file", suffix))
    return rows.withColumn("YEAR", year_from_name("source_file"))


def metro_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_rows(read_table(spark, tables_dir, METRO_TABLE), METRO_SUFFIX)


def margin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_rows(read_table(spark, tables_dir, MARGIN_TABLE), METRO_SUFFIX)


def tract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_rows(read_table(spark, tables_dir, TRACT_TABLE), TRACT_SUFFIX)


def with_year(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    return df.withColumn("YEAR", year_from_name(F.col(file_col)))
