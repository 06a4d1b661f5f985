"""Runs over a folder of yearly CSV extracts: listing, parsing, validation, the full report.

These functions take the folder (and an output location where they
publish) rather than stored tables; they are what a yearly run executes
when new extract files land.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions.names import dataset_name, year_from_name
from equiscope.plans import reports as R
from equiscope.plans.indicators import ensure_cells
from equiscope.sources import extract_folder as X
from equiscope.sources.sinks import read_tidy_csv, write_partitioned, write_tidy_csv

KEY = "CBSA"


def scan_matching_files(spark: SparkSession, folder: str, suffix: str | None = X.EXTRACT_SUFFIX,
                        pattern: str | None = None) -> DataFrame:
    """Extract files directly in ``folder`` whose names end with ``suffix`` and match the regular expression ``pattern``."""
    return X.list_files(spark, folder, suffix, pattern).select("file_name", "modified_at")


def dataset_names(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Dataset name and year taken from each file name."""
    return files.select(name_col, dataset_name(name_col).alias("DATASET"),
                        year_from_name(name_col).alias("YEAR"))


def read_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of every matching extract, parsed by its own file's header."""
    files = X.describe(spark, X.list_files(spark, folder))
    return X.summary_values(spark, files, KEY)


def load_year_panel(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Long panel of the catalogue cells of every matching file, stored partitioned by YEAR."""
    files = X.describe(spark, X.list_files(spark, folder))
    write_partitioned(X.cell_values(spark, files, KEY), store, "YEAR")
    return spark.read.parquet(store).select("DATASET", "YEAR", KEY, "CELL", "VALUE")


_YEARLY_NAME = re.compile(r"^acs[0-9]{4}_metros\.csv$")


def union_years(spark: SparkSession, folder: str, prefix: str = "B18120", min_year: int = 2008) -> DataFrame:
    """One table family from every yearly file from ``min_year``, stacked by column name."""
    files = [f for f in X.describe(spark, X.list_files(spark, folder))
             if _YEARLY_NAME.match(f.file_name) and f.year >= min_year]
    family = [c for c in K.ALL_CELLS if c.startswith(prefix + "e")]
    wide = X.read_extracts(spark, files, KEY, columns=lambda c: c.startswith(prefix + "e"))
    return ensure_cells(wide, family).select("YEAR", KEY, *family)


def csv_equity_report(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The yearly run: metro extracts in ``folder`` to one labelled CSV at ``output``.

    Files of years before 2005 are left out; a kept file lacking a cell its
    year needs stops the run with the file and cell named.  The report is
    written as a single CSV file (it has 44 rows per metro-year) and read
    back with its types.
    """
    panel = X.extract_panel(spark, folder, KEY, min_year=K.FIRST_DISABILITY_YEAR)
    write_tidy_csv(R.equity_report(panel, KEY), output, single_file=True)
    return read_tidy_csv(spark, output, KEY)


def csv_report_with_quarantine(spark: SparkSession, folder: str, output: str, quarantine: str,
                               pattern: str = r"metros.csv$") -> DataFrame:
    """The yearly run that goes on without bad files: the report of the others as CSV at ``output``.

    Files are chosen by ``pattern``, a regular expression that is looked for anywhere in their names.  A file of no
    covered year, without a cell that its year needs, or with a key that is missing, repeated or no whole number is set
    aside whole and listed with the reason, as CSV (file_name, REASON) at ``quarantine``.  Both replace earlier output.
    Without any good file the report is empty.
    """
    listing = X.list_files(spark, folder, None, pattern)
    good, reasons = X.sorted_out(spark, X.describe(spark, listing), KEY)
    listed = spark.createDataFrame(sorted(reasons.items()), "file_name string, REASON string")
    write_tidy_csv(listed, quarantine, single_file=True)
    write_tidy_csv(R.equity_report(X.panel_of(spark, listing, good, KEY), KEY), output, single_file=True)
    return read_tidy_csv(spark, output, KEY)


def extract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every file in the folder, to keep bad files out of the run."""
    return X.validate_folder(spark, folder)


def quarantine(validation: DataFrame) -> DataFrame:
    """Files that must not enter the report run."""
    return validation.where(F.col("STATUS") != X.STATUS_OK)
