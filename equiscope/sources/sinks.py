"""Writers for published outputs: the tidy CSV and year-partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NA = "NA"
#: Years of a report that a task writes side by side.
REPORT_FILES = 32


def write_tidy_csv(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as CSV with a header, replacing earlier output; missing values as NA.

    NaN and infinities are written as ``NaN``, ``Infinity`` and ``-Infinity``,
    which read back as the same doubles.  ``single_file`` funnels the rows
    through one task and is meant for small reports only.
    """
    out = report.repartition(1) if single_file else report
    out.write.mode("overwrite").option("header", True).option("nullValue", NA).csv(path)


def report_schema(key: str) -> T.StructType:
    return T.StructType([
        T.StructField(key, T.LongType()),
        T.StructField("VALUE", T.DoubleType()),
        T.StructField("TOPIC_AREA", T.StringType()),
        T.StructField("EQUITY_GROUP", T.StringType()),
        T.StructField("EQUITY_CHARACTERISTIC", T.StringType()),
        T.StructField("MEASURE", T.StringType()),
        T.StructField("YEAR", T.StringType()),
    ])


def read_tidy_csv(spark: SparkSession, path: str, key: str = "CBSA") -> DataFrame:
    """Read a report written by :func:`write_tidy_csv` back with its types."""
    return (spark.read.schema(report_schema(key)).option("header", True).option("nullValue", NA)
            .option("enforceSchema", False).csv(path))


#: Files that a task may have open before Spark sorts its rows by partition.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitioned(df: DataFrame, path: str, column: str | list[str], replace_only_touched: bool = False, open_files: int = 0) -> None:
    """Write Parquet partitioned by ``column``, or by several columns.

    With ``replace_only_touched`` only the partitions present in ``df`` are
    replaced and every other partition stays as it was (dynamic partition
    overwrite); otherwise the whole target is replaced.

    Spark sorts each task's rows by partition, which takes memory for all of
    them.  With ``open_files`` a task keeps up to so many files open instead;
    that suits long tables of few columns and few partitions.
    """
    writer = df.write.mode("overwrite").partitionBy(column)
    if replace_only_touched:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, open_files or before)
    try:
        writer.parquet(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)


def read_report(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a report stored as year-partitioned Parquet, YEAR kept as text."""
    return spark.read.schema(report_schema(key)).parquet(path)
