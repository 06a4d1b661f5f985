"""A stored tract panel that deliveries are merged into, year by year.

The panel holds one row for each year and geography, with all columns, as Parquet partitioned by YEAR. A
delivery (all rows of one source file) adds geographies and takes the place of older rows. Only years that
gain from it are written again; the files of all others stay as they are. As the latest row wins whatever
the order, deliveries may come in any order and any number, and may come again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscope.plans.indicators import YEAR, latest_panel
from equiscope.sources.sinks import write_partitioned

ORDER = ["loaded_at", "source_file"]
LOG_SCHEMA = "source_file string, YEAR int, INSERTED long, REPLACED long, KEPT long, YEAR_ROWS long"


def create(rows: DataFrame, store: str) -> None:
    """An empty panel with the columns of ``rows``, in place of any other at ``store``."""
    write_partitioned(rows.limit(0), store, YEAR)


def stored_panel(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(store)


def _turns(rows: DataFrame) -> list[list[str]]:
    """Source files to merge together, one of each year, in the order of their first load."""
    files = rows.groupBy(YEAR, "source_file").agg(F.min("loaded_at").alias("first"))
    place = F.row_number().over(Window.partitionBy(YEAR).orderBy("first", "source_file"))
    turns: dict[int, list[str]] = {}
    for r in files.select("source_file", place.alias("turn")).collect():  # one row for each file
        turns.setdefault(r.turn, []).append(r.source_file)
    return [turns[turn] for turn in sorted(turns)]


def merge(spark: SparkSession, store: str, rows: DataFrame, key: str = "GEOID") -> DataFrame:
    """Merge panel rows (with YEAR) of one or more deliveries; returns a log with a row for each delivery.

    INSERTED counts its geographies that were new to the year, REPLACED those whose stored row gave way to it, and KEPT
    those whose stored row stayed; YEAR_ROWS is the size of the year afterwards.  Deliveries of one year are merged one
    after another, those of different years together.  Rows without a year have no place in the panel and are left out.
    """
    rows = rows.where(F.col(YEAR).isNotNull())
    log = []
    for files in _turns(rows):
        log += _merge_one_per_year(spark, store, rows.where(F.col("source_file").isin(files)), key)
    return spark.createDataFrame(log, LOG_SCHEMA)


def _merge_one_per_year(spark: SparkSession, store: str, rows: DataFrame, key: str) -> list[tuple]:
    years = [r[0] for r in rows.select(YEAR).distinct().collect()]
    stored = stored_panel(spark, store, rows.schema).where(F.col(YEAR).isin(years))
    columns = [YEAR, F.col(key).alias("_key"), F.struct(*ORDER).alias("_order")]
    new = latest_panel(rows.select(YEAR, key, *ORDER), key, ORDER).select(*columns, F.col("source_file").alias("_file"))
    old = stored.select(*columns)
    both = new.alias("n").join(old.alias("o"), (F.col(f"n.{YEAR}") == F.col(f"o.{YEAR}")) & F.col("n._key").eqNullSafe(F.col("o._key")), "full")
    inserted, left = F.col(f"o.{YEAR}").isNull(), F.col(f"n.{YEAR}").isNull()
    newer = F.col("n._order") > F.col("o._order")
    counted = both.groupBy(F.coalesce(f"n.{YEAR}", f"o.{YEAR}").alias(YEAR)).agg(
        F.max("_file").alias("source_file"), F.count(F.when(inserted, 1)).alias("INSERTED"), F.count(F.when(newer, 1)).alias("REPLACED"),
        F.count(F.when(~inserted & ~left & ~F.coalesce(newer, F.lit(False)), 1)).alias("KEPT"), F.count("*").alias("YEAR_ROWS"))
    found = counted.select("source_file", YEAR, "INSERTED", "REPLACED", "KEPT", "YEAR_ROWS").collect()  # one row for each file
    changed = [r.YEAR for r in found if r.INSERTED or r.REPLACED]
    if changed:
        merged = latest_panel(stored.unionByName(rows).where(F.col(YEAR).isin(changed)), key)
        write_partitioned(merged, store, YEAR, replace_only_touched=True)
    return [tuple(r) for r in found]
