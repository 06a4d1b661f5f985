"""Keep the tract equity report current while deliveries arrive as a stream.

The measures of each micro-batch's rows are stored under ``out/measures`` in
a partition of its own batch id, so a batch re-run after a failure replaces
exactly what it wrote before.  The cells stay in the delivered files alone.
Every year that received rows is then recomputed from all rows stored for it so far and its partition of the
published report (``out/report``, partitioned by YEAR) is replaced; other
years keep their rows.  Late files and re-deliveries of a year simply
trigger that year's recomputation, where the latest delivery wins.
Progress lives in the stream's checkpoint, so a restart resumes with the
next unprocessed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from equiscope.plans import reports as R
from equiscope.plans.indicators import YEAR
from equiscope.sources.sinks import REPORT_FILES, read_report, write_partitioned
from equiscope.sources.tables import TRACT_SUFFIX, panel_rows

BATCH = "BATCH"


def refresh_years(stored: DataFrame, report: str, years: list[int], key: str) -> None:
    """Recompute the report of ``years`` from every row in ``stored`` and replace their partitions."""
    out = R.equity_report_of_measures(stored.where(F.col(YEAR).isin(years)), key)
    write_partitioned(out, report, "YEAR", replace_only_touched=True, open_files=REPORT_FILES)


def refresh_batch(out: str, key: str, suffix: str):
    """foreachBatch handler: store the measures of the batch's rows, then refresh the years they touch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = R.delivered_measures(panel_rows(batch, suffix), key).withColumn(BATCH, F.lit(batch_id))
        write_partitioned(rows, f"{out}/measures", [BATCH, YEAR], replace_only_touched=True, open_files=REPORT_FILES)
        # A batch may hold rows of other files only, and then nothing is stored to tell the columns by.
        stored = spark.read.schema(rows.schema).parquet(f"{out}/measures")
        # One value per year present in the batch.
        years = [r[0] for r in stored.where(F.col(BATCH) == batch_id).select(YEAR).distinct().collect()]
        if years:
            refresh_years(stored, f"{out}/report", years, key)

    return handle


def start(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
          files_per_batch: int = 1, key: str = "GEOID", suffix: str = TRACT_SUFFIX,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet deliveries landing at ``landing`` (a folder or glob)."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(refresh_batch(out, key, suffix)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published(spark: SparkSession, out: str, key: str = "GEOID") -> DataFrame:
    return read_report(spark, f"{out}/report", key)
