"""Tables that a job writes on its way, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from equiscope.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and return the table read from there.

    Later steps then read the files instead of repeating the work, and a lost executor costs
    no more than the tasks it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
