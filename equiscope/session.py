"""Session settings and the shared folder that jobs write to.

On a cluster, intermediate and published tables must live in storage every
executor can reach.  Jobs take that place from the session: the
``spark.checkpoint.dir`` setting, or the SparkContext's checkpoint folder.
They never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def _folder(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def has_shared_folder(spark: SparkSession) -> bool:
    return bool(_folder(spark))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for this session's checkpoints and outputs."""
    folder = _folder(spark)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage that every executor can reach")
    return folder.rstrip("/")


def stable_folder(spark: SparkSession, name: str) -> str:
    """The folder under the shared folder where each run replaces the output of the one before."""
    return f"{shared_folder(spark)}/{name}"


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that several uses compute it once; ``df`` itself without such a folder."""
    spark = df.sparkSession
    if not has_shared_folder(spark):
        return df
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
