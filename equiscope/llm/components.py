"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node that it can reach, of all linked nodes.

    `links` has two long columns, `high` and `low`; their order, repeats and links of a node to itself
    don't matter. Every round ties all larger neighbours of each node to its least one, then all
    smaller ones, until nothing changes; chains halve with every round. Each round is a written table.
    """
    links = stored(links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
                   .filter("high <> low").distinct(), "links")
    before = None
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        up = (both.filter("other > node").join(least, "node")
              .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        down = up.groupBy("high").agg(F.min("low").alias("least"))
        tied = up.join(down, "high").select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
                                            F.col("least").alias("low"))
        also = down.select("high", F.col("least").alias("low"))
        links = stored(tied.union(also).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now
