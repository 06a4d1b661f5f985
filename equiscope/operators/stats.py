"""Grouped statistics over measure values: finite-value summaries, quantiles, percentiles.

All are partial (map-side) aggregations, so a group holding a large share of
the rows costs one small aggregation buffer per task before the shuffle,
never one task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def finite(value: Column) -> Column:
    """The value if it is a finite number, else null."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(INF)), value)


def finite_summary(df: DataFrame, by: Sequence[str], value: str = "VALUE") -> DataFrame:
    """Count, min, max, mean and sample standard deviation of finite values per group."""
    v = finite(F.col(value))
    return df.groupBy(*by).agg(
        F.count(v).alias("N_FINITE"),
        F.min(v).alias("MIN"),
        F.max(v).alias("MAX"),
        F.avg(v).alias("MEAN"),
        F.stddev_samp(v).alias("STDDEV"),
    )


def approx_quartiles(df: DataFrame, by: Sequence[str], value: str = "VALUE",
                     accuracy: int = 10000) -> DataFrame:
    """Exact finite count and approximate 25th, 50th and 75th percentiles per group.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most N / ``accuracy``.
    """
    v = finite(F.col(value))
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy(*by).agg(F.count(v).alias("N_FINITE"), q.alias("_q"))
    return out.select(*by, "N_FINITE", *[F.col("_q")[i].alias(n) for i, n in
                                         enumerate(("P25", "P50", "P75"))])


def approx_percent_rank(df: DataFrame, by: Sequence[str], value: str = "VALUE",
                        cuts: int = 400, accuracy: int = 20000) -> DataFrame:
    """Approximate share of each group's finite values at most ``value``, as PCT.

    Each group is summarised by ``cuts`` approximate quantiles (one sketch per
    group, merged map-side).  A row's PCT is the fraction of those cut points
    at or below its value, which never decreases as the value grows and is
    within 1/``cuts`` plus the sketch error of the exact share.  The cut table
    has ``cuts`` values per group, independent of the number of rows, and is
    broadcast to the rows.  Rows without a finite value are dropped.
    """
    probs = [(i + 1) / cuts for i in range(cuts)]
    v = finite(F.col(value))
    rows = df.where(v.isNotNull())
    table = rows.groupBy(*by).agg(F.percentile_approx(F.col(value), probs, accuracy).alias("_cuts"))
    joined = rows.join(F.broadcast(table), list(by))
    below = F.size(F.filter(F.col("_cuts"), lambda c: c <= F.col(value)))
    return joined.withColumn("PCT", below / F.lit(float(cuts))).drop("_cuts")


def value_kinds(df: DataFrame, by: Sequence[str], value: str = "VALUE") -> DataFrame:
    """Per group: rows, null values, NaN values and infinite values (disjoint counts)."""
    v = F.col(value)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count(F.when(v.isNull(), 1)).alias("N_NULL"),
        F.count(F.when(F.isnan(v), 1)).alias("N_NAN"),
        F.count(F.when(F.abs(v) == F.lit(INF), 1)).alias("N_INF"),
    )
