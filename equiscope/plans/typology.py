"""Tracts sorted into a few types with similar rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.operators.stats import finite
from equiscope.plans.indicators import YEAR
from equiscope.plans.neighbourhoods import NAME, pooled_shares
from equiscope.plans.tracts import GEO
from equiscope.session import computed_once

TYPES = 8
#: Searches from other starting points; the grouping with the smallest distances is kept.
STARTS = 8


def profiles(rows: DataFrame) -> DataFrame:
    """(GEOID, one column per rate): the five-year rates of the latest year, of tracts that have them all."""
    latest = rows.agg(F.max(YEAR)).first()[0]
    long = pooled_shares(rows.where(F.col(YEAR) > F.lit(latest) - 5)).where(F.col(YEAR) == F.lit(latest))
    values = [F.max(F.when(F.col(NAME) == name, finite(F.col("VALUE")))).alias(name) for name in K.RATE_NAMES]
    return long.groupBy(GEO).agg(*values).dropna(subset=list(K.RATE_NAMES))


def types_of(wide: DataFrame, types: int = TYPES, names=K.RATE_NAMES, key: str = GEO) -> tuple[DataFrame, DataFrame]:
    """(key, TYPE, DISTANCE) of each row, and (TYPE, N_TRACTS, mean rates) of each type, the largest first.

    Rates count by how far they are from their mean, in standard deviations; one that is the same everywhere counts
    nothing.  DISTANCE is to the mean of the row's type.  With no more different rows than types, equal rows are a type.
    """
    names = list(names)
    wide = computed_once(wide, "profiles")
    spread = wide.agg(*[f(name).alias(f"{kind}_{name}") for name in names
                        for kind, f in (("mean", F.avg), ("deviation", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
    scaled = [((F.col(name) - spread[f"mean_{name}"]) / spread[f"deviation_{name}"]) if spread[f"most_{name}"] != spread[f"least_{name}"]
              else F.lit(0.0) for name in names]
    rows = computed_once(wide.select(key, *names, F.array(*scaled).alias("profile")), "scaled_profiles")
    different = rows.select("profile").distinct().limit(types + 1).collect()
    if len(different) <= types:
        number = F.lit(None).cast("int")
        for k, row in enumerate(different):
            number = F.when(F.col("profile") == F.array(*map(F.lit, row.profile)), k).otherwise(number)
        grouped = rows.withColumn("group", number)
    else:
        vectors = rows.withColumn("features", array_to_vector("profile"))
        models = [KMeans(k=types, seed=seed, maxIter=200, tol=1e-6, predictionCol="group").fit(vectors) for seed in range(STARTS)]
        grouped = min(models, key=lambda model: model.summary.trainingCost).transform(vectors).drop("features")
    grouped = computed_once(grouped, "grouped_profiles")
    centres = grouped.groupBy("group").agg(
        F.count(F.lit(1)).alias("N_TRACTS"), F.array(*[F.avg(F.col("profile")[k]) for k in range(len(names))]).alias("centre"),
        *[F.avg(name).alias(name) for name in names]).collect()  # one row for each type
    centres.sort(key=lambda row: (-row.N_TRACTS, row.centre))
    schema = f"group int, TYPE int, N_TRACTS long, centre array<double>, {', '.join(f'{name} double' for name in names)}"
    found = wide.sparkSession.createDataFrame([(row.group, k, *row[1:]) for k, row in enumerate(centres, 1)], schema)
    apart = F.sqrt(F.expr("aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b)"))
    exact = F.lit(0.0) if len(different) <= types else apart
    tracts = grouped.join(F.broadcast(found.select("group", "TYPE", "centre")), "group").select(key, "TYPE", exact.alias("DISTANCE"))
    return tracts, found.select("TYPE", "N_TRACTS", *names)
