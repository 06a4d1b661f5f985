"""Metro rates made comparable: for the same mix of ages, and within the same boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions import cells as C
from equiscope.operators.dedup import latest_per_key
from equiscope.operators.ranking import average_rank
from equiscope.operators.reshape import unpivot_measures
from equiscope.plans.indicators import YEAR, latest_columns, latest_panel, measure_frame
from equiscope.plans.reports import is_descending
from equiscope.plans.tracts import GEO, METRO

NAME = "MEASURE_NAME"

#: Groups of one sex and age: (cells of the people who count, cells of all people).
Group = tuple[K.Cells, K.Cells]
GROUPS: dict[str, list[Group]] = {
    # Up to 64, all people are the civilian labour force and those outside the labour force; from 65 one cell holds them.
    "Employed": [(K.s("B23001", first + 1), K.s("B23001", first, first + 3)) for first in (*range(6, 70, 7), *range(92, 156, 7))]
                + [(K.s("B23001", first + 2), K.s("B23001", first)) for first in (73, 78, 83, 159, 164, 169)],
    "Below_poverty": [(K.s("B17001", n), K.s("B17001", n, n + 29)) for n in (*range(10, 17), *range(24, 31))],
}


def age_adjusted(rows: DataFrame) -> DataFrame:
    """Each metro's rates as they are, and as they would be with the ages and sexes of all metros together.

    The adjusted rate weighs the rate of each group by the group's share in the people of all metros that year.  A metro
    that lacks a count of some group, or has nobody in it, has neither rate and no part in the shares.
    """
    counts = {name: C.Expr("array(" + ", ".join(
        f"named_struct('n', {_total(part)}, 'd', {_total(everybody)})" for part, everybody in groups) + ")")
        for name, groups in GROUPS.items()}
    wide = latest_columns(rows.where(F.col(YEAR) >= K.FIRST_DISABILITY_YEAR), METRO, counts)
    stacked = ", ".join(f"'{name}', {name}" for name in GROUPS)
    whole = F.expr("forall(groups, g -> coalesce(g.d > 0 AND g.n IS NOT NULL AND NOT isnan(g.n + g.d), false))")
    long = (wide.select(YEAR, METRO, F.expr(f"stack({len(GROUPS)}, {stacked}) AS ({NAME}, groups)"))
            .withColumn("groups", F.when(whole, F.col("groups"))))
    most = max(map(len, GROUPS.values()))
    everywhere = long.groupBy(YEAR, NAME).agg(F.array(*[F.sum(F.get("groups", F.lit(k))["d"]) for k in range(most)]).alias("all_d"))
    add = lambda terms: f"aggregate({terms}, 0D, (a, b) -> a + b)"
    rates = long.join(everywhere, [YEAR, NAME]).select(
        YEAR, METRO, NAME,
        F.expr(f"{add('transform(groups, g -> g.n)')} / {add('transform(groups, g -> g.d)')}").alias("RAW_RATE"),
        F.expr(f"{add('transform(groups, (g, k) -> g.n / g.d * all_d[k])')} / {add('transform(groups, (g, k) -> all_d[k])')}")
        .alias("ADJUSTED_RATE"))
    for kind in ("RAW", "ADJUSTED"):
        rates = average_rank(rates, [YEAR, NAME], f"{kind}_RATE", METRO, True, f"{kind}_RANK")
    return rates.select(YEAR, METRO, NAME, "RAW_RATE", "RAW_RANK", "ADJUSTED_RATE", "ADJUSTED_RANK")


def _total(cells: K.Cells) -> str:
    return C.add([C.cell(*cell) for cell in cells]).sql


def boundary_effect(rows: DataFrame, metros: DataFrame) -> DataFrame:
    """Metro rates and ranks within the boundaries of each year beside those within the latest boundaries.

    ``metros`` holds the metro (CBSA) of each tract (GEOID) under the definition of the year DEFINED; of several
    releases the latest counts.  Both panels come from one pass over the tracts: their cells are first added up by
    metro and by whether one or both definitions put the tract there, so few rows are left to rank.  N_MOVED counts
    the tracts that only one of them puts there.
    """
    known = latest_per_key(metros.where("DEFINED IS NOT NULL"), ["GEOID", "DEFINED"], ["released_at"], ["GEOID", "DEFINED", METRO])
    definitions = sorted(row.DEFINED for row in metros.select("DEFINED").where("DEFINED IS NOT NULL").distinct().collect())  # a few years
    by_tract = known.groupBy(GEO).agg(F.map_from_entries(F.collect_list(F.struct("DEFINED", METRO))).alias("metro_in"))
    panel = latest_panel(rows.where(F.col(YEAR) >= K.FIRST_DISABILITY_YEAR), GEO, K.ALL_CELLS)
    in_force: Column = F.lit(None).cast("long")
    for year in definitions:
        in_force = F.when(F.col(YEAR) >= year, F.lit(year).cast("long")).otherwise(in_force)
    latest = F.lit(definitions[-1] if definitions else None).cast("long")
    placed = panel.join(by_tract, GEO).withColumn("own", F.col("metro_in")[in_force]).withColumn("fixed", F.col("metro_in")[latest])
    places = F.array_distinct(F.array("own", "fixed"))
    cells = [F.sum(c).alias(c) for c in K.ALL_CELLS]
    parts = (placed.withColumn(METRO, F.explode(places)).where(F.col(METRO).isNotNull())
             .withColumn("panels", F.expr(f"filter(array(IF(own = {METRO}, 'OWN', NULL), IF(fixed = {METRO}, 'FIXED', NULL)), p -> p IS NOT NULL)"))
             .groupBy(YEAR, METRO, "panels").agg(F.count(F.lit(1)).alias("n"), *cells))
    panels = (parts.withColumn("PANEL", F.explode("panels")).groupBy(YEAR, METRO, "PANEL")
              .agg(F.sum(F.when(F.size("panels") == 1, F.col("n")).otherwise(0)).alias("moved"), *cells))
    names = list(K.RATE_NAMES)
    long = unpivot_measures(measure_frame(panels, METRO, names, carry=("PANEL", "moved")), [YEAR, METRO, "PANEL", "moved"], names)
    ranked = average_rank(long, [YEAR, "PANEL", NAME], "VALUE", METRO, is_descending(F.col(NAME)))
    of = lambda panel, column: F.max(F.when(F.col("PANEL") == panel, F.col(column))).alias(f"{panel}_{column}")
    return ranked.groupBy(YEAR, METRO, NAME).agg(
        of("OWN", "VALUE"), of("OWN", "RANK"), of("FIXED", "VALUE"), of("FIXED", "RANK"), F.sum("moved").alias("N_MOVED"))
