"""Figures that set tracts in relation to their own past, to their metro and to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions import cells as C
from equiscope.operators.dedup import latest_per_key
from equiscope.operators.ranking import average_rank
from equiscope.plans.indicators import YEAR, count_exprs, ensure_cells, latest_columns, measure_frame
from equiscope.plans.reports import is_descending
from equiscope.plans.tracts import GEO, METRO, ORDER

NAME = "MEASURE_NAME"

#: Groups whose spread over a metro's tracts is compared: (name, cells of the one, cells of the other) by first year.
Pair = tuple[str, dict[int, tuple[K.Cells, K.Cells]]]
PAIRS: tuple[Pair, ...] = (
    # below poverty, and at or above it
    ("Poverty", {0: (K.r("B17001", 10, 16, 1) + K.r("B17001", 24, 30, 1), K.r("B17001", 39, 45, 1) + K.r("B17001", 53, 59, 1))}),
    # with a disability, and without
    ("Disability", {0: (K.s("B18030", 2), K.s("B18030", 29)),
                    2008: (K.r("B18130", 4, 39, 7) + K.r("B18130", 5, 40, 7), K.r("B18130", 7, 42, 7) + K.r("B18130", 8, 43, 7))}),
    # renters, and owners
    ("Tenure", {0: (K.r("B25007", 13, 21, 1), K.r("B25007", 3, 11, 1))}),
)


def _since_2005(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(YEAR) >= K.FIRST_DISABILITY_YEAR)


def pooled_shares(rows: DataFrame, years: int = 5, key: str = GEO) -> DataFrame:
    """Every rate from the counts of the last ``years`` calendar years together.

    Each year's counts follow its own formula, so a change of layout is no break.  N_YEARS tells how many years had both
    counts; without any, VALUE is null.  The window holds one geography's few years, however many geographies there are.
    """
    names = K.RATE_NAMES
    counts = latest_columns(_since_2005(rows), key, count_exprs(names))
    recent = Window.partitionBy(key).orderBy(YEAR).rangeBetween(1 - years, 0)
    pooled = []
    for name in names:
        part, universe = F.col(f"{name}_part"), F.col(f"{name}_universe")
        known = part.isNotNull() & universe.isNotNull()
        pooled.append(F.struct(F.lit(name).alias(NAME), F.sum(F.when(known, part)).over(recent).alias("part"),
                               F.sum(F.when(known, universe)).over(recent).alias("universe"),
                               F.count(F.when(known, 1)).over(recent).cast("int").alias("N_YEARS")))
    long = counts.select(YEAR, key, F.array(*pooled).alias("_pooled")).select(YEAR, key, F.inline("_pooled"))
    complement = F.col(NAME).isin([name for name in names if K.BY_NAME[name].complement])
    share = C.quotient("part", "universe", False).col
    return long.select(YEAR, key, NAME, F.when(complement, 1 - share).otherwise(share).alias("VALUE"), "N_YEARS")


def pooled_rates(rows: DataFrame, years: int = 5, key: str = GEO) -> DataFrame:
    """The rates of :func:`pooled_shares`, ranked within the year."""
    long = pooled_shares(rows, years, key)
    ranked = average_rank(long, [YEAR, NAME], "VALUE", key, is_descending(F.col(NAME)))
    return ranked.select(YEAR, key, NAME, "VALUE", "RANK", "N_YEARS")


def _pair_counts(pair: Pair, side: int) -> C.Expr:
    """The sum of one side's cells, by the layout of the row's year."""
    sums = [(first, C.add([C.cell(*cell) for cell in sides[side]]).sql) for first, sides in sorted(pair[1].items(), reverse=True)]
    return C.Expr("(CASE " + " ".join(f"WHEN {YEAR} >= {first} THEN {total}" for first, total in sums) + " END)")


def segregation(rows: DataFrame) -> DataFrame:
    """The dissimilarity index of each metro-year and pair of groups: 0 for the same mix in all tracts, 1 for none mixed.

    It is half the sum over tracts of |a/A - b/B|, a and b being the tract's counts and A and B the metro's.  Tracts that
    lack a cell are left out; without people in both groups there is no index.  Totals are added up first and joined
    back to the tracts, so a metro's tracts stay spread over many tasks.
    """
    counts = {f"{side}{k}": _pair_counts(pair, side_at) for k, pair in enumerate(PAIRS) for side_at, side in enumerate("ab")}
    narrow = ensure_cells(_since_2005(rows)).select(YEAR, GEO, METRO, *ORDER, *[e.alias(n) for n, e in counts.items()])
    tracts = latest_per_key(narrow, [YEAR, GEO], ORDER, [YEAR, GEO, METRO, *counts]).where(F.col(METRO).isNotNull())
    stacked = ", ".join(f"'{pair[0]}', a{k}, b{k}" for k, pair in enumerate(PAIRS))
    pairs = tracts.select(YEAR, METRO, F.expr(f"stack({len(PAIRS)}, {stacked}) AS (PAIR, a, b)"))
    known = F.expr("a IS NOT NULL AND b IS NOT NULL")
    group = [YEAR, METRO, "PAIR"]
    totals = pairs.groupBy(*group).agg(F.sum(F.when(known, F.col("a"))).alias("all_a"), F.sum(F.when(known, F.col("b"))).alias("all_b"))
    apart = F.expr("CASE WHEN all_a <> 0 AND all_b <> 0 THEN abs(a / all_a - b / all_b) END")
    return pairs.join(totals, group).groupBy(*group).agg(
        F.count(F.when(known, 1)).alias("N_TRACTS"), (F.sum(apart) / 2).alias("DISSIMILARITY"))


def _worst_first(df: DataFrame, group: list[str], value: str, rank: str) -> DataFrame:
    return average_rank(df, group, value, GEO, True, rank)


def people_to_close_gap(rows: DataFrame) -> DataFrame:
    """How many people with a disability each tract lacks, in work or out of poverty, to reach its metro's rate without one.

    TARGET_RATE is the rate of people without a disability over all the metro's tracts that have the four counts.
    PEOPLE is what the tract's own number would be at that rate, less what it is; negative where it is better off.
    """
    measures = {"Employed": ("Employed_disability", "Employed_no_disability"),
                "Above_poverty": ("Prop_below_poverty_disability", "Prop_below_poverty_no_disability")}
    counts = count_exprs([name for pair in measures.values() for name in pair])
    narrow = ensure_cells(_since_2005(rows)).select(YEAR, GEO, METRO, *ORDER, *[e.alias(n) for n, e in counts.items()])
    tracts = latest_per_key(narrow, [YEAR, GEO], ORDER, [YEAR, GEO, METRO, *counts]).where(F.col(METRO).isNotNull())
    stacked = ", ".join(f"'{name}', {a}_part, {a}_universe, {b}_part, {b}_universe" for name, (a, b) in measures.items())
    long = tracts.select(YEAR, METRO, GEO, F.expr(f"stack({len(measures)}, {stacked}) AS ({NAME}, n, d, m, e)")).dropna(subset=["n", "d", "m", "e"])
    group = [YEAR, METRO, NAME]
    target = F.expr("CASE WHEN sum(e) <> 0 THEN sum(m) / sum(e) END")
    lacking = long.join(long.groupBy(*group).agg(target.alias("TARGET_RATE")), group).withColumn("PEOPLE", F.expr("TARGET_RATE * d - n"))
    ranked = _worst_first(lacking, group, "PEOPLE", "RANK_IN_METRO")
    return ranked.select(YEAR, METRO, GEO, NAME, "TARGET_RATE", "PEOPLE", F.when(F.col("PEOPLE").isNotNull(), F.col("RANK_IN_METRO")).alias("RANK_IN_METRO"))


def revised_figures(rows: DataFrame, names=K.WIDE_ORDER) -> DataFrame:
    """Tract figures that a later delivery changed: first and current value, each with its rank in its own panel.

    Both panels come from one pass over the deliveries.  Null equals null and NaN equals NaN, but the two differ.
    A figure whose rank alone moved, because others changed, is not listed.
    """
    names = list(names)
    narrow = measure_frame(_since_2005(rows), GEO, names, carry=ORDER)
    values = F.struct(*names)
    versions = narrow.groupBy(YEAR, GEO).agg(F.min_by(values, F.struct(*ORDER)).alias("first"), F.max_by(values, F.struct(*ORDER)).alias("current"))
    stacked = ", ".join(f"'{name}', first.`{name}`, current.`{name}`" for name in names)
    long = versions.select(YEAR, GEO, F.expr(f"stack({len(names)}, {stacked}) AS ({NAME}, FIRST_VALUE, CURRENT_VALUE)"))
    for version in ("FIRST", "CURRENT"):
        long = average_rank(long, [YEAR, NAME], f"{version}_VALUE", GEO, is_descending(F.col(NAME)), f"{version}_RANK")
    changed: Column = ~F.col("FIRST_VALUE").eqNullSafe(F.col("CURRENT_VALUE"))
    return long.where(changed).select(YEAR, GEO, NAME, "FIRST_VALUE", "CURRENT_VALUE", "FIRST_RANK", "CURRENT_RANK")
