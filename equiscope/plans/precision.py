"""How far the survey's margins of error allow each figure, rank and trend to be trusted.

Every published count has a margin of error at 90% confidence, delivered in tables of their own. Here
they are carried through the rates and odds ratios by the survey's approximation formulas, and on into
the range of ranks a geography could hold, its moves from year to year, and its long-run trend.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions import cells as C
from equiscope.operators.ranking import average_rank, rank_bounds
from equiscope.plans.indicators import YEAR, by_layout, count_exprs, latest_columns
from equiscope.plans.reports import is_descending

NAME = "MEASURE_NAME"
#: From this year on the tables keep one layout, so rates of different years compare.
FIRST_TREND_YEAR = 2009


def margin_name(table: str, n: int) -> str:
    """The column with the margin of a cell: B18120m004 for B18120e4."""
    return C.numbered(f"{table}m", n, digits=3)[0]


ALL_MARGINS = tuple(margin_name(table, n) for table, numbers in K.CELLS.items() for n in numbers)


def _squares(cells: Sequence[tuple[str, int]]) -> C.Expr:
    margins = [C.double(margin_name(*cell)) for cell in cells]
    return C.add([m * m for m in margins])


def _square_exprs(names: Sequence[str]) -> dict[str, C.Expr]:
    """Summed squares of the margins behind each rate's two counts, cells that are taken off included."""
    exprs = {}
    for name in names:
        exprs[f"{name}_part_sq"] = by_layout(K.BY_NAME[name], lambda ratio: _squares(ratio.part))
        exprs[f"{name}_universe_sq"] = by_layout(K.BY_NAME[name], lambda ratio: _squares(ratio.universe + ratio.excluded))
    return exprs


def _rate_margin(name: str) -> str:
    """sqrt(n - s*s*d) / |D| of a share s with denominator D; with + if the difference is negative."""
    part, universe, n, d = (C.quote(f"{name}_{end}") for end in ("part", "universe", "part_sq", "universe_sq"))
    spread = f"({part} / {universe}) * ({part} / {universe}) * {d}"
    return f"CASE WHEN {universe} <> 0 THEN sqrt({n} + IF({n} < {spread}, {spread}, -({spread}))) / abs({universe}) END"


def _odds_ratio_margin(name: str) -> str:
    """|r| * sqrt((a / (p(1-p)))^2 + (b / (q(1-q)))^2) of the odds ratio r of rates p and q with margins a and b."""
    terms = []
    for rate in K.DISPARITIES[name]:
        p, margin = C.quote(rate), C.quote(f"{rate}_margin")
        terms.append((f"{p} * (1 - {p})", margin))
    inside = " + ".join(f"({m} / ({v})) * ({m} / ({v}))" for v, m in terms)
    return f"CASE WHEN {' AND '.join(f'{v} <> 0' for v, _ in terms)} THEN abs({C.quote(name)}) * sqrt({inside}) END"


def measure_margins(rows: DataFrame, margins: DataFrame, key: str) -> DataFrame:
    """(YEAR, key, MEASURE_NAME, VALUE, MARGIN) of every measure, from the latest delivery of counts and of margins.

    MARGIN is null where VALUE is null, NaN or infinite, where a margin it needs is missing, and for odds ratios
    also where one of the two rates is 0 or 1.  Disability measures start in the first year with a formula.
    """
    rates = K.RATE_NAMES
    counts = latest_columns(rows, key, count_exprs(rates))
    squares = latest_columns(margins, key, _square_exprs(rates), ALL_MARGINS)
    both = counts.join(squares, [YEAR, key], "left")
    both = both.select(YEAR, key, *[F.expr(f"{sql} AS {C.quote(name)}") for rate in rates for name, sql in (
        (rate, C.quotient(f"{rate}_part", f"{rate}_universe", K.BY_NAME[rate].complement).sql), (f"{rate}_margin", _rate_margin(rate)))])
    both = both.select("*", *[C.odds_ratio(*pair).alias(name) for name, pair in K.DISPARITIES.items()])
    both = both.select("*", *[F.expr(f"{_odds_ratio_margin(name)} AS {C.quote(f'{name}_margin')}") for name in K.DISPARITIES])
    names = rates + K.DISPARITY_NAMES
    stacked = ", ".join(f"'{name}', {C.quote(name)}, {C.quote(f'{name}_margin')}" for name in names)
    long = both.select(YEAR, key, F.expr(f"stack({len(names)}, {stacked}) AS ({NAME}, VALUE, MARGIN)"))
    early = F.col(NAME).isin(list(K.DISABILITY_NAMES + K.DISPARITY_NAMES)) & (F.col(YEAR) < K.FIRST_DISABILITY_YEAR)
    return long.where(~early)


def rank_ranges(measured: DataFrame, key: str) -> DataFrame:
    """The rank of every measure within its year, and the best and worst rank that the margins allow.

    ``measured`` is what :func:`measure_margins` returns.
    """
    descending = is_descending(F.col(NAME))
    ranked = average_rank(measured, [YEAR, NAME], "VALUE", key, descending)
    bounded = rank_bounds(ranked, [YEAR, NAME], "VALUE", "MARGIN", descending)
    return bounded.select(YEAR, key, NAME, "RANK", "BEST_RANK", "WORST_RANK")


def rank_moves(ranges: DataFrame, key: str) -> DataFrame:
    """Places moved since the year before, and whether the two years' ranges of ranks have none in common.

    Only rows whose geography and measure also have a row exactly one year earlier; moves towards rank 1 are positive.
    """
    years = Window.partitionBy(key, NAME).orderBy(YEAR)
    before = {c: F.lag(c).over(years) for c in (YEAR, "RANK", "BEST_RANK", "WORST_RANK")}
    moved = ranges.withColumns({f"PREV_{c}": lag for c, lag in before.items()}).where(F.col(f"PREV_{YEAR}") == F.col(YEAR) - 1)
    # Null if either range is; the two ends of a range are null together.
    apart = (F.col("BEST_RANK") > F.col("PREV_WORST_RANK")) | (F.col("WORST_RANK") < F.col("PREV_BEST_RANK"))
    return moved.select(YEAR, key, NAME, "RANK", "PREV_RANK", (F.col("PREV_RANK") - F.col("RANK")).alias("PLACES_MOVED"),
                        apart.alias("BEYOND_NOISE"))


def long_run_trends(measured: DataFrame, key: str, first_year: int = FIRST_TREND_YEAR) -> DataFrame:
    """Change per year of each measure from ``first_year`` on, by weighted least squares, and that slope's own margin.

    A year weighs the more the smaller its margin; years without a margin, or with one of 0, don't count, and
    at least two must.  BEYOND_NOISE tells slopes greater than their margin.
    """
    weight = 1 / (F.col("MARGIN") * F.col("MARGIN"))
    points = measured.where((F.col(YEAR) >= first_year) & (F.col("MARGIN") > 0)).withColumn("_w", weight)
    series = Window.partitionBy(key, NAME)
    mean = lambda c: F.sum(F.col("_w") * F.col(c)).over(series) / F.sum("_w").over(series)
    # Distances from the means keep the sums small, so nothing cancels out.
    points = points.withColumns({"_x": F.col(YEAR) - mean(YEAR), "_y": F.col("VALUE") - mean("VALUE")})
    spread = F.sum(F.expr("_w * _x * _x"))
    fitted = points.groupBy(key, NAME).agg(
        F.count("*").alias("N_YEARS"), F.min(YEAR).alias("FIRST_YEAR"), F.max(YEAR).alias("LAST_YEAR"),
        F.sum(F.expr("_w * _x * _y")).alias("_xy"), spread.alias("_xx")).where("N_YEARS > 1")
    return fitted.select(key, NAME, "N_YEARS", "FIRST_YEAR", "LAST_YEAR", F.expr("_xy / _xx AS SLOPE"),
                         F.expr("1 / sqrt(_xx) AS SLOPE_MARGIN"), F.expr("abs(_xy / _xx) > 1 / sqrt(_xx) AS BEYOND_NOISE"))
