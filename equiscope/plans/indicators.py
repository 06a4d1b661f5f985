"""Rates and odds ratios per geography-year, compiled from the catalogue.

:func:`measure_frame` turns a panel of census cells into one narrow row per
geography-year holding only the requested measures.  Disability rates choose
their formula by year with a ``CASE`` on the year column, so a panel of many
years is one projection.  Narrowing happens before anything is shuffled:
picking the latest delivery of a geography-year then moves a couple of dozen
doubles per row instead of 215 cells.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions import cells as C
from equiscope.operators.dedup import latest_per_key

YEAR = "YEAR"
#: What tells deliveries of a geography-year apart, in the order in which later ones win.
DELIVERY = ("loaded_at", "source_file")


def ensure_cells(panel: DataFrame, cells: Sequence[str] = K.ALL_CELLS) -> DataFrame:
    """Add every missing catalogue cell as a null double column.

    A panel stacked from files of some vintages only lacks the other
    vintages' tables; their formulas are still compiled into the ``CASE``
    but never chosen for those years.
    """
    present = set(panel.columns)
    missing = [c for c in cells if c not in present]
    if not missing:
        return panel
    return panel.select("*", *[F.expr(f"CAST(NULL AS DOUBLE) AS {C.quote(c)}") for c in missing])


def vintage_of(year: Column) -> Column:
    """Label of the disability formula layout a year uses; null before 2005."""
    return (
        F.when(year >= 2009, F.lit("2009+"))
        .when(year == 2008, F.lit("2008"))
        .when(year.between(2005, 2007), F.lit("2005-2007"))
    )


def by_layout(measure: K.Measure, of: Callable[[C.Ratio], C.Expr], year: str = YEAR) -> C.Expr:
    """What ``of`` makes of the measure's ratio in the layout of each row's year (null outside the layouts)."""
    y = C.quote(year)
    branches = []
    for v in measure.vintages:
        if v.first is None and v.last is None:
            return of(v.ratio)
        if v.last is None:
            cond = f"{y} >= {v.first}"
        elif v.first is None:
            cond = f"{y} <= {v.last}"
        else:
            cond = f"{y} BETWEEN {v.first} AND {v.last}"
        branches.append(f"WHEN {cond} THEN {of(v.ratio).sql}")
    return C.Expr("(CASE " + " ".join(branches) + " END)")


def rate(measure: K.Measure, year: str = YEAR) -> C.Expr:
    """The measure's value by the formula of each row's year."""
    return by_layout(measure, lambda ratio: ratio.value, year)


def count_exprs(names: Sequence[str]) -> dict[str, C.Expr]:
    """The counts that each named rate divides: ``<name>_part`` and ``<name>_universe``."""
    exprs = {}
    for name in names:
        exprs[f"{name}_part"] = by_layout(K.BY_NAME[name], lambda ratio: ratio.numerator)
        exprs[f"{name}_universe"] = by_layout(K.BY_NAME[name], lambda ratio: ratio.denominator)
    return exprs


def measure_exprs(names: Sequence[str], year: str = YEAR) -> dict[str, C.Expr]:
    """Expressions of the named measures (rates and odds ratios)."""
    exprs: dict[str, C.Expr] = {}
    for name in names:
        if name in K.DISPARITIES:
            p, q = K.DISPARITIES[name]
            exprs[name] = C.odds_ratio(rate(K.BY_NAME[p], year), rate(K.BY_NAME[q], year))
        else:
            exprs[name] = rate(K.BY_NAME[name], year)
    return exprs


def measure_columns(names: Sequence[str], year: str = YEAR) -> dict[str, Column]:
    """Columns of the named measures, each aliased to its name."""
    return {n: e.alias(n) for n, e in measure_exprs(names, year).items()}


def measure_frame(panel: DataFrame, key: str, names: Sequence[str] = K.WIDE_ORDER,
                  carry: Sequence[str] = ()) -> DataFrame:
    """(YEAR, key, *carry, *names): one row per panel row, cells replaced by measures."""
    return ensure_cells(panel).select(YEAR, key, *carry, *measure_columns(names).values())


def latest_measures(rows: DataFrame, key: str, names: Sequence[str] = K.WIDE_ORDER) -> DataFrame:
    """Measures of the latest delivery of each (YEAR, key).

    The latest row is the one with the greatest ``loaded_at``, then the
    greatest ``source_file``; exact repeats are copies and collapse.
    """
    narrow = measure_frame(rows, key, names, carry=DELIVERY)
    return latest_per_key(narrow, [YEAR, key], DELIVERY, [YEAR, key, *names])


def latest_columns(rows: DataFrame, key: str, exprs: dict, cells: Sequence[str] = K.ALL_CELLS) -> DataFrame:
    """Row-wise expressions over ``cells`` of the latest delivery per (YEAR, key).

    The expressions are computed before the shuffle, so only their results
    travel, not the cells they read.
    """
    narrow = ensure_cells(rows, cells).select(YEAR, key, "loaded_at", "source_file",
                                       *[C.named(e, n) for n, e in exprs.items()])
    return latest_per_key(narrow, [YEAR, key], ["loaded_at", "source_file"], [YEAR, key, *exprs])


def latest_panel(rows: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The winning delivery's own columns per (YEAR, key), cells unchanged."""
    cols = columns if columns is not None else [c for c in rows.columns if c not in (YEAR, key)]
    return latest_per_key(rows, [YEAR, key], ["loaded_at", "source_file"], [YEAR, key, *cols])
