"""Projection, reshaping and set operations on panels and measure frames."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def columns_with_prefix(df: DataFrame, prefixes: Sequence[str], ignore_case: bool = True) -> list[str]:
    """Names of the columns of ``df`` starting with any of ``prefixes``."""
    def hit(name: str) -> bool:
        if ignore_case:
            return any(name.lower().startswith(p.lower()) for p in prefixes)
        return any(name.startswith(p) for p in prefixes)

    return [c for c in df.columns if hit(c)]


def select_by_prefix(df: DataFrame, keep: Sequence[str], prefixes: Sequence[str],
                     ignore_case: bool = True) -> DataFrame:
    """Keep the ``keep`` columns and whole column families chosen by prefix."""
    families = [c for c in columns_with_prefix(df, prefixes, ignore_case) if c not in keep]
    return df.select(*keep, *families)


def drop_by_prefix(df: DataFrame, prefixes: Sequence[str] = (), names: Sequence[str] = (),
                   ignore_case: bool = False) -> DataFrame:
    """Drop columns by exact name and whole families by name prefix."""
    doomed = set(names) | set(columns_with_prefix(df, prefixes, ignore_case))
    return df.drop(*[c for c in df.columns if c in doomed])


def derive(steps: Sequence[tuple[str, Callable[[dict], object]]]) -> dict:
    """Expressions computed in order, each step seeing the ones before it by name.

    Each step is ``(name, f)`` where ``f`` receives the expressions derived so
    far.  Earlier expressions are inlined into later ones, so the sequence
    becomes one projection that Catalyst can simplify and generate code for.
    """
    derived: dict = {}
    for name, build in steps:
        derived[name] = build(dict(derived))
    return derived


def derive_columns(df: DataFrame, keep: Sequence[str],
                   steps: Sequence[tuple[str, Callable[[dict], object]]]) -> DataFrame:
    """Compute columns in order, later ones from earlier ones; keep only those and ``keep``."""
    from equiscope.functions.cells import named

    return df.select(*keep, *[named(e, n) for n, e in derive(steps).items()])


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     name_col: str = "MEASURE_NAME", value_col: str = "VALUE") -> DataFrame:
    """One row per id and measure, keeping null and NaN values as rows."""
    return df.unpivot(list(ids), list(measures), name_col, value_col)


def union_by_name(frames: Sequence[DataFrame], fill_missing: bool = True) -> DataFrame:
    """Stack frames by column name, keeping repeats.

    With ``fill_missing`` a column absent from a frame is null in its rows;
    without it a column in only some frames is an error, so columns of equal
    type are never matched by position.
    """
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=fill_missing)
    return out


def union_reports(first: DataFrame, second: DataFrame) -> DataFrame:
    """Strict union of two reports with the same columns in any order."""
    if set(first.columns) != set(second.columns):
        only = sorted(set(first.columns) ^ set(second.columns))
        raise ValueError(f"reports differ in columns: {only}")
    return first.unionByName(second)


def cells_long(panel: DataFrame, ids: Sequence[str], cells: Sequence[str],
               name_col: str = "CELL", value_col: str = "VALUE") -> DataFrame:
    """Wide panel to one row per id and cell."""
    return panel.unpivot(list(ids), list(cells), name_col, value_col)


def cells_wide(long: DataFrame, ids: Sequence[str], cells: Sequence[str],
               name_col: str = "CELL", value_col: str = "VALUE") -> DataFrame:
    """One row per id with a column per cell; cells are listed so no distinct job runs."""
    return long.groupBy(*ids).pivot(name_col, list(cells)).agg(F.first(value_col))


_CELL_NAME = re.compile(r"^[A-Z][0-9]{5}e[0-9]+$")


def is_cell_name(name: str) -> bool:
    """True for names shaped like a census cell column, e.g. B18120e4."""
    return bool(_CELL_NAME.match(name))
