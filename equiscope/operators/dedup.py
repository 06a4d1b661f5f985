"""Choosing one row per key among repeated and re-delivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Written as a grouped ``max_by`` so Spark combines repeats map-side before
    the shuffle; only ``keys`` plus the kept columns cross the network.  Rows
    that tie on ``order`` must be copies of each other, which makes the
    choice deterministic.
    """
    keep = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    payload = "struct(" + ", ".join(_q(c) for c in keep) + ")"
    ordering = "struct(" + ", ".join(_q(o) for o in order) + ")"
    picked = df.groupBy(*keys).agg(F.expr(f"max_by({payload}, {ordering}) AS _row"))
    return picked.select(*keys, "_row.*")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
