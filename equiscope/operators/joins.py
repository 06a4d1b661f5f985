"""Joins of measure sets on year and geography."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Full outer equi-join; keys are coalesced so they are never null in the output.

    Missing keys match each other (null-safe equality).  Other columns present
    on both sides get ``suffixes``.
    """
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    out = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys]
    for c in left.columns:
        if c not in keys:
            out.append(F.col(f"l.{c}").alias(c + suffixes[0] if c in clash else c))
    for c in right.columns:
        if c not in keys:
            out.append(F.col(f"r.{c}").alias(c + suffixes[1] if c in clash else c))
    return l.join(r, cond, "full").select(*out)


def join_by_position(values: DataFrame, ranks: DataFrame, by: Sequence[str],
                     position: str, rank_position: str) -> DataFrame:
    """Full outer join pairing rows to ranks by position within each group.

    ``values`` carries its row position (``position``, e.g. 1..n in key order)
    and ``ranks`` the position it belongs to (``rank_position``).  With unique
    keys every row meets exactly one rank.
    """
    l, r = values.alias("l"), ranks.alias("r")
    cond = F.col(f"l.{position}") == F.col(f"r.{rank_position}")
    for b in by:
        cond = cond & (F.col(f"l.{b}") == F.col(f"r.{b}"))
    keep = [F.coalesce(F.col(f"l.{b}"), F.col(f"r.{b}")).alias(b) for b in by]
    keep += [F.col(f"l.{c}") for c in values.columns if c not in by]
    keep += [F.col(f"r.{c}") for c in ranks.columns if c not in by]
    return l.join(r, cond, "full").select(*keep)
