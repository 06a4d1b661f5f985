"""Within-group ranks with the conventions the equity reports publish.

The rank of a value is its position in the group's sorted order, with ties
sharing the mean of the positions they occupy (0.5, 0.2, 0.5 rank 2.5, 1,
2.5 ascending).  NaN and null values come after every number, one position
each, ordered among themselves by the geography key in the rank's direction.
Infinities are numbers.  Ranks are doubles; per group they sum to n(n+1)/2.

Ranks are windows partitioned by the group columns (typically the year,
plus the measure name for long tables), so groups are ranked in parallel
and each sort can spill.  A group too big for one task is cut into value
ranges that are ranked in parallel and then offset (see :func:`average_rank`).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscope.session import computed_once


def _direction(descending: bool | str | Column) -> Column:
    if isinstance(descending, bool):
        return F.lit(descending)
    if isinstance(descending, str):
        return F.col(descending)
    return descending


SPLIT_ROWS_CONF = "equiscope.rank.splitRows"
DEFAULT_SPLIT_ROWS = 4_000_000
MAX_BUCKETS = 1024           # most value ranges one big group is cut into; a power of two
SAMPLE_PER_BUCKET = 64       # sampled values per range when choosing the cut points
_NULL_BUCKETS = MAX_BUCKETS  # bucket ids of the missing-value section start here


def split_rows(spark) -> int:
    """Rows above which one group's ranking is split into value ranges (session setting)."""
    return int(spark.conf.get(SPLIT_ROWS_CONF, str(DEFAULT_SPLIT_ROWS)))


def average_rank(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    key: str,
    descending: bool | str | Column = False,
    rank_col: str = "RANK",
    split_above: int | None = None,
    size_col: str | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the average rank of ``value`` within each ``by`` group.

    ``descending`` is a constant or a boolean column that is constant within
    each group (so one long table can hold measures ranked both ways).

    Groups of up to ``split_above`` rows (default: the session's
    ``equiscope.rank.splitRows``) are each ranked by one window task.  A
    bigger group, such as a year holding a third of a national panel, is cut
    into value ranges that are ranked in parallel; each range's offset is the
    number of rows in the ranges before it, so ranks stay exact.  Cut points
    come from an exact percentile over a hash-chosen sample, which makes them
    a function of the data alone: a recomputed task sees the same ranges.

    Groups are counted when the plan is built.  So that ``df`` isn't computed a second time for the ranks, it is
    written to the session's shared folder first, if there is one; it should hold the columns needed and no more.
    A caller that knows a number of rows that no group exceeds gives it as ``most_rows``.  If such a group needs no
    splitting, ``df`` is neither counted nor written.

    ``size_col``, if given, receives the number of rows in the row's group:
    a count over the ranking window when no group was split, otherwise a
    grouped count joined back, so a big group is never gathered into one task.
    """
    limit = split_above if split_above is not None else split_rows(df.sparkSession)
    all_small = most_rows is not None and most_rows <= limit
    df = df.withColumn("_rk_down", _direction(descending))
    if not all_small:
        df = computed_once(df, "to_rank")
    desc = F.col("_rk_down")
    v = F.col(value).cast("double")
    # Sort key: ascending in the rank's direction.  NaN becomes null so it
    # sorts last; adding 0.0 turns -0.0 into 0.0 so the two tie.
    staged = df.withColumn("_rk_k", F.when(~F.isnan(v), F.when(desc, -v).otherwise(v) + F.lit(0.0)))
    missing = F.col("_rk_k").isNull()
    # Missing values are ordered by key; numbers only by value (ties are averaged).
    staged = staged.withColumns({
        "_rk_asc": F.when(missing & ~desc, F.col(key)),
        "_rk_desc": F.when(missing & desc, F.col(key)),
        "_rk_s": missing.cast("int"),
        "_rk_img": F.when(~missing, F.col("_rk_k")).otherwise(
            # A missing key sorts last in either direction.
            F.coalesce(F.when(desc, -_key_image(df, key)).otherwise(_key_image(df, key)),
                       F.lit(float("inf")))),
    })
    groups = list(by) if by else []
    if not groups:
        staged = staged.withColumn("_rk_all", F.lit(0))
        groups = ["_rk_all"]
    helpers = ["_rk_down", "_rk_k", "_rk_asc", "_rk_desc", "_rk_s", "_rk_img"]
    if not by:
        helpers.append("_rk_all")
    big = None if all_small else _big_sections(staged, [*groups, "_rk_s"], limit)
    if big is None:
        # No group needs splitting: one window per group, one shuffle.
        ranked = _rank_within(staged, groups, rank_col)
        if size_col:
            ranked = ranked.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy(*groups)))
        return ranked.drop(*helpers)
    bucketed, offsets = _value_ranges(staged, groups, key, big, limit)
    ranked = _rank_within(bucketed, [*groups, "_rk_b"], rank_col)
    ranked = _join_small(ranked, offsets, [*groups, "_rk_b"], "left")
    ranked = ranked.withColumn(rank_col, F.col(rank_col) + F.coalesce(F.col("_rk_off"), F.lit(0)).cast("double"))
    if size_col:
        # Rows whose group columns are null form groups too, so null keys must match.
        names = {c: f"_rk_g_{i}" for i, c in enumerate(groups)}
        sizes = staged.groupBy(*groups).agg(F.count(F.lit(1)).alias(size_col)).withColumnsRenamed(names)
        ranked = ranked.join(sizes, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()]).drop(*names.values())
    return ranked.drop(*helpers, "_rk_b", "_rk_off")


def _big_sections(staged: DataFrame, section: list[str], limit: int) -> DataFrame | None:
    """The sections (group, numbers-or-missing) of more than ``limit`` rows, or None.

    This runs one aggregation job when the plan is built, as Spark's own
    range partitioning samples before it sorts.  Only sections over the limit
    reach the driver, so at most rows / limit of them.
    """
    sizes = staged.groupBy(*section).agg(F.count(F.lit(1)).alias("_rk_n"))
    rows = sizes.where(F.col("_rk_n") > F.lit(limit)).collect()
    if not rows:
        return None
    schema = T.StructType([staged.schema[c] for c in section] + [T.StructField("_rk_n", T.LongType())])
    return staged.sparkSession.createDataFrame(rows, schema)


def _key_image(df: DataFrame, key: str) -> Column:
    """A double that never decreases as the key grows, for cutting key ranges.

    Numbers are themselves; text is its first six bytes read as a number,
    which follows Spark's byte-wise ordering of strings.
    """
    if isinstance(df.schema[key].dataType, T.StringType):
        head = F.hex(F.substring(F.encode(F.col(key), "UTF-8"), 1, 6))
        return F.conv(F.rpad(head, 12, "0"), 16, 10).cast("double")
    return F.col(key).cast("double")


def _rank_within(df: DataFrame, part: Sequence[str], rank_col: str) -> DataFrame:
    """Average rank within each ``part`` window, numbers before missing values."""
    order = Window.partitionBy(*[F.col(c) for c in part]).orderBy(
        F.col("_rk_k").asc_nulls_last(),
        F.col("_rk_asc").asc_nulls_last(),
        F.col("_rk_desc").desc_nulls_last(),
    )
    # Numbers have no key in the order, so equal ones are peers, and one window serves both kinds of rows.
    # With an ORDER BY, the default frame runs to the last peer of the current
    # row, so count(*) is the last position of the tie and rank() the first.
    mean_position = (F.rank().over(order) + F.count(F.lit(1)).over(order)) / F.lit(2.0)
    position = F.row_number().over(order).cast("double")
    return df.withColumn(rank_col, F.when(F.col("_rk_k").isNull(), position).otherwise(mean_position))


def _value_ranges(staged: DataFrame, groups: list[str], key: str, big: DataFrame,
                  limit: int) -> tuple[DataFrame, DataFrame]:
    """Assign each row a value range ``_rk_b``; return the rows and the ranges' offsets.

    Sections in ``big`` (more than ``limit`` numbers or missing values) are cut into
    up to :data:`MAX_BUCKETS` ranges per section (numbers, then missing
    values); all other rows get range 0, so a small group stays one window.
    Ties share a range, because a number's range depends on its value only.

    Both returned tables are bounded: a big section has more than ``limit``
    rows, so there are at most (rows / limit) of them, each with at most
    2 * MAX_BUCKETS ranges.
    """
    section = [*groups, "_rk_s"]
    ranges = F.least(F.lit(MAX_BUCKETS),
                     F.pow(F.lit(2.0), F.ceil(F.log2(F.col("_rk_n") / F.lit(limit)))).cast("int"))
    big = big.withColumn("_rk_nb", ranges).withColumn(
        "_rk_m", F.greatest(F.lit(1), (F.col("_rk_n") / (F.col("_rk_nb") * SAMPLE_PER_BUCKET)).cast("long")))
    # A fixed hash of (key, value) chooses the sample, so it never depends on
    # task order or on which executor computes it.
    pick = F.pmod(F.xxhash64(F.col(key), F.col("_rk_img")), F.col("_rk_m")) == 0
    sample = _join_small(staged.select(*section, key, "_rk_img"), big, section, "inner").where(pick)
    fractions = [i / MAX_BUCKETS for i in range(1, MAX_BUCKETS)]
    cuts = sample.groupBy(*section, "_rk_nb").agg(F.percentile(F.col("_rk_img"), F.lit(fractions)).alias("_rk_q"))
    # Keep every (MAX_BUCKETS / ranges)-th cut: ranges - 1 cuts of equal depth.
    cuts = cuts.select(*section, F.expr(
        f"filter(_rk_q, (x, i) -> (i + 1) % ({MAX_BUCKETS} DIV _rk_nb) = 0)").alias("_rk_c"))
    plan = cuts.groupBy(*groups).agg(
        F.max(F.when(F.col("_rk_s") == 0, F.col("_rk_c"))).alias("_rk_c0"),
        F.max(F.when(F.col("_rk_s") == 1, F.col("_rk_c"))).alias("_rk_c1"),
        F.lit(True).alias("_rk_hot"),
    )
    bucketed = _join_small(staged, plan, groups, "left")
    bucketed = bucketed.withColumn("_rk_c", F.when(F.col("_rk_s") == 0, F.col("_rk_c0")).otherwise(F.col("_rk_c1")))
    steps = ", ".join(str(MAX_BUCKETS >> i) for i in range(1, MAX_BUCKETS.bit_length()))
    # Binary search over the sorted cuts: the number of cuts below the value.
    bucketed = bucketed.withColumn("_rk_b", F.expr(
        f"CASE WHEN _rk_c IS NULL THEN 0 ELSE aggregate(array({steps}), 0, (b, st) -> "
        f"IF(b + st <= size(_rk_c) AND try_element_at(_rk_c, b + st) < _rk_img, b + st, b)) END"))
    bucketed = bucketed.withColumn(
        "_rk_b", F.when(F.col("_rk_hot"), F.col("_rk_s") * _NULL_BUCKETS + F.col("_rk_b")).otherwise(F.lit(0)))
    bucketed = bucketed.drop("_rk_c", "_rk_c0", "_rk_c1", "_rk_hot")
    counts = (_join_small(bucketed.select(*groups, "_rk_b"), plan.select(*groups), groups, "left_semi")
              .groupBy(*groups, "_rk_b").agg(F.count(F.lit(1)).alias("_rk_cnt")))
    before = Window.partitionBy(*[F.col(g) for g in groups]).orderBy("_rk_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_rk_b", F.coalesce(F.sum("_rk_cnt").over(before), F.lit(0)).alias("_rk_off"))
    return bucketed, offsets


def _join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join ``big`` to a table bounded by construction (broadcast), null keys matching."""
    small = small.select(*[F.col(c).alias(f"_rk_j_{i}") for i, c in enumerate(on)],
                         *[c for c in small.columns if c not in on])
    cond = [F.col(c).eqNullSafe(F.col(f"_rk_j_{i}")) for i, c in enumerate(on)]
    joined = big.join(F.broadcast(small), cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_rk_j_{i}" for i in range(len(on))])


BOUND_PAIRS = 2_000_000  # comparisons held in memory at a time when bounding ranks


def rank_bounds(df: DataFrame, by: Sequence[str], value: str, margin: str, descending: bool | str | Column = False,
                best_col: str = "BEST_RANK", worst_col: str = "WORST_RANK") -> DataFrame:
    """Add the best and the worst rank each row could hold within its ``by`` group, given margins of error.

    Two rows differ clearly if both have a margin and their values lie further apart than the square root of the sum
    of their squared margins.  The best rank is one more than the rows clearly ahead; the worst is the number of rows
    with a value (neither null nor NaN) without those clearly behind.  A row without a margin has neither.  ``descending``
    is as in :func:`average_rank`.

    The comparison is between all rows of a group, but only its counts leave the task: a group takes memory in
    proportion to its rows, and time to their square (a second for 20,000 rows).
    """
    staged = df.withColumns({"_rb_v": F.when(_direction(descending), -F.col(value)).otherwise(F.col(value)), best_col: F.lit(None).cast("long"),
                             worst_col: F.lit(None).cast("long")})

    def bounded(rows: pa.Table) -> pa.Table:
        v, m = (rows[c].to_numpy().astype(float) for c in ("_rb_v", margin))  # null becomes NaN
        known = np.flatnonzero(~np.isnan(v) & ~np.isnan(m))
        values, squares = v[known], m[known] ** 2
        ahead, behind = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        step = max(1, BOUND_PAIRS // max(1, len(known)))
        for at in range(0, len(known), step):
            some = slice(at, at + step)
            gap = values[some, None] - values
            clear = np.sqrt(squares[some, None] + squares)
            ahead[some], behind[some] = (gap > clear).sum(axis=1), (-gap > clear).sum(axis=1)
        best, worst = np.zeros(len(v), np.int64), np.zeros(len(v), np.int64)
        best[known], worst[known] = 1 + ahead, np.count_nonzero(~np.isnan(v)) - behind
        without = np.ones(len(v), bool)
        without[known] = False
        for name, found in ((best_col, best), (worst_col, worst)):
            rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(found, mask=without))
        return rows

    return staged.groupBy(*by).applyInArrow(bounded, staged.schema).drop("_rb_v")


def row_index(df: DataFrame, by: Sequence[str], key: str, index_col: str = "INDEX",
              descending: bool = False) -> DataFrame:
    """Number the rows of each group 1..n in key order (keys unique per group)."""
    order = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()
    w = Window.partitionBy(*[F.col(b) for b in by]).orderBy(order)
    return df.withColumn(index_col, F.row_number().over(w))


def sort_by_key(df: DataFrame, by: Sequence[str], key: str, descending: bool = True,
                position_col: str = "POSITION") -> DataFrame:
    """Expose each row's position in key order within its group.

    The window already leaves each partition sorted by group and position,
    so no further sort is added.
    """
    return row_index(df, by, key, position_col, descending=descending)
