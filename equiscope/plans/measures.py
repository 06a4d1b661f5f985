"""Measure-level views of a panel: single formulas, ranks, labelling steps, trends.

These are the building blocks the reports are made of, exposed on their own
for analysts: a rate under one formula layout, a rank of one measure, the
long frame of all ranks, and the pattern-based labelling steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions import labels as L
from equiscope.operators.joins import join_by_position
from equiscope.operators.ranking import average_rank, row_index
from equiscope.plans.indicators import YEAR, latest_columns, vintage_of
from equiscope.plans.reports import is_descending, rank_long


def vintage_rates(rows: DataFrame, key: str, names: Sequence[str], first: int,
                  last: int | None) -> DataFrame:
    """Rates under the one formula layout that covers years first..last.

    Only rows of those years are kept, and each rate uses that layout's
    formula directly rather than the year ``CASE``.
    """
    year = F.col(YEAR)
    kept = rows.where(year >= first if last is None else year.between(first, last))
    exprs = {}
    for n in names:
        (v,) = [v for v in K.BY_NAME[n].vintages if v.first == first and v.last == last]
        exprs[n] = v.ratio.value
    return latest_columns(kept, key, exprs)


def ranked_measures(wide: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """(YEAR, key, MEASURE_NAME, VALUE, RANK), each measure in its own direction."""
    return rank_long(wide, key, names)


def ranks_wide(ranked: DataFrame, key: str, names: Sequence[str], suffix: str = "_rank") -> DataFrame:
    """One row per geography-year with a rank column per measure."""
    return (ranked.groupBy(YEAR, key).pivot("MEASURE_NAME", list(names)).agg(F.first("RANK"))
            .select(YEAR, key, *[F.col(n).alias(n + suffix) for n in names]))


def measure_with_rank(wide: DataFrame, key: str, name: str, descending: bool | None = None,
                      value_col: str | None = None, rank_col: str | None = None) -> DataFrame:
    """One measure and its within-year rank, in the measure's own direction."""
    desc = K.BY_NAME[name].descending if descending is None else descending
    out = average_rank(wide.select(YEAR, key, F.col(name).alias("_v")), [YEAR], "_v", key, desc,
                       rank_col=rank_col or name + "_rank")
    return out.withColumnRenamed("_v", value_col or name)


def ranks_by_position(wide: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Values with their ranks, paired by position in descending key order.

    The values are numbered 1..n in descending key order; the key's own
    descending rank tells which row each rank belongs to.  With unique keys
    per year every row gets exactly its own ranks.
    """
    values = row_index(wide.select(YEAR, key, *names), [YEAR], key, "_index", descending=True)
    ranks = wide.select(YEAR, key, *names)
    ranks = average_rank(ranks, [YEAR], key, key, True, rank_col="_key_rank")
    for n in names:
        ranks = average_rank(ranks, [YEAR], n, key, K.BY_NAME[n].descending, rank_col=n + "_rank")
    ranks = ranks.select(YEAR, F.col("_key_rank").cast("int").alias("_key_rank"),
                         *[n + "_rank" for n in names])
    joined = join_by_position(values, ranks, [YEAR], "_index", "_key_rank")
    cols = [YEAR, key]
    for n in names:
        cols += [n, n + "_rank"]
    return joined.select(*cols)


def disability_rows_named(ranked: DataFrame, key: str) -> DataFrame:
    """Long disability rows named as the report's intermediate table names them.

    Each rate gives a row named after it (its value) and one with '_rank'
    appended (its rank); each odds ratio only its '_rank' row.
    """
    kinds = ranked.unpivot([YEAR, key, "MEASURE_NAME"], ["VALUE", "RANK"], "_KIND", "_V")
    disparity = F.col("MEASURE_NAME").isin(list(K.DISPARITY_NAMES))
    kinds = kinds.where(~(disparity & (F.col("_KIND") == "VALUE")))
    name = F.when(F.col("_KIND") == "VALUE", F.col("MEASURE_NAME")).otherwise(
        F.concat(F.col("MEASURE_NAME"), F.lit("_rank")))
    return kinds.select(YEAR, key, name.alias("Topic_group"), F.col("_V").alias("VALUE"))


def flag_rows(named: DataFrame) -> DataFrame:
    """Case-sensitive substring flags on the measure name."""
    t = F.col("Topic_group")
    return named.withColumns({
        "Topic_employ": L.contains(t, "Employ"),
        "Group_no_disability": L.contains(t, "no"),
        "Rank": L.contains(t, "rank"),
        "Disparity": L.contains(t, "disparity"),
    })


def age_names_with_ranks() -> list[str]:
    return [n for name in K.AGE_NAMES for n in (name, name + "_rank")]


def age_name_rows(keys: DataFrame, key: str) -> DataFrame:
    """Every age measure name and its '_rank' name for each geography-year."""
    names = F.array(*[F.lit(n) for n in age_names_with_ranks()])
    return keys.select(YEAR, key, F.explode(names).alias("Topic_group"))


def token_columns(df: DataFrame) -> DataFrame:
    t = F.col("Topic_group")
    return df.withColumns({
        "GROUP_TOKEN": L.first_match(t, K.AGE_GROUP_TOKENS),
        "TOPIC_TOKEN": L.first_match(t, K.AGE_TOPIC_TOKENS),
    })


def recoded(tokens: DataFrame) -> DataFrame:
    return tokens.withColumns({
        "TOPIC_AREA": L.recode(F.col("TOPIC_TOKEN"), K.TOPIC_BY_TOKEN),
        "EQUITY_GROUP": L.recode(F.col("GROUP_TOKEN"), K.GROUP_BY_TOKEN),
    })


def vintage_column(df: DataFrame) -> DataFrame:
    return df.withColumn("VINTAGE", vintage_of(F.col(YEAR)))


def year_over_year(ranked: DataFrame, key: str) -> DataFrame:
    """Change of each value and rank since the same geography's previous calendar year.

    The window runs per (geography, measure) over its years, so groups are
    small and spread over all tasks.  Only rows whose previous row is
    exactly one year earlier are kept.
    """
    w = Window.partitionBy(key, "MEASURE_NAME").orderBy(YEAR)
    prev = ranked.withColumns({
        "_PY": F.lag(YEAR).over(w),
        "PREV_VALUE": F.lag("VALUE").over(w),
        "PREV_RANK": F.lag("RANK").over(w),
    })
    prev = prev.where(F.col("_PY") == F.col(YEAR) - 1)
    return prev.select(
        YEAR, key, "MEASURE_NAME", "VALUE", "PREV_VALUE",
        (F.col("VALUE") - F.col("PREV_VALUE")).alias("CHANGE"),
        "RANK", "PREV_RANK",
        (F.col("PREV_RANK") - F.col("RANK")).alias("RANK_CHANGE"),
    )


def focus_vs_peers(ranked: DataFrame, key: str, focus) -> DataFrame:
    """The focus geography's value and rank beside the median of its peers, per year and measure.

    The peer median ignores null and NaN values; infinities count as numbers.
    """
    is_focus = F.col(key) == F.lit(focus)
    v = F.col("VALUE")
    peer = F.when(~is_focus & ~F.isnan(v), v)
    stats = ranked.groupBy(YEAR, "MEASURE_NAME").agg(
        F.max(F.when(is_focus, F.lit(1))).alias("_has_focus"),
        F.max_by(F.when(is_focus, v), is_focus.cast("int")).alias("FOCUS_VALUE"),
        F.max_by(F.when(is_focus, F.col("RANK")), is_focus.cast("int")).alias("FOCUS_RANK"),
        F.median(peer).alias("PEER_MEDIAN"),
        F.count(peer).alias("N_PEERS"),
    )
    return stats.where(F.col("_has_focus") == 1).drop("_has_focus")
