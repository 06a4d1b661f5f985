"""The labelled long equity reports.

Plan, for any geography grain and any subset of the catalogue::

    panel rows (YEAR, key, cells, loaded_at, source_file)
      -> measures per row (one projection; CASE on YEAR for disability)
      -> latest delivery per (YEAR, key)          shuffle on (YEAR, key)
      -> unpivot to (YEAR, key, MEASURE_NAME, VALUE)
      -> average rank per (YEAR, MEASURE_NAME)    shuffle on (YEAR, MEASURE_NAME)
      -> unpivot value and rank, attach labels    44 rows per geography-year

No join is needed to put ranks beside values, and both reports come out of
one scan.  Labels come from the catalogue through a literal map lookup, so
they stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions.labels import year_label
from equiscope.operators.dedup import latest_per_key
from equiscope.operators.ranking import average_rank
from equiscope.operators.reshape import unpivot_measures
from equiscope.plans.indicators import DELIVERY, YEAR, latest_measures, measure_frame

REPORT_COLUMNS = ("VALUE", "TOPIC_AREA", "EQUITY_GROUP", "EQUITY_CHARACTERISTIC", "MEASURE", "YEAR")

DISABILITY_REPORT_NAMES = K.DISABILITY_NAMES + K.DISPARITY_NAMES
AGE_REPORT_NAMES = K.AGE_NAMES
EQUITY_REPORT_NAMES = DISABILITY_REPORT_NAMES + AGE_REPORT_NAMES


def _labels(name: str) -> Column:
    """The labels of the measure ``name`` as a struct, from one literal map; unknown names give null."""
    pairs = ", ".join(f"{_lit(m.name)}, struct({_lit(m.topic)} AS TOPIC_AREA, {_lit(m.group)} AS EQUITY_GROUP, "
                      f"{_lit(m.characteristic)} AS EQUITY_CHARACTERISTIC)" for m in K.ALL_MEASURES)
    return F.expr(f"element_at(map({pairs}), `{name}`)")


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_descending(name: Column) -> Column:
    """True for measures ranked largest first."""
    return name.isin(list(K.descending_names()))


def measures_wide(rows: DataFrame, key: str, names: Sequence[str], deduplicate: bool = True) -> DataFrame:
    """(YEAR, key, *names) per geography-year, from raw rows or a clean panel."""
    if deduplicate:
        return latest_measures(rows, key, names)
    return measure_frame(rows, key, names)


def rank_long(wide: DataFrame, key: str, names: Sequence[str], most_rows: int | None = None) -> DataFrame:
    """(YEAR, key, MEASURE_NAME, VALUE, RANK): each measure ranked within its year.

    ``most_rows``, if known, is a number of rows that no year of ``wide`` exceeds.
    """
    long = unpivot_measures(wide, [YEAR, key], list(names))
    return average_rank(long, [YEAR, "MEASURE_NAME"], "VALUE", key,
                        descending=is_descending(F.col("MEASURE_NAME")), most_rows=most_rows)


def label_long(ranked: DataFrame, key: str) -> DataFrame:
    """Rates and ranks as labelled rows: the published report columns.

    A rate yields a 'Measure' and a 'Rank of measure' row; an odds ratio only
    its 'Rank of disparity' row.
    """
    # Labels are looked up before a row becomes two.
    named = ranked.select(year_label(F.col(YEAR)).alias(YEAR), key, "VALUE", "RANK", _labels("MEASURE_NAME").alias("_LABELS"),
                          F.col("MEASURE_NAME").isin(list(K.DISPARITY_NAMES)).alias("_DISPARITY"))
    disparity = F.col("_DISPARITY")
    kinds = named.unpivot([YEAR, key, "_LABELS", "_DISPARITY"], ["VALUE", "RANK"], "_KIND", "_V")
    kinds = kinds.where(~(disparity & (F.col("_KIND") == "VALUE")))
    measure = (
        F.when(F.col("_KIND") == "VALUE", F.lit(K.MEASURE_VALUE))
        .when(disparity, F.lit(K.MEASURE_DISPARITY_RANK))
        .otherwise(F.lit(K.MEASURE_RANK))
    )
    return kinds.select(
        F.col(key),
        F.col("_V").alias("VALUE"),
        "_LABELS.TOPIC_AREA",
        "_LABELS.EQUITY_GROUP",
        "_LABELS.EQUITY_CHARACTERISTIC",
        measure.alias("MEASURE"),
        YEAR,
    )


def reject_early_years(rows: DataFrame, strict: bool) -> DataFrame:
    """Keep years a disability formula covers.

    Non-strict drops earlier years (see :func:`rejected_years` for the list);
    strict fails the job with a message naming the first offending year.
    """
    year = F.col(YEAR)
    if not strict:
        return rows.where(year >= K.FIRST_DISABILITY_YEAR)
    message = F.concat(
        F.lit("no disability formula covers year "), F.coalesce(year.cast("string"), F.lit("<none>")),
        F.lit(f"; formulas start in {K.FIRST_DISABILITY_YEAR}"),
    )
    ok = year >= K.FIRST_DISABILITY_YEAR
    return rows.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def rejected_years(rows: DataFrame) -> DataFrame:
    """Years of the panel that the disability report leaves out, with the reason."""
    bad = rows.where(F.col(YEAR).isNull() | (F.col(YEAR) < K.FIRST_DISABILITY_YEAR))
    return bad.groupBy(YEAR).agg(F.count(F.lit(1)).alias("ROWS")).withColumn(
        "REASON", F.lit(f"no disability formula before {K.FIRST_DISABILITY_YEAR}"))


def report(rows: DataFrame, key: str, names: Sequence[str], deduplicate: bool = True, most_rows: int | None = None) -> DataFrame:
    """Labelled long report of ``names`` over all years of ``rows``; ``most_rows`` is as in :func:`rank_long`."""
    wide = measures_wide(rows, key, names, deduplicate)
    return label_long(rank_long(wide, key, names, most_rows), key)


def disability_report(rows: DataFrame, key: str = "CBSA", deduplicate: bool = True,
                      strict: bool = False) -> DataFrame:
    """Employment and poverty by disability, their ranks and the disparity ranks: 10 rows per geography-year."""
    return report(reject_early_years(rows, strict), key, DISABILITY_REPORT_NAMES, deduplicate)


def age_report(rows: DataFrame, key: str = "CBSA", deduplicate: bool = True) -> DataFrame:
    """Homeownership, poverty, employment and cost burden by age with ranks: 34 rows per geography-year."""
    return report(rows, key, AGE_REPORT_NAMES, deduplicate)


def delivered_measures(rows: DataFrame, key: str) -> DataFrame:
    """What the equity report needs of each delivered row: its measures in place of its cells.

    A report kept current can store these rows, a tenth as wide, and publish any year again from them.
    """
    return measure_frame(rows.where(F.col(YEAR) >= K.FIRST_DISABILITY_YEAR), key, EQUITY_REPORT_NAMES, DELIVERY)


def most_rows_of_a_year(stored: DataFrame) -> int:
    """Rows of the year that has most of them."""
    return stored.groupBy(YEAR).count().agg(F.max("count")).first()[0] or 0


def equity_report_of_measures(delivered: DataFrame, key: str) -> DataFrame:
    """The equity report from rows of :func:`delivered_measures`; the latest delivery of a geography-year counts.

    ``delivered`` is a table stored by YEAR, so its rows can be counted by year without reading any column.
    """
    wide = latest_per_key(delivered, [YEAR, key], DELIVERY, EQUITY_REPORT_NAMES)
    return label_long(rank_long(wide, key, EQUITY_REPORT_NAMES, most_rows_of_a_year(delivered)), key)


def equity_report(rows: DataFrame, key: str = "CBSA", deduplicate: bool = True, most_rows: int | None = None) -> DataFrame:
    """Both reports for every year from 2005 on: 44 rows per geography-year, from one scan.

    For rows stored by YEAR, ``most_rows`` can be had from :func:`most_rows_of_a_year`; the ranks then take one pass.
    """
    kept = rows.where(F.col(YEAR) >= K.FIRST_DISABILITY_YEAR)
    return report(kept, key, EQUITY_REPORT_NAMES, deduplicate, most_rows)
