"""Samples of texts that come out the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_texts(rows: DataFrame, text: str, most: int) -> DataFrame:
    """The column `text` of at most `most` distinct texts, picked by a hash; repeated ones count once.

    The hashes are picked first, so only texts of the sample are moved.
    """
    draw = F.xxhash64(text)
    last = rows.select(draw.alias("draw")).distinct().orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    return rows.select(text).filter(draw <= F.lit(last)).distinct().orderBy(draw, text).limit(most)
