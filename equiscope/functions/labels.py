"""Labelling of long measure rows by patterns in the measure name.

The reports label rows from the catalogue.  These functions label a user's
own long table the pattern-based way: substring flags, token extraction with
alternations, recoding tokens to display labels and classifying a row as a
value or a rank.  Matching is case-sensitive and unanchored.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from equiscope import catalogue as K


def contains(name: Column, pattern: str) -> Column:
    """True where ``pattern`` (a regular expression) occurs anywhere in ``name``."""
    return name.rlike(pattern)


def first_match(name: Column, alternatives: tuple[str, ...]) -> Column:
    """Leftmost substring matching one of ``alternatives``, as a plain string.

    All matches are extracted and the first is kept, so a name with no match
    gives null rather than an empty string.
    """
    pattern = "|".join(re.escape(a) for a in alternatives)
    return F.get(F.regexp_extract_all(name, F.lit(pattern), 0), 0)


def recode(token: Column, mapping: dict[str, str]) -> Column:
    """Map tokens to labels; tokens not in ``mapping`` pass through unchanged."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, token), token)


def classify(is_rank: Column, is_disparity: Column) -> Column:
    """'Rank of disparity', 'Rank of measure' or 'Measure' from two flags."""
    return (
        F.when(is_rank & is_disparity, F.lit(K.MEASURE_DISPARITY_RANK))
        .when(is_rank & ~is_disparity, F.lit(K.MEASURE_RANK))
        .when(~is_rank, F.lit(K.MEASURE_VALUE))
    )


def measure_kind(name: Column) -> Column:
    """Classify a long row from its measure name ('rank', 'disparity' substrings)."""
    return classify(contains(name, "rank"), contains(name, "disparity"))


def year_label(year: Column) -> Column:
    """A year as a four-digit string."""
    return F.lpad(year.cast("string"), 4, "0")
