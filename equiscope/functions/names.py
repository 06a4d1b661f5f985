"""Provenance columns taken from extract file names.

Extract files are named like ``acs2012_metros.csv``: the first seven
characters name the dataset and characters 4-7 hold the year.  The year is
never a column of the data itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dataset_name(file_name: Column | str) -> Column:
    """First seven characters of the file name (the whole name if shorter)."""
    return F.substring(_col(file_name), 1, 7)


def year_from_name(file_name: Column | str) -> Column:
    """Characters 4-7 of the file name as an integer, null unless all are digits."""
    digits = F.substring(_col(file_name), 4, 4)
    return F.when(digits.rlike("^[0-9]{4}$"), digits.cast("int"))


def name_ends_with(file_name: Column | str, suffix: str) -> Column:
    """Case-sensitive test that the name ends with ``suffix``, names taken as given."""
    return _col(file_name).endswith(suffix)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
