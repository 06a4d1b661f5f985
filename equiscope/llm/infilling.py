"""Texts rearranged for training a model to fill in the middle.

A text is cut into units (code points, or whatever a pattern matches) and at two random ranks among them
into prefix, middle and suffix. The middle is moved to the end, behind a mark, so that a model that reads
from left to right learns to write it from both sides.

Ranks are found in an indexable skip list: its lowest lane has a node for each unit, and each lane above
an express node for every FAN of those below. Nodes carry how many units and how many code points they
span. Walking right while the rank is not passed, then down, sums up the code points before any rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Nodes that one express node spans.
FAN = 32
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and of those the percent that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20


class UnitList:
    """The units of a text as an indexable skip list."""

    def __init__(self, widths: np.ndarray) -> None:
        """`widths` holds the code points of each unit."""
        self.lanes = [(np.ones(len(widths), np.uint8), widths)]
        while len(widths) > FAN:
            heads = np.arange(0, len(widths), FAN)
            units, widths = (np.add.reduceat(lane, heads, dtype=np.int64) for lane in self.lanes[-1])
            self.lanes.append((units, widths))

    def code_points(self, rank: int) -> int:
        """How many code points come before the unit of this rank (from 0; the number of units gives them all)."""
        at = passed = width = 0
        for units, widths in reversed(self.lanes):
            at *= FAN
            while at < len(units) and passed + int(units[at]) <= rank:
                passed += int(units[at])
                width += int(widths[at])
                at += 1
        return width


def unit_widths(text: str, unit: str | None = None) -> np.ndarray:
    """Code points of each unit of `text`: each match of the pattern `unit`, with what follows up to the next one.

    What comes before the first match belongs to the first unit. Without a pattern, code points are the units.
    """
    if unit is None:
        return np.ones(len(text), np.uint8)
    starts = [match.start() for match in regex.finditer(unit, text)] or [0][: len(text)]
    return np.diff([0, *starts[1:], len(text)]) if starts else np.zeros(0, np.int64)


def _random(id: Column, seed: int, k: int) -> Column:
    """The k-th of eight random 32-bit numbers that belong to an id."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long")


def rearranged(docs: DataFrame, id: str = "doc_id", text: str = "text", output: str = "output", unit: str | None = None,
               seed: int = 1) -> DataFrame:
    """`docs` with columns n (units), form, prefix_chars, middle_chars (code points) and `output`.

    form is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain`: the text as it is, with null
    prefix_chars and middle_chars. Plain are empty texts, those that hold a mark already, and a random tenth. All
    choices follow from `seed` and the row's `id`, so repeated rows come out equal and so do reruns; null ids
    share one choice. A null text counts as empty. Columns with these names are replaced, others stay.
    """

    @F.arrow_udf("struct<n: long, first: long, second: long>")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, a, b in batches:
            found = []
            for x, i, j in zip(texts, a.to_pylist(), b.to_pylist(), strict=True):
                units = UnitList(widths := unit_widths(x.as_py(), unit))
                first, second = sorted((i % (len(widths) + 1), j % (len(widths) + 1)))
                found.append((len(widths), units.code_points(first), units.code_points(second)))
            yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 3,
                                             ["n", "first", "second"])

    whole = F.coalesce(F.col(text), F.lit(""))
    draw = lambda k: _random(F.col(id), seed, k)
    plain = (whole == "") | (draw(2) % 100 >= REARRANGED)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(whole, F.lit(mark))
    cut = docs.withColumn("__cut", cuts(whole, draw(0), draw(1))).withColumn(
        "form", F.when(plain, "plain").when(draw(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    first, second = F.col("__cut.first").cast("int"), F.col("__cut.second").cast("int")
    prefix, middle = F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first)
    suffix = F.substring(whole, second + 1, F.length(whole))
    return cut.withColumns({
        "n": F.col("__cut.n"),
        "prefix_chars": F.when(F.col("form") != "plain", F.col("__cut.first")),
        "middle_chars": F.when(F.col("form") != "plain", F.col("__cut.second") - F.col("__cut.first")),
        output: F.when(F.col("form") == "plain", whole)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)),
    }).drop("__cut")


def restored(output: Column, form: Column) -> Column:
    """The text that `output` was made from."""
    between = lambda a, b: F.substring_index(F.substring(output, F.lit(len(a) + 1), F.length(output)), b, 1)
    after = lambda mark: F.substring_index(output, mark, -1)
    inner = lambda a, b: F.substring_index(after(a), b, 1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), after(MIDDLE), inner(SUFFIX, MIDDLE)))
            .otherwise(F.concat(inner(PREFIX, MIDDLE), after(MIDDLE), between(SUFFIX, PREFIX))))
