"""Repeated passages: runs of text that occurred before, found by overlapping windows of three units.

A unit is a line, or a part of a long line that ends with a sentence or clause. Where a line is broken
follows from the characters just before, so a passage has the same units wherever in a line it stands.
Every three consecutive units are hashed together. Windows that occur more than once in the corpus
keep their first occurrence; the units that later ones cover are removed. As windows overlap, a longer
repeated passage is covered by several, and their places are merged. Single lines that many documents
share (a greeting, a closing brace) stay unless their neighbours repeat too.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope.llm.storage import stored

#: Consecutive units of a window.
WINDOW_UNITS = 3
#: Where a line is broken: behind a mark that ends 24 characters without one (8 where words aren't spaced).
#: Initials, abbreviations and lists of single words make no units of their own.
BREAK = r"""(?<=[.!?;:,"')\]]\s)(?<=[^.!?;:,]{24}[.!?;:,]["')\]]{0,2}\s)(?=\s*\S)"""
#: The same for lines with full-width marks or curved quotes, which take longer to break.
#: Only characters outside ASCII are compared with them, as Java is slow to try a set of such characters.
WIDE = r"[^\x00-\x7f](?<=[。！？；，”»])"
WIDE_BREAK = rf"""{BREAK}|(?<=[”»]\s)(?<=[^.!?;:,]{{24}}[.!?;:,][”»]\s)(?=\s*\S)|(?<=[。！？；，])(?<=[^。！？；，]{{8}}.)(?=.)"""
#: What stands before such breaks in a whole text. It begins with the mark, so other characters are passed quickly.
BEFORE_BREAK = r"""[.!?;:,]["')\]]{0,2}[ \t\x0b\f\r](?<=[^.!?;:,\n]{24}[.!?;:,]["')\]]{0,2}\s)(?=[ \t\x0b\f\r]*\S)"""
BEFORE_WIDE_BREAK = (rf"""{BEFORE_BREAK}|[.!?;:,][”»][ \t\x0b\f\r](?<=[^.!?;:,\n]{{24}}[.!?;:,][”»]\s)(?=[ \t\x0b\f\r]*\S)"""
                     r"|[^\x00-\x7f](?<=[。！？；，])(?<=[^。！？；，\n]{8}.)(?=.)")
#: Written at the breaks of a text that doesn't hold it.
SEPARATOR = "\x1f"
#: White space that doesn't count at a unit's ends.
SPACE = " \t\n\x0b\f\r"


def _place(line: Column, unit: Column) -> Column:
    """A unit's line and its place there as one number, in the order of the text."""
    return F.shiftleft(line.cast("long"), 32) + unit


def _units(line: Column) -> Column:
    return F.when(F.rlike(line, F.lit(WIDE)), F.split(line, WIDE_BREAK, -1)).otherwise(F.split(line, BREAK, -1))


def _lines(text: Column) -> Column:
    """The units of each line. Breaks are found in the whole text at once; line by line only if it holds the separator."""
    marked = F.when(F.rlike(text, F.lit(WIDE)), F.regexp_replace(text, F.lit(BEFORE_WIDE_BREAK), F.lit(f"$0{SEPARATOR}"))).otherwise(
        F.regexp_replace(text, F.lit(BEFORE_BREAK), F.lit(f"$0{SEPARATOR}")))
    return F.when(F.contains(text, F.lit(SEPARATOR)), F.transform(F.split(text, "\n", -1), _units)).otherwise(
        F.transform(F.split(marked, "\n", -1), lambda line: F.split(line, SEPARATOR, -1)))


def _merged(spans: Column) -> Column:
    """Overlapping ones of the sorted `spans` as one each; a window that begins later also ends later."""
    begins = F.filter(spans, lambda span, at: (at == 0) | (F.get(spans, at - 1)["last"] < span["first"]))
    ends = F.filter(spans, lambda span, at: (at == F.size(spans) - 1) | (F.get(spans, at + 1)["first"] > span["last"]))
    return F.zip_with(begins, ends, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))


def without_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", removed: str = "n_removed",
                              window_units: int = WINDOW_UNITS) -> DataFrame:
    """`docs` with repeated passages taken out of `text`, and a column `removed`: how many units that were.

    Lines end with a line feed. Units are compared without white space at their ends; blank lines are passed
    over, and removed only inside a removed passage. All that is kept stays unchanged. Which occurrence is
    first goes by id, then by place in the text; null ids come first. Texts with fewer units than a window
    stay as they are, and so do null texts (with 0 units removed). Repeated rows with equal ids and texts are
    one document and get equal results.
    """
    name = F.struct(F.col(id).alias("id"), F.xxhash64(F.col(text)).alias("hash"))
    lines = _lines(F.col(text))
    trimmed = F.flatten(F.transform(lines, lambda units, line: F.transform(units, lambda unit, at: F.struct(
        _place(line, at).alias("at"), F.btrim(unit, F.lit(SPACE)).alias("unit")))))
    filled = (docs.filter(F.col(text).isNotNull()).select(name.alias("doc"), trimmed.alias("units"))
              .select("doc", F.filter("units", lambda x: x["unit"] != "").alias("units"))
              .select("doc", F.transform("units", lambda x: F.struct(
                  x["at"].alias("at"), F.xxhash64(x["unit"]).alias("a"), F.xxhash64(F.lit(1), x["unit"]).alias("b"))).alias("units"))
              .filter(F.size("units") >= window_units))
    ahead = lambda at, field: [F.get("units", at + k)[field] for k in range(window_units)]
    windows = F.transform(F.sequence(F.lit(0), F.size("units") - window_units), lambda at: F.struct(
        F.get("units", at)["at"].alias("first"), F.get("units", at + window_units - 1)["at"].alias("last"),
        F.xxhash64(*ahead(at, "a")).alias("a"), F.xxhash64(*ahead(at, "b")).alias("b")))
    windows = stored(filled.select("doc", F.inline(windows)), "line-windows")
    # Most windows occur once, so half of their hash is counted first; all else matters for repeated ones alone.
    repeated = windows.groupBy("a").agg(F.count("*").alias("times")).filter("times > 1").drop("times")
    found = stored(windows.join(repeated, "a"), "repeated-windows")
    earliest = found.groupBy("a", "b").agg(F.min(F.struct("doc", "first")).alias("earliest"))
    later = (found.join(earliest, ["a", "b"]).filter(F.struct("doc", "first") != F.col("earliest"))
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
             .select(F.col("doc.id").alias("__id"), F.col("doc.hash").alias("__hash"), _merged(F.col("spans")).alias("__covered")))
    joined = docs.join(later, F.col(id).eqNullSafe(F.col("__id")) & (F.xxhash64(F.col(text)) == F.col("__hash")), "left")
    covered = lambda place: F.exists("__covered", lambda span: place.between(span["first"], span["last"]))
    kept = F.transform("__lines", lambda units, line: F.filter(units, lambda unit, at: ~covered(_place(line, at))))
    rest = F.array_join(F.transform(F.filter("__kept", lambda units: F.size(units) > 0), lambda units: F.array_join(units, "")), "\n")
    return (joined.withColumn("__lines", F.when(F.col("__covered").isNotNull(), lines)).withColumn("__kept", kept).withColumns({
        text: F.when(F.col("__covered").isNull(), F.col(text)).otherwise(rest),
        removed: F.coalesce(F.size(F.flatten("__lines")) - F.size(F.flatten("__kept")), F.lit(0)),
    }).drop("__id", "__hash", "__covered", "__lines", "__kept"))
