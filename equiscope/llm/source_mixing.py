"""Mixing the documents of several sources to target weights by systematic sampling.

Every document of a source is expected as many times as the source's target is of its size. These
expected copies are summed up along the source, a random offset is added, and a document comes out
once for every whole number that its part of the sum crosses. Going through a source in order of
size spreads the choice evenly over short and long documents.

Everything is DataFrame functions. The sums need no running total over a source: documents of one size
are expected equally often, so a document's place follows from the counts of smaller sizes and its
place among those of its own size, which are dealt to groups of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscope.llm.storage import stored

#: Weights that the sources get in turn, in code point order of their names; null comes last.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_COPIES = 3
#: Documents of one source and size that one task puts in order, about.
GROUP_ROWS = 50_000
#: Random offsets drawn for each source; the one whose mix comes nearest the target is used.
OFFSETS = 64

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES) -> DataFrame:
    """Columns source, source_size, target from columns source, source_size (one row for each source).

    The targets share out the sum of all sizes by weight. None is above `most_copies` times its source's
    size: what is above goes to the others by weight, again and again until none is. That leaves each
    source with the smaller of its limit and weight times a common level, which is solved for here: with
    the sources in order of limit over weight, those before some place are at their limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*map(F.lit, map(float, weights)))
    weighed = sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
    limit = most_copies * F.col("source_size")
    full_at = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    so_far, from_here = full_at.rowsBetween(Window.unboundedPreceding, -1), full_at.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (weighed.withColumn("limit", limit)
             .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0)))
                         / F.sum("weight").over(from_here))
             # The first source that stays below its limit fixes the level.
             .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
                 (F.col("limit") / F.col("weight")).alias("at"), "level"))).over(everything)["level"]))
    return level.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def _copies(before: Column, many: Column | int, expected: Column, offset: Column) -> Column:
    """Whole numbers crossed by the sums of `many` documents behind `before` others."""
    return F.floor((before + many) * expected + offset) - F.floor(before * expected + offset)


def _key(id: str, text: str, source: str) -> Column:
    """A number that rows with equal id, text and source share."""
    return F.xxhash64(F.lit(0), id, F.lit(1), text, F.lit(2), source)


def _drawn(docs: DataFrame, id: str, text: str, source: str, weights: tuple[float, ...], most_copies: float, seed: int) -> DataFrame:
    """Columns key, id, source, size, source_size, target and copies of all documents."""
    sized = stored(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"),
                               _key(id, text, source).alias("key")).withColumn("draw", F.xxhash64("key", F.lit(seed))), "sizes")
    classes = stored(sized.groupBy("source", "size").agg(F.count("*").alias("many")), "size-classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum(F.col("size") * F.col("many")).alias("source_size")),
                             weights, most_copies)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    same = F.col("classes.source").eqNullSafe(F.col("targets.source"))
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (classes.alias("classes").join(targets.alias("targets"), same)
              .select("classes.*", "source_size", "target", expected.alias("expected"))
              .withColumn("before", F.coalesce(F.sum("many").over(smaller), F.lit(0))))
    offsets = F.transform(F.sequence(F.lit(0), F.lit(OFFSETS - 1)), lambda k: F.pmod(
        F.xxhash64("source", k, F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20)))
    tried = (placed.select("source", "size", "many", "before", "expected", "target", F.explode(offsets).alias("offset"))
             .groupBy("source", "offset").agg(F.abs(F.sum(F.col("size") * _copies(
                 F.col("before"), F.col("many"), F.col("expected"), F.col("offset"))) - F.first("target")).alias("off"))
             .groupBy("source").agg(F.min(F.struct("off", "offset"))["offset"].alias("offset")))
    # Documents of one source and size, in groups by a hash of the id; each group begins where the ones before it end.
    grouped = (sized.alias("docs").join(placed.alias("placed"), F.col("docs.source").eqNullSafe(F.col("placed.source"))
                                        & (F.col("docs.size") == F.col("placed.size")))
               .select("docs.*", "many", "before", "source_size", "target", "expected")
               .withColumn("part", F.pmod("draw", F.ceil(F.col("many") / GROUP_ROWS))))
    one_group = Window.partitionBy("source", "size", "part")
    parts = grouped.groupBy("source", "size", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("skipped", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).filter("skipped > 0").drop("rows")
    ranked = grouped.withColumn("place", F.row_number().over(one_group.orderBy("draw", "id")) - 1)
    joined = (ranked.alias("docs")
              .join(parts.alias("parts"), F.col("docs.source").eqNullSafe(F.col("parts.source"))
                    & (F.col("docs.size") == F.col("parts.size")) & (F.col("docs.part") == F.col("parts.part")), "left")
              .select("docs.*", F.coalesce("skipped", F.lit(0)).alias("skipped"))
              .alias("docs").join(tried.alias("tried"), F.col("docs.source").eqNullSafe(F.col("tried.source"))))
    copies = _copies(F.col("before") + F.col("skipped") + F.col("place"), 1, F.col("expected"), F.col("offset"))
    return joined.select("key", "id", F.col("docs.source").alias("source"), "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
          weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES, seed: int = 1) -> DataFrame:
    """How often each document comes into the mix: id, source, size, source_size, target, copies, taken.

    Sizes are words. `source_size` and `target` are those of the document's source, `taken` is `copies` times
    the document's size. Null sources are one source. A null text has size 0. Documents without words take up
    no room; they come as often as others of their source. Reruns with the same seed agree. Repeated
    rows are documents of their own, but which of them is taken is not told apart.
    """
    drawn = _drawn(docs, id, text, source, weights, most_copies, seed)
    return drawn.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def mixture(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES, seed: int = 1) -> DataFrame:
    """The rows of `docs` as the mix has them: as many times as `mixed` says, others left out.

    Rows that repeat another's id, text and source can't be told apart, so one of them comes as often as
    they do together.
    """
    drawn = _drawn(docs, id, text, source, weights, most_copies, seed)
    copies = stored(drawn.groupBy(F.col("key").alias("__key")).agg(F.sum("copies").cast("int").alias("__copies"), F.count("*").alias("__rows"))
                    .filter("__copies > 0"), "copies")
    keyed = docs.withColumn("__key", _key(id, text, source))
    single = keyed.join(copies.filter("__rows = 1"), "__key")
    several = keyed.join(copies.filter("__rows > 1"), "__key").dropDuplicates(["__key"])
    return (single.unionByName(several).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(docs.columns))
