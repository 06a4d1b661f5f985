"""Picks rows by id out of a table of long texts without moving the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the map for each id; about one other row in so many passes.
BITS_PER_ID = 16
#: Bits in a piece of the map, as Spark's bitmap functions make them, and the most pieces (4 KB each) that tasks are given.
PIECE_BITS, MOST_PIECES = 8 * 4096, 2048


def rows_with_ids(rows: DataFrame, id: str, ids: DataFrame) -> DataFrame:
    """All rows of `rows` whose `id` is in the column `id` of `ids`, and a few others.

    Each task looks its own rows up in a map of hashed ids, so only the ids move. The map has a bounded
    size: with more than four million ids more other rows pass. An inner join with `ids` drops those.
    """
    pieces = min(MOST_PIECES, 1 + ids.count() * BITS_PER_ID // PIECE_BITS)
    place = F.pmod(F.xxhash64(F.col(id).cast("long")), F.lit(pieces * PIECE_BITS))
    piece, bit = F.floor(place / PIECE_BITS).alias("__piece"), (place % PIECE_BITS).alias("__bit")
    marked = ids.select(piece, bit).repartition("__piece").groupBy("__piece").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    found = rows.select("*", piece, bit).join(F.broadcast(marked), "__piece")
    return found.filter(_is_set(F.col("__bits"), F.col("__bit"))).select(rows.columns)


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, (bit % 8).cast("int")) == 1
