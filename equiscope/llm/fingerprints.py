"""Short fingerprints of texts by one-permutation MinHash.

Each shingle of a text is hashed once. The hash's top bits choose one of 256 bins, and every bin keeps
its least hash. An empty bin borrows from another: it tries bins in an order of its own, the same for
all texts, and takes the first that isn't empty. Of each bin's value 8 bits are stored, eight bins to a
number. Two fingerprints agree in a share of bins that estimates how similar the shingle sets are, once
the share that agrees by chance is taken off.

Everything is DataFrame functions; a text never leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a shingle.
SHINGLE_WORDS = 5
#: Bins that an empty bin tries in order; after them it takes the best by a hash of all filled ones.
PROBES = 8

BIN_BITS = 8  # of a hash, for 256 bins
VALUE_BITS = 8  # kept of each bin
BINS = 1 << BIN_BITS
IN_BIN = (1 << (64 - BIN_BITS)) - 1
WHITE_SPACE = " \t\n\v\f\r"


def _bin(hash: Column) -> Column:
    return F.shiftrightunsigned(hash, 64 - BIN_BITS)


def with_fingerprints(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint",
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """`docs` with the fingerprint of each whole `text`: 32 numbers that hold 256 bytes.

    Words are runs without ASCII white space, in lower case; a text with fewer than `words` is one shingle.
    Equal texts have equal fingerprints. A null text or one without words has an empty list. An existing
    column named `fingerprint` is replaced, all other columns and repeated rows stay as they are.
    """
    bare = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WHITE_SPACE))
    hashed = docs.withColumn("__words", F.transform(F.split(bare, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word)))
    runs = F.transform("__words", lambda word, at: F.xxhash64(word, *(F.get("__words", at + k) for k in range(1, words))))
    # The greatest value of each bin is put in as a mark, so that sorting gives every bin a first value.
    marks = F.array(*(F.lit(((b << (64 - BIN_BITS)) | IN_BIN) - (1 << 64 if b >= BINS // 2 else 0)) for b in range(BINS)))
    ordered = hashed.withColumn("__sorted", F.sort_array(F.concat(
        F.slice(runs, F.lit(1), F.greatest(F.size("__words") - (words - 1), F.lit(1))), marks)))
    least = ordered.withColumn("__least", F.filter("__sorted", lambda x, at: (at == 0) | (
        _bin(x) != _bin(F.get("__sorted", at - 1)))))
    is_filled = lambda x: x.bitwiseAND(F.lit(IN_BIN)) != IN_BIN
    filled = least.withColumn("__filled", F.filter("__least", is_filled))

    def value(x: Column, at: Column) -> Column:
        tried = [F.get("__least", F.pmod(F.xxhash64(at, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES)]
        borrowed = F.coalesce(*(F.when(is_filled(other), other) for other in tried),
                              F.when(F.size("__filled") > 0, F.array_min(F.transform(
                                  "__filled", lambda other: F.xxhash64(other, at)))))
        return F.xxhash64(F.when(is_filled(x), x).otherwise(borrowed), at).bitwiseAND(F.lit((1 << VALUE_BITS) - 1))

    valued = filled.withColumn("__values", F.transform("__least", value))
    per_number = 64 // VALUE_BITS

    def packed(k: Column) -> Column:
        number = F.get("__values", k * per_number)
        for place in range(1, per_number):
            number = number.bitwiseOR(F.shiftleft(F.get("__values", k * per_number + place), place * VALUE_BITS))
        return number

    numbers = F.transform(F.sequence(F.lit(0), F.lit(BINS // per_number - 1)), packed)
    return (valued.withColumn(fingerprint, F.when(bare == "", F.array().cast("array<long>")).otherwise(numbers))
            .drop("__words", "__sorted", "__least", "__filled", "__values"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits; empty for that of an empty text."""
    return F.array_join(F.transform(fingerprint, lambda number: F.lpad(F.hex(number), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, 0 to 1; two empty texts are alike."""

    def bytes_apart(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        for shift in (4, 2, 1):  # gather each byte's bits in its lowest
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    apart = F.aggregate(F.zip_with(one, other, bytes_apart), F.lit(0), lambda total, n: total + n)
    by_chance = 2.0**-VALUE_BITS
    share = (1 - apart / F.lit(float(BINS)) - by_chance) / (1 - by_chance)
    return F.when((F.size(one) == 0) | (F.size(other) == 0), (F.size(one) == F.size(other)).cast("double")).otherwise(
        F.greatest(share, F.lit(0.0)))
