"""Cuts beside plain slicing, and texts made up for these tests taken apart and put together again."""

import hashlib

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equiscope.llm import infilling as I

TEXTS = ["", None, "a", "ab", "naïve 𝒳 text\n" * 9, "has <M> in it", "ends with <", "x<S", "<<P<", "文字" * 5000, "S>P>M>" * 7, " "]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=5000))
def test_skip_list_sums_widths_before_any_rank(widths):
    units = I.UnitList(np.array(widths, np.int64))
    for rank in {0, 1, len(widths) // 3, len(widths) - 1, len(widths)} & {*range(len(widths) + 1)}:
        assert units.code_points(rank) == sum(widths[:rank])


def expected(id, text, n, cut):
    """Form and output by plain slicing; `cut` gives the code points before a rank."""
    drawn = hashlib.sha256(f"1:{id}".encode()).hexdigest()
    a, b, c, d = (int(drawn[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or regex.search("<[PSM]>", text) or c % 100 >= 90:
        return "plain", text
    first, second = (cut(rank) for rank in sorted((a % (n + 1), b % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    return ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if d % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_texts_are_cut_at_code_points_and_restored(spark):
    docs = spark.createDataFrame([(k, TEXTS[k % len(TEXTS)], "mine") for k in range(600)], "doc_id long, text string, n string")
    found = I.rearranged(docs).withColumn("again", I.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == 600 and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r.text or ""
        assert (r.form, r.output) == expected(r.doc_id, text, len(text), lambda rank: rank)
        assert r.again == text and r.n == len(text)
        assert (r.prefix_chars is None) == (r.middle_chars is None) == (r.form == "plain")
    assert I.rearranged(docs.limit(0)).collect() == []


def test_words_stay_whole_when_words_are_the_units(spark):
    text = "  one two  three\nfour " * 50
    docs = spark.createDataFrame([(k, text) for k in range(50)] + [(None, "...")], "doc_id long, text string")
    found = I.rearranged(docs, unit=r"\w+").filter("form <> 'plain'").collect()
    starts = [0, *[m.start() for m in regex.finditer(r"\w+", text)][1:], len(text)]
    for r in found:
        if r.doc_id is not None:
            assert (r.form, r.output) == expected(r.doc_id, text, 200, starts.__getitem__) and r.n == 200
