import random

from pyspark.sql import functions as F

from equiscope.llm import line_windows as L

SCHEMA = "doc_id long, text string, line string, first int"


def plainly(rows, n=3):
    """Texts without later occurrences of windows, by going through all lines in order."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip()]
        covered = set()
        for at in range(len(filled) - n + 1):
            window = tuple(lines[k].strip() for k in filled[at : at + n])
            if window in seen:
                covered |= set(range(filled[at], filled[at + n - 1] + 1))
            seen.add(window)
        out[doc] = "\n".join(line for k, line in enumerate(lines) if k not in covered)
    return out


def test_removes_what_a_plain_scan_removes(spark):
    draw = random.Random(8)
    lines = [f" line {k} " for k in range(12)] + ["", " "]
    rows = [(k, "\n".join(draw.choices(lines, k=draw.randint(1, 25)))) for k in range(200)]
    found = L.without_repeated_passages(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA))
    assert {r.doc_id: r.text for r in found.collect()} == plainly(rows)


def test_odd_rows(spark):
    passage = "a\nb\nc"
    rows = [(1, None), (2, ""), (3, passage), (4, f"new\n{passage}\nend"), (5, "a\nb"), (None, "x\ny\nz"), (6, "x\ny\nz"), (7, passage), (7, passage)]
    found = L.without_repeated_passages(spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA))
    assert found.columns == ["doc_id", "text", "line", "first", "n_removed"]
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in found.collect() if r.doc_id != 1) == [
        (0, "x\ny\nz", 0), (2, "", 0), (3, passage, 0), (4, "new\nend", 3), (5, "a\nb", 0), (6, "", 3), (7, "", 3), (7, "", 3)]


def test_passages_inside_lines(spark):
    sentence = "the {} boats came back to the old harbour before the storm{}".format
    passage = " ".join(sentence(word, mark) for word, mark in zip(["red", "blue", "small", "last"], ".,;!"))
    rows = [(1, f"It was late in the evening by then. {passage} Nobody spoke."), (2, f"This one begins in another way. {passage} And it ends here.\n\nA last line"),
            (3, f"{passage}"), (4, f"First line\nHere it comes: {passage}\nNext line"), (5, "By J. R. R. Smith, a, b, c."), (6, "By J. R. R. Smith, a, b, d."),
            (7, "港口的旧船在暴风雨前回来了。所有的人都在岸边等着他们！没有人知道发生了什么事。"), (8, "港口的旧船在暴风雨前回来了。所有的人都在岸边等着他们！没有人知道发生了什么事。")]
    found = L.without_repeated_passages(spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA))
    left = {r.doc_id: r.text for r in found.collect()}
    assert left[1] == rows[0][1] and left[5] == rows[4][1] and left[6] == rows[5][1]
    assert left[2] == "This one begins in another way. And it ends here.\n\nA last line"
    assert left[3] == left[8] == ""
    assert left[4].startswith("First line\nHere it comes: ") and left[4].endswith("\nNext line") and "small" not in left[4]


def test_empty_table(spark):
    assert L.without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_breaks_of_whole_texts_are_those_of_their_lines(spark):
    draw = random.Random(5)
    # Made-up texts of characters that matter to breaks.
    parts = ["some more words here", "eight nine ten", "一二三四五六七八九", "é😀", " ", "  ", "\t", "\r", "\n", "\n\n", ". ", ", ", "! ", "?", '." ', ".') ", ".” ", "!» ", "。", "，", "”", "\u2028"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += [text + "\x1f" for text in texts[:300]] + [text.encode("ascii", "ignore").decode() for text in texts] + [None]
    text = F.col("text")
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        L._lines(text).alias("whole"), F.transform(F.split(text, "\n", -1), L._units).alias("by_line")).collect()
    assert [row.whole for row in rows] == [row.by_line for row in rows]
    assert sum(len(line) > 1 for row in rows[:-1] for line in row.whole) > 1000
