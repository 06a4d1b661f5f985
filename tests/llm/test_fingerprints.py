import random

from pyspark.sql import functions as F

from equiscope.llm import fingerprints as P


def similarity(a, b, words=5):
    one, other = ({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} for w in (a.split(), b.split()))
    return len(one & other) / len(one | other)


def test_likeness_estimates_common_shingles(spark):
    draw = random.Random(4)
    rows = []
    for k in range(120):
        one = [str(draw.random()) for _ in range(draw.choice([6, 40, 300, 2000]))]
        cut = draw.randint(0, len(one))
        rows.append((" ".join(one), " ".join([*one[:cut], *(str(draw.random()) for _ in one[cut:])])))
    docs = P.with_fingerprints(P.with_fingerprints(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    found = docs.select("a", "b", P.likeness(F.col("fa"), F.col("fb")).alias("near")).collect()
    off = [r.near - similarity(r.a, r.b) for r in found]
    assert abs(sum(off) / len(off)) < 0.02 and max(map(abs, off)) < 0.2


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, " ONE\t"), (6, "word " * 50_000), (6, "word " * 50_000)]
    found = P.with_fingerprints(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.fingerprint for r in found[:3]] == [[], [], []]
    assert found[3].fingerprint == found[4].fingerprint and len(found[3].fingerprint) == 32
    assert found[5].fingerprint == found[6].fingerprint
    assert P.with_fingerprints(spark.createDataFrame([], "text string")).collect() == []
