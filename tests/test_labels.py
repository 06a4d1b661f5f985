from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.functions import labels as L
from equiscope.plans import measures as M


def test_pattern_labels_agree_with_the_catalogue_for_every_age_name(spark):
    names = M.age_names_with_ranks()
    df = spark.createDataFrame([(n,) for n in names], "Topic_group string")
    out = M.recoded(M.token_columns(df)).withColumn("MEASURE", L.measure_kind(F.col("Topic_group"))).collect()
    for r in out:
        base = r.Topic_group.removesuffix("_rank")
        m = K.BY_NAME[base]
        assert (r.TOPIC_AREA, r.EQUITY_GROUP) == (m.topic, m.group)
        assert r.MEASURE == (K.MEASURE_RANK if r.Topic_group.endswith("_rank") else K.MEASURE_VALUE)


def test_disability_flags_match_the_catalogue(spark):
    names = list(K.DISABILITY_NAMES) + [n + "_rank" for n in K.DISABILITY_NAMES + K.DISPARITY_NAMES]
    df = spark.createDataFrame([(n, 0.0) for n in names], "Topic_group string, VALUE double")
    for r in M.flag_rows(df).collect():
        base = r.Topic_group.removesuffix("_rank")
        m = K.BY_NAME[base]
        topic = K.TOPIC_EMPLOYMENT if r.Topic_employ else K.TOPIC_POVERTY
        group = K.GROUP_NO_DISABILITY if r.Group_no_disability else K.GROUP_DISABILITY
        assert (topic, group) == (m.topic, m.group)
        assert r.Disparity == m.disparity


def test_recode_passes_unknown_tokens_through(spark):
    df = spark.createDataFrame([("tot",), ("weird",), (None,)], "t string")
    got = [r[0] for r in df.select(L.recode(F.col("t"), K.GROUP_BY_TOKEN)).collect()]
    assert got == ["Total", "weird", None]


def test_first_match_is_leftmost_and_null_without_match(spark):
    df = spark.createDataFrame([("Employed_35_64_rank",), ("Prop_below_pov_65",), ("nothing",)], "t string")
    got = [r[0] for r in df.select(L.first_match(F.col("t"), K.AGE_GROUP_TOKENS)).collect()]
    assert got == ["35_64", "65", None]
