from pyspark.sql import functions as F

from equiscope.llm.id_filter import rows_with_ids


def test_all_wanted_rows_and_few_others_are_found_in_place(spark):
    rows = spark.range(0, 60_000, 1, 4).select(F.when(F.col("id") > 0, F.col("id") - 30_000).alias("doc"), F.lit("text").alias("text"))
    ids = rows.filter("doc % 10 = 0").select("doc")
    with_joins_of_any_size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rows_with_ids(rows, "doc", ids.union(ids))
        plan = found._jdf.queryExecution().executedPlan().toString()
        docs = [r.doc for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_joins_of_any_size)
    assert found.columns == rows.columns
    assert {d for d in docs if d is not None and d % 10 == 0} == set(range(-29_990, 30_000, 10))
    assert len(docs) == len(set(docs)) < 6_000 + 54_000 / 8
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert rows_with_ids(rows, "doc", ids.limit(0)).count() == 0
