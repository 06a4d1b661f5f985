"""Merging tract deliveries into the stored panel, in order, out of order and again."""

import os

from pyspark.sql import functions as F

from equiscope import jobs
from equiscope.plans.tracts import merge_tract_panel
from equiscope.streaming import panel_store


def files(store):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(store) for f in fs if f.endswith(".parquet")}


def test_log_and_panel_match_a_plain_merge(spark, small_tables, tmp_path):
    rows = jobs.tract_rows(spark, small_tables)
    store = str(tmp_path / "panel")
    log = {r.source_file: r for r in jobs.tract_panel_upsert(spark, small_tables, store).collect()}
    held, delivered = {}, {}
    for r in rows.select("YEAR", "GEOID", "source_file", "loaded_at").distinct().collect():
        delivered.setdefault(r.source_file, []).append(r)
    for name, own in sorted(delivered.items(), key=lambda item: (min(r.loaded_at for r in item[1]), item[0])):
        latest = {r.GEOID: r for r in sorted(own, key=lambda r: r.loaded_at)}
        year = held.setdefault(own[0].YEAR, {})
        older = {geo for geo, r in latest.items() if geo in year and year[geo] < (r.loaded_at, name)}
        inserted = latest.keys() - year.keys()
        year |= {geo: (latest[geo].loaded_at, name) for geo in older | inserted}
        r = log.pop(name)
        assert (r.YEAR, r.INSERTED, r.REPLACED, r.KEPT, r.YEAR_ROWS) == (
            own[0].YEAR, len(inserted), len(older), len(latest) - len(inserted) - len(older), len(year))
    assert not log
    stored = panel_store.stored_panel(spark, store, rows.schema)
    want = merge_tract_panel(rows).select(stored.columns)
    assert stored.count() == want.count() and stored.exceptAll(want).isEmpty()


def test_years_without_newer_rows_keep_their_files(spark, small_tables, tmp_path):
    rows, store = jobs.tract_rows(spark, small_tables).where("YEAR BETWEEN 2011 AND 2013"), str(tmp_path / "panel")
    panel_store.create(rows, store)
    late = rows.where("source_file LIKE '%v2%'")
    panel_store.merge(spark, store, late)  # the correction comes first
    panel_store.merge(spark, store, rows.subtract(late))
    before = files(store)
    again = panel_store.merge(spark, store, rows).collect()
    assert files(store) == before and all(r.INSERTED == r.REPLACED == 0 for r in again)
    one = rows.where("YEAR = 2013").limit(1).withColumn("loaded_at", F.expr("loaded_at + INTERVAL 10 YEARS"))
    assert [(r.YEAR, r.INSERTED, r.REPLACED, r.KEPT) for r in panel_store.merge(spark, store, one).collect()] == [(2013, 0, 1, 0)]
    after = files(store)
    assert {f: t for f, t in before.items() if "YEAR=2013" not in f} == {f: t for f, t in after.items() if "YEAR=2013" not in f}
    stored = panel_store.stored_panel(spark, store, rows.schema)
    want = merge_tract_panel(rows.unionByName(one)).select(stored.columns)
    assert stored.count() == want.count() and stored.exceptAll(want).isEmpty()
