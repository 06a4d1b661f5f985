"""Types of tracts: groups that are known beforehand, ties, and the conditions that every grouping must meet."""

import numpy as np
import pandas as pd

from equiscope import catalogue as K
from equiscope import jobs
from equiscope.plans import typology

NAMES = ["a", "b", "same"]


def frame(spark, rows):
    return spark.createDataFrame(rows, "GEOID long, a double, b double, same double")


def test_known_groups_are_found(spark):
    random = np.random.default_rng(1)
    sizes, rows = [50, 40, 30, 20], []
    for k, size in enumerate(sizes):
        rows += [(1000 * k + j, 5.0 * (k % 2) + random.normal() / 9, 700.0 * (k // 2) + random.normal(), 4.0) for j in range(size)]
    tracts, types = typology.types_of(frame(spark, rows), 4, NAMES)
    found = tracts.toPandas()
    assert (found.TYPE == found.GEOID // 1000 + 1).all()  # the largest first
    stored = types.orderBy("TYPE").toPandas()
    assert list(stored.N_TRACTS) == sizes and (stored.same == 4).all()
    np.testing.assert_allclose(stored.b, [np.mean([r[2] for r in rows if r[0] // 1000 == k]) for k in range(4)])


def test_few_different_rows(spark):
    rows = [(k, float(k % 3), 1.0, 2.0) for k in range(10)]
    found = typology.types_of(frame(spark, rows), 8, NAMES)[0].toPandas()
    assert (found.DISTANCE == 0).all() and found.groupby(found.GEOID % 3).TYPE.nunique().eq(1).all() and found.TYPE.nunique() == 3
    assert typology.types_of(frame(spark, []), 8, NAMES)[0].collect() == []


def test_types_of_all_tracts(spark, tables, tmp_path):
    found = jobs.tract_types(spark, tables, str(tmp_path / "types")).toPandas().set_index("GEOID").sort_index()
    rates = typology.profiles(jobs.tract_rows(spark, tables)).toPandas().set_index("GEOID").sort_index()
    assert list(found.index) == list(rates.index) and list(rates.columns) == list(K.RATE_NAMES)
    scaled = ((rates - rates.mean()) / rates.std(ddof=0)).fillna(0.0)
    centres = scaled.groupby(found.TYPE).mean()
    apart = pd.DataFrame({k: np.sqrt(((scaled - centre) ** 2).sum(axis=1)) for k, centre in centres.iterrows()})
    own = np.array([apart.loc[geo, kind] for geo, kind in found.TYPE.items()])
    np.testing.assert_allclose(found.DISTANCE, own, atol=1e-9)
    assert (own > apart.min(axis=1) + 1e-9).mean() <= 0.01
    stored = spark.read.parquet(str(tmp_path / "types")).toPandas().set_index("TYPE").sort_index()
    assert list(stored.N_TRACTS) == list(found.TYPE.value_counts().sort_index()) == sorted(stored.N_TRACTS, reverse=True)
    np.testing.assert_allclose(stored[list(K.RATE_NAMES)], rates.groupby(found.TYPE).mean())
