"""Pruned and boosted trees learn planted steps and follow their definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from dugout.plans import modelling


@pytest.fixture(scope="module")
def steps(spark):
    """Two planted steps in ``x`` and a factor without influence."""
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 3, size=600)
    y = np.select([x < 1, x < 2], [0.0, 4.0], 10.0) + rng.normal(scale=0.3, size=600)
    return spark.createDataFrame(pd.DataFrame({
        "id": range(600), "x": x, "g": rng.choice(list("abc"), size=600), "y": y, "b": (x > 2).astype(int)})).coalesce(1)


def test_forest_rows_keep_their_nodes(spark, monkeypatch):
    fitted = []
    fit = RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, rows: fitted.append((self, rows)) or fit(self, rows))
    rows = spark.range(200).select(
        "id", (F.col("id") % 3 == 0).cast("int").alias("fpbin"), (F.col("id") % 9).cast("string").alias("bat_lineup_id"),
        (F.col("id") % 4).cast("string").alias("stadium"),
        *[((F.col("id") * (i + 3)) % 17).cast("double").alias(c) for i, c in enumerate(modelling.FOREST_NUMERICS)]).coalesce(1)
    scored = modelling._forest_scores(rows, rows, count=5)
    forest, prepared = fitted[0]
    assert forest.getCacheNodeIds()
    plain = fit(forest.copy({forest.cacheNodeIds: False}), prepared).transform(prepared)
    assert (scored.select("id", "prediction").orderBy("id").collect()
            == plain.select("id", "prediction").orderBy("id").collect())
