"""Tests of least-squares residuals agree with NumPy on a planted frame."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from dugout.plans import evaluation
from dugout.plans.modelling import FORM7

SIZE = 240


@pytest.fixture(scope="module")
def planted(spark):
    """The frame, its predictors with intercept, the target and the residuals in row order."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(SIZE, len(FORM7)))
    x[:, 3] = x[:, 2] + rng.normal(scale=0.2, size=SIZE)  # two features that nearly agree
    noise = rng.normal(size=SIZE) * (1 + np.abs(x[:, 0]))
    noise[1:] += 0.6 * noise[:-1]
    y = 5 + 2 * x[:, 0] - x[:, 4] + noise
    keys = [f"{i:04d}" for i in range(SIZE)]
    pdf = pd.DataFrame({"bat_id": "b", "game_key": keys, "game_id": keys, "fantasypoints": y, **dict(zip(FORM7, x.T))})
    frame = spark.createDataFrame(pdf.sample(frac=1, random_state=1)).persist()
    full = np.column_stack([np.ones(SIZE), x])
    return frame, full, y, y - fitted(full, y)


def fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return x @ np.linalg.lstsq(x, y, rcond=None)[0]


def r_squared(x: np.ndarray, y: np.ndarray) -> float:
    return 1 - ((y - fitted(x, y)) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_equal_variance(planted):
    frame, _, y, e = planted
    got = {r.test: r for r in evaluation.variance_tests(frame).collect()}
    df = SIZE - 1
    pooled = (y.var(ddof=1) + e.var(ddof=1)) / 2
    bartlett = df * (2 * np.log(pooled) - np.log(y.var(ddof=1)) - np.log(e.var(ddof=1))) / (1 + (2 / df - 1 / (2 * df)) / 3)
    assert got["bartlett"].statistic == pytest.approx(bartlett, rel=1e-6)
    # With two groups of one size, Levene's F is the squared t statistic of the distances to the medians.
    a, b = np.abs(y - np.median(y)), np.abs(e - np.median(e))
    t = (a.mean() - b.mean()) / np.sqrt((a.var(ddof=1) + b.var(ddof=1)) / SIZE)
    assert got["levene"].statistic == pytest.approx(t ** 2, rel=1e-6)


def test_heteroscedasticity(planted):
    frame, x, _, e = planted
    row = evaluation.breusch_pagan(frame).first()
    assert (row.n, row.lm) == (SIZE, pytest.approx(SIZE * r_squared(x, e ** 2), rel=1e-6))


def test_autocorrelation(planted):
    frame, _, _, e = planted
    rows = sorted(evaluation.residual_autocorrelation(frame, lags=5).collect())
    acf = [(e[k:] * e[:-k]).sum() / (e ** 2).sum() for k in range(1, 6)]
    assert [r.acf for r in rows] == pytest.approx(acf, abs=1e-8)
    assert rows[4].q == pytest.approx(SIZE * (SIZE + 2) * sum(r * r / (SIZE - k) for k, r in enumerate(acf, 1)), rel=1e-6)
    assert rows[0].dw == pytest.approx((np.diff(e) ** 2).sum() / (e ** 2).sum(), rel=1e-6)
    assert rows[0].lag1_r == pytest.approx(np.corrcoef(e[1:], e[:-1])[0, 1], rel=1e-6)


def test_variance_inflation(planted):
    frame, x, _, _ = planted
    got = {r.feature: r for r in evaluation.vif(frame).collect()}
    for i, name in enumerate(FORM7, 1):
        want = 1 / (1 - r_squared(np.delete(x, i, axis=1), x[:, i]))
        assert (got[name].vif, got[name].high) == (pytest.approx(want, rel=1e-6), want > 5)
