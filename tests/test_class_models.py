"""Penalised and multi-class logistic fits meet the optimality conditions of their objectives."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from dugout.plans import modelling
from dugout.plans.modelling import FORM7

SIZE, REG = 400, 0.05


@pytest.fixture(scope="module")
def planted(spark):
    """A frame whose points grow with the first feature, and its predictors."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(SIZE, len(FORM7))) * np.arange(1, 8)
    points = np.clip(np.round(6 + 4 * x[:, 0] + rng.normal(scale=5, size=SIZE)), 0, None)
    pdf = pd.DataFrame({"fantasypoints": points, "fpbin": (points > 4).astype(int), **dict(zip(FORM7, x.T))})
    return spark.createDataFrame(pdf).persist(), x, pdf


def test_lasso_and_ridge(planted):
    frame, x, pdf = planted
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    rows = {(r.kind, r.term): r.estimate for r in modelling.penalized_logistic(frame, reg=REG).collect()}
    for kind in ("lasso", "ridge"):
        b = np.array([rows[kind, t] for t in FORM7])
        miss = 1 / (1 + np.exp(-rows[kind, "intercept"] - z @ b)) - pdf.fpbin
        slope = z.T @ miss / SIZE
        assert abs(miss.mean()) < 1e-4
        if kind == "ridge":
            assert np.allclose(slope, -REG * b, atol=1e-4)
        else:
            assert np.allclose(slope[b != 0], -REG * np.sign(b[b != 0]), atol=1e-4)
            assert (np.abs(slope[b == 0]) <= REG + 1e-4).all() and (b == 0).any() and b[0] > 0


def test_class_log_odds(planted):
    frame, x, pdf = planted
    rows = {(r["class"], r.term): r.estimate for r in modelling.multinomial_logistic(frame).collect()}
    full = np.column_stack([np.ones(SIZE), x])
    b = np.array([[0.0] * 8] + [[rows[k, t] for t in ["intercept", *FORM7]] for k in (1, 2, 3)])
    odds = np.exp(full @ b.T)
    actual = np.digitize(pdf.fantasypoints, [1e-9, 6, 12])
    miss = odds / odds.sum(axis=1, keepdims=True) - np.eye(4)[actual]
    assert np.abs(full.T @ miss / SIZE).max() < 1e-3
