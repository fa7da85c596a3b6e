"""Fits recover planted coefficients and agree with NumPy solutions of the same problems."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.operators import linalg, models


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 4000
    x1, x2 = rng.normal(size=n), rng.uniform(0, 2, size=n)
    eta = 0.3 + 0.5 * x1 - 0.4 * x2
    rows = {
        "x1": x1, "x2": x2, "x3": 2 * x1,  # x3 is aliased with x1
        "y_lin": 1.0 + 2.0 * x1 - 3.0 * x2 + rng.normal(scale=0.5, size=n),
        "y_bin": (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float),
        "y_cnt": rng.poisson(np.exp(eta)).astype(float),
    }
    pdf = __import__("pandas").DataFrame(rows)
    return spark.createDataFrame(pdf).repartition(6), pdf


def test_ols_matches_lstsq_and_drops_aliased_term(planted):
    df, pdf = planted
    fit = models.ols(df, ["x1", "x2", "x3"], "y_lin")
    X = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    want = np.linalg.lstsq(X, pdf.y_lin, rcond=None)[0]
    assert np.allclose(fit.beta[:3], want, atol=1e-8)
    assert fit.aliased.tolist() == [False, False, False, True]
    table = fit.coefficient_table()
    assert np.isnan(table.loc[3, "estimate"])


def test_logistic_l2_solves_its_optimality_condition(planted):
    df, pdf = planted
    beta = models.logistic_l2(df, [F.col("x1"), F.col("x2")], F.col("y_bin"), C=1.0)
    X = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    mu = 1 / (1 + np.exp(-X @ beta))
    grad = X.T @ (pdf.y_bin - mu) - np.r_[0.0, beta[1:]]
    assert np.max(np.abs(grad)) < 1e-6
    assert beta[1] == pytest.approx(0.5, abs=0.1) and beta[2] == pytest.approx(-0.4, abs=0.15)


def test_poisson_irls_score_equations_are_zero(planted):
    df, pdf = planted
    res = models.glm(df, ["x1", "x2"], [F.col("x1"), F.col("x2")], F.col("y_cnt"), "poisson")
    X = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    mu = np.exp(X @ res["beta"])
    assert np.max(np.abs(X.T @ (pdf.y_cnt - mu))) < 1e-4
    assert res["beta"][1] == pytest.approx(0.5, abs=0.08)


def test_negative_binomial_theta_is_estimated(spark):
    rng = np.random.default_rng(2)
    n, theta = 5000, 3.0
    x = rng.normal(size=n)
    mu = np.exp(1.0 + 0.3 * x)
    y = rng.negative_binomial(theta, theta / (theta + mu))
    df = spark.createDataFrame(__import__("pandas").DataFrame({"x": x, "y": y.astype(float)}))
    res = models.negbin_estimated(df, ["x"], [F.col("x")], F.col("y"))
    assert res["theta"] == pytest.approx(theta, rel=0.2)
    assert res["beta"][1] == pytest.approx(0.3, abs=0.05)


def test_distribution_tails():
    assert linalg.t_sf_two_sided(2.0, 10) == pytest.approx(0.0734, abs=1e-4)
    assert linalg.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert linalg.f_sf(4.0, 2, 20) == pytest.approx(0.03457, abs=1e-4)
    assert linalg.normal_sf(1.959963984540054) == pytest.approx(0.025, abs=1e-12)


def _exact_loess(train, test, features, span):
    """Local-linear tricube fit at each test row over the nearest ``span`` of training rows, in NumPy."""
    sd = train[features].std(ddof=1).to_numpy()
    X, y = train[features].to_numpy(float) / sd, train["fantasypoints"].to_numpy(float)
    q = int(np.ceil(span * len(X)))
    out = []
    for p in test[features].to_numpy(float) / sd:
        dist = np.sqrt(((X - p) ** 2).sum(axis=1))
        w = np.sqrt((1 - np.clip(dist / np.sort(dist)[q - 1], 0, 1) ** 3) ** 3)
        A = np.column_stack([np.ones(len(X)), X - p])
        out.append(np.linalg.lstsq(A * w[:, None], y * w, rcond=None)[0][0])
    return np.array(out)


def test_local_regression_matches_exact_fit_in_any_block_size(spark):
    from dugout.plans import modelling

    rng = np.random.default_rng(5)
    n = 600
    pdf = __import__("pandas").DataFrame({
        "bat_id": [f"b{i % 40:03d}" for i in range(n)],
        "game_id": [f"G{i:05d}" for i in range(n)],
        "game_key": np.where(np.arange(n) < 560, rng.integers(1, 30, size=n), 30),
        "rollingpa_10": rng.integers(20, 45, size=n).astype(float),
        "rollinghits_10": rng.integers(0, 15, size=n).astype(float),
        "woba10": rng.uniform(0.1, 0.6, size=n),
        "iso10": rng.uniform(0.0, 0.4, size=n),
    })
    pdf["fantasypoints"] = 2 + 8 * pdf.woba10 + 0.3 * pdf.rollinghits_10 + rng.normal(scale=1.0, size=n)
    frame = spark.createDataFrame(pdf).repartition(5)
    one = modelling.local_regression(frame).toPandas()
    many = modelling.local_regression(frame, block=9).toPandas()
    assert len(one) == len(many) == 40
    both = one.merge(many, on=["bat_id", "game_id"])
    assert np.allclose(both.prediction_x, both.prediction_y, atol=1e-9)
    test = pdf[pdf.game_key == 30].reset_index(drop=True)
    test["exact"] = _exact_loess(pdf[pdf.game_key < 30], test, modelling.LOESS_FEATURES, 0.75)
    got = test.merge(one, on=["bat_id", "game_id"])
    assert np.allclose(got.prediction, got.exact, rtol=1e-2, atol=1e-2)
