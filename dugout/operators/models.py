"""Model fitting on distributed tables.

Closed-form and IRLS fits use ``linalg.weighted_gram`` (one aggregate pass per
step, p x p numbers to the driver). Trees, forests, boosting and networks use
Spark MLlib estimators. Each function returns small Python or DataFrame
results; scoring stays a column expression or a ``transform``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.operators import linalg


@dataclass
class LinearFit:
    terms: list[str]  # 'intercept' first, then the design terms
    beta: np.ndarray
    cov_unscaled: np.ndarray
    aliased: np.ndarray
    n: float
    rss: float
    tss: float

    @property
    def df_resid(self) -> float:
        return self.n - int((~self.aliased).sum())

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    def coefficient_table(self, scale: float | None = None, dist: str = "t") -> pd.DataFrame:
        """estimate, std_error, t_value, p_value per term (scale = residual variance if None)."""
        s2 = self.rss / self.df_resid if scale is None else scale
        rows = []
        for i, t in enumerate(self.terms):
            if self.aliased[i]:
                rows.append((t, None, None, None, None))
                continue
            est = float(self.beta[i])
            se = math.sqrt(max(self.cov_unscaled[i, i] * s2, 0.0))
            tv = est / se if se > 0 else None
            if tv is None:
                p = None
            elif dist == "t":
                p = linalg.t_sf_two_sided(tv, self.df_resid)
            else:
                p = 2 * linalg.normal_sf(abs(tv))
            rows.append((t, est, se, tv, p))
        return pd.DataFrame(rows, columns=["term", "estimate", "std_error", "t_value", "p_value"])


def ols(df: DataFrame, xs: list[str], y: str, exprs: dict[str, Column] | None = None,
        weight: Column | None = None) -> LinearFit:
    """Least squares with intercept on named columns (or expressions for them)."""
    cols = [exprs[x] if exprs and x in exprs else F.col(x) for x in xs]
    gram = linalg.weighted_gram(df, cols, F.col(y), weight=weight)[""]
    beta, inv, aliased = linalg.solve_gram(gram)
    return _linear_fit(["intercept", *xs], gram, beta, inv, aliased)


def _linear_fit(terms, gram, beta, inv, aliased) -> LinearFit:
    p = gram.shape[0] - 1
    n = gram[0, 0]
    tss = float(gram[p, p] - gram[0, p] ** 2 / n) if n > 0 else float("nan")
    return LinearFit(terms, beta, inv, aliased, n, linalg.rss_from_gram(gram, beta), tss)


def predict_linear(fit: LinearFit, cols: list[Column]) -> Column:
    return linalg.linear_score(fit.beta, cols)


def logistic_l2(df: DataFrame, xs: list[Column], y: Column, C: float = 1.0, max_iter: int = 100,
                tol: float = 1e-10) -> np.ndarray:
    """Minimise 0.5 * |b|^2 (intercept unpenalised) + C * sum of logistic losses by Newton steps."""
    p = len(xs) + 1
    ridge = np.eye(p)
    ridge[0, 0] = 0.0
    yd = y.cast("double")
    beta = np.zeros(p)
    for _ in range(max_iter):
        eta = linalg.linear_score(beta, xs)
        mu = 1 / (1 + F.exp(-eta))
        w = mu * (1 - mu)
        gram = linalg.weighted_gram(df, xs, eta + F.try_divide(yd - mu, w), weight=w)[""]
        xtwx, xtwz = gram[:p, :p], gram[:p, p]
        new = np.linalg.solve(C * xtwx + ridge, C * xtwz)
        step = np.max(np.abs(new - beta))
        beta = new
        if step < tol * (1 + np.max(np.abs(beta))):
            break
    return beta


def glm(df: DataFrame, terms: list[str], cols: list[Column], y: Column, family: str,
        theta: float = 10.0, max_iter: int = 50, start: np.ndarray | None = None) -> dict:
    """IRLS fit with a coefficient table (normal-theory z tests at unit dispersion)."""
    res = linalg.irls(df, cols, y, family, theta=theta, max_iter=max_iter, start=start)
    fit = LinearFit(["intercept", *terms], res["beta"], res["cov_unscaled"], res["aliased"],
                    res["gram"][0, 0], float("nan"), float("nan"))
    res["fit"] = fit
    res["table"] = fit.coefficient_table(scale=1.0, dist="normal")
    return res


# Negative binomial with estimated theta -----------------------------------------------------------

def _theta_score(df: DataFrame, eta: Column, y: Column, theta: float) -> tuple[float, float]:
    """Score and second derivative of the negative-binomial log-likelihood in theta."""
    data = df.select(F.exp(eta).alias("mu"), y.cast("double").alias("y")).dropna()

    def fold(batches):
        def _digamma(x: np.ndarray) -> np.ndarray:
            x = np.asarray(x, dtype=float).copy()
            out = np.zeros_like(x)
            small = x < 6
            while small.any():
                out[small] -= 1.0 / x[small]
                x[small] += 1.0
                small = x < 6
            inv, inv2 = 1.0 / x, 1.0 / (x * x)
            return out + np.log(x) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 / 252))

        def _trigamma(x: np.ndarray) -> np.ndarray:
            x = np.asarray(x, dtype=float).copy()
            out = np.zeros_like(x)
            small = x < 6
            while small.any():
                out[small] += 1.0 / (x[small] * x[small])
                x[small] += 1.0
                small = x < 6
            inv, inv2 = 1.0 / x, 1.0 / (x * x)
            return out + inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 / 42))

        s = h = 0.0
        for pdf in batches:
            mu, yy = pdf["mu"].to_numpy(), pdf["y"].to_numpy()
            t = theta
            s += float(np.sum(_digamma(yy + t) - _digamma(t) + np.log(t) + 1 - np.log(t + mu) - (yy + t) / (t + mu)))
            h += float(np.sum(_trigamma(yy + t) - _trigamma(t) + 1 / t - 2 / (t + mu) + (yy + t) / (t + mu) ** 2))
        yield pd.DataFrame({"s": [s], "h": [h]})

    r = data.mapInPandas(fold, "s double, h double").agg(F.sum("s").alias("s"), F.sum("h").alias("h")).first()
    return float(r["s"]), float(r["h"])


def negbin_estimated(df: DataFrame, terms: list[str], cols: list[Column], y: Column,
                     theta0: float = 1.0, rounds: int = 25) -> dict:
    """Alternate IRLS for the coefficients and Newton steps (on log theta) for theta."""
    theta = theta0
    res = None
    for _ in range(rounds):
        # Each round starts from the last coefficients: same fixed point, a few passes instead of many.
        res = glm(df, terms, cols, y, "negbin", theta=theta, start=None if res is None else res["beta"])
        eta = linalg.linear_score(res["beta"], cols)
        s, h = _theta_score(df, eta, y, theta)
        # Newton on log(theta): d/dlog = theta * s, d2/dlog2 = theta^2 h + theta s.
        g1, g2 = theta * s, theta * theta * h + theta * s
        step = -g1 / g2 if g2 < 0 else (0.5 if g1 > 0 else -0.5)
        step = max(-2.0, min(2.0, step))
        theta = float(theta * math.exp(step))
        if abs(step) < 1e-7:
            break
    res = glm(df, terms, cols, y, "negbin", theta=theta, start=res["beta"])
    eta = linalg.linear_score(res["beta"], cols)
    _, h = _theta_score(df, eta, y, theta)
    res["theta"] = theta
    res["theta_se"] = math.sqrt(-1.0 / h) if h < 0 else float("nan")
    return res


# MLlib pipelines ----------------------------------------------------------------------------------

def feature_pipeline(factors: list[str], numerics: list[str], one_hot: bool = False,
                     standardize: bool = False, output: str = "features") -> list:
    """Stages that index factors (unseen levels kept) and assemble a feature vector."""
    stages: list = []
    fcols = []
    for f in factors:
        stages.append(StringIndexer(inputCol=f, outputCol=f"{f}__idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        fcols.append(f"{f}__idx")
    if one_hot and factors:
        stages.append(OneHotEncoder(inputCols=fcols, outputCols=[f"{c}__oh" for c in fcols], dropLast=True,
                                    handleInvalid="keep"))
        fcols = [f"{c}__oh" for c in fcols]
    if standardize:
        stages.append(VectorAssembler(inputCols=numerics, outputCol="__num", handleInvalid="skip"))
        stages.append(StandardScaler(inputCol="__num", outputCol="__num_std", withMean=True, withStd=True))
        stages.append(VectorAssembler(inputCols=[*fcols, "__num_std"], outputCol=output))
    else:
        stages.append(VectorAssembler(inputCols=[*fcols, *numerics], outputCol=output, handleInvalid="skip"))
    return stages


def fit_pipeline(train: DataFrame, stages: list) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)


def probability_of_one(col: str = "probability") -> Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))[1]
