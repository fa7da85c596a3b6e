"""Distributed normal-equation building blocks and distribution tails.

``weighted_gram`` returns the Gram matrix of ``[1, X, y]`` (optionally
weighted) in one pass: each task folds its rows into a small p x p matrix
with NumPy, and a grouped sum combines the per-task matrices, so only p^2
numbers reach the driver. Least squares, IRLS for generalised linear
models, per-leaf fits and tests built on residual sums all use it.

The tail probabilities (normal, Student t, F, chi-square) are computed from
regularised incomplete gamma and beta functions on scalars.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_gram(df: DataFrame, xs: list[Column], y: Column, weight: Column | None = None,
                  group: Column | None = None) -> dict:
    """Gram matrix of ``[1, X, y]`` with optional weights, per optional group.

    Rows with a NULL anywhere are skipped. Returns ``{group: G}`` where ``G``
    is a (p + 2) x (p + 2) NumPy array ordered intercept, xs..., y.
    """
    k = len(xs) + 2
    cols = [F.lit(1.0).alias("__c0"), *[x.cast("double").alias(f"__c{i + 1}") for i, x in enumerate(xs)],
            y.cast("double").alias(f"__c{k - 1}"),
            (weight.cast("double") if weight is not None else F.lit(1.0)).alias("__w"),
            (group.cast("string") if group is not None else F.lit("")).alias("__g")]
    data = df.select(*cols)
    names = [f"__c{i}" for i in range(k)]

    def fold(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            pdf = pdf.dropna()
            if pdf.empty:
                continue
            for g, part in pdf.groupby("__g", sort=False):
                m = part[names].to_numpy(dtype=float)
                w = part["__w"].to_numpy(dtype=float)
                acc[g] = acc.get(g, 0.0) + (m * w[:, None]).T @ m
        for g, mat in acc.items():
            yield pd.DataFrame({"g": g, "i": np.arange(k * k, dtype=np.int32), "v": mat.ravel()})

    parts = data.mapInPandas(fold, "g string, i int, v double")
    sums = parts.groupBy("g", "i").agg(F.sum("v").alias("v")).collect()
    out: dict[str, np.ndarray] = {}
    for r in sums:
        out.setdefault(r["g"], np.zeros(k * k))[r["i"]] = r["v"]
    return {g: v.reshape(k, k) for g, v in out.items()}


def solve_gram(gram: np.ndarray, ridge: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least squares from a Gram matrix of [1, X, y].

    Returns (beta, covariance factor (X'X)^-1, aliased mask). Columns that are
    linear combinations of earlier ones are dropped (aliased, coefficient NaN).
    """
    p = gram.shape[0] - 1
    xtx, xty = gram[:p, :p].copy(), gram[:p, p]
    if ridge is not None:
        xtx = xtx + ridge
    keep = _independent_columns(xtx)
    beta = np.full(p, np.nan)
    inv = np.full((p, p), np.nan)
    sub = xtx[np.ix_(keep, keep)]
    sub_inv = np.linalg.pinv(sub)
    beta[keep] = sub_inv @ xty[keep]
    inv[np.ix_(keep, keep)] = sub_inv
    return beta, inv, ~np.isin(np.arange(p), keep)


def _independent_columns(xtx: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """Indices of columns kept by a pivot-free sweep in column order (aliased ones dropped)."""
    keep: list[int] = []
    scale = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
    norm = xtx / np.outer(scale, scale)
    for j in range(xtx.shape[0]):
        if xtx[j, j] <= 0:
            continue
        cand = keep + [j]
        sub = norm[np.ix_(cand, cand)]
        if np.linalg.eigvalsh(sub).min() > tol:
            keep.append(j)
    return np.array(keep, dtype=int)


def rss_from_gram(gram: np.ndarray, beta: np.ndarray) -> float:
    """Residual sum of squares of [1, X] beta against y, from the Gram matrix."""
    p = gram.shape[0] - 1
    b = np.nan_to_num(beta)
    return float(gram[p, p] - 2 * b @ gram[:p, p] + b @ gram[:p, :p] @ b)


def linear_score(beta: np.ndarray, xs: list[Column]) -> Column:
    """intercept + sum of coefficient * column, as a column expression (aliased terms count 0)."""
    b = np.nan_to_num(beta)
    expr = F.lit(float(b[0]))
    for coef, x in zip(b[1:], xs):
        if coef != 0.0:
            expr = expr + F.lit(float(coef)) * x.cast("double")
    return expr


FAMILIES = ("binomial", "poisson", "gamma", "negbin", "gaussian")


def _working(family: str, eta: Column, y: Column, theta: float) -> tuple[Column, Column]:
    """IRLS weight and working response for the canonical or log link of a family."""
    if family == "gaussian":
        return F.lit(1.0), y
    # Keep fitted values finite when the likelihood has no finite maximum (separation).
    eta = F.least(F.greatest(eta, F.lit(-30.0)), F.lit(30.0))
    if family == "binomial":
        mu = 1 / (1 + F.exp(-eta))
        w = mu * (1 - mu)
        # A saturated fitted value has zero weight; its working response is dropped.
        return w, eta + F.try_divide(y - mu, w)
    mu = F.exp(eta)
    z = eta + F.try_divide(y - mu, mu)
    if family == "poisson":
        return mu, z
    if family == "gamma":
        return F.lit(1.0), z
    return mu / (1 + mu / theta), z


def _first_score(family: str, y: Column) -> Column:
    """A linear predictor to start from, made from the response."""
    if family == "binomial":
        mu = (y + 0.5) / 2.0
        return F.log(mu / (1 - mu))
    return y if family == "gaussian" else F.log(y + 0.1)


def irls(df: DataFrame, xs: list[Column], y: Column, family: str, theta: float = 10.0, max_iter: int = 50,
         tol: float = 1e-8, start: np.ndarray | None = None) -> dict:
    """Maximum-likelihood GLM by iteratively reweighted least squares, one Gram pass per step.

    Families: ``binomial`` (logit), ``poisson`` (log), ``gamma`` (log),
    ``negbin`` (log, variance mu + mu^2/theta) and ``gaussian`` (identity).
    The returned ``cov_unscaled`` is the inverse Fisher information at unit
    dispersion. ``start`` (coefficients, intercept first) starts the
    iterations from that linear predictor instead of from the response.
    """
    if family not in FAMILIES:
        raise ValueError(f"unknown family {family}")
    yd = y.cast("double")
    eta = _first_score(family, yd)
    if start is not None and family != "gaussian":
        eta = linear_score(np.nan_to_num(start), xs)
    beta = None
    it = 0
    for it in range(1, max_iter + 1):
        w, z = _working(family, eta, yd, theta)
        grams = weighted_gram(df, xs, z, weight=w)
        if "" not in grams:
            if beta is None:
                raise ValueError("no complete rows to fit")
            break
        gram = grams[""]
        new_beta, inv, aliased = solve_gram(gram)
        # Coefficients are judged by what they add to the score, whatever the unit of their column.
        spread = np.sqrt(np.maximum(np.diag(gram)[:-1], 0) / max(gram[0, 0], 1e-300))
        if beta is not None and np.nanmax(np.abs(new_beta) * spread) > 1e4:
            # Diverging (separated data): keep the last finite step, as a deviance stop would.
            break
        done = beta is not None and np.max(np.abs(np.nan_to_num(new_beta) - np.nan_to_num(beta))) < tol * (
            1 + np.max(np.abs(np.nan_to_num(beta))))
        beta = new_beta
        if done or family == "gaussian":
            break
        eta = linear_score(beta, xs)
    return {"beta": beta, "cov_unscaled": inv, "aliased": aliased, "iterations": it, "gram": gram}


def score_by_group(betas: dict[str, np.ndarray], group: Column, xs: list[Column]) -> Column:
    """``linear_score`` with each group's own coefficients; NULL for groups without any."""
    # Read from JSON, the coefficients fold into one literal.
    listed = F.from_json(F.lit(json.dumps({g: np.nan_to_num(b).tolist() for g, b in betas.items()})), "map<string, array<double>>")
    own = F.try_element_at(listed, group.cast("string"))
    expr = own[0]
    for i, x in enumerate(xs, 1):
        expr = expr + own[i] * x.cast("double")
    return expr


def irls_by_group(df: DataFrame, xs: list[Column], y: Column, group: Column, family: str, theta: float = 10.0,
                  max_iter: int = 50, tol: float = 1e-8) -> dict[str, np.ndarray]:
    """``irls`` coefficients of every group of rows; a step of all groups takes one pass over the data."""
    yd, key = y.cast("double"), group.cast("string")
    eta, betas, open_groups = _first_score(family, yd), {}, None
    for _ in range(max_iter):
        rows = df if open_groups is None else df.where(key.isin(open_groups))
        weight, response = _working(family, eta, yd, theta)
        open_groups = []
        for name, gram in weighted_gram(rows, xs, response, weight=weight, group=key).items():
            new, old = np.nan_to_num(solve_gram(gram)[0]), betas.get(name)
            betas[name] = new
            if old is None or np.max(np.abs(new - old)) >= tol * (1 + np.max(np.abs(old))):
                open_groups.append(name)
        if not open_groups or family == "gaussian":
            break
        eta = score_by_group(betas, key, xs)
    return betas


# Distribution tails -------------------------------------------------------------------------------

def normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(c) > 1e-300 else 1e300
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(c) > 1e-300 else 1e300
        de = d * c
        h *= de
        if abs(de - 1.0) < 1e-14:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def gammainc_upper(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1:
        term, s, n = 1.0 / a, 1.0 / a, a
        for _ in range(1000):
            n += 1
            term *= x / n
            s += term
            if abs(term) < abs(s) * 1e-15:
                break
        return 1.0 - s * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b, c, d = x + 1 - a, 1e300, 1.0 / (x + 1 - a)
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = b + an / c
        c = c if abs(c) > 1e-300 else 1e-300
        de = d * c
        h *= de
        if abs(de - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float, df: float) -> float:
    return gammainc_upper(df / 2.0, x / 2.0) if x > 0 else 1.0


def t_sf_two_sided(t: float, df: float) -> float:
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_sf(f: float, d1: float, d2: float) -> float:
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
