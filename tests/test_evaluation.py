"""Metrics on tiny hand-built score tables, and diagnostics against brute-force NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from dugout.operators import stats
from dugout.plans import evaluation


def _scored(spark, ys, ps, keys=None):
    keys = keys or [f"b{i}" for i in range(len(ys))]
    rows = [(k, f"G{i:03d}", f"k{i:03d}", y, p) for i, (k, y, p) in enumerate(zip(keys, ys, ps))]
    return spark.createDataFrame(rows, "bat_id string, game_id string, game_key string, y int, p double")


def test_rank_statistics_worked_example(spark):
    s = _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], keys=["a", "a", "a", "a"])
    auc = evaluation.auc_roc(s).first()
    assert auc.auc == pytest.approx(0.75) and auc.gini == pytest.approx(0.5)
    d = evaluation.somers_d(s).first()
    assert d.d_project == pytest.approx(-0.35625) and d.d_standard == pytest.approx(0.5)
    c = evaluation.adjacent_concordance(s).first()
    assert (c.concordant, c.discordant) == (2, 1) and c.concordance == pytest.approx(1 / 3)


def test_auc_with_ties_matches_pair_count(spark):
    rng = np.random.default_rng(3)
    ys = rng.integers(0, 2, 300)
    ps = np.round(rng.random(300), 1)
    pos, neg = ps[ys == 1], ps[ys == 0]
    brute = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    got = evaluation.auc_roc(_scored(spark, ys.tolist(), ps.tolist())).first().auc
    assert got == pytest.approx(brute)


def test_single_class_gives_null(spark):
    s = _scored(spark, [1, 1, 1], [0.2, 0.5, 0.9])
    assert evaluation.auc_roc(s).first().auc is None
    assert evaluation.somers_d(s).first().d_project is None


def test_confusion_f1_and_slices(spark):
    s = _scored(spark, [0, 0, 1, 1, 1], [0.2, 0.5, 0.5, 0.9, 0.1])
    cm = {(r.actual, r.predicted): r["count"] for r in evaluation.confusion_matrix(s).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    f = {r.average: r.f1 for r in evaluation.f_score(s).collect()}
    assert f["binary"] == pytest.approx(2 / 3) and f["class_0"] == pytest.approx(0.5)
    assert f["macro"] == pytest.approx((2 / 3 + 0.5) / 2)
    sl = {r.slice: (r.right, r.wrong) for r in evaluation.error_slices(s).collect()}
    # The strict threshold counts p = 0.5 as class 0.
    assert sl == {"all": (3, 2), "positives": (1, 2)}


def test_anderson_darling_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=200)
    df = spark.createDataFrame([(float(v),) for v in x], "e double")
    n, a2 = evaluation.anderson_darling(df)
    z = np.sort((x - x.mean()) / x.std(ddof=1))
    cdf = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in z])
    i = np.arange(1, n + 1)
    want = -n - np.sum((2 * i - 1) * (np.log(cdf) + np.log(1 - cdf[::-1]))) / n
    assert a2 == pytest.approx(want, rel=1e-5)


def test_shapiro_wilk_normal_versus_skewed(spark):
    rng = np.random.default_rng(9)
    normal = spark.createDataFrame([(float(v),) for v in rng.normal(size=400)], "e double")
    skewed = spark.createDataFrame([(float(v),) for v in rng.exponential(size=400)], "e double")
    _, w_norm, p_norm = evaluation.shapiro_wilk(normal)
    _, w_skew, p_skew = evaluation.shapiro_wilk(skewed)
    assert 0.98 < w_norm <= 1.0 and p_norm > 0.01
    assert w_skew < 0.95 and p_skew < 1e-6


def test_report_takes_any_labels_and_weights(spark):
    rows = spark.createDataFrame([(1, 1, 2), (1, 2, 1), (2, 2, 3), (3, 1, 4), (2, 3, None)], "a int, p int, w int")
    confusion = evaluation.weighted_confusion(rows, "a", "p", "w")
    assert {(r.actual, r.predicted): r.weight for r in confusion.collect()} == {(1, 1): 2, (1, 2): 1, (2, 2): 3, (3, 1): 4, (2, 3): 0}
    report = {r.label: (r.precision, r.recall, r.f1, r.support) for r in evaluation.classification_report(confusion, [1, 2, 3, 4]).collect()}
    one, two = (2 / 6, 2 / 3, 4 / 9, 3), (3 / 4, 1.0, 6 / 7, 3)
    assert report["1"] == pytest.approx(one) and report["2"] == pytest.approx(two)
    assert report["3"] == (0, 0, 0, 4) and report["4"] == (0, 0, 0, 0) and report["micro"] == pytest.approx((0.5, 0.5, 0.5, 10))
    assert report["macro"] == pytest.approx([*[(a + b) / 4 for a, b in zip(one[:3], two)], 10])
    assert report["weighted"] == pytest.approx([*[(3 * a + 3 * b) / 10 for a, b in zip(one[:3], two)], 10])
    undefined = {r.label: r.precision for r in evaluation.classification_report(confusion, ["4"], zero_division=1.0).collect()}
    assert undefined["4"] == 1.0


def test_smooth_trend_agrees_with_an_exact_fit(spark):
    rng = np.random.default_rng(8)
    x = rng.uniform(-3, 5, 3000)
    y = np.sin(x) + rng.normal(0, 0.1, 3000)
    frame = spark.createDataFrame([(float(a), 2 * float(a) + 1, 4.0, float(b)) for a, b in zip(x, y)], "x double, line double, flat double, y double")
    found = {(r.feature, round(r.x, 6)): r.trend for r in stats.smooth_trend(frame.withColumn("z", F.col("line")), ["x", "flat"], "y").collect()}
    assert len(found) == 21 and found["flat", 4.0] == pytest.approx(y.mean())
    for (feature, at), trend in found.items():
        if feature == "x":
            w = np.clip(1 - (np.abs(x - at) / (0.2 * np.ptp(x))) ** 3, 0, None) ** 3
            assert trend == pytest.approx(np.polyfit(x - at, y, 1, w=np.sqrt(w))[1], abs=2e-3)
    straight = stats.smooth_trend(frame, ["x"], "line").collect()
    assert all(r.trend == pytest.approx(2 * r.x + 1, abs=1e-6) for r in straight)
