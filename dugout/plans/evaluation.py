"""Evaluation metrics and residual diagnostics, each one or a few aggregates.

Classification metrics use a fixed, exactly reproducible stand-in score on
the model frame (the 10-game wOBA clipped to [0, 1]) against the positive-
points target; regression errors use 10 x wOBA against points. Residual
diagnostics use the least-squares residuals ``y - prediction``.

Rank statistics never move a whole table to one task: positions come from
``ordered.global_index`` and tie groups are reduced by aggregation.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.scalars import safe_div
from dugout.operators import linalg, models
from dugout.operators.ordered import global_index, sequence_windows, value_positions, with_global_lags
from dugout.plans import batting, modelling

ALPHA = 0.05
KEY = ["bat_id", "game_id"]
SEQUENCE = ["bat_id", "game_key", "game_id"]


def scored_frame(frame: DataFrame) -> DataFrame:
    """y = positive-points flag, p = 10-game wOBA clipped to [0, 1]."""
    p = F.least(F.greatest(F.col("woba10"), F.lit(0.0)), F.lit(1.0))
    return frame.select(*KEY, "game_key", F.col("fpbin").cast("int").alias("y"), p.alias("p"))


def regression_errors(frame: DataFrame) -> DataFrame:
    a, p = F.col("fantasypoints").cast("double"), 10 * F.col("woba10")
    ok = frame.where(a.isNotNull() & p.isNotNull())
    s = ok.agg(F.count(F.lit(1)).alias("n"), F.avg((a - p) ** 2).alias("mse"), F.avg(F.abs(a - p)).alias("mae"))
    return s.select("n", "mse", F.sqrt("mse").alias("rmse"), "mae")


def _counts(scored: DataFrame, threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    pred = modelling.predict_class(F.col("p"), threshold, inclusive)
    return scored.withColumn("yhat", pred)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    spark = scored.sparkSession
    counts = _counts(scored).groupBy("y", "yhat").agg(F.count(F.lit(1)).alias("count"))
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "actual int, predicted int")
    return cells.join(counts, (cells.actual == counts.y) & (cells.predicted == counts.yhat), "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def _cells(scored: DataFrame) -> dict:
    c = _counts(scored)
    r = c.agg(*[F.sum(F.when((F.col("y") == a) & (F.col("yhat") == b), 1).otherwise(0)).alias(f"c{a}{b}")
                for a in (0, 1) for b in (0, 1)]).first()
    return {k: int(r[k] or 0) for k in ("c00", "c01", "c10", "c11")}


def f_score(scored: DataFrame) -> DataFrame:
    """F1 per class, binary (class 1), micro, macro and support-weighted."""
    c = _cells(scored)

    def f1(tp, fp, fn):
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        return 2 * prec * rec / (prec + rec) if prec + rec else 0.0

    f_1 = f1(c["c11"], c["c01"], c["c10"])
    f_0 = f1(c["c00"], c["c10"], c["c01"])
    tp = c["c11"] + c["c00"]
    fp = c["c01"] + c["c10"]
    micro = f1(tp, fp, fp)
    n1, n0 = c["c10"] + c["c11"], c["c00"] + c["c01"]
    weighted = (f_0 * n0 + f_1 * n1) / (n0 + n1) if n0 + n1 else 0.0
    rows = [("class_0", f_0), ("class_1", f_1), ("binary", f_1), ("micro", micro), ("macro", (f_0 + f_1) / 2),
            ("weighted", weighted)]
    return scored.sparkSession.createDataFrame(rows, "average string, f1 double")


def weighted_confusion(rows: DataFrame, actual: str, predicted: str, weight: str | None = None) -> DataFrame:
    """Summed weight of every pair of labels that occurs: ``actual``, ``predicted`` and ``weight``. Labels may be of any type."""
    w = F.coalesce(F.col(weight), F.lit(0)) if weight else F.lit(1)
    return rows.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(F.sum(w).alias("weight"))


def classification_report(confusion: DataFrame, labels: list | None = None, zero_division: float | None = 0.0) -> DataFrame:
    """Precision, recall, F1 and support per label, and their micro, macro and support-weighted averages.

    ``confusion`` comes from ``weighted_confusion``. ``labels`` fixes the labels to report, present or not; by default all
    that occur. ``zero_division`` stands for a ratio whose denominator is 0 (NULL leaves it out of the averages).
    """
    hit = F.col("actual").eqNullSafe(F.col("predicted"))
    w, none = F.col("weight"), F.lit(0)
    part = lambda label, tp, fp, fn: F.struct(F.col(label).cast("string").alias("label"), F.when(tp, w).otherwise(none).alias("tp"),
                                              F.when(fp, w).otherwise(none).alias("fp"), F.when(fn, w).otherwise(none).alias("fn"))
    never = F.lit(False)
    counts = confusion.select(F.inline(F.array(part("actual", hit, never, ~hit), part("predicted", never, ~hit, never))))
    counts = counts.groupBy("label").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn")])
    if labels is not None:
        wanted = confusion.sparkSession.createDataFrame([(None if v is None else str(v),) for v in labels], "wanted string")
        counts = wanted.join(counts, F.col("wanted").eqNullSafe(F.col("label")), "left").select(
            F.col("wanted").alias("label"), *[F.coalesce(c, none).alias(c) for c in ("tp", "fp", "fn")])

    def ratio(top: Column, bottom: Column) -> Column:
        return F.coalesce(safe_div(top, bottom), F.lit(zero_division).cast("double"))

    def scored(frame: DataFrame) -> DataFrame:
        p, r = F.col("precision"), F.col("recall")
        return (frame.withColumns({"precision": ratio(F.col("tp"), F.col("tp") + F.col("fp")), "recall": ratio(F.col("tp"), F.col("tp") + F.col("fn"))})
                .withColumn("f1", ratio(2 * p * r, p + r)).withColumn("support", F.col("tp") + F.col("fn")))

    each, out = scored(counts), ["label", "precision", "recall", "f1", "support"]
    pooled = scored(counts.agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("tp", "fp", "fn")]).withColumn("label", F.lit("micro")))
    values = out[1:4]
    total = F.coalesce(F.sum("support"), none).alias("support")
    macro = each.agg(*[F.avg(c).alias(c) for c in values], total).withColumn("label", F.lit("macro"))
    weighted = each.agg(*[ratio(F.sum(F.col(c) * F.col("support")), F.sum(F.when(F.col(c).isNotNull(), F.col("support")))).alias(c)
                          for c in values], total).withColumn("label", F.lit("weighted"))
    report = each.select(*out)
    for average in (pooled, macro, weighted):
        report = report.unionByName(average.select(*out))
    return report


POINT_CLASSES = ["none", "low", "mid", "high"]


def repeated_class_report(facts: DataFrame) -> DataFrame:
    """How well a batter's points class forecasts the class of the next game against the same pitcher hand."""
    points = F.col("fantasypoints")
    of = F.when(points == 0, "none").when(points < 6, "low").when(points < 12, "mid").otherwise("high")
    classed = facts.where(points.isNotNull()).withColumn("actual", of)
    pairs = sequence_windows(classed, batting.FORM_PARTITION, **batting.FORM_BLOCKS, lookback=1, coarse=F.substring("game_key", 1, 6),
                             exprs=lambda w: {"predicted": F.lag("actual").over(w)}).where("predicted IS NOT NULL")
    report = classification_report(weighted_confusion(pairs, "actual", "predicted", "gamepa"), POINT_CLASSES)
    return report.withColumn("support", F.col("support").cast("bigint"))


def _tie_groups(scored: DataFrame) -> DataFrame:
    """Per distinct score: rows, positives and the average rank (ties share the mean rank)."""
    values = value_positions(scored.select("y", "p"), ["p"], F.sum("y").alias("pos"), F.sum("p").alias("sum_p"))
    return values.withColumn("rank", F.col("first") + (F.col("cnt") + 1) / 2)


def _rank_sums(scored: DataFrame) -> dict:
    # Ranking samples, counts and sums the scores in separate passes; keep the two
    # narrow columns so the upstream pipeline runs once.
    yp = scored.select("y", "p").persist(StorageLevel.MEMORY_AND_DISK)
    g = _tie_groups(yp)
    r = g.agg(F.sum("cnt").alias("n"), F.sum("pos").alias("n1"), F.sum(F.col("rank") * F.col("pos")).alias("rs"),
              F.sum(F.col("rank") * (F.col("pos") - F.col("sum_p"))).alias("rp")).first()
    s = yp.agg(F.sum(F.when(F.col("y") == 0, -F.col("p"))).alias("s0"),
               F.sum(F.when(F.col("y") == 1, 1 - F.col("p"))).alias("s1")).first()
    yp.unpersist()
    return {"n": int(r["n"] or 0), "n1": int(r["n1"] or 0), "rs": r["rs"] or 0.0, "rp": r["rp"] or 0.0,
            "s0": s["s0"] or 0.0, "s1": s["s1"] or 0.0}


def _auc(r: dict) -> float | None:
    n1, n0 = r["n1"], r["n"] - r["n1"]
    if n1 == 0 or n0 == 0:
        return None
    return (r["rs"] - n1 * (n1 + 1) / 2) / (n1 * n0)


def auc_roc(scored: DataFrame) -> DataFrame:
    r = _rank_sums(scored)
    auc = _auc(r)
    row = (r["n1"], r["n"] - r["n1"], auc, None if auc is None else 2 * auc - 1)
    return scored.sparkSession.createDataFrame([row], "positives bigint, negatives bigint, auc double, gini double")


def log_loss(scored: DataFrame, eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("y")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))


def calibration_table(scored: DataFrame, bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return scored.withColumn("bin", b).groupBy("bin").agg(
        F.avg("p").alias("mean_score"), F.avg("y").alias("positive_share"), F.count(F.lit(1)).alias("rows"))


def somers_d(scored: DataFrame) -> DataFrame:
    """The project's rank statistic, sum (r(p) - r(y)) (y - p) / (n1 n0), beside 2 AUC - 1."""
    r = _rank_sums(scored)
    n, n1 = r["n"], r["n1"]
    n0 = n - n1
    if n1 == 0 or n0 == 0:
        row = (None, None)
    else:
        r0, r1 = (n0 + 1) / 2, n0 + (n1 + 1) / 2  # average ranks of the actual 0s and 1s
        rp = r["rp"]  # sum of r(p) * (y - p)
        ry = r0 * r["s0"] + r1 * r["s1"]  # sum of r(y) * (y - p)
        row = ((rp - ry) / (n1 * n0), 2 * _auc(r) - 1)
    return scored.sparkSession.createDataFrame([row], "d_project double, d_standard double")


def adjacent_concordance_of(pairs: DataFrame, order: list[str]) -> DataFrame:
    """(C - D)/(C + D) over consecutive rows of ``order``; columns ``y`` and ``p``."""
    # The global order samples, counts and then lags its input: keep it so it is built once.
    kept = pairs.select(*order, "y", "p").persist(StorageLevel.MEMORY_AND_DISK)
    lagged = with_global_lags(kept, order, ["y", "p"], 1)
    dy, dp = F.col("y") - F.col("y_lag1"), F.col("p") - F.col("p_lag1")
    has = F.col("p_lag1").isNotNull()
    conc = has & (dp != 0) & ((dy == 0) | (F.signum(dy) == F.signum(dp)))
    disc = has & (dp != 0) & (dy != 0) & (F.signum(dy) != F.signum(dp))
    s = lagged.agg(F.sum(F.when(conc, 1).otherwise(0)).cast("bigint").alias("concordant"),
                   F.sum(F.when(disc, 1).otherwise(0)).cast("bigint").alias("discordant")).first()
    kept.unpersist()
    c, d = int(s["concordant"] or 0), int(s["discordant"] or 0)
    row = (c, d, (c - d) / (c + d) if c + d else None)
    return pairs.sparkSession.createDataFrame([row], "concordant bigint, discordant bigint, concordance double")


def adjacent_concordance(scored: DataFrame) -> DataFrame:
    return adjacent_concordance_of(scored, SEQUENCE)


def error_slices(scored: DataFrame) -> DataFrame:
    c = _counts(scored, inclusive=False)
    right = (F.col("yhat") == F.col("y"))
    s = c.agg(F.sum(F.when(right, 1).otherwise(0)).alias("ra"), F.sum(F.when(~right, 1).otherwise(0)).alias("wa"),
              F.sum(F.when(right & (F.col("y") == 1), 1).otherwise(0)).alias("rp"),
              F.sum(F.when(~right & (F.col("y") == 1), 1).otherwise(0)).alias("wp")).first()
    rows = [("all", int(s["ra"] or 0), int(s["wa"] or 0)), ("positives", int(s["rp"] or 0), int(s["wp"] or 0))]
    return scored.sparkSession.createDataFrame(rows, "slice string, right bigint, wrong bigint")


# Residual diagnostics ---------------------------------------------------------------------------------

def residuals(frame: DataFrame) -> DataFrame:
    """Least-squares residuals e = y - prediction with the frame's columns."""
    fit = models.ols(frame, modelling.FORM7, "fantasypoints")
    pred = models.predict_linear(fit, [F.col(c) for c in modelling.FORM7])
    return frame.withColumns({"prediction": pred, "e": F.col("fantasypoints") - pred})


def _norm_cdf(z: Column) -> Column:
    """Standard normal CDF (Zelen and Severo 26.2.17, absolute error below 7.5e-8)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * poly
    return F.when(z >= 0, 1 - upper).otherwise(upper)


def _norm_ppf(q: Column) -> Column:
    """Inverse standard normal CDF (Acklam's rational approximation, relative error 1.2e-9)."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
         -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
         -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
         4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    lo = 0.02425

    def tail(r):
        return (((((c[0] * r + c[1]) * r + c[2]) * r + c[3]) * r + c[4]) * r + c[5]) / \
            ((((d[0] * r + d[1]) * r + d[2]) * r + d[3]) * r + 1)

    qq = q - 0.5
    r2 = qq * qq
    central = (((((a[0] * r2 + a[1]) * r2 + a[2]) * r2 + a[3]) * r2 + a[4]) * r2 + a[5]) * qq / \
        (((((b[0] * r2 + b[1]) * r2 + b[2]) * r2 + b[3]) * r2 + b[4]) * r2 + 1)
    low = tail(F.sqrt(-2 * F.log(q)))
    high = -tail(F.sqrt(-2 * F.log(1 - q)))
    return F.when(q < lo, low).when(q > 1 - lo, high).otherwise(central)


def _sw_pvalue(w: float, n: int) -> float | None:
    if n > 5000 or n < 4 or w >= 1:
        return None
    if n <= 11:
        g = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        arg = g - math.log(1 - w)
        if arg <= 0:
            return None
        z = (-math.log(arg) - mu) / sigma
    else:
        ln = math.log(n)
        mu = 0.0038915 * ln ** 3 - 0.083751 * ln ** 2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln ** 2 - 0.082676 * ln - 0.4803)
        z = (math.log(1 - w) - mu) / sigma
    return linalg.normal_sf(z)


def shapiro_wilk(res: DataFrame, col: str = "e") -> tuple[int, float | None, float | None]:
    """Shapiro-Wilk W with Royston's (1992) coefficients, from ranked residuals."""
    vals = res.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    idx = global_index(vals, ["x"], "__pos").persist(StorageLevel.MEMORY_AND_DISK)
    n = idx.count()
    if n < 3:
        idx.unpersist()
        return n, None, None
    i = F.col("__pos") + 1
    m = _norm_ppf((i - 0.375) / (n + 0.25))
    s = idx.agg(F.sum(m * m).alias("mm"), F.sum(m * F.col("x")).alias("mx"), F.var_samp("x").alias("v"),
                *[F.max(F.when(F.col("__pos") == k, F.col("x"))).alias(f"x{k}") for k in (0, 1, n - 2, n - 1)],
                *[F.max(F.when(F.col("__pos") == k, m)).alias(f"m{k}") for k in (n - 2, n - 1)]).first()
    idx.unpersist()
    u = 1 / math.sqrt(n)
    mm = s["mm"]
    c_n, c_n1 = s[f"m{n - 1}"] / math.sqrt(mm), s[f"m{n - 2}"] / math.sqrt(mm)
    a_n = c_n + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
    x1, x2, xn1, xn = s["x0"], s["x1"], s[f"x{n - 2}"], s[f"x{n - 1}"]
    mn, mn1 = s[f"m{n - 1}"], s[f"m{n - 2}"]
    if n > 5:
        a_n1 = c_n1 + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4 - 3.582633 * u ** 5
        phi = (mm - 2 * mn ** 2 - 2 * mn1 ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
        middle = (s["mx"] - mn * (xn - x1) - mn1 * (xn1 - x2)) / math.sqrt(phi)
        num = middle + a_n * (xn - x1) + a_n1 * (xn1 - x2)
    else:
        phi = (mm - 2 * mn ** 2) / (1 - 2 * a_n ** 2)
        middle = (s["mx"] - mn * (xn - x1)) / math.sqrt(phi)
        num = middle + a_n * (xn - x1)
    ss = s["v"] * (n - 1)
    w = num * num / ss if ss else None
    return n, w, (None if w is None else _sw_pvalue(w, n))


def anderson_darling(res: DataFrame, col: str = "e") -> tuple[int, float | None]:
    vals = res.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).first()
    n = int(st["n"])
    if n < 2 or not st["s"]:
        return n, None
    idx = global_index(vals, ["x"], "__pos")
    z = (F.col("x") - F.lit(st["m"])) / F.lit(st["s"])
    j = F.col("__pos") + 1
    term = (2 * j - 1) * F.log(_norm_cdf(z)) + (2 * n - 2 * j + 1) * F.log(_norm_cdf(-z))
    total = idx.agg(F.sum(term)).first()[0]
    return n, -n - total / n


def _verdict(p, yes: str, no: str):
    return None if p is None else (yes if p > ALPHA else no)


def residual_normality(frame: DataFrame) -> DataFrame:
    res = residuals(frame)
    n, w, p = shapiro_wilk(res)
    n2, a2 = anderson_darling(res)
    rows = [("shapiro_wilk", n, w, p, _verdict(p, "normal", "not normal")),
            ("anderson_darling", n2, a2, None, None)]
    return frame.sparkSession.createDataFrame(rows, "test string, n bigint, statistic double, p_value double, "
                                                    "verdict string")


def _exact_median(df: DataFrame, col: str) -> float | None:
    vals = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    values = value_positions(vals, ["x"])
    n = values.agg(F.sum("cnt")).first()[0]
    if not n:
        return None
    holds = lambda at: F.max(F.when((F.col("first") <= at) & (at < F.col("first") + F.col("cnt")), F.col("x")))
    lo, hi = values.agg(holds(F.lit((n - 1) // 2)), holds(F.lit(n // 2))).first()
    return (lo + hi) / 2


def variance_tests(frame: DataFrame) -> DataFrame:
    """Bartlett and median-centred Levene tests of equal variance of y and the residuals."""
    res = residuals(frame).select(F.col("fantasypoints").cast("double").alias("a"), F.col("e").alias("b"))
    res = res.persist(StorageLevel.MEMORY_AND_DISK)
    s = res.agg(F.count("a").alias("na"), F.count("b").alias("nb"), F.var_samp("a").alias("va"),
                F.var_samp("b").alias("vb")).first()
    na, nb, va, vb = s["na"], s["nb"], s["va"], s["vb"]
    N, k = na + nb, 2
    sp = ((na - 1) * va + (nb - 1) * vb) / (N - k)
    t = ((N - k) * math.log(sp) - (na - 1) * math.log(va) - (nb - 1) * math.log(vb)) / (
        1 + (1 / (3 * (k - 1))) * (1 / (na - 1) + 1 / (nb - 1) - 1 / (N - k))) if va > 0 and vb > 0 else None
    pb = None if t is None else linalg.chi2_sf(t, 1)
    ma, mb = _exact_median(res, "a"), _exact_median(res, "b")
    z = res.select(F.abs(F.col("a") - ma).alias("za"), F.abs(F.col("b") - mb).alias("zb"))
    zs = z.agg(F.avg("za").alias("ma"), F.avg("zb").alias("mb"), F.var_samp("za").alias("va"),
               F.var_samp("zb").alias("vb")).first()
    grand = (zs["ma"] * na + zs["mb"] * nb) / N
    between = na * (zs["ma"] - grand) ** 2 + nb * (zs["mb"] - grand) ** 2
    within = (na - 1) * zs["va"] + (nb - 1) * zs["vb"]
    f = (N - k) / (k - 1) * between / within if within else None
    pl = None if f is None else linalg.f_sf(f, k - 1, N - k)
    res.unpersist()
    rows = [("bartlett", t, pb, _verdict(pb, "equal", "unequal")), ("levene", f, pl, _verdict(pl, "equal", "unequal"))]
    return frame.sparkSession.createDataFrame(rows, "test string, statistic double, p_value double, verdict string")


def breusch_pagan(frame: DataFrame) -> DataFrame:
    res = residuals(frame)
    fit = models.ols(res.withColumn("e2", F.col("e") * F.col("e")), modelling.FORM7, "e2")
    n, k, r2 = int(fit.n), len(modelling.FORM7), fit.r2
    lm = n * r2
    f = (r2 / k) / ((1 - r2) / (n - k - 1)) if r2 < 1 and n > k + 1 else None
    fp = None if f is None else linalg.f_sf(f, k, n - k - 1)
    row = (n, lm, linalg.chi2_sf(lm, k), f, fp,
           None if fp is None else ("heteroscedastic" if fp <= ALPHA else "homoscedastic"))
    return frame.sparkSession.createDataFrame([row], "n bigint, lm double, lm_p double, f double, f_p double, "
                                                     "verdict string")


def residual_autocorrelation(frame: DataFrame, lags: int = 20) -> DataFrame:
    res = residuals(frame).select(*SEQUENCE, "e")
    lagged = with_global_lags(res, SEQUENCE, ["e"], lags)
    e = F.col("e")
    exprs = [F.count(e).alias("n"), F.sum(e).alias("se"), F.sum(e * e).alias("see")]
    for k in range(1, lags + 1):
        lk = F.col(f"e_lag{k}")
        exprs += [F.sum(e * lk).alias(f"p{k}"), F.sum(F.when(lk.isNotNull(), e)).alias(f"a{k}"),
                  F.sum(lk).alias(f"b{k}"), F.count(lk).alias(f"c{k}")]
    exprs += [F.sum((e - F.col("e_lag1")) ** 2).alias("dd"), F.corr(e, F.col("e_lag1")).alias("r1")]
    s = lagged.agg(*exprs).first()
    n, m = s["n"], s["se"] / s["n"]
    denom = s["see"] - n * m * m
    dw = s["dd"] / s["see"] if s["see"] else None
    dw_verdict = None if dw is None else ("positive" if dw < 1.5 else "negative" if dw > 2.5 else "none")
    rows, q = [], 0.0
    for k in range(1, lags + 1):
        if s[f"c{k}"] == 0 or not denom:
            rows.append((k, None, None, None, dw, s["r1"], dw_verdict))
            continue
        num = s[f"p{k}"] - m * (s[f"a{k}"] or 0) - m * (s[f"b{k}"] or 0) + s[f"c{k}"] * m * m
        acf = num / denom
        q += acf * acf / (n - k)
        qk = n * (n + 2) * q
        rows.append((k, acf, qk, linalg.chi2_sf(qk, k), dw, s["r1"], dw_verdict))
    return frame.sparkSession.createDataFrame(rows, "lag int, acf double, q double, q_p double, dw double, "
                                                    "lag1_r double, dw_verdict string")


def vif(frame: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Variance inflation factors from one Gram pass (diagonal of the inverse correlation matrix)."""
    import numpy as np
    cols = modelling.FORM7
    gram = linalg.weighted_gram(frame, [F.col(c) for c in cols], F.lit(0.0))[""]
    p = len(cols)
    n = gram[0, 0]
    sums = gram[0, 1:p + 1]
    cov = (gram[1:p + 1, 1:p + 1] - np.outer(sums, sums) / n) / (n - 1)
    sd = np.sqrt(np.diag(cov))
    rows = []
    try:
        inv = np.linalg.inv(cov / np.outer(sd, sd))
    except np.linalg.LinAlgError:
        inv = None
    for j, c in enumerate(cols):
        v = float(inv[j, j]) if inv is not None and inv[j, j] > 0 and math.isfinite(inv[j, j]) else None
        if v is not None and v > 1e12:
            v = None
        rows.append((c, v, None if v is None else v > threshold))
    rows.sort(key=lambda r: -(r[1] or float("inf")))
    return frame.sparkSession.createDataFrame(rows, "feature string, vif double, high boolean")


def rainbow_test(frame: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in modelling.FORM7]
    idx = global_index(frame, SEQUENCE, "__pos").persist(StorageLevel.MEMORY_AND_DISK)
    full = linalg.weighted_gram(idx, cols, F.col("fantasypoints"))[""]
    n = int(full[0, 0])
    low = math.ceil(0.25 * n)
    up = math.floor(low + 0.5 * n)
    mid = linalg.weighted_gram(idx.where((F.col("__pos") >= low) & (F.col("__pos") < up)), cols,
                               F.col("fantasypoints"))[""]
    idx.unpersist()
    m, k = int(mid[0, 0]), len(cols) + 1
    ssr_full = linalg.rss_from_gram(full, linalg.solve_gram(full)[0])
    ssr_mid = linalg.rss_from_gram(mid, linalg.solve_gram(mid)[0])
    f = ((ssr_full - ssr_mid) / (n - m)) / (ssr_mid / (m - k)) if m > k and n > m and ssr_mid > 0 else None
    p = None if f is None else linalg.f_sf(f, n - m, m - k)
    row = (n, m, f, p, None if p is None else ("nonlinear" if p <= ALPHA else "linear"))
    return frame.sparkSession.createDataFrame([row], "n bigint, m bigint, f double, p_value double, verdict string")


# Jobs -----------------------------------------------------------------------------------------------

def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.model_frame_job(spark, data_dir)


def _scored(spark, data_dir):
    return scored_frame(_frame(spark, data_dir))


def regression_errors_job(spark, data_dir):
    return regression_errors(_frame(spark, data_dir))


def confusion_matrix_job(spark, data_dir):
    return confusion_matrix(_scored(spark, data_dir))


def f_score_job(spark, data_dir):
    return f_score(_scored(spark, data_dir))


def auc_roc_job(spark, data_dir):
    return auc_roc(_scored(spark, data_dir))


def log_loss_job(spark, data_dir):
    return log_loss(_scored(spark, data_dir))


def calibration_table_job(spark, data_dir):
    return calibration_table(_scored(spark, data_dir))


def somers_d_job(spark, data_dir):
    return somers_d(_scored(spark, data_dir))


def adjacent_concordance_job(spark, data_dir):
    return adjacent_concordance(_scored(spark, data_dir))


def error_slices_job(spark, data_dir):
    return error_slices(_scored(spark, data_dir))


def residual_normality_job(spark, data_dir):
    return residual_normality(_frame(spark, data_dir))


def variance_tests_job(spark, data_dir):
    return variance_tests(_frame(spark, data_dir))


def breusch_pagan_job(spark, data_dir):
    return breusch_pagan(_frame(spark, data_dir))


def residual_autocorrelation_job(spark, data_dir):
    return residual_autocorrelation(_frame(spark, data_dir))


def vif_job(spark, data_dir):
    return vif(_frame(spark, data_dir))


def rainbow_test_job(spark, data_dir):
    return rainbow_test(_frame(spark, data_dir))


def multiclass_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_class_report(batting.batter_game_facts_job(spark, data_dir))
