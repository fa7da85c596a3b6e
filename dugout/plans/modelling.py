"""Models of batter fantasy points on the left-batter / right-pitcher model frame.

Count, logistic and linear models are fitted with distributed Gram-matrix
passes; trees, forests and networks with MLlib, boosted trees from histograms. The held-out set
is the frame's last game day; cross-validation folds come from row position.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.scalars import clamp_negative, safe_div
from dugout.operators import linalg, models, trees
from dugout.operators.design import build_design
from dugout.operators.ordered import global_index, with_global_lags
from dugout.plans import batting, exploration
from dugout.session import cut_lineage, in_parallel

KEY = ["bat_id", "game_id"]
FORM7 = ["woba10", "iso10", "rollingpa_10", "rollinghits_10", "rollingballs_10", "eb10", "temp_park_ct"]
COUNT_FEATURES = ["rollingballs_10", "rollingpa_10", "rollinghits_10", "eb10", "woba10", "iso10", "temp_park_ct"]
ROLLING6 = ["rollingballs_10", "rollingpa_10", "rollinghits_10", "eb10", "woba10", "iso10"]
TREE_FACTORS = ["bat_lineup_id", "stadium"]
TREE_NUMERICS = [*ROLLING6, "temp_park_ct"]
FOREST_NUMERICS = ["bat_home_id", *ROLLING6, "temp_park_ct", "wind_speed_park_ct"]
SEED = 7
ROWS_PER_TASK = 20_000


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored once: every pass of a fit then reads the frame, not the raw tables.
    return cut_lineage(batting.model_frame_job(spark, data_dir))


def _stored(rows: DataFrame, frame: DataFrame) -> DataFrame:
    """Rows drawn from the frame, stored in parts that are worth a task each in the many short passes of a fit."""
    return cut_lineage(rows.coalesce(max(1, math.ceil(frame.count() / ROWS_PER_TASK))))


def _split(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Stored once: every fit then starts from a short plan instead of the whole feature pipeline.
    tagged = _stored(exploration.day_holdout(frame), frame)
    return tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")


def _table(spark: SparkSession, pdf, schema: str) -> DataFrame:
    rows = [tuple(None if (isinstance(v, float) and not math.isfinite(v)) else v for v in r)
            for r in pdf.itertuples(index=False)]
    return spark.createDataFrame(rows, schema)


# Least squares ------------------------------------------------------------------------------------

def ols_fit(frame: DataFrame) -> tuple[DataFrame, models.LinearFit]:
    fit = models.ols(frame, FORM7, "fantasypoints")
    table = fit.coefficient_table()
    order = [*FORM7, "intercept"]
    table = table.set_index("term").loc[order].reset_index()
    table["r2"] = fit.r2
    table["n"] = int(fit.n)
    out = _table(frame.sparkSession, table,
                 "term string, estimate double, std_error double, t_value double, p_value double, "
                 "r2 double, n bigint")
    return out, fit


def ols_predictions(frame: DataFrame, fit: models.LinearFit | None = None) -> DataFrame:
    fit = fit or models.ols(frame, FORM7, "fantasypoints")
    pred = models.predict_linear(fit, [F.col(c) for c in FORM7])
    return frame.select(*KEY, "fantasypoints", pred.alias("prediction"),
                        (F.col("fantasypoints") - pred).alias("residual"))


# Logistic models ----------------------------------------------------------------------------------

def logistic_fit(frame: DataFrame, C: float = 1.0) -> tuple[DataFrame, np.ndarray]:
    beta = models.logistic_l2(frame, [F.col(c) for c in FORM7], F.col("fpbin"), C=C)
    rows = [("intercept", float(beta[0]))] + [(t, float(b)) for t, b in zip(FORM7, beta[1:])]
    return frame.sparkSession.createDataFrame(rows, "term string, estimate double"), beta


def predict_class(prob, threshold: float = 0.5, inclusive: bool = True):
    """1 when the probability reaches the threshold (``>=``, or ``>`` when not inclusive)."""
    if not 0.0 <= threshold <= 1.0:
        raise ValueError("threshold must lie in [0, 1]")
    hit = prob >= threshold if inclusive else prob > threshold
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def logistic_predictions(frame: DataFrame, beta: np.ndarray | None = None, intercept: bool = True) -> DataFrame:
    if beta is None:
        _, beta = logistic_fit(frame)
    b = beta.copy()
    if not intercept:
        b[0] = 0.0
    prob = 1 / (1 + F.exp(-linalg.linear_score(b, [F.col(c) for c in FORM7])))
    return frame.select(*KEY, "fpbin", prob.alias("probability"), predict_class(prob).alias("predicted"))


LOGIT_FORMULA = ("fpbin ~ bat_lineup_id*temp + stadium*temp + rollingballs_10 + rollingpa_10 + rollinghits_10"
                 " + eb10 + woba10 + iso10")
COEF_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double"


def logistic_glm(frame: DataFrame) -> DataFrame:
    train, _ = _split(frame)
    d = build_design(train, LOGIT_FORMULA)
    res = models.glm(train, d.terms, [d.exprs[t] for t in d.terms], F.col("fpbin"), "binomial", max_iter=50)
    return _table(frame.sparkSession, res["table"], COEF_SCHEMA)


def penalized_logistic(frame: DataFrame, reg: float = 0.01) -> DataFrame:
    """Lasso and ridge logit on standardised form features (mean loss + reg * penalty)."""
    stats = frame.agg(*[e for c in FORM7 for e in (F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))])
    std = frame.crossJoin(F.broadcast(stats)).select(
        F.col("fpbin").cast("double").alias("label"),
        *[safe_div(F.col(c) - F.col(f"m_{c}"), F.col(f"s_{c}")).alias(c) for c in FORM7]).dropna()
    data = models.fit_pipeline(std, models.feature_pipeline([], FORM7)).transform(std).persist()
    out = []
    for kind, alpha in (("lasso", 1.0), ("ridge", 0.0)):
        lr = LogisticRegression(regParam=reg, elasticNetParam=alpha, standardization=False, maxIter=1000,
                                tol=1e-12, family="binomial")
        m = lr.fit(data)
        out.append((kind, "intercept", float(m.intercept)))
        out += [(kind, t, float(b)) for t, b in zip(FORM7, m.coefficients.toArray())]
    data.unpersist()
    return frame.sparkSession.createDataFrame(out, "kind string, term string, estimate double")


def multinomial_logistic(frame: DataFrame) -> DataFrame:
    """Softmax regression of the points class; log-odds of classes 1-3 against class 0."""
    fp = F.col("fantasypoints")
    cls = F.when(fp == 0, 0).when(fp < 6, 1).when(fp < 12, 2).otherwise(3).cast("double")
    data = frame.withColumn("label", cls)
    data = models.fit_pipeline(data, models.feature_pipeline([], FORM7)).transform(data)
    m = LogisticRegression(family="multinomial", regParam=0.0, maxIter=500, tol=1e-10).fit(data)
    coef = m.coefficientMatrix.toArray()
    icpt = m.interceptVector.toArray()
    labels = list(range(coef.shape[0]))
    rows = []
    for k in labels[1:]:
        rows.append((k, "intercept", float(icpt[k] - icpt[0])))
        rows += [(k, t, float(coef[k, j] - coef[0, j])) for j, t in enumerate(FORM7)]
    return frame.sparkSession.createDataFrame(rows, "class int, term string, estimate double")


# Generalised linear models ------------------------------------------------------------------------

def _glm_table(frame: DataFrame, family: str, y: str = "fantasypoints") -> DataFrame:
    res = models.glm(frame, COUNT_FEATURES, [F.col(c) for c in COUNT_FEATURES], F.col(y), family)
    return _table(frame.sparkSession, res["table"][["term", "estimate", "std_error"]],
                  "term string, estimate double, std_error double")


def poisson_glm(frame: DataFrame) -> DataFrame:
    return _glm_table(frame, "poisson")


def exponential_glm(frame: DataFrame) -> DataFrame:
    return _glm_table(frame.where(F.col("fantasypoints") > 0), "gamma")


GAUSSIAN_FORMULA = "fpbin ~ bat_lineup_id + stadium + " + " + ".join(TREE_NUMERICS)
NB_FIXED_FORMULA = "fantasypoints ~ bat_lineup_id + stadium + " + " + ".join(ROLLING6)
NB_FORMULA = "fantasypoints ~ bat_lineup_id + stadium*temp + " + " + ".join(ROLLING6)


def _test_rows(test: DataFrame, actual: str, prediction) -> DataFrame:
    return test.select(*KEY, F.col(actual).cast("double").alias("actual"), prediction.cast("double")
                       .alias("prediction"))


def negbin_fixed_theta(frame: DataFrame, theta: float = 10.0) -> DataFrame:
    train, test = _split(frame)
    d = build_design(train, NB_FIXED_FORMULA)
    res = models.glm(train, d.terms, [d.exprs[t] for t in d.terms], F.col("fantasypoints"), "negbin", theta=theta)
    test_d = build_design(test, NB_FIXED_FORMULA, levels=d.levels)
    eta = linalg.linear_score(res["beta"], [test_d.exprs[t] for t in d.terms])
    return _test_rows(test, "fantasypoints", F.exp(eta))


def negbin_fit(frame: DataFrame) -> DataFrame:
    train, _ = _split(frame)
    d = build_design(train, NB_FORMULA)
    res = models.negbin_estimated(train, d.terms, [d.exprs[t] for t in d.terms], F.col("fantasypoints"))
    table = res["table"][["term", "estimate", "std_error"]].copy()
    table.loc[len(table)] = ["theta", res["theta"], res["theta_se"]]
    return _table(frame.sparkSession, table, "term string, estimate double, std_error double")


# Trees, forests, boosting, networks ---------------------------------------------------------------

def _tree_stages():
    return models.feature_pipeline(TREE_FACTORS, TREE_NUMERICS)


def _pruned_tree(train: DataFrame, min_leaf: int = 7):
    """A grown tree and the form of it in which every split saves at least 1% of the squared error."""
    grown = trees.grow(train, _tree_stages(), "fantasypoints", min_leaf=min_leaf, seed=SEED)
    return grown, trees.pruning_sequence(trees.node_summaries(grown))[-1]


def regression_tree(frame: DataFrame) -> DataFrame:
    train, test = _split(frame)
    grown, tree = _pruned_tree(train)
    return _test_rows(grown.transform(test), "fantasypoints", trees.by_leaf(tree.prediction))


def model_tree(frame: DataFrame, min_leaf: int = 10 * len(TREE_NUMERICS)) -> DataFrame:
    """A squared-error tree whose leaves each hold a least-squares fit on the numeric predictors.

    A leaf has at least ten training rows per predictor, so its fit is determined.
    """
    train, test = _split(frame)
    grown, tree = _pruned_tree(train, min_leaf)
    # Grown leaves merged by pruning share the number of the first of them.
    first: dict[tuple, int] = {}
    merged = {leaf: first.setdefault((tree.prediction[leaf], tree.depth[leaf]), leaf) for leaf in tree.prediction}
    xs = [F.col(c) for c in TREE_NUMERICS]
    grams = linalg.weighted_gram(grown.transform(train), xs, F.col("fantasypoints"), group=trees.by_leaf(merged))
    te = grown.transform(test)
    leaf = trees.by_leaf(merged).cast("string")
    pred = F.when(F.lit(False), F.lit(None).cast("double"))
    for name, gram in grams.items():
        pred = pred.when(leaf == F.lit(name), linalg.linear_score(linalg.solve_gram(gram)[0], xs))
    return _test_rows(te, "fantasypoints", pred)


def tree_complexity_table(dataset: DataFrame, matchup: str = "lr", folds: int = 10) -> DataFrame:
    """Error of a regression tree of fantasy points by number of splits, for choosing how far to prune.

    One row per tree of the pruning sequence, the root alone first. Errors are
    shares of the root's; ``cv_error`` comes from trees that never saw the row.
    """
    rows = cut_lineage(dataset.where(F.col("matchup") == matchup).select(
        "fantasypoints", "woba", "iso", F.substring("game_id", 1, 3).alias("home_team"),
        F.pmod(F.xxhash64("bat_id", "game_id"), F.lit(folds)).alias("fold")).dropna())
    schema = "splits int, complexity double, rel_error double, cv_error double"
    stages = models.feature_pipeline(["home_team"], ["woba", "iso"])
    if rows.isEmpty():
        return dataset.sparkSession.createDataFrame([], schema)

    def sequence(train: DataFrame, floor: float):
        grown = trees.grow(train, stages, "fantasypoints", seed=SEED)
        return grown, trees.pruning_sequence(trees.node_summaries(grown), floor)

    _, whole = sequence(rows, 0.01)
    steps = trees.complexities(whole)
    root = whole[0].error
    # Between two trees of the sequence, their geometric mean stands for the whole range of complexities.
    typical = [1.0] + [math.sqrt(a * b) for a, b in zip(steps, steps[1:])]

    def fold_errors(f: int) -> list[float]:
        train, held_out = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        if train.isEmpty():
            return [0.0] * len(whole)
        grown, pruned = sequence(train, min(typical))
        savings = trees.complexities(pruned, 0.0)
        chosen = [next(t for t, c in zip(pruned, savings) if c <= limit) for limit in typical]
        chosen[0] = pruned[0]
        scored = grown.transform(held_out)
        return [e or 0.0 for e in scored.agg(*[
            F.sum((F.col("fantasypoints") - trees.by_leaf(t.prediction)) ** 2) for t in chosen]).first()]

    errors = np.sum(in_parallel([lambda f=f: fold_errors(f) for f in range(folds)]), axis=0)
    table = [(t.splits, float(c), t.error / root if root else 1.0, float(e / root) if root else None)
             for t, c, e in zip(whole, steps, errors)]
    return dataset.sparkSession.createDataFrame(table, schema)


BOOST_FACTORS = ["bat_lineup_id", "temp", "stadium"]


def boosted_classifier(frame: DataFrame) -> DataFrame:
    train, test = _split(frame)
    scored = trees.boost(train, test, models.feature_pipeline(BOOST_FACTORS, ROLLING6), "fpbin", rounds=100, depth=2,
                         rate=0.01, bernoulli=True)
    return _test_rows(scored.where("held_out"), "fpbin", F.col("prediction"))


# Base learners: each takes training and other rows and returns key and prediction of the other rows.

def _forest_scores(train: DataFrame, test: DataFrame, count: int = 200) -> DataFrame:
    prepared = models.fit_pipeline(train, models.feature_pipeline(TREE_FACTORS, FOREST_NUMERICS))
    # Five rows per leaf and a third of the predictors per split, as regression forests usually default.
    # Each row keeps its node of every tree; else every level would lead all rows down from the roots again.
    forest = RandomForestRegressor(labelCol="fpbin", numTrees=count, maxBins=trees.bins_needed(prepared), seed=SEED,
                                   minInstancesPerNode=5, maxDepth=12, featureSubsetStrategy="onethird",
                                   cacheNodeIds=True)
    return forest.fit(prepared.transform(train)).transform(prepared.transform(test))


def _boosted_scores(*sets: tuple[DataFrame, DataFrame]) -> list[DataFrame]:
    return trees.boost_sets(list(sets), _tree_stages(), "fpbin", rounds=200, depth=3, rate=0.2, min_leaf=2)


def _glm_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    d = build_design(train, GAUSSIAN_FORMULA)
    fit = models.ols(train, d.terms, "fpbin", exprs=d.exprs)
    test_d = build_design(test, GAUSSIAN_FORMULA, levels=d.levels)
    return test.withColumn("prediction", linalg.linear_score(fit.beta, [test_d.exprs[t] for t in d.terms]))


def _network_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    prepared = models.fit_pipeline(train, models.feature_pipeline(TREE_FACTORS, TREE_NUMERICS, one_hot=True,
                                                                  standardize=True))
    rows = prepared.transform(train).withColumn("fpbin", F.col("fpbin").cast("double"))
    width = len(rows.first()["features"])
    network = MultilayerPerceptronClassifier(labelCol="fpbin", layers=[width, 4, 2], maxIter=40, tol=1e-4, seed=SEED,
                                             blockSize=128, predictionCol="class")
    scored = network.fit(rows).transform(prepared.transform(test))
    return scored.withColumn("prediction", models.probability_of_one())


def gaussian_glm(frame: DataFrame) -> DataFrame:
    return _test_rows(_glm_scores(*_split(frame)), "fpbin", F.col("prediction"))


def random_forest(frame: DataFrame) -> DataFrame:
    return _test_rows(_forest_scores(*_split(frame)), "fpbin", F.col("prediction"))


def boosted_regressor(frame: DataFrame) -> DataFrame:
    """Boosted sum of every frame row; only the rows of split 'train' are learned from."""
    return _boosted_scores(_split(frame))[0].select(
        *KEY, "split", F.col("fpbin").cast("double").alias("actual"), "prediction")


def neural_net(frame: DataFrame) -> DataFrame:
    return _test_rows(_network_scores(*_split(frame)), "fpbin", F.col("prediction"))


def _separate_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """Scores on ``test`` of the base learners that are fitted set by set."""
    rf, glm, nn = in_parallel([
        lambda: _forest_scores(train, test),
        lambda: _glm_scores(train, test),
        lambda: _network_scores(train, test),
    ])
    out = rf.select(*KEY, F.col("prediction").alias("rf"))
    for name, scored in (("glm", glm), ("nn", nn)):
        out = out.join(scored.select(*KEY, F.col("prediction").alias(name)), KEY)
    return out


def _base_predictions(*sets: tuple[DataFrame, DataFrame]) -> list[DataFrame]:
    """Scores of the four base learners on the other rows of each set.

    The boosted models of all sets grow together. Their many short jobs run beside the long ones of the forests, which
    hold a core each and leave half of the cores free for them.
    """
    forests = max(1, sets[0][0].sparkSession.sparkContext.defaultParallelism // 2)
    boosted, *others = in_parallel([lambda: _boosted_scores(*sets), *[lambda s=s: _separate_scores(*s) for s in sets]],
                                   workers=forests + 1)
    return [scores.join(gbm.where("held_out").select(*KEY, F.col("prediction").alias("gbm")), KEY)
            for scores, gbm in zip(others, boosted)]


def _fold_sets(frame: DataFrame, k: int) -> list[tuple[DataFrame, DataFrame]]:
    folds = _stored(exploration.modulo_folds(frame, k), frame)
    return [(folds.where(F.col("fold") != f), folds.where(F.col("fold") == f)) for f in range(k)]


def out_of_fold_predictions(frame: DataFrame, k: int = 5) -> DataFrame:
    """Scores of every row by the four base learners, each trained without the row's fold."""
    sets = _fold_sets(frame, k)
    return _fold_rows(sets, _base_predictions(*sets))


def _fold_rows(sets: list[tuple[DataFrame, DataFrame]], scores: list[DataFrame]) -> DataFrame:
    parts = [held_out.select(*KEY, "fold", F.col("fpbin").cast("double").alias("actual")).join(s, KEY)
             for (_, held_out), s in zip(sets, scores)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*KEY, "fold", "actual", "rf", "gbm", "glm", "nn")


def stacked_ensemble(frame: DataFrame) -> DataFrame:
    """Held-out rows scored by the base learners and by a linear model of their out-of-fold scores."""
    train, test = _split(frame)
    sets = _fold_sets(frame, 5)
    *fold_scores, base = _base_predictions(*sets, (train, test))
    oof = _fold_rows(sets, fold_scores).persist(StorageLevel.MEMORY_AND_DISK)
    meta = models.ols(oof, ["rf", "gbm", "glm", "nn"], "actual")
    ens = models.predict_linear(meta, [F.col(c) for c in ("rf", "gbm", "glm", "nn")])
    return test.select(*KEY, F.col("fpbin").cast("double").alias("actual")).join(base, KEY).select(
        *KEY, "actual", "rf", "gbm", "glm", "nn", ens.alias("ensemble"))


def ensemble_report(scored: DataFrame, order: list[str] = ("bat_id", "game_id")) -> DataFrame:
    """Correlation with the actual value and adjacent concordance of each model column."""
    from dugout.plans.evaluation import adjacent_concordance_of
    rows = []
    spark = scored.sparkSession
    for m in ("rf", "gbm", "glm", "nn", "ensemble"):
        r = scored.agg(safe_div(F.covar_samp("actual", m), F.stddev_samp("actual") * F.stddev_samp(m))).first()[0]
        c = adjacent_concordance_of(scored.select(*order, F.col("actual").alias("y"), F.col(m).alias("p")),
                                    list(order)).first()
        rows.append((m, r, c["concordance"]))
    return spark.createDataFrame(rows, "model string, pearson double, concordance double")


def holdout_model_report(frame: DataFrame) -> DataFrame:
    """Correlation of clamped held-out predictions with actual points, per count or tree model."""
    spark = frame.sparkSession
    results = {"negbin_fixed_theta": negbin_fixed_theta(frame), "regression_tree": regression_tree(frame),
               "model_tree": model_tree(frame), "random_forest": random_forest(frame)}
    rows = []
    for name, df in results.items():
        p = clamp_negative(F.col("prediction"))
        ok = df.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
        r = ok.agg(F.count(F.lit(1)).alias("n"),
                   safe_div(F.covar_samp("actual", p), F.stddev_samp("actual") * F.stddev_samp(p)).alias("r")).first()
        rows.append((name, int(r["n"]), r["r"]))
    return spark.createDataFrame(rows, "model string, n bigint, pearson double")


def cross_validate_tree(frame: DataFrame, k: int = 5) -> DataFrame:
    """Error, depth and leaf count per fold of a tree grown and pruned on the other folds."""
    folds = _stored(exploration.modulo_folds(frame, k), frame)

    def score(f: int) -> tuple:
        grown, tree = _pruned_tree(folds.where(F.col("fold") != f))
        miss = trees.by_leaf(tree.prediction) - F.col("fantasypoints")
        r = grown.transform(folds.where(F.col("fold") == f)).agg(F.count(F.lit(1)), F.avg(miss ** 2)).first()
        return f, int(r[0]), r[1], max(tree.depth.values()), tree.splits + 1

    return frame.sparkSession.createDataFrame(in_parallel([lambda f=f: score(f) for f in range(k)]),
                                              "fold int, rows bigint, mse double, depth int, leaves int")


# Local regression -----------------------------------------------------------------------------------

LOESS_FEATURES = ["rollingpa_10", "rollinghits_10", "woba10", "iso10"]


LOESS_BLOCK = 1024  # held-out points whose coordinates one broadcast (and the Spark driver) holds at a time


def local_regression(frame: DataFrame, span: float = 0.75, bins: int = 2048, block: int = LOESS_BLOCK) -> DataFrame:
    """Local-linear tricube-weighted fit at each held-out row over its nearest ``span`` of training rows.

    Held-out rows are numbered in Spark and handled in blocks of at most
    ``block`` points, so only one block's scaled coordinates are ever
    broadcast, whatever the size of the held-out day. Per block, pass one
    sums per-task distance histograms by point and reads each point's
    neighbourhood radius off a running sum of its histogram; pass two sums
    each point's tricube-weighted Gram matrix, and a grouped pandas function
    solves every point's local system. No pairs are shuffled and no
    prediction passes through the driver.
    """
    import pandas as pd

    train, test = _split(frame)
    sd = train.agg(*[F.stddev_samp(c).alias(c) for c in LOESS_FEATURES]).first()
    scale = np.array([sd[c] if sd[c] else 1.0 for c in LOESS_FEATURES])
    tr = train.select(*LOESS_FEATURES, "fantasypoints").dropna().persist(StorageLevel.MEMORY_AND_DISK)
    points = global_index(test.select(*KEY, "fantasypoints", *LOESS_FEATURES), KEY, "__i")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    stats = tr.agg(F.count(F.lit(1)).alias("n"),
                   *[(F.max(c) - F.min(c)).alias(c) for c in LOESS_FEATURES]).first()
    tstats = points.agg(F.count(F.lit(1)).alias("m"),
                        *[(F.max(c) - F.min(c)).alias(c) for c in LOESS_FEATURES]).first()
    n, m = stats["n"], tstats["m"]
    if m == 0 or n == 0:
        return _test_rows(test, "fantasypoints", F.lit(None).cast("double"))
    need = math.ceil(span * n)
    spans = np.array([stats[c] or 0.0 for c in LOESS_FEATURES]) / scale
    test_spans = np.array([tstats[c] or 0.0 for c in LOESS_FEATURES]) / scale
    dmax = float(np.sqrt(((spans + test_spans) ** 2).sum())) + 1e-9
    d = len(LOESS_FEATURES)
    k = d + 2
    spark = frame.sparkSession

    def chunks(batches, size=512):
        for pdf in batches:
            for start in range(0, len(pdf), size):
                yield pdf.iloc[start:start + size]

    def block_predictions(first: int) -> DataFrame:
        pts = (points.where((F.col("__i") >= first) & (F.col("__i") < first + block))
               .select("__i", *LOESS_FEATURES).toPandas().sort_values("__i"))
        ids = pts["__i"].to_numpy(dtype=np.int64)
        bP = spark.sparkContext.broadcast(pts[LOESS_FEATURES].to_numpy(dtype=float) / scale)
        size = len(ids)

        def dist(pdf):
            X = pdf[LOESS_FEATURES].to_numpy(dtype=float) / scale
            return np.sqrt(((X[None, :, :] - bP.value[:, None, :]) ** 2).sum(axis=2))  # points x rows

        def hist(batches):
            acc = np.zeros(size * bins)
            for pdf in chunks(batches):
                cell = np.minimum((dist(pdf) / dmax * bins).astype(np.int64), bins - 1)
                acc += np.bincount((cell + np.arange(size)[:, None] * bins).ravel(), minlength=size * bins)
            hit = np.nonzero(acc)[0]
            yield pd.DataFrame({"i": ids[hit // bins], "b": hit % bins, "c": acc[hit]})

        counts = tr.mapInPandas(hist, "i long, b long, c double").groupBy("i", "b").agg(F.sum("c").alias("c"))
        upto = F.sum("c").over(Window.partitionBy("i").orderBy("b").rowsBetween(Window.unboundedPreceding, 0))
        reach = (counts.withColumn("upto", upto)
                 .groupBy("i").agg(F.min(F.when(F.col("upto") >= need, F.col("b"))).alias("b")).toPandas())
        radius = np.full(size, dmax)
        radius[reach["i"].to_numpy() - first] = (reach["b"].fillna(bins - 1).to_numpy() + 1) * dmax / bins
        bR = spark.sparkContext.broadcast(radius)

        def grams(batches):
            acc = np.zeros((size, k * k))
            for pdf in chunks(batches):
                X = pdf[LOESS_FEATURES].to_numpy(dtype=float) / scale
                A = np.column_stack([np.ones(len(X)), X, pdf["fantasypoints"].to_numpy(dtype=float)])
                W = (1 - np.clip(dist(pdf) / bR.value[:, None], 0, 1) ** 3) ** 3
                acc += W @ (A[:, :, None] * A[:, None, :]).reshape(len(X), k * k)
            # Re-centre each Gram on its point: columns become [1, X - p, y].
            T = np.tile(np.eye(k), (size, 1, 1))
            T[:, 1:1 + d, 0] = -bP.value
            G = np.einsum("pab,pbc,pdc->pad", T, acc.reshape(size, k, k), T)
            yield pd.DataFrame({"i": np.repeat(ids, k * k), "j": np.tile(np.arange(k * k), size),
                                "v": G.reshape(size, -1).ravel()})

        return tr.mapInPandas(grams, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))

    def solve(pdf):
        G = np.zeros(k * k)
        G[pdf["j"].to_numpy()] = pdf["v"].to_numpy()
        beta, _, _ = linalg.solve_gram(G.reshape(k, k))
        return pd.DataFrame({"i": [int(pdf["i"].iloc[0])], "prediction": [float(np.nan_to_num(beta)[0])]})

    blocks = [block_predictions(first) for first in range(0, m, block)]
    sums = blocks[0]
    for more in blocks[1:]:
        sums = sums.unionByName(more)
    preds = sums.groupBy("i").applyInPandas(solve, "i long, prediction double")
    out = points.join(preds, points["__i"] == preds["i"], "left")
    return out.select(*KEY, F.col("fantasypoints").cast("double").alias("actual"), "prediction")


# GLM diagnostics ------------------------------------------------------------------------------------

def glm_diagnostics(frame: DataFrame) -> DataFrame:
    """Link, residual autocorrelation, independence and link linearity of the Poisson GLM."""
    spark = frame.sparkSession
    cols = [F.col(c) for c in COUNT_FEATURES]
    res = models.glm(frame, COUNT_FEATURES, cols, F.col("fantasypoints"), "poisson")
    eta = linalg.linear_score(res["beta"], cols)
    mu = F.exp(eta)
    scored = frame.withColumns({"eta": eta, "e": (F.col("fantasypoints") - mu) / F.sqrt(mu)})
    lagged = with_global_lags(scored.select("bat_id", "game_key", "game_id", "e"),
                              ["bat_id", "game_key", "game_id"], ["e"], 1)
    s = lagged.agg(F.sum((F.col("e") - F.col("e_lag1")) ** 2).alias("dd"), F.sum(F.col("e") ** 2).alias("ee"),
                   F.corr("e", "e_lag1").alias("r1"), F.count("e_lag1").alias("n")).first()
    dw = s["dd"] / s["ee"] if s["ee"] else None
    n = s["n"] or 0
    q = n * (n + 2) * (s["r1"] ** 2) / max(n - 1, 1) if s["r1"] is not None else None
    sq = models.glm(frame.withColumn("eta2", eta * eta), [*COUNT_FEATURES, "eta2"],
                    [*cols, F.col("eta2")], F.col("fantasypoints"), "poisson")["table"]
    link_row = sq[sq["term"] == "eta2"].iloc[0]
    rows = [("link", None, None, "log"),
            ("durbin_watson", dw, None, None if dw is None else ("positive" if dw < 1.5 else
                                                                  "negative" if dw > 2.5 else "none")),
            ("ljung_box_lag1", q, None if q is None else linalg.chi2_sf(q, 1), None),
            ("link_linearity", link_row["t_value"], link_row["p_value"],
             None if link_row["p_value"] is None else ("nonlinear" if link_row["p_value"] <= 0.05 else "linear"))]
    rows = [(a, None if b is None else float(b), None if c is None else float(c), d) for a, b, c, d in rows]
    return spark.createDataFrame(rows, "check string, statistic double, p_value double, verdict string")


# Jobs ---------------------------------------------------------------------------------------------

def ols_fit_job(spark, data_dir):
    return ols_fit(_frame(spark, data_dir))[0]


def ols_predictions_job(spark, data_dir):
    return ols_predictions(_frame(spark, data_dir))


def logistic_fit_job(spark, data_dir):
    return logistic_fit(_frame(spark, data_dir))[0]


def logistic_predictions_job(spark, data_dir):
    return logistic_predictions(_frame(spark, data_dir))


def logistic_glm_job(spark, data_dir):
    return logistic_glm(_frame(spark, data_dir))


def penalized_logistic_job(spark, data_dir):
    return penalized_logistic(_frame(spark, data_dir))


def multinomial_logistic_job(spark, data_dir):
    return multinomial_logistic(_frame(spark, data_dir))


def poisson_glm_job(spark, data_dir):
    return poisson_glm(_frame(spark, data_dir))


def exponential_glm_job(spark, data_dir):
    return exponential_glm(_frame(spark, data_dir))


def gaussian_glm_job(spark, data_dir):
    return gaussian_glm(_frame(spark, data_dir))


def negbin_fixed_theta_job(spark, data_dir):
    return negbin_fixed_theta(_frame(spark, data_dir))


def negbin_fit_job(spark, data_dir):
    return negbin_fit(_frame(spark, data_dir))


def regression_tree_job(spark, data_dir):
    return regression_tree(_frame(spark, data_dir))


def model_tree_job(spark, data_dir):
    return model_tree(_frame(spark, data_dir))


def local_regression_job(spark, data_dir):
    return local_regression(_frame(spark, data_dir))


def random_forest_job(spark, data_dir):
    return random_forest(_frame(spark, data_dir))


def boosted_classifier_job(spark, data_dir):
    return boosted_classifier(_frame(spark, data_dir))


def boosted_regressor_job(spark, data_dir):
    return boosted_regressor(_frame(spark, data_dir))


def neural_net_job(spark, data_dir):
    return neural_net(_frame(spark, data_dir))


def out_of_fold_predictions_job(spark, data_dir):
    return out_of_fold_predictions(_frame(spark, data_dir))


def stacked_ensemble_job(spark, data_dir):
    return stacked_ensemble(_frame(spark, data_dir))


def holdout_model_report_job(spark, data_dir):
    return holdout_model_report(_frame(spark, data_dir))


def cross_validate_tree_job(spark, data_dir):
    return cross_validate_tree(_frame(spark, data_dir))


def tree_complexity_table_job(spark, data_dir):
    return tree_complexity_table(batting.matchup_game_dataset_job(spark, data_dir))


def glm_diagnostics_job(spark, data_dir):
    return glm_diagnostics(_frame(spark, data_dir))
