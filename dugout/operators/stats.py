"""Summary statistics and chart data computed as aggregates.

Every statistic is one or a few aggregate passes whose partial results are
combined across tasks; only the final small tables reach the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.scalars import safe_div
from dugout.operators.ordered import value_positions


def _pair_exprs(a: str, b: str, i: int) -> list[Column]:
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    return [F.count(xb).alias(f"n{i}"), F.covar_samp(xb, yb).alias(f"c{i}"),
            F.stddev_samp(xb).alias(f"sx{i}"), F.stddev_samp(yb).alias(f"sy{i}")]


def pearson_pairs(df: DataFrame, cols: list[str], name: str = "pearson") -> DataFrame:
    """Pearson correlation of every unordered pair (a before b), pairwise-complete rows.

    A constant column or fewer than two rows gives NULL, not an error.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    stats = df.agg(*[e for i, (a, b) in enumerate(pairs) for e in _pair_exprs(a, b, i)])
    rows = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{i}").cast("bigint").alias("n"),
                     safe_div(F.col(f"c{i}"), F.col(f"sx{i}") * F.col(f"sy{i}")).alias(name))
            for i, (a, b) in enumerate(pairs)]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def average_ranks(df: DataFrame, key_cols: list[str], cols: list[str]) -> DataFrame:
    """Replace each column by its average rank among that column's non-null values.

    Works on a long form (row key, variable, value): distinct values are
    counted and ordered, each takes the mean position of its rows, and a pivot
    brings the ranks back to one row per key.
    """
    long = df.select(*key_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("var"), F.col(c).cast("double").alias("val")) for c in cols])).alias("kv"))
    long = long.select(*key_cols, "kv.var", "kv.val").where(F.col("val").isNotNull())
    ties = value_positions(long, ["var", "val"]).select("var", "val", (F.col("first") + (F.col("cnt") + 1) / 2).alias("rank"))
    ranked = long.join(ties, ["var", "val"], "inner")
    wide = ranked.groupBy(*key_cols).pivot("var", cols).agg(F.first("rank"))
    return wide


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram with empty bins included: bin, lower, upper, count, density.

    Bin k covers [m + k w, m + (k+1) w); the last bin also holds the maximum.
    A constant column puts every value in bin 0 with NULL width and density.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lim = vals.agg(F.min("x").alias("__lo"), F.max("x").alias("__hi"), F.count(F.lit(1)).alias("n"))
    width = (F.col("__hi") - F.col("__lo")) / bins
    b = F.when(F.col("__hi") == F.col("__lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("__lo")) / width), F.lit(bins - 1))).cast("int")
    counts = vals.crossJoin(F.broadcast(lim)).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(lim))
    w = F.when(F.col("__hi") != F.col("__lo"), width)
    out = grid.join(counts, "bin", "left").select(
        "bin", (F.col("__lo") + F.col("bin") * F.coalesce(w, F.lit(0.0))).alias("lower"),
        F.when(w.isNotNull(), F.col("__lo") + (F.col("bin") + 1) * w).otherwise(F.col("__hi")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        safe_div(F.coalesce(F.col("count"), F.lit(0)), F.col("n") * w).alias("density"))
    return out.where(F.col("n") > 0)


def smooth_trend(df: DataFrame, x_cols: list[str], y: str, points: int = 20, reach: float = 0.2, bins: int = 1024) -> DataFrame:
    """Smoothed trend of y against each x: a local-linear fit at evenly spaced points.

    Each fit weighs the rows within ``reach`` of the feature's range by the tricube of their distance. Rows enter through
    sums over ``bins`` narrow bins, so they are read once for all points and features, and only the distance is rounded.
    ``rows`` is the summed weight behind a point. A feature with one value has one point.
    """
    long = df.select(F.col(y).cast("double").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in x_cols])).alias("kv"))
    long = long.select("y", "kv.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    limits = long.groupBy("feature").agg(F.min("x").alias("lo"), (F.max("x") - F.min("x")).alias("range"))
    u = F.coalesce(F.try_divide(F.col("x") - F.col("lo"), F.col("range")), F.lit(0.0))
    # One row per feature.
    sums = (long.join(F.broadcast(limits), "feature").withColumn("u", u)
            .groupBy("feature", "lo", "range", F.floor(F.col("u") * bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("u").alias("u"), F.sum("y").alias("y"),
                 F.sum(F.col("u") ** 2).alias("uu"), F.sum(F.col("u") * F.col("y")).alias("uy")))
    last = F.when(F.col("range") > 0, points - 1).otherwise(0)
    near = sums.withColumn("point", F.explode(F.sequence(F.lit(0), last))).withColumn("at", F.col("point") / (points - 1))
    distance = F.abs(F.col("u") / F.col("n") - F.col("at")) / reach
    w = F.pow(1 - F.pow(distance, 3), 3)
    n, at = F.col("n"), F.col("at")
    moments = {"s0": n, "s1": F.col("u") - at * n, "s2": F.col("uu") - 2 * at * F.col("u") + at * at * n,
               "t0": F.col("y"), "t1": F.col("uy") - at * F.col("y")}
    fits = near.where(distance < 1).groupBy("feature", "lo", "range", "at").agg(*[F.sum(w * v).alias(k) for k, v in moments.items()])
    s0, s1, s2, t0, t1 = (F.col(k) for k in moments)
    spread = s0 * s2 - s1 * s1
    line = F.when(spread > 1e-9 * s0 * s0, (s2 * t0 - s1 * t1) / spread).otherwise(t0 / s0)
    return fits.select("feature", (F.col("lo") + at * F.col("range")).alias("x"), line.alias("trend"), s0.alias("rows"))
