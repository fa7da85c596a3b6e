"""The skew-safe ordered scans equal their single-window brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dugout.operators.ordered import blocked_running, global_index, value_positions, with_global_lags


def _skewed_rows(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # About a third of all rows belong to one key.
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randrange(40)}"
        block = f"g{rnd.randrange(60):02d}"
        rows.append((key, 2020, block, rnd.randrange(12), rnd.choice([0, 1, 1, 2, None])))
    return rows


def test_blocked_running_matches_one_window(spark):
    df = spark.createDataFrame(_skewed_rows(), "k string, y int, g string, s int, v int").repartition(7)
    got = blocked_running(df, {"run": F.col("v")}, partition_by=["k", "y"], block_by=["y", "g"],
                          block_order=["g"], row_order=["s"], peers=True)
    w = Window.partitionBy("k", "y").orderBy("g", "s")
    want = df.withColumn("run", F.sum("v").over(w))
    cols = ["k", "y", "g", "s", "v", "run"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_blocked_running_null_keys_and_partitioning_do_not_matter(spark):
    rows = [(None, 1, "a", 1, 1), (None, 1, "a", 2, 2), (None, 1, "b", 1, 3), ("x", 1, "b", 1, 4)]
    df = spark.createDataFrame(rows, "k string, y int, g string, s int, v int")
    for parts in (1, 3):
        got = blocked_running(df.repartition(parts), {"r": F.col("v")}, ["k", "y"], ["y", "g"], ["g"], ["s"])
        vals = sorted((r.k or "", r.g, r.s, r.r) for r in got.collect())
        assert vals == [("", "a", 1, 1), ("", "a", 2, 3), ("", "b", 1, 6), ("x", "b", 1, 4)]


def test_global_index_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x")).repartition(9)
    idx = global_index(df, ["x"], "pos", num_blocks=6)
    rows = idx.collect()
    assert sorted(r.pos for r in rows) == list(range(5000))
    assert all(r.pos == r.x for r in rows)


def test_global_lags_cross_chunk_boundaries(spark):
    df = spark.range(0, 500).select(F.col("id").alias("t"), (F.col("id") * F.col("id") % 97).alias("v"))
    got = with_global_lags(df, ["t"], ["v"], 3, chunk_rows=64).orderBy("t").collect()
    w = Window.orderBy("t")
    want = df.select("t", *[F.lag("v", k).over(w).alias(f"l{k}") for k in (1, 2, 3)]).orderBy("t").collect()
    assert [(r.v_lag1, r.v_lag2, r.v_lag3) for r in got] == [(r.l1, r.l2, r.l3) for r in want]


def test_coarse_buckets_max_min_and_descending_match_windows(spark):
    df = spark.createDataFrame(_skewed_rows(seed=4), "k string, y int, g string, s int, v int").repartition(5)
    df = df.dropDuplicates(["k", "y", "g", "s"])
    coarse = F.substring(F.col("g"), 1, 2)
    got = blocked_running(df, {"sm": F.col("v"), "mx": ("max", F.col("v")), "mn": ("min", F.col("v"))},
                          ["k", "y"], ["y", "g"], ["g"], ["s"], peers=False, coarse=coarse)
    w = Window.partitionBy("k", "y").orderBy("g", "s").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "y", "g", "s", F.sum("v").over(w).alias("sm"), F.max("v").over(w).alias("mx"),
                     F.min("v").over(w).alias("mn"))
    cols = ["k", "y", "g", "s", "sm", "mx", "mn"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    back = blocked_running(df, {"mn": ("min", F.col("v"))}, ["k", "y"], ["y", "g"], ["g"], ["s"], peers=False,
                           coarse=coarse, descending=True)
    wd = Window.partitionBy("k", "y").orderBy(F.col("g").desc(), F.col("s").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    want_d = df.select("k", "y", "g", "s", F.min("v").over(wd).alias("mn"))
    assert sorted(map(tuple, back.select("k", "y", "g", "s", "mn").collect()), key=str) == \
        sorted(map(tuple, want_d.collect()), key=str)


def test_sequence_windows_match_plain_windows_across_chunks(spark):
    from dugout.operators.ordered import sequence_windows
    df = spark.createDataFrame(_skewed_rows(seed=8), "k string, y int, g string, s int, v int")
    df = df.dropDuplicates(["k", "y", "g", "s"])

    def exprs(w):
        return {"r3": F.sum("v").over(w.rowsBetween(-3, -1)), "l2": F.lag("v", 2).over(w)}

    got = sequence_windows(df, ["k", "y"], ["y", "g"], ["g"], ["s"], exprs, lookback=3, chunk_rows=16,
                           coarse=F.substring(F.col("g"), 1, 2))
    w = Window.partitionBy("k", "y").orderBy("g", "s")
    want = df.select("k", "y", "g", "s", F.sum("v").over(w.rowsBetween(-3, -1)).alias("r3"),
                     F.lag("v", 2).over(w).alias("l2"))
    cols = ["k", "y", "g", "s", "r3", "l2"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_coarse_path_keeps_null_partition_keys(spark):
    rows = [(None, 1, "a1", 1, 1), (None, 1, "a2", 2, 2), (None, 1, "b1", 1, 3), ("x", 1, "b1", 1, 4)]
    df = spark.createDataFrame(rows, "k string, y int, g string, s int, v int")
    got = blocked_running(df, {"r": F.col("v")}, ["k", "y"], ["y", "g"], ["g"], ["s"],
                          coarse=F.substring("g", 1, 1))
    vals = sorted((r.k or "", r.g, r.r) for r in got.collect())
    assert vals == [("", "a1", 1), ("", "a2", 3), ("", "b1", 6), ("x", "b1", 4)]


def test_positions_are_exact_beyond_the_range_sample(spark):
    """Many rows with another column and heavy ties: range boundaries then differ between runs."""
    n = 400_000
    df = spark.range(n).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.xxhash64("id") % 1000).alias("x"),
                               F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    idx = global_index(df, ["x", "id"], "pos", num_blocks=16)
    r = idx.agg(F.count_distinct("pos").alias("d"), F.min("pos").alias("lo"), F.max("pos").alias("hi")).first()
    assert (r.d, r.lo, r.hi) == (n, 0, n - 1)
    assert idx.orderBy("pos").select("x", "id").limit(2000).collect() == df.orderBy("x", "id").select("x", "id").limit(2000).collect()


def test_value_positions_count_before_they_order(spark):
    df = spark.createDataFrame([(x,) for x in [2.0, 0.0, 0.0, 1.0, 0.0, 2.0, None]], "x double")
    rows = {r.x: (r.cnt, r.first) for r in value_positions(df, ["x"]).select("x", "cnt", "first").collect()}
    assert rows == {None: (1, 0), 0.0: (3, 1), 1.0: (1, 4), 2.0: (2, 5)}
