"""Spark session settings the jobs are tuned for, and shared work folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Settings the plans rely on for good physical plans; none is needed for
# correct results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "dugout",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; without ``shuffle_partitions`` the cluster's stay."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the checkpoint folder
    set on the context). A session on one machine may do without and uses the
    warehouse folder; on a cluster a missing setting is an error, since
    executors could not see each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    base = base.rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage and continue from the stored copy.

    Iterative fits and fold loops reuse one frame many times; a stored copy
    keeps their plans short (a long lineage is re-analysed on every join and
    union) and survives lost executors. The copy is a reliable checkpoint in
    the cluster's checkpoint folder (``spark.checkpoint.dir``); without one, a
    Parquet table under ``shared_work_dir``.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            sc.setCheckpointDir(base)
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = shared_work_dir(spark, "stored-frame")
    df.write.parquet(path)
    return spark.read.parquet(path)


def in_parallel(tasks: list[Callable[[], T]], workers: int = 5) -> list[T]:
    """Run independent fits concurrently and return their results in order.

    Each task submits its own Spark jobs; the scheduler interleaves them, so
    many small iterative fits (folds, base learners) do not wait on each
    other's job latency. This is what ``CrossValidator(parallelism=...)`` does.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
