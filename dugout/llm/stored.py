"""Results stored on the way, for operators that use them several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dugout.session import shared_work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame as a compressed table in the cluster's shared folder, which lost executors do not take with them."""
    path = shared_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
