"""Incremental pitch-tracking load with Structured Streaming.

Pitch files land in a folder over time, late files included. The stream
picks up new files in the order in which they landed; each micro-batch

1. appends its rows to a landed-pitch archive partitioned by game date,
2. finds the game dates it touched, and
3. recomputes the batter-game and pitcher-game tables for exactly those
   dates from the archive and replaces those date partitions.

Whole dates are recomputed because the doubleheader number of a game id and
the distinct counts depend on all of a day's pitches. Re-delivered pitches
collapse in the recompute, a replayed micro-batch (after a failure or a
restart) only repeats work, and the checkpoint makes a restart continue
where the last run stopped. An exception in a batch stops the stream and is
raised to the caller.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.plans.tracking import tracking_batter_game, tracking_pitcher_game

PARTITIONS = ["year_id", "game_date"]


def table_paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"landed": f"{base}/landed_pitches", "batter": f"{base}/tracking_batter_game",
            "pitcher": f"{base}/tracking_pitcher_game"}


def _by(df: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt by ``columns``, so that a folder gets one file; a fixed number of tasks shares the many small files."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def _replace_dates(df: DataFrame, path: str) -> None:
    (_by(df, *PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def process_batch(batch: DataFrame, register: DataFrame, out_dir: str) -> None:
    """Archive one batch of landed pitches and rebuild the game dates it touches."""
    spark = batch.sparkSession
    paths = table_paths(out_dir)
    dates = [r["game_date"] for r in batch.select("game_date").distinct().collect()]
    if not dates:
        return
    _by(batch, "game_date").write.mode("append").partitionBy("game_date").parquet(paths["landed"])
    landed = spark.read.parquet(paths["landed"]).where(F.col("game_date").isin(dates))
    pitches = landed.select(*batch.columns)
    _replace_dates(tracking_batter_game(pitches, register), paths["batter"])
    _replace_dates(tracking_pitcher_game(pitches, register), paths["pitcher"])


def land_files(pitches: DataFrame, landed_dir: str) -> None:
    """Write pitches as landed files, one folder per landing day, for the load to read in landing order.

    A file stream takes files by their time of change. All days are written at once, so each file is then stamped with
    the day it landed. File systems that keep no such stamps hand files over in the order in which they were written.
    """
    spark = pitches.sparkSession
    (_by(pitches.withColumn("landed_day", F.to_date("landed_at")), "landed_day")
     .write.mode("append").partitionBy("landed_day").parquet(landed_dir))
    root = spark._jvm.org.apache.hadoop.fs.Path(landed_dir)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    for folder in fs.listStatus(root):
        day = folder.getPath().getName().removeprefix("landed_day=")
        if folder.isDirectory() and day[:1].isdigit():
            landed = int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp() * 1000)
            for file in fs.listStatus(folder.getPath()):
                fs.setTimes(file.getPath(), landed, -1)


def run_tracking_load(spark: SparkSession, landed_dir: str, schema: StructType, register: DataFrame,
                      out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> None:
    """Process every file now in ``landed_dir`` (an available-now trigger) and return.

    A micro-batch takes files in landing order up to a number of files or of bytes (one of the two). Every batch costs
    some seconds whatever it holds, so a long backlog of small daily files is best cut by bytes.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = reader.parquet(landed_dir)
    columns = [f.name for f in schema.fields if f.name != "landed_day"]
    query = (stream.select(*columns).writeStream
             .foreachBatch(lambda df, epoch: process_batch(df, register, out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"tracking load failed: {error}")


def read_tables(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The batter-game and pitcher-game tables as loaded so far."""
    paths = table_paths(out_dir)
    return spark.read.parquet(paths["batter"]), spark.read.parquet(paths["pitcher"])
