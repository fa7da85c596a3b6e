"""Readers for the input tables.

Each table is a Parquet dataset ``{data_dir}/{name}.parquet``. Readers return
lazy DataFrames; callers select the columns they need so the scan reads only
those (column pruning) and their filters reach the Parquet reader (predicate
pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAYS = "plays"
GAMES = "games"
PITCHES = "pitches"
PLAYER_REGISTER = "player_register"
SLATE_PAGES = "slate_pages"

# Game context columns the play-level jobs attach from ``games``.
GAME_CONTEXT = ["temp_park_ct", "wind_direction_park_cd", "wind_speed_park_ct", "precip_park_cd",
                "sky_park_cd", "win_pit_id", "park_id", "daynight_park_cd"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYS)


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GAMES)


def read_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PITCHES)


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYER_REGISTER)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SLATE_PAGES)


def read_sql(spark: SparkSession, url: str, query: str, properties: dict | None = None,
             partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
             partitions: int = 8) -> DataFrame:
    """Any SQL query of a JDBC database as a DataFrame, split into range reads when a column is given."""
    reader = spark.read.format("jdbc").option("url", url)
    if partition_column:
        # Range splitting needs the query as a table expression.
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def union_seasons(frames: list[DataFrame]) -> DataFrame:
    """Stack per-season frames by column name, filling absent columns with NULL."""
    if not frames:
        raise ValueError("no frames to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
