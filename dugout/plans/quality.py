"""Input validation jobs and the player id lookup built from the raw register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import shared_work_dir
from dugout.sources import sinks, tables
from dugout.sources.validation import key_violations

PLAY_KEY = ["year_id", "game_id", "seq_events"]
PITCH_KEY = ["game_pk", "at_bat_number", "pitch_number"]


def play_key_violations(plays: DataFrame) -> DataFrame:
    """Play keys that repeat or have a NULL part: exact repeats, conflicts, NULL keys."""
    v = key_violations(plays, PLAY_KEY)
    kind = (F.when(F.col("null_key"), F.lit("null_key"))
            .when(F.col("distinct_rows") > 1, F.lit("conflict"))
            .otherwise(F.lit("exact_repeat")))
    return v.select(*PLAY_KEY, "rows", "distinct_rows", kind.alias("kind"))


def pitch_key_violations(pitches: DataFrame) -> DataFrame:
    """Pitch keys that repeat or have a NULL part; re-deliveries differ only in ``landed_at``."""
    v = key_violations(pitches, PITCH_KEY, ignore=["landed_at"])
    kind = (F.when(F.col("null_key"), F.lit("null_key"))
            .when(F.col("distinct_values") == 1, F.lit("redelivered"))
            .otherwise(F.lit("conflict")))
    return v.select(*PITCH_KEY, "rows", "distinct_rows", "distinct_values", kind.alias("kind"))


def player_id_lookup(register: DataFrame) -> DataFrame:
    """One row per tracking id with its play id and lineup-page id.

    An id system whose non-null values disagree for one tracking id gives
    NULL and counts as a conflict; surnames and other columns are ignored.
    """
    def single(c: str):
        return F.when(F.count_distinct(c) == 1, F.max(c))

    out = register.where(F.col("key_mlbam").isNotNull()).groupBy("key_mlbam").agg(
        single("key_retro").alias("key_retro"),
        single("key_bbref").alias("key_bbref"),
        F.count(F.lit(1)).cast("bigint").alias("register_rows"),
        ((F.count_distinct("key_retro") > 1).cast("int")
         + (F.count_distinct("key_bbref") > 1).cast("int")).alias("conflicts"))
    return out.select(F.col("key_mlbam").cast("bigint").alias("key_mlbam"), "key_retro", "key_bbref",
                      "register_rows", "conflicts")


def play_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_key_violations(tables.read_plays(spark, data_dir))


def pitch_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitch_key_violations(tables.read_pitches(spark, data_dir))


def player_id_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_id_lookup(tables.read_register(spark, data_dir))


def known_temperature_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all games by season, delete those of unknown temperature (0) from the stored table and read the rest."""
    games, path = tables.read_games(spark, data_dir), shared_work_dir(spark, "games")
    games.write.partitionBy("year_id").parquet(path)
    sinks.delete_stored_rows(spark, path, F.col("temp_park_ct") == 0)
    return spark.read.schema(games.schema).parquet(path).select(*games.columns)
