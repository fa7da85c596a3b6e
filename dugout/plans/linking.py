"""Links between play-by-play and pitch tracking: plate appearances and missing player ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions import codes, scoring
from dugout.plans.quality import player_id_lookup
from dugout.plans.tracking import distinct_pitches, game_numbers
from dugout.sources import tables

BATTER_GAME = ["game_id", "bat_id"]


def _is_appearance() -> Column:
    """A play that ends a plate appearance; NULL values never count."""
    walks = (codes.EVENT_WALK, codes.EVENT_INTENTIONAL_WALK, codes.EVENT_HIT_BY_PITCH)
    return F.coalesce(F.col("ab_fl") == "T", F.lit(False)) | F.coalesce(F.col("event_cd").isin(*walks), F.lit(False))


def _play_ids(register: DataFrame) -> DataFrame:
    return player_id_lookup(register).where("key_retro IS NOT NULL").select("key_mlbam", "key_retro")


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """Add a batter's appearance number in the game and the count of them."""
    game = Window.partitionBy(*BATTER_GAME)
    return rows.withColumns({"number": F.row_number().over(game.orderBy(order)), "appearances": F.count(F.lit(1)).over(game)})


def played_appearances(plays: DataFrame) -> DataFrame:
    """Scored plate appearances, numbered within a batter's game.

    ``clash`` marks the games of batters with a play whose number another play
    shares. Plays alike in all but ``event_tx`` count once. Plays move once, by game.
    """
    once = plays.drop("event_tx").repartition("game_id").distinct()
    shared = F.count(F.lit(1)).over(Window.partitionBy("game_id", "seq_events")) > 1
    marked = once.withColumn("shared", shared).withColumn("clash", F.max("shared").over(Window.partitionBy(*BATTER_GAME)))
    points = scoring.batting_points(scoring.FEATURE_RULES, rbi_ct=F.coalesce("rbi_ct", F.lit(0)))
    return _numbered(marked.where(_is_appearance()).select(*BATTER_GAME, "year_id", "seq_events", "event_cd", "clash",
                                                           points.alias("fantasypoints")), "seq_events")


def tracked_appearances(pitches: DataFrame, register: DataFrame) -> DataFrame:
    """Tracked plate appearances of batters with a play id, numbered within a batter's game."""
    once = distinct_pitches(pitches)
    contact = {"launch_speed": "launch_speed", "launch_angle": "launch_angle", "xwoba": "estimated_woba_using_speedangle"}
    per_id = once.groupBy("game_pk", "batter", "at_bat_number").agg(
        F.count(F.lit(1)).alias("pitches"), *[F.max(F.when(F.col("type") == "X", F.col(c))).alias(n) for n, c in contact.items()])
    named = (per_id.join(game_numbers(once), "game_pk")
             .join(_play_ids(register).toDF("batter", "bat_id"), "batter"))
    # Two tracking ids may belong to one player.
    rows = named.groupBy(*BATTER_GAME, "at_bat_number").agg(F.sum("pitches").alias("pitches"), *[F.max(c).alias(c) for c in contact])
    return _numbered(rows, "at_bat_number")


def linked_plate_appearances(plays: DataFrame, pitches: DataFrame, register: DataFrame) -> DataFrame:
    """Pitches and contact of every tracked plate appearance beside its outcome and points.

    A batter's appearances in a game are linked in order. The game is left out
    if the sources count differently or play numbers clash; see ``unlinked_batter_games``.
    """
    return (played_appearances(plays).where(~F.col("clash"))
            .join(tracked_appearances(pitches, register), [*BATTER_GAME, "number", "appearances"])
            .select("game_id", "seq_events", "at_bat_number", "bat_id", "event_cd", "fantasypoints", "pitches",
                    "launch_speed", "launch_angle", "xwoba"))


def unlinked_batter_games(plays: DataFrame, pitches: DataFrame, register: DataFrame) -> DataFrame:
    """Batter-games without links, with both counts of plate appearances, from the first tracked season on.

    ``reason`` is ``clashing_plays``, ``plays_only``, ``tracking_only`` or ``counts_differ``.
    """
    first = pitches.agg(F.min("game_year").alias("first_year"))  # one row
    played = (played_appearances(plays).join(F.broadcast(first), F.col("year_id") >= F.col("first_year"))
              .groupBy(*BATTER_GAME).agg(F.count(F.lit(1)).alias("played"), F.max("clash").alias("clash")))
    tracked = tracked_appearances(pitches, register).groupBy(*BATTER_GAME).agg(F.count(F.lit(1)).alias("tracked"))
    reason = (F.when(F.col("tracked").isNull(), "plays_only").when(F.col("played").isNull(), "tracking_only")
              .when(F.col("clash"), "clashing_plays").when(F.col("played") != F.col("tracked"), "counts_differ"))
    return (played.join(tracked, BATTER_GAME, "full").select(*BATTER_GAME, "played", "tracked", reason.alias("reason"))
            .where("reason IS NOT NULL"))


def _outings(rows: DataFrame, batter: str, pitcher: str, number: str) -> DataFrame:
    """Plate appearances per player, game and role."""
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("player")) for r, c in (("bat", batter), ("pit", pitcher))])
    return (rows.select("game_id", number, F.inline(roles)).where("player IS NOT NULL").groupBy("player", "game_id", "role")
            .agg(F.count_distinct(number).alias("appearances")))


def player_id_recovery(plays: DataFrame, pitches: DataFrame, register: DataFrame) -> DataFrame:
    """Play ids of tracked players whom the register does not link, found by their games.

    A play id that the register gives to nobody fits an outing (a game in one
    role) with as many plate appearances. It is taken if it fits more than half
    of a player's outings and more than any other id does. An id that would go
    to several players goes to none.
    """
    ids = _play_ids(register)
    tracked = _outings(pitches.join(game_numbers(pitches), "game_pk"), "batter", "pitcher", "at_bat_number")
    tracked = tracked.join(ids, F.col("player") == F.col("key_mlbam"), "left_anti").withColumnRenamed("player", "player_id")
    played = _outings(plays.where(_is_appearance()), "bat_id", "pit_id", "seq_events")
    free = played.join(ids, F.col("player") == F.col("key_retro"), "left_anti").withColumnRenamed("player", "play_id")
    players = tracked.groupBy("player_id").agg(F.count(F.lit(1)).alias("outings"))
    fits = (tracked.join(free, ["game_id", "role", "appearances"]).groupBy("player_id", "play_id")
            .agg(F.count(F.lit(1)).alias("agreeing")))
    best = (fits.groupBy("player_id", "agreeing").agg(F.count(F.lit(1)).alias("ids"), F.min("play_id").alias("play_id"))
            .groupBy("player_id").agg(F.max(F.struct("agreeing", "ids", "play_id")).alias("best")).select("player_id", "best.*"))
    sure = best.join(players, "player_id").where((F.col("ids") == 1) & (2 * F.col("agreeing") > F.col("outings")))
    single = (sure.groupBy("play_id").agg(F.count(F.lit(1)).alias("claims"), F.min("player_id").alias("player_id"),
                                          F.min("agreeing").alias("agreeing")).where("claims = 1"))
    return players.join(single, "player_id", "left").select(F.col("player_id").cast("bigint").alias("player_id"), "outings",
                                                            "play_id", "agreeing")


# Jobs ------------------------------------------------------------------------------------------

def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.read_plays(spark, data_dir), tables.read_pitches(spark, data_dir), tables.read_register(spark, data_dir)


def linked_plate_appearances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked_plate_appearances(*_sources(spark, data_dir))


def unlinked_batter_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlinked_batter_games(*_sources(spark, data_dir))


def player_id_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_id_recovery(*_sources(spark, data_dir))
