"""Season build (SQL path): the per-play ``at_bat_level`` table, its reduction
to ``game_matchup_level`` and the ``stolen_bases`` table.

This path scores and accumulates differently from the feature path on
purpose: plays are taken as delivered, in-game counters share a value across
an inning (RANGE frame over ``inn_ct``), season counters run in ``game_id``
text order, and the matchup reduction keeps the best single play's points.

All seasons are one plan; ``build_seasons`` replaces the chosen
seasons in partitioned tables, so a reload is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions import codes, scoring
from dugout.functions.scalars import game_date, is_set, safe_div
from dugout.operators.ordered import blocked_running
from dugout.sources import sinks, tables

GAME_CONTEXT = tables.GAME_CONTEXT
PLAY_COLUMNS = ["seq_events", "year_id", "game_id", "bat_id", "pa_ball_ct", "pa_swingmiss_strike_ct", "bat_home_id",
                "bat_fate_id", "event_cd", "rbi_ct", "event_tx", "bat_lineup_id", "base1_run_id", "base2_run_id",
                "base3_run_id", "run1_sb_fl", "run2_sb_fl", "run3_sb_fl", "ab_fl", "pr_run1_fl", "pr_run2_fl",
                "pr_run3_fl", "inn_ct", "away_score_ct", "home_score_ct", "home_team_id", "bat_hand_cd",
                "pit_hand_cd", "pit_id"]


def _plays_with_context(plays: DataFrame, games: DataFrame, repeats: bool = True) -> DataFrame:
    """Plays left-joined to their game's context, co-located by game.

    Without ``repeats``, plays alike in all columns but the notation ``event_tx`` (delivered again, or re-issued with
    a correction) count once.
    """
    if repeats:
        located = plays.select(*PLAY_COLUMNS).repartition("year_id", "game_id")
    else:
        located = plays.repartition("year_id", "game_id").dropDuplicates(
            [c for c in plays.columns if c != "event_tx"]).select(*PLAY_COLUMNS)
    context = games.select("year_id", "game_id", *GAME_CONTEXT)
    joined = located.join(context, ["year_id", "game_id"], "left")
    flags = scoring.event_flags()
    return joined.withColumns({f"f_{k}": v for k, v in flags.items()})


def _decimal_points(c):
    return c.cast("decimal(5,2)")


def at_bat_level(plays: DataFrame, games: DataFrame, with_season: bool = True, repeats: bool = True) -> DataFrame:
    """One row per play with game and season running counters and points; ``repeats`` counts plays as delivered."""
    df = _plays_with_context(plays, games, repeats)
    w_game = Window.partitionBy("bat_id", "year_id", "game_id").orderBy("inn_ct")
    game = {f"game_{c}": F.sum(f"f_{c}").over(w_game).cast("int") for c in scoring.COUNTERS}
    df = df.withColumns(game)
    df = df.withColumn("game_ba", F.round(safe_div(F.col("game_hits"), F.col("game_ab")), 4).cast("decimal(5,4)"))
    if with_season:
        values = {f"season_{c}": F.col(f"f_{c}") for c in scoring.COUNTERS}
        # Blocks are games; the home-team prefix of the game id is monotone in this text order.
        df = blocked_running(df, values, partition_by=["bat_id", "year_id"], block_by=["year_id", "game_id"],
                             block_order=["game_id"], row_order=["inn_ct"], peers=True,
                             coarse=F.substring(F.col("game_id"), 1, 3))
        df = df.withColumns({n: F.col(n).cast("int") for n in values})
        df = df.withColumn("season_ba", F.round(safe_div(F.col("season_hits"), F.col("season_ab")), 4)
                           .cast("decimal(5,4)"))
    points = df.withColumns({
        "game_date": game_date("game_id"),
        "hit_fl": F.col("f_hits"),
        "pitching_points": _decimal_points(scoring.pitching_points()),
        "batting_points": _decimal_points(scoring.batting_points(scoring.SEASON_BUILD_RULES)),
        "matchup_in": scoring.matchup_code(),
    })
    season_cols = ([f"season_{c}" for c in scoring.COUNTERS] + ["season_ba"]) if with_season else []
    return points.select(
        "seq_events", "year_id", "game_id", "game_date", *[c for c in PLAY_COLUMNS if c not in
                                                          ("seq_events", "year_id", "game_id")],
        *GAME_CONTEXT, *game.keys(), "game_ba", *season_cols, "hit_fl", "pitching_points", "batting_points",
        "matchup_in")


def game_matchup_level(at_bats: DataFrame) -> DataFrame:
    """Reduce at-bat rows to one per season, game, batter and hand pair.

    RBI are summed; every other column is the group maximum, so points are
    the best single play's value and counters are the running value at the
    group's last inning (including plays against the other pitcher hand).
    """
    keys = ["year_id", "game_id", "game_date", "bat_hand_cd", "pit_hand_cd", "bat_id"]
    out = at_bats.groupBy(*keys).agg(
        F.max("bat_home_id").alias("bat_home_id"),
        F.sum("rbi_ct").cast("bigint").alias("rbi_ct"),
        *[F.max(c).alias(c) for c in ["bat_lineup_id", "away_score_ct", "home_score_ct", "home_team_id",
                                      *GAME_CONTEXT]],
        *[F.max(f"game_{c}").alias(f"game_{c}") for c in scoring.COUNTERS],
        F.max("pitching_points").alias("pitching_points"),
        F.max("batting_points").alias("batting_points"))
    return out.select("year_id", "game_id", "game_date", "bat_hand_cd", "pit_hand_cd", "bat_id", "bat_home_id",
                      "rbi_ct", "bat_lineup_id", "away_score_ct", "home_score_ct", "home_team_id",
                      "temp_park_ct", "wind_direction_park_cd", "wind_speed_park_ct", "precip_park_cd",
                      "sky_park_cd", "win_pit_id", "park_id", "daynight_park_cd",
                      *[f"game_{c}" for c in scoring.COUNTERS], "pitching_points", "batting_points")


def steal_candidates(plays: DataFrame) -> DataFrame:
    """Two candidate runners per stolen-base play, made distinct as a SQL UNION would.

    First candidate: flags 1&2 or 1&3 credit the first-base runner, 2&3 the
    second, a lone flag 1 or 2 that runner, anything else the third-base
    runner. Second candidate: 1&2 the second-base runner, 1&3 and 2&3 the
    third, lone flags as before, else the third. Identical steals in one game
    collapse, as the source's UNION does.
    """
    f1, f2, f3 = is_set("run1_sb_fl"), is_set("run2_sb_fl"), is_set("run3_sb_fl")
    b1, b2, b3 = F.col("base1_run_id"), F.col("base2_run_id"), F.col("base3_run_id")
    first = (F.when(f1 & f2, b1).when(f1 & f3, b1).when(f2 & f3, b2)
             .when(f1, b1).when(f2, b2).otherwise(b3))
    second = (F.when(f1 & f2, b2).when(f1 & f3, b3).when(f2 & f3, b3)
              .when(f1, b1).when(f2, b2).otherwise(b3))
    steals = (plays.where(F.col("event_cd") == codes.EVENT_STOLEN_BASE)
              .select("game_id", "run1_sb_fl", "run2_sb_fl", "run3_sb_fl", "base1_run_id", "base2_run_id",
                      "base3_run_id", "pit_hand_cd", F.array(first, second).alias("cands")))
    return (steals.select("*", F.explode("cands").alias("base_stl_id")).drop("cands")
            .distinct().where(F.col("base_stl_id").isNotNull()))


def stolen_bases(plays: DataFrame) -> DataFrame:
    """Stolen-base points per game, runner and pitcher hand (3 per distinct candidate)."""
    cands = steal_candidates(plays.where(F.col("event_cd") == codes.EVENT_STOLEN_BASE))
    out = cands.groupBy("game_id", "base_stl_id", "pit_hand_cd").agg(
        (F.count(F.lit(1)) * 3).cast("bigint").alias("stolen_base_points"))
    return out.select("game_id", game_date("game_id").alias("game_date"), "base_stl_id",
                      F.lit(1).alias("stolen_base_fl"), "pit_hand_cd", "stolen_base_points")


def build_seasons(spark: SparkSession, data_dir: str, out_dir: str, years: list[int] | None = None) -> dict[str, str]:
    """Build all three season tables for ``years`` (all when None) and replace them in ``out_dir``.

    Every table is partitioned by ``year_id``; each chosen season is replaced
    whole, and a chosen season with no rows is emptied.
    """
    plays = tables.read_plays(spark, data_dir)
    games = tables.read_games(spark, data_dir)
    if years is not None:
        plays = plays.where(F.col("year_id").isin(list(years)))
        games = games.where(F.col("year_id").isin(list(years)))
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("at_bat_level", "game_matchup_level", "stolen_bases")}
    sinks.replace_seasons(at_bat_level(plays, games), paths["at_bat_level"], years, season_col="year_id")
    matchups = game_matchup_level(at_bat_level(plays, games, with_season=False, repeats=False))
    sinks.replace_seasons(matchups, paths["game_matchup_level"], years, season_col="year_id")
    steals = stolen_bases(plays).withColumn("year_id", F.year("game_date"))
    sinks.replace_seasons(steals, paths["stolen_bases"], years, season_col="year_id")
    return paths


def at_bat_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_bat_level(tables.read_plays(spark, data_dir), tables.read_games(spark, data_dir))


def game_matchup_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    abl = at_bat_level(tables.read_plays(spark, data_dir), tables.read_games(spark, data_dir), with_season=False,
                       repeats=False)
    return game_matchup_level(abl)


def stolen_bases_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stolen_bases(tables.read_plays(spark, data_dir))
