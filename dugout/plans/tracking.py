"""Pitch tracking: contact quality per batter-game and pitcher-game, daily feeds,
load summaries and the chart series of pitch velocities.

Pitches are de-duplicated (a re-delivered file repeats rows with a later
``landed_at``) after one exchange on ``game_pk``; both game-level tables then
group inside that partitioning. The game number of the play-style game id
comes from a small per-game table, and player ids from the register lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.scalars import play_team_code, safe_div
from dugout.operators.ordered import sequence_windows
from dugout.plans.batting import batter_game_facts_job
from dugout.plans.quality import player_id_lookup
from dugout.session import cut_lineage
from dugout.sources import tables


def _null_text() -> Column:
    return F.lit(None).cast("string")


def distinct_pitches(pitches: DataFrame) -> DataFrame:
    """Pitches once each, ignoring ``landed_at``, co-located by game."""
    return pitches.drop("landed_at").repartition("game_pk").distinct()


def _dec(c: Column, scale: int, precision: int = 5) -> Column:
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def _mean(c: Column | str) -> Column:
    """Average of decimals: exact, so it rounds half up at a tie and does not depend on the order of rows."""
    return F.avg((F.col(c) if isinstance(c, str) else c).cast("decimal(18,6)"))


def _contact(p: DataFrame) -> dict[str, Column]:
    """Per-pitch contact indicators; a NULL speed or angle never counts."""
    in_play = F.col("type") == "X"
    speed, angle = F.col("launch_speed"), F.col("launch_angle")

    def ind(cond: Column) -> Column:
        return F.when(F.coalesce(in_play & cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))

    return {
        "c_in_play": ind(F.lit(True)),
        "c_batted": ind(speed.isNotNull()),
        "c_barrel": ind((speed >= 98) & angle.between(26, 30)),
        "c_hard": ind(speed >= 95),
        "c_sweet": ind(angle.between(8, 32)),
    }


def _in_play(c: str) -> Column:
    return F.when(F.col("type") == "X", F.col(c))


def game_numbers(dp: DataFrame) -> DataFrame:
    """Play-style game id per ``game_pk``: home code, date, then 0 or the doubleheader rank."""
    per_game = dp.groupBy("game_pk").agg(F.min("home_team").alias("home_team"),
                                         F.min("game_date").alias("game_date"))
    per_game = per_game.withColumn("home_code", play_team_code("home_team"))
    w = Window.partitionBy("home_code", "game_date")
    rank = F.dense_rank().over(w.orderBy("game_pk"))
    many = F.min("game_pk").over(w) != F.max("game_pk").over(w)
    number = F.when(many, rank).otherwise(F.lit(0))
    return per_game.select("game_pk", F.concat(F.col("home_code"), F.date_format("game_date", "yyyyMMdd"),
                                               number.cast("string")).alias("game_id"))


def _lookup(register: DataFrame) -> DataFrame:
    return player_id_lookup(register).select("key_mlbam", "key_retro", "key_bbref")


def tracking_batter_game(pitches: DataFrame, register: DataFrame) -> DataFrame:
    """Contact quality per game and batter, for batters with a ball in play."""
    dp = distinct_pitches(pitches)
    c = dp.withColumns(_contact(dp))
    named = F.when(F.col("player_name").isNotNull(), F.struct("at_bat_number", "pitch_number"))
    agg = c.groupBy("game_pk", "batter").agg(
        F.min("game_date").alias("game_date"),
        F.count_distinct(F.when(F.col("pitch_number").isNotNull(), F.col("at_bat_number"))).alias("pa"),
        F.sum("c_in_play").alias("in_play"),
        F.sum("c_batted").alias("batted_balls"),
        _mean(_in_play("launch_speed")).alias("avg_ls"),
        F.max(_in_play("launch_speed")).alias("max_ls"),
        _mean(_in_play("launch_angle")).alias("avg_la"),
        F.sum("c_barrel").alias("barrels"), F.sum("c_hard").alias("hard_hit"), F.sum("c_sweet").alias("sweet_spot"),
        _mean(_in_play("estimated_ba_using_speedangle")).alias("xba"),
        _mean(_in_play("estimated_woba_using_speedangle")).alias("xwoba"),
        _mean(_in_play("estimated_slg_using_speedangle")).alias("xslg"),
        F.min_by("player_name", named).alias("batter_name"),
    ).where(F.col("in_play") > 0)
    ids = game_numbers(dp)
    lookup = _lookup(register).withColumnRenamed("key_mlbam", "batter").withColumnRenamed("key_retro", "bat_id")
    out = agg.join(ids, "game_pk", "left").join(lookup.select("batter", "bat_id"), "batter", "left")

    def rate(n: str) -> Column:
        return _dec(F.coalesce(safe_div(F.col(n), F.col("batted_balls")), F.lit(0.0)), 3)

    return out.select(
        "game_pk", "game_id", "game_date", F.year("game_date").alias("year_id"),
        F.col("batter").alias("batter_id"), "bat_id", "batter_name",
        _null_text().alias("team"), _null_text().alias("opponent"), _null_text().alias("home_away"),
        F.col("pa").cast("int").alias("pa"), F.col("pa").cast("int").alias("ab"),
        F.col("batted_balls").cast("int").alias("batted_balls"),
        _dec(F.col("avg_ls"), 2).alias("avg_launch_speed"), _dec(F.col("max_ls"), 2).alias("max_launch_speed"),
        _dec(F.col("avg_la"), 2).alias("avg_launch_angle"),
        F.col("barrels").cast("int").alias("barrels"), rate("barrels").alias("barrel_rate"),
        F.col("hard_hit").cast("int").alias("hard_hit"), rate("hard_hit").alias("hard_hit_rate"),
        F.col("sweet_spot").cast("int").alias("sweet_spot"), rate("sweet_spot").alias("sweet_spot_rate"),
        _dec(F.col("xba"), 3).alias("avg_xba"), _dec(F.col("xwoba"), 3).alias("avg_xwoba"),
        _dec(F.col("xslg"), 3).alias("avg_xslg"))


def tracking_pitcher_game(pitches: DataFrame, register: DataFrame) -> DataFrame:
    """Velocity, spin and contact allowed per game and pitcher (every pitcher who threw)."""
    dp = distinct_pitches(pitches)
    c = dp.withColumns(_contact(dp))
    named = F.when(F.col("player_name").isNotNull(), F.struct("at_bat_number", "pitch_number"))
    agg = c.groupBy("game_pk", "pitcher").agg(
        F.min("game_date").alias("game_date"),
        F.count("release_speed").alias("pitches"),
        F.count_distinct("batter").alias("batters_faced"),
        F.sum("c_batted").alias("batted"),
        _mean("release_speed").alias("avg_rs"), F.max("release_speed").alias("max_rs"),
        _mean("release_spin_rate").alias("avg_spin"),
        _mean(_in_play("launch_speed")).alias("avg_ls"), F.max(_in_play("launch_speed")).alias("max_ls"),
        _mean(_in_play("launch_angle")).alias("avg_la"),
        F.sum("c_barrel").alias("barrels"), F.sum("c_hard").alias("hard"),
        _mean(_in_play("estimated_ba_using_speedangle")).alias("xba"),
        _mean(_in_play("estimated_woba_using_speedangle")).alias("xwoba"),
        F.min_by("player_name", named).alias("pitcher_name"))
    ids = game_numbers(dp)
    lookup = _lookup(register).withColumnRenamed("key_mlbam", "pitcher").withColumnRenamed("key_retro", "pit_id")
    out = agg.join(ids, "game_pk", "left").join(lookup.select("pitcher", "pit_id"), "pitcher", "left")

    def rate(n: str) -> Column:
        return _dec(F.coalesce(safe_div(F.col(n), F.col("batted")), F.lit(0.0)), 3)

    return out.select(
        "game_pk", "game_id", "game_date", F.year("game_date").alias("year_id"),
        F.col("pitcher").alias("pitcher_id"), "pit_id", "pitcher_name",
        _null_text().alias("team"), _null_text().alias("opponent"), _null_text().alias("home_away"),
        F.col("pitches").cast("int").alias("pitches"), F.col("batters_faced").cast("int").alias("batters_faced"),
        F.col("batted").cast("int").alias("batted_balls_against"),
        _dec(F.col("avg_rs"), 2).alias("avg_release_speed"), _dec(F.col("max_rs"), 2).alias("max_release_speed"),
        _dec(F.col("avg_spin"), 1, 6).alias("avg_spin_rate"),
        _dec(F.col("avg_ls"), 2).alias("avg_launch_speed_against"),
        _dec(F.col("max_ls"), 2).alias("max_launch_speed_against"),
        _dec(F.col("avg_la"), 2).alias("avg_launch_angle_against"),
        F.col("barrels").cast("int").alias("barrels_against"), rate("barrels").alias("barrel_rate_against"),
        F.col("hard").cast("int").alias("hard_hit_against"), rate("hard").alias("hard_hit_rate_against"),
        _dec(F.col("xba"), 3).alias("avg_xba_against"), _dec(F.col("xwoba"), 3).alias("avg_xwoba_against"))


def source_reconciliation(plays: DataFrame, pitches: DataFrame) -> DataFrame:
    """Plate appearances per game in both sources, over the seasons that tracking covers.

    Distinct play and at-bat numbers are counted, so repeated rows change nothing.
    """
    first = pitches.agg(F.min("game_year").alias("first_year"))  # one row
    appearance = (F.col("ab_fl") == "T") | F.col("event_cd").isin(14, 15, 16)
    played = (plays.join(F.broadcast(first), F.col("year_id") >= F.col("first_year")).groupBy("game_id")
              .agg(F.count_distinct(F.when(appearance, F.col("seq_events"))).alias("play_pa")))
    tracked = (pitches.groupBy("game_pk").agg(F.count_distinct("at_bat_number").alias("pa"))
               .join(game_numbers(pitches), "game_pk").groupBy("game_id").agg(F.sum("pa").alias("tracked_pa")))
    status = (F.when(F.col("tracked_pa").isNull(), "plays_only").when(F.col("play_pa").isNull(), "tracking_only")
              .otherwise("both"))
    return played.join(tracked, "game_id", "full").select(
        "game_id", status.alias("status"), "play_pa", "tracked_pa",
        (F.col("tracked_pa") - F.col("play_pa")).alias("pa_difference"))


CONTACT_COUNTS = ["batted_balls", "barrels", "hard_hit", "sweet_spot"]


def contact_form_training(batter_games: DataFrame, facts: DataFrame, width: int = 10) -> DataFrame:
    """Fantasy points of each tracked batter-game beside the contact quality of the batter's games before it.

    The form covers the previous ``width`` tracked games across seasons, also
    games without play results; the game itself never counts.
    """
    games = cut_lineage(batter_games.select("game_pk", "batter_id", "bat_id", "game_id", "game_date",
                                            *CONTACT_COUNTS))

    def before(w) -> dict[str, Column]:
        w = w.rowsBetween(-width, -1)
        return {f"games{width}": F.count(F.lit(1)).over(w).cast("int"),
                **{f"{c}{width}": F.sum(c).over(w) for c in CONTACT_COUNTS}}

    form = sequence_windows(games, ["batter_id"], ["game_pk"], ["game_date", "game_pk"], ["game_date"], before,
                            lookback=width, coarse=F.trunc("game_date", "month"))
    points = facts.groupBy("bat_id", "game_id").agg(F.sum("fantasypoints").alias("fantasypoints"))
    balls = F.col(f"batted_balls{width}")

    def rate(c: str) -> Column:
        return F.when(balls == 0, F.lit(0.0)).otherwise(safe_div(F.col(f"{c}{width}"), balls))

    return form.join(points, ["bat_id", "game_id"]).select(
        "game_pk", "batter_id", "bat_id", "game_id", "fantasypoints", f"games{width}",
        *[f"{c}{width}" for c in CONTACT_COUNTS],
        rate("barrels").alias(f"barrel_rate{width}"), rate("hard_hit").alias(f"hard_hit_rate{width}"),
        rate("sweet_spot").alias(f"sweet_spot_rate{width}"))


def pitches_in_range(pitches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Landed pitches of an inclusive date range; re-deliveries keep the earliest ``landed_at``."""
    cols = pitches.columns
    values = [c for c in cols if c != "landed_at"]
    in_range = pitches.where(F.col("game_date").between(F.lit(start), F.lit(end)))
    return in_range.groupBy(*values).agg(F.min("landed_at").alias("landed_at")).select(*cols)


RENAMES = {"STAND": "BAT_HAND_CD", "P_THROWS": "PIT_HAND_CD", "AWAY_TEAM": "AWAY_TEAM_ID",
           "HOME_TEAM": "HOME_TEAM_ID", "GAME_YEAR": "YEAR_ID"}


def daily_pitch_feed(pitches: DataFrame, register: DataFrame, day: dt.date) -> DataFrame:
    """One day's distinct pitches in play-schema names and codes, with both players' ids."""
    dp = distinct_pitches(pitches.where(F.col("game_date") == F.lit(day)))
    ids = game_numbers(dp)
    renamed = dp.select(*[F.col(c).alias(RENAMES.get(c.upper(), c.upper())) for c in dp.columns])
    renamed = renamed.withColumns({"HOME_TEAM_ID": play_team_code("HOME_TEAM_ID"),
                                   "AWAY_TEAM_ID": play_team_code("AWAY_TEAM_ID")})
    lookup = _lookup(register)
    pit = lookup.select(F.col("key_mlbam").alias("PITCHER"), F.col("key_retro").alias("PIT_KEY_RETRO"),
                        F.col("key_bbref").alias("PIT_KEY_BBREF"))
    bat = lookup.select(F.col("key_mlbam").alias("BATTER"), F.col("key_retro").alias("BAT_KEY_RETRO"),
                        F.col("key_bbref").alias("BAT_KEY_BBREF"))
    out = (renamed.join(ids.withColumnRenamed("game_pk", "GAME_PK").withColumnRenamed("game_id", "GAME_ID"),
                        "GAME_PK", "left")
           .join(pit, "PITCHER", "left").join(bat, "BATTER", "left"))
    return out.select(*renamed.columns, "GAME_ID", "PIT_KEY_RETRO", "PIT_KEY_BBREF", "BAT_KEY_RETRO",
                      "BAT_KEY_BBREF")


def load_summary(batter_rows: DataFrame, pitcher_rows: DataFrame, batch_days: int = 7) -> DataFrame:
    """Rows per 7-day batch from 1 March, per season and overall, for both tables."""
    def tag(df: DataFrame, b: int, p: int) -> DataFrame:
        return df.select("year_id", "game_date", F.lit(b).alias("b"), F.lit(p).alias("p"))

    both = tag(batter_rows, 1, 0).unionByName(tag(pitcher_rows, 0, 1))
    start = F.make_date(F.col("year_id"), F.lit(3), F.lit(1))
    both = both.withColumn("batch", F.floor(F.datediff("game_date", start) / batch_days).cast("int"))
    out = both.rollup("year_id", "batch").agg(F.sum("b").cast("bigint").alias("batter_rows"),
                                              F.sum("p").cast("bigint").alias("pitcher_rows"))
    batch_start = F.date_add(F.make_date(F.col("year_id"), F.lit(3), F.lit(1)), F.col("batch") * batch_days)
    return out.select("year_id", "batch", batch_start.alias("batch_start"), "batter_rows", "pitcher_rows")


def contact_density_grid(pitches: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of balls in play on a bins x bins grid of launch angle against exit speed."""
    dp = distinct_pitches(pitches)
    balls = dp.where((F.col("type") == "X") & F.col("launch_angle").isNotNull()
                     & F.col("launch_speed").isNotNull()).select("launch_angle", "launch_speed")
    # One row of axis limits: a bounded broadcast.
    limits = balls.agg(F.min("launch_angle").alias("a0"), F.max("launch_angle").alias("a1"),
                       F.min("launch_speed").alias("s0"), F.max("launch_speed").alias("s1"))

    def bin_of(x: str, lo: str, hi: str) -> Column:
        width = F.col(hi) - F.col(lo)
        raw = F.floor((F.col(x) - F.col(lo)) / F.nullif(width, F.lit(0.0)) * bins)
        return F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")

    graded = balls.crossJoin(F.broadcast(limits))
    return (graded.select(bin_of("launch_angle", "a0", "a1").alias("angle_bin"),
                          bin_of("launch_speed", "s0", "s1").alias("speed_bin"))
            .groupBy("angle_bin", "speed_bin").agg(F.count(F.lit(1)).alias("count")))


def daily_velocity_series(pitches: DataFrame) -> DataFrame:
    """Mean, minimum and maximum release speed per game date (line-chart series)."""
    dp = distinct_pitches(pitches).where(F.col("release_speed").isNotNull())
    return dp.groupBy("game_date").agg(
        _mean("release_speed").alias("mean_speed"), F.min("release_speed").alias("min_speed"),
        F.max("release_speed").alias("max_speed"), F.count(F.lit(1)).alias("pitches"))


def velocity_box_stats(pitches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics of release speed per season.

    Quartiles are approximate (rank error at most n / ``accuracy``); ``n``,
    the whiskers and the outlier count are exact given those quartiles.
    """
    v = distinct_pitches(pitches).where(F.col("release_speed").isNotNull()).select("game_year", "release_speed")
    q = v.groupBy("game_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("release_speed", [0.25, 0.5, 0.75], accuracy).alias("q"))
    q = q.select("game_year", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    q = q.withColumns({"lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    rs = F.col("release_speed")
    # One row per season.
    w = v.join(F.broadcast(q.select("game_year", "lo", "hi")), "game_year").groupBy("game_year").agg(
        F.min(F.when(rs >= F.col("lo"), rs)).alias("lower_whisker"),
        F.max(F.when(rs <= F.col("hi"), rs)).alias("upper_whisker"),
        F.sum(F.when((rs < F.col("lo")) | (rs > F.col("hi")), 1).otherwise(0)).cast("bigint").alias("outliers"))
    return q.join(w, "game_year").select("game_year", "n", "q1", "median", "q3", "lower_whisker",
                                         "upper_whisker", "outliers")


def append_daily_feed(spark: SparkSession, data_dir: str, out_dir: str, day: dt.date) -> None:
    """Append one day's normalised pitches to the daily pitch table (created on first use)."""
    from dugout.sources import sinks
    sinks.append_table(daily_pitch_feed(tables.read_pitches(spark, data_dir), tables.read_register(spark, data_dir),
                                        day), out_dir, partition_by=["YEAR_ID"])


# Jobs ------------------------------------------------------------------------------------------

def _pr(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_pitches(spark, data_dir), tables.read_register(spark, data_dir)


def tracking_batter_game_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_batter_game(*_pr(spark, data_dir))


def tracking_pitcher_game_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_pitcher_game(*_pr(spark, data_dir))


def source_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_reconciliation(tables.read_plays(spark, data_dir), tables.read_pitches(spark, data_dir))


def contact_form_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_form_training(tracking_batter_game_job(spark, data_dir), batter_game_facts_job(spark, data_dir))


def tracking_load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p, r = _pr(spark, data_dir)
    return load_summary(tracking_batter_game(p, r), tracking_pitcher_game(p, r))


def pitches_in_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitches_in_range(tables.read_pitches(spark, data_dir), dt.date(2019, 4, 1), dt.date(2019, 4, 7))


def daily_pitch_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_pitch_feed(*_pr(spark, data_dir), dt.date(2024, 6, 15))


def contact_density_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_density_grid(tables.read_pitches(spark, data_dir))


def daily_velocity_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_velocity_series(tables.read_pitches(spark, data_dir))


def velocity_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_box_stats(tables.read_pitches(spark, data_dir))
