"""Feature path: scored plays, batter-game facts, running and rolling form.

Plays are de-duplicated, joined to their game and hash-partitioned once by
``(year_id, game_id)``. Every per-game step (in-game running counters, the
batter-game and pitcher-game reductions, steal credits) then runs without
another exchange of play rows. Season-long running counts use
``blocked_running`` so a batter who appears in every game is still spread
over many tasks. Rolling form works on the much smaller batter-game table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions import codes, scoring
from dugout.functions.scalars import game_key, is_set, safe_div, stadium, woba, iso
from dugout.operators.ordered import blocked_running, sequence_windows
from dugout.sources import tables

# In-game counter names of this path: game<counter> with underscores dropped.
GAME_COUNTERS = {c: "game" + c.replace("_", "") for c in scoring.COUNTERS}
# Rolling counters, in the order the form table lists them.
ROLLING_COUNTERS = ["hits", "ab", "pa", "singles", "doubles", "triples", "hr", "ubb", "ibb", "balls",
                    "swingstrikes"]
FACT_KEY = ["bat_id", "game_id", "bat_hand_cd", "pit_hand_cd"]
MATCHUPS = ["rl", "rr", "lr", "ll"]
# Sequence of a batter's game rows against one pitcher hand within a season.
FORM_PARTITION = ["bat_id", "pit_hand_cd", "year_id"]
FORM_ORDER = ["game_key", "game_id", "bat_hand_cd"]
# The same order split into blocks (one game), rows inside a block, and coarse buckets (one month).
FORM_BLOCKS = {"block_by": ["year_id", "game_id"], "block_order": ["game_key", "game_id"],
               "row_order": ["bat_hand_cd"]}
DEFAULT_WIDTH = 10


def _month() -> Column:
    return F.substring(F.col("game_key"), 1, 6)


def feature_plays(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct plays inner-joined to their game, scored, with per-play flags.

    The single exchange of play rows happens here, on ``(year_id, game_id)``.
    Several sorts and aggregates follow in the same tasks, so the exchange
    names its number of partitions: Spark would else merge them by their
    compressed size, which says little of the memory those steps need.
    """
    parts = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = plays.repartition(parts, "year_id", "game_id").distinct()
    context = games.select("year_id", "game_id", *tables.GAME_CONTEXT)
    joined = distinct.join(context, ["year_id", "game_id"], "inner")
    flags = scoring.event_flags()
    return joined.withColumns({
        "game_key": game_key("game_id"),
        "fantasypoints": scoring.batting_points(scoring.FEATURE_RULES),
        "pitchingpoints": scoring.pitching_points(),
        **{f"f_{k}": v for k, v in flags.items()},
    })


def credited_steal_runners(plays: DataFrame) -> DataFrame:
    """One row per runner credited with a steal on a stolen-base play.

    Flags 1&2, 1&3 and 2&3 credit both runners; a single flag credits that
    runner; anything else credits the runner on third.
    """
    f1, f2, f3 = is_set("run1_sb_fl"), is_set("run2_sb_fl"), is_set("run3_sb_fl")
    b1, b2, b3 = F.col("base1_run_id"), F.col("base2_run_id"), F.col("base3_run_id")
    runners = (F.when(f1 & f2, F.array(b1, b2))
               .when(f1 & f3, F.array(b1, b3))
               .when(f2 & f3, F.array(b2, b3))
               .when(f1, F.array(b1))
               .when(f2, F.array(b2))
               .otherwise(F.array(b3)))
    return (plays.where(F.col("event_cd") == codes.EVENT_STOLEN_BASE)
            .withColumn("base_stl_id", F.explode(runners))
            .where(F.col("base_stl_id").isNotNull()))


def steal_points_r(plays: DataFrame) -> DataFrame:
    """3 points per credited steal, summed per game and runner (distinct plays)."""
    steals = plays.where(F.col("event_cd") == codes.EVENT_STOLEN_BASE).distinct()
    return (credited_steal_runners(steals).groupBy("game_id", "base_stl_id")
            .agg((F.count(F.lit(1)) * 3).cast("bigint").alias("stolen_base_points")))


def _running_game_counters(df: DataFrame) -> DataFrame:
    """In-game running counters per batter, game and pitcher hand (ties share a value)."""
    w = Window.partitionBy("bat_id", "year_id", "game_id", "pit_hand_cd").orderBy("seq_events")
    return df.withColumns({name: F.sum(f"f_{c}").over(w) for c, name in GAME_COUNTERS.items()})


CONTEXT_COLS = ["stadium", "bat_lineup_id", "bat_home_id", "temp_park_ct", "wind_direction_park_cd",
                "wind_speed_park_ct", "precip_park_cd", "sky_park_cd", "win_pit_id"]


def batter_game_facts(plays: DataFrame, games: DataFrame) -> DataFrame:
    """One row per batter, game and hand pair: points, game counters, steals, context."""
    fp = feature_plays(plays, games)
    known = fp.where(F.col("bat_id").isNotNull() & F.col("bat_hand_cd").isNotNull()
                     & F.col("pit_hand_cd").isNotNull())
    running = _running_game_counters(known).withColumn("stadium", stadium("home_team_id"))
    last = F.max_by(F.struct(*CONTEXT_COLS), F.struct("seq_events", "event_tx", "event_cd"))
    facts = running.groupBy("year_id", "game_id", "bat_id", "bat_hand_cd", "pit_hand_cd").agg(
        F.sum("fantasypoints").alias("fantasypoints"),
        *[F.max(name).alias(name) for name in GAME_COUNTERS.values()],
        last.alias("ctx"))
    # Steal credits from the same co-located plays, so the join moves no rows.
    steals = (credited_steal_runners(fp).groupBy("year_id", "game_id", "base_stl_id")
              .agg((F.count(F.lit(1)) * 3).cast("bigint").alias("stolen_base_points")))
    joined = facts.join(
        steals.withColumnRenamed("base_stl_id", "bat_id"), ["year_id", "game_id", "bat_id"], "left")
    return joined.select(
        "year_id", "game_id", game_key("game_id").alias("game_key"), "bat_id", "bat_hand_cd", "pit_hand_cd",
        "fantasypoints", "stolen_base_points", *GAME_COUNTERS.values(),
        *[F.col(f"ctx.{c}").alias(c) for c in CONTEXT_COLS])


def pitcher_game_points(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Pitcher points per game, pitcher and hand pair."""
    fp = feature_plays(plays, games).where(
        F.col("pit_id").isNotNull() & F.col("bat_hand_cd").isNotNull() & F.col("pit_hand_cd").isNotNull())
    return (fp.groupBy("year_id", "game_id", "pit_id", "bat_hand_cd", "pit_hand_cd")
            .agg(F.sum("pitchingpoints").alias("pitchingpoints"))
            .select("year_id", "game_id", game_key("game_id").alias("game_key"), "pit_id",
                    "bat_hand_cd", "pit_hand_cd", "pitchingpoints"))


def game_fantasy_totals(plays: DataFrame) -> DataFrame:
    """Every player's batting, pitching and steal points per game; each stealing runner earns 3.

    Each play lists the points of all its players, so plays move once, by game.
    """
    def earned(player: str, batting=0.0, pitching=0.0, steals=0.0) -> Column:
        parts = {"batting_points": batting, "pitching_points": pitching, "steal_points": steals}
        # Tenths of points add up exactly as decimals.
        return F.struct(F.col(player).alias("player_id"), *[
            (c if isinstance(c, Column) else F.lit(c)).cast("decimal(12,1)").alias(n) for n, c in parts.items()])

    bat = scoring.batting_points(scoring.FEATURE_RULES, rbi_ct=F.coalesce("rbi_ct", F.lit(0)))
    runners = [F.when(is_set(f"run{n}_sb_fl"), earned(f"base{n}_run_id", steals=3.0)) for n in (1, 2, 3)]
    credits = F.array(earned("bat_id", batting=bat), earned("pit_id", pitching=scoring.pitching_points()), *runners)
    rows = plays.repartition("game_id").distinct().select("game_id", F.inline(credits)).where("player_id IS NOT NULL")
    parts = ["batting_points", "pitching_points", "steal_points"]
    sums = rows.groupBy("game_id", "player_id").agg(*[F.sum(c).alias(c) for c in parts])
    total = F.col(parts[0]) + F.col(parts[1]) + F.col(parts[2])
    return sums.select("game_id", "player_id", *[F.col(c).cast("double").alias(c) for c in parts],
                       total.cast("double").alias("total_points"))


def season_running(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Running season totals per batter in chronological order, ties sharing a value.

    The order is game key (date and game number), then game id, then play
    number. A game is one block of ``blocked_running`` and a month one coarse
    bucket, so a batter present in every game is still spread over many tasks.
    """
    return blocked_running(df, values, partition_by=["bat_id", "year_id"], block_by=["year_id", "game_id"],
                           block_order=["game_key", "game_id"], row_order=["seq_events"], peers=True,
                           coarse=_month())


def at_bat_running_by_hand(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Per play: points, season batting average and in-game counters by pitcher hand."""
    fp = _running_game_counters(feature_plays(plays, games))
    fp = fp.withColumn("gameba", safe_div(F.col("gamehits"), F.col("gameab")))
    run = season_running(fp, {"hits": F.col("f_hits"), "at_bats": F.col("f_ab")})
    avg = F.bround(safe_div(F.col("hits"), F.col("at_bats")), 3)
    return run.select(
        "year_id", "game_id", "seq_events", "bat_id", "pit_hand_cd", "fantasypoints", "pitchingpoints",
        F.col("hits").cast("bigint").alias("hits"), F.col("at_bats").cast("bigint").alias("at_bats"),
        avg.alias("batting_average"), "gamehits", "gameab", "gameba", "gamesingles", "gamedoubles",
        "gametriples", "gamehr", "gamepa", "gameibb", "gameubb", "gameballs", "gameswingstrikes")


SEASON_EVENTS = {"ubb": 14, "ibb": 15, "hbp": 16, "singles": 20, "doubles": 21, "triples": 22, "hr": 23}


def _event_indicator(code: int, extra: Column | None = None) -> Column:
    cond = F.col("event_cd") == code
    if extra is not None:
        cond = cond & extra
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def season_event_counts(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Per play, the batter's running season counts of walks, HBP and hits by type."""
    fp = feature_plays(plays, games)
    run = season_running(fp, {k: _event_indicator(v) for k, v in SEASON_EVENTS.items()})
    return run.select("year_id", "game_id", "seq_events", "bat_id",
                      *[F.col(k).cast("bigint").alias(k) for k in SEASON_EVENTS],
                      (F.col("doubles") + F.col("triples") + F.col("hr")).cast("bigint").alias("xbh"))


def _matchup_is(m: str) -> Column:
    return (F.col("bat_hand_cd") == m[0].upper()) & (F.col("pit_hand_cd") == m[1].upper())


def _platoon_values() -> dict[str, Column]:
    values: dict[str, Column] = {}
    for m in MATCHUPS:
        inm = F.coalesce(_matchup_is(m), F.lit(False))
        for k, v in SEASON_EVENTS.items():
            values[f"{m}_{k}"] = _event_indicator(v, inm)
        values[f"{m}_ab"] = F.when(inm & (F.col("f_ab") == 1), F.lit(1)).otherwise(F.lit(0))
        values[f"{m}_pa"] = F.when(inm & (F.col("f_pa") == 1), F.lit(1)).otherwise(F.lit(0))
    return values


def _platoon_columns() -> list[Column]:
    out = []
    for m in MATCHUPS:
        c = {k: F.col(f"{m}_{k}").cast("bigint") for k in [*SEASON_EVENTS, "ab", "pa"]}
        xbh = c["doubles"] + c["triples"] + c["hr"]
        out += [c[k].alias(f"{m}_{k}") for k in SEASON_EVENTS]
        out += [xbh.alias(f"{m}_xbh"), c["ab"].alias(f"{m}_ab"), c["pa"].alias(f"{m}_pa"),
                iso(c["doubles"], c["triples"], c["hr"], c["ab"]).alias(f"{m}_iso"),
                woba(c["ubb"], c["ibb"], c["singles"], c["doubles"], c["triples"], c["hr"], c["pa"])
                .alias(f"{m}_woba")]
    return out


def _platoon_running(plays: DataFrame, games: DataFrame) -> DataFrame:
    return season_running(feature_plays(plays, games), _platoon_values())


def platoon_running_stats(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Per play, running season counts and rates split by the four hand matchups."""
    run = _platoon_running(plays, games)
    return run.select("year_id", "game_id", "seq_events", "bat_id", *_platoon_columns())


def matchup_game_dataset(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Per batter, game and matchup: summed points with season-to-date wOBA and ISO.

    The rates are those at the group's last play, so they include the game
    itself (a leak the source has; ``rolling_form_features`` is the leak-free
    alternative).
    """
    run = _platoon_running(plays, games).select(
        "year_id", "game_id", "seq_events", "bat_id", "bat_hand_cd", "pit_hand_cd", "fantasypoints",
        "event_tx", "event_cd", *_platoon_columns())
    matchup = F.lower(F.concat(F.col("bat_hand_cd"), F.col("pit_hand_cd")))
    tagged = run.withColumn("matchup", matchup).where(F.col("matchup").isin(*MATCHUPS))
    rates = F.coalesce(*[F.when(F.col("matchup") == m, F.struct(F.col(f"{m}_woba").alias("woba"),
                                                                F.col(f"{m}_iso").alias("iso")))
                         for m in MATCHUPS])
    last = F.max_by(rates, F.struct("seq_events", "event_tx", "event_cd"))
    out = tagged.groupBy("year_id", "bat_id", "game_id", "matchup").agg(
        F.sum("fantasypoints").alias("fantasypoints"), last.alias("r"))
    return out.select("year_id", "game_id", "bat_id", "matchup", "fantasypoints",
                      F.col("r.woba").alias("woba"), F.col("r.iso").alias("iso"))


def pregame_matchup_training(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Points per batter, game and hand matchup beside the rates known before that game.

    The rates cover the batter's plays of the same matchup and season in games with a smaller date and game number,
    so nothing a game holds changes its own rates. The latest season is the test set.
    """
    matchup = F.lower(F.concat("bat_hand_cd", "pit_hand_cd"))
    counted = ["ubb", "ibb", "singles", "doubles", "triples", "hr", "ab", "pa"]
    totals = (feature_plays(plays, games).withColumn("matchup", matchup).where(F.col("matchup").isin(*MATCHUPS))
              .groupBy("year_id", "game_id", "game_key", "bat_id", "matchup")
              .agg(F.sum("fantasypoints").alias("fantasypoints"), *[F.sum(f"f_{c}").alias(f"own_{c}") for c in counted]))
    sequence = ["year_id", "bat_id", "matchup"]
    running = blocked_running(totals, {f"all_{c}": F.col(f"own_{c}") for c in counted}, partition_by=sequence,
                              block_by=["year_id", "game_key"], block_order=["game_key"], row_order=["game_key"],
                              peers=True, coarse=_month())
    # The running totals include every game of the same date and number.
    now = Window.partitionBy(*sequence, "game_key")
    prior = {c: F.col(f"all_{c}") - F.sum(f"own_{c}").over(now) for c in counted}
    latest = (plays.select("year_id", "game_id").join(games.select("year_id", "game_id"), ["year_id", "game_id"], "left_semi")
              .agg(F.max("year_id").alias("latest")))
    return running.withColumns({f"prior_{c}": v for c, v in prior.items()}).crossJoin(F.broadcast(latest)).select(
        "year_id", "game_id", "bat_id", "matchup", "fantasypoints", F.col("prior_pa").cast("bigint").alias("prior_pa"),
        woba(*[F.col(f"prior_{c}") for c in ("ubb", "ibb", "singles", "doubles", "triples", "hr", "pa")]).alias("woba"),
        iso(*[F.col(f"prior_{c}") for c in ("doubles", "triples", "hr", "ab")]).alias("iso"),
        F.when(F.col("year_id") == F.col("latest"), "test").otherwise("train").alias("split"))


def write_pregame_sets(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the training and the test set as two tables and return their paths."""
    rows = pregame_matchup_training(tables.read_plays(spark, data_dir), tables.read_games(spark, data_dir))
    paths = {split: f"{out_dir.rstrip('/')}/pregame_{split}" for split in ("train", "test")}
    for split, path in paths.items():
        rows.where(F.col("split") == split).write.mode("overwrite").parquet(path)
    return paths


def rolling_form_features(facts: DataFrame, widths: range = range(1, DEFAULT_WIDTH + 1)) -> DataFrame:
    """Counters summed over each batter's previous n game rows against a pitcher hand.

    Rows of a batter, pitcher hand and season are ordered by game key, game id
    and batter hand; for each width n the sums cover the previous n rows
    (fewer near the start) and are NULL on the first row. Derived per width:
    extra-base hits ``eb``, ``woba``, ``iso`` and swinging-strike to ball ratio
    ``stbratio``. Facts columns ride along.

    A sequence is one season of one batter, so the calendar bounds its length
    and a plain window holds it; facts are computed and moved once.
    """
    w = Window.partitionBy(*FORM_PARTITION).orderBy(*FORM_ORDER)
    rolled = facts.withColumns({f"rolling{c}_{n}": F.sum(f"game{c}").over(w.rowsBetween(-n, -1))
                                for n in widths for c in ROLLING_COUNTERS})
    derived: dict[str, Column] = {}
    for n in widths:
        r = {c: F.col(f"rolling{c}_{n}") for c in ROLLING_COUNTERS}
        derived[f"eb{n}"] = r["doubles"] + r["triples"] + r["hr"]
        derived[f"woba{n}"] = woba(r["ubb"], r["ibb"], r["singles"], r["doubles"], r["triples"], r["hr"], r["pa"])
        derived[f"iso{n}"] = iso(r["doubles"], r["triples"], r["hr"], r["ab"])
        derived[f"stbratio{n}"] = safe_div(r["swingstrikes"], r["balls"])
    return rolled.withColumns(derived)


def matchup_splits(rolling: DataFrame) -> DataFrame:
    """Form rows tagged LL, LR, RL or RR; rows with other hands are dropped."""
    hands = F.col("bat_hand_cd").isin("L", "R") & F.col("pit_hand_cd").isin("L", "R")
    return rolling.where(hands).withColumn("matchup", F.concat("bat_hand_cd", "pit_hand_cd"))


def lagged_expanding_stats(facts: DataFrame, lag: int = 1, value: str = "fantasypoints") -> DataFrame:
    """Sum, mean, max and min of a value over the prefix ending ``lag`` rows back.

    This is an expanding (never sliding) window: row i sees rows 0..i-lag of
    its sequence, skipping NULLs. Rows with i < lag get NULL. Prefix
    aggregates come from ``blocked_running`` and the lag from chunked
    ``sequence_windows``, so long sequences stay spread over many tasks.
    """
    if lag < 1:
        raise ValueError("lag must be at least 1")
    v = F.col(value).cast("double")
    prefix = blocked_running(
        facts, {"__s": ("sum", v), "__n": ("sum", F.when(v.isNotNull(), F.lit(1))), "__mx": ("max", v),
                "__mn": ("min", v)}, FORM_PARTITION, **FORM_BLOCKS, peers=False, coarse=_month())

    def lagged(w) -> dict[str, Column]:
        return {f"__l{c}": F.lag(c, lag).over(w) for c in ("__s", "__n", "__mx", "__mn")}

    out = sequence_windows(prefix, FORM_PARTITION, **FORM_BLOCKS, exprs=lagged, lookback=lag, coarse=_month())
    return out.select(*FACT_KEY, F.col("__l__s").alias("exp_sum"),
                      safe_div(F.col("__l__s"), F.col("__l__n")).alias("exp_mean"),
                      F.col("__l__mx").alias("exp_max"), F.col("__l__mn").alias("exp_min"))


def slash_line_features(rolling: DataFrame, width: int = 10) -> DataFrame:
    """Slugging, on-base and OPS over the previous ``width`` game rows."""
    r = {c: F.col(f"rolling{c}_{width}") for c in ROLLING_COUNTERS}
    slg = safe_div(r["singles"] + 2 * r["doubles"] + 3 * r["triples"] + 4 * r["hr"], r["ab"])
    obp = safe_div(r["hits"] + r["ubb"] + r["ibb"], r["ab"] + r["ubb"] + r["ibb"])
    return rolling.select(*FACT_KEY, slg.alias(f"slg{width}"), obp.alias(f"obp{width}"),
                          (slg + obp).alias(f"ops{width}"))


MODEL_FRAME_COLUMNS = ["bat_id", "game_id", "fantasypoints", "fpbin", "game_key", "bat_lineup_id", "bat_home_id",
                       "stadium", "temp", "temp_park_ct", "wind_speed_park_ct", "rollingballs_10", "rollingpa_10",
                       "rollinghits_10", "eb10", "woba10", "iso10"]


def model_frame(rolling: DataFrame, bat_hand: str = "L", pit_hand: str = "R") -> DataFrame:
    """Complete modelling rows for one hand split: target, context, width-10 form."""
    rows = rolling.where((F.col("bat_hand_cd") == bat_hand) & (F.col("pit_hand_cd") == pit_hand))
    frame = rows.select(
        "bat_id", "game_id", "fantasypoints",
        (F.col("fantasypoints") > 0).cast("int").alias("fpbin"), "game_key",
        F.col("bat_lineup_id").cast("string").alias("bat_lineup_id"), "bat_home_id", "stadium",
        F.when(F.col("temp_park_ct") >= 70, F.lit("hot")).otherwise(F.lit("cold")).alias("temp"),
        "temp_park_ct", "wind_speed_park_ct", "rollingballs_10", "rollingpa_10", "rollinghits_10",
        "eb10", "woba10", "iso10")
    return frame.dropna(how="any")


# Jobs over a folder of input tables ------------------------------------------------------------


def _plays_games(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_plays(spark, data_dir), tables.read_games(spark, data_dir)


def batter_game_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batter_game_facts(*_plays_games(spark, data_dir))


def pitcher_game_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitcher_game_points(*_plays_games(spark, data_dir))


def game_fantasy_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_fantasy_totals(tables.read_plays(spark, data_dir))


def steal_points_r_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return steal_points_r(tables.read_plays(spark, data_dir))


def at_bat_running_by_hand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_bat_running_by_hand(*_plays_games(spark, data_dir))


def season_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_event_counts(*_plays_games(spark, data_dir))


def platoon_running_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return platoon_running_stats(*_plays_games(spark, data_dir))


def matchup_game_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchup_game_dataset(*_plays_games(spark, data_dir))


def rolling_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_form_features(batter_game_facts_job(spark, data_dir))


def rolling_form_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_form_job(spark, data_dir)


def matchup_split_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchup_splits(rolling_form_job(spark, data_dir)).select(*FACT_KEY, "matchup")


def lagged_expanding_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged_expanding_stats(batter_game_facts_job(spark, data_dir), lag=1)


def slash_line_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slash_line_features(rolling_form_job(spark, data_dir))


def model_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_frame(rolling_form_job(spark, data_dir))


# Writers ----------------------------------------------------------------------------------------


def write_matchup_splits(rolling: DataFrame, out_dir: str) -> None:
    """Write the LL, LR, RL and RR form data sets as one folder per matchup."""
    (matchup_splits(rolling).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("matchup").parquet(out_dir))


def snapshot_facts(spark: SparkSession, data_dir: str, out_dir: str, run_date: str) -> None:
    """Save the batter-game facts under a dated snapshot partition."""
    from dugout.sources import sinks
    sinks.snapshot(batter_game_facts_job(spark, data_dir), out_dir, run_date)


def write_at_bat_table(spark: SparkSession, data_dir: str, out_dir: str, years: list[int] | None = None) -> None:
    """Write the per-play feature-path table partitioned by season, replacing chosen seasons."""
    from dugout.sources import sinks
    sinks.replace_seasons(at_bat_running_by_hand_job(spark, data_dir), out_dir, years)


def pregame_matchup_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pregame_matchup_training(tables.read_plays(spark, data_dir), tables.read_games(spark, data_dir))
