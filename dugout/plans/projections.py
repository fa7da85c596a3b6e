"""Projections for the batters and pitchers of stored lineup pages, from games played before the slate.

All features are as of a date: a slate row sees the games before its page's
date, and a training row sees the games before its own. Both go through the
same as-of join, so the model is trained on what it will be given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.scalars import safe_div, woba
from dugout.operators import linalg, models
from dugout.operators.design import build_design
from dugout.operators.ordered import asof_join, sequence_windows
from dugout.plans import batting, slate
from dugout.session import cut_lineage
from dugout.sources import tables

WIDTH = 10
FORM_COUNTERS = ["ab", "pa", "hits", "balls", "singles", "doubles", "triples", "hr", "ubb", "ibb"]
FORM_COLUMNS = ["form_games", "ab10", "pa10", "hits10", "balls10", "eb10", "woba10", "iso10"]
MODEL_COLUMNS = ["balls10", "pa10", "hits10", "eb10", "woba10", "iso10"]
FORMULA = "fantasypoints ~ slot + " + " + ".join(MODEL_COLUMNS)
THETA = 10.0
MIN_TRAINING = 100  # rows a backtested season's model needs
SLATE_KEY = ["page_id", "game_id", "team", "bat_lineup_id"]


def _day(game_id: str = "game_id") -> Column:
    """Characters 4-11 of a game id, a date that sorts as text."""
    return F.substring(game_id, 4, 8)


def _season(day: Column) -> Column:
    return F.substring(day, 1, 4)


def form_by_day(facts: DataFrame) -> DataFrame:
    """A batter's latest game rows against a pitcher hand, summed as of the end of each day with a game.

    One row per ``bat_id``, ``pit_hand_cd`` and ``day``. The rows reach back across seasons.
    """
    def sums(w) -> dict[str, Column]:
        recent = w.rowsBetween(1 - WIDTH, 0)
        return {"n": F.count(F.lit(1)).over(recent), **{f"s_{c}": F.sum(f"game{c}").over(recent) for c in FORM_COUNTERS}}

    rolled = sequence_windows(facts, ["bat_id", "pit_hand_cd"], **batting.FORM_BLOCKS, exprs=sums, lookback=WIDTH,
                              coarse=F.substring("game_key", 1, 6))
    s = {c: F.col(f"s_{c}") for c in FORM_COUNTERS}
    extra = s["doubles"] + s["triples"] + s["hr"]
    form = F.struct(
        F.col("n").cast("int").alias("form_games"), *[s[c].cast("bigint").alias(f"{c}10") for c in ("ab", "pa", "hits", "balls")],
        extra.cast("bigint").alias("eb10"),
        woba(*[s[c] for c in ("ubb", "ibb", "singles", "doubles", "triples", "hr", "pa")]).alias("woba10"),
        safe_div(extra, s["ab"]).alias("iso10"))
    return (rolled.groupBy("bat_id", "pit_hand_cd", _day().alias("day")).agg(F.max_by(form, "_pos").alias("form"))
            .select("bat_id", "pit_hand_cd", "day", "form.*"))


def with_form(rows: DataFrame, facts: DataFrame, day: str) -> DataFrame:
    """Add the form columns of each row's ``bat_id`` and ``pit_hand_cd`` before its day; without games only ``form_games`` is set."""
    found = asof_join(rows, form_by_day(facts), ["bat_id", "pit_hand_cd"], day, "day", _season, found="form")
    form = {c: F.col(f"form.{c}") for c in FORM_COLUMNS}
    form["form_games"] = F.coalesce(form["form_games"], F.lit(0))
    return found.select(*rows.columns, *[v.alias(c) for c, v in form.items()])


def play_ids(register: DataFrame) -> DataFrame:
    """``page_player`` and ``play_id``: the one play id of each lineup-page id; ids with several are left out."""
    return (register.where("key_bbref IS NOT NULL AND key_retro IS NOT NULL").groupBy(F.col("key_bbref").alias("page_player"))
            .agg(F.min("key_retro").alias("play_id"), F.max("key_retro").alias("__last")).where("play_id = __last").drop("__last"))


def _with_play_id(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Replace a lineup-page id by the play id."""
    joined = rows.join(ids, F.col(column) == F.col("page_player"), "left")
    return joined.drop(column, "page_player").withColumnRenamed("play_id", column)


def starters(pages: DataFrame, register: DataFrame) -> DataFrame:
    """The starting pitcher of each page, game and team with play id and listed hand."""
    return _with_play_id(slate.lineup_pitchers(pages), play_ids(register), "pit_id")


def slate_features(pages: DataFrame, facts: DataFrame, register: DataFrame) -> DataFrame:
    """Every listed batter with the opposing starter and the form against that pitcher's hand before the page's date."""
    opposing = F.when(F.col("team") == F.col("home_team_id"), F.col("away_team_id")).otherwise(F.col("home_team_id"))
    # Should a page list two starters for a team, always the same one counts.
    against = (starters(pages, register).groupBy(*[F.col(c).alias(f"p_{c}") for c in ("page_id", "game_id", "team")])
               .agg(F.min(F.struct("pit_id", "pit_hand_cd")).alias("starter")))
    batters = _with_play_id(slate.lineup_batters(pages).drop("bat_hand_cd"), play_ids(register), "bat_id").withColumn("opposing", opposing)
    match = [F.col(c).eqNullSafe(F.col(f"p_{p}")) for c, p in (("page_id", "page_id"), ("game_id", "game_id"), ("opposing", "team"))]
    days = pages.select(F.col("page_id").alias("d_page"), F.date_format("page_date", "yyyyMMdd").alias("day"))
    asked = (batters.join(against, match, "left").join(days, F.col("page_id") == F.col("d_page"))
             .select(*SLATE_KEY, "bat_id", "starter.*", "day"))
    return with_form(asked, facts, "day").drop("day")


def training_rows(facts: DataFrame) -> DataFrame:
    """Every game row with points and the form its batter had before that day; rows that lack a model column are left out."""
    rows = facts.select("year_id", "game_id", "bat_id", "pit_hand_cd", F.col("bat_lineup_id").cast("string").alias("slot"),
                        F.col("fantasypoints").cast("double").alias("fantasypoints"), _day().alias("day"))
    return with_form(rows, facts, "day").dropna(subset=["fantasypoints", "slot", *MODEL_COLUMNS])


def project(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``projection``, the expected points of ``rows`` by a log-link count model with variance mu + mu^2 / 10.

    NULL where a feature is missing or the lineup slot never occurs in training.
    """
    rows = rows.withColumn("slot", F.col("bat_lineup_id").cast("string"))
    design = build_design(train, FORMULA)
    slots = design.levels["slot"]
    if not slots:
        return rows.withColumn("projection", F.lit(None).cast("double")).drop("slot")
    fit = models.glm(train, design.terms, [design.exprs[t] for t in design.terms], F.col("fantasypoints"), "negbin", theta=THETA)
    expected = F.exp(linalg.linear_score(fit["beta"], [design.exprs[t] for t in design.terms]))
    complete = F.col("slot").isin(slots)
    for column in MODEL_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    return rows.withColumn("projection", F.when(complete, expected)).drop("slot")


def slate_projections(pages: DataFrame, facts: DataFrame, register: DataFrame) -> DataFrame:
    """Projected points of every listed batter, from a model of the games before the earliest lineup page."""
    features = cut_lineage(slate_features(pages, facts, register))
    listed = pages.join(features.select("page_id").distinct(), "page_id", "left_semi")
    first = listed.agg(F.date_format(F.min("page_date"), "yyyyMMdd")).first()[0]
    earlier = facts.where(_day() < F.lit(first))
    return project(cut_lineage(training_rows(earlier)), features).select(*SLATE_KEY, "bat_id", "projection")


def projection_backtest(facts: DataFrame) -> DataFrame:
    """How well the projection model, trained on all earlier seasons, projects each season.

    One row per season with an earlier one. Rows whose lineup slot never
    occurs in the training seasons are not projected. With fewer than
    ``MIN_TRAINING`` rows no model is fitted and only the baseline, the mean
    of the training rows, is scored. All seasons' models are fitted together:
    each step is one pass in which a row counts for every later season.
    """
    spark, points = facts.sparkSession, F.col("fantasypoints")
    rows = cut_lineage(training_rows(facts))
    seasons = rows.groupBy("year_id").agg(F.count(F.lit(1)), F.sum(points)).orderBy("year_id").collect()
    tested, n, total = [], 0, 0.0
    for year, count, scored in seasons:
        if n:
            tested.append((year, n, total / n))
        n, total = n + count, total + scored
    known = spark.createDataFrame(tested, "year_id int, train_rows bigint, train_mean double")
    design = build_design(rows, FORMULA)
    xs = [design.exprs[t] for t in design.terms]
    fitted = [F.lit(year) for year, count, _ in tested if count >= MIN_TRAINING]
    betas = {}
    if fitted:
        later = F.filter(F.array(*fitted), lambda season: season > F.col("year_id"))
        betas = linalg.irls_by_group(rows.withColumn("season", F.explode(later)), xs, points, F.col("season"), "negbin", theta=THETA)
    first = rows.groupBy(F.col("slot").alias("seen_slot")).agg(F.min("year_id").alias("first_year"))
    projected = (rows.join(first, (F.col("slot") == F.col("seen_slot")) & (F.col("year_id") > F.col("first_year")))
                 .join(F.broadcast(known), "year_id")  # one row per season
                 .withColumn("projection", F.exp(linalg.score_by_group(betas, F.col("year_id"), xs))))
    miss = F.col("projection") - points
    vary = (F.min("projection") < F.max("projection")) & (F.min(points) < F.max(points))
    errors = projected.groupBy("year_id").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(F.abs(miss)).alias("mae"),
        F.avg(miss).alias("bias"), F.when(vary, F.corr("projection", points)).alias("correlation"),
        F.sqrt(F.avg((F.col("train_mean") - points) ** 2)).alias("baseline_rmse"))
    return known.join(errors, "year_id", "left").select(
        "year_id", "train_rows", F.coalesce("test_rows", F.lit(0).cast("bigint")).alias("test_rows"), "rmse", "mae", "bias", "correlation",
        "baseline_rmse")


def slate_pitcher_features(pages: DataFrame, plays: DataFrame, games: DataFrame, register: DataFrame) -> DataFrame:
    """Every listed starter with recent points and the form of the lineup to be faced."""
    per_game = (batting.pitcher_game_points(plays, games).groupBy("year_id", "game_id", "game_key", "pit_id")
                .agg(F.sum(F.col("pitchingpoints").cast("decimal(12,1)")).alias("points")))  # tenths add up exactly

    def recent(w) -> dict[str, Column]:
        return {"n": F.count(F.lit(1)).over(w.rowsBetween(1 - WIDTH, 0)), "total": F.sum("points").over(w.rowsBetween(1 - WIDTH, 0)).cast("double")}

    rolled = sequence_windows(per_game, ["pit_id"], ["year_id", "game_id"], ["game_key", "game_id"], ["game_id"], recent, WIDTH,
                              coarse=F.substring("game_key", 1, 6))
    form = (rolled.groupBy("pit_id", _day().alias("day")).agg(F.max_by(F.struct("n", "total"), "_pos").alias("f"))
            .select("pit_id", "day", "f.*"))
    days = pages.select("page_id", F.date_format("page_date", "yyyyMMdd").alias("day"))
    listed = starters(pages, register).join(days, "page_id")
    own = asof_join(listed, form, ["pit_id"], "day", "day", _season, found="form")
    faced = slate_features(pages, batting.batter_game_facts(plays, games), register).groupBy(
        F.col("page_id").alias("f_page"), F.col("game_id").alias("f_game"), F.col("team").alias("f_team")).agg(
        F.count("woba10").cast("int").alias("opponents"), F.avg("woba10").alias("opponent_woba10"), F.avg("iso10").alias("opponent_iso10"))
    other = F.when(F.col("team") == F.col("home_team_id"), F.col("away_team_id")).otherwise(F.col("home_team_id"))
    match = (F.col("page_id") == F.col("f_page")) & F.col("game_id").eqNullSafe(F.col("f_game")) & other.eqNullSafe(F.col("f_team"))
    return own.join(faced, match, "left").select(
        "page_id", "game_id", "team", "pit_id", "pit_hand_cd", F.coalesce("form.n", F.lit(0)).cast("int").alias("form_games"),
        (F.col("form.total") / F.col("form.n")).alias("points10"), F.coalesce("opponents", F.lit(0)).alias("opponents"), "opponent_woba10", "opponent_iso10")


def slate_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slate_features(tables.read_pages(spark, data_dir), batting.batter_game_facts_job(spark, data_dir),
                          tables.read_register(spark, data_dir))


def slate_projections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slate_projections(tables.read_pages(spark, data_dir), batting.batter_game_facts_job(spark, data_dir),
                             tables.read_register(spark, data_dir))


def projection_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return projection_backtest(batting.batter_game_facts_job(spark, data_dir))


def slate_pitcher_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slate_pitcher_features(tables.read_pages(spark, data_dir), tables.read_plays(spark, data_dir),
                                  tables.read_games(spark, data_dir), tables.read_register(spark, data_dir))


def write_projections(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the projections of all stored slates as a table."""
    slate_projections_job(spark, data_dir).write.mode("overwrite").parquet(path)
