"""Small hand-built rows with hand-worked expected values for scoring, windows and steals."""

from __future__ import annotations

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from dugout.plans import batting, exploration, season_build
from dugout.sources import tables

PLAY_COLS = ["seq_events", "year_id", "game_id", "away_team_id", "inn_ct", "bat_home_id", "outs_ct", "balls_ct",
             "strikes_ct", "pitch_seq_tx", "away_score_ct", "home_score_ct", "bat_id", "bat_hand_cd", "pit_id",
             "pit_hand_cd", "pos2_fld_id", "pos3_fld_id", "pos4_fld_id", "pos5_fld_id", "pos6_fld_id", "pos7_fld_id",
             "pos8_fld_id", "pos9_fld_id", "base1_run_id", "base2_run_id", "base3_run_id", "event_tx", "event_cd",
             "ab_fl", "rbi_ct", "bat_fate_id", "pa_ball_ct", "pa_swingmiss_strike_ct", "bat_lineup_id",
             "home_team_id", "run1_sb_fl", "run2_sb_fl", "run3_sb_fl", "pr_run1_fl", "pr_run2_fl", "pr_run3_fl"]


def play(seq, game, inn, pit_hand, event, ab, rbi, fate, bat="batr0001", runners=(None, None, None),
         flags=("F", "F", "F"), year=2016, home=None):
    d = dict.fromkeys(PLAY_COLS)
    d.update(seq_events=seq, year_id=year, game_id=game, away_team_id="BOS", inn_ct=inn, bat_home_id=0,
             bat_id=bat, bat_hand_cd="L", pit_id="pitr0001", pit_hand_cd=pit_hand, event_cd=event, ab_fl=ab,
             rbi_ct=rbi, bat_fate_id=fate, pa_ball_ct=1, pa_swingmiss_strike_ct=0, bat_lineup_id=3,
             home_team_id=home or game[:3], event_tx=f"e{seq}", base1_run_id=runners[0], base2_run_id=runners[1],
             base3_run_id=runners[2], run1_sb_fl=flags[0], run2_sb_fl=flags[1], run3_sb_fl=flags[2])
    return Row(**d)


@pytest.fixture(scope="module")
def example(spark, sf0001):
    schema = tables.read_plays(spark, sf0001).schema
    rows = [play(1, "NYA201604010", 1, "R", 20, "T", 1, 4), play(2, "NYA201604010", 1, "R", 14, "F", 0, 0),
            play(3, "NYA201604010", 5, "L", 23, "T", 2, 4), play(4, "NYA201604010", 8, "R", 3, "T", 0, 0),
            play(1, "BOS201604020", 2, "R", 21, "T", 0, 0), play(2, "BOS201604020", 6, "R", 15, "F", 0, 0)]
    plays = spark.createDataFrame(rows, schema)
    gschema = tables.read_games(spark, sf0001).schema
    games = spark.createDataFrame([
        Row(game_id=g, year_id=2016, home_team_id=g[:3], away_team_id="XXX", park_id="P", daynight_park_cd="D",
            start_game_tm=1300, attend_park_ct=1, minutes_game_ct=1, temp_park_ct=70, wind_direction_park_cd="1",
            wind_speed_park_ct=5, precip_park_cd="0", sky_park_cd="1", win_pit_id="w")
        for g in ("NYA201604010", "BOS201604020")], gschema)
    return plays, games


def test_season_build_points_and_running_counters(example):
    plays, games = example
    abl = {(r.game_id, r.seq_events): r for r in season_build.at_bat_level(plays, games).collect()}
    assert [float(abl[("NYA201604010", s)].pitching_points) for s in (1, 2, 3, 4)] == [-0.6, -0.6, -0.6, 2.0]
    assert [float(abl[("NYA201604010", s)].batting_points) for s in (1, 2, 3, 4)] == [5.0, -0.6, 10.0, 0.0]
    # Plays of one inning are peers of each other in the in-game counters.
    assert [abl[("NYA201604010", s)].game_pa for s in (1, 2, 3, 4)] == [2, 2, 3, 4]
    # Season counters run in game id text order: BOS... comes before NYA...
    assert [abl[("NYA201604010", s)].season_hits for s in (1, 2, 3, 4)] == [2, 2, 3, 3]
    assert [abl[("BOS201604020", s)].season_hits for s in (1, 2)] == [1, 1]


def test_feature_path_points_and_chronological_average(example):
    plays, games = example
    ab = {(r.game_id, r.seq_events): r for r in batting.at_bat_running_by_hand(plays, games).collect()}
    assert [ab[("NYA201604010", s)].fantasypoints for s in (1, 2, 3, 4)] == [12.0, 3.0, 21.0, 0.0]
    assert [ab[("BOS201604020", s)].fantasypoints for s in (1, 2)] == [6.0, 0.0]
    assert [ab[("NYA201604010", s)].hits for s in (1, 2, 3, 4)] == [1, 1, 2, 2]
    assert [ab[("BOS201604020", s)].hits for s in (1, 2)] == [3, 3]


def test_matchup_reduction_versus_additive_facts(example):
    plays, games = example
    gml = season_build.game_matchup_level(season_build.at_bat_level(plays, games, with_season=False))
    r = [x for x in gml.collect() if x.game_id == "NYA201604010" and x.pit_hand_cd == "R"][0]
    assert (r.game_hits, r.game_pa, float(r.batting_points)) == (2, 4, 5.0)
    facts = batting.batter_game_facts(plays, games)
    f = [x for x in facts.collect() if x.game_id == "NYA201604010" and x.pit_hand_cd == "R"][0]
    assert (f.gamehits, f.gamepa, f.fantasypoints) == (1, 3, 15.0)


def test_rolling_form_first_game_null_then_previous_game(example):
    plays, games = example
    roll = batting.rolling_form_features(batting.batter_game_facts(plays, games))
    rows = {r.game_id: r for r in roll.where("pit_hand_cd = 'R'").collect()}
    assert rows["NYA201604010"].rollinghits_10 is None
    second = rows["BOS201604020"]
    assert (second.rollinghits_10, second.rollingab_10, second.rollingpa_10) == (1, 2, 3)
    assert second.woba10 == pytest.approx((0.7 + 0.9) / 3)
    assert second.iso10 == 0.0


def test_sliding_against_expanding_windows(spark):
    vals = [3, 1, 4, 1, 5]
    facts = spark.createDataFrame(
        [("b", f"NYA20160{i + 1}010", f"20160{i + 1}010", "L", "R", 2016, float(v), v)
         for i, v in enumerate(vals)],
        "bat_id string, game_id string, game_key string, bat_hand_cd string, pit_hand_cd string, year_id int, "
        "fantasypoints double, gamehits long")
    exp = batting.lagged_expanding_stats(facts, lag=2).orderBy("game_id").collect()
    assert [r.exp_sum for r in exp] == [None, None, 3.0, 4.0, 8.0]
    assert [None if r.exp_mean is None else round(r.exp_mean, 4) for r in exp] == [None, None, 3.0, 2.0, 2.6667]
    assert [r.exp_max for r in exp] == [None, None, 3.0, 3.0, 4.0]
    assert [r.exp_min for r in exp] == [None, None, 3.0, 1.0, 1.0]
    w = Window.partitionBy(*batting.FORM_PARTITION).orderBy(*batting.FORM_ORDER).rowsBetween(-2, -1)
    sliding = facts.select("game_id", F.sum("gamehits").over(w).alias("s")).orderBy("game_id").collect()
    assert [r.s for r in sliding] == [None, 3, 4, 5, 5]


def _steal_rows(spark, sf0001, specs):
    schema = tables.read_plays(spark, sf0001).schema
    rows = []
    for i, (game, flags) in enumerate(specs):
        rows.append(play(i + 1, game, 1, "R", 4, "F", 0, 0, runners=("a", "b", "c"), flags=flags))
    return spark.createDataFrame(rows, schema)


def test_steal_credit_rules(spark, sf0001):
    specs = [("G01201604010", ("T", "F", "F")), ("G02201604010", ("T", "F", "T")),
             ("G03201604010", ("T", "T", "T")), ("G04201604010", ("T", "F", "F")),
             ("G04201604010", ("T", "F", "F")), ("G05201604010", ("F", "F", "F"))]
    plays = _steal_rows(spark, sf0001, specs)
    # The two G04 plays are identical except for their play number.
    plays = plays.withColumn("event_tx", F.lit("SB2"))
    sql_path = {(r.game_id, r.base_stl_id): r.stolen_base_points for r in season_build.stolen_bases(plays).collect()}
    r_path = {(r.game_id, r.base_stl_id): r.stolen_base_points for r in batting.steal_points_r(plays).collect()}
    assert sql_path == {("G01201604010", "a"): 3, ("G02201604010", "a"): 3, ("G02201604010", "c"): 3,
                        ("G03201604010", "a"): 3, ("G03201604010", "b"): 3, ("G04201604010", "a"): 3,
                        ("G05201604010", "c"): 3}
    assert r_path[("G04201604010", "a")] == 6
    assert r_path[("G05201604010", "c")] == 3
    assert r_path[("G03201604010", "b")] == 3


def test_unmatched_game_survives_left_join_only(example, spark):
    plays, games = example
    only_one = games.where("game_id = 'NYA201604010'")
    abl = season_build.at_bat_level(plays, only_one)
    assert abl.where("game_id = 'BOS201604020'").count() == 2
    assert abl.where("game_id = 'BOS201604020' and temp_park_ct is not null").count() == 0
    facts = batting.batter_game_facts(plays, only_one)
    assert facts.where("game_id = 'BOS201604020'").count() == 0


def test_repeated_and_corrected_plays_count_once(spark, example):
    plays, games = example
    again = plays.where("game_id = 'NYA201604010' AND seq_events = 1")
    delivered = plays.unionByName(again).unionByName(again.withColumn("event_tx", F.lit("corrected")))
    reduce = lambda p: sorted(season_build.game_matchup_level(season_build.at_bat_level(p, games, False, repeats=False)).collect(), key=str)
    assert reduce(delivered) == reduce(plays)


def test_weather_codes_lose_all_surrounding_white_space(spark):
    games = spark.createDataFrame([("g", "\t3 ", " +2\n", "1 0")], "game_id string, wind_direction_park_cd string, precip_park_cd string, sky_park_cd string")
    assert tuple(exploration.cast_weather_codes(games).first()) == ("g", 3, 2, None)
