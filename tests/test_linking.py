"""Links between plays and tracked pitches, on hand-made games."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout.plans import linking

DAY = dt.date(2020, 4, 1)
PLAYS = ("game_id string, year_id int, seq_events int, bat_id string, pit_id string, ab_fl string, event_cd int, rbi_ct int, "
         "bat_fate_id int, event_tx string")
PITCHES = ("game_pk bigint, game_date date, game_year int, home_team string, batter bigint, pitcher bigint, at_bat_number int, "
           "pitch_number int, type string, launch_speed double, launch_angle double, estimated_woba_using_speedangle double, landed_at int")


def play(seq, bat, event=20, text="", game="NYA202004010", pit="p", ab="T"):
    return game, 2020, seq, bat, pit, ab, event, None, 0, text


def pitch(batter, at_bat, number=1, kind="S", speed=None, landed=1, pk=1, pitcher=9):
    return pk, DAY, 2020, "NYY", batter, pitcher, at_bat, number, kind, speed, None, None, landed


@pytest.fixture(scope="module")
def register(spark):
    return spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "key_mlbam bigint, key_retro string, key_bbref string")


def test_links_follow_the_order_of_appearances(spark, register):
    plays = spark.createDataFrame([
        play(1, "a"), play(1, "a", text="issued again"), play(4, "a", 4, ab="F"), play(7, "a", 14, ab="F"),
        play(2, "b"), play(3, "c"), play(3, "c", 21), play(5, "d")], PLAYS)
    pitches = spark.createDataFrame([
        pitch(1, 1), pitch(1, 1, landed=2), pitch(1, 1, 2, "X", 99.0), pitch(1, 9, 1, "B", 50.0),
        pitch(2, 2), pitch(2, 8), pitch(3, 3), pitch(4, 5)], PITCHES)
    rows = linking.linked_plate_appearances(plays, pitches, register).collect()
    assert {(r.seq_events, r.at_bat_number, r.bat_id, r.fantasypoints, r.pitches, r.launch_speed) for r in rows} == {
        (1, 1, "a", 3.0, 2, 99.0), (7, 9, "a", 3.0, 1, None)}
    left = {r.bat_id: (r.played, r.tracked, r.reason) for r in linking.unlinked_batter_games(plays, pitches, register).collect()}
    assert left == {"b": (1, 2, "counts_differ"), "c": (2, 1, "clashing_plays"), "d": (1, None, "plays_only")}


def test_recovery_needs_a_clear_majority(spark, register):
    # Tracked players 4 and 5 have no play id. Only "d" bats twice, as player 4 does; "e" and "f" fit player 5 alike.
    plays = spark.createDataFrame([play(1, "d"), play(2, "d"), play(3, "e"), play(4, "f"), play(5, "a")], PLAYS)
    pitches = spark.createDataFrame([pitch(4, 1), pitch(4, 2), pitch(5, 3), pitch(1, 5, pitcher=2)], PITCHES)
    got = {r.player_id: (r.outings, r.play_id, r.agreeing) for r in linking.player_id_recovery(plays, pitches, register).collect()}
    assert got == {4: (1, "d", 1), 5: (1, None, None), 9: (1, None, None)}
    # Two players who fit one id: neither gets it.
    twins = spark.createDataFrame([pitch(4, 1), pitch(4, 2), pitch(6, 3), pitch(6, 4)], PITCHES)
    got = linking.player_id_recovery(plays, twins, register).where(F.col("player_id").isin(4, 6)).collect()
    assert [r.play_id for r in got] == [None, None]


def test_empty_tables_give_no_rows(spark, register):
    plays, pitches = spark.createDataFrame([], PLAYS), spark.createDataFrame([], PITCHES)
    for job in (linking.linked_plate_appearances, linking.unlinked_batter_games, linking.player_id_recovery):
        assert job(plays, pitches, register).collect() == []
