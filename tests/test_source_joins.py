"""Jobs that bring play results and pitch tracking together."""

from __future__ import annotations

import datetime as dt

from dugout.plans import batting, tracking


def test_reconciliation_by_hand(spark):
    plays = spark.createDataFrame(
        [("NYA202004010", 2020, 1, "T", 20), ("NYA202004010", 2020, 1, "T", 3), ("NYA202004010", 2020, 2, "F", 14),
         ("BOS202004010", 2020, 1, "F", 4), ("BOS201904010", 2019, 1, "T", 2)],
        "game_id string, year_id int, seq_events int, ab_fl string, event_cd int")
    day = dt.date(2020, 4, 1)
    pitches = spark.createDataFrame(
        [(1, day, 2020, "NYY", 1), (1, day, 2020, "NYY", 1), (1, day, 2020, "NYY", 2), (1, day, 2020, "NYY", 3),
         (2, day, 2020, "SEA", 1)],
        "game_pk bigint, game_date date, game_year int, home_team string, at_bat_number int")
    got = {tuple(r) for r in tracking.source_reconciliation(plays, pitches).collect()}
    assert got == {("NYA202004010", "both", 2, 3, 1), ("BOS202004010", "plays_only", 0, None, None),
                   ("SEA202004010", "tracking_only", None, 1, None)}


def test_contact_form_matches_pandas(spark, sf001):
    games = tracking.tracking_batter_game_job(spark, sf001)
    facts = batting.batter_game_facts_job(spark, sf001)
    got = tracking.contact_form_training(games, facts).toPandas().set_index(["game_pk", "batter_id"]).sort_index()
    want = games.toPandas().sort_values(["game_date", "game_pk"]).reset_index(drop=True)
    by = want.groupby("batter_id")
    want["games10"] = by.cumcount().clip(upper=10)
    for c in tracking.CONTACT_COUNTS:
        want[f"{c}10"] = by[c].transform(lambda s: s.shift().rolling(10, min_periods=1).sum())
    points = facts.toPandas().groupby(["bat_id", "game_id"]).fantasypoints.sum().rename("points").reset_index()
    want = want.dropna(subset=["bat_id"]).merge(points, on=["bat_id", "game_id"])
    want = want.set_index(["game_pk", "batter_id"]).sort_index()
    assert len(got) > 0 and list(got.index) == list(want.index)
    assert (got.games10 == want.games10).all() and (got.fantasypoints == want.points).all()
    for c in tracking.CONTACT_COUNTS:
        assert (got[f"{c}10"].fillna(-1) == want[f"{c}10"].fillna(-1)).all()
