"""Form as of a date, leak-free training rows and slate projections."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.operators.ordered import asof_join
from dugout.plans import batting, projections
from dugout.sources import tables
from test_worked_examples import play

COUNTERS = ["gameab", "gamepa", "gamehits", "gameballs", "gamesingles", "gamedoubles", "gametriples", "gamehr", "gameubb", "gameibb"]


def facts_frame(spark, rows):
    """Game rows of (batter, pitcher hand, date and game number, points, counters...)."""
    names = "bat_id string, pit_hand_cd string, year_id int, game_id string, game_key string, bat_hand_cd string, bat_lineup_id int, fantasypoints double, "
    return spark.createDataFrame([(b, h, int(k[:4]), "AAA" + k, k, "L", slot, p, *c) for b, h, k, slot, p, c in rows],
                                 names + ", ".join(f"{c} long" for c in COUNTERS))


def random_facts(seed, n=400):
    rng = random.Random(seed)
    keys = sorted({f"{rng.randrange(2019, 2022)}{rng.randrange(4, 7):02d}{rng.randrange(1, 29):02d}{rng.randrange(3)}" for _ in range(n)})
    return [(rng.choice("abc"), rng.choice("LR"), k, rng.randrange(1, 10), float(rng.randrange(0, 20)), [rng.randrange(0, 5) for _ in COUNTERS]) for k in keys]


def test_asof_join_takes_the_latest_earlier_row(spark):
    rng = random.Random(1)
    right = {(k, f"{rng.randrange(2000, 2006)}-{rng.randrange(10, 13)}"): n for n, k in enumerate("aab" * 8)}
    left = [(i, rng.choice(["a", "b", "c", None]), f"{rng.randrange(1999, 2008)}-{rng.randrange(10, 13)}") for i in range(200)]
    joined = asof_join(spark.createDataFrame(left, "i int, k string, t string"),
                       spark.createDataFrame([(k, t, n) for (k, t), n in right.items()], "k string, at string, n int"),
                       ["k"], "t", "at", lambda t: F.substring(t, 1, 4))
    found = {r.i: r.found and (r.found.at, r.found.n) for r in joined.collect()}
    assert found == {i: max(((at, n) for (key, at), n in right.items() if key == k and at < t), default=None) for i, k, t in left}


def test_form_covers_the_last_ten_games_before_the_day(spark):
    rows = random_facts(2)
    facts = facts_frame(spark, rows)
    asked = [(i, b, h, f"{y}0510") for i, (b, h, y) in enumerate((b, h, y) for b in ("a", "b", "zz", None) for h in ("L", "R") for y in range(2018, 2023))]
    # Days on which the batter plays: the games of that day must not count.
    asked += [(1000 + i, b, h, k[:8]) for i, (b, h, k, *_) in enumerate(rows)]
    found = projections.with_form(spark.createDataFrame(asked, "i int, bat_id string, pit_hand_cd string, day string"), facts, "day")
    found = {r.i: r for r in found.collect()}
    assert len(found) == len(asked)
    for i, b, h, day in asked:
        past = sorted((k, c) for x, y, k, _, _, c in rows if (x, y) == (b, h) and k[:8] < day)[-10:]
        s = dict(zip(COUNTERS, np.sum([c for _, c in past], axis=0) if past else [None] * len(COUNTERS)))
        r = found[i]
        assert (r.form_games, r.ab10, r.pa10, r.hits10, r.balls10) == (len(past), *[s[c] for c in COUNTERS[:4]])
        if past:
            extra = s["gamedoubles"] + s["gametriples"] + s["gamehr"]
            worth = .7 * (s["gameubb"] + s["gameibb"]) + .9 * s["gamesingles"] + 1.25 * s["gamedoubles"] + 1.6 * s["gametriples"] + 2 * s["gamehr"]
            assert r.eb10 == extra and r.iso10 == (pytest.approx(extra / s["gameab"]) if s["gameab"] else None)
            assert r.woba10 == (pytest.approx(worth / s["gamepa"]) if s["gamepa"] else None)


def test_projections_learn_planted_effects_and_ignore_the_future(spark):
    rng = np.random.default_rng(3)
    slots = rng.integers(1, 4, 4000)
    form = rng.normal(0, 1, (4000, 6))
    means = np.exp(1 + 0.3 * (slots == 2) + 0.2 * form[:, 0])
    points = rng.negative_binomial(10, 10 / (10 + means))
    names = ", ".join(f"{c} double" for c in projections.MODEL_COLUMNS)
    train = spark.createDataFrame([(str(s), float(y), *map(float, f)) for s, y, f in zip(slots, points, form)], f"slot string, fantasypoints double, {names}")
    asked = spark.createDataFrame([(1, *[0.0] * 6), (2, 1.0, *[0.0] * 5), (9, *[0.0] * 6), (1, None, *[0.0] * 5)], f"bat_lineup_id int, {names}")
    found = [r.projection for r in projections.project(train, asked).collect()]
    assert found[:2] == [pytest.approx(np.exp(1), rel=0.1), pytest.approx(np.exp(1.5), rel=0.1)] and found[2:] == [None, None]
    rows = random_facts(4)
    day = max(k for _, _, k, *_ in rows)[:8]
    before = projections.training_rows(facts_frame(spark, [r for r in rows if r[2][:8] < day])).collect()
    after = projections.training_rows(facts_frame(spark, rows)).where(F.col("day") < day).collect()
    assert sorted(before) == sorted(after) and before


def test_a_game_never_changes_its_own_rates(spark, sf0001):
    schema, games_schema = tables.read_plays(spark, sf0001).schema, tables.read_games(spark, sf0001).schema
    ids = ["NYA201604010", "BOS201604011", "BOS201604012", "NYA201704010"]
    games = spark.createDataFrame([tuple(g if f.name == "game_id" else int(g[3:7]) if f.name == "year_id" else None for f in games_schema) for g in ids], games_schema)

    def rates(event):
        plays = [play(1, ids[0], 1, "R", 20, "T", 0, 0), play(1, ids[1], 1, "R", event, "T", 0, 0), play(1, ids[2], 1, "R", 23, "T", 0, 0),
                 play(1, ids[3], 1, "R", 23, "T", 0, 0, year=2017)]
        rows = batting.pregame_matchup_training(spark.createDataFrame(plays, schema), games).collect()
        return {r.game_id: (r.matchup, r.prior_pa, r.woba, r.iso, r.split) for r in rows}

    out, homer = rates(2), rates(23)
    assert out[ids[0]] == homer[ids[0]] == ("lr", 0, None, None, "train")
    assert out[ids[1]] == homer[ids[1]] == ("lr", 1, 0.9, 0.0, "train")
    assert out[ids[2]] == ("lr", 2, 0.45, 0.0, "train") and homer[ids[2]] == ("lr", 2, 1.45, 0.5, "train")
    assert out[ids[3]] == ("lr", 0, None, None, "test")


def test_backtest_equals_one_model_per_season(spark, sf001):
    facts = batting.batter_game_facts_job(spark, sf001).persist()
    got = {r.year_id: r for r in projections.projection_backtest(facts).collect()}
    season = max(year for year, r in got.items() if r.rmse is not None)
    rows = projections.training_rows(facts).withColumn("bat_lineup_id", F.col("slot")).persist()
    alone = projections.project(rows.where(F.col("year_id") < season), rows.where(F.col("year_id") == season)).toPandas()
    alone = alone.dropna(subset=["projection"])
    miss = alone.projection - alone.fantasypoints
    assert got[season].test_rows == len(alone) and got[season].train_rows == rows.where(F.col("year_id") < season).count()
    assert got[season].rmse == pytest.approx((miss ** 2).mean() ** 0.5, rel=1e-6)
    assert got[season].bias == pytest.approx(miss.mean(), rel=1e-5, abs=1e-6)
    assert all(r.rmse is None and r.baseline_rmse is not None for r in got.values() if r.train_rows < 100 and r.test_rows)


def test_later_seasons_leave_the_backtest_of_earlier_ones(spark, sf001):
    facts = batting.batter_game_facts_job(spark, sf001)
    whole = {r.year_id: r for r in projections.projection_backtest(facts).collect()}
    last = sorted(whole)[-4]
    for r in projections.projection_backtest(facts.where(F.col("year_id") <= last)).collect():
        for got, want in zip(r, whole[r.year_id]):
            assert got == want if want is None else got == pytest.approx(want, rel=1e-6)
    assert projections.projection_backtest(facts.where(F.lit(False))).collect() == []
