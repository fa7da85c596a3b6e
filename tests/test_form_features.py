"""Form features move plays in as many parts as the session names and compute the batter-games once."""

from __future__ import annotations

from dugout.plans import batting
from dugout.sources import tables


def test_small_parts_of_plays_are_not_merged(spark, sf0001):
    plays, games = tables.read_plays(spark, sf0001), tables.read_games(spark, sf0001)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert batting.feature_plays(plays, games).rdd.getNumPartitions() == parts


def test_form_reads_its_rows_once_and_sums_the_games_before(spark):
    columns = ["bat_id", "pit_hand_cd", "year_id", "game_key", "game_id", "bat_hand_cd"]
    counters = [f"game{c}" for c in batting.ROLLING_COUNTERS]
    rows = [(b, "R", 2001, f"2001040{g}0", f"AAA2001040{g}0", "L", *[g] * len(counters)) for b in ("a", "b") for g in (3, 1, 2)]
    facts = spark.createDataFrame(rows, ", ".join([f"{c} {'int' if c == 'year_id' else 'string'}" for c in columns] + [f"{c} long" for c in counters]))
    form = batting.rolling_form_features(facts, widths=range(1, 3))
    assert form._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    got = {(r.bat_id, r.game_key): (r.rollinghits_1, r.rollinghits_2) for r in form.collect()}
    assert got == {(b, f"2001040{g}0"): want for b in ("a", "b") for g, want in ((1, (None, None)), (2, (1, 1)), (3, (2, 3)))}
