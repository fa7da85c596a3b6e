"""The incremental tracking load ends equal to the batch tables, survives restarts and
ignores re-deliveries. Landed files are built here from the test pitch table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dugout.plans.tracking import tracking_batter_game, tracking_pitcher_game
from dugout.sources import tables
from dugout.streaming import tracking_load
from dugout.streaming.tracking_load import land_files, read_tables, run_tracking_load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def landed(spark, sf0001, tmp_path):
    pitches = tables.read_pitches(spark, sf0001)
    folder = str(tmp_path / "landed")
    land_files(pitches, folder)
    return pitches, folder


def test_stream_equals_batch_and_restart_changes_nothing(spark, sf0001, landed, tmp_path):
    pitches, folder = landed
    register = tables.read_register(spark, sf0001)
    schema = spark.read.parquet(folder).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_tracking_load(spark, folder, schema, register, out, ckpt, max_files_per_trigger=3)
    batter, pitcher = read_tables(spark, out)
    want_b, want_p = tracking_batter_game(pitches, register), tracking_pitcher_game(pitches, register)
    assert _rows(batter.select(*want_b.columns)) == _rows(want_b)
    assert _rows(pitcher.select(*want_p.columns)) == _rows(want_p)

    run_tracking_load(spark, folder, schema, register, out, ckpt)
    assert _rows(read_tables(spark, out)[0].select(*want_b.columns)) == _rows(want_b)

    # A file landing a week later repeats some pitches: the tables do not change.
    again = pitches.limit(200).withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 7 DAYS"))
    land_files(again, folder)
    run_tracking_load(spark, folder, schema, register, out, ckpt)
    assert _rows(read_tables(spark, out)[0].select(*want_b.columns)) == _rows(want_b)


def test_bad_batch_fails_loudly(spark, landed, tmp_path):
    _, folder = landed
    schema = spark.read.parquet(folder).schema
    broken_register = spark.createDataFrame([(1,)], "unrelated int")
    with pytest.raises(Exception):
        run_tracking_load(spark, folder, schema, broken_register, str(tmp_path / "o"), str(tmp_path / "c"))


def test_stopped_load_goes_on_in_landing_order(spark, sf0001, tmp_path, monkeypatch):
    # A few days that each landed on several days.
    pitches = tables.read_pitches(spark, sf0001)
    busy = pitches.groupBy("game_date").agg(F.count_distinct(F.to_date("landed_at")).alias("n")).orderBy(F.desc("n"), "game_date").limit(4)
    pitches = pitches.join(busy, "game_date", "left_semi").select(*pitches.columns)
    folder, out, checkpoint = (str(tmp_path / name) for name in ("landed", "out", "checkpoint"))
    land_files(pitches, folder)
    register, schema = tables.read_register(spark, sf0001), spark.read.parquet(folder).schema
    process, days = tracking_load.process_batch, []

    def stopping(batch, register, out_dir):
        if len(days) == 2:
            days.append(None)
            raise RuntimeError("stopped between batches")
        days.append(batch.agg(F.max(F.to_date("landed_at"))).first()[0])
        process(batch, register, out_dir)

    monkeypatch.setattr(tracking_load, "process_batch", stopping)
    with pytest.raises(Exception):
        run_tracking_load(spark, folder, schema, register, out, checkpoint, max_files_per_trigger=1)
    run_tracking_load(spark, folder, schema, register, out, checkpoint, max_files_per_trigger=1)
    seen = [d for d in days if d]
    assert len(seen) > 3 and seen == sorted(seen)
    want = tracking_batter_game(pitches, register)
    assert _rows(read_tables(spark, out)[0].select(*want.columns)) == _rows(want)


def test_backlog_of_small_files_is_cut_by_bytes(spark, sf0001, landed, tmp_path):
    pitches, folder = landed
    files = list(Path(folder).rglob("part-*.parquet"))
    register, schema = tables.read_register(spark, sf0001), spark.read.parquet(folder).schema
    out, checkpoint = str(tmp_path / "out"), tmp_path / "checkpoint"
    run_tracking_load(spark, folder, schema, register, out, str(checkpoint),
                      max_bytes_per_trigger=sum(f.stat().st_size for f in files) * 2 // 3)
    batches = [f for f in (checkpoint / "commits").iterdir() if f.name.isdigit()]
    assert len(batches) == 2 < len(files)
    for got, want in zip(read_tables(spark, out), (tracking_batter_game(pitches, register), tracking_pitcher_game(pitches, register))):
        assert _rows(got.select(*want.columns)) == _rows(want)
