"""Season reloads are idempotent and replace whole seasons, empty ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dugout.sources import sinks


def test_replace_seasons_twice_equals_once(spark, tmp_path):
    df = spark.createDataFrame([(2020, 1), (2020, 2), (2021, 3)], "year_id int, v int")
    path = str(tmp_path / "t")
    sinks.replace_seasons(df, path, [2020, 2021])
    sinks.replace_seasons(df, path, [2020, 2021])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("year_id", "v").collect()) == \
        [(2020, 1), (2020, 2), (2021, 3)]


def test_reload_replaces_only_chosen_seasons_and_empties_missing(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.replace_seasons(spark.createDataFrame([(2020, 1), (2021, 3)], "year_id int, v int"), path, None)
    sinks.replace_seasons(spark.createDataFrame([(2021, 9)], "year_id int, v int"), path, [2020, 2021])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("year_id", "v").collect()) == [(2021, 9)]


def test_append_and_delete_where_keeps_null_predicate_rows(spark, tmp_path):
    path = str(tmp_path / "a")
    df = spark.createDataFrame([(1, "x"), (2, None)], "v int, s string")
    sinks.append_table(df, path)
    sinks.append_table(df.limit(0), path)
    back = spark.read.parquet(path)
    assert back.count() == 2
    kept = sinks.delete_where(back, F.col("s") == "x")
    assert [r.v for r in kept.collect()] == [2]


def test_partitioned_table_is_created_once_and_keeps_its_files(spark, tmp_path):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    schema = StructType([StructField("year_id", IntegerType()), StructField("game_id", StringType()),
                         StructField("v", IntegerType())])
    where = str(tmp_path / "seasons")
    sinks.create_partitioned_table(spark, "season_test", schema, where)
    table = spark.table("season_test")
    assert table.columns == ["game_id", "v", "year_id"]
    sinks.replace_seasons(spark.createDataFrame([("G1", 1, 2020)], "game_id string, v int, year_id int"),
                          where, [2020])
    spark.sql("MSCK REPAIR TABLE season_test")
    sinks.create_partitioned_table(spark, "season_test", schema, where)
    assert [tuple(r) for r in spark.table("season_test").where("year_id = 2020").collect()] == [("G1", 1, 2020)]
    sinks.create_partitioned_table(spark, "season_test", schema, where, replace=True)
    spark.sql("MSCK REPAIR TABLE season_test")
    assert spark.table("season_test").count() == 1
    spark.sql("DROP TABLE season_test")


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    from pyspark.sql import Window

    from dugout.session import cut_lineage

    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    ran = df.withColumn("run", F.sum("v").over(Window.partitionBy("k").orderBy("v")))
    stored = cut_lineage(ran)
    assert sorted(tuple(r) for r in stored.collect()) == [("a", 1, 1), ("a", 2, 3), ("b", 5, 5)]
    assert "Window" not in stored._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("stop_at", [None, 0, 1, 2, 5, 10])
def test_a_stopped_delete_leaves_the_old_or_the_new_table(spark, tmp_path, monkeypatch, stop_at):
    # Season 7 holds only rows to delete; some rows have no season or no value.
    rows = [(i, i % 4 if i % 4 < 3 else None, None if i % 5 == 0 else i % 3) for i in range(40)] + [(99, 7, 0)]
    schema, path = "i int, year_id int, v int", str(tmp_path / "t")
    spark.createDataFrame(rows, schema).write.partitionBy("year_id").parquet(path)
    move, moves = sinks._Folder.move, []

    def stopping(self, name, to):
        if len(moves) == stop_at:
            raise KeyboardInterrupt
        moves.append(name)
        move(self, name, to)

    monkeypatch.setattr(sinks._Folder, "move", stopping)
    if stop_at is None:
        assert sinks.delete_stored_rows(spark, path, F.col("v") == 0) == 5
    else:
        with pytest.raises(KeyboardInterrupt):
            sinks.delete_stored_rows(spark, path, F.col("v") == 0)
    monkeypatch.setattr(sinks._Folder, "move", move)
    sinks.finish_deletes(spark, path)
    left = {(r.i, r.year_id, r.v) for r in spark.read.schema(schema).parquet(path).collect()}
    assert left == {r for r in rows if stop_at == 0 or r[2] != 0}
    # The table can be changed further, and deleting again changes nothing.
    assert (sinks.delete_stored_rows(spark, path, F.col("v") == 0) == 0) == (stop_at != 0)
    assert sinks.delete_stored_rows(spark, path, F.col("i") < 0) == 0
