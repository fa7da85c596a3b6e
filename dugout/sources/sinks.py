"""Sinks: appends, season reloads and dated snapshots of Parquet tables.

Tables are Parquet folders partitioned by a season (or date) column, so a
reload touches only its own partitions and readers prune the rest.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows, creating the table on first use; appending no rows changes nothing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_partitioned_table(spark: SparkSession, name: str, schema: StructType, location: str,
                             partition_by: tuple[str, ...] = ("year_id",), replace: bool = False) -> None:
    """Register a typed Parquet table at ``location``, partitioned by season (or the given columns).

    The table is created only if absent; with ``replace`` its catalog entry is
    dropped and created again. The table is external, so dropping it leaves the
    files at ``location`` in place.
    """
    missing = [c for c in partition_by if c not in schema.fieldNames()]
    if missing:
        raise ValueError(f"partition columns not in the schema: {missing}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    # Partition columns go last, as Spark lists them.
    ordered = [f for f in schema.fields if f.name not in partition_by] + \
        [schema[c] for c in partition_by]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")


def _existing_partitions(df: DataFrame, path: str, column: str) -> set[str]:
    """Values of ``column`` that already have a partition folder under ``path``."""
    jvm = df.sparkSession._jvm
    conf = df.sparkSession._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return set()
    prefix = f"{column}="
    out = set()
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(name[len(prefix):])
    return out


def replace_partitions(df: DataFrame, path: str, column: str, values: list | None = None) -> None:
    """Replace whole partitions of ``column``: those present in ``df`` and every one in ``values``.

    Partitions in ``values`` that get no rows are emptied, as a delete-then-insert
    reload would leave them. Other partitions are untouched.
    """
    existing = _existing_partitions(df, path, column)
    stale = [v for v in (values or []) if str(v) in existing]
    if stale:
        df = df.persist(StorageLevel.DISK_ONLY)
        present = {str(r[0]) for r in df.select(column).distinct().collect()}
    # Rebalancing gathers each value in few tasks of even size, so a partition gets few files.
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    if stale:
        empty = df.limit(0).drop(column)
        for v in stale:
            if str(v) not in present:
                empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={v}")
        df.unpersist()


def replace_seasons(df: DataFrame, path: str, years: list[int] | None = None, season_col: str = "year_id") -> None:
    """Idempotent season reload: each chosen season is replaced whole."""
    replace_partitions(df, path, season_col, years)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows to keep when deleting where ``predicate`` holds; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


class _Folder:
    """Files of a stored table, on whatever file system it lives."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm, self.path = spark._jvm, path.rstrip("/")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def names(self, name: str = "") -> list[str]:
        return [s.getPath().getName() for s in self._fs.listStatus(self._at(name))] if self.has(name) else []

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, to: str) -> None:
        if not self._fs.rename(self._at(name), self._at(to)):
            raise OSError(f"could not move {self.path}/{name} to {to}")


def finish_deletes(spark: SparkSession, path: str) -> None:
    """Complete the partition swaps of deletes that were stopped after their new files had been written."""
    table = _Folder(spark, path)
    for work in sorted(n for n in table.names() if n.startswith("_delete-")):
        for partition in table.names(f"{work}/ready"):
            if not table.has(f"{work}/replaced/{partition}"):
                table.move(partition, f"{work}/replaced/{partition}")
            if table.has(f"{work}/new/{partition}"):
                table.move(f"{work}/new/{partition}", partition)
        if table.has(f"{work}/ready"):
            table.move(f"{work}/ready", f"{work}/done")


def delete_stored_rows(spark: SparkSession, path: str, condition: Column, partition_by: str = "year_id") -> int:
    """Delete the rows of a stored, partitioned table that meet a condition; returns the number of partitions touched.

    Only partitions with such rows are rewritten. Their remaining rows go to a working folder inside the table, which
    readers ignore; once all are written, the partitions are swapped. A delete stopped before that leaves the table as it
    was, and one stopped during the swap is completed by ``finish_deletes``, which every delete calls first. Replaced
    files are moved aside into the working folder, not removed. Rows for which the condition is NULL stay.
    """
    finish_deletes(spark, path)
    table, root = _Folder(spark, path), path.rstrip("/")
    stored = spark.read.parquet(root)
    folder = F.element_at(F.split(F.input_file_name(), "/"), -2)
    # One name per partition.
    touched = [r[0] for r in stored.where(condition).select(folder.alias("folder")).distinct().collect()]
    if not touched:
        return 0
    work = f"_delete-{uuid.uuid4().hex[:12]}"
    rows = spark.read.schema(stored.schema).option("basePath", root).parquet(*[f"{root}/{name}" for name in touched])
    delete_where(rows, condition).write.partitionBy(partition_by).parquet(f"{root}/{work}/new")
    table.make(f"{work}/replaced")
    for name in touched:
        table.make(f"{work}/marked/{name}")
    # From here on the delete counts as made.
    table.move(f"{work}/marked", f"{work}/ready")
    finish_deletes(spark, path)
    return len(touched)


def snapshot(df: DataFrame, path: str, run_date: str, column: str = "run_date") -> None:
    """Save a stage output under a dated partition, replacing that date's snapshot."""
    dated = df.withColumn(column, F.lit(run_date).cast("date"))
    replace_partitions(dated, path, column, [run_date])
