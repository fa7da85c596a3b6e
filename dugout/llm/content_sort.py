"""Finds exact copies by sorting documents by their content.

Two texts are equal when they agree after all white space is deleted. The rows
are range-partitioned by their content at sampled splitters and sorted, so equal
texts stand next to each other, and each row is compared in full with its
neighbour. Of equal texts the one with most characters stays, then the one with
the smallest ``doc_id``.

Splitters order rows by the first characters and the hash of the content, so
neither long texts nor a common beginning weigh on them. A text that a sample
shows to fill a good part of a partition is cut into slices by ``doc_id``; each
slice is sorted like any other text, and the few slice results are then added up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.stored import stored

# Rows sampled per partition, and copies of a text among them from which on it is sliced. A sliced text thus
# fills about a tenth of a partition or more, and there are at most ten such texts per partition.
SAMPLE_ROWS = 100
SAMPLE_COPIES = 10
HEAD = 16


def _keyed(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    row = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(True)
    return documents.select(
        F.col("doc_id"), F.length(text).alias("n_chars"), row.alias("row"),
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("content")).withColumn("mark", F.xxhash64("content"))


def frequent_contents(documents: DataFrame, partitions: int) -> DataFrame:
    """``mark`` and ``slices`` of contents that fill a good part of a partition, judged by a sample."""
    n = documents.count()
    share = min(1.0, SAMPLE_ROWS * partitions / max(n, 1))
    return (_keyed(documents.sample(share, seed=7)).groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= SAMPLE_COPIES).select("mark", F.ceil(F.col("n") / SAMPLE_COPIES).alias("slices")))


def find_copies(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of every row, and ``row`` with the columns in ``carry``.

    NULL text counts as empty, and all empty texts are copies of each other.
    Exactly one row of a group has ``kept``, also when rows repeat a ``doc_id``;
    a missing ``doc_id`` comes after all others. ``digest`` is the SHA-256 of the
    content in hexadecimal. No rows give no rows.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At most SAMPLE_ROWS / SAMPLE_COPIES rows per partition.
    frequent = F.broadcast(frequent_contents(documents, partitions))
    keyed = (_keyed(documents, carry).join(frequent, "mark", "left")
             .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("slices")) + 1, F.lit(0)))
             .withColumn("head", F.left("content", F.lit(HEAD))).drop("slices"))
    place = ["head", "mark", "slice"]
    # Equal contents are neighbours after this one exchange; the window compares neighbours and moves nothing.
    run = Window.partitionBy(*place, "content").orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"))
    runs = stored(keyed.repartitionByRange(*place).select(
        "doc_id", "row", "slice", F.sha2("content", 256).alias("digest"), (F.row_number().over(run) == 1).alias("first"),
        F.first(best).over(whole).alias("best"), F.count(F.lit(1)).over(whole).alias("size")), "sorted-runs")
    # One row per sliced text, so its number has the bound of the sample.
    sliced = (runs.where("slice > 0 AND first").groupBy("digest")
              .agg(F.min("best").alias("best_of_all"), F.sum("size").alias("size_of_all")))
    best, all_best = F.col("best"), F.coalesce("best_of_all", "best")
    out = runs.join(F.broadcast(sliced), "digest", "left").select(
        "doc_id", all_best["id"].alias("keep_id"), F.coalesce("size_of_all", "size").alias("group_size"),
        (F.col("first") & best.eqNullSafe(all_best)).alias("kept"), "digest", "row")
    return out if carry else out.drop("row")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    return find_copies(documents, documents.columns).where("kept").select("row.*")
