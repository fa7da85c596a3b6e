"""Key and NOT NULL checks before a table is appended.

The declared keys of the input tables are not enforced upstream. These
checks report the rows that would break a key, as a DataFrame, so a load can
reject or repair them. Counting is done in stages of partial aggregation, so
a key repeated a huge number of times is combined inside each task before
any row moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: list[str], ignore: list[str] | None = None) -> DataFrame:
    """One row per key value that repeats or has a NULL part.

    Columns: the key, ``rows`` (input rows with that key), ``distinct_rows``
    (distinct whole rows among them), ``distinct_values`` (distinct rows once
    the ``ignore`` columns are dropped) and ``null_key``.
    """
    ignore = ignore or []
    cols = df.columns
    values = [c for c in cols if c not in ignore]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_value = per_row.groupBy(*values).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__d"))
    per_key = per_value.groupBy(*key).agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.sum("__d").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    out = per_key.withColumn("null_key", null_key)
    return out.where(F.col("null_key") | (F.col("rows") > 1))


def null_violations(df: DataFrame, not_null: list[str]) -> DataFrame:
    """Rows with a NULL in any column declared NOT NULL."""
    cond = F.lit(False)
    for c in not_null:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def new_rows_only(df: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not yet in ``existing`` (an append that cannot break the key)."""
    return df.join(existing.select(*key).distinct(), on=key, how="left_anti")
