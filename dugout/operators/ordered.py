"""Ordered scans that stay distributed when one key is huge.

A plain ``Window.partitionBy(k).orderBy(o)`` sends every row of a key to one
task, and ``Window.orderBy(o)`` with no key sends the whole table to one task.
The functions here split the work instead:

- ``blocked_running``: running totals over a partition key (for example a
  batter's season) computed as a running total inside small blocks (one
  game) plus the total of all earlier blocks. Only the block totals, one row
  per block, move between tasks; the rows themselves stay where they are.
- ``global_index``: 0-based positions in a global order via a range
  partitioning, with one count per range partition broadcast back (the
  number of partitions bounds that table).
- ``with_global_lags``: lagged values in a global order, from fixed-size
  chunks of positions that each carry the last few rows of the chunk before.
- ``sequence_windows``: the same chunking inside each partition key, for
  sliding windows and lags over long per-key sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import cut_lineage

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, left: Column, right: Column) -> Column:
    """Merge a running value with the value carried in from earlier blocks (NULL-aware)."""
    if kind == "sum":
        return F.when(left.isNull() & right.isNull(), F.lit(None)).otherwise(
            F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)))
    if kind == "max":
        return F.greatest(left, right)
    return F.least(left, right)


def blocked_running(df: DataFrame, values: dict[str, Column | tuple[str, Column]], partition_by: list[str],
                    block_by: list[str], block_order: list[str], row_order: list[str],
                    peers: bool = True, coarse: Column | None = None, descending: bool = False) -> DataFrame:
    """Add running aggregates of ``values`` over ``partition_by`` in a block-major order.

    ``values`` maps a name to a column (a running sum) or to ``(kind, column)``
    with kind ``sum``, ``max`` or ``min``. Rows of a partition are ordered by
    ``block_order`` (constant inside a block), then by ``row_order`` inside the
    block; ``descending`` reverses both. With ``peers`` rows tied on
    ``row_order`` within a block share their value (a RANGE frame); otherwise
    the frame ends at the row.

    ``block_by`` names the columns that identify a block together with the
    partition key. The carried-in values of earlier blocks are packed per
    ``block_by`` value, so when the input is already hash-partitioned on
    ``block_by`` the rows never move; only block totals do.

    ``coarse`` (an expression over the block columns, monotone in the block
    order, such as the month of a game) splits the carry-in computation once
    more: blocks are first combined inside each coarse bucket, then across
    buckets, so even a partition key holding a large share of all blocks is
    spread over many tasks.
    """
    specs = {n: (v if isinstance(v, tuple) else ("sum", v)) for n, v in values.items()}
    local_part = list(dict.fromkeys([*partition_by, *block_by]))
    key_cols = [c for c in partition_by if c not in block_by]

    def ordered(cols: list[str]) -> list[Column]:
        return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]

    w_local = Window.partitionBy(*local_part).orderBy(*ordered(row_order))
    if not peers:
        w_local = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = df.withColumns({f"__loc_{n}": _AGGREGATES[k](v).over(w_local) for n, (k, v) in specs.items()})

    # Block-order columns are constant inside a block, so grouping by them changes no group.
    extra_order = [c for c in block_order if c not in local_part]
    totals = df.groupBy(*local_part, *extra_order).agg(
        *[_AGGREGATES[k](v).alias(f"__tot_{n}") for n, (k, v) in specs.items()])
    before = Window.unboundedPreceding, -1
    if coarse is None:
        w_prev = Window.partitionBy(*partition_by).orderBy(*ordered(block_order)).rowsBetween(*before)
        offsets = totals.select(*local_part, *[
            _AGGREGATES[k](f"__tot_{n}").over(w_prev).alias(f"__off_{n}") for n, (k, _) in specs.items()])
    else:
        t = totals.withColumn("__coarse", coarse)
        w_in = Window.partitionBy(*partition_by, "__coarse").orderBy(*ordered(block_order)).rowsBetween(*before)
        t = t.withColumns({f"__in_{n}": _AGGREGATES[k](f"__tot_{n}").over(w_in) for n, (k, _) in specs.items()})
        ct = totals.withColumn("__coarse", coarse).groupBy(*partition_by, "__coarse").agg(
            *[_AGGREGATES[k](f"__tot_{n}").alias(f"__ct_{n}") for n, (k, _) in specs.items()])
        w_c = Window.partitionBy(*partition_by).orderBy(F.col("__coarse").desc() if descending else "__coarse") \
            .rowsBetween(*before)
        ct = ct.select(*[F.col(c).alias(f"__r_{c}") for c in [*partition_by, "__coarse"]], *[
            _AGGREGATES[k](f"__ct_{n}").over(w_c).alias(f"__co_{n}") for n, (k, _) in specs.items()])
        # NULL partition keys are keys too, so the match is NULL-safe.
        cond = [t[c].eqNullSafe(ct[f"__r_{c}"]) for c in [*partition_by, "__coarse"]]
        joined_t = t.join(ct, cond, "left")
        offsets = joined_t.select(*local_part, *[
            _combine(k, F.col(f"__in_{n}"), F.col(f"__co_{n}")).alias(f"__off_{n}") for n, (k, _) in specs.items()])
    entry = F.struct(F.struct(*key_cols).alias("k"), F.struct(*[f"__off_{n}" for n in specs]).alias("v"))
    packed = offsets.groupBy(*block_by).agg(F.map_from_entries(F.collect_list(entry)).alias("__offsets"))

    joined = with_local.join(packed, on=block_by, how="left")
    found = F.try_element_at(F.col("__offsets"), F.struct(*key_cols))
    out = joined.withColumns({n: _combine(k, F.col(f"__loc_{n}"), found[f"__off_{n}"])
                              for n, (k, _) in specs.items()})
    return out.drop("__offsets", *[f"__loc_{n}" for n in specs])


def sequence_windows(df: DataFrame, partition_by: list[str], block_by: list[str], block_order: list[str],
                     row_order: list[str], exprs, lookback: int, coarse: Column | None = None,
                     chunk_rows: int = 1 << 16, position: str = "_pos") -> DataFrame:
    """Window expressions that look back at most ``lookback`` rows, computed in bounded chunks.

    Each row gets its 1-based position in its sequence from ``blocked_running``;
    sequences are cut into chunks of ``chunk_rows`` positions and every chunk
    also receives the last ``lookback`` rows of the chunk before, so the
    windows ``exprs(w)`` (``w`` ordered by position within a chunk) see every
    row they need while no task holds more than ``chunk_rows + lookback`` rows
    of one sequence. ``row_order`` must make positions unique.
    """
    pos = blocked_running(df, {position: F.lit(1)}, partition_by, block_by, block_order, row_order,
                          peers=False, coarse=coarse)
    chunk = F.floor((F.col(position) - 1) / F.lit(chunk_rows))
    own = pos.withColumns({"__chunk": chunk, "__halo": F.lit(False)})
    halo = (pos.where(F.pmod(F.col(position) - 1, F.lit(chunk_rows)) >= chunk_rows - lookback)
            .withColumns({"__chunk": chunk + 1, "__halo": F.lit(True)}))
    w = Window.partitionBy(*partition_by, "__chunk").orderBy(position)
    out = own.unionByName(halo).withColumns(exprs(w))
    return out.where(~F.col("__halo")).drop("__chunk", "__halo")


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str, bucket,
              found: str = "found") -> DataFrame:
    """Add the latest row of ``right`` strictly before each row's own time, as the struct ``found`` (NULL if none).

    Rows match on ``by``; ``right`` should hold one row per ``by`` and time. ``bucket`` maps a time column to a coarser
    one that rises with it. The search runs inside one bucket, and what earlier buckets end with is carried in, so a key
    that holds a large share of all rows is spread over as many tasks as it has buckets.
    """
    keys = [f"__by{i}" for i in range(len(by))]
    both = [F.col(c).alias(k) for c, k in zip(by, keys)]
    value = F.struct(*[c for c in right.columns if c not in by])
    # At equal times the asking row comes first, so it does not see that time.
    asking = left.select(*both, F.col(left_time).alias("__t"), F.lit(0).alias("__kind"), F.struct("*").alias("__row"))
    known = right.select(*both, F.col(right_time).alias("__t"), F.lit(1).alias("__kind"), value.alias("__v"))
    rows = asking.unionByName(known, allowMissingColumns=True).withColumn("__bucket", bucket(F.col("__t")))
    place = [*keys, "__bucket"]
    inside = Window.partitionBy(*place).orderBy("__t", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    here = rows.withColumn("__v", F.last("__v", ignorenulls=True).over(inside)).where("__kind = 0")
    ends = rows.groupBy(*place).agg(F.max_by("__v", F.when(F.col("__kind") == 1, F.col("__t"))).alias("__end"))
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*[F.col(c).alias(f"{c}_r") for c in place], F.last("__end", ignorenulls=True).over(earlier).alias("__carried"))
    match = [F.col(c).eqNullSafe(F.col(f"{c}_r")) for c in place]
    return here.join(carried, match, "left").select("__row.*", F.coalesce("__v", "__carried").alias(found))


def _ranged(df: DataFrame, order_cols: list[str | Column], num_blocks: int | None) -> DataFrame:
    """The rows in blocks that follow the order: ``__blk`` and ``__loc``, the position inside the block.

    Range boundaries come from a sample, so a second run can draw others. The
    tagged rows are therefore stored once, and everything counted afterwards
    is counted on that copy.
    """
    n = num_blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    return cut_lineage(ranged.withColumn("__mid", F.monotonically_increasing_id()).withColumns({
        "__blk": F.shiftright(F.col("__mid"), 33),
        "__loc": F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))}).drop("__mid"))


def _block_offsets(tagged: DataFrame, weight: Column) -> DataFrame:
    """Total weight of all earlier blocks, one row per block."""
    totals = tagged.groupBy("__blk").agg(F.sum(weight).alias("__sum"))
    # One row per range partition: small by construction, so one task is fine.
    w = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select("__blk", F.coalesce(F.sum("__sum").over(w), F.lit(0)).alias("__off")))


def global_index(df: DataFrame, order_cols: list[str | Column], name: str = "_rn",
                 num_blocks: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the order of ``order_cols``.

    Ties get distinct positions in an unspecified order, so pass a total
    order when positions must be reproducible. Rows that tie on all of
    ``order_cols`` share a task; use ``value_positions`` for columns with few
    distinct values.
    """
    tagged = _ranged(df, order_cols, num_blocks)
    out = tagged.join(_block_offsets(tagged, F.lit(1)), on="__blk", how="inner")
    return out.withColumn(name, F.col("__off") + F.col("__loc")).drop("__blk", "__loc", "__off")


def value_positions(df: DataFrame, value_cols: list[str], *sums: Column, first: str = "first",
                    count: str = "cnt") -> DataFrame:
    """One row per distinct value: its ``count`` and the position of its ``first`` row in the order of values.

    ``sums`` are further aggregates per value. Rows are counted before they
    are ordered, so a value that a large share of all rows holds is one row.
    """
    tagged = _ranged(df.groupBy(*value_cols).agg(F.count(F.lit(1)).alias(count), *sums), value_cols, None)
    inside = Window.partitionBy("__blk").orderBy("__loc").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(count).over(inside), F.lit(0))
    out = tagged.withColumn("__before", before).join(_block_offsets(tagged, F.col(count)), on="__blk", how="inner")
    return out.withColumn(first, F.col("__off") + F.col("__before")).drop("__blk", "__loc", "__off", "__before")


def with_global_lags(df: DataFrame, order_cols: list[str | Column], values: list[str], lags: int,
                     chunk_rows: int = 1 << 20, index_name: str = "_rn") -> DataFrame:
    """Add ``{v}_lag{k}`` (k = 1..lags) for each value in a global order.

    Positions are cut into chunks of ``chunk_rows``; each chunk also receives
    the last ``lags`` rows of the chunk before it, so every lag is found
    inside one chunk and no task holds more than ``chunk_rows + lags`` rows.
    """
    if lags < 1 or lags >= chunk_rows:
        raise ValueError("lags must be between 1 and chunk_rows - 1")
    idx = global_index(df, order_cols, index_name)
    chunk = F.floor(F.col(index_name) / F.lit(chunk_rows))
    own = idx.withColumns({"__chunk": chunk, "__halo": F.lit(False)})
    halo = (idx.where(F.pmod(F.col(index_name), F.lit(chunk_rows)) >= chunk_rows - lags)
            .withColumns({"__chunk": chunk + 1, "__halo": F.lit(True)}))
    both = own.unionByName(halo)
    w = Window.partitionBy("__chunk").orderBy(index_name)
    lagged = both.withColumns({
        f"{v}_lag{k}": F.lag(v, k).over(w) for v in values for k in range(1, lags + 1)})
    return lagged.where(~F.col("__halo")).drop("__chunk", "__halo")
