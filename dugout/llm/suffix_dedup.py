"""Removes passages that already stand in an earlier document, exact to the byte.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller
``doc_id`` is removed. The repeated strings are found by sorting suffixes, but
only those that can repeat:

1. Whole copies are found by their digest.
2. Each string of ``LENGTH`` bytes is represented by its anchor, the short
   substring with the smallest hash in it. Equal strings have equal anchors, so
   strings whose anchor is in no other document are unique and need no sorting.
3. The suffixes that remain are sorted deep-shallow: multikey quicksort orders
   them by their first bytes, and blind tries order the groups that share a
   longer prefix. Suffixes equal over ``LENGTH`` bytes stand together, and all
   but those of the smallest ``doc_id`` are marked.

Equal stretches are combined inside a task before they move, and an anchor held
by very many documents is split into its single strings, so a passage that
stands in a large share of all documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.stored import stored

LENGTH = 50
ANCHOR = 18
SHALLOW = 16
# Strings of one anchor that travel together, and documents from which on an anchor is split.
STRETCH = 64
HOT_ANCHOR = 4096
# Groups that multikey quicksort does not split further.
SMALL_GROUP = 32_768
# Strings sorted at a time in a task.
SORT_ROWS = 400_000
_FACTOR = 0x9E3779B97F4A7C15


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every run of ``size`` bytes, joined from runs of doubling length."""
    run, length, factor = data.astype(np.uint64) + np.uint64(1), 1, _FACTOR
    out, done = None, 0
    while True:
        if size & length:
            if out is None:
                out = run
            else:
                n = len(data) - done - length + 1
                out = out[:n] * np.uint64(factor) + run[done:done + n]
            done += length
        if done == size:
            break
        run = run[:-length] * np.uint64(factor) + run[length:]
        length, factor = 2 * length, factor * factor % (1 << 64)
    out = (out ^ out >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(32)


def anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the string of ``LENGTH`` bytes at each position."""
    low, length, width = _window_hashes(data, ANCHOR), 1, LENGTH - ANCHOR + 1
    while 2 * length <= width:
        low = np.minimum(low[:-length], low[length:])
        length *= 2
    rest = width - length
    # 48 bits tell anchors apart well enough, as a chance match only means more strings to sort.
    return ((np.minimum(low[:-rest], low[rest:]) if rest else low) >> np.uint64(16)).view(np.int64)


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def multikey_quicksort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a matrix, and which rows in that order start a group of equal rows.

    Every group is split by the current word of its middle row into smaller, equal and greater rows; equal rows go on
    with the next word. All groups are split at once; those of ``SMALL_GROUP`` rows or less are finished by a plain sort.
    """
    n, width = words.shape
    order, depth, new = np.arange(n), np.zeros(n, np.int64), np.arange(n) == 0
    rows, small = np.arange(n), []
    while len(rows):
        starts = np.flatnonzero(new[rows])
        sizes = np.diff(np.append(starts, len(rows)))
        unsorted = np.repeat((sizes > 1) & (depth[rows[starts]] < width), sizes)
        large = np.repeat(sizes > SMALL_GROUP, sizes)
        if not (unsorted & large).all():
            small.append(rows[unsorted & ~large])
            rows = rows[unsorted & large]
            continue
        group = np.repeat(np.arange(len(starts)), sizes)
        word = words[order[rows], depth[rows]]
        pivot = word[starts + sizes // 2][group]
        smaller, equal = word < pivot, word == pivot
        n_smaller, n_equal = np.add.reduceat(smaller, starts, dtype=np.int64), np.add.reduceat(equal, starts, dtype=np.int64)
        # Each row's place within its part of the group.
        before = [np.cumsum(part) - part for part in (smaller, equal, ~(smaller | equal))]
        at = [b - b[starts][group] for b in before]
        place = starts[group] + np.where(smaller, at[0], n_smaller[group] + np.where(equal, at[1], n_equal[group] + at[2]))
        order[rows[place]], depth[rows[place]] = order[rows], depth[rows] + equal
        new[rows[starts + n_smaller]] = True
        greater = n_smaller + n_equal < sizes
        new[rows[(starts + n_smaller + n_equal)[greater]]] = True
    rows = np.sort(np.concatenate(small)) if small else rows
    if len(rows):
        group = np.cumsum(new[rows])
        by = np.lexsort((*words[order[rows]].T[::-1], group))
        order[rows] = order[rows[by]]
        word = words[order[rows]]
        new[rows[1:]] |= (word[1:] != word[:-1]).any(axis=1) & (group[1:] == group[:-1])
    return order, new


def deep_shallow_sort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and for each row in that order the number of its group of equal rows."""
    heads = strings[:, :SHALLOW].copy().view(">u8").astype(np.uint64)
    order, new = multikey_quicksort(heads)
    # Blind tries: compare with one member per group and branch where the first member differs.
    open_rows = np.arange(len(order))
    while len(open_rows):
        group = np.cumsum(new[open_rows]) - 1
        starts = np.flatnonzero(new[open_rows])
        several = np.diff(np.append(starts, len(open_rows))) > 1
        open_rows = open_rows[several[group]]
        if not len(open_rows):
            break
        starts = np.flatnonzero(new[open_rows])
        group = np.cumsum(new[open_rows]) - 1
        tails = strings[order[open_rows], SHALLOW:]
        differs = tails != tails[starts][group]
        depth = np.where(differs.any(axis=1), differs.argmax(axis=1), differs.shape[1])
        branch = np.minimum.reduceat(depth, starts)[group]
        split = branch < differs.shape[1]
        open_rows, group, tails, branch = open_rows[split], group[split], tails[split], branch[split]
        byte = tails[np.arange(len(tails)), branch]
        by = np.lexsort((byte, group))
        order[open_rows] = order[open_rows[by]]
        byte, group = byte[by], group[by]
        if len(open_rows):
            new[open_rows[1:]] |= (byte[1:] != byte[:-1]) & (group[1:] == group[:-1])
    return order, np.cumsum(new) - 1


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct anchors of every text that is no copy of an earlier one."""
    for batch in batches:
        batch = batch[~batch["copy"]]
        found = [np.unique(anchors(np.frombuffer(data, np.uint8))) if len(data) >= LENGTH else np.zeros(0, np.int64)
                 for data in map(_bytes_of, batch["text"])]
        if found:
            sizes = [len(f) for f in found]
            yield pd.DataFrame({"anchor": np.concatenate(found), "slot": np.repeat(batch["slot"].to_numpy(), sizes)})


def _shared_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows, sorted by anchor, whose anchor has at least two; at most ``HOT_ANCHOR`` rows of one are held back."""
    held, hot = None, False
    for batch in batches:
        last = held["anchor"].iat[-1] if held is not None else None
        if hot and last is not None:
            # The open anchor is known to be hot: pass its rows on.
            more = batch["anchor"].to_numpy() == last
            yield batch[more].assign(hot=True)
            if more.all():
                continue
            batch, held, hot = batch[~more], None, False
        rows = batch if held is None else pd.concat([held, batch])
        key = rows["anchor"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
        if not len(starts):
            continue
        sizes = np.diff(np.append(starts, len(key)))
        size = np.repeat(sizes, sizes)
        done = np.arange(len(key)) < starts[-1]
        yield rows[done & (size > 1)].assign(hot=size[done & (size > 1)] >= HOT_ANCHOR)
        held = rows[~done]
        if len(held) >= HOT_ANCHOR:
            yield held.assign(hot=True)
            held, hot = held.tail(1), True
    if held is not None and not hot and len(held) > 1:
        yield held.assign(hot=False)


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Text around shared anchors, once per task and content; later documents with equal content are marked at once."""
    for batch in batches:
        keys, docs, marks, starts, texts, seen = [], [], [], [], [], {}
        batch = batch.sort_values("doc_id")
        for doc, mark, text, shared, hot in zip(batch["doc_id"], batch["mark"], batch["text"], batch["anchors"], batch["hot"]):
            data = _bytes_of(text)
            if len(data) < LENGTH:
                # A short text gets anchors only by sharing its slot with another one.
                continue
            anchor = anchors(np.frombuffer(data, np.uint8))
            cuts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            ends = np.append(cuts[1:], len(anchor))
            hot = set(hot)
            inside = np.isin(anchor[cuts], shared)
            for a, b in zip(cuts[inside].tolist(), ends[inside].tolist()):
                key = int(anchor[a])
                step = 1 if key in hot else STRETCH
                for at in range(a, b, step):
                    part = data[at:min(at + step, b) + LENGTH - 1]
                    first = seen.setdefault(part, doc)
                    known = first < doc
                    if first == doc or known:
                        keys.append(doc if known else xxhash.xxh3_64_intdigest(part) - (1 << 63) if step == 1 else key)
                        docs.append(doc)
                        marks.append(mark)
                        starts.append(at)
                        texts.append(len(part).to_bytes(4, "big") if known else part)
        yield pd.DataFrame({"key": np.array(keys, np.int64), "doc_id": docs, "mark": marks, "start": starts, "part": texts})


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Marked runs (``start``, ``length``) among the stretches of some anchors."""
    parts, doc = rows["part"].to_numpy(), rows["doc_id"].to_numpy()
    sizes = np.array([len(p) - LENGTH + 1 for p in parts])
    flat = np.frombuffer(b"".join(parts), np.uint8)
    offset = np.concatenate([[0], np.cumsum(sizes + LENGTH - 1)[:-1]])
    owner = np.repeat(np.arange(len(parts)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    strings = np.lib.stride_tricks.sliding_window_view(flat, LENGTH)[offset[owner] + within]
    order, group = deep_shallow_sort(strings)
    first = np.minimum.reduceat(doc[owner[order]], np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])))
    marked = np.zeros(len(owner), bool)
    marked[order] = first[group] < doc[owner[order]]
    owner, within = owner[marked], within[marked]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1)])) if len(owner) else []
    runs = rows.iloc[owner[new]][["doc_id", "mark", "start"]] if len(owner) else rows.iloc[:0][["doc_id", "mark", "start"]]
    length = np.diff(np.append(new, len(owner))) + LENGTH - 1 if len(owner) else []
    return runs.assign(start=runs["start"].to_numpy() + (within[new] if len(owner) else 0), length=length)


def _sort_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marked runs of stretches sorted by key; whole keys are sorted together."""
    held, size = [], 0
    for batch in batches:
        known = batch["part"].str.len() < LENGTH
        if known.any():
            lengths = [int.from_bytes(p, "big") for p in batch["part"][known]]
            yield batch[known][["doc_id", "mark", "start"]].assign(length=lengths)
        batch = batch[~known]
        if not len(batch):
            continue
        for at in range(0, len(batch), 10_000):
            piece = batch.iloc[at:at + 10_000]
            key = piece["key"].to_numpy()
            if size >= SORT_ROWS:
                # Everything before the newest key is complete.
                rows = pd.concat(held)
                open_key = rows["key"].to_numpy() == rows["key"].iat[-1]
                if not open_key.all():
                    yield _repeated(rows[~open_key])
                    held = [rows[open_key]]
                    size = 20 * int(open_key.sum())
            held.append(piece)
            size += 20 * len(key)
    if held:
        yield _repeated(pd.concat(held))


def _cut(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the spans, the bytes removed and the number of separate runs."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data) - len(left), runs


def _cut_spans(whole_characters: bool):
    """Column function that cuts the marked runs out of a text."""

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(text: pd.Series, copy: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for t, whole, found in zip(text, copy, runs):
            data = _bytes_of(t)
            spans = [] if found is None else [(s["start"], s["start"] + s["length"]) for s in found]
            if whole and len(data) >= LENGTH:
                spans = [(0, len(data))]
            kept, removed, n_spans = _cut(data, spans)
            out.append((kept.decode("utf-8", "ignore").encode() if whole_characters else kept, len(data), removed, n_spans))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def remove_repeated_passages(documents: DataFrame, whole_characters: bool = False, with_nameless: bool = True) -> DataFrame:
    """``slot``, ``doc_id``, ``mark``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    NULL text counts as empty. Rows with the same ``doc_id`` never remove each
    other's text, and a row without a ``doc_id`` keeps all of it. ``mark`` is
    the hash of the text, which tells apart rows that repeat an id. With
    ``whole_characters`` a character of which only a part repeats is removed
    whole. Without ``with_nameless`` rows without a ``doc_id`` are left out and
    the result stays partitioned by ``slot``, a hash of ``doc_id`` and ``mark``.
    """
    keys = ["doc_id", "mark"]
    # A cast that changes nothing would keep Spark from seeing that the exchanges below are the same.
    doc_id = F.col("doc_id") if dict(documents.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("long").alias("doc_id")
    # All that is found about a row comes back to it by a short hash, its slot. Rows that share a slot sort out by
    # their keys what is theirs.
    rows = documents.select(doc_id, F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("mark", F.xxhash64("text")).withColumn("slot", F.hash(*keys))
    named = rows.where("doc_id IS NOT NULL")
    # Every use below needs the same columns and rows, so Spark moves the texts once and reuses the exchange.
    texts = named.repartition("slot")
    digests = stored(named.select("slot", *keys, F.unhex(F.md5("text")).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = stored(digests.join(first, "digest").where("doc_id > first").groupBy("slot")
                    .agg(F.collect_set(F.struct(*keys)).alias("copies")), "copies")

    own = F.struct(*keys)
    flagged = texts.join(copies, "slot", "left").withColumn("copy", F.coalesce(F.array_contains("copies", own), F.lit(False)))
    shared = (flagged.select("text", "copy", "slot").mapInPandas(_anchor_rows, "anchor long, slot int")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInPandas(_shared_anchors, "anchor long, slot int, hot boolean"))
    # Moved before they are collected: single rows take less room than partly filled sets.
    wanted = (shared.repartition("slot").groupBy("slot")
              .agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("hot"), F.col("anchor"))).alias("hot")))
    stretches = texts.join(wanted, "slot").select(*keys, "text", "anchors", "hot").mapInPandas(
        _stretches, "key long, doc_id long, mark long, start int, part binary")
    runs = stretches.repartition("key").sortWithinPartitions("key").mapInPandas(
        _sort_stretches, "doc_id long, mark long, start int, length int")
    spans = runs.groupBy(F.hash(*keys).alias("slot")).agg(F.collect_list(F.struct(*keys, "start", "length")).alias("spans"))
    mine = F.filter("spans", lambda s: (s["doc_id"] == F.col("doc_id")) & (s["mark"] == F.col("mark")))
    known = flagged.join(spans, "slot", "left").select("slot", *keys, "text", "copy", mine.alias("spans"))
    if with_nameless:
        known = known.unionByName(rows.where("doc_id IS NULL").select(
            "slot", *keys, "text", F.lit(False).alias("copy"), F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")))
    cut = _cut_spans(whole_characters)("text", "copy", "spans")
    return known.select("slot", *keys, cut.alias("cut")).select("slot", *keys, "cut.*")


def with_passages_cut(documents: DataFrame) -> DataFrame:
    """The documents with all columns and their ``text`` shortened; ``n_chars``, if there, is counted anew."""
    # One entry per slot, nearly always of one text, so the texts stay where they were cut.
    kept = (remove_repeated_passages(documents, whole_characters=True, with_nameless=False)
            .groupBy(F.col("slot").alias("__slot")).agg(F.collect_list(F.struct("doc_id", "mark", "kept")).alias("__kept")))
    # Only the other columns move again.
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(*others, F.col("doc_id").cast("long").alias("__id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("__of"),
                            F.when(F.col("doc_id").isNull(), F.col("text")).alias("__own"))
    joined = rows.join(kept, F.when(F.col("__id").isNotNull(), F.hash("__id", "__of")) == F.col("__slot"), "left")
    mine = F.filter("__kept", lambda k: (k["doc_id"] == F.col("__id")) & (k["mark"] == F.col("__of")))
    joined = joined.withColumn("__text", F.get(mine, F.lit(0))["kept"].cast("string"))
    text = F.coalesce("__text", "__own")
    out = {c: text if c == "text" else F.col(c) for c in documents.columns}
    if "n_chars" in out:
        out["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    return joined.select(*[c.alias(name) for name, c in out.items()])
