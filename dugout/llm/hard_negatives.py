"""Mines hard negatives: rows of another label that score nearly as high as a true match.

For each anchor, the best rows of its own label are its positives. For each
positive, the best rows of other labels are wanted whose score lies in a window
just below the positive's. Both are top-k searches over all rows by inner
product, answered with the threshold algorithm:

* The rows are dealt into blocks. A block holds one sorted candidate list per dimension.
* An anchor reads each list from the end that its component's sign favours
  (sorted access), and scores every row it meets in full (random access).
* The anchor's product with the values at the reading positions bounds the score
  of all rows not met yet. Reading stops once that bound is strictly below the
  k-th score found, in every window.

Each anchor meets each block once per search, and only its few best rows leave
the block. The work is anchors times rows at most, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.stored import stored

BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 2_048
LEAST_DEPTH = 64


def whole_vectors(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, in the smallest type that holds all their inner products exactly."""
    whole = np.floor(scale * np.stack(vectors).astype(np.float64))
    largest = whole.shape[1] * np.abs(whole).max(initial=0) ** 2
    return whole.astype(np.float32 if largest < 2.0 ** 24 else np.float64 if largest < 2.0 ** 53 else np.int64)


class SortedLists:
    """The rows of a block with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors.T, axis=1, kind="stable")
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def score(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products of some rows with the anchor; multiplying the whole block is quicker than copying much of it."""
        return (self.vectors @ anchor)[rows] if 4 * len(rows) > len(self.vectors) else self.vectors[rows] @ anchor

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows met at growing depths, each once, with their scores and the bound on all rows not met yet.

        Once fewer rows are left than the next step would read entries, these rows are scored without reading on.
        """
        n = len(self.vectors)
        unmet, left, depth, done = np.ones(n, bool), n, min(LEAST_DEPTH, n), 0
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        while left:
            if left <= (depth - done) * (len(up) + len(down)) or not len(up) + len(down):
                rest = np.flatnonzero(unmet)
                yield rest, self.score(rest, anchor), -np.inf
                return
            read = np.zeros(n, bool)
            read[self.order[up, n - depth:n - done]] = True
            read[self.order[down, done:depth]] = True
            new = np.flatnonzero(read & unmet)
            unmet[new] = False
            left -= len(new)
            bound = self.values[up, n - depth] @ anchor[up] + self.values[down, depth - 1] @ anchor[down]
            yield new, self.score(new, anchor), bound if left else -np.inf
            done, depth = depth, min(2 * depth, n)


def best_in_windows(lists: SortedLists, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray,
                    windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window ``(low, high)`` the first ``k`` allowed rows scoring inside it, by score and then id, as rows and scores."""
    best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
    for rows, scores, bound in lists.read(anchor):
        usable = allowed[rows] & (scores >= min(low for low, _ in windows))
        rows, scores = rows[usable], scores[usable]
        finished = True
        for w, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                r, s = np.append(best[w][0], rows[inside]), np.append(best[w][1], scores[inside])
                first = np.lexsort((ids[r], -s))[:k]
                best[w] = r[first], s[first]
            last = best[w][1][-1] if len(best[w][1]) == k else -np.inf
            finished &= bound < max(last, low) or low > high
        if finished:
            break
    return best


def _search(scale: int, k: int, windows_of: Callable[[tuple], list[tuple[float, float]]], same_label: bool):
    """Function over one block of rows and one block of anchors that returns each anchor's best rows per window."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            both = whole_vectors(np.concatenate([rows["vector"].to_numpy(), anchors["vector"].to_numpy()]), scale)
            lists, ids, labels = SortedLists(both[:len(rows)]), rows["id"].to_numpy(), rows["label"].to_numpy()
            for vector, anchor_id, label, positives in zip(both[len(rows):], anchors["id"], anchors["label"], anchors["positives"]):
                allowed = (labels == label) & (ids != anchor_id) if same_label else labels != label
                windows = windows_of(positives)
                for w, (found, scores) in enumerate(best_in_windows(lists, vector, allowed, ids, windows, k)):
                    out += [(anchor_id, w, int(i), int(s)) for i, s in zip(ids[found], scores)]
        return pd.DataFrame(out, columns=["anchor_id", "window", "id", "score"])

    return search


def _first(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``id``, ``label`` and ``vector``; ``is_anchor`` is a condition on these. A component counts as
    ``floor(scale * x)``. An anchor's positives are its first ``k`` other rows of the same label; each gets the first
    ``k`` rows of other labels that score at least ``least_percent`` percent of the positive and at most as much.
    Ties go to the smaller id.

    Rows with a NULL, a NaN or an infinite component, or without id, label or vector, take no part. Only vectors of
    equal length are compared. Rows that repeat an id count one by one, but are no match for themselves, and stand
    for one anchor. Scores must fit a long. An anchor without matches has no rows in the result, and no rows give no rows.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label"), "vector") \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & sound)
    anchors = stored(rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                          .select("id", "row.*"), "anchors")
    n, n_anchors = rows.count(), anchors.count()
    blocks, anchor_blocks = -(-n // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ANCHORS) or 1
    place = ["size", "block", "anchor_block"]
    dealt = rows.select("id", "label", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long")).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("anchor_block"))

    def against_all(asking: DataFrame, search) -> DataFrame:
        asked = asking.select("id", "label", "vector", "positives", F.size("vector").alias("size"),
                              F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
                              F.pmod(F.hash("id"), F.lit(anchor_blocks)).alias("anchor_block"))
        return dealt.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(
            search, "anchor_id long, window int, id long, score long")

    everything = [(-np.inf, np.inf)]
    nearest = against_all(anchors.withColumn("positives", F.array().cast("array<long>")),
                          _search(scale, k, lambda _: everything, same_label=True))
    positives = stored(_first(nearest, ["anchor_id"], k).select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # At most k scores per anchor.
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))

    def below(positives) -> list[tuple[float, float]]:
        # Whole scores: at least the given percentage, rounded up.
        return [(-(-least_percent * int(s) // 100), int(s)) for s in positives]

    harder = against_all(anchors.join(scores, "id"), _search(scale, k, below, same_label=False))
    return _first(harder, ["anchor_id", "window"], k).join(positives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
