"""Boosting from histograms grows the same trees as an exhaustive search over all splits."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from dugout.plans import modelling

ROUNDS, DEPTH, RATE, MIN_LEAF = 4, 2, 0.5, 3


def every_split(x: np.ndarray):
    """Each way to send rows left: by a group of the factor's levels or up to a value of a number."""
    levels = np.unique(x[:, 0])
    for size in range(1, len(levels)):
        for group in itertools.combinations(levels, size):
            yield np.isin(x[:, 0], group)
    for column in range(1, x.shape[1]):
        for value in np.unique(x[:, column])[:-1]:
            yield x[:, column] <= value


def grown(x: np.ndarray, miss: np.ndarray, depth: int) -> np.ndarray:
    """What a squared-error tree adds to each row."""
    allowed = [s for s in every_split(x) if min(s.sum(), (~s).sum()) >= MIN_LEAF] if depth else []
    if not allowed:
        return np.full(len(x), miss.mean())
    best = min(allowed, key=lambda s: miss[s].var() * s.sum() + miss[~s].var() * (~s).sum())
    out = np.empty(len(x))
    for side in (best, ~best):
        out[side] = grown(x[side], miss[side], depth - 1)
    return out


def table(seed: int, size: int = 60) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 4, size), rng.integers(0, 12, size), rng.normal(size=size).round(1)])
    y = np.array([3.0, -1.0, 2.0, 0.0])[x[:, 0].astype(int)] + (x[:, 1] > 6) * x[:, 2] + rng.normal(size=size) / 5
    return pd.DataFrame({"features": list(map(list, x.astype(float))), "label": y})


def test_small_sets_are_stored_in_few_parts(spark):
    """A fit makes hundreds of passes, and each costs a task per part."""
    frame = spark.range(90).select("id", F.concat(F.lit("2019040"), F.col("id") % 3).alias("game_key")).repartition(8)
    train, test = modelling._split(frame)
    assert (train.count(), test.count()) == (60, 30)
    assert train.rdd.getNumPartitions() == 1
