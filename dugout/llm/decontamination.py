"""Finds benchmark passages in documents, also when they were edited.

The q-gram lemma says that a passage of ``m`` characters with at most ``e``
edits still shares ``m + 1 - q * (e + 1)`` q-grams with the original, all within
``e`` diagonals. Shared q-grams are counted in overlapping diagonal bands, and
the bands that reach the bound are verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
EDIT_RATE = 0.05
# Benchmark items are compared in pieces of this many bytes, one every ``STRIDE`` bytes. Any quote of
# ``PIECE + STRIDE`` bytes holds a whole piece, so it is found wherever it starts.
PIECE = 80
STRIDE = 20
# Hits of one item within this many bytes of a document are one place.
PLACE = 640
# Characters of benchmark text sent to the tasks at a time; a larger benchmark takes more blocks.
BLOCK_CHARS = 2_000_000
_SPACES = bytes(32 if chr(i) in "\t\n\x0b\x0c\r" else i for i in range(256))
_FOUND = "doc_id long, item_id long, start int, length int, edits int"


def _normal(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace").translate(_SPACES)


def _qgrams(data: bytes) -> np.ndarray:
    """A 64-bit mix of each run of ``Q`` bytes."""
    b = np.frombuffer(data, np.uint8)
    if len(b) < Q:
        return np.zeros(0, np.uint64)
    four = b[:-3].astype(np.uint64) | b[1:-2].astype(np.uint64) << 8 | b[2:-1].astype(np.uint64) << 16 \
        | b[3:].astype(np.uint64) << 24
    n = len(b) - Q + 1
    mixed = (four[:n] | four[4:4 + n] << 32) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= four[8:8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ mixed >> np.uint64(29)


@dataclass
class _Pieces:
    """Benchmark pieces with an index of their q-grams."""

    items: list[int]
    texts: list[bytes]
    grams: np.ndarray
    piece: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray
    # Items too short to search for, which any text may hold by chance.
    short: dict[bytes, list[int]]

    @classmethod
    def of(cls, rows: list[tuple[int, str | None]]) -> _Pieces:
        items, texts, short = [], [], {}
        for item, text in rows:
            data = _normal(text).strip()
            if 0 < len(data) < 2 * Q:
                short.setdefault(data, []).append(item)
            last = max(len(data) - PIECE, 0)
            for at in dict.fromkeys([*range(0, last, STRIDE), last]):
                if len(data) >= 2 * Q:
                    items.append(item)
                    texts.append(data[at:at + PIECE])
        grams = [_qgrams(t) for t in texts] or [np.zeros(0, np.uint64)]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        maybe = np.zeros(1 << 22, bool)
        maybe[(flat >> np.uint64(42)).astype(np.int64)] = True
        return cls(items, texts, flat[order], np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order],
                   np.concatenate([np.arange(len(g)) for g in grams])[order], maybe, short)


def _budget(size: int) -> int:
    """Edits allowed in a piece: the rate, but few enough for the lemma to demand a shared q-gram."""
    return max(0, min(int(EDIT_RATE * size), size // Q - 1))


def _edits(piece: bytes, region: bytes, most: int) -> int:
    """Fewest edits that turn the piece into some part of the region; ``most + 1`` if there are more."""
    if piece in region:
        return 0
    text = np.frombuffer(region, np.uint8)
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, c in enumerate(piece, 1):
        best = np.concatenate([[i], np.minimum(row[:-1] + (text != c), row[1:] + 1)])
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > most:
            return most + 1
    return min(int(row.min()), most + 1)


def _passages(data: bytes, pieces: _Pieces) -> Iterator[tuple[int, int, int, int]]:
    """(item, start, length, edits) of each benchmark piece found in the text."""
    if len(data.strip()) < 2 * Q:
        yield from ((item, 0, len(data), 0) for item in pieces.short.get(data.strip(), ()))
        return
    grams = _qgrams(data)
    hits = np.flatnonzero(pieces.maybe[(grams >> np.uint64(42)).astype(np.int64)])
    low = np.searchsorted(pieces.grams, grams[hits], "left")
    high = np.searchsorted(pieces.grams, grams[hits], "right")
    counts = high - low
    if not counts.any():
        return
    at = np.repeat(hits, counts)
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    piece, diagonal = pieces.piece[entry], at - pieces.offset[entry] + PIECE
    # Bands are twice as wide as the largest budget and start at every half width, so one band holds all of a match.
    half = max(1, _budget(PIECE)) + 1
    bands = np.concatenate([diagonal // half, diagonal // half - 1])
    keys, shared = np.unique(np.tile(piece, 2) * (1 << 40) + bands + 1, return_counts=True)
    done = set()
    for key, n in zip(keys.tolist(), shared.tolist()):
        k, band = key >> 40, (key & (1 << 40) - 1) - 1
        size = len(pieces.texts[k])
        most = _budget(size)
        if n < size + 1 - Q * (most + 1):
            continue
        start = max(0, band * half - PIECE - most)
        if (k, start // (4 * half)) in done:
            continue
        edits = _edits(pieces.texts[k], data[start:start + size + 2 * half + 2 * most], most)
        if edits <= most:
            done.add((k, start // (4 * half)))
            yield pieces.items[k], start, size, edits


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's pieces in blocks of bounded size, each sent to the tasks."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_CHARS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(_Pieces.of([tuple(r) for r in rows]))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents: ``doc_id``, ``item_id``, ``start``, ``length`` and ``edits``.

    One row per document, item and place (the nearest piece of the item found
    there; offsets count bytes of the lower-cased text). Texts are compared
    without regard to case and kind of white space. NULL and empty texts on
    either side match nothing. An item under ``2 * Q`` bytes counts only where
    it is the whole text, as longer texts may hold it by chance.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    found = []
    for pieces in _benchmark_blocks(benchmark):
        def search(batches: Iterator[pd.DataFrame], pieces=pieces) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch["doc_id"].astype(object), batch["text"])
                        for hit in _passages(_normal(text), pieces.value)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "length", "edits"])

        found.append(texts.mapInPandas(search, _FOUND))
    pieces = found[0]
    for more in found[1:]:
        pieces = pieces.unionByName(more)
    nearest = F.min(F.struct("edits", "start", "length"))
    return (pieces.groupBy("doc_id", "item_id", (F.col("start") / PLACE).cast("int").alias("place"))
            .agg(nearest.alias("n")).select("doc_id", "item_id", "n.start", "n.length", "n.edits"))


def _holds_passage(pieces: Broadcast):
    """Column function: whether a text holds any of the pieces."""

    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: any(True for _ in _passages(_normal(text), pieces.value))).astype(bool)

    return holds


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Each row is judged by its own text, so rows without a ``doc_id`` or with
    the same one need no care, and no text moves between tasks.
    """
    for pieces in _benchmark_blocks(benchmark):
        documents = documents.where(~_holds_passage(pieces)(F.coalesce("text", F.lit(""))))
    return documents
