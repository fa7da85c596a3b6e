"""Removes repeated passages by content-defined chunking.

A gear rolling hash cuts every text where its own bytes say so, so a passage is
cut the same way wherever it stands and an insertion only changes the chunks it
touches. Chunks are compared by digest over all documents; the first occurrence
stays and later ones are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A cut is made on average every CUT_EVERY bytes after MIN_CHUNK; both are short
# enough for a passage of 50 words to hold whole chunks.
MIN_CHUNK = 40
CUT_EVERY = 32
MAX_CHUNK = 4096
_GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, dtype=np.uint32)
_CHUNK = "doc_id long, start int, length int, high long, low long"


def chunk_starts(data: bytes) -> list[int]:
    """Where the chunks of a text start, and its end.

    Only a text that is itself shorter has a chunk under ``MIN_CHUNK`` bytes: a short rest joins the chunk before it.
    """
    if not data:
        return [0]
    # The rolling hash h = 2 * h + gear[byte] of the last 32 bytes, built by doubling the window.
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        h[shift:] = h[shift:] + (h[:-shift] << np.uint32(shift))
    starts = [0]
    for cut in (np.flatnonzero(h >> np.uint32(16) & np.uint32(CUT_EVERY - 1) == 0) + 1).tolist():
        while cut - starts[-1] > MAX_CHUNK:
            starts.append(starts[-1] + MAX_CHUNK)
        if cut - starts[-1] >= MIN_CHUNK:
            starts.append(cut)
    while len(data) - starts[-1] > MAX_CHUNK:
        starts.append(starts[-1] + MAX_CHUNK)
    if len(starts) > 1 and len(data) - starts[-1] < MIN_CHUNK:
        starts.pop()
    return starts + [len(data)]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    digest = xxhash.xxh3_128_digest
    for batch in batches:
        docs, starts, digests = [], [], []
        for text in batch["text"]:
            data = (text or "").encode("utf-8", "replace")
            cuts = chunk_starts(data)
            starts.append(np.array(cuts, np.int64))
            digests += [digest(data[a:b]) for a, b in zip(cuts, cuts[1:])]
            docs.append(len(cuts) - 1)
        if docs:
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pd.DataFrame({
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), docs),
                "start": np.concatenate([s[:-1] for s in starts]), "length": np.concatenate([np.diff(s) for s in starts]),
                "high": halves[:, 0], "low": halves[:, 1]})


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """Chunks that occurred before: ``doc_id``, ``start`` and ``length`` in bytes.

    The first occurrence is the one with the smallest ``doc_id``, then the
    smallest start. All chunks of an exact copy count, however short the text.
    Digests have 128 bits.
    """
    chunks = (documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
              .mapInPandas(_chunks, _CHUNK))
    # One row per digest, combined before the shuffle; only digests seen twice go on.
    place = F.struct("doc_id", "start")
    first = (chunks.groupBy("high", "low").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    return chunks.join(first, ["high", "low"]).where(place > F.col("first")).select("doc_id", "start", "length")


def _without(text: str | None, spans: list[dict] | None) -> str:
    data, at, kept = (text or "").encode("utf-8", "replace"), 0, []
    for start, length in sorted((s["start"], s["length"]) for s in spans if s) if spans is not None else []:
        kept.append(data[at:start])
        at = max(at, start + length)
    return b"".join([*kept, data[at:]]).decode("utf-8", "ignore")


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed`` and ``n_chunks_removed`` of every document.

    NULL text counts as empty. Rows that repeat a ``doc_id`` count as one
    document's text each: their equal chunks are removed from all of them but
    only after the first occurrence elsewhere. A NULL ``doc_id`` keeps its text.
    A character cut by a chunk border goes with the removed chunk.
    """
    spans = repeated_chunks(documents).groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "text": [_without(t, s) for t, s in zip(batch["text"], batch["spans"])],
                                "n_removed": batch["n_removed"], "n_chunks_removed": batch["n_chunks_removed"]})

    size = F.coalesce(F.size("spans"), F.lit(0))
    return (documents.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
            .select("doc_id", "text", "spans", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]), F.lit(0))
                    .cast("long").alias("n_removed"), F.greatest(size, F.lit(0)).cast("long").alias("n_chunks_removed"))
            .mapInPandas(cut, "doc_id long, text string, n_bytes long, n_removed long, n_chunks_removed long"))
