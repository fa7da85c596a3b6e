"""Near-duplicate join on word n-grams: the documents whose n-gram sets have a high Jaccard similarity.

The overlaps of all pairs are the product of the sparse document by n-gram
incidence matrix with its own transpose. Only blocks of that product that can
hold a linked pair are computed:

1. Documents with equal n-gram sets form one class with one representative.
2. Representatives that agree on a band of minimum hashes fall into one
   neighbourhood. With the number of bands used here a linked pair shares none
   with a chance below ``MISS``.
3. Inside a neighbourhood the incidence matrix is multiplied block by block.
   Blocks of documents whose sizes rule out the similarity are skipped, overlap
   counts are accumulated over the n-grams, and pairs below the bound given by
   their sizes are discarded. A block reports one link per document at most,
   enough to keep its groups connected, so large groups never list all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.components import connected_components
from dugout.session import cut_lineage

MISS = 1e-8
BAND_ROWS = 5
# Documents on each side of a block of the product.
BLOCK = 1500

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base or its inverse, modulo 2 ** 64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else _INVERSE
        _powers[kind] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 1 << 16), base)]), dtype=np.uint64)
    return _powers[kind][:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``n``-word sequences; shorter texts are one sequence."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    space = np.concatenate([[True], _IS_SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash is the difference of two running sums, shifted back to position 0.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * _power("down", len(data))[starts])
    width = min(n, len(words))
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for k in range(width):
        shingles += words[k:k + count] * _SEEDS[k]
    return np.unique(_mix(shingles))


def bands_needed(similarity: float, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands for which a pair at the similarity agrees on none with a chance below ``miss``."""
    return 1 if similarity >= 1 else math.ceil(math.log(miss) / math.log1p(-similarity ** rows))


def _band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key per band: a hash of the minima of ``BAND_ROWS`` random orders of the shingles."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    factors = np.random.default_rng(5).integers(1, 1 << 32, bands * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
    minima = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    # The shingles are hashes already, so a product with an odd factor is one more random order of them.
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096].astype(np.uint32)
        minima = np.minimum(minima, (factors[:, None] * part[None, :]).min(axis=1))
    rows = minima.astype(np.uint64).reshape(bands, BAND_ROWS)
    keys = np.arange(bands, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    for k in range(BAND_ROWS):
        keys = _mix(keys + rows[:, k] * _SEEDS[k])
    return keys.view(np.int64)


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows of one key at a time from batches sorted by the key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        cuts = np.flatnonzero(batch[key].to_numpy()[1:] != batch[key].to_numpy()[:-1]) + 1
        for part in (batch.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(batch)]) if b > a):
            if held and held[0][key].iat[0] != part[key].iat[0]:
                yield pd.concat(held)
                held = []
            held.append(part)
    if held:
        yield pd.concat(held)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared n-grams of every pair: the incidence matrix times its transpose.

    N-grams held by many of the documents are multiplied as dense columns, the
    others add one to each pair that shares them.
    """
    m = len(sets)
    row = np.repeat(np.arange(m), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 32
    counts = np.zeros((m, m), np.float32)
    if common.any():
        names, dense = np.unique(column[common], return_inverse=True)
        for at in range(0, len(names), 4096):
            x = np.zeros((m, min(4096, len(names) - at)), np.float32)
            inside = (dense >= at) & (dense < at + 4096)
            x[row[common][inside], dense[inside] - at] = 1
            counts += x @ x.T
    rare = ~common & (held[column] > 1)
    order = np.argsort(column[rare], kind="stable")
    row, column = row[rare][order], column[rare][order]
    pairs = []
    for step in range(1, 32):
        same = np.flatnonzero(column[step:] == column[:-step]) if len(column) > step else np.zeros(0, np.int64)
        if not len(same):
            break
        pairs.append(row[same] * m + row[same + step])
    if pairs:
        upper = np.bincount(np.concatenate(pairs), minlength=m * m).reshape(m, m)
        counts += upper + upper.T
    return counts


def _spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pd.DataFrame:
    """One link from each linked document to the smallest id of its group in this block."""
    sizes = np.array([len(s) for s in sets])
    shared = overlaps(sets)
    a, b = np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared), 1))
    label = ids.copy()
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if (label == before).all():
            break
    linked = np.unique(np.concatenate([a, b]))
    return pd.DataFrame({"a": ids[linked], "b": label[linked]})


def _row_key() -> Column:
    """The ``doc_id`` with a digest of the text; rows without a ``doc_id`` sort last."""
    doc = F.col("doc_id").cast("long")
    return F.struct(doc.isNull().alias("no_id"), F.coalesce(doc, F.lit(0).cast("long")).alias("id"),
                    F.coalesce(F.md5("text"), F.lit("")).alias("mark"))


def _described(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``key``, ``n_shingles``, ``digest`` of the n-gram set (NULL if empty) and its ``bands`` for every row."""
    bands = bands_needed(percent / 100)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, n) for t in batch["text"]]
            yield pd.DataFrame({
                "no_id": batch["no_id"], "id": batch["id"], "mark": batch["mark"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [_band_keys(s, bands) for s in sets]})

    rows = documents.select(_row_key().alias("key"), "text").select("key.*", "text").mapInPandas(
        describe, "no_id boolean, id long, mark string, n_shingles long, digest binary, bands array<long>")
    return cut_lineage(rows.select(F.struct("no_id", "id", "mark").alias("key"), "n_shingles", "digest", "bands"))


def _components(described: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``digest``, ``component`` and the component's smallest key, ``least``, for every n-gram set."""
    # The stored copy fixes the numbers of the classes.
    classes = cut_lineage(described.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
        .withColumn("class", F.monotonically_increasing_id()))

    # Neighbourhoods: representatives that agree on a band, chained together.
    keys = classes.select("class", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("class").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = connected_components(keys.join(hubs, "band").where("class <> hub")
                                .select(F.col("class").alias("a"), F.col("hub").alias("b")))

    texts = documents.select(_row_key().alias("key"), "text")
    links = cut_lineage(_links_within(near, classes.select("class", "size", "key"), texts, n, percent))
    found = connected_components(links)
    named = classes.join(found, F.col("class") == F.col("node"), "left").select(
        "digest", "key", F.coalesce("component", "class").alias("component"))
    return cut_lineage(named.join(named.groupBy("component").agg(F.min("key").alias("least")), "component")
                       .select("digest", "component", "least"))


def link_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets of ``n``-word sequences share at least
    ``percent`` percent of their union; the component is named after the
    smallest ``doc_id`` reachable by links. Texts without words have an empty
    set and link with nothing. Rows that repeat a ``doc_id`` are judged each by
    their own text. Rows without a ``doc_id`` come back with a NULL component.
    """
    described = _described(documents, n, percent)
    components = _components(described.where("NOT key.no_id"), documents, n, percent)
    known = lambda column: F.when(~F.col("key.no_id"), column)
    return described.select("key", "n_shingles", "digest").join(components.select("digest", "least"), "digest", "left").select(
        known(F.col("key.id")).alias("doc_id"), "n_shingles", known(F.coalesce("least.id", "key.id")).alias("component_id"))


def _links_within(near: DataFrame, sizes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between representatives, from the blocks of each neighbourhood's product."""
    # Sizes within one step can be similar enough to link, so only neighbouring steps meet.
    step = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / percent) + 1e-9).cast("int") if percent < 100 else F.col("size").cast("int")
    members = near.join(sizes, F.col("node") == F.col("class")).select("component", "class", "key", step.alias("step"))
    whole = members.groupBy("component").agg(F.count(F.lit(1)).alias("n_near"))
    cells = members.groupBy("component", "step").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    after = cells.select("component", (F.col("step") - 1).alias("step"), F.col("parts").alias("parts_after"))
    before = cells.select("component", (F.col("step") + 1).alias("step"), F.col("parts").alias("parts_before"))
    placed = (members.join(whole, "component").join(cells, ["component", "step"])
              .join(after, ["component", "step"], "left").join(before, ["component", "step"], "left")
              .withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")))
    # A block pairs part i of one cell with part j of the same or the next cell.
    block = lambda s, i, t, j: F.xxhash64("component", s, i, t, j)
    upto = lambda count: F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    s, part = F.col("step"), F.col("part")
    blocks = F.concat(
        F.transform(upto(F.col("parts")), lambda j: block(s, F.least(part, j), s, F.greatest(part, j))),
        F.transform(upto(F.coalesce("parts_after", F.lit(0))), lambda j: block(s, part, s + 1, j)),
        F.transform(upto(F.coalesce("parts_before", F.lit(0))), lambda j: block(s - 1, j, s, part)))
    blocks = F.when(F.col("n_near") <= BLOCK, F.array(F.xxhash64("component"))).otherwise(blocks)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, "block"):
            if len(group) > 1:
                yield _spanning_links(group["class"].to_numpy(), [shingle_set(t, n) for t in group["text"]], percent)

    # Equal rows share a key; one of them is enough.
    tasks = (texts.join(placed.select("key", "class", blocks.alias("blocks")), "key").dropDuplicates(["class"])
             .select(F.explode(F.array_distinct("blocks")).alias("block"), "class", "text"))
    return tasks.repartition("block").sortWithinPartitions("block").mapInPandas(multiply, "a long, b long")


def keep_one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component exactly one row stays, one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so rows that repeat a ``doc_id``
    or have none are judged like all others. Texts without words stay. All
    columns are kept.
    """
    described = _described(documents, n, percent)
    components = _components(described, documents, n, percent)
    rows = described.where("digest IS NOT NULL").groupBy("key", "digest").agg(F.count(F.lit(1)).alias("n"))
    judged = cut_lineage(rows.join(components, "digest").select("key", (F.col("key") != F.col("least")).alias("spare"), "n")
                         .where("spare OR n > 1"))
    keyed = documents.withColumn("__key", _row_key())
    judged = judged.withColumnRenamed("key", "__key")
    kept = keyed.join(judged.select("__key"), "__key", "left_anti")
    repeated = judged.where("NOT spare").select("__key")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "__key", "left_semi").dropDuplicates(["__key"]))
    return kept.select(*documents.columns)
