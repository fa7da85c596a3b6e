"""Operators over pairs of documents, mixing, and the pipeline, against brute force on small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dugout.llm import chunk_dedup, components, shingle_join, source_mixing, suffix_dedup

from .test_corpus_filters import documents, prose


def near_copies(seed: int) -> list[str | None]:
    """Texts with exact copies, edited copies and a passage that many share."""
    rng = random.Random(seed)
    base, passage = [prose(seed + k, 60) for k in range(6)], prose(seed + 99, 20)
    out = []
    for _ in range(60):
        words = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(["edit", "change", "new"])
        out.append(" ".join(words))
    out += [prose(seed + 200 + k, 15) + " " + passage + " " + prose(seed + 300 + k, 15) for k in range(20)]
    return out + [None, "", " \n", "two words", "Two Words", "aaaa" * 60, "aaaa" * 70]


def test_near_duplicate_components_match_brute_force(spark):
    texts = near_copies(1)
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = {r.doc_id: r for r in shingle_join.link_documents(documents(spark, texts), n=4, percent=85).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == group
    kept = shingle_join.keep_one_of_each(documents(spark, texts), n=4, percent=85)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_one_row_of_each_component_stays_whatever_its_id(spark):
    a, b, c, d = (prose(k, 60) for k in range(400, 404))
    rows = [(1, a), (1, a), (2, a + " tail"), (2, b), (None, c), (None, c), (None, c + " tail"), (None, d), (3, d), (4, ""), (None, None)]
    rows = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, key string")
    kept = shingle_join.keep_one_of_each(rows)
    assert kept.schema == rows.schema
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(kept) == 6 and {k for k in kept if k[0]} == {(1, a), (2, b), (3, d), (4, "")}
    assert (None, None) in kept and {(None, c), (None, c + " tail")} & set(kept)
    linked = {(r.doc_id, r.component_id) for r in shingle_join.link_documents(rows).collect()}
    assert linked == {(1, 1), (2, 1), (2, 2), (3, 3), (4, 4), (None, None)}


def test_large_neighbourhoods_are_multiplied_in_blocks(spark, monkeypatch):
    texts = near_copies(2)
    whole = sorted(shingle_join.link_documents(documents(spark, texts), 4, 85).collect())
    monkeypatch.setattr(shingle_join, "BLOCK", 3)
    assert sorted(shingle_join.link_documents(documents(spark, texts), 4, 85).collect()) == whole


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_bytes_match_brute_force(spark, monkeypatch):
    texts = near_copies(3) + ["é" * 40, "xé" + "é" * 39]
    expected, first = {}, {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for k in range(len(d) - 49):
            first.setdefault(d[k:k + 50], i)
        covered = np.zeros(len(d), bool)
        for k in range(len(d) - 49):
            if first[d[k:k + 50]] < i:
                covered[k:k + 50] = True
        expected[i] = bytes(np.frombuffer(d, np.uint8)[~covered])
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == expected
    cut = suffix_dedup.with_passages_cut(documents(spark, texts))
    assert cut.columns == documents(spark, []).columns and cut.count() == len(texts)


def test_short_text_that_shares_a_slot_with_a_repeated_passage(spark):
    passage = "the quick brown fox jumps over the lazy dog and runs far away into the dark wood"
    rows = spark.createDataFrame([(1, f"first of all, {passage}"), (26922, passage), (54993, "short")], "doc_id long, text string")
    slots = {r.doc_id: r.slot for r in rows.select("doc_id", F.hash("doc_id", F.xxhash64("text")).alias("slot")).collect()}
    assert slots[26922] == slots[54993]
    got = {r.doc_id: (bytes(r.kept).decode(), r.n_removed) for r in suffix_dedup.remove_repeated_passages(rows).collect()}
    assert got == {1: (f"first of all, {passage}", 0), 26922: ("", len(passage)), 54993: ("short", 0)}


def test_deep_shallow_order():
    rows = np.random.default_rng(3).integers(0, 2, (500, 50), dtype=np.uint8)
    rows[:, :40] = 1
    order, group = suffix_dedup.deep_shallow_sort(rows)
    ordered = [bytes(r) for r in rows[order]]
    assert ordered == sorted(ordered) and group[-1] + 1 == len(set(ordered))


def test_chunks_resist_shifts(spark):
    passage = prose(50, 70)
    texts = [prose(51, 30) + " " + passage, "shifted " + passage + " " + prose(52, 30), prose(53, 80), None, ""]
    rows = {r.doc_id: r for r in chunk_dedup.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert [rows[i].n_removed > 0 for i in range(5)] == [False, True, False, False, False]
    assert rows[1].n_removed > len(passage) / 2 and rows[0].text == texts[0]
    cuts = chunk_dedup.chunk_starts(texts[0].encode())
    assert b"".join(texts[0].encode()[a:b] for a, b in zip(cuts, cuts[1:])) == texts[0].encode()


def test_mixing_meets_its_targets(spark):
    texts = [prose(i, 50) + " mild" * (i % 4 == 0) + " spicy pepper" * 5 * (i % 4 != 0) for i in range(200)] + [None, ""]
    docs = documents(spark, texts)
    labelled = docs.where("doc_id < 120").withColumn("domain", F.when(F.col("doc_id") % 4 == 0, "mild").otherwise("hot"))
    rows = source_mixing.mix(docs, labelled, {"mild": 0.4, "hot": 0.6}).collect()
    tokens = sum(r.n_tokens for r in rows)
    share = [sum(r.rate * r.n_tokens * r.posterior[k] for r in rows if r.posterior) / tokens for k in range(2)]
    assert len(rows) == 202 and min(r.rate for r in rows) >= 0
    assert np.allclose(share, [0.4, 0.6], atol=1e-3)


def test_pipeline_stages_on_small_and_empty_tables(spark, tmp_path):
    texts = [prose(i, 90) for i in range(12)]
    bench = prose(70, 40)
    texts += [texts[3], texts[4] + " tail", "too short", texts[5].upper() + "!!" * 90, prose(71, 60) + " " + bench, None]
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in out.collect()) == list(range(12))
    empty = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_multikey_quicksort_orders_rows(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SMALL_GROUP", 100)
    rng = np.random.default_rng(2)
    for n, top in ((0, 3), (1, 3), (500, 3), (2000, 2 ** 60)):
        words = rng.integers(0, top, (n, 2)).astype(np.uint64)
        order, new = suffix_dedup.multikey_quicksort(words)
        rows = [tuple(w) for w in words[order]]
        assert rows == sorted(map(tuple, words)) and sorted(order) == list(range(n))
        assert new.tolist() == [i == 0 or rows[i] != rows[i - 1] for i in range(n)]


def test_exact_copies_leave_no_chunk(spark):
    long = prose(60, 90)
    texts = ["short text", long, "short text", long, long + " more", "other"]
    rows = {r.doc_id: r for r in chunk_dedup.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 1, 2, 3, 5)] == ["short text", long, "", "", "other"]
    assert len(rows[4].text) < len(texts[4]) and rows[4].text.endswith("more")
    assert chunk_dedup.remove_repeated_chunks(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 39, 40, 79, 80, 4096, 4100, 9000])
def test_chunks_cover_texts_of_every_size(size):
    for data in (b"a" * size, np.random.default_rng(size).bytes(size)):
        cuts = chunk_dedup.chunk_starts(data)
        lengths = np.diff(cuts)
        assert cuts[0] == 0 and cuts[-1] == size and (lengths > 0).all()
        assert len(lengths) < 2 or lengths.min() >= chunk_dedup.MIN_CHUNK
