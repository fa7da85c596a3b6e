"""Exact copies, hard negatives and source audits against brute force on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from dugout.llm import content_sort, hard_negatives, source_divergence

ODD_TEXTS = [None, "", " \n\t", "a b", "ab", "a  b", "\x0ba\rb", "AB", "é é", "é é", "x" * 300_000, "x " * 300_000]


def test_exact_copies_match_brute_force(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choice(["to", "t o", "be", "or"]) for _ in range(rng.randrange(1, 4))) for _ in range(80)]
    # A third of all rows are one text, so that it is cut into slices.
    rows = [(i, t) for i, t in enumerate(texts + ["hot text"] * 400 + ["hot  text"] * 3)]
    rng.shuffle(rows)
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert content_sort.frequent_contents(frame, 4).count() >= 1
    found = {r.doc_id: r for r in content_sort.find_copies(frame).collect()}
    assert len(found) == len(rows)
    for text, members in groups.items():
        for _, i in members:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(members)[1], len(members), i == min(members)[1])
            assert r.digest == hashlib.sha256(text.encode()).hexdigest()


def test_one_copy_stays_of_rows_that_repeat_or_lack_an_id(spark):
    rows = [(1, "a a", "x"), (1, "a a", "x"), (None, "b", "y"), (None, "b", "y"), (None, "c", "z"), (7, "c", "z"), (1, "d", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = content_sort.keep_one_of_each(frame)
    assert kept.schema == frame.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a a", "x"), (None, "b", "y"), (7, "c", "z"), (1, "d", None)], key=str)
    assert content_sort.find_copies(frame.limit(0)).count() == 0


def brute_negatives(rows, k, percent):
    """Hard negatives by sorting all scores."""
    out = set()
    for a, label, v in rows:
        if a % 10:
            continue
        scores = [(-int(np.floor(256 * np.array(v)) @ np.floor(256 * np.array(w))), i, m) for i, m, w in rows if i != a]
        for score, positive, _ in sorted(s for s in scores if s[2] == label)[:k]:
            inside = sorted(s for s in scores if s[2] != label and -percent * score <= -100 * s[0] <= -100 * score)[:k]
            out |= {(a, positive, r + 1, n, -score, -s) for r, (s, n, _) in enumerate(inside)}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    rng = np.random.default_rng(5)
    # Few distinct components, so scores tie often; some labels are nearly empty.
    rows = [(i, int(rng.integers(0, 4)) if i % 50 else 9, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(300)]
    rows[20] = (20, 1, [0.0] * 6)
    odd = [(1000, None, [1.0] * 6), (1010, 1, None), (1020, 1, [float("nan")] * 6), (1030, 1, [float("inf")] * 6),
           (None, 1, [1.0] * 6), (1040, 1, [None] * 6), (1050, 1, []), (1061, 2, [0.5] * 3)]
    frame = spark.createDataFrame(rows + odd, "id long, label int, vector array<float>")
    found = hard_negatives.mine_hard_negatives(frame, F.col("id") % 10 == 0, k=3)
    assert {tuple(r) for r in found.collect()} == brute_negatives(rows, 3, 80)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("id") % 10 == 0).count() == 0


def test_lists_are_read_only_until_the_bound_is_passed():
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 5, (20_000, 2)).astype(float)
    vectors[7] = 900, 900
    steps = list(hard_negatives.SortedLists(vectors).read(np.array([1.0, 1.0])))
    assert 7 in steps[0][0] and steps[0][2] < 1800 and len(steps[0][0]) <= 2 * hard_negatives.LEAST_DEPTH
    assert sorted(np.concatenate([s[0] for s in steps])) == list(range(20_000))


def brute_audit(rows, least, first):
    """The audit by its definition, in Python integers."""
    uses, docs, overall = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        overall[lang].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in overall:
        kept = [t for t in overall[lang] if docs[lang][t] >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole, own = shares(overall[lang]), {s: shares(c) for (of, s), c in uses.items() if of == lang}
        for s, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode(), o) for o, q in own.items() if o != s]
            terms = [(-apart(p[t], whole[t]), t.encode(), t) for t in kept if uses[lang, s][t] and p[t] > whole[t]]
            out |= {(lang, s, "pair", x[2], -x[0], i + 1) for i, x in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", x[2], -x[0], i + 1) for i, x in enumerate(sorted(terms)[:first])}
    return out


def test_source_audit_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CHUNK_ROWS", 100)
    monkeypatch.setattr(source_divergence, "CELLS", 40)
    rng = random.Random(9)
    words = [w + x for w in ("Été", "zug", "Maß", "a", "B", "🙂k") for x in ("", "x", "Y", "é", "zz")]
    rows = [(rng.choice(["en", "de"]), rng.choice(["s1", "s1", "s2", "s3", None]),
             " ".join(rng.choices(words, weights=range(1, 31), k=rng.randrange(0, 30))) + rng.choice(["", ".", "1a\x7fb_"])) for _ in range(200)]
    rows += [("xx", "s1", "once"), ("xx", "s2", None), (None, None, ""), ("en", "empty", None), ("de", "s1", "lang " * 50_000)]
    frame = spark.createDataFrame(rows, "lang string, source string, text string")
    found = [tuple(r) for r in source_divergence.audit_sources(frame, least_docs=5, first=4).collect()]
    expected = brute_audit(rows, 5, 4)
    assert len(found) == len(expected) and set(found) == expected
    assert source_divergence.audit_sources(frame.limit(0)).count() == 0
