"""Audits how far the vocabulary of each source departs from its language and from the other sources.

Terms are counted per language and source. A term's smoothed share in a group
is an integer ``p`` per thousand million, and two shares differ by
``(p - q)^2 / (p + q)``, rounded down. Sources are compared pair by pair over all
terms of their language; and each source gets the terms it overuses most.

The overused terms come from a dominance skyband. A term's difference grows with
its count in the group and falls with its count in the language, and ties go to
the earlier term. So a term that ``k`` others dominate in these three respects
cannot be among the first ``k``. Each partition keeps only terms that fewer than
``k`` others dominate; the kept ones are merged in the same way and then ranked
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.stored import stored

UNIT = 1_000_000_000
# (term, source) rows that a task compares at a time, and cells of its tables of terms by sources.
CHUNK_ROWS = 500_000
CELLS = 4_000_000

# Lower-cases A-Z and blanks every other ASCII character; all bytes of other characters stay.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def split_terms(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All runs of letters and non-ASCII characters, with A-Z in lower case, and the row of each."""
    _, offsets, data = texts.buffers()
    letters = _LETTERS[np.frombuffer(data or b"", np.uint8)].tobytes()
    split = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(letters), offset=texts.offset))
    terms, rows = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(terms, "")
    return terms.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group and batch, and one row without a term per group."""
    for batch in batches:
        group = batch.select(["lang", "source"]).to_pandas().groupby(["lang", "source"], sort=False).indices
        for (lang, source), members in group.items():
            terms, rows = split_terms(batch.column("text").take(pa.array(members)))
            coded = terms.dictionary_encode()
            codes, names = coded.indices.to_numpy(), coded.dictionary
            # A term's first use in each document counts the documents.
            once = np.sort(rows * np.int64(len(names)) + codes)
            once = once[np.concatenate([[True], once[1:] != once[:-1]])] if len(once) else once
            n = np.append(np.bincount(codes, minlength=len(names)), 0)
            docs = np.append(np.bincount(once % max(len(names), 1), minlength=len(names)), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.concat_arrays([names, pa.nulls(1, pa.string())]),
                 pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (n + 2) / (total + 2 * terms))`` in exact arithmetic."""
    wide = (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(12,0)")
    return F.call_function("div", wide, (total + 2 * terms).cast("decimal(20,0)")) + 1


def skyband(uses: np.ndarray, overall: np.ndarray, terms: pa.Array, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate by more uses, fewer uses overall and an earlier term."""
    place = np.empty(len(terms), np.int64)
    place[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
    rows = np.arange(len(terms))
    # Most rows are dominated by some of those that stand out most.
    for best in np.array_split(np.argsort(overall / uses ** 2, kind="stable")[:20 * k], 4):
        over = (overall[best, None] <= overall[rows]) & (place[best, None] < place[rows]) & (uses[best, None] >= uses[rows])
        rows = rows[np.count_nonzero(over, axis=0) < k]
    # In this order a row's dominators come before it, and k of them are always among the rows kept.
    rows = rows[np.lexsort((place[rows], overall[rows], -uses[rows]))]
    kept, size = np.empty(len(rows), np.int64), 0
    for row in rows:
        before = kept[:size]
        if np.count_nonzero((overall[before] <= overall[row]) & (place[before] < place[row])) < k:
            kept[size], size = row, size + 1
    return kept[:size]


def _keep_skyband(k: int):
    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[skyband(rows["n"].to_numpy(), rows["overall"].to_numpy(), pa.array(rows["term"], pa.string()), k)]

    return keep


def _pair_sums(rows: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sum of differences between every two sources of a language over some of its terms."""
    if not len(rows):
        return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
    sources, absent = pd.Index(groups["each"]), groups["absent"].to_numpy(np.int64)
    term, names = pd.factorize(rows["term"])
    order = np.argsort(term, kind="stable")
    term, column, share = term[order], sources.get_indexer(rows["source"])[order], rows["p"].to_numpy()[order]
    sums, step = np.zeros((len(sources), len(sources)), np.int64), CELLS // len(sources) or 1
    for first in range(0, len(names), step):
        part = slice(*np.searchsorted(term, [first, first + step]))
        shares = np.repeat(absent[None], min(step, len(names) - first), axis=0)
        shares[term[part] - first, column[part]] = share[part]
        for i in range(len(sources)):
            own = shares[:, i:i + 1]
            sums[i] += ((own - shares) ** 2 // (own + shares)).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iat[0], "source": sources[one], "item": sources[other], "value": sums[one, other]})


def audit_sources(documents: DataFrame, least_docs: int = 10, first: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has each other source of the language with the difference summed over all its terms; part ``term``
    has the ``first`` terms that the source uses more than the language does. Greater values rank first, then
    earlier items. Terms in fewer than ``least_docs`` documents of the language do not count.

    NULL text, language and source count as empty strings. A group without terms is compared like any other; in a
    language without terms all differences are 0. No documents give no rows. One row per language and one per term
    hold figures of all sources, as the result has a row for every two of them.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    group = ["lang", "source"]
    # Each task gets few groups, so it sends each term few times; splitters by content cut large groups.
    counted = (texts.repartitionByRange(*group, F.xxhash64("text"))
               .mapInArrow(_count, "lang string, source string, term string, n long, docs long"))
    # One exchange by language and term serves both the sums and the window.
    term = Window.partitionBy("lang", "term")
    kept = stored(counted.repartition("lang", "term").groupBy(*group, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .select(*group, "term", "n", F.sum("n").over(term).alias("overall"), F.sum("docs").over(term).alias("docs"),
                          (F.row_number().over(term.orderBy("source")) == 1).alias("leads"))
                  .where((F.col("docs") >= least_docs) | F.col("term").isNull()).drop("docs"), "term-counts")
    # One row per language and one per group.
    languages = kept.groupBy("lang").agg(F.count_if(F.col("leads") & F.col("term").isNotNull()).alias("terms"), F.sum("n").alias("lang_total"))
    groups = stored(kept.groupBy(*group).agg(F.sum("n").alias("total")).join(languages, "lang")
                    .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1))))),
                    "term-totals")
    kept = kept.where("term IS NOT NULL").drop("leads")
    shares = kept.join(groups, group).select(
        *group, "term", "n", "overall", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("overall"), F.col("lang_total"), F.col("terms")).alias("q"))
    chunks = -(-kept.count() // CHUNK_ROWS) or 1
    chunk = F.pmod(F.xxhash64("term"), F.lit(chunks).cast("long")).alias("chunk")

    # Other names than in ``shares``, so that Spark can tell the two sides apart.
    everywhere = groups.where("terms > 0").select(F.col("lang").alias("of"), F.col("source").alias("each"), F.col("absent"),
                                                  F.explode(F.expr(f"sequence(0L, {chunks - 1}L)")).alias("part"))
    sums = (shares.select("*", chunk).groupBy("lang", "chunk").cogroup(everywhere.groupBy("of", "part"))
            .applyInPandas(_pair_sums, "lang string, source string, item string, value long"))
    # Sources of a language without terms differ by nothing.
    silent = groups.where("terms = 0")
    silent = silent.select(*group).join(silent.select("lang", F.col("source").alias("item")), "lang") \
        .where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = sums.unionByName(silent).groupBy(*group, "item").agg(F.sum("value").alias("value"))

    over = shares.where("p > q")
    keep = _keep_skyband(first)
    bands = over.select("*", chunk).groupBy(*group, "chunk").applyInPandas(keep, over.select("*", chunk).schema).drop("chunk")
    band = bands.groupBy(*group).applyInPandas(keep, bands.schema)
    difference = F.expr("(p - q) * (p - q) div (p + q)")
    terms = band.select(*group, F.col("term").alias("item"), difference.alias("value"))

    ranked = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    parts = [pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(ranked)),
             terms.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= first)]
    return parts[0].unionByName(parts[1]).select(*group, "part", "item", "value", "rank")
