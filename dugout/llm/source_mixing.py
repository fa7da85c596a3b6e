"""Mixing rates that bring the domains of a corpus to target weights.

A document need not belong to one domain: a naive Bayes classifier, trained on
a labelled table, gives each document a probability per domain. Each document
then gets a nonnegative rate (how often it is used) such that the expected
tokens per domain match the targets. The rates are a least-squares fit by
projected gradient steps that starts from using every document once.

The steps are taken lazily: a document's rate is its starting rate less the sum
of all gradients so far, projected onto nonnegative values. So only that sum, one
number per domain, is kept between steps, and no rates are stored.

Classifier, posteriors and fit are DataFrame aggregations; only a few numbers
per domain reach the driver.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.stored import stored
from dugout.llm.words import WHITE_SPACE, words_of
from dugout.session import cut_lineage

# Labelled documents the classifier learns from.
MAX_LABELLED = 20_000
# Words of a text are not independent, so their joint evidence is damped.
DAMPING = 0.5
STEPS = 200
TOLERANCE = 1e-6


def _features(documents: DataFrame, *keep: str) -> DataFrame:
    """One row per word: its lower-cased start, or its last character if that is a symbol."""
    end = F.right("word", F.lit(1))
    return documents.select("doc_id", "copy", *keep, F.explode(words_of(F.col("text"))).alias("word")).select(
        "doc_id", "copy", *keep, F.when(end.isin(*"#*$%&|<>!"), end).otherwise(F.lower(F.left("word", F.lit(5)))).alias("feature"))


def learn_domains(documents: DataFrame, labelled: DataFrame, domains: list[str],
                  max_labelled: int = MAX_LABELLED) -> tuple[DataFrame, dict[str, float]]:
    """Evidence of each feature for each domain, and the log prior of the domains.

    ``labelled`` has ``doc_id`` and ``domain``. The sample is drawn from it alone, so only the
    sampled ids move to the texts.
    """
    ids = labelled.where(F.col("domain").isin(*domains)).select("doc_id", "domain").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("copy", F.lit(0))
    sizes = {r["domain"]: r["n"] for r in chosen.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    prior = {d: float(np.log((sizes.get(d, 0) + 1) / (total + len(domains)))) for d in domains}
    counts = cut_lineage(_features(sample, "domain").groupBy("feature").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)], F.count(F.lit(1)).alias("n"))
        .where("n >= 20"))
    sums = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in [*[f"n{i}" for i in range(len(domains))], "n"]]).first()
    # How much likelier the feature is in the domain than overall, drawn towards no difference when it is rare.
    share = F.col("n") / max(sums[-1], 1)
    evidence = [F.ln((F.col(f"n{i}") + 5 * share) / (sums[i] + 5) / share) for i in range(len(domains))]
    # Common words differ a little between any two samples, and over a long text that would add up. Only
    # features count whose frequency in some domain is clearly another one, in size and beyond chance.
    clear = F.lit(False)
    for i, e in enumerate(evidence):
        expected = sums[i] * share
        clear = clear | ((F.abs(e) >= 1) & (F.pow(F.col(f"n{i}") - expected, 2) >= 25 * expected))
    return stored(counts.where(clear).select("feature", *[e.alias(f"e{i}") for i, e in enumerate(evidence)]), "evidence"), prior


def domain_posteriors(documents: DataFrame, evidence: DataFrame, prior: dict[str, float]) -> DataFrame:
    """``doc_id``, ``copy``, ``n_tokens`` and ``posterior`` (an array in the order of ``prior``)."""
    k = len(prior)
    scored = (_features(documents).join(evidence, "feature", "left").groupBy("doc_id", "copy")
              .agg(F.count(F.lit(1)).alias("n_tokens"), *[F.coalesce(F.sum(f"e{i}"), F.lit(0.0)).alias(f"e{i}") for i in range(k)]))
    logits = F.array(*[F.lit(p) + DAMPING * F.col(f"e{i}") for i, p in enumerate(prior.values())])
    odds = F.transform("logits", lambda x: F.exp(x - F.array_max("logits")))
    return (scored.withColumn("logits", logits).withColumn("odds", odds)
            .withColumn("total", F.aggregate("odds", F.lit(0.0), lambda s, x: s + x))
            .select("doc_id", "copy", "n_tokens", F.transform("odds", lambda x: x / F.col("total")).alias("posterior")))


def _rate(pull: np.ndarray) -> Column:
    """Rates never leave the form ``max(0, 1 - posterior . pull)``, so a gradient step only changes ``pull``."""
    return F.greatest(F.lit(0.0), 1 - sum((F.get("posterior", F.lit(i)) * float(p) for i, p in enumerate(pull)), F.lit(0.0)))


def fit_rates(members: DataFrame, weights: list[float], relative: bool = False) -> np.ndarray:
    """The ``pull`` whose rates bring the expected domain tokens nearest to the target weights.

    With ``relative`` the weights are factors on the share each domain has now.

    Every step sums the expected tokens of each domain over all documents and
    moves against the gradient, scaled once by the curvature over all documents.
    As documents with rate 0 only lessen the curvature, no step goes too far. The
    fit ends when the targets are met or, where they cannot be, when the tokens no
    longer change; a warning tells if neither happens.
    """
    p = [F.get("posterior", F.lit(i)) for i in range(len(weights))]
    total = lambda value: F.coalesce(F.sum(F.col("n_tokens") * value), F.lit(0.0))
    n, *curvature = members.agg(total(F.lit(1.0)), *[total(a * b) for a in p for b in p]).first()
    pull = np.zeros(len(weights))
    if not n:
        return pull
    scale = np.linalg.pinv(np.array(curvature).reshape(len(weights), -1), rcond=1e-9, hermitian=True)
    target = last = None
    for _ in range(STEPS):
        tokens = np.array(members.agg(*[total(_rate(pull) * a) for a in p]).first())
        if target is None:
            target = np.array(weights) * (tokens if relative else 1.0)
            target *= n / target.sum()
        off = np.abs(tokens - target).max()
        if off <= TOLERANCE * n or last is not None and np.abs(tokens - last).max() <= TOLERANCE * n:
            return pull
        last, pull = tokens, pull + scale @ (tokens - target)
    warnings.warn(f"mixing rates had not settled after {STEPS} steps; the last ones are used", stacklevel=2)
    return pull


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], relative: bool = False) -> DataFrame:
    """``doc_id``, ``copy``, ``n_tokens``, ``posterior`` and ``rate`` of every document.

    ``labelled`` has ``doc_id`` and ``domain``. ``targets`` maps each domain to its share of tokens, or with ``relative``
    to a factor on the share it has now. ``copy`` is the hash
    of the text and tells apart rows that repeat an id. Documents without words
    have no tokens and get rate 1. With no labelled rows, posteriors are equal
    for all documents and so are the rates.
    """
    evidence, prior = learn_domains(documents, labelled, list(targets))
    known = documents.select("doc_id", "text").withColumn("copy", F.xxhash64("text"))
    members = cut_lineage(domain_posteriors(known, evidence, prior))
    pull = fit_rates(members, list(targets.values()), relative)
    rated = members.withColumn("rate", _rate(pull))
    # Documents without words have no row yet.
    keys = known.where(F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)) == "").select("doc_id", "copy").distinct()
    return rated.unionByName(keys.withColumns({
        "n_tokens": F.lit(0).cast("long"), "posterior": F.lit(None).cast("array<double>"), "rate": F.lit(1.0)}))


def with_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], relative: bool = False) -> DataFrame:
    """The documents with all columns and their ``rate``; rows without a ``doc_id`` get rate 1."""
    rates = mix(documents, labelled, targets, relative).select(
        F.col("doc_id").alias("__id"), F.col("copy").alias("__copy"), F.col("rate").alias("__rate")).distinct()
    joined = documents.join(rates, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__copy")), "left")
    return joined.select(*[documents[c] for c in documents.columns if c != "rate"], F.coalesce("__rate", F.lit(1.0)).alias("rate"))
