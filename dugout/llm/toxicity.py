"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first mapped to word classes: insult, threat, target, negation,
reported speech, or other. Insults are stems learned from labelled texts; the
other classes are closed word lists. Three small transducers then run over each
clause and compose their weights: the attack transducer adds the weight of
insults and threats, the target transducer raises it when the clause addresses
or names someone, and the context transducer lowers it under negation or
reported speech. A document's score comes from its matched clauses, mapped to
a probability that is calibrated on the labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts used to learn stems and the calibration; the ids with the smallest hashes are taken.
MAX_LABELLED = 20_000
STEM_LENGTHS = range(4, 9)

THREAT = {"kill", "hurt", "destroy", "shoot", "stab", "strangle", "burn", "töten", "vernichten", "matar", "tuer", "frapper"}
TARGET = {"you", "your", "yours", "he", "she", "they", "him", "them", "du", "dich", "ihr", "sie", "tu", "toi", "vous",
          "ils", "tú", "ellos", "usted"}
NEGATION = {"not", "no", "never", "nobody", "isn't", "aren't", "don't", "nicht", "kein", "keine", "nie", "ne", "jamais",
            "nunca", "ningún"}
REPORTED = {"said", "says", "wrote", "writes", "claimed", "quoted", "called", "sagte", "schrieb", "disait", "écrit",
            "dijo", "escribió"}

# Words over which a negation reaches, and within which a threat needs its target.
SCOPE = 4
THREAT_WEIGHT = 1.0
# Factors on an insult after a negation, on a clause with a target, and on one with reported speech.
NEGATED, AIMED, REPORTED_BY = 0.5, 1.3, 0.7

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")


@dataclass
class Grammar:
    """Learned insult stems with their weights, and the calibration of clause weights."""

    stems: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0

    def __post_init__(self) -> None:
        words = [re.escape(s) for s in sorted(self.stems, key=len)] + [rf"{re.escape(t)}\b" for t in sorted(THREAT)]
        self.attack = re.compile(rf"\b(?:{'|'.join(words)})")

    def word_class(self, word: str) -> tuple[str, float]:
        stem = next((word[:n] for n in range(min(STEM_LENGTHS), len(word) + 1) if word[:n] in self.stems), None)
        if stem:
            return "insult", self.stems[stem]
        for name, words in (("threat", THREAT), ("target", TARGET), ("negation", NEGATION), ("reported", REPORTED)):
            if word in words:
                return name, 1.0
        return "other", 0.0

    def clause_weight(self, clause: str) -> float:
        """Weight of a clause after the insult, threat, target, negation and reported-speech transducers.

        Each is a small state that words open and that later words use: a negation holds for the next ``SCOPE``
        words, and a threatening verb only counts once a target follows within as many.
        """
        attack, negation, threat, threat_factor, aimed, reported = 0.0, 0, 0, 1.0, 1.0, 1.0
        for word in _WORD.findall(clause):
            name, weight = self.word_class(word)
            factor = NEGATED if negation else 1.0
            negation, threat = max(negation - 1, 0), max(threat - 1, 0)
            if name == "insult":
                attack += weight * factor
            elif name == "negation":
                negation = SCOPE
            elif name == "threat":
                threat, threat_factor = SCOPE, factor
            elif name == "reported":
                reported = REPORTED_BY
            elif name == "target":
                aimed = AIMED
                if threat:
                    attack, threat = attack + THREAT_WEIGHT * threat_factor, 0
        return attack * aimed * reported

    def text_weight(self, text: str | None) -> float:
        """Weight of all clauses in which an insult or threat matches."""
        lowered = (text or "").lower()
        if not self.attack.search(lowered):
            return 0.0
        return sum(self.clause_weight(c) for c in _CLAUSE.split(lowered) if self.attack.search(c))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * self.text_weight(text), -30, 30))))


def _calibrate(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic fit with a small ridge."""
    x = np.column_stack([weights, np.ones(len(weights))])
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.1])
        beta += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * beta)
    return max(float(beta[0]), 0.0), float(beta[1])


def learn(documents: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> Grammar:
    """Learn insult stems and the calibration from documents with labels, ``doc_id`` and ``toxic``.

    A stem is the shortest start of a word that occurs in several toxic texts
    and hardly ever in others. At most ``max_labelled`` rows are used. Without
    rows of both kinds the grammar has no insults and scores stay low.
    """
    ids = labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
        "toxic", F.col("toxic").cast("int"))
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return Grammar({})

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), 0))
    starts = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(
        *[F.left(w, F.lit(n)) for n in STEM_LENGTHS]))))
    least = max(3, n_toxic // 100)
    counts = (sample.select("toxic", F.explode(starts).alias("stem")).groupBy("stem")
              .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
              .where((F.col("t") >= least) & (F.col("t") / n_toxic > 50 * F.col("c") / n_clean)).collect())
    stems: dict[str, float] = {}
    for row in sorted(counts, key=lambda r: (len(r["stem"]), r["stem"])):
        if not any(row["stem"][:n] in stems for n in range(min(STEM_LENGTHS), len(row["stem"]))):
            stems[row["stem"]] = float(np.log((row["t"] + 0.5) / (n_toxic + 1)) - np.log((row["c"] + 0.5) / (n_clean + 1)))
    grammar = Grammar(stems)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "weight": [grammar.text_weight(t) for t in batch["text"]]})

    weights = sample.select("text", "toxic").mapInPandas(weigh, "toxic int, weight double").toPandas()
    return Grammar(stems, *_calibrate(weights["weight"].to_numpy(), weights["toxic"].to_numpy(float)))


def score_documents(documents: DataFrame, grammar: Grammar, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row.

    Scores depend on the text alone. NULL and empty texts get the score of a
    text without attacks; repeated rows get equal scores.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [grammar.score(t) for t in batch["text"]]})

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that is kept for testing and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then score every document."""
    known = labels.where(~is_held_out()).select("doc_id", "toxic")
    grammar = learn(documents, known)
    return score_documents(documents, grammar).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
