"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so that a policy (a versioned set of rules) is a
bit mask: applying another policy, or asking what a rule costs, reads the
ledger and never the texts again.

All steps are DataFrame expressions on one row at a time; only the ablation
report groups rows, by failure pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.words import WHITE_SPACE, bind, words_of

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts"]

# A document fails a rule when the expression is true. The position in this
# list is the rule's bit, so new rules go to the end.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbol_noise", "10 * n_symbols > 2 * n_words"),
    ("repeated_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    ("shouting", "10 * n_shouts > 3 * n_words"),
]
# Policies name the rules they enforce; released versions never change.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_windows"],
    "v1": [name for name, _ in RULES],
}


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are one of ``characters``."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return (F.length(text) - F.length(rest)).cast("long")


def _repeated_window_words(words: Column, width: int) -> Column:
    """Words inside windows of ``width`` words that occur at least twice in the text.

    Windows are compared by a 64-bit hash: equal neighbours after one sort are
    repeats, so the cost stays near-linear for very long texts.
    """
    last = F.size(words) - F.lit(width - 1)
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]).alias("h"), i.alias("p"))), 1, F.greatest(last, F.lit(0)))
    repeated = bind(F.sort_array(windows), lambda s: F.transform(
        F.filter(s, lambda e, i: (F.get(s, i - 1)["h"] == e["h"]) | (F.get(s, i + 1)["h"] == e["h"])),
        lambda e: e["p"]))
    covered = F.flatten(F.transform(repeated, lambda p: F.array(*[p + k for k in range(width)])))
    return F.size(F.array_distinct(covered)).cast("long")


def ledger(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``fail_bits``.

    NULL text counts as empty, other columns are ignored, and repeated rows
    are measured each on their own. An empty table gives an empty ledger.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    full_lines = F.filter(F.split(text, "\n", -1), lambda s: F.btrim(s, F.lit(WHITE_SPACE)) != "")
    base = documents.select("doc_id", text.alias("text"), words_of(text).alias("words"), full_lines.alias("lines"))
    # A generator computes each measurement once, also when a later filter uses it.
    measured = base.select("doc_id", F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words"), 3).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _count_of(F.col("text"), "!").alias("n_shouts")))))
    bits = F.lit(0).cast("long")
    for bit, (_, failed) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("fail_bits", bits)


def policy_mask(rules: list[str]) -> int:
    """The bits of the named rules; an unknown name raises ``ValueError``."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in set(rules))


def passes(policy: str) -> Column:
    """True where the ledger row fails no rule of the policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("long")) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents failing it, failing only it, and kept without it.

    The ledger is reduced to one count per failure pattern (at most
    2 ** rules rows) before the rules are compared.
    """
    mask = policy_mask(POLICIES[policy])
    patterns = (ledger_rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, (name, _) in enumerate(RULES) if mask >> bit & 1])
    bits, bit = F.col("bits"), F.col("r.bit")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (patterns.select("bits", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        total(bits.bitwiseAND(bit) != 0).alias("n_failed"),
        total(bits == bit).alias("n_failed_only_this"),
        total((bits == 0) | (bits == bit)).alias("n_kept_without")))


def judge_documents(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with the base verdict and whether the policy keeps the document."""
    base_failed = ~passes("base")
    return ledger(documents).withColumns({
        "base_failed": base_failed, "kept": ~base_failed & passes(policy), "policy": F.lit(policy)})
