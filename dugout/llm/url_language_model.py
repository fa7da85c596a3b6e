"""URL filter: host rules first, then a character language-model ratio.

Listed rules decide the URLs they fit. Those URLs also train two smoothed
variable-order Markov models, one of accepted and one of rejected URLs. Every
other URL is judged by the difference of its log-likelihoods under the two
models, divided by its length, against a threshold calibrated on rule-judged
URLs that neither model saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host followed by the start of the path)
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PAD = "\x02"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits as a ``(rule, verdict)`` struct, or NULL.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _log_ratios(grams: DataFrame, order: int) -> DataFrame:
    """``ln P(char | context)`` of the accepted minus the rejected model for every n-gram.

    Witten-Bell smoothing: each context length interpolates with the next
    shorter one by the number of different characters that follow the context,
    so contexts never seen fall back to shorter ones.
    """
    shorter = None
    for size in range(1, order + 2):
        level = grams.groupBy(F.right("gram", F.lit(size)).alias("k")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        level = level.withColumn("context", F.left("k", F.lit(size - 1)))
        seen = level.groupBy("context").agg(
            F.sum("a").alias("na"), F.sum("b").alias("nb"),
            F.count_if(F.col("a") > 0).alias("ta"), F.count_if(F.col("b") > 0).alias("tb"))
        level = level.join(seen, "context")
        if shorter is None:
            level = level.withColumns({"sa": F.lit(1 / 256), "sb": F.lit(1 / 256)})
        else:
            level = level.withColumn("s", F.right("k", F.lit(size - 1))).join(shorter, "s")
        smooth = lambda c: F.when(F.col(f"n{c}") == 0, F.col(f"s{c}")).otherwise(
            (F.col(c) + F.col(f"t{c}") * F.col(f"s{c}")) / (F.col(f"n{c}") + F.col(f"t{c}")))
        level = level.select("k", smooth("a").alias("sa"), smooth("b").alias("sb"))
        shorter = level.withColumnRenamed("k", "s")
    return level.select(F.col("k").alias("gram"), F.ln(F.col("sa") / F.col("sb")).alias("log_ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, order: int = 4) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``score`` is the length-normalised log-likelihood ratio less the
    calibrated threshold (positive: allow). Rows are judged one by one, so
    repeated pages get equal verdicts. A page without host and path scores 0
    and is blocked unless a rule fits. If the rules judge no URL of one kind,
    the threshold stays at 0. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({
        "fit": fitting_rule(F.col("host"), F.col("path"), rules), "address": F.concat("host", "path")})

    # Both models and the scores work on distinct addresses, however often one is listed.
    addresses = judged.where("address <> ''").groupBy("address").agg(F.first("fit.verdict").alias("known"))
    addresses = addresses.withColumn("held_out", F.pmod(F.xxhash64("address"), F.lit(5)) == 0)
    padded = F.concat(F.lit(_PAD * order), F.col("address"))
    events = addresses.select("address", "known", "held_out", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("address")), lambda i: F.substr(padded, i, F.lit(order + 1)))).alias("gram"))
    trains = lambda verdict: F.count_if((F.col("known") == verdict) & ~F.col("held_out"))
    grams = events.groupBy("gram").agg(trains("allow").alias("a"), trains("block").alias("b"))
    raw = (events.join(_log_ratios(grams, order), "gram").groupBy("address")
           .agg(F.avg("log_ratio").alias("raw"), F.first("known").alias("known"), F.first("held_out").alias("held_out")))

    # Equal distance in standard deviations from both kinds of held-out URLs.
    kind = lambda verdict: F.when((F.col("known") == verdict) & F.col("held_out"), F.col("raw"))
    spread = lambda verdict: F.coalesce(F.stddev_pop(kind(verdict)), F.lit(0.0)) + 1e-6
    threshold = raw.agg(F.coalesce(
        (F.avg(kind("allow")) * spread("block") + F.avg(kind("block")) * spread("allow"))
        / (spread("allow") + spread("block")), F.lit(0.0)).alias("threshold"))
    scores = raw.crossJoin(F.broadcast(threshold)).select("address", (F.col("raw") - F.col("threshold")).alias("score"))
    score = F.coalesce("score", F.lit(0.0))
    return judged.join(scores, "address", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(score > 0, "allow").otherwise("block")).alias("verdict"), score.alias("score"))
