"""The corpus operators as jobs over a folder of tables (``documents``, ``labels``, ``pages``, ``benchmark``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import (chunk_dedup, content_sort, decontamination, licences, quality_ledger, shingle_join, site_templates,
                        source_divergence, source_mixing, suffix_dedup, toxicity, url_language_model)
from dugout.sources.tables import read_table

# Share of tokens each kind of text should have in a training mixture.
DOMAIN_WEIGHTS = {"good": 0.88, "rough": 0.08, "toxic": 0.04}


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_language_model.judge_urls(read_table(spark, data_dir, "pages"))


def licence_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_with_labels(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of earlier documents leaves of every document, as sizes and a digest."""
    kept = suffix_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failure bits and verdict of every document."""
    return quality_ledger.judge_documents(read_table(spark, data_dir, "documents"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return site_templates.extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by four-word sequences at 85 percent."""
    return shingle_join.link_documents(read_table(spark, data_dir, "documents"), n=4, percent=85)


def repeated_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated chunks leaves of every document, as sizes and a digest."""
    kept = chunk_dedup.remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_chunks_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def domains_of(labels: DataFrame) -> DataFrame:
    """``doc_id`` and the ``domain`` that a document's labels put it in."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def source_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities and mixing rate of every document."""
    documents = read_table(spark, data_dir, "documents")
    labelled = domains_of(read_table(spark, data_dir, "labels"))
    return source_mixing.mix(documents, labelled, DOMAIN_WEIGHTS).drop("copy")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms each overuses."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every document, and a digest of its text without white space."""
    return content_sort.find_copies(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")
