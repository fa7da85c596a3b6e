"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, documents, data_dir)`` and returns what it keeps.
``run`` stores every stage's result and reads it back before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import decontamination, jobs, quality_ledger, shingle_join, source_mixing, suffix_dedup
from dugout.session import shared_work_dir
from dugout.sources.tables import read_table

# After filtering, the mixture only has to halve the share of toxic text.
MIXTURE = {"good": 1.0, "toxic": 0.5}


def drop_low_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality policy; rows that repeat a ``doc_id`` are judged by their own text."""
    verdicts = quality_ledger.judge_documents(documents.withColumn("doc_id", F.struct(*documents.columns)))
    return verdicts.where("kept").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return shingle_join.keep_one_of_each(documents, n=5, percent=80)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand in earlier ones; ``n_chars`` follows the text."""
    return suffix_dedup.with_passages_cut(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_passages(documents, read_table(spark, data_dir, "benchmark"))


def mix_domains(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the rate at which to use them; those with rate 0 go."""
    labelled = jobs.domains_of(read_table(spark, data_dir, "labels")).withColumn(
        "domain", F.when(F.col("domain") == "toxic", "toxic").otherwise("good"))
    return source_mixing.with_rates(documents, labelled, MIXTURE, relative=True).where("rate > 0")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixing", mix_domains),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_work_dir(spark, name.replace(" ", "-"))
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
