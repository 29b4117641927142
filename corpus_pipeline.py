"""Prepare a text corpus for training: five stages, each on what the one before kept.

Toxic documents go, one document of every near-duplicate group stays, texts
that hold benchmark items go, credentials are masked, and the rest is mixed to
target weights per source. No stage removes rows without a ``doc_id``; rows that share
one stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.llm import decontaminate, jobs, secrets, similarity, toxicity
from tripgraph.llm.rows import rows_without
from tripgraph.session import cut_lineage
from tripgraph.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, trained on all labels, does not reject."""
    scored = toxicity.train(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return rows_without(docs, cut_lineage(scored.filter("predicted = 1").select("doc_id")), ["doc_id"])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    groups = similarity.near_duplicate_groups(docs)
    return rows_without(docs, cut_lineage(groups.filter("component_id != doc_id").select("doc_id")), ["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    leaks = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return rows_without(docs, cut_lineage(leaks.select("doc_id").distinct()), ["doc_id"])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document and mask the credentials in its text."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return jobs.mix_by_quality(spark, sf_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
