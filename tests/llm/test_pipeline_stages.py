"""Stages of the corpus pipeline on stored and made-up documents, and joins that spare wide tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tripgraph.llm.rows import rows_without, split_rows
from tripgraph.sources.tables import read_table


def test_toxic_documents_go_and_clean_ones_stay(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = read_table(spark, folder, "documents")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id", F.lit(1).alias("kept"))
    labels = read_table(spark, folder, "labels").filter("toxic IN (0, 1)").join(docs.select("doc_id"), "doc_id")
    rates = {r["toxic"]: r["gone"] for r in labels.join(kept, "doc_id", "left").groupBy("toxic").agg(F.avg(F.expr("if(kept IS NULL, 1, 0)")).alias("gone")).collect()}
    assert rates[1] >= 0.85
    assert rates[0] <= 0.04


def test_rows_are_picked_by_id_without_loss(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("key"), F.lit("wide").alias("text"))
    ids = spark.range(0, 3000, 3).select(F.col("id").alias("key")).union(spark.sql("SELECT CAST(NULL AS LONG)"))
    left = rows_without(rows, ids, ["key"])
    expected = [i for i in range(3000) if i % 7 and i % 3]
    assert sorted(r.key for r in left.filter("key IS NOT NULL").collect()) == expected
    assert left.filter("key IS NULL").count() == len(range(0, 3000, 7))
    surely, others = split_rows(rows, ids, ["key"])
    assert surely.count() > 1500 and surely.count() + others.count() == 3000


def test_stages_accept_an_empty_table(spark, small_dir):
    none = read_table(spark, small_dir, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, small_dir).count() == 0, name
