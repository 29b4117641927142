"""Ready-to-run jobs ``job(spark, data_dir) -> DataFrame`` over stored text tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.llm import (
    alignment,
    decontaminate,
    infill,
    language_model,
    mixing,
    packing,
    passages,
    secrets,
    similarity,
    toxicity,
    vector_search,
)
from tripgraph.session import cut_lineage
from tripgraph.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, also with other numbers, names or units."""
    return decontaminate.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def mix_by_quality(spark: SparkSession, data_dir: str, documents: DataFrame) -> DataFrame:
    """Mix ``documents``; good ones weigh 2 in the sampling, poor ones 0.5 and unlabelled ones 1."""
    weight = F.expr("CASE max(quality) WHEN 1 THEN 2.0D WHEN 0 THEN 0.5D END")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(weight.alias("quality"))
    # Count first: only ids and sizes meet the labels, not texts.
    sized = cut_lineage(mixing.word_counts(documents.select("doc_id", "text", "source")))
    return mixing.mix_sizes(sized.join(labels, "doc_id", "left"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at target weights takes from every document."""
    return mix_by_quality(spark, data_dir, read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document: counts, spans and a digest of the base kinds."""
    return secrets.secret_digests(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return similarity.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return passages.passage_digests(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """The 20 best matches by inner product for every vector whose id is divisible by ``every``."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % every == 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return language_model.held_out_scores(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model of four fifths of the labels."""
    return toxicity.held_out_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def tokenizer_file(folder: str | None, name: str) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every tokenized document's place in training sequences of 2048 tokens."""
    words = tokenizer_file(tokenizers, "word_bpe_49k.json").decode()
    return packing.packed_digests(read_table(spark, data_dir, "documents"), words)


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents as fill-in-the-middle examples, the rest plain."""
    return infill.example_digests(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, aligned."""
    byte_level = tokenizer_file(tokenizers, "byte_bpe_50k.json").decode()
    pieces = tokenizer_file(tokenizers, "piece_bpe_32k.model")
    return alignment.alignment_digests(read_table(spark, data_dir, "documents"), byte_level, pieces)
