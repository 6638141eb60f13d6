"""Jobs over a folder of tables: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm import decontaminate, exact_dedup, jaccard_join, language_id, lattice_lm, lexical_search, mixing, packing, pii, quality, token_counts, toxicity
from unifeed.llm.samples import labelled_sample

#: Texts with more tokens do not fit the model's context.
TOKEN_LIMIT = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """Fixed share of documents that no model learns from. A null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and the size of its group."""
    return exact_dedup.duplicate_classes(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, whether it exceeds the context length, and how many bytes of whole words fit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.token_counts(_table(spark, tables_dir, "documents"), path, prefixes=True)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                          token_counts.bytes_within(TOKEN_LIMIT).alias("bytes_that_fit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(~_held_out(4))))
    return found.withColumn("held_out", _held_out(4))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of those not held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~_held_out(4))
    model = toxicity.train(labelled_sample(docs, labels, "toxic"))
    return toxicity.score(docs, model).withColumn("held_out", _held_out(4))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_filter(docs: DataFrame, labels: DataFrame) -> quality.QualityFilter:
    """The quality filter fitted on the documents labelled as good."""
    trusted = labels.where(F.col("quality") == 1).select("doc_id")
    return quality.QualityFilter(docs, trusted)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its perplexity, and whether the quality filter keeps it."""
    docs = _table(spark, tables_dir, "documents")
    return quality_filter(docs, _table(spark, tables_dir, "labels")).judge(docs)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document, learned from those not held out."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = lattice_lm.score(_table(spark, tables_dir, "documents"), ~_held_out(7), path)
    return found.withColumn("held_out", _held_out(7))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources to target weights takes."""
    return mixing.mixture(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: certain finds by kind, and all spans to redact."""
    found = pii.personal_data(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{name}") for i, name in enumerate(pii.KINDS)],
                        F.sha2(pii.written_out(F.col("base")), 256).alias("base_sha256"), pii.written_out(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group that links of similar shingle sets put it in."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of every document go in training sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_table(spark, tables_dir, "documents"), path)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
