"""Ready-to-run text jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricemart.llm import bpe, decontamination, exact_dedup, html_extraction, language_id, manifest, quality_classifier, quality_rules, sharding, simhash, source_divergence, substring_dedup, toxicity
from pricemart.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return quality_classifier.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, with the offsets of its toxic words."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document."""
    return language_id.identify(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in eight shuffled shards, which are written."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether the quality rules keep it."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that repeat an earlier document's text, with their offsets."""
    return substring_dedup.repeated(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_extraction.extract(read_table(spark, data_dir, "pages"))


def word_vocabulary(folder: str | None = None) -> str:
    """Text of the word vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), word_vocabulary())


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of each document, and which document of it stays."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document, with the root of the whole table and the siblings that prove it."""
    return manifest.manifest(read_table(spark, data_dir, "documents"))
