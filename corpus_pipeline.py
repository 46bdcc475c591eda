"""Corpus preparation in stages, from raw documents to tokens.

Every stage is written and read again before the next one, so a stage that
fails can be repeated from its predecessor's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm import bpe, decontamination, quality_rules, simhash, substring_dedup
from pricemart.llm.jobs import word_vocabulary
from pricemart.session import materialize
from pricemart.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def remove_repeated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return substring_dedup.remove_repeated(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaking(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    vocabulary = word_vocabulary()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", remove_repeated),
    ("benchmark leaks", remove_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
