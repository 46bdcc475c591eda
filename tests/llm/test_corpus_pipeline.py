"""The whole pipeline on documents with columns that steps in between might use too."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricemart.session import materialize

EXTRA = ["_id", "_kept", "_version", "_spans", "_place", "version", "spans", "found_id", "own_place", "good"]


@pytest.fixture(scope="module")
def crowded(spark, tiny):
    """Documents of the smallest folder, with every row twice and an empty row, under many column names."""
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    nothing = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    return docs.union(docs).union(nothing).withColumns({name: F.concat(F.lit(name), "doc_id") for name in EXTRA})


def test_stages_keep_columns_and_their_values(spark, tiny, crowded):
    docs = crowded
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = materialize(stage(spark, docs, tiny), "stage")
        assert found.columns == crowded.columns, name
        assert 0 < found.count() <= docs.count()
        assert found.where(~F.coalesce(F.col("_place") == F.concat(F.lit("_place"), "doc_id"), F.lit(True))).isEmpty(), name
        assert found.join(docs.select("doc_id"), "doc_id", "left_anti").isEmpty()
        docs = found
    assert docs.count() == docs.select("doc_id").distinct().count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert tokens.count() == docs.count() and tokens.where("n_tokens = 0 OR decoded IS NULL").isEmpty()


def test_no_documents_give_no_tokens(spark, tiny, crowded):
    docs = crowded.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tiny), "stage")
    assert docs.count() == 0
