"""Streams give the batch answer whatever the arrival order, batch split or restart."""

import os
import random

from pyspark.sql import functions as F

from pricemart.operators import gold, silver
from pricemart.plans import layers
from pricemart.sources import tables
from pricemart.streaming import jobs as streams

import frames


def _split_source(spark, folder, target, parts=4, seed=3):
    lines = tables.sale_lines(spark, folder)
    rnd = random.Random(seed)
    chunks = lines.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    order = list(range(parts))
    rnd.shuffle(order)
    for i, p in enumerate(order):
        chunks.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(target, f"chunk{i}"))
    src = os.path.join(target, "src")
    os.makedirs(src)
    for i in range(parts):
        d = os.path.join(target, f"chunk{i}")
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                os.rename(os.path.join(d, f), os.path.join(src, f"part{i}.parquet"))
    return src, lines.schema


def test_monthly_gold_stream_restart(spark, tiny, scratch):
    src, schema = _split_source(spark, tiny, scratch)
    db = layers.new_warehouse(spark, "t_stream")
    g = layers.gold_table(db)
    g.ensure(spark)
    ck, acc = os.path.join(scratch, "ck"), os.path.join(scratch, "acc")
    # First run sees two files per batch and stops; the restart picks up the rest.
    q = streams.start_monthly_gold(streams.file_stream(spark, src, schema, max_files_per_trigger=2), acc, g, ck)
    q.awaitTermination()
    q = streams.start_monthly_gold(streams.file_stream(spark, src, schema, max_files_per_trigger=1), acc, g, ck)
    q.awaitTermination()
    got = frames.normalized(layers.read_gold(spark, g).collect())
    want = gold.silver_to_gold_rows(silver.to_silver(tables.sale_lines(spark, tiny)))
    assert got == frames.normalized(want.collect())


def test_line_dedup_and_counts(spark, tiny, scratch):
    src, schema = _split_source(spark, tiny, scratch, parts=3, seed=5)
    sink, ck = os.path.join(scratch, "lines"), os.path.join(scratch, "ck1")
    streams.start_line_dedup(streams.file_stream(spark, src, schema, max_files_per_trigger=1), sink, ck).awaitTermination()
    lines = tables.sale_lines(spark, tiny)
    out = spark.read.parquet(sink)
    assert out.count() == lines.select("ingest_id", "file_year", "line_no").distinct().count()
    sink2, ck2 = os.path.join(scratch, "counts"), os.path.join(scratch, "ck2")
    streams.start_monthly_counts(streams.file_stream(spark, src, schema, max_files_per_trigger=1), sink2, ck2).awaitTermination()
    got = sorted(map(tuple, streams.read_monthly_counts(spark, sink2).collect()), key=repr)
    valid = gold.valid_sales(gold.dedup_sales(silver.to_silver(lines)))
    want = valid.groupBy("ingest_id", "dep", "annee", "mois").agg(F.count(F.lit(1)).alias("nb_ventes"))
    assert got == sorted(map(tuple, want.collect()), key=repr)
