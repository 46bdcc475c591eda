"""Shuffled training shards by a two-pass external shuffle, in DataFrame functions only.

The first pass scatters the rows by seeded hashes into buckets that fit in
memory, each a shuffle partition of its own. The second shuffles each bucket
(Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it to its shard. The
rows and the seed alone decide the order, whatever the cluster's settings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.session import new_work_dir

BUCKET_BYTES = 64 << 20


def shard_of(doc_id: str, n_shards: int, seed: int) -> Column:
    """The shard that draws the highest hash for the id.

    Only the id and the shard count decide. With one more shard, a row either
    stays or moves into the new one.
    """
    draws = F.array(*[F.xxhash64(F.col(doc_id), F.lit(i), F.lit(seed)) for i in range(n_shards)])
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def row_bytes(text: str) -> Column:
    """UTF-8 bytes of the text, and one for its end; NULL counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` as shuffled shards under the new folder ``path`` and return the rows read back.

    The folder has one sub-folder for each shard that has rows. The result has
    the columns of ``docs`` under ``row``, and ``shard``, ``bucket`` and the
    row's ``place`` in its bucket; a shard is read bucket by bucket. Rows that
    are equal, or have a NULL id or text, are all kept; rows without an id
    share one shard, and rows that agree in id and text one bucket.

    A task holds one bucket of about ``bucket_bytes`` in memory. There are as
    many shuffle partitions as buckets, so larger data want larger buckets.
    """
    total = docs.agg(F.sum(row_bytes("text"))).first()[0] or 0
    n_buckets = max(1, math.ceil(total / n_shards / bucket_bytes))
    bucket = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed), F.lit("bucket")), F.lit(n_buckets))
    scattered = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        (shard_of("doc_id", n_shards, seed) * n_buckets + bucket).cast("int").alias("part"),
    )
    # Sorted first, so that a repeated task shuffles the same sequence again.
    buckets = (
        scattered.repartitionById(n_shards * n_buckets, F.col("part"))
        .groupBy("part")
        .agg(F.shuffle(F.sort_array(F.collect_list("row")), F.lit(seed)).alias("rows"))
    )
    placed = buckets.select((F.col("part") % n_buckets).alias("bucket"), F.posexplode("rows").alias("place", "row"), F.floor(F.col("part") / n_buckets).cast("int").alias("shard"))
    placed.write.partitionBy("shard").parquet(path)
    schema = f"bucket int, place int, row {docs.select(F.struct(*[F.col(f'`{c}`') for c in docs.columns])).schema[0].dataType.simpleString()}, shard int"
    return docs.sparkSession.read.schema(schema).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Replace ``bucket`` and ``place`` by ``slot``: the row's place in its shard, from 0 without gaps.

    The rows meet their bucket's start in a join, so leave out wide columns first.
    """
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return written.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place")).drop("bucket", "place", "start")


def assign_shards(docs: DataFrame, n_shards: int = 8, seed: int = 0) -> DataFrame:
    """Write the shards of ``docs`` and list each row's place and size, without its text."""
    written = write_shards(docs.select("doc_id", "text"), new_work_dir(docs.sparkSession, "shards"), n_shards, seed)
    rows = written.select(
        "row.doc_id",
        row_bytes("row.text").alias("size"),
        F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        "bucket",
        "place",
    )
    return with_slots(rows).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", n_shards + 1, seed).alias("grown_shard"))
