"""Jobs read a table the same way whether it is one Parquet file or a folder of files."""

import os

import pytest

from pricemart import jobs

import frames


@pytest.fixture(scope="module")
def split_folder(spark, tiny, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("split"))
    for name in ("dvf_lines", "raw_files"):
        spark.read.parquet(os.path.join(tiny, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


@pytest.mark.parametrize("job", [jobs.streaming_line_dedup, jobs.streaming_monthly_counts, jobs.streaming_monthly_gold, jobs.streaming_watermarked_counts])
def test_streams_read_every_file_of_a_table(spark, tiny, split_folder, job):
    got = frames.normalized(job(spark, split_folder).collect())
    assert got and len(got) == job(spark, tiny).count()


def test_manifests_keep_their_types(spark, split_folder):
    for job in (jobs.raw_to_bronze, jobs.streaming_file_ingest):
        found = job(spark, split_folder)
        assert dict(found.dtypes)["file_id"] == "bigint" and found.count()


def test_pairs_do_not_depend_on_the_selected_columns(spark):
    from pyspark.sql import functions as F

    from pricemart.operators.sales import consecutive_pairs

    # Made-up sales: one parcel holds nearly all of them.
    sales = spark.range(200_000).select(
        F.when(F.col("id") % 1000 == 0, F.concat(F.lit("p"), F.col("id"))).otherwise("big").alias("id_parcelle"),
        F.format_string("s%09d", "id").alias("id_mutation"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 1500).cast("int")).alias("sale_date"),
        F.lit(1.0).alias("sale_price"),
    )
    pairs = consecutive_pairs(sales, chunks=16)
    assert pairs.count() == pairs.select("second_mutation").distinct().count() == 199_800 - 1
