"""Read the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers
return lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input tables and what one row is.
SALE_LINES = "dvf_lines"  # one line of a yearly sale file, as fetched by one ingest run
RAW_FILES = "raw_files"  # one downloaded yearly file, gzip CSV bytes
COMMUNES = "communes"  # municipality reference
INGEST_RUNS = "ingest_runs"  # requested ingest runs
MARKET_SLICES = "market_slices"  # saved dashboard filters


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores when its scan yields fewer splits than cores.

    A large input arrives in many files and row groups and is left as it is.
    A small input stored as one row group would otherwise be parsed and
    pre-aggregated by a single task; a round-robin exchange spreads it.
    Filters written after this call are still pushed into the scan.
    """
    cores = spark_cores(df.sparkSession)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spark_cores(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, SALE_LINES))


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_FILES)


def communes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMMUNES)


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INGEST_RUNS)


def market_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MARKET_SLICES)
