"""Structured Streaming versions of line cleaning, counting and monthly statistics.

Sources are file streams of Parquet (sale lines or downloaded files). Every
query keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off. Sinks are exactly-once:

* the Parquet file sink commits each micro-batch once (line deduplication);
* ``foreachBatch`` sinks write each batch under ``batch_id=<n>`` with
  overwrite, so a batch replayed after a failure replaces its own output.

State: line and sale deduplication keep the keys seen so far in the state
store; on large streams configure the RocksDB state store provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pricemart.functions.joins import broadcast_if_small, null_safe_join
from pricemart.operators import gold, silver
from pricemart.plans import bronze, layers
from pricemart.plans.tables import ScopedTable
from pricemart.schemas import SALE_KEY, SCOPE, SILVER_SCHEMA
from pricemart.session import materialize

LINE_COLUMNS = [
    "id_mutation",
    "ingest_id",
    "file_year",
    "line_no",
    "date_mutation",
    "valeur_fonciere",
    "code_commune",
    "nom_commune",
    "code_departement",
    "type_local",
    "surface_reelle_bati",
]


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of the Parquet files of ``folder`` matching ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A streaming DataFrame of a Parquet table that is one file or a folder of files."""
    # As a pattern, the path may name either; a plain path must be a folder.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------------------
# Line deduplication
# ---------------------------------------------------------------------------

def dedup_lines(stream: DataFrame) -> DataFrame:
    """Each file line (ingest_id, file_year, line_no) passed on once, whatever the arrival order."""
    return stream.select(*LINE_COLUMNS).dropDuplicates(["ingest_id", "file_year", "line_no"])


def start_line_dedup(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write deduplicated lines to a Parquet folder (exactly-once file sink)."""
    writer = dedup_lines(stream).writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Running counts of valid sales per department and month
# ---------------------------------------------------------------------------

def valid_sale_keys(stream: DataFrame) -> DataFrame:
    """Silver rows that pass the measure and band filters, one per sale of a scope.

    The filters read only sale-identity columns, so filtering before the
    deduplication gives the same sales and keeps less state.
    """
    s = silver.to_silver(stream)
    price = gold.price_per_m2()
    kept = s.where(
        gold.has_valid_measures(s)
        & (price > F.lit(gold.PRICE_M2_LOW))
        & (price < F.lit(gold.PRICE_M2_HIGH))
        & ~F.isnan(price)
    )
    return kept.dropDuplicates(list(SALE_KEY))


def monthly_counts(stream: DataFrame) -> DataFrame:
    """Valid sales per ingest, department, year and month (a streaming aggregate)."""
    return (
        valid_sale_keys(stream)
        .withColumn("mois", F.month("date_mutation"))
        .groupBy("ingest_id", "dep", "annee", "mois")
        .agg(F.count(F.lit(1)).alias("nb_ventes"))
    )


def start_monthly_counts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a Parquet snapshot of the running counts, written once after every batch.

    Two folders take turns, so the last whole snapshot stays readable while the
    next one is written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        stamped.write.mode("overwrite").parquet(os.path.join(sink, f"turn={batch_id % 2}"))

    writer = monthly_counts(stream).writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, checkpoint, available_now)


def read_monthly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest whole snapshot that ``start_monthly_counts`` wrote."""
    kept = spark.read.parquet(sink)
    newest = kept.agg(F.max("batch_id").alias("batch_id"))
    return kept.join(F.broadcast(newest), on="batch_id", how="left_semi").select("ingest_id", "dep", "annee", "mois", "nb_ventes")


# ---------------------------------------------------------------------------
# Monthly statistics kept current
# ---------------------------------------------------------------------------

def start_monthly_gold(
    stream: DataFrame,
    accumulated: str,
    gold_t: ScopedTable,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the exact monthly statistics while lines arrive.

    Each batch appends its in-band silver rows to an accumulated Parquet folder
    partitioned by month and batch (a replayed batch replaces its own
    partitions) and recomputes only the months it touched, reading just their
    partitions; the scopes' other months are taken over from gold. So the
    result never depends on arrival order or batch sizes.
    """
    acc_schema = StructType([*SILVER_SCHEMA.fields, StructField("mois", IntegerType()), StructField("batch_id", LongType())])
    month = [*SCOPE, "mois"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        s = silver.to_silver(batch)
        price = gold.price_per_m2()
        kept = s.where(gold.has_valid_measures(s) & (price > F.lit(gold.PRICE_M2_LOW)) & (price < F.lit(gold.PRICE_M2_HIGH)))
        kept = materialize(kept.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("mois", F.month("date_mutation")), "stream_batch")
        (
            kept.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("annee", "mois", "batch_id")
            .parquet(accumulated)
        )
        touched = materialize(kept.select(*month).distinct(), "touched_months")
        # The calendar months prune the stored partitions before the join.
        calendar = F.col("annee") * 12 + F.col("mois")
        months = [r[0] for r in touched.select(calendar).distinct().collect()]
        if not months:
            return
        stored = spark.read.schema(acc_schema).parquet(accumulated).where(calendar.isin(months)).drop("batch_id")
        fresh = gold.silver_to_gold_rows(null_safe_join(stored, broadcast_if_small(touched), month, "left_semi").drop("mois"))
        scopes = touched.select(*SCOPE).distinct()
        others = null_safe_join(layers.read_gold(spark, gold_t), broadcast_if_small(scopes), list(SCOPE), "left_semi")
        others = null_safe_join(others, broadcast_if_small(touched), month, "left_anti")
        gold_t.replace_scopes(spark, fresh.unionByName(others), scopes)

    writer = stream.writeStream.foreachBatch(write)
    return _run(writer, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Downloaded files to bronze
# ---------------------------------------------------------------------------

def start_file_ingest(
    stream: DataFrame, bronze_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Split each arriving downloaded file into bronze files and manifests, once per file.

    A file id seen before (a second copy, or a replay after restart) is
    dropped by the deduplication state; a replayed batch rewrites identical
    bronze bytes and replaces its own manifest folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        result = bronze.split_files(batch, bronze_root)
        result.write.mode("overwrite").parquet(os.path.join(bronze_root, "_stream_manifests", f"batch_id={batch_id}"))

    writer = stream.dropDuplicates(["file_id"]).writeStream.foreachBatch(write)
    return _run(writer, checkpoint, available_now)


def read_stream_manifests(spark: SparkSession, bronze_root: str) -> tuple[DataFrame, DataFrame]:
    """(manifests, failures) written by ``start_file_ingest``."""
    stored = spark.read.parquet(os.path.join(bronze_root, "_stream_manifests"))
    manifests = stored.where(F.col("_failure").isNull()).select(*bronze.MANIFEST_COLUMNS)
    failures = stored.where(F.col("_failure").isNotNull()).select(
        "file_id", "ingest_id", "year", "url", F.col("_failure").alias("reason")
    )
    return manifests, failures


# ---------------------------------------------------------------------------
# Watermarked monthly counts
# ---------------------------------------------------------------------------

def watermarked_monthly_counts(stream: DataFrame, lateness: str = "31 days") -> DataFrame:
    """Valid sales per department and sale month, each month closed after ``lateness``.

    The event time is the first day of the sale month. Once the watermark (the
    latest month seen minus ``lateness``) passes a month, its count is emitted
    once and later lines for it are dropped. Repeats of a sale within the
    watermark are counted once, also when a later ingest publishes it again
    unchanged; with another price it counts as another sale.
    """
    s = silver.to_silver(stream)
    price = gold.price_per_m2()
    kept = s.where(gold.has_valid_measures(s) & (price > F.lit(gold.PRICE_M2_LOW)) & (price < F.lit(gold.PRICE_M2_HIGH)))
    timed = kept.withColumn("month_start", F.date_trunc("month", F.col("date_mutation").cast("timestamp")))
    deduped = timed.withWatermark("month_start", lateness).dropDuplicatesWithinWatermark([c for c in SALE_KEY if c != "ingest_id"])
    return deduped.groupBy("dep", "month_start").agg(F.count(F.lit(1)).alias("nb_ventes"))


def start_watermarked_counts(
    stream: DataFrame, sink: str, checkpoint: str, lateness: str = "31 days", available_now: bool = True
) -> StreamingQuery:
    """Append each closed month's count to a Parquet folder."""
    out = watermarked_monthly_counts(stream, lateness).select(
        "dep", F.to_date("month_start").alias("mois_date"), "nb_ventes"
    )
    writer = out.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)
