"""End-to-end ingest runs: raw lines to bronze, silver, gold, serving and validation.

A run names an ingest id, departments (NULL: every department its lines
hold), years, a silver write mode and whether it is a dry run. ``apply_runs``
processes every non-dry run layer by layer: each layer is finished for all
requested scopes before the next starts, and within a layer runs are taken in
request order. Each layer is one Spark job over all its scopes (partition
filters and semi-joins select them), not a loop over scopes.

Restarting a run under the same id converges: bronze and gold replace their
scopes, silver either replaces them or (append mode) adds rows that gold
counts once, and serving replaces its scopes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pricemart.functions.joins import broadcast_if_small, null_safe_join
from pricemart.functions.parse import strip_ws
from pricemart.operators import gold, silver, views
from pricemart.plans import layers
from pricemart.plans.bronze import MANIFEST_TEXT_KEYS, utc_stamp
from pricemart.plans.tables import ScopedTable, located_gold_table
from pricemart.schemas import GOLD_COLUMNS, SCOPE
from pricemart.session import materialize, new_work_dir

log = logging.getLogger(__name__)

# Bronze CSV options: quoted fields with doubled quotes, embedded newlines,
# white space kept as written, every field read back as text.
BRONZE_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Where gold goes when a run names no location.
DEFAULT_GOLD_PREFIX = "gold/m_price_m2_commune_month"


@dataclass
class RunResult:
    """What a batch of runs left behind."""

    database: str
    serving: DataFrame
    validation: DataFrame
    scopes: DataFrame


def run_scopes(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """(requested_at, ingest_id, dep, annee, silver_mode, gold_prefix) for every non-dry run and scope it covers."""
    live = runs.where(~F.col("dry_run")).select(
        "ingest_id",
        "requested_at",
        "silver_mode",
        F.coalesce("gold_prefix", F.lit(DEFAULT_GOLD_PREFIX)).alias("gold_prefix"),
        F.array_distinct("departments").alias("departments"),
        F.explode(F.array_distinct("years")).alias("annee"),
    )
    listed = live.where(F.col("departments").isNotNull()).select(
        "requested_at", "ingest_id", F.explode("departments").alias("dep"), "annee", "silver_mode", "gold_prefix"
    )
    present = (
        lines.select("ingest_id", F.col("file_year").alias("annee"), strip_ws("code_departement").alias("dep"))
        .where(F.col("dep").isNotNull() & (F.col("dep") != ""))
        .distinct()
    )
    everywhere = (
        live.where(F.col("departments").isNull())
        .join(present, on=["ingest_id", "annee"])
        .select("requested_at", "ingest_id", "dep", "annee", "silver_mode", "gold_prefix")
    )
    return listed.unionByName(everywhere)


def write_bronze(lines: DataFrame, scopes: DataFrame, root: str) -> None:
    """Write the requested scopes' raw lines as gzip CSV under ingest=/year=/dep=.

    ``dep`` is the stripped department code; values are written unchanged.
    Only the written scopes are replaced (dynamic partition overwrite).
    """
    wanted = broadcast_if_small(scopes.select("ingest_id", "dep", F.col("annee").alias("file_year")).distinct())
    picked = lines.withColumn("_dep", strip_ws("code_departement")).join(
        wanted.withColumnRenamed("dep", "_dep"), on=["ingest_id", "_dep", "file_year"], how="left_semi"
    )
    out = picked.select(
        *[c for c in lines.columns if c not in ("ingest_id", "file_year")],
        F.col("ingest_id").alias("ingest"),
        F.col("file_year").alias("year"),
        F.col("_dep").alias("dep"),
    )
    (
        out.hint("rebalance", "ingest", "year", "dep")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .options(**BRONZE_CSV_OPTIONS)
        .partitionBy("ingest", "year", "dep")
        .csv(root)
    )


def write_manifests(spark: SparkSession, lines: DataFrame, scopes: DataFrame, root: str, source: str, started: datetime) -> None:
    """Write a text manifest beside every bronze file written since ``started``.

    It has the keys of the manifests of downloaded files. ``source`` names the
    table that the lines came from; a table has no bytes of its own, so the raw
    size and digest stay empty. Manifests of earlier runs stay until their scope
    is written again.
    """
    kept = (
        read_bronze(spark, root, [c for c in lines.columns if c not in ("ingest_id", "file_year")])
        .groupBy("ingest", "year", "dep", F.col("_metadata.file_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv.gz")
        .option("recursiveFileLookup", "true")
        # File times may lag behind this clock; files of other scopes drop out in the join.
        .option("modifiedAfter", (started - timedelta(minutes=10)).strftime("%Y-%m-%dT%H:%M:%S"))
        .option("timeZone", "UTC")
        .load(root)
        # Named as above: column `path` writes blanks and the like in another way.
        .select(F.col("_metadata.file_path").alias("path"), F.col("length").alias("dep_size_bytes"), F.sha2("content", 256).alias("dep_sha256"))
    )
    totals = lines.groupBy(F.col("ingest_id").alias("ingest"), F.col("file_year").cast("string").alias("year")).agg(
        F.count(F.lit(1)).alias("total_rows_scanned")
    )
    written = scopes.select(F.col("ingest_id").alias("ingest"), F.col("annee").cast("string").alias("year"), "dep").distinct()
    kept = materialize(kept.join(broadcast_if_small(written), on=["ingest", "year", "dep"], how="left_semi"), "bronze_counts")
    rows = (
        kept.join(files, on="path")
        .join(broadcast_if_small(totals), on=["ingest", "year"])
        .withColumns({"url": F.lit(source), "ingest_id": F.col("ingest"), "generated_utc": F.lit(utc_stamp(started))})
    )
    known = [F.coalesce(F.col(k).cast("string"), F.lit("")) if k in rows.columns else F.lit("") for k in MANIFEST_TEXT_KEYS]
    text = F.concat(*[part for k, v in zip(MANIFEST_TEXT_KEYS, known) for part in (F.lit(f"{k}="), v, F.lit("\n"))])
    texts = materialize(rows.select(text.alias("value"), "ingest", "year", "dep"), "manifests")
    if texts.count() != kept.count():
        raise RuntimeError(f"{kept.count()} bronze files were written under {root}, but only {texts.count()} can be described")
    texts.write.mode("append").partitionBy("ingest", "year", "dep").text(root)


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The manifests under a bronze root, one row for each bronze file, every value as text."""
    texts = spark.read.option("pathGlobFilter", "*.txt").option("recursiveFileLookup", "true").text(root, wholetext=True)
    each = texts.select(F.explode(F.split("value", "\n\n")).alias("value")).where(F.col("value") != "")
    pairs = each.select(F.str_to_map("value", F.lit("\n"), F.lit("=")).alias("m"))
    return pairs.select(*[F.col("m")[k].alias(k) for k in MANIFEST_TEXT_KEYS])


def write_located_gold(spark: SparkSession, silver_rows: DataFrame, requested: DataFrame, table: ScopedTable, method: str = "exact") -> None:
    """Compute gold once for all requested scopes and write it under each location that asked for it.

    A scope written again under a location replaces what that location held,
    even when no sale is left.
    """
    table.ensure(spark)
    # Folders cannot be named by the empty text; it is stored as NULL.
    located = requested.select(F.nullif("gold_prefix", F.lit("")).alias("gold_prefix"), *SCOPE).distinct()
    wanted = broadcast_if_small(located)
    picked = null_safe_join(silver_rows, broadcast_if_small(located.select(*SCOPE).distinct()), list(SCOPE), "left_semi")
    rows = null_safe_join(gold.silver_to_gold_rows(picked, method=method), wanted, list(SCOPE), "inner")
    table.replace_scopes(spark, rows.select("gold_prefix", *GOLD_COLUMNS), located)


def read_located_gold(spark: SparkSession, table: ScopedTable) -> DataFrame:
    return table.read(spark).select(F.coalesce("gold_prefix", F.lit("")).alias("gold_prefix"), *GOLD_COLUMNS)


def read_bronze(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Read bronze as text, with the partition values as strings (no type inference)."""
    schema = StructType(
        [StructField(c, StringType()) for c in columns]
        + [StructField("ingest", StringType()), StructField("year", StringType()), StructField("dep", StringType())]
    )
    return (
        spark.read.schema(schema)
        .options(**BRONZE_CSV_OPTIONS)
        .option("basePath", root)
        .option("pathGlobFilter", "*.csv.gz")
        .csv(root)
    )


def bronze_to_lines(bronze: DataFrame) -> DataFrame:
    """Bronze rows as sale lines again: ingest id and file year from the path."""
    return bronze.withColumnRenamed("ingest", "ingest_id").withColumn("file_year", F.col("year").cast(IntegerType()))


def apply_runs(
    spark: SparkSession, runs: DataFrame, lines: DataFrame, database: str | None = None, method: str = "exact", source: str = ""
) -> RunResult:
    """Process every non-dry ingest run, layer by layer, and validate the serving table.

    The validation counts (serving rows per department and year) are printed,
    one line each, once serving is loaded; their number is bounded by the
    departments and years loaded. ``source`` is what the manifests name as the
    origin of the lines.
    """
    database = database or layers.new_warehouse(spark, "runs")
    location = spark.sql(f"DESCRIBE DATABASE `{database}`").where(F.col("info_name") == "Location").first()["info_value"]
    bronze_root = f"{location.rstrip('/')}/bronze"
    silver_t = layers.silver_table(database)
    gold_t = located_gold_table(database, f"{location.rstrip('/')}/locations")
    serving_t = layers.serving_table(database)

    requested = run_scopes(runs, lines)
    requested = materialize(requested, "run_scopes")
    scopes = requested.select(*SCOPE).distinct()
    # The run list is small metadata: one row per requested run.
    order = [
        (r["ingest_id"], r["requested_at"], r["silver_mode"])
        for r in requested.select("ingest_id", "requested_at", "silver_mode").distinct().orderBy("requested_at", "ingest_id").collect()
    ]
    if not order:
        log.info("no run to apply")

    import time

    clock = time.time()

    def lap(label: str) -> None:
        nonlocal clock
        now = time.time()
        log.info("%s took %.2fs", label, now - clock)
        clock = now

    # 1. Ingest: bronze files and their manifests for every requested scope.
    line_columns = [c for c in lines.columns if c not in ("ingest_id", "file_year")]
    started = datetime.now(timezone.utc)
    write_bronze(lines, requested, bronze_root)
    if order:
        write_manifests(spark, lines, scopes, bronze_root, source, started)
    lap("ingest")

    # 2. Silver: runs in request order, in each run's write mode. Consecutive
    #    runs with the same mode are loaded together: an overwrite group
    #    replaces each distinct scope once (a restart reloads the same rows),
    #    an append group adds one copy per request, as separate loads would.
    layers.prepare_silver(spark, silver_t)
    bronze_lines = bronze_to_lines(read_bronze(spark, bronze_root, line_columns))
    for mode, group in _consecutive_by_mode(order):
        group_df = spark.createDataFrame(
            [(i, t) for i, t, _ in group], "ingest_id string, requested_at timestamp"
        )
        group_scopes = requested.join(F.broadcast(group_df), on=["ingest_id", "requested_at"], how="left_semi")
        if mode == "append":
            # One row per (request, scope): repeated requests append again.
            wanted = group_scopes.select(*SCOPE)
        else:
            wanted = group_scopes.select(*SCOPE).distinct()
        ids = sorted({i for i, _, _ in group})
        group_silver = silver.to_silver(bronze_lines.where(F.col("ingest_id").isin(ids)))
        group_silver = null_safe_join(group_silver, broadcast_if_small(wanted), list(SCOPE), "inner")
        layers.load_silver(spark, silver_t, group_silver, mode=mode)
    lap("silver")

    # 3. Gold: every requested scope at once, under its runs' locations; empty scopes end empty.
    write_located_gold(spark, layers.read_silver(spark, silver_t), requested, gold_t, method=method)
    lap("gold")

    # 4. Serving: replace the requested scopes from gold. Locations of one scope
    #    hold equal rows, so the first stands for all.
    chosen = requested.groupBy(*SCOPE).agg(F.min("gold_prefix").alias("gold_prefix"))
    gold_rows = null_safe_join(read_located_gold(spark, gold_t), broadcast_if_small(chosen), ["gold_prefix", *SCOPE], "left_semi")
    layers.load_serving(spark, gold_rows, serving_t, scopes=scopes)
    lap("serving")

    # 5. Validation: serving rows per department and year.
    serving = layers.read_serving(spark, serving_t)
    validation = views.print_counts(serving)
    return RunResult(database, serving, validation, scopes)


def gold_by_location(spark: SparkSession, runs: DataFrame, lines: DataFrame, root: str | None = None) -> DataFrame:
    """Write the gold of every non-dry run under ``<root>/<the run's own location>`` and read all locations back."""
    table = located_gold_table(layers.new_warehouse(spark, "gold_locations"), root or new_work_dir(spark, "gold"))
    requested = materialize(run_scopes(runs, lines), "run_scopes")
    write_located_gold(spark, silver.to_silver(lines), requested, table)
    return read_located_gold(spark, table)


def expire_superseded(spark: SparkSession, silver_t: ScopedTable, layers_above: list[ScopedTable]) -> DataFrame:
    """Remove every (ingest, department, year) load that a later ingest in silver has replaced.

    The scopes go from ``layers_above`` first and from silver last, so a job
    that stops midway finds the same scopes again. Returns what was removed.
    """
    scopes = silver_t.read(spark).select(*SCOPE).distinct()
    latest = Window.partitionBy("dep", "annee")
    old = scopes.withColumn("latest", F.max("ingest_id").over(latest)).where(F.col("ingest_id") < F.col("latest")).select(*SCOPE)
    old = materialize(old, "superseded")
    for table in (*layers_above, silver_t):
        table.replace_scopes(spark, table.read(spark).where(F.lit(False)), old)
    return old


def _consecutive_by_mode(order: list[tuple]) -> list[tuple[str, list[tuple]]]:
    """Group runs (already in request order) into maximal runs of one silver mode."""
    groups: list[tuple[str, list[tuple]]] = []
    for run in order:
        if groups and groups[-1][0] == run[2]:
            groups[-1][1].append(run)
        else:
            groups.append((run[2], [run]))
    return groups


def incremental_refresh(
    spark: SparkSession, lines: DataFrame, gold_t: ScopedTable, new_ingest: str, method: str = "exact"
) -> DataFrame:
    """Rebuild only the gold scopes of ``new_ingest`` from its lines; return the refreshed scopes.

    Scopes of other ingests are not read or written. The refreshed scopes are
    recorded in a ``<gold>_refresh_log`` table with the refresh time.
    """
    new_silver = silver.to_silver(lines.where(F.col("ingest_id") == new_ingest))
    scopes = materialize(new_silver.select(*SCOPE).distinct(), "refresh_scopes")
    layers.build_gold(spark, new_silver, gold_t, scopes=scopes, method=method)
    log_table = gold_t.name[:-1] + "_refresh_log`" if gold_t.name.endswith("`") else gold_t.name + "_refresh_log"
    scopes.withColumn("refreshed_at", F.current_timestamp()).write.mode("append").saveAsTable(log_table)
    return scopes
