"""Ready-to-run jobs over a data folder.

Every function here takes ``(spark, data_dir)``: it reads the input tables of
that folder and returns the job's result as a DataFrame. Jobs that must write
(gold, serving, silver loads) write under a fresh folder of the session's
checkpoint directory and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.operators import analyses, audits, comparables, gold, models, sales, silver, summaries, views, whole_sales
from pricemart.plans import bronze, dashboards, history, layers, runs
from pricemart.plans.tables import ScopedTable
from pricemart.schemas import SERVING_COLUMNS
from pricemart.session import materialize, new_work_dir
from pricemart.sources import rawfiles, tables

log = logging.getLogger(__name__)


def _report_failures(failures: DataFrame) -> None:
    """Log every downloaded file that could not be ingested (one row per file)."""
    for r in failures.collect():
        log.warning("file %s (%s, %s) not ingested: %s", r["file_id"], r["ingest_id"], r["url"], r["reason"])


# ---------------------------------------------------------------------------
# Shared derivations
# ---------------------------------------------------------------------------

def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.to_silver(tables.sale_lines(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dedup_sales(silver_rows(spark, data_dir))


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.valid_sales(dedup_rows(spark, data_dir))


def exact_monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.monthly_stats(valid_rows(spark, data_dir), method="exact")


def month_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly serving-shaped rows (text keys never NULL) of every ingest."""
    return views.view_month(views.conform_serving(exact_monthly_rows(spark, data_dir)))


def current_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows of each department and year under its own latest ingest."""
    return views.latest_per_scope(views.view_month_bi(month_view_rows(spark, data_dir)))


# ---------------------------------------------------------------------------
# Silver and gold
# ---------------------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver rows of every sale line whose department and year match its file."""
    return silver_rows(spark, data_dir)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not reach silver, with the first reason they fail."""
    return silver.silver_rejects(tables.sale_lines(spark, data_dir))


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sales per scope, before any measure filter."""
    return dedup_rows(spark, data_dir)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated sales with usable measures inside the price band."""
    return valid_rows(spark, data_dir)


def monthly_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales per commune, month and property type of every scope."""
    return gold.monthly_sales_count(valid_rows(spark, data_dir))


def monthly_price_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles per commune, month and type (rank error at most n/200).

    One mergeable sketch per group answers the three quartiles; groups of up
    to 100 sales get the exact nearest-rank values.
    """
    return gold.monthly_stats(valid_rows(spark, data_dir), method="approx")


def monthly_price_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank quartiles of price per m² per commune, month and type."""
    return exact_monthly_rows(spark, data_dir)


# ---------------------------------------------------------------------------
# Views over the monthly serving rows
# ---------------------------------------------------------------------------

def view_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows of every ingest, as the dashboard's monthly view shows them."""
    return month_view_rows(spark, data_dir)


def view_month_bi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly view with the first day of the month as a date."""
    return views.view_month_bi(month_view_rows(spark, data_dir))


def view_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly roll-up: total sales and sale-weighted quantiles of monthly medians."""
    return views.view_year(month_view_rows(spark, data_dir))


def view_year_bi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly view with the ingest id after the commune name."""
    return views.view_year_bi(views.view_year(month_view_rows(spark, data_dir)))


def yearly_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per commune, type and year, summed from the months."""
    return views.yearly_sales_count(month_view_rows(spark, data_dir))


def latest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent ingest id present in the monthly rows."""
    return views.latest_ingest(month_view_rows(spark, data_dir))


def view_year_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly view restricted to the globally latest ingest."""
    month_rows = month_view_rows(spark, data_dir)
    return views.view_year_current(views.view_year(month_rows), month_rows)


def view_year_latest_per_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly view with each department and year under its own latest ingest."""
    return views.view_year_latest_per_scope(views.view_year(month_view_rows(spark, data_dir)))


def limited_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 5,000 monthly rows in key order."""
    return views.limited_month_report(month_view_rows(spark, data_dir))


def ingest_scope_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scopes per ingest with their sales and whether a current view shows them."""
    return views.ingest_scope_coverage(month_view_rows(spark, data_dir))



# ---------------------------------------------------------------------------
# Writing layers
# ---------------------------------------------------------------------------

def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and price-per-m² quartiles per commune and type, every scope.

    Writes the gold table (per year and department, each ingest apart), replacing
    every processed scope, and returns the stored rows.
    """
    database = layers.new_warehouse(spark, "gold")
    table = layers.gold_table(database)
    layers.build_gold(spark, silver_rows(spark, data_dir), table)
    return layers.read_gold(spark, table)


SCOPE_INGEST = "2026-01-05T020000Z"
SCOPE_DEP = "40"
SCOPE_YEAR = 2024


def scope_gold(spark: SparkSession, data_dir: str, ingest_id: str = SCOPE_INGEST, dep: str = SCOPE_DEP, year: int = SCOPE_YEAR) -> DataFrame:
    """The gold rows of one requested scope, as the per-scope command builds them.

    The scope's gold directory is replaced even when the result is empty.
    """
    lines = tables.sale_lines(spark, data_dir).where(
        (F.col("ingest_id") == ingest_id) & (F.col("file_year") == year) & (F.col("code_departement") == dep)
    )
    scope_silver = silver.to_silver(lines).where(layers.scope_filter(ingest_id, dep, year))
    requested = spark.createDataFrame([(ingest_id, dep, year)], "ingest_id string, dep string, annee int")
    database = layers.new_warehouse(spark, "scope_gold")
    table = layers.gold_table(database)
    layers.build_gold(spark, scope_silver, table, scopes=requested)
    return layers.read_gold(spark, table)


def gold_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every scope's gold rows into the serving table and return the table."""
    database = layers.new_warehouse(spark, "serving")
    gold_t = layers.gold_table(database)
    serving_t = layers.serving_table(database)
    layers.build_gold(spark, silver_rows(spark, data_dir), gold_t)
    layers.load_serving(spark, layers.read_gold(spark, gold_t), serving_t)
    return layers.read_serving(spark, serving_t)


def validate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows per department and year after loading every scope, sorted."""
    return views.validate_counts(gold_to_serving(spark, data_dir))


RELOAD_INGEST = "2025-07-07T031500Z"
RELOAD_DEP = "40"
RELOAD_YEAR = 2024


def serving_reload_scope(
    spark: SparkSession, data_dir: str, ingest_id: str = RELOAD_INGEST, dep: str = RELOAD_DEP, year: int = RELOAD_YEAR
) -> DataFrame:
    """Reload one scope of the serving table from gold, twice, and return the table."""
    database = layers.new_warehouse(spark, "reload")
    gold_t = layers.gold_table(database)
    serving_t = layers.serving_table(database)
    layers.build_gold(spark, silver_rows(spark, data_dir), gold_t)
    layers.load_serving(spark, layers.read_gold(spark, gold_t), serving_t)
    requested = spark.createDataFrame([(ingest_id, dep, year)], "ingest_id string, dep string, annee int")
    for _ in range(2):
        scope_rows = layers.read_gold(spark, gold_t).where(layers.scope_filter(ingest_id, dep, year))
        layers.load_serving(spark, scope_rows, serving_t, scopes=requested)
    return layers.read_serving(spark, serving_t)


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the five dashboard views, published before the newest ingest was loaded."""
    rows = materialize(views.conform_serving(exact_monthly_rows(spark, data_dir)).select(*SERVING_COLUMNS), "serving_rows")
    newest = F.col("ingest_id") == F.lit(rows.agg(F.max("ingest_id")).first()[0])
    table = layers.serving_table(layers.new_warehouse(spark, "dashboards"))
    layers.load_serving(spark, rows.where(~newest), table)
    names = dashboards.publish_views(spark, table)
    layers.load_serving(spark, rows.where(newest), table)
    return dashboards.read_all(spark, names)


def silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every silver row twice in append mode; the table holds each row twice."""
    database = layers.new_warehouse(spark, "silver_append")
    table = layers.silver_table(database)
    rows = silver_rows(spark, data_dir)
    layers.load_silver(spark, table, rows, mode="append")
    layers.load_silver(spark, table, rows, mode="append")
    return layers.read_silver(spark, table)


def silver_overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all silver rows, then department 40 again and an empty input, both in
    overwrite-partitions mode; the table ends equal to a single load."""
    database = layers.new_warehouse(spark, "silver_overwrite")
    table = layers.silver_table(database)
    rows = silver_rows(spark, data_dir)
    layers.load_silver(spark, table, rows, mode="append")
    layers.load_silver(spark, table, rows.where(F.col("dep") == "40"), mode="overwrite_partitions")
    layers.load_silver(spark, table, rows.where(F.lit(False)), mode="overwrite_partitions")
    return layers.read_silver(spark, table)


def gold_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left per scope after each cleaning step from silver to gold."""
    s = silver_rows(spark, data_dir)
    return gold.filter_funnel(s, gold.silver_to_gold_rows(s))


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------

def _trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.price_trend(current_month_rows(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-weighted median of commune monthly medians per department, type and month."""
    return _trend(spark, data_dir)


def sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales per department and month, each scope under its latest ingest."""
    return analyses.sales_volume(current_month_rows(spark, data_dir))


def top_price_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most expensive communes per year and property type."""
    year_rows = views.view_year_latest_per_scope(views.view_year(month_view_rows(spark, data_dir)))
    return analyses.top_price_communes(year_rows)


def slice_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows matching each saved dashboard filter."""
    return analyses.slice_market(current_month_rows(spark, data_dir), tables.market_slices(spark, data_dir))


def commune_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each commune's yearly median per property type."""
    year_rows = views.view_year_latest_per_scope(views.view_year(month_view_rows(spark, data_dir)))
    return analyses.commune_growth(year_rows)


def department_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median and sales per department, year and type, ranked."""
    return analyses.department_comparison(current_month_rows(spark, data_dir))


def monthly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose department trend moves by 10% or more from the previous month."""
    return analyses.monthly_spikes(_trend(spark, data_dir))


def region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median and sales per region, year and type."""
    return analyses.region_comparison(current_month_rows(spark, data_dir), tables.communes(spark, data_dir))


def rolling_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month weighted median per department and type."""
    return analyses.rolling_year_median(current_month_rows(spark, data_dir))


def property_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each property type in a department's yearly sales."""
    return analyses.property_type_mix(current_month_rows(spark, data_dir))


def sales_per_inhabitant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales per 1,000 inhabitants per commune and year."""
    return analyses.sales_per_inhabitant(current_month_rows(spark, data_dir), tables.communes(spark, data_dir))


def trend_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous monthly trend with the last median carried over empty months."""
    return analyses.trend_gap_fill(_trend(spark, data_dir))


# ---------------------------------------------------------------------------
# Audits of lines and runs
# ---------------------------------------------------------------------------

def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and price quartiles for every combination of place, year and type, totals included."""
    return analyses.market_cube(valid_rows(spark, data_dir))


def slice_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles of the sales behind each saved dashboard filter, from stored monthly summaries."""
    stored = materialize(summaries.price_summaries(valid_rows(spark, data_dir)), "price_summaries")
    return summaries.slice_quartiles(stored, tables.market_slices(spark, data_dir))


def ingest_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated sales shared by, and new between, any two ingests of a department."""
    return summaries.ingest_overlap(materialize(summaries.ingest_summaries(tables.sale_lines(spark, data_dir)), "ingest_summaries"))


def whole_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per m² of whole sales, over the total area of their built lots."""
    return whole_sales.whole_sale_prices(tables.sale_lines(spark, data_dir))


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published date and price of each sale, with the ingests between which it held."""
    table = history.history_table(layers.new_warehouse(spark, "history"))
    history.extend_history(spark, table, tables.sale_lines(spark, data_dir))
    return history.read_history(spark, table)


def price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per m² on a map grid at three zoom levels."""
    return comparables.price_map(tables.sale_lines(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located sale against the median of its five nearest comparable earlier sales."""
    return comparables.comparable_sales(tables.sale_lines(spark, data_dir))


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per fetched file and lines kept per department."""
    return audits.ingest_row_counts(tables.sale_lines(spark, data_dir))


def filter_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of departments 40, 2A and 1, compared after stripping white space."""
    return audits.filter_department(tables.sale_lines(spark, data_dir))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and repeated sales per fetched file."""
    return audits.duplicate_lines_report(tables.sale_lines(spark, data_dir))


def late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines published in another year's file than their sale year."""
    return audits.late_sales(tables.sale_lines(spark, data_dir))


def line_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and malformed values per fetched file."""
    return audits.line_quality_profile(tables.sale_lines(spark, data_dir))


def commune_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune name spellings against the municipality table."""
    return audits.commune_name_variants(tables.sale_lines(spark, data_dir), tables.communes(spark, data_dir))


def department_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department codes as written, stripped, and known to the municipality table."""
    return audits.department_code_audit(tables.sale_lines(spark, data_dir), tables.communes(spark, data_dir))


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sales per department and file year."""
    return audits.approx_distinct_sales(tables.sale_lines(spark, data_dir))


def ingest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales added, removed or changed between consecutive ingests."""
    return audits.ingest_diff(tables.sale_lines(spark, data_dir))


def ingest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, restarts, dry runs and fetched lines per ingest id."""
    return audits.ingest_run_status(tables.ingest_runs(spark, data_dir), tables.sale_lines(spark, data_dir))


def requested_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scopes the requested ingest runs cover."""
    return audits.requested_scopes(tables.ingest_runs(spark, data_dir), tables.sale_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Downloaded files
# ---------------------------------------------------------------------------

def file_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and SHA-256 of every stored downloaded file."""
    return rawfiles.file_checksum(tables.raw_files(spark, data_dir))


def raw_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV record of every usable downloaded file."""
    return rawfiles.raw_csv_records(tables.raw_files(spark, data_dir))


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable, empty, header-only or department-less: every downloaded file."""
    return rawfiles.raw_file_audit(tables.raw_files(spark, data_dir))


MANIFEST_RESULT_COLUMNS = [
    "file_id",
    "ingest_id",
    "year",
    "dep",
    "url",
    "raw_size_bytes",
    "raw_sha256",
    "total_rows_scanned",
    "kept_rows",
]


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every downloaded file by department into bronze files; return the manifests."""
    root = new_work_dir(spark, "bronze")
    manifests, failures = bronze.raw_to_bronze(spark, tables.raw_files(spark, data_dir), root)
    _report_failures(failures)
    return manifests.select(*MANIFEST_RESULT_COLUMNS)


def bronze_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze from every downloaded file, re-read it and check it against its manifests."""
    root = new_work_dir(spark, "bronze_check")
    manifests, _ = bronze.raw_to_bronze(spark, tables.raw_files(spark, data_dir), root)
    return bronze.manifest_check(spark, root, manifests)


# ---------------------------------------------------------------------------
# Sale-level analyses
# ---------------------------------------------------------------------------

def approx_department_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-level price-per-m² quartiles per department, year and type (within 1% of rank)."""
    return sales.approx_department_quartiles(valid_rows(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales per 250-euro price-per-m² bucket, department, year and type."""
    return sales.price_histogram(valid_rows(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales far outside their commune, year and type group's interquartile fences."""
    return sales.price_outliers(dedup_rows(spark, data_dir))


def stratified_sale_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded one-percent sample of valid sales in every department and year."""
    return sales.stratified_sale_sample(valid_rows(spark, data_dir))


def repeat_parcel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive sales of each cadastral parcel with their price ratio."""
    return sales.repeat_parcel_sales(tables.sale_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Runs, refreshes and schema changes
# ---------------------------------------------------------------------------

def apply_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every requested ingest run end to end; return the final serving table."""
    result = runs.apply_runs(
        spark, tables.ingest_runs(spark, data_dir), tables.sale_lines(spark, data_dir), source=tables.table_path(data_dir, tables.SALE_LINES)
    )
    return result.serving


def gold_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold of every requested run, written under the run's own location."""
    return runs.gold_by_location(spark, tables.ingest_runs(spark, data_dir), tables.sale_lines(spark, data_dir))


def _load_all_layers(spark: SparkSession, lines: DataFrame, label: str) -> tuple[ScopedTable, ScopedTable, ScopedTable]:
    """Silver, gold and serving tables of a new database, filled in this order from ``lines``."""
    database = layers.new_warehouse(spark, label)
    silver_t, gold_t, serving_t = layers.silver_table(database), layers.gold_table(database), layers.serving_table(database)
    layers.load_silver(spark, silver_t, silver.to_silver(lines))
    layers.build_gold(spark, layers.read_silver(spark, silver_t), gold_t)
    layers.load_serving(spark, layers.read_gold(spark, gold_t), serving_t)
    return silver_t, gold_t, serving_t


def expire_superseded_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all layers, remove the loads that later ingests replaced, and return what silver keeps."""
    silver_t, gold_t, serving_t = _load_all_layers(spark, tables.sale_lines(spark, data_dir), "retention")
    runs.expire_superseded(spark, silver_t, [serving_t, gold_t])
    return layers.read_silver(spark, silver_t)


def downloads_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the downloaded files through bronze, silver and gold; return the serving table.

    Records without a department are sale lines too; bronze keeps them in files of their own.
    """
    root = new_work_dir(spark, "bronze")
    _, failures = bronze.raw_to_bronze(spark, tables.raw_files(spark, data_dir), root, keep_unassigned=True)
    _report_failures(failures)
    serving_t = _load_all_layers(spark, bronze.sale_lines(spark, root), "downloads")[2]
    serving = layers.read_serving(spark, serving_t)
    views.print_counts(serving)
    return serving


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold without the newest ingest, then refresh only that ingest's scopes.

    The gold table ends equal to a full rebuild over all lines.
    """
    lines = tables.sale_lines(spark, data_dir)
    newest = lines.agg(F.max("ingest_id")).first()[0]
    database = layers.new_warehouse(spark, "refresh")
    table = layers.gold_table(database)
    if newest is not None:
        layers.build_gold(spark, silver.to_silver(lines.where(F.col("ingest_id") != newest)), table)
        runs.incremental_refresh(spark, lines, table, newest)
    else:
        table.ensure(spark)
    return layers.read_gold(spark, table)


LEGACY_SILVER_COLUMNS = [
    "date_mutation",
    "valeur_fonciere",
    "code_commune",
    "type_local",
    "surface_reelle_bati",
    "dep",
    "annee",
]


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a silver table of an older layout up to date, then keep loading it.

    The older layout lacks ``ingest_id`` and ``nom_commune``. Rows of the
    oldest ingest are loaded in that layout; both columns are then added (the
    call is made twice: the second changes nothing), and the rows of
    all later ingests are loaded with every column. Older rows read NULL in the new columns.
    """
    from pyspark.sql.types import StructType

    from pricemart.schemas import SILVER_SCHEMA

    lines = tables.sale_lines(spark, data_dir)
    first = lines.agg(F.min("ingest_id")).first()[0]
    database = layers.new_warehouse(spark, "evolve")
    legacy_schema = StructType([SILVER_SCHEMA[c] for c in LEGACY_SILVER_COLUMNS])
    table = ScopedTable(f"`{database}`.`silver`", legacy_schema, ("dep", "annee"), scope=("dep", "annee"))
    table.ensure(spark)
    rows = silver.to_silver(lines)
    table.append(spark, rows.where(F.col("ingest_id") == first).select(*LEGACY_SILVER_COLUMNS))
    for _ in range(2):
        for column, data_type in (("ingest_id", "string"), ("nom_commune", "string")):
            table.ensure_column(spark, column, data_type)
    table.append(spark, rows.where(F.col("ingest_id") > first))
    return layers.read_silver(spark, table)


def serving_schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a serving table without ingest ids and departments up to date, then load the later ingests.

    Rows of the oldest ingest are stored in the older layout and read NULL in
    both columns afterwards. Adding the columns twice changes nothing.
    """
    rows = views.conform_serving(exact_monthly_rows(spark, data_dir)).select(*SERVING_COLUMNS)
    rows = materialize(rows, "serving_rows")
    first = rows.agg(F.min("ingest_id")).first()[0]
    table = layers.serving_table(layers.new_warehouse(spark, "evolve_serving"))
    older = [c for c in SERVING_COLUMNS if c not in ("ingest_id", "dep")]
    table.schema = rows.select(*older).schema
    table.ensure(spark)
    table.append(spark, rows.where(F.col("ingest_id") == first).select(*older))
    for _ in range(2):
        for column in ("ingest_id", "dep"):
            table.ensure_column(spark, column, "string")
    table.append(spark, rows.where(F.col("ingest_id") > first))
    return layers.read_serving(spark, table)


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------

def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricemart.streaming import jobs as streams

    schema = tables.sale_lines(spark, data_dir).schema
    return streams.table_stream(spark, tables.table_path(data_dir, tables.SALE_LINES), schema)


def streaming_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale lines, pass each file line on once, and return the sink's rows."""
    from pricemart.streaming import jobs as streams

    root = new_work_dir(spark, "stream_dedup")
    sink = f"{root}/lines"
    streams.start_line_dedup(_line_stream(spark, data_dir), sink, f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(tables.sale_lines(spark, data_dir).select(*streams.LINE_COLUMNS).schema).parquet(sink)


def streaming_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale lines and keep running valid-sale counts per scope and month."""
    from pricemart.streaming import jobs as streams

    root = new_work_dir(spark, "stream_counts")
    streams.start_monthly_counts(_line_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return streams.read_monthly_counts(spark, f"{root}/counts")


def streaming_monthly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale lines and keep the exact monthly statistics current in gold."""
    from pricemart.streaming import jobs as streams

    database = layers.new_warehouse(spark, "stream_gold")
    table = layers.gold_table(database)
    table.ensure(spark)
    root = new_work_dir(spark, "stream_gold_state")
    streams.start_monthly_gold(
        _line_stream(spark, data_dir), f"{root}/accumulated", table, f"{root}/checkpoint"
    ).awaitTermination()
    return layers.read_gold(spark, table)


def streaming_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the downloaded files into bronze and manifests, once per file."""
    from pricemart.streaming import jobs as streams

    root = new_work_dir(spark, "stream_bronze")
    schema = tables.raw_files(spark, data_dir).schema
    stream = streams.table_stream(spark, tables.table_path(data_dir, tables.RAW_FILES), schema)
    streams.start_file_ingest(stream, f"{root}/bronze", f"{root}/checkpoint").awaitTermination()
    manifests, failures = streams.read_stream_manifests(spark, f"{root}/bronze")
    _report_failures(failures)
    return manifests.select(*MANIFEST_RESULT_COLUMNS)


def streaming_watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale lines and emit each department's monthly count once its month closes."""
    from pricemart.streaming import jobs as streams

    root = new_work_dir(spark, "stream_watermark")
    streams.start_watermarked_counts(_line_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema("dep string, mois_date date, nb_ventes bigint").parquet(f"{root}/counts")


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly repeat-sales price index per department (base year = 100)."""
    return models.repeat_sales_index(models.parcel_sale_pairs(tables.sale_lines(spark, data_dir)))


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price per m² of every valid sale from its type, size, rooms, land, commune and month."""
    scored, metrics = models.hedonic_price_model(models.hedonic_sales(tables.sale_lines(spark, data_dir)))
    log.info("hedonic model held-out metrics: %s", metrics)
    return scored


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecast of each department's monthly median price per m²."""
    series = models.department_monthly_medians(current_month_rows(spark, data_dir))
    return models.price_forecast(series)


def commune_price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market segment of each commune by price level, growth and volume."""
    # Written once: the latest ingests are found in the same rows that they select.
    year_rows = materialize(views.view_year(month_view_rows(spark, data_dir)), "year_rows")
    return models.commune_price_clusters(views.view_year_latest_per_scope(year_rows), tables.communes(spark, data_dir))


def commune_price_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly commune medians smoothed towards nearby communes, thin communes most."""
    from pricemart.functions.quantiles import weighted_quantiles

    lines = tables.sale_lines(spark, data_dir)
    yearly = weighted_quantiles(
        current_month_rows(spark, data_dir),
        ["code_commune", "annee"],
        "prix_m2_median",
        "nb_ventes",
        probs=(0.5,),
        names=["prix_m2_median_year"],
        total_name="nb_ventes_year",
    )
    edges = materialize(models.neighbour_edges(models.commune_centroids(lines)), "neighbours")
    return models.commune_price_smoothing(yearly, edges)
