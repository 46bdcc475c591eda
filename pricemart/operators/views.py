"""Serving rows and the dashboard views built on them.

The serving table holds the monthly statistics with non-NULL text columns. The
views read it: the monthly view, the yearly roll-up (sale-weighted quantiles of
the monthly medians), column orders for the dashboard, the globally latest
ingest and the latest ingest of each department and year.

"Latest" is plain string order of ingest ids, which are UTC times written
YYYY-MM-DDTHHMMSSZ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.joins import null_safe_join
from pricemart.functions.quantiles import weighted_quantiles
from pricemart.schemas import MONTH_VIEW_COLUMNS, SERVING_COLUMNS, YEAR_VIEW_COLUMNS

YEAR_KEY = ["dep", "ingest_id", "code_commune", "nom_commune", "annee", "type_local"]
TEXT_KEYS = ("code_commune", "nom_commune", "type_local")


def conform_serving(gold_rows: DataFrame) -> DataFrame:
    """Gold rows in serving shape: NULL commune code, name and type become ''."""
    return gold_rows.select(
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT_KEYS else F.col(c)
            for c in SERVING_COLUMNS
        ]
    )


def view_month(serving: DataFrame) -> DataFrame:
    """Monthly serving rows of every ingest, department and ingest id first."""
    return serving.select(*MONTH_VIEW_COLUMNS)


def view_month_bi(month_rows: DataFrame) -> DataFrame:
    """The monthly view plus ``mois_date``, the first day of the sale month."""
    cols = list(MONTH_VIEW_COLUMNS)
    cols.insert(cols.index("mois") + 1, "mois_date")
    return month_rows.withColumn("mois_date", F.make_date("annee", "mois", F.lit(1))).select(*cols)


def yearly_sales_count(month_rows: DataFrame) -> DataFrame:
    """Sales per commune, property type and year, summed from the months."""
    return month_rows.groupBy(*YEAR_KEY).agg(F.sum("nb_ventes").cast("long").alias("nb_ventes_year"))


def view_year(month_rows: DataFrame) -> DataFrame:
    """Yearly roll-up per commune and type, every ingest.

    ``nb_ventes_year`` sums the monthly counts. The three yearly quantiles are
    sale-weighted quantiles of the *monthly medians*: the yearly p25 and p75
    describe the spread of monthly medians, not of individual sales.
    """
    q = weighted_quantiles(
        month_rows,
        YEAR_KEY,
        "prix_m2_median",
        "nb_ventes",
        probs=(0.5, 0.25, 0.75),
        names=["prix_m2_median_year", "prix_m2_p25_year", "prix_m2_p75_year"],
        total_name="nb_ventes_year",
    )
    return q.withColumn("nb_ventes_year", F.col("nb_ventes_year").cast("long")).select(*YEAR_VIEW_COLUMNS)


def view_year_bi(year_rows: DataFrame) -> DataFrame:
    """The yearly view with the ingest id after the commune name."""
    return year_rows.select(
        "dep",
        "code_commune",
        "nom_commune",
        "ingest_id",
        "annee",
        "type_local",
        "nb_ventes_year",
        "prix_m2_median_year",
        "prix_m2_p25_year",
        "prix_m2_p75_year",
    )


def latest_ingest(month_rows: DataFrame) -> DataFrame:
    """The greatest ingest id present; no row when there is no data."""
    return month_rows.agg(F.max("ingest_id").alias("ingest_id")).where(F.col("ingest_id").isNotNull())


def view_year_current(year_rows: DataFrame, month_rows: DataFrame) -> DataFrame:
    """The yearly view of the single globally latest ingest.

    One id for all departments: a department not reloaded under it has no rows.
    The latest id is a one-row aggregate, joined as a broadcast scalar.
    """
    latest = latest_ingest(month_rows).withColumnRenamed("ingest_id", "_latest")
    return (
        year_rows.join(F.broadcast(latest), F.col("ingest_id") == F.col("_latest"), "left_semi")
        .select(
            "dep",
            "nom_commune",
            "code_commune",
            "ingest_id",
            "annee",
            "type_local",
            "nb_ventes_year",
            "prix_m2_median_year",
            "prix_m2_p25_year",
            "prix_m2_p75_year",
        )
    )


def scope_latest(rows: DataFrame) -> DataFrame:
    """(dep, annee, latest ingest id) for every department and year present."""
    return rows.groupBy("dep", "annee").agg(F.max("ingest_id").alias("ingest_id"))


def latest_per_scope(rows: DataFrame) -> DataFrame:
    """Rows of each (dep, annee) under its own greatest ingest id only.

    The per-scope maxima are a small aggregate; a semi join keeps matching rows.
    """
    return null_safe_join(rows, scope_latest(rows), ["dep", "annee", "ingest_id"], "left_semi")


def view_year_latest_per_scope(year_rows: DataFrame) -> DataFrame:
    """The yearly view keeping each department and year under its latest ingest."""
    return latest_per_scope(year_rows).select(*YEAR_VIEW_COLUMNS)


def limited_month_report(month_rows: DataFrame, limit: int = 5000) -> DataFrame:
    """The first ``limit`` monthly rows in key order, as a dashboard row limit returns them.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps n rows, so the
    driver never sees more than n rows per task.
    """
    order = ["dep", "ingest_id", "code_commune", "nom_commune", "annee", "mois", "type_local"]
    return month_rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(limit).select(*MONTH_VIEW_COLUMNS)


def ingest_scope_coverage(month_rows: DataFrame) -> DataFrame:
    """Scopes each ingest has loaded, their rows and sales, and whether they are current."""
    per_scope = month_rows.groupBy("ingest_id", "dep", "annee").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("nb_ventes").cast("long").alias("nb_ventes")
    )
    w = Window.partitionBy("dep", "annee")
    return per_scope.select(
        "ingest_id",
        "dep",
        "annee",
        "n_rows",
        "nb_ventes",
        (F.col("ingest_id") == F.max("ingest_id").over(w)).alias("is_latest_for_scope"),
    )


def validate_counts(serving: DataFrame) -> DataFrame:
    """Serving rows per department and year across all ingests, sorted."""
    return (
        serving.groupBy("dep", "annee")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("dep").asc_nulls_first(), F.col("annee").asc_nulls_first())
    )


def print_counts(serving: DataFrame) -> DataFrame:
    """The post-load check: print the serving rows of each department and year, and return them."""
    counts = validate_counts(serving)
    for r in counts.collect():
        print(f"validate dep={r['dep']} annee={r['annee']} n_rows={r['n_rows']}")
    return counts
