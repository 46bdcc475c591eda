"""Silver rows to the monthly price statistics (gold).

Steps, each a DataFrame function so they can be inspected on their own:

1. ``dedup_sales``: a sale counts once per scope. Two silver rows are the same
   sale when they agree on date, price, area, commune code and property type
   (NULL equals NULL, NaN equals NaN). The commune name is not part of the
   identity; the smallest spelling is kept, so the choice is repeatable.
2. ``valid_sales``: usable price and area, price per m² inside the band.
3. ``monthly_stats``: per commune, month and property type, the number of
   sales and the price-per-m² quartiles (nearest rank).

Every grouping carries the scope columns (ingest_id, dep, annee), so one job
handles any number of scopes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.joins import null_safe_join
from pricemart.functions.quantiles import approx_quantiles, nearest_rank_quantiles
from pricemart.schemas import MONTH_KEY, SALE_KEY, SCOPE

# Plausible band of price per m², both bounds excluded.
PRICE_M2_LOW = 200.0
PRICE_M2_HIGH = 20000.0
# Sketch accuracy of the approximate quartiles: rank error at most n / 200.
APPROX_ACCURACY = 200

DEDUP_COLUMNS = [*SALE_KEY, "nom_commune"]
VALID_COLUMNS = [*DEDUP_COLUMNS, "prix_m2", "mois"]


def dedup_sales(silver: DataFrame) -> DataFrame:
    """One row per distinct sale of a scope, named by its smallest commune name."""
    return silver.groupBy(*SALE_KEY).agg(F.min("nom_commune").alias("nom_commune")).select(*DEDUP_COLUMNS)


def has_valid_measures(df: DataFrame) -> F.Column:
    return (
        F.col("valeur_fonciere").isNotNull()
        & F.col("surface_reelle_bati").isNotNull()
        & (F.col("surface_reelle_bati") > 0)
    )


def price_per_m2() -> F.Column:
    return F.try_divide(F.col("valeur_fonciere"), F.col("surface_reelle_bati"))


def valid_sales(
    sales: DataFrame, low: float = PRICE_M2_LOW, high: float = PRICE_M2_HIGH, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicated sales with a usable price and area, inside ``low < prix_m2 < high``.

    Adds ``prix_m2`` (unrounded price / area) and ``mois`` (month of the sale), and keeps the further columns in ``keep``.
    NaN prices fail the upper bound and are dropped.
    """
    with_price = sales.where(has_valid_measures(sales)).withColumn("prix_m2", price_per_m2())
    return (
        with_price.where((F.col("prix_m2") > F.lit(low)) & (F.col("prix_m2") < F.lit(high)) & ~F.isnan("prix_m2"))
        .withColumn("mois", F.month("date_mutation"))
        .select(*VALID_COLUMNS, *keep)
    )


def monthly_sales_count(valid: DataFrame) -> DataFrame:
    """Number of valid sales per commune, month and property type of every scope."""
    return valid.groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("nb_ventes"))


def monthly_stats(valid: DataFrame, method: str = "exact") -> DataFrame:
    """Sales count and price-per-m² quartiles per commune, month and property type.

    ``method="exact"`` gives nearest-rank quartiles (value at rank ceil(p * n));
    ``method="approx"`` uses one mergeable sketch per group with rank error at
    most n / 200, exact for groups of up to 100 sales. NULL keys form groups.
    """
    names = ["prix_m2_p25", "prix_m2_median", "prix_m2_p75"]
    if method == "exact":
        q = nearest_rank_quantiles(valid, MONTH_KEY, "prix_m2", names=names, count_name="nb_ventes")
    elif method == "approx":
        q = approx_quantiles(valid, MONTH_KEY, "prix_m2", names=names, accuracy=APPROX_ACCURACY, count_name="nb_ventes")
    else:
        raise ValueError(f"unknown quantile method: {method!r}")
    return q.select(*MONTH_KEY, "nb_ventes", "prix_m2_median", "prix_m2_p25", "prix_m2_p75")


def silver_to_gold_rows(silver: DataFrame, method: str = "exact") -> DataFrame:
    """The whole silver-to-gold computation, without writing."""
    return monthly_stats(valid_sales(dedup_sales(silver)), method=method)


def filter_funnel(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Rows left per scope after each cleaning step from silver to gold.

    A scope whose rows all fail still appears, with zeros.
    """
    deduped = dedup_sales(silver)
    measured = has_valid_measures(deduped)
    price = price_per_m2()
    in_band = measured & (price > F.lit(PRICE_M2_LOW)) & (price < F.lit(PRICE_M2_HIGH)) & ~F.isnan(price)
    silver_counts = silver.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("silver_rows"))
    dedup_counts = deduped.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(measured).alias("valid_measures"),
        F.count_if(in_band).alias("in_band"),
    )
    gold_counts = gold.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("gold_rows"))
    out = null_safe_join(null_safe_join(silver_counts, dedup_counts, SCOPE, "left"), gold_counts, SCOPE, "left")
    return out.select(
        *SCOPE,
        "silver_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("deduplicated", "valid_measures", "in_band", "gold_rows")],
    )
