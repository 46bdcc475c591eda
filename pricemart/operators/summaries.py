"""Questions answered from small stored summaries instead of sales.

A summary is a sketch that merges with others: quantile sketches (KLL) of
prices per commune, month and type, and set sketches (Theta) of sale ids per
ingest and department. Once written, any group of months or pair of ingests is
answered from them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.joins import null_safe_join
from pricemart.functions.parse import strip_ws
from pricemart.operators.analyses import match_slices
from pricemart.operators.views import latest_per_scope

PRICE_SKETCH = 800  # ranks are right within about 0.4 % of all sales; up to 800 sales are ranked exactly
SALE_SKETCH = 14  # 2 ** 14 kept ids: counts are right within about 2 % of both sets together


def price_summaries(valid: DataFrame) -> DataFrame:
    """Number of current sales and a sketch of their prices, per commune, month and property type."""
    current = latest_per_scope(valid).withColumn("type_local", F.coalesce("type_local", F.lit("")))
    return current.groupBy("code_commune", "annee", "mois", "type_local").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("prix_m2", PRICE_SKETCH).alias("prices"))


def slice_quartiles(summaries: DataFrame, slices: DataFrame) -> DataFrame:
    """Price quartiles of the sales that each saved filter matches, from merged summaries.

    Every result is the price of a matching sale. A filter that matches nothing
    has a row with 0 sales.
    """
    merged = match_slices(summaries, slices).groupBy("slice_id").agg(F.sum("n").alias("nb_ventes"), F.kll_merge_agg_double("prices", PRICE_SKETCH).alias("prices"))
    found = slices.select("slice_id", "label").join(merged, "slice_id", "left")
    quartile = {name: F.kll_sketch_get_quantile_double("prices", F.lit(p)) for name, p in (("prix_m2_p25", 0.25), ("prix_m2_median", 0.5), ("prix_m2_p75", 0.75))}
    return found.select("slice_id", "label", F.coalesce("nb_ventes", F.lit(0)).alias("nb_ventes"), *[F.when(F.col("nb_ventes") > 0, q).alias(name) for name, q in quartile.items()])


def ingest_summaries(lines: DataFrame) -> DataFrame:
    """A sketch of the distinct sales of each ingest and department."""
    return lines.groupBy("ingest_id", strip_ws("code_departement").alias("dep")).agg(F.theta_sketch_agg("id_mutation", SALE_SKETCH).alias("sales"))


def ingest_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated sales that any two ingests share, and that only the later one has, per department."""
    earlier = summaries.select("dep", F.col("ingest_id").alias("earlier_ingest"), F.col("sales").alias("before"))
    later = summaries.select("dep", F.col("ingest_id").alias("later_ingest"), F.col("sales").alias("after"))
    pairs = null_safe_join(earlier, later, ["dep"]).where("earlier_ingest < later_ingest")
    estimates = {
        "n_earlier_est": F.col("before"),
        "n_later_est": F.col("after"),
        "n_shared_est": F.theta_intersection("before", "after"),
        "n_new_est": F.theta_difference("after", "before"),
    }
    return pairs.select("dep", "earlier_ingest", "later_ingest", *[F.theta_sketch_estimate(s).alias(name) for name, s in estimates.items()])
