"""Sale-level analyses: distributions, outliers, samples and repeat sales.

These read individual sales rather than monthly aggregates, so every one of
them aggregates map-side or ranks within bounded groups:

* quartiles per department use a mergeable sketch (bounded memory per group);
* the histogram is a plain count per fixed bucket;
* outliers use exact nearest-rank quartiles from the skew-safe plan;
* the stratified sample cuts each stratum at an exact rank of a seeded hash,
  found by the same skew-safe plan;
* repeat sales pair each parcel's consecutive sales inside range-partitioned
  chunks, stitching the pairs across chunk boundaries, so no window holds a
  whole parcel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.joins import null_safe_join
from pricemart.functions.parse import parse_dot_decimal, parse_iso_date
from pricemart.functions.quantiles import approx_quantiles, nearest_rank_quantiles
from pricemart.session import materialize

HISTOGRAM_ORIGIN = 200.0
HISTOGRAM_WIDTH = 250.0
OUTLIER_FENCE = 3.0
OUTLIER_MIN_GROUP = 5
SALT_BUCKETS = 16
SAMPLE_FRACTION = 0.01
# Sketch accuracy for department quartiles: rank error at most n / 1000, well inside 1%.
DEPARTMENT_SKETCH_ACCURACY = 1000


def approx_department_quartiles(valid: DataFrame) -> DataFrame:
    """Quartiles of sale-level price per m² per department, year and type (rank error < 1%)."""
    q = approx_quantiles(
        valid,
        ["dep", "annee", "type_local"],
        "prix_m2",
        names=["prix_m2_p25", "prix_m2_median", "prix_m2_p75"],
        accuracy=DEPARTMENT_SKETCH_ACCURACY,
        count_name="n_sales",
    )
    return q.select("dep", "annee", "type_local", "n_sales", "prix_m2_p25", "prix_m2_median", "prix_m2_p75")


def price_histogram(valid: DataFrame, origin: float = HISTOGRAM_ORIGIN, width: float = HISTOGRAM_WIDTH) -> DataFrame:
    """Sales per department, year, type and fixed-width price-per-m² bucket (empty buckets omitted)."""
    bucket = (F.lit(origin) + F.lit(width) * F.floor((F.col("prix_m2") - F.lit(origin)) / F.lit(width))).cast("double")
    return valid.groupBy("dep", "annee", "type_local", bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("n_sales")
    )


def price_outliers(sales: DataFrame, fence: float = OUTLIER_FENCE, min_group: int = OUTLIER_MIN_GROUP) -> DataFrame:
    """Sales whose price per m² lies outside [q1 - fence·IQR, q3 + fence·IQR] of their group.

    Groups are (ingest_id, dep, code_commune, annee, type_local) with at least
    ``min_group`` sales; quartiles are exact nearest-rank values. No price band
    applies, only a usable finite price and a positive area.
    """
    keys = ["ingest_id", "dep", "code_commune", "annee", "type_local"]
    priced = sales.where(
        F.col("valeur_fonciere").isNotNull()
        & ~F.isnan("valeur_fonciere")
        & F.col("surface_reelle_bati").isNotNull()
        & (F.col("surface_reelle_bati") > 0)
    ).withColumn("prix_m2", F.col("valeur_fonciere") / F.col("surface_reelle_bati"))
    q = nearest_rank_quantiles(priced, keys, "prix_m2", probs=(0.25, 0.75), names=["q1", "q3"], count_name="_n")
    q = q.where(F.col("_n") >= min_group).drop("_n")
    # Salted join of sales to their group's fences: a dominant commune's sales
    # spread over SALT_BUCKETS tasks, each joined with a copy of its fences.
    salted = priced.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in priced.columns]), F.lit(SALT_BUCKETS)))
    fences = q.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    joined = null_safe_join(salted, fences, [*keys, "_salt"], "inner").drop("_salt")
    iqr = F.col("q3") - F.col("q1")
    flagged = joined.where(
        (F.col("prix_m2") < F.col("q1") - F.lit(fence) * iqr) | (F.col("prix_m2") > F.col("q3") + F.lit(fence) * iqr)
    )
    return flagged.select(
        *keys, "date_mutation", "valeur_fonciere", "surface_reelle_bati", "prix_m2", "q1", "q3"
    )


def stratified_sale_sample(valid: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction·n) distinct valid sales of every (dep, annee) stratum.

    Each row gets a seeded 53-bit hash of its identity, a uniform random key
    that a given seed repeats exactly. The sample is the ceil(fraction·n) rows
    with the smallest keys: the cut-off key is the nearest-rank quantile at
    ``fraction`` (computed by the skew-safe plan, so a dominant stratum never
    lands in one task); rows strictly below it are kept, and the few rows equal
    to it are ranked by identity to fill the exact count.
    """
    strata = ["dep", "annee"]
    identity = [c for c in valid.columns if c not in ("prix_m2", "mois")]
    # 53 bits of a seeded 64-bit hash: exactly representable as a double, as the sketch needs.
    keyed = valid.withColumn("_u", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11).cast("double"))
    cut = nearest_rank_quantiles(keyed, strata, "_u", probs=(fraction,), names=["_cut"], count_name="_n")
    cut = cut.withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("long"))
    with_cut = null_safe_join(keyed, cut, strata, "inner")
    below = with_cut.where(F.col("_u") < F.col("_cut"))
    n_below = below.groupBy(*strata).agg(F.count(F.lit(1)).alias("_below"))
    at = null_safe_join(with_cut.where(F.col("_u") == F.col("_cut")), n_below, strata, "left")
    at = at.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*strata).orderBy(*identity))
    ).where(F.col("_rank") <= F.col("_k") - F.coalesce(F.col("_below"), F.lit(0)))
    return below.select(*valid.columns).unionByName(at.select(*valid.columns))


def consecutive_pairs(sales: DataFrame, chunks: int | None = None) -> DataFrame:
    """Consecutive sales of each parcel, in (date, sale id) order, without gathering a parcel.

    Sales are range-partitioned on (parcel, date, id), so a parcel with very
    many sales is cut into ordered chunks held by different tasks. Pairs
    inside a chunk come from ``lag`` over the chunk; the pair that crosses
    from one chunk to the next is rebuilt from one summary row (first and last
    sale) per chunk. Every window therefore holds at most one chunk.
    """
    n = chunks or max(1, sales.sparkSession.sparkContext.defaultParallelism)
    # Written once: both readers below must see the same chunk borders.
    ranged = materialize(
        sales.repartitionByRange(n, "id_parcelle", "sale_date", "id_mutation").withColumn("_chunk", F.spark_partition_id()),
        "sale_chunks",
    )
    order = ["sale_date", "id_mutation"]
    w = Window.partitionBy("id_parcelle", "_chunk").orderBy(*order)
    inner = ranged.select(
        "id_parcelle",
        F.lag("id_mutation").over(w).alias("first_mutation"),
        F.col("id_mutation").alias("second_mutation"),
        F.lag("sale_date").over(w).alias("first_date"),
        F.col("sale_date").alias("second_date"),
        F.lag("sale_price").over(w).alias("first_price"),
        F.col("sale_price").alias("second_price"),
    ).where(F.col("first_mutation").isNotNull())
    ends = ranged.groupBy("id_parcelle", "_chunk").agg(
        F.min(F.struct(*order, "sale_price")).alias("_first"), F.max(F.struct(*order, "sale_price")).alias("_last")
    )
    wc = Window.partitionBy("id_parcelle").orderBy("_chunk")
    seams = ends.select("id_parcelle", "_first", F.lag("_last").over(wc).alias("_prev")).where(F.col("_prev").isNotNull())
    across = seams.select(
        "id_parcelle",
        F.col("_prev.id_mutation").alias("first_mutation"),
        F.col("_first.id_mutation").alias("second_mutation"),
        F.col("_prev.sale_date").alias("first_date"),
        F.col("_first.sale_date").alias("second_date"),
        F.col("_prev.sale_price").alias("first_price"),
        F.col("_first.sale_price").alias("second_price"),
    )
    return inner.unionByName(across)


def repeat_parcel_sales(lines: DataFrame) -> DataFrame:
    """Consecutive sales of the same cadastral parcel with their price change.

    A sale (id_mutation) is taken from its latest ingest only; its date and
    price are the smallest among its lines there. A parcel's sales are ordered
    by date, then sale id, and each consecutive pair gives one row.
    """
    date = parse_iso_date("date_mutation")
    price = parse_dot_decimal("valeur_fonciere")
    usable = lines.select(
        "id_mutation", "ingest_id", "id_parcelle", date.alias("_date"), price.alias("_price")
    ).where(F.col("_date").isNotNull() & F.col("_price").isNotNull() & ~F.isnan("_price") & (F.col("_price") > 0) & (F.col("_price") < float("inf")))
    latest = usable.groupBy("id_mutation").agg(F.max("ingest_id").alias("ingest_id"))
    current = usable.join(latest, on=["id_mutation", "ingest_id"], how="left_semi")
    sale = current.groupBy("id_mutation").agg(
        F.min_by(F.struct("_date", "_price"), F.struct("_date", "_price")).alias("_s")
    ).select("id_mutation", F.col("_s._date").alias("sale_date"), F.col("_s._price").alias("sale_price"))
    parcels = current.where(F.col("id_parcelle").isNotNull()).select("id_parcelle", "id_mutation").distinct()
    per_parcel = parcels.join(sale, on="id_mutation")
    paired = consecutive_pairs(per_parcel)
    return paired.select(
        "id_parcelle",
        "first_mutation",
        "second_mutation",
        "first_date",
        "second_date",
        "first_price",
        "second_price",
        (F.col("second_price") / F.col("first_price")).alias("price_ratio"),
    )
