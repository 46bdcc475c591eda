"""Market analyses over the monthly and yearly views.

Each analysis counts every department and year once: it reads the *current*
monthly rows, i.e. each (dep, annee) under its own latest ingest, so reruns
under a new ingest id never double-count sales.

Department, region and rolling medians are sale-weighted medians of commune
monthly medians. Their groups hold one row per commune and month, so their
size is bounded by the municipality reference, not by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.joins import broadcast_if_small, null_safe_join
from pricemart.functions.quantiles import nearest_rank_quantiles, weighted_quantiles
from pricemart.operators.views import latest_per_scope
from pricemart.schemas import MONTH_VIEW_COLUMNS
from pricemart.session import materialize

SPIKE_THRESHOLD = 0.1
TOP_N = 10
CUBE_KEY = ["dep", "code_commune", "annee", "type_local"]


def price_trend(current_month_bi: DataFrame) -> DataFrame:
    """Sale-weighted median of commune monthly medians per department, type and month."""
    out = weighted_quantiles(
        current_month_bi,
        ["dep", "type_local", "mois_date"],
        "prix_m2_median",
        "nb_ventes",
        probs=(0.5,),
        names=["prix_m2_median"],
        total_name="nb_ventes",
    )
    return out.select("dep", "type_local", "mois_date", F.col("nb_ventes").cast("long"), "prix_m2_median")


def sales_volume(current_month_bi: DataFrame) -> DataFrame:
    """Valid sales per department and month, all communes and types together."""
    return current_month_bi.groupBy("dep", "mois_date").agg(F.sum("nb_ventes").cast("long").alias("nb_ventes"))


def top_price_communes(year_current: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` communes with the highest yearly median per year and property type.

    Ties are broken by commune code, then name. Ranking runs per (year, type)
    over yearly commune rows, a group bounded by the number of communes; each
    task keeps only its top ``n`` candidates before the final ranking.
    """
    order = [F.col("prix_m2_median_year").desc_nulls_last(), F.col("code_commune").asc(), F.col("nom_commune").asc()]
    w = Window.partitionBy("annee", "type_local").orderBy(*order)
    ranked = year_current.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "annee",
        "type_local",
        F.col("rank").cast("int"),
        "dep",
        "code_commune",
        "nom_commune",
        "prix_m2_median_year",
        "nb_ventes_year",
    )


def slice_market(current_month: DataFrame, slices: DataFrame) -> DataFrame:
    """Monthly rows matching each saved filter on communes, property types and years."""
    return match_slices(current_month.select(*MONTH_VIEW_COLUMNS), slices)


def match_slices(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """``rows`` (with ``code_commune``, ``type_local`` and ``annee``) under the ``slice_id`` of each saved filter they match.

    A NULL list means no condition on that field; an empty list matches
    nothing; matching is exact (case and spaces matter). Each slice is joined
    on equality through its most selective listed field (communes, else types,
    else years), and the other lists are checked on the joined rows, so rows are
    never compared with every slice. A slice without any list lists every year,
    and so matches every row. Repeated list values do not repeat rows.
    """
    s = slices.select(
        "slice_id",
        F.array_distinct("communes").alias("communes"),
        F.array_distinct("types").alias("types"),
        F.array_distinct("years").alias("years"),
    )
    cols = rows.columns
    rows = materialize(rows, "sliced_rows")
    every_year = rows.agg(F.collect_set("annee").alias("every_year"))

    def other_lists_match(check_types: bool, check_years: bool) -> F.Column:
        cond = F.lit(True)
        if check_types:
            cond = cond & (F.col("types").isNull() | F.coalesce(F.array_contains("types", F.col("type_local")), F.lit(False)))
        if check_years:
            cond = cond & (F.col("years").isNull() | F.coalesce(F.array_contains("years", F.col("annee")), F.lit(False)))
        return cond

    by_commune = broadcast_if_small(
        s.where(F.col("communes").isNotNull()).select("slice_id", F.explode("communes").alias("code_commune"), "types", "years")
    )
    by_type = broadcast_if_small(
        s.where(F.col("communes").isNull() & F.col("types").isNotNull()).select(
            "slice_id", F.explode("types").alias("type_local"), "years"
        )
    )
    by_year = broadcast_if_small(
        s.where(F.col("communes").isNull() & F.col("types").isNull())
        .join(F.broadcast(every_year))
        .select("slice_id", F.explode(F.coalesce("years", "every_year")).alias("annee"))
    )
    a = rows.join(by_commune, on="code_commune").where(other_lists_match(True, True)).select("slice_id", *cols)
    b = rows.join(by_type, on="type_local").where(other_lists_match(False, True)).select("slice_id", *cols)
    c = rows.join(by_year, on="annee").select("slice_id", *cols)
    return a.unionByName(b).unionByName(c)


def commune_growth(year_current: DataFrame) -> DataFrame:
    """Year-on-year change of each commune's yearly median, per property type.

    The previous year is found by an equi-join on (commune, type, annee - 1), so
    a gap of more than one year gives NULL.
    """
    keys = ["dep", "code_commune", "nom_commune", "type_local"]
    cur = year_current.select(*keys, "annee", "prix_m2_median_year")
    prev = year_current.select(
        *keys, (F.col("annee") + 1).alias("annee"), F.col("prix_m2_median_year").alias("prev_median")
    )
    out = null_safe_join(cur, prev, [*keys, "annee"], "left")
    return out.select(
        *keys,
        "annee",
        "prix_m2_median_year",
        "prev_median",
        (F.col("prix_m2_median_year") / F.col("prev_median") - 1).alias("growth"),
    )


def department_comparison(current_month: DataFrame) -> DataFrame:
    """Weighted median and sales per department, year and type, ranked among departments."""
    per_dep = weighted_quantiles(
        current_month,
        ["dep", "annee", "type_local"],
        "prix_m2_median",
        "nb_ventes",
        probs=(0.5,),
        names=["prix_m2_median"],
        total_name="nb_ventes",
    )
    w = Window.partitionBy("annee", "type_local").orderBy(F.col("prix_m2_median").desc_nulls_last())
    return per_dep.select(
        "dep",
        "annee",
        "type_local",
        F.col("nb_ventes").cast("long"),
        "prix_m2_median",
        F.rank().over(w).cast("int").alias("price_rank"),
    )


def monthly_spikes(trend: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Label months whose trend moves by at least ``threshold`` from the previous calendar month."""
    keys = ["dep", "type_local"]
    cur = trend.select(*keys, "mois_date", "prix_m2_median")
    prev = trend.select(
        *keys, F.add_months("mois_date", 1).alias("mois_date"), F.col("prix_m2_median").alias("_prev")
    )
    out = null_safe_join(cur, prev, [*keys, "mois_date"], "left")
    change = F.col("prix_m2_median") / F.col("_prev") - 1
    out = out.withColumn("change", change)
    label = (
        F.when(F.col("change").isNull(), F.lit(None).cast("string"))
        .when(F.col("change") >= threshold, F.lit("spike"))
        .when(F.col("change") <= -threshold, F.lit("slowdown"))
        .otherwise(F.lit("stable"))
    )
    return out.select(*keys, "mois_date", "prix_m2_median", "change", label.alias("label"))


def region_comparison(current_month: DataFrame, communes: DataFrame) -> DataFrame:
    """Weighted median price and sales per region, year and type.

    Monthly rows are matched to the municipality reference on the commune code
    (a fixed-size table); codes missing from it fall under a NULL region.
    """
    ref = broadcast_if_small(communes.select("code_commune", "nom_region"))
    rows = current_month.join(ref, on="code_commune", how="left")
    q = weighted_quantiles(
        rows,
        ["nom_region", "annee", "type_local"],
        "prix_m2_median",
        "nb_ventes",
        probs=(0.5,),
        names=["prix_m2_median"],
        total_name="nb_ventes",
    )
    n_communes = rows.groupBy("nom_region", "annee", "type_local").agg(
        F.countDistinct("code_commune").alias("n_communes")
    )
    out = null_safe_join(q, n_communes, ["nom_region", "annee", "type_local"], "inner")
    return out.select(
        "nom_region", "annee", "type_local", F.col("nb_ventes").cast("long"), "prix_m2_median", "n_communes"
    )


def rolling_year_median(current_month_bi: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month weighted median per department and type at every month.

    Each monthly row is copied forward to the ``months`` months whose window
    contains it, then grouped: a bounded fan-out, no self-join.
    """
    keys = ["dep", "type_local"]
    spread = current_month_bi.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_k"),
        "mois_date",
        "prix_m2_median",
        "nb_ventes",
    ).select(*keys, F.add_months("mois_date", F.col("_k")).alias("_target"), "prix_m2_median", "nb_ventes")
    q = weighted_quantiles(
        spread,
        [*keys, "_target"],
        "prix_m2_median",
        "nb_ventes",
        probs=(0.5,),
        names=["prix_m2_median_12m"],
        total_name="nb_ventes_12m",
    ).withColumnRenamed("_target", "mois_date")
    present = current_month_bi.select(*keys, "mois_date").distinct()
    out = null_safe_join(q, present, [*keys, "mois_date"], "left_semi")
    return out.select(*keys, "mois_date", F.col("nb_ventes_12m").cast("long"), "prix_m2_median_12m")


def property_type_mix(current_month: DataFrame) -> DataFrame:
    """Share of each property type in a department's yearly sales."""
    per_type = current_month.groupBy("dep", "annee", "type_local").agg(F.sum("nb_ventes").cast("long").alias("nb_ventes"))
    w = Window.partitionBy("dep", "annee")
    return per_type.select(
        "dep", "annee", "type_local", "nb_ventes", (F.col("nb_ventes") / F.sum("nb_ventes").over(w)).alias("share")
    )


def trend_gap_fill(trend: DataFrame) -> DataFrame:
    """Continuous monthly trend per department and type, carrying the last median forward.

    The calendar of each series is generated from its first to its last month
    (a few hundred months at most), then the last known median is carried over
    months without sales.
    """
    keys = ["dep", "type_local"]
    bounds = trend.groupBy(*keys).agg(F.min("mois_date").alias("_first"), F.max("mois_date").alias("_last"))
    calendar = bounds.select(
        *keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("mois_date")
    )
    joined = null_safe_join(calendar, trend.select(*keys, "mois_date", "nb_ventes", "prix_m2_median"), [*keys, "mois_date"], "left")
    w = Window.partitionBy(*keys).orderBy("mois_date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *keys,
        "mois_date",
        F.coalesce(F.col("nb_ventes"), F.lit(0)).cast("long").alias("nb_ventes"),
        F.last("prix_m2_median", ignorenulls=True).over(w).alias("prix_m2_median"),
        F.col("nb_ventes").isNull().alias("filled"),
    )


def sales_per_inhabitant(current_month: DataFrame, communes: DataFrame) -> DataFrame:
    """Valid sales per 1,000 inhabitants per commune and year: how liquid each local market is.

    Sales are summed over months and property types of the current rows; the
    population comes from the municipality reference (a fixed-size table).
    The rate is NULL when the population is unknown or zero.
    """
    per_commune = current_month.groupBy("dep", "code_commune", "annee").agg(
        F.sum("nb_ventes").cast("long").alias("nb_ventes")
    )
    ref = broadcast_if_small(communes.select("code_commune", F.col("nom_commune").alias("nom_reference"), "population"))
    out = per_commune.join(ref, on="code_commune", how="left")
    rate = F.when(F.col("population") > 0, F.col("nb_ventes") * F.lit(1000.0) / F.col("population"))
    return out.select(
        "dep", "code_commune", "nom_reference", "annee", "nb_ventes", "population", rate.alias("sales_per_1000")
    )


def market_cube(valid: DataFrame) -> DataFrame:
    """Sales and price-per-m² quartiles for every combination of place, year and property type.

    Place is everywhere, a department, or a department's commune; year and
    type are all or one each. NULL stands for all, so a missing type is the
    empty text. Each department and year counts under its latest ingest.
    Quartiles rank the sales themselves, so no total is a median of medians.
    """
    current = latest_per_scope(valid).select(
        "dep", "code_commune", "annee", F.coalesce("type_local", F.lit("")).alias("type_local"), "prix_m2"
    )
    places = [(None, None), ("dep", None), ("dep", "code_commune")]
    combinations = [(*place, year, kind) for place in places for year in (None, "annee") for kind in (None, "type_local")]
    # Numbered, so that sales without a department never mix with the totals.
    groups = [
        F.struct(F.lit(i).alias("combination"), *[(F.col(c) if c else F.lit(None).cast(current.schema[name].dataType)).alias(name) for name, c in zip(CUBE_KEY, columns)])
        for i, columns in enumerate(combinations)
    ]
    members = current.select(F.explode(F.array(*groups)).alias("g"), "prix_m2").select("g.*", "prix_m2")
    names = ["prix_m2_p25", "prix_m2_median", "prix_m2_p75"]
    found = nearest_rank_quantiles(members, ["combination", *CUBE_KEY], "prix_m2", names=names, count_name="nb_ventes")
    return found.select(*CUBE_KEY, "nb_ventes", "prix_m2_median", "prix_m2_p25", "prix_m2_p75")
