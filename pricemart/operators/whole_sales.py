"""Whole sales: a price covers all lots of a sale, however many lines list them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.parse import parse_dot_decimal, parse_iso_date, row_hash
from pricemart.operators.gold import PRICE_M2_HIGH, PRICE_M2_LOW


def _positive(column: str) -> F.Column:
    """The field as a finite number above 0, else NULL."""
    number = parse_dot_decimal(column)
    return F.when((number > 0) & (number < float("inf")) & ~F.isnan(number), number)


def published_versions(lines: DataFrame) -> DataFrame:
    """Date and price of each sale as each ingest publishes it; an ingest that lacks either publishes none."""
    found = lines.groupBy("id_mutation", "ingest_id").agg(F.min(parse_iso_date("date_mutation")).alias("date_mutation"), F.min(_positive("valeur_fonciere")).alias("valeur_fonciere"))
    return found.where("date_mutation IS NOT NULL AND valeur_fonciere IS NOT NULL")


def whole_sale_prices(lines: DataFrame) -> DataFrame:
    """Price per m² of each sale over the total area of its built lots, under the sale's latest ingest.

    Lines that differ only in their number are one lot. ``type_local`` is that
    of all built lots, NULL if they differ.
    """
    # Two hashes over all other columns tell lots apart; the columns themselves needn't move.
    content = [c for c in lines.columns if c != "line_no"]
    lots = lines.select(
        "id_mutation",
        "ingest_id",
        parse_iso_date("date_mutation").alias("sold"),
        _positive("valeur_fonciere").alias("price"),
        _positive("surface_reelle_bati").alias("area"),
        "type_local",
        "code_commune",
        *[row_hash(content, seed).alias(f"lot{seed}") for seed in (1, 2)],
    ).distinct()
    built = F.col("area").isNotNull()
    kinds = F.when(built, F.col("type_local"))
    each = lots.groupBy("id_mutation", "ingest_id").agg(
        F.min("sold").alias("date_mutation"),
        F.min("code_commune").alias("code_commune"),
        F.when((F.min(kinds) == F.max(kinds)) & (F.count(kinds) == F.count("area")), F.min(kinds)).alias("type_local"),
        F.count("area").alias("n_lots"),
        F.min("price").alias("valeur_fonciere"),
        F.sum("area").alias("surface_totale"),
    )
    values = [c for c in each.columns if c != "id_mutation"]
    latest = each.groupBy("id_mutation").agg(F.max_by(F.struct(*values), "ingest_id").alias("sale")).select("id_mutation", "sale.*")
    priced = latest.withColumn("prix_m2", F.try_divide("valeur_fonciere", "surface_totale"))
    return priced.where(F.col("date_mutation").isNotNull() & (F.col("prix_m2") > PRICE_M2_LOW) & (F.col("prix_m2") < PRICE_M2_HIGH))
