"""Bronze sale lines to typed silver rows, and the lines that do not make it.

A silver row keeps only the fields the price statistics need. A line passes
when its department code is written without padding and its sale year equals
the year of the file it came from; everything else is quarantined with the
first reason it fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.parse import is_padded, parse_dot_decimal, parse_iso_date
from pricemart.schemas import SILVER_COLUMNS


def typed_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the raw text fields of sale lines; ``file_year`` stays for the scope check, and so do the columns in ``keep``."""
    date = parse_iso_date("date_mutation")
    return lines.select(
        date.alias("date_mutation"),
        parse_dot_decimal("valeur_fonciere").alias("valeur_fonciere"),
        F.col("code_commune"),
        F.col("nom_commune"),
        F.col("type_local"),
        parse_dot_decimal("surface_reelle_bati").alias("surface_reelle_bati"),
        F.col("code_departement").alias("dep"),
        F.year(date).alias("annee"),
        F.col("ingest_id"),
        F.col("file_year"),
        *keep,
    )


def to_silver(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed silver rows of the lines whose department and year match their file, with the columns in ``keep``.

    Repeated lines stay repeated: deduplication belongs to the gold step.
    """
    typed = typed_lines(lines, keep)
    unpadded = ~F.coalesce(is_padded("dep"), F.lit(False))
    return typed.where(unpadded & (F.col("annee") == F.col("file_year"))).select(*SILVER_COLUMNS, *keep)


def silver_rejects(lines: DataFrame) -> DataFrame:
    """Every line that does not reach silver, with the first reason it fails.

    Reasons, in order: ``padded_department``, ``bad_date`` (NULL or not a valid
    YYYY-MM-DD date) and ``year_mismatch`` (sale year differs from the file year).
    A NULL department code is not padded and passes that check.
    """
    date = parse_iso_date("date_mutation")
    reason = (
        F.when(F.coalesce(is_padded("code_departement"), F.lit(False)), F.lit("padded_department"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(F.year(date) != F.col("file_year"), F.lit("year_mismatch"))
    )
    return (
        lines.select("ingest_id", "file_year", "line_no", "id_mutation", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
