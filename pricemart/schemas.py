"""Schemas and column orders of the stored layers.

Column names keep the French names of the source files: they are what users of
the data know and query.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# A scope is the unit that is loaded and replaced: one ingest run, department and year.
SCOPE = ("ingest_id", "dep", "annee")

SILVER_SCHEMA = StructType(
    [
        StructField("date_mutation", DateType()),
        StructField("valeur_fonciere", DoubleType()),
        StructField("code_commune", StringType()),
        StructField("nom_commune", StringType()),
        StructField("type_local", StringType()),
        StructField("surface_reelle_bati", DoubleType()),
        StructField("dep", StringType()),
        StructField("annee", IntegerType()),
        StructField("ingest_id", StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_PARTITIONS = ("dep", "annee", "ingest_id")

# Identity of a sale inside a scope (NULL equals NULL, NaN equals NaN).
SALE_KEY = (
    "ingest_id",
    "dep",
    "annee",
    "date_mutation",
    "valeur_fonciere",
    "surface_reelle_bati",
    "code_commune",
    "type_local",
)

# Monthly statistics: one row per these keys.
MONTH_KEY = ("ingest_id", "dep", "code_commune", "nom_commune", "annee", "mois", "type_local")

GOLD_SCHEMA = StructType(
    [
        StructField("ingest_id", StringType()),
        StructField("dep", StringType()),
        StructField("code_commune", StringType()),
        StructField("nom_commune", StringType()),
        StructField("annee", IntegerType()),
        StructField("mois", IntegerType()),
        StructField("type_local", StringType()),
        StructField("nb_ventes", LongType()),
        StructField("prix_m2_median", DoubleType()),
        StructField("prix_m2_p25", DoubleType()),
        StructField("prix_m2_p75", DoubleType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
# Gold is stored per year and department; the ingest id is a column.
GOLD_PARTITIONS = ("annee", "dep")

SERVING_SCHEMA = StructType(
    [
        StructField("code_commune", StringType()),
        StructField("nom_commune", StringType()),
        StructField("annee", IntegerType()),
        StructField("mois", IntegerType()),
        StructField("type_local", StringType()),
        StructField("nb_ventes", LongType()),
        StructField("prix_m2_median", DoubleType()),
        StructField("prix_m2_p25", DoubleType()),
        StructField("prix_m2_p75", DoubleType()),
        StructField("ingest_id", StringType()),
        StructField("dep", StringType()),
    ]
)
SERVING_COLUMNS = [f.name for f in SERVING_SCHEMA.fields]
# Serving is partitioned by year and month, sorted by commune code and type.
SERVING_PARTITIONS = ("annee", "mois")
SERVING_SORT = ("code_commune", "type_local")

MONTH_VIEW_COLUMNS = [
    "dep",
    "ingest_id",
    "code_commune",
    "nom_commune",
    "annee",
    "mois",
    "type_local",
    "nb_ventes",
    "prix_m2_median",
    "prix_m2_p25",
    "prix_m2_p75",
]
YEAR_VIEW_COLUMNS = [
    "dep",
    "ingest_id",
    "code_commune",
    "nom_commune",
    "annee",
    "type_local",
    "nb_ventes_year",
    "prix_m2_median_year",
    "prix_m2_p25_year",
    "prix_m2_p75_year",
]

# Department column names found in the headers of raw files, in order of preference.
DEPARTMENT_HEADER_CANDIDATES = (
    "Code departement",
    "code_departement",
    "code département",
    "code_departement_libelle",
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("ingest_id", StringType()),
        StructField("year", IntegerType()),
        StructField("dep", StringType()),
        StructField("url", StringType()),
        StructField("raw_size_bytes", LongType()),
        StructField("raw_sha256", StringType()),
        StructField("total_rows_scanned", LongType()),
        StructField("kept_rows", LongType()),
        StructField("dep_size_bytes", LongType()),
        StructField("dep_sha256", StringType()),
        StructField("bronze_path", StringType()),
        StructField("generated_utc", StringType()),
    ]
)
