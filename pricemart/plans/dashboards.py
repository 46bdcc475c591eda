"""The price views that dashboards and SQL users query by name.

They are permanent catalog views over the serving table, so every load shows
in them at once and later sessions of a shared catalog find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.plans.tables import ScopedTable
from pricemart.schemas import MONTH_VIEW_COLUMNS, YEAR_VIEW_COLUMNS

PREFIX = "v_price_m2_commune_"

_YEAR_KEY = ", ".join(YEAR_VIEW_COLUMNS[:6])
_YEAR_VALUES = ", ".join(YEAR_VIEW_COLUMNS[6:])
_MONTH = ", ".join(MONTH_VIEW_COLUMNS)

# The three yearly prices are the first monthly median at which half, a quarter and three quarters of the year's sales are reached.
_YEAR = f"""
    WITH medians AS (
        SELECT {_YEAR_KEY}, prix_m2_median, sum(nb_ventes) AS n
        FROM {{serving}}
        GROUP BY {_YEAR_KEY}, prix_m2_median
    ), reached AS (
        SELECT *,
            sum(n) OVER (PARTITION BY {_YEAR_KEY} ORDER BY prix_m2_median) AS so_far,
            sum(n) OVER (PARTITION BY {_YEAR_KEY}) AS total
        FROM medians
    )
    SELECT {_YEAR_KEY},
        max(total) AS nb_ventes_year,
        min(prix_m2_median) FILTER (WHERE 2 * so_far >= total) AS prix_m2_median_year,
        min(prix_m2_median) FILTER (WHERE 4 * so_far >= total) AS prix_m2_p25_year,
        min(prix_m2_median) FILTER (WHERE 4 * so_far >= 3 * total) AS prix_m2_p75_year
    FROM reached
    GROUP BY {_YEAR_KEY}"""

# Each view by the end of its name; later ones may read earlier ones.
VIEWS = {
    "month": f"SELECT {_MONTH} FROM {{serving}}",
    "month_bi": f"SELECT {_MONTH.replace('mois,', 'mois, make_date(annee, mois, 1) AS mois_date,')} FROM {{serving}}",
    "year": _YEAR,
    "year_bi": f"SELECT dep, code_commune, nom_commune, ingest_id, annee, type_local, {_YEAR_VALUES} FROM {{year}}",
    "year_current": f"""SELECT dep, nom_commune, code_commune, ingest_id, annee, type_local, {_YEAR_VALUES}
        FROM {{year}} WHERE ingest_id = (SELECT max(ingest_id) FROM {{serving}})""",
}


def publish_views(spark: SparkSession, serving: ScopedTable) -> dict[str, str]:
    """Create or renew the five views beside the serving table; return their full names."""
    database = serving.name.rpartition(".")[0]
    names = {end: f"{database}.`{PREFIX}{end}`" for end in VIEWS}
    for end, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {names[end]} AS {query.format(serving=serving.name, **names)}")
    return names


def read_all(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """The rows of all views in one table, under ``view_name``; yearly values stand in the monthly columns."""
    columns = ["dep", "ingest_id", "code_commune", "nom_commune", "annee", "mois", "mois_date", "type_local", "nb_ventes", "prix_m2_median", "prix_m2_p25", "prix_m2_p75"]
    missing = {"mois": "int", "mois_date": "date"}
    found = None
    for end, name in names.items():
        view = spark.table(name)
        view = view.withColumnsRenamed({c: c.removesuffix("_year") for c in view.columns})
        view = view.withColumns({c: F.lit(None).cast(t) for c, t in missing.items() if c not in view.columns})
        view = view.select(F.lit(PREFIX + end).alias("view_name"), *columns)
        found = view if found is None else found.union(view)
    return found
