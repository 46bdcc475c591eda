"""Loading the silver, gold and serving layers, scope by scope.

Each function takes the rows to load and the table to load them into, and
leaves the table in the state the layer promises its readers. They are the
building blocks of the end-to-end run in ``pricemart.plans.runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.operators.gold import silver_to_gold_rows
from pricemart.operators.views import conform_serving
from pricemart.plans.tables import ScopedTable, ensure_database, gold_table, serving_table, silver_table
from pricemart.schemas import GOLD_COLUMNS, SCOPE, SERVING_COLUMNS, SILVER_COLUMNS
from pricemart.session import new_work_dir

SILVER_MODES = ("append", "overwrite_partitions")


def new_warehouse(spark: SparkSession, label: str = "pricemart") -> str:
    """A fresh database stored under a new folder of the session's work root."""
    location = new_work_dir(spark, label)
    database = location.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    ensure_database(spark, database, location)
    return database


def prepare_silver(spark: SparkSession, table: ScopedTable) -> ScopedTable:
    """Create silver when absent and add the columns older layouts lack."""
    table.ensure(spark)
    table.ensure_column(spark, "ingest_id", "string")
    table.ensure_column(spark, "nom_commune", "string")
    return table


def load_silver(spark: SparkSession, table: ScopedTable, rows: DataFrame, mode: str = "overwrite_partitions") -> None:
    """Write typed lines to silver: ``append`` adds them again, ``overwrite_partitions``
    replaces only the scopes present in ``rows`` (the default for runs)."""
    if mode not in SILVER_MODES:
        raise ValueError(f"silver mode must be one of {SILVER_MODES}, not {mode!r}")
    prepare_silver(spark, table)
    rows = rows.select(*SILVER_COLUMNS)
    if mode == "append":
        table.append(spark, rows)
    else:
        table.overwrite_partitions(spark, rows)


def build_gold(
    spark: SparkSession, silver: DataFrame, table: ScopedTable, scopes: DataFrame | None = None, method: str = "exact"
) -> list[dict]:
    """Compute monthly statistics of ``silver`` and replace the processed scopes in gold.

    ``scopes`` lists the processed (ingest_id, dep, annee); by default every
    scope present in ``silver``. A processed scope with no surviving sale ends
    empty. Returns the partitions that were emptied.
    """
    table.ensure(spark)
    if scopes is None:
        scopes = silver.select(*SCOPE).distinct()
    rows = silver_to_gold_rows(silver, method=method).select(*GOLD_COLUMNS)
    return table.replace_scopes(spark, rows, scopes)


def load_serving(spark: SparkSession, gold_rows: DataFrame, table: ScopedTable, scopes: DataFrame | None = None) -> list[dict]:
    """Replace the given scopes of the serving table with ``gold_rows``.

    Text keys become non-NULL (''), rows are stored per year and month and
    sorted by commune code and property type within each partition. Loading the
    same gold twice leaves the same rows; other scopes and ingests stay.
    """
    table.ensure(spark)
    if scopes is None:
        scopes = gold_rows.select(*SCOPE).distinct()
    return table.replace_scopes(spark, conform_serving(gold_rows).select(*SERVING_COLUMNS), scopes)


def read_gold(spark: SparkSession, table: ScopedTable) -> DataFrame:
    return table.read(spark).select(*GOLD_COLUMNS)


def read_serving(spark: SparkSession, table: ScopedTable) -> DataFrame:
    return table.read(spark).select(*SERVING_COLUMNS)


def read_silver(spark: SparkSession, table: ScopedTable) -> DataFrame:
    return table.read(spark).select(*SILVER_COLUMNS)


def scope_filter(ingest_id: str, dep: str, year: int):
    return (F.col("ingest_id") == ingest_id) & (F.col("dep") == dep) & (F.col("annee") == year)


__all__ = [
    "build_gold",
    "gold_table",
    "load_serving",
    "load_silver",
    "new_warehouse",
    "prepare_silver",
    "read_gold",
    "read_serving",
    "read_silver",
    "scope_filter",
    "serving_table",
    "silver_table",
]
