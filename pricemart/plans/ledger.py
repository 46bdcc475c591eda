"""Runs that continue where they stopped.

A ledger table records, for every scope (ingest, department, year) and layer,
a digest of the silver rows that the layer was built from. A run skips the
scopes whose layers all stand on the rows it is given, and carries the others
through silver, gold and serving. An entry without a digest opens every load,
so a scope that a stopped run left half done never counts as finished. Loads
replace their scope, so doing one again adds and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.joins import broadcast_if_small, null_safe_join
from pricemart.functions.parse import row_hash
from pricemart.plans import layers
from pricemart.schemas import GOLD_COLUMNS, SCOPE, SILVER_COLUMNS
from pricemart.session import materialize

LAYERS = ("silver", "gold", "serving")


def scope_digests(silver_rows: DataFrame) -> DataFrame:
    """A ``digest`` of each scope's rows: repeats count, their order doesn't."""
    wide = "decimal(38,0)"
    sums = [F.sum(row_hash(SILVER_COLUMNS, seed).cast(wide)).cast("string") for seed in (1, 2)]
    return silver_rows.groupBy(*SCOPE).agg(F.concat_ws("/", F.count("*").cast("string"), *sums).alias("digest"))


class Ledger:
    """What each layer of a database was last built from."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.name = spark, f"`{database}`.`finished_scopes`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (layer string, entry long, ingest_id string, dep string, annee int, digest string) USING parquet")

    def record(self, layer: str, scopes: DataFrame, finished: bool) -> None:
        """Add an entry for each of ``scopes``, with its digest once the layer is finished."""
        last = self.spark.table(self.name).agg(F.coalesce(F.max("entry"), F.lit(0))).first()[0]
        digest = F.col("digest") if finished else F.lit(None).cast("string")
        scopes.select(F.lit(layer), F.lit(last + 1).cast("long"), *SCOPE, digest).write.insertInto(self.name)

    def finished(self) -> DataFrame:
        """For each scope, ``done``: the digest that all layers stand on, NULL if they differ or one isn't finished."""
        latest = self.spark.table(self.name).groupBy("layer", *SCOPE).agg(F.max_by("digest", "entry").alias("digest"))
        same = (F.count("digest") == len(LAYERS)) & (F.min("digest") == F.max("digest"))
        return latest.groupBy(*SCOPE).agg(F.when(same, F.min("digest")).alias("done"), (F.count_if((F.col("layer") == LAYERS[-1]) & F.col("digest").isNotNull()) > 0).alias("served"))


def plan_run(ledger: Ledger, silver_rows: DataFrame) -> DataFrame:
    """Each scope of ``silver_rows`` with its ``digest`` and ``action``.

    ``skip``: finished from the same rows. ``redo``: finished from other rows.
    ``new``: not finished yet.
    """
    known = null_safe_join(scope_digests(silver_rows), ledger.finished(), list(SCOPE), "left")
    action = F.when(F.col("done") == F.col("digest"), "skip").when(F.col("served"), "redo").otherwise("new")
    return materialize(known.select(*SCOPE, "digest", action.alias("action")), "planned_scopes")


def resume_run(spark: SparkSession, silver_rows: DataFrame, database: str) -> DataFrame:
    """Bring all layers of ``database`` up to date with ``silver_rows``; return what was done with each scope.

    Scopes that the rows don't have are left alone.
    """
    ledger = Ledger(spark, database)
    plan = plan_run(ledger, silver_rows)
    todo = plan.where("action != 'skip'")
    if todo.isEmpty():
        return plan
    tables = {"silver": layers.silver_table(database), "gold": layers.gold_table(database), "serving": layers.serving_table(database)}
    chosen = broadcast_if_small(todo.select(*SCOPE))

    def load(layer: str) -> None:
        if layer == "silver":
            layers.load_silver(spark, tables[layer], null_safe_join(silver_rows, chosen, list(SCOPE), "left_semi"))
        elif layer == "gold":
            layers.build_gold(spark, null_safe_join(layers.read_silver(spark, tables["silver"]), chosen, list(SCOPE), "left_semi"), tables[layer], scopes=todo)
        else:
            layers.load_serving(spark, null_safe_join(layers.read_gold(spark, tables["gold"]), chosen, list(SCOPE), "left_semi").select(*GOLD_COLUMNS), tables[layer], scopes=todo)

    for layer in LAYERS:
        ledger.record(layer, todo, finished=False)
        load(layer)
        ledger.record(layer, todo, finished=True)
    return plan


def rows_served(spark: SparkSession, plan: DataFrame, database: str) -> DataFrame:
    """``plan`` with ``serving_rows``, the rows that each scope has in the serving table."""
    counts = layers.read_serving(spark, layers.serving_table(database)).groupBy(*SCOPE).agg(F.count("*").alias("n"))
    joined = null_safe_join(plan, counts, list(SCOPE), "left")
    return joined.select(*SCOPE, "action", F.coalesce("n", F.lit(0)).alias("serving_rows"))
