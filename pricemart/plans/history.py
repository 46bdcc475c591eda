"""The history of each sale's date and price, as successive ingests published them.

The stored table holds one row per change, partitioned by the ingest that
brought it. A new ingest therefore only adds a partition, and loading one again
replaces it by the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from pricemart.operators.whole_sales import published_versions
from pricemart.plans.tables import ScopedTable
from pricemart.session import materialize

VALUES = ("date_mutation", "valeur_fonciere")
SCHEMA = StructType([StructField("id_mutation", StringType()), StructField("date_mutation", DateType()), StructField("valeur_fonciere", DoubleType()), StructField("from_ingest", StringType())])


def history_table(database: str) -> ScopedTable:
    return ScopedTable(f"`{database}`.`sale_changes`", SCHEMA, ("from_ingest",), scope=("from_ingest",))


def extend_history(spark: SparkSession, table: ScopedTable, lines: DataFrame) -> None:
    """Add the ingests of ``lines``, in order; later ones than those must not be stored yet, unless their data is unchanged."""
    table.ensure(spark)
    versions = materialize(published_versions(lines), "published_versions")
    # A handful of ingests, each compared with what held before it.
    for (ingest_id,) in lines.select("ingest_id").distinct().orderBy("ingest_id").collect():
        held = table.read(spark).where(F.col("from_ingest") < ingest_id).groupBy("id_mutation").agg(F.max_by(F.struct(*VALUES), "from_ingest").alias("held"))
        new = versions.where(F.col("ingest_id") == ingest_id).join(held, "id_mutation", "left")
        changed = new.where(~F.struct(*VALUES).eqNullSafe(F.col("held"))).select("id_mutation", *VALUES, F.col("ingest_id").alias("from_ingest"))
        table.replace_scopes(spark, changed, spark.createDataFrame([(ingest_id,)], "from_ingest string"))


def read_history(spark: SparkSession, table: ScopedTable) -> DataFrame:
    """Every version of every sale, numbered, with the ingests between which it held; ``to_ingest`` is NULL for the current one."""
    order = Window.partitionBy("id_mutation").orderBy("from_ingest")
    return table.read(spark).select("id_mutation", F.row_number().over(order).alias("version"), *VALUES, "from_ingest", F.lead("from_ingest").over(order).alias("to_ingest"))
