"""Partitioned Parquet tables that are loaded and replaced scope by scope.

The silver, gold and serving tables are catalog tables in a database whose
location is a shared folder, so their files live under that folder and the
catalog tracks their partitions. A *scope* (ingest_id, dep, annee) is the unit
of replacement:

* ``append`` adds rows, touching nothing else;
* ``overwrite_partitions`` replaces exactly the partitions present in the
  input (dynamic partition overwrite); empty input changes nothing;
* ``replace_scopes`` makes the stored rows of the given scopes equal to the
  input: partitions present in the input are overwritten, then partitions of
  those scopes that the input no longer has are dropped. A scope whose new
  rows are empty ends empty.

A ``switched`` table is loaded aside: the new files of a partition are
complete before the catalog points to them, in one step. Readers then see each
partition wholly old or wholly new, also when a load stops midway, and loading
again completes it. The folders left behind stay until someone deletes them;
``folders_in_use`` tells which ones are not among them.

Plain Parquet has no transactions: allow one writer per scope at a time.
"""

from __future__ import annotations

import re
import urllib.parse
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricemart.schemas import (
    GOLD_PARTITIONS,
    GOLD_SCHEMA,
    SCOPE,
    SERVING_PARTITIONS,
    SERVING_SCHEMA,
    SERVING_SORT,
    SILVER_PARTITIONS,
    SILVER_SCHEMA,
)

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark writes as % and two hexadecimal digits in the folder names of partitions.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_folder(values: dict) -> str:
    """The relative folder in which Spark stores a partition."""
    names = {k: _NULL_PARTITION if v is None or v == "" else _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", str(v)) for k, v in values.items()}
    return "/".join(f"{k}={v}" for k, v in names.items())


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at ``location`` when absent; its tables are stored under it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class ScopedTable:
    """A partitioned Parquet catalog table with scope-level loads."""

    name: str
    schema: StructType
    partitions: Sequence[str]
    scope: Sequence[str] = SCOPE
    sort_within: Sequence[str] = field(default_factory=tuple)
    switched: bool = False
    locate: Callable[[dict], str] | None = None  # the folder of a partition, where it isn't the table's own

    # -- definition ---------------------------------------------------------

    def ensure(self, spark: SparkSession) -> ScopedTable:
        """Create the table when absent; a second call changes nothing."""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema)}) USING parquet "
            f"PARTITIONED BY ({', '.join(f'`{p}`' for p in self.partitions)})"
        )
        return self

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def columns(self, spark: SparkSession) -> list[str]:
        return spark.table(self.name).columns

    def has_column(self, spark: SparkSession, column: str) -> bool:
        return column in self.columns(spark)

    def ensure_column(self, spark: SparkSession, column: str, data_type: str) -> bool:
        """Add ``column`` when missing (older rows read NULL). Returns True if it was added."""
        if self.has_column(spark, column):
            return False
        spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS (`{column}` {data_type})")
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    # -- writes -------------------------------------------------------------

    def _aligned(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Rows in the table's column order (inserts are positional); missing columns are NULL."""
        out = []
        for f in spark.table(self.name).schema.fields:
            if f.name in rows.columns:
                out.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                out.append(F.lit(None).cast(f.dataType).alias(f.name))
        aligned = rows.select(*out)
        # Group rows by partition (adaptive execution splits hot partitions and
        # merges small ones), then order within files for data skipping.
        aligned = aligned.hint("rebalance", *self.partitions)
        if self.sort_within:
            aligned = aligned.sortWithinPartitions(*self.partitions, *self.sort_within)
        return aligned

    def append(self, spark: SparkSession, rows: DataFrame) -> None:
        """Add rows; existing rows stay, so loading the same rows twice doubles them."""
        self._aligned(spark, rows).write.insertInto(self.name, overwrite=False)

    def overwrite_partitions(self, spark: SparkSession, rows: DataFrame) -> None:
        """Replace only the partitions present in ``rows``; empty input changes nothing."""
        if self.switched:
            folder = f"{self.location(spark)}/_loads/{uuid.uuid4().hex}"
            aligned = self._aligned(spark, rows)
            aligned.write.partitionBy(*self.partitions).parquet(folder)
            self._point(spark, self._present(spark.read.schema(aligned.schema).parquet(folder)), lambda values: f"{folder}/{partition_folder(values)}")
            return
        if self.locate:
            from pricemart.session import materialize

            rows = materialize(rows, "located_rows")
            known = self.partition_values(spark)
            self._point(spark, [v for v in self._present(rows) if {k: _as_text(x) for k, x in v.items()} not in known], self.locate)
        previous = spark.conf.get(_OVERWRITE_MODE)
        spark.conf.set(_OVERWRITE_MODE, "dynamic")
        try:
            self._aligned(spark, rows).write.insertInto(self.name, overwrite=True)
        finally:
            spark.conf.set(_OVERWRITE_MODE, previous)

    def location(self, spark: SparkSession) -> str:
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").first()
        return described["data_type"].rstrip("/")

    def folders_in_use(self, spark: SparkSession) -> DataFrame:
        """Folders of the files that the table reads now."""
        return self.read(spark).select(F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("folder")).distinct()

    def _present(self, rows: DataFrame) -> list[dict]:
        return [r.asDict() for r in rows.select(*self.partitions).distinct().collect()]

    def _point(self, spark: SparkSession, partitions: list[dict], folder_of: Callable[[dict], str]) -> None:
        """Let the catalog find each partition in its new folder; one that it knows is switched in one step."""
        known = self.partition_values(spark)
        added = []
        for values in partitions:
            spec = f"{_partition_spec(values)} {{}} {_sql_literal(folder_of(values))}"
            if {k: _as_text(v) for k, v in values.items()} in known:
                spark.sql(f"ALTER TABLE {self.name} {spec.format('SET LOCATION')}")
            else:
                added.append(spec.format("LOCATION"))
        for i in range(0, len(added), 200):
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(added[i : i + 200])}")

    def partition_values(self, spark: SparkSession) -> list[dict]:
        """Every stored partition as a dict of partition column values (metadata only)."""
        out = []
        for (spec,) in spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            values = {}
            for part in spec.split("/"):
                key, _, raw = part.partition("=")
                value = urllib.parse.unquote(raw)
                values[key] = None if value == _NULL_PARTITION else value
            out.append(values)
        return out

    def drop_partitions(self, spark: SparkSession, specs: Iterable[dict]) -> int:
        """Drop the given partitions (full or partial specs). Returns how many specs were given."""
        specs = list(specs)
        if not specs:
            return 0
        clauses = [_partition_spec(spec) for spec in specs]
        for i in range(0, len(clauses), 200):
            spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses[i:i + 200])}")
        return len(specs)

    def replace_scopes(self, spark: SparkSession, rows: DataFrame, scopes: DataFrame) -> list[dict]:
        """Make the stored rows of ``scopes`` equal to ``rows``; other rows stay.

        When every scope column is a partition column, a scope is a set of
        partitions: those present in ``rows`` are overwritten and the scope's
        other partitions are dropped. Otherwise (partitions coarser than
        scopes) each affected partition is rewritten as its rows of other
        scopes plus the new rows. Rows are written once under the checkpoint folder before
        the write, so the table can be read and rewritten in one job. Returns
        the dropped partition specs.
        """
        from pricemart.functions.joins import null_safe_join
        from pricemart.session import materialize

        parts = list(self.partitions)
        scope_cols = list(self.scope)
        rows = materialize(rows, "scope_rows")
        wanted = {tuple(_as_text(r[c]) for c in scope_cols) for r in scopes.select(*scope_cols).distinct().collect()}
        if set(scope_cols) <= set(parts):
            content = rows
        else:
            # Affected partitions: those holding a replaced scope, plus those receiving new rows.
            shared = [c for c in parts if c in scope_cols]
            scope_parts = {tuple(k[scope_cols.index(c)] for c in shared) for k in wanted}
            stored = [v for v in self.partition_values(spark) if tuple(v.get(c) for c in shared) in scope_parts]
            incoming = rows.select(*parts).distinct()
            if stored:
                stored_df = spark.createDataFrame(
                    [tuple(v.get(p) for p in parts) for v in stored], ", ".join(f"`{p}` string" for p in parts)
                )
                affected = stored_df.select(*[F.col(p).cast(self._type(p)) for p in parts]).unionByName(incoming).distinct()
                old = null_safe_join(self.read(spark), affected, parts, "left_semi")
                kept = null_safe_join(old, scopes.select(*scope_cols).distinct(), scope_cols, "left_anti")
                content = materialize(kept.select(*rows.columns).unionByName(rows), "scope_content")
            else:
                content = rows
        present = {tuple(_as_text(r[p]) for p in parts) for r in content.select(*parts).distinct().collect()}
        self.overwrite_partitions(spark, content)
        stale = []
        for values in self.partition_values(spark):
            full = tuple(values.get(p) for p in parts)
            if full in present:
                continue
            if set(scope_cols) <= set(parts):
                hit = tuple(values.get(c) for c in scope_cols) in wanted
            else:
                shared = [c for c in parts if c in scope_cols]
                hit = tuple(values.get(c) for c in shared) in {tuple(k[scope_cols.index(c)] for c in shared) for k in wanted}
            if hit:
                stale.append({p: values.get(p) for p in parts})
        self.drop_partitions(spark, stale)
        return stale

    def _type(self, column: str) -> str:
        return self.schema[column].dataType.simpleString()


def _partition_spec(values: dict) -> str:
    items = [f"`{k}` = {_sql_literal(_NULL_PARTITION if v is None else v)}" for k, v in values.items()]
    return f"PARTITION ({', '.join(items)})"


def _as_text(v) -> str | None:
    return None if v is None else str(v)


def silver_table(database: str, name: str = "silver") -> ScopedTable:
    """Typed sale lines, partitioned by dep, annee and ingest_id."""
    return ScopedTable(f"`{database}`.`{name}`", SILVER_SCHEMA, SILVER_PARTITIONS)


def gold_table(database: str, name: str = "gold") -> ScopedTable:
    """Monthly statistics, stored per year and department, each ingest apart."""
    return ScopedTable(f"`{database}`.`{name}`", GOLD_SCHEMA, GOLD_PARTITIONS)


def location_folder(root: str, prefix: str | None, values: dict) -> str:
    """Folder of a gold partition under the location ``prefix`` that a run asked for.

    Prefixes are compared as text. Parts that a path would drop (``a//b``, a
    closing slash, dots) get names of their own, which Spark skips when it
    reads the folder above them.
    """
    odd = {"": "_empty", ".": "_here", "..": "_above"}
    parts = [odd.get(part, part) for part in prefix.split("/")] if prefix else []
    return "/".join([root.rstrip("/"), *parts, partition_folder(values)])


def located_gold_table(database: str, root: str, name: str = "gold") -> ScopedTable:
    """Gold under each location that runs ask for: ``<root>/<location>/annee=<year>/dep=<department>``.

    Each location is a Parquet dataset of its own, which any reader can open by
    its path. The table knows all locations, with ``gold_prefix`` to tell them apart.
    """
    schema = StructType([*GOLD_SCHEMA.fields, StructField("gold_prefix", StringType())])

    def locate(values: dict) -> str:
        return location_folder(root, values["gold_prefix"], {p: values[p] for p in GOLD_PARTITIONS})

    return ScopedTable(f"`{database}`.`{name}`", schema, ("gold_prefix", *GOLD_PARTITIONS), scope=("gold_prefix", *SCOPE), locate=locate)


def serving_table(database: str, name: str = "serving") -> ScopedTable:
    """Serving rows, partitioned by year and month, sorted by commune code and type; reloads are switched in."""
    return ScopedTable(f"`{database}`.`{name}`", SERVING_SCHEMA, SERVING_PARTITIONS, sort_within=SERVING_SORT, switched=True)
