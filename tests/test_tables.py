"""Writes: append, partition overwrite, scope replacement, serving reloads, schema evolution."""

import csv
import glob
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from pricemart.operators import gold, silver
from pricemart.plans import layers
from pricemart.schemas import SILVER_COLUMNS
from pricemart.sources import tables

import frames

A = "2025-01-01T000000Z"
B = "2025-02-01T000000Z"


def _silver(spark, folder):
    return silver.to_silver(tables.sale_lines(spark, folder))


def _rows(df):
    return frames.normalized(df.select(*SILVER_COLUMNS).collect())


def test_silver_modes(spark, tiny):
    rows = _silver(spark, tiny).checkpoint(eager=True)
    db = layers.new_warehouse(spark, "t_silver")
    t = layers.silver_table(db)
    layers.load_silver(spark, t, rows, mode="overwrite_partitions")
    assert _rows(layers.read_silver(spark, t)) == _rows(rows)
    # Overwriting one department replaces only its scopes; codes keep their leading zeros.
    layers.load_silver(spark, t, rows.where(F.col("dep") == "40"), mode="overwrite_partitions")
    layers.load_silver(spark, t, rows.where(F.lit(False)), mode="overwrite_partitions")
    stored = layers.read_silver(spark, t)
    assert _rows(stored) == _rows(rows)
    assert stored.where(F.col("dep") == "01").count() == rows.where(F.col("dep") == "01").count()
    # Appending again doubles the rows, and gold does not change.
    gold_once = frames.normalized(gold.silver_to_gold_rows(stored).collect())
    layers.load_silver(spark, t, rows, mode="append")
    doubled = layers.read_silver(spark, t)
    assert doubled.count() == 2 * rows.count()
    assert frames.normalized(gold.silver_to_gold_rows(doubled).collect()) == gold_once


def test_gold_scope_emptied_and_serving_reload(spark, tiny):
    rows = _silver(spark, tiny)
    db = layers.new_warehouse(spark, "t_gold")
    g, s = layers.gold_table(db), layers.serving_table(db)
    layers.build_gold(spark, rows, g)
    layers.load_serving(spark, layers.read_gold(spark, g), s)
    before = sorted(map(tuple, layers.read_serving(spark, s).collect()), key=repr)
    # Loading the same gold twice leaves the same rows.
    layers.load_serving(spark, layers.read_gold(spark, g), s)
    assert sorted(map(tuple, layers.read_serving(spark, s).collect()), key=repr) == before
    # Rebuilding a scope whose sales are all filtered out empties it in gold and serving.
    scope = rows.where(F.col("dep") == "40").select("ingest_id", "dep", "annee").distinct()
    first = scope.orderBy("ingest_id", "annee").first()
    one = spark.createDataFrame([tuple(first)], "ingest_id string, dep string, annee int")
    nothing = rows.where(F.lit(False))
    layers.build_gold(spark, nothing, g, scopes=one)
    layers.load_serving(spark, layers.read_gold(spark, g).where(F.lit(False)), s, scopes=one)
    cond = (F.col("ingest_id") == first.ingest_id) & (F.col("dep") == "40") & (F.col("annee") == first.annee)
    assert layers.read_gold(spark, g).where(cond).count() == 0
    assert layers.read_serving(spark, s).where(cond).count() == 0
    assert layers.read_serving(spark, s).where(~cond).count() == len(before) - sum(
        1 for r in before if r[9] == first.ingest_id and r[10] == "40" and r[2] == first.annee
    )


def test_schema_evolution_is_idempotent(spark, tiny):
    from pricemart import jobs

    out = jobs.schema_evolve(spark, tiny)
    assert out.columns == SILVER_COLUMNS
    lines = tables.sale_lines(spark, tiny)
    first = lines.agg(F.min("ingest_id")).first()[0]
    older = out.where(F.col("ingest_id").isNull())
    assert older.count() == _silver(spark, tiny).where(F.col("ingest_id") == first).count()
    assert older.where(F.col("nom_commune").isNotNull()).count() == 0


def test_incremental_refresh_touches_only_the_new_ingest(spark, tiny):
    from pricemart.plans import runs

    lines = tables.sale_lines(spark, tiny)
    newest = lines.agg(F.max("ingest_id")).first()[0]
    db = layers.new_warehouse(spark, "t_refresh")
    g = layers.gold_table(db)
    layers.build_gold(spark, silver.to_silver(lines.where(F.col("ingest_id") != newest)), g)
    before = frames.normalized(layers.read_gold(spark, g).where(F.col("ingest_id") != newest).collect())
    scopes = runs.incremental_refresh(spark, lines, g, newest)
    after = layers.read_gold(spark, g)
    assert frames.normalized(after.where(F.col("ingest_id") != newest).collect()) == before
    full = gold.silver_to_gold_rows(silver.to_silver(lines))
    assert frames.normalized(after.collect()) == frames.normalized(full.collect())
    logged = spark.table(g.name[:-1] + "_refresh_log`").select("ingest_id", "dep", "annee")
    assert sorted(map(tuple, logged.collect()), key=repr) == sorted(map(tuple, scopes.collect()), key=repr)
    assert {r.ingest_id for r in logged.collect()} == {newest}


def _check_manifests(spark, root):
    """Each bronze file has one manifest with its own size, digest and counts."""
    from pricemart.plans import runs

    stored = {}
    for path in glob.glob(root.removeprefix("file:") + "/**/*.csv.gz", recursive=True):
        data = open(path, "rb").read()
        records = list(csv.reader(io.StringIO(gzip.decompress(data).decode(), newline="")))
        stored[hashlib.sha256(data).hexdigest()] = (len(data), len(records) - 1)
    manifests = runs.read_manifests(spark, root).collect()
    assert {r.dep_sha256: (int(r.dep_size_bytes), int(r.kept_rows)) for r in manifests} == stored
    assert len(manifests) == len(stored) > 100
    assert all(r.ingest_id and r.year and r.dep and r.generated_utc and int(r.total_rows_scanned) >= int(r.kept_rows) for r in manifests)


def test_applying_runs_twice_converges(spark, tiny):
    from pricemart.plans import runs

    lines = tables.sale_lines(spark, tiny)
    requests = tables.ingest_runs(spark, tiny)
    db = layers.new_warehouse(spark, "t_runs")
    first = frames.normalized(runs.apply_runs(spark, requests, lines, database=db).serving.collect())
    # A later call for one run keeps the manifests of the others.
    one = requests.where(~F.col("dry_run")).orderBy("requested_at").limit(1)
    runs.apply_runs(spark, one, lines, database=db)
    root = spark.sql(f"DESCRIBE DATABASE `{db}`").where("info_name = 'Location'").first()["info_value"] + "/bronze"
    _check_manifests(spark, root)
    again = runs.apply_runs(spark, requests, lines, database=db)
    assert frames.normalized(again.serving.collect()) == first
    # Append-mode requests add silver rows again, which gold counts once.
    assert again.validation.count() > 0


def test_every_ingest_id_gets_its_manifests(spark, scratch):
    from datetime import datetime, timezone

    from pricemart.plans import runs

    # Made-up lines under ingest ids with characters that paths write in other ways.
    ids = ["2025-01-05T02:00:00Z", "run 1", "50% é", "a+b#c"]
    lines = spark.createDataFrame([(i, 2024, dep, "x") for i in ids for dep in ("40", "2A")], "ingest_id string, file_year int, code_departement string, nom_commune string")
    scopes = lines.select("ingest_id", F.col("code_departement").alias("dep"), F.col("file_year").alias("annee"))
    runs.write_bronze(lines, scopes, scratch + "/bronze")
    runs.write_manifests(spark, lines, scopes, scratch + "/bronze", "test", datetime.now(timezone.utc))
    found = [(r.ingest_id, r.dep) for r in runs.read_manifests(spark, scratch + "/bronze").collect()]
    assert sorted(found) == sorted((i, dep) for i in ids for dep in ("40", "2A"))


def test_reloads_are_switched_in_whole_partitions(spark, tiny, monkeypatch):
    from pricemart import jobs

    gold_rows = jobs.exact_monthly_rows(spark, tiny).checkpoint()
    table = layers.serving_table(layers.new_warehouse(spark, "t_switch"))
    layers.load_serving(spark, gold_rows, table)
    old = {tuple(r) for r in layers.read_serving(spark, table).collect()}
    changed = gold_rows.withColumn("nb_ventes", F.col("nb_ventes") + 1000)
    # Stop the reload before each step in turn: partitions stay old or are new, none is mixed or missing.
    point, left = spark.sql, [0]

    def stopping(query, *args, **kwargs):
        if "SET LOCATION" in query:
            left[0] -= 1
            if left[0] < 0:
                raise InterruptedError
        return point(query, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", stopping)
    for n_switched in (0, 3):
        left[0] = n_switched
        with pytest.raises(InterruptedError):
            layers.load_serving(spark, changed, table)
        kinds = table.read(spark).groupBy("annee", "mois").agg(F.collect_set(F.col("nb_ventes") > 1000).alias("new")).collect()
        assert all(len(k.new) == 1 for k in kinds) and sum(k.new[0] for k in kinds) == n_switched
        assert table.read(spark).count() == len(old)
    monkeypatch.undo()
    layers.load_serving(spark, changed, table)
    assert {(*r[:5], r[5] - 1000, *r[6:]) for r in layers.read_serving(spark, table).collect()} == old
    assert 0 < table.folders_in_use(spark).count() <= len(table.partition_values(spark))


def test_views_show_later_loads_and_equal_the_jobs(spark, tiny):
    from pricemart import jobs
    from pricemart.plans import dashboards

    found = jobs.dashboard_views(spark, tiny)
    for end in dashboards.VIEWS:
        want = getattr(jobs, f"view_{end}")(spark, tiny)
        own = found.where(F.col("view_name") == dashboards.PREFIX + end)
        own = own.select(*[F.col(c.removesuffix("_year")).alias(c) for c in want.columns])
        assert frames.normalized(own.collect()) == frames.normalized(want.collect()) != []
    # Another session of the same catalog finds them by name, and publishing them again changes nothing.
    table = layers.serving_table(layers.new_warehouse(spark, "t_views"))
    layers.load_serving(spark, jobs.exact_monthly_rows(spark, tiny), table)
    for _ in range(2):
        names = dashboards.publish_views(spark, table)
    other = spark.newSession()
    assert other.table(names["year_bi"]).count() == other.table(names["year"]).count() > 0
    assert other.table(names["year_bi"]).columns[3] == "ingest_id"


def test_expired_scopes_leave_all_layers(spark, tiny):
    from pricemart import jobs
    from pricemart.plans import runs

    silver_t, gold_t, serving_t = jobs._load_all_layers(spark, tables.sale_lines(spark, tiny), "t_retention")
    before = {t.name: t.read(spark).count() for t in (gold_t, serving_t)}
    removed = {tuple(r) for r in runs.expire_superseded(spark, silver_t, [serving_t, gold_t]).collect()}
    assert removed
    for t in (silver_t, gold_t, serving_t):
        left = {tuple(r) for r in t.read(spark).select("ingest_id", "dep", "annee").distinct().collect()}
        assert left and not left & removed
    assert all(0 < t.read(spark).count() < before[t.name] for t in (gold_t, serving_t))
    assert runs.expire_superseded(spark, silver_t, [serving_t, gold_t]).count() == 0


def test_each_location_holds_its_gold_and_is_emptied(spark, scratch):
    from pricemart.plans import runs
    from pricemart.plans.tables import located_gold_table

    # Made-up sale requested under two locations, then gone from one of them.
    sale = silver.to_silver(
        spark.createDataFrame(
            [("2024-03-01", "200000", "40001", "Village", "Maison", "100", "40", A, 2024)],
            "date_mutation string, valeur_fonciere string, code_commune string, nom_commune string, type_local string, "
            "surface_reelle_bati string, code_departement string, ingest_id string, file_year int",
        )
    )
    prefixes = ("x/y", "x/y/", "x//y", "é: %41", "..", "")
    asked = spark.createDataFrame([(p, A, "40", 2024) for p in prefixes], "gold_prefix string, ingest_id string, dep string, annee int")
    table = located_gold_table(layers.new_warehouse(spark, "t_located"), f"{scratch}/gold")
    for _ in range(2):
        runs.write_located_gold(spark, sale, asked, table)
        assert sorted(r.gold_prefix for r in runs.read_located_gold(spark, table).collect()) == sorted(prefixes)
    # Each location is a plain Parquet dataset.
    for prefix in ("x/y", "é: %41"):
        (row,) = spark.read.parquet(f"{scratch}/gold/{prefix}").collect()
        assert (row.ingest_id, row.annee, row.dep, row.prix_m2_median) == (A, 2024, 40, 2000.0)
    runs.write_located_gold(spark, sale.where(F.lit(False)), asked.where("gold_prefix = ''"), table)
    assert "" not in {r.gold_prefix for r in runs.read_located_gold(spark, table).collect()}
    assert spark.read.parquet(f"{scratch}/gold/x/y").count() == 1


def test_serving_schema_evolution(spark, tiny):
    from pricemart import jobs
    from pricemart.schemas import SERVING_COLUMNS

    full, out = jobs.gold_to_serving(spark, tiny), jobs.serving_schema_evolve(spark, tiny)
    first = full.agg(F.min("ingest_id")).first()[0]
    new = [c for c in SERVING_COLUMNS if c not in ("ingest_id", "dep")]
    older = out.where(F.col("ingest_id").isNull() & F.col("dep").isNull())
    assert frames.normalized(older.select(*new).collect()) == frames.normalized(full.where(F.col("ingest_id") == first).select(*new).collect())
    later = F.col("ingest_id") > first
    assert frames.normalized(out.where(later).collect()) == frames.normalized(full.where(later).collect())


def test_many_slices_without_conditions(spark):
    from pricemart.operators import analyses

    # Made-up monthly rows; every slice without a list matches all of them.
    rows = spark.createDataFrame(
        [("40", A, "40001", "Village", year, 3, "Maison", 2, 1.0, 1.0, 1.0) for year in (2023, 2024)],
        "dep string, ingest_id string, code_commune string, nom_commune string, annee int, mois int, type_local string, "
        "nb_ventes long, prix_m2_median double, prix_m2_p25 double, prix_m2_p75 double",
    )
    slices = spark.range(1500).selectExpr("id AS slice_id", "CAST(NULL AS array<string>) communes", "CAST(NULL AS array<string>) types", "CAST(NULL AS array<int>) years")
    assert analyses.slice_market(rows, slices).groupBy("slice_id").count().where("count = 2").count() == 1500


def test_downloads_reach_serving(spark, tiny):
    from pricemart import jobs
    from pricemart.operators.views import conform_serving
    from pricemart.schemas import DEPARTMENT_HEADER_CANDIDATES, SERVING_COLUMNS

    names = ("date_mutation", "valeur_fonciere", "code_commune", "nom_commune", "type_local", "surface_reelle_bati")
    lines = []
    for f in tables.raw_files(spark, tiny).collect():
        if not f.content:
            continue
        records = csv.DictReader(io.StringIO(gzip.decompress(f.content).decode(errors="replace"), newline=""))
        dep = next((c for c in DEPARTMENT_HEADER_CANDIDATES if c in (records.fieldnames or [])), None)
        if dep:
            lines += [(*[r.get(c) or None for c in (dep, *names)], f.ingest_id, f.file_year) for r in records]
    frame = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in ("code_departement", *names, "ingest_id")) + ", file_year int")
    want = conform_serving(gold.silver_to_gold_rows(silver.to_silver(frame))).select(*SERVING_COLUMNS)
    assert lines and frames.normalized(jobs.downloads_to_serving(spark, tiny).collect()) == frames.normalized(want.collect())
