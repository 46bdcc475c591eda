"""Runs that stop midway and are started again."""

import pytest
from pyspark.sql import functions as F

import frames
from pricemart.operators import gold, silver, views
from pricemart.plans import layers, ledger
from pricemart.schemas import SERVING_COLUMNS
from pricemart.sources import tables


def actions(plan):
    return {r["action"]: r["count"] for r in plan.groupBy("action").count().collect()}


def test_a_run_continues_where_it_stopped(spark, tiny, monkeypatch):
    rows = silver.to_silver(tables.sale_lines(spark, tiny)).where("dep IN ('40', '2A', '01')").checkpoint()
    n_scopes = rows.select("ingest_id", "dep", "annee").distinct().count()
    db = layers.new_warehouse(spark, "t_resume")
    older = rows.where("annee <= 2023")
    # The first run stops while it loads gold.
    with monkeypatch.context() as patched:
        patched.setattr(layers, "build_gold", lambda *a, **k: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            ledger.resume_run(spark, older, db)
    assert set(actions(ledger.resume_run(spark, older, db))) == {"new"}
    # One scope's rows changed since; a repeated row is a change too.
    first = older.orderBy("ingest_id", "dep", "annee").limit(1)
    changed = rows.unionByName(first)
    n_old = older.select("ingest_id", "dep", "annee").distinct().count()

    def stored_files():
        found = spark.table(layers.silver_table(db).name).where("annee <= 2023")
        return {r.file for r in found.select(F.col("_metadata.file_path").alias("file")).distinct().collect()}

    before = stored_files()
    assert actions(ledger.resume_run(spark, changed, db)) == {"skip": n_old - 1, "redo": 1, "new": n_scopes - n_old}
    assert len(before - stored_files()) == 1  # files of skipped scopes stay as they are
    serving = layers.read_serving(spark, layers.serving_table(db))
    want = views.conform_serving(gold.silver_to_gold_rows(changed)).select(*SERVING_COLUMNS)
    assert frames.normalized(serving.collect()) == frames.normalized(want.collect())
    assert actions(ledger.resume_run(spark, changed, db)) == {"skip": n_scopes}
    # Rows that return to an earlier state are a change as well.
    assert actions(ledger.resume_run(spark, rows, db)) == {"skip": n_scopes - 1, "redo": 1}
    assert ledger.rows_served(spark, ledger.resume_run(spark, rows, db), db).agg(F.sum("serving_rows")).first()[0] == want.count()
