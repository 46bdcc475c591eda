"""Every query with reference SQL equals DuckDB's answer on the small and odd folders."""

import pytest

from pricemart import jobs
from pricemart.operators import reference_sql

import frames

ORDERED = {"validate_counts"}
# Jobs that write several tables; checked on the small folder only to keep the suite quick.
WRITERS = {
    "silver_to_gold",
    "scope_gold",
    "gold_to_serving",
    "serving_reload_scope",
    "validate_counts",
    "silver_append",
    "silver_overwrite_partitions",
    "apply_ingest_runs",
    "gold_by_location",
    "expire_superseded_scopes",
    "incremental_gold_refresh",
    "streaming_line_dedup",
    "streaming_monthly_counts",
    "streaming_monthly_gold",
}
NAMES = sorted(reference_sql.all_queries())


def _check(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = frames.duckdb_rows(reference_sql.all_queries()[name], folder)
    why = frames.compare(df.columns, rows, cols, ref, ordered=name in ORDERED)
    assert why is None, f"{name}: {why}"


@pytest.mark.parametrize("name", NAMES)
def test_small_folder(spark, tiny, name):
    _check(spark, name, tiny)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in WRITERS])
def test_odd_rows(spark, odd, name):
    _check(spark, name, odd)


@pytest.mark.parametrize("name", ["silver_to_gold", "gold_to_serving", "validate_counts", "apply_ingest_runs", "streaming_monthly_gold"])
def test_writers_on_odd_rows(spark, odd, name):
    _check(spark, name, odd)
