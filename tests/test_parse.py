"""Field parsing: strict dates and dot decimals, white-space stripping."""

import datetime as dt
import math

from pyspark.sql import functions as F

from pricemart.functions.parse import is_padded, parse_dot_decimal, parse_iso_date, strip_ws


def test_iso_dates_only(spark):
    values = ["2024-01-05", "2024-02-30", "05/01/2024", "n/a", None, "2024-1-5", " 2024-01-05", "2024"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None, None, None]


def test_dot_decimals(spark):
    values = ["100000", "123.5", "123,45", "NaN", "", None, " 12", "1e5", "-3", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_dot_decimal("s")).collect()]
    assert got[0] == 100000.0 and got[1] == 123.5
    assert got[2] is None and math.isnan(got[3])
    assert got[4] is None and got[5] is None and got[6] is None and got[7] is None
    assert got[8] == -3.0 and got[9] == 0.5


def test_strip_and_padding(spark):
    values = [" 40 ", "40", "2A ", None, "\t01"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(strip_ws("s").alias("a"), is_padded("s").alias("b")).collect()
    assert [r.a for r in rows] == ["40", "40", "2A", None, "01"]
    assert [r.b for r in rows] == [True, False, True, None, True]


def test_no_python_udf_in_core_plans(spark, tiny):
    from pricemart import jobs

    df = jobs.monthly_price_quartiles_exact(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scope_filter_reaches_the_scan(spark, tiny):
    from pricemart.operators import silver
    from pricemart.sources import tables

    lines = tables.sale_lines(spark, tiny).where((F.col("ingest_id") == "x") & (F.col("file_year") == 2024))
    plan = silver.to_silver(lines)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ingest_id" in plan.split("PushedFilters")[1]


def test_white_space_and_line_ends(spark):
    from pyspark.sql import functions as F

    from pricemart.functions.parse import parse_dot_decimal, parse_iso_date, strip_ws

    row = spark.createDataFrame([("100\n", "2024-01-01\n", " 40 ")], "n string, d string, s string").select(
        parse_dot_decimal("n"), parse_iso_date("d"), strip_ws(F.col("s"))
    ).first()
    assert tuple(row) == (None, None, "40")
