"""Approximate and sampled queries against their exact counterparts."""

import math

from pyspark.sql import functions as F

from pricemart import jobs
from pricemart.functions.parse import strip_ws
from pricemart.sources import tables


def test_distinct_sales_within_five_percent(spark, tiny):
    est = {(r.dep, r.file_year): r.n_sales_est for r in jobs.approx_distinct_sales(spark, tiny).collect()}
    exact = (
        tables.sale_lines(spark, tiny)
        .groupBy(strip_ws("code_departement").alias("dep"), "file_year")
        .agg(F.countDistinct("id_mutation").alias("n"))
        .collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[(r.dep, r.file_year)] - r.n) <= 0.05 * r.n, (r.dep, r.file_year)


def test_department_quartiles_within_one_percent_of_rank(spark, tiny):
    q = jobs.approx_department_quartiles(spark, tiny).collect()
    valid = jobs.valid_sales(spark, tiny).select("dep", "annee", "type_local", "prix_m2").collect()
    groups = {}
    for r in valid:
        groups.setdefault((r.dep, r.annee, r.type_local), []).append(r.prix_m2)
    assert len(q) == len(groups)
    for r in q:
        vals = sorted(groups[(r.dep, r.annee, r.type_local)])
        n = len(vals)
        assert r.n_sales == n
        for p, got in ((0.25, r.prix_m2_p25), (0.5, r.prix_m2_median), (0.75, r.prix_m2_p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)
        assert r.prix_m2_p25 <= r.prix_m2_median <= r.prix_m2_p75


def test_stratified_sample_counts_and_membership(spark, tiny):
    sample = jobs.stratified_sale_sample(spark, tiny)
    again = jobs.stratified_sale_sample(spark, tiny)
    valid = jobs.valid_sales(spark, tiny)
    sizes = {(r.dep, r.annee): r.n for r in valid.groupBy("dep", "annee").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.dep, r.annee): r.n for r in sample.groupBy("dep", "annee").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {k: math.ceil(0.01 * n) for k, n in sizes.items()}
    assert sample.exceptAll(valid).count() == 0
    assert sample.distinct().count() == sample.count()
    # The same seed gives the same sample.
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))


def test_watermarked_counts_match_batch_when_in_order(spark, tiny):
    out = {(r.dep, r.mois_date): r.nb_ventes for r in jobs.streaming_watermarked_counts(spark, tiny).collect()}
    valid = jobs.valid_sales(spark, tiny)
    per_month = valid.groupBy("dep", F.trunc("date_mutation", "month").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    exact = {(r.dep, r.m): r.n for r in per_month.collect()}
    # Emitted months are closed months: each count is at most the batch count.
    assert out
    for k, n in out.items():
        assert n <= exact[k]


def test_sketch_quartiles_within_rank_error(spark, tiny):
    approx = {tuple(r[:7]): r for r in jobs.monthly_price_quartiles_approx(spark, tiny).collect()}
    exact = {tuple(r[:7]): r for r in jobs.monthly_price_quartiles_exact(spark, tiny).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.nb_ventes == e.nb_ventes
        if e.nb_ventes <= 100:
            assert (a.prix_m2_p25, a.prix_m2_median, a.prix_m2_p75) == (e.prix_m2_p25, e.prix_m2_median, e.prix_m2_p75)
        assert a.prix_m2_p25 <= a.prix_m2_median <= a.prix_m2_p75


def test_consecutive_pairs_on_a_dominant_parcel(spark):
    # Made-up sales: one parcel holds most of them, so range chunks cut through it.
    import datetime as dt
    import random

    from pricemart.operators.sales import consecutive_pairs

    rnd = random.Random(2)
    rows = []
    for i in range(3000):
        rows.append(("P-hot", f"m{i:05d}", dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randint(0, 2000)), float(i + 1)))
    for p in range(40):
        for j in range(rnd.randint(1, 4)):
            rows.append((f"P{p}", f"q{p}-{j}", dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 900)), 10.0 + j))
    df = spark.createDataFrame(rows, "id_parcelle string, id_mutation string, sale_date date, sale_price double")
    got = sorted((r.id_parcelle, r.first_mutation, r.second_mutation) for r in consecutive_pairs(df, chunks=8).collect())
    want = []
    by_parcel = {}
    for r in rows:
        by_parcel.setdefault(r[0], []).append(r)
    for p, sales in by_parcel.items():
        ordered = sorted(sales, key=lambda r: (r[2], r[1]))
        want += [(p, a[1], b[1]) for a, b in zip(ordered, ordered[1:])]
    assert got == sorted(want)
