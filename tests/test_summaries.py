"""Answers from stored summaries against the sales themselves, and histories that grow."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

import frames
from pricemart import jobs
from pricemart.functions.parse import strip_ws
from pricemart.operators import summaries
from pricemart.operators.views import latest_per_scope
from pricemart.plans import history, layers
from pricemart.sources import tables


def test_slice_quartiles_are_prices_of_the_right_rank(spark, tiny):
    sales = latest_per_scope(jobs.valid_rows(spark, tiny)).fillna("", "type_local").collect()
    slices = {r.slice_id: r for r in tables.market_slices(spark, tiny).collect()}
    found = jobs.slice_quartiles(spark, tiny).collect()
    assert sorted(r.slice_id for r in found) == sorted(slices)
    for r in found:
        s = slices[r.slice_id]
        prices = sorted(x.prix_m2 for x in sales if all(wanted is None or value in wanted for wanted, value in ((s.communes, x.code_commune), (s.types, x.type_local), (s.years, x.annee))))
        assert (r.label, r.nb_ventes) == (s.label, len(prices))
        for p, price in ((0.25, r.prix_m2_p25), (0.5, r.prix_m2_median), (0.75, r.prix_m2_p75)):
            if not prices:
                assert price is None
                continue
            rank, n = math.ceil(p * len(prices)), len(prices)
            assert price in prices and bisect_left(prices, price) + 1 - 0.01 * n <= rank <= bisect_right(prices, price) + 0.01 * n
    assert any(r.nb_ventes for r in found)


def test_merged_sketches_rank_many_sales(spark):
    # Made-up sales in 40 months; the filter without lists takes them all.
    sales = spark.range(60_000).selectExpr("'40' dep", "'i' ingest_id", "string(id % 5) code_commune", "2020 + int(id % 3) annee", "int(id % 12) mois", "'Maison' type_local", "double(hash(id)) prix_m2")
    slices = spark.createDataFrame([(1, "all", None, None, None)], "slice_id long, label string, communes array<string>, types array<string>, years array<int>")
    (r,) = summaries.slice_quartiles(summaries.price_summaries(sales), slices).collect()
    for p, price in ((0.25, r.prix_m2_p25), (0.5, r.prix_m2_median), (0.75, r.prix_m2_p75)):
        assert abs(sales.where(F.col("prix_m2") <= price).count() - p * 60_000) <= 600


def test_ingest_overlap_is_near_the_exact_counts(spark, tiny):
    sales = defaultdict(set)
    for r in tables.sale_lines(spark, tiny).select("ingest_id", strip_ws("code_departement").alias("dep"), "id_mutation").distinct().collect():
        sales[r.dep, r.ingest_id].add(r.id_mutation)
    want = {(dep, a, b): (sales[dep, a], sales[dep, b]) for dep in {d for d, _ in sales} for a, b in combinations(sorted(i for d, i in sales if d == dep), 2)}
    found = {(r.dep, r.earlier_ingest, r.later_ingest): r[3:] for r in jobs.ingest_overlap(spark, tiny).collect()}
    assert found.keys() == want.keys()
    for pair, (a, b) in want.items():
        assert all(abs(est - n) <= 0.05 * len(a | b) for est, n in zip(found[pair], (len(a), len(b), len(a & b), len(b - a))))


def test_history_grows_ingest_by_ingest(spark, tiny):
    lines = tables.sale_lines(spark, tiny).checkpoint()
    table = history.history_table(layers.new_warehouse(spark, "t_history"))
    ids = sorted(r[0] for r in lines.select("ingest_id").distinct().collect())
    for ingest_id in [*ids, ids[-1], ids[1]]:  # the last two are loaded again
        history.extend_history(spark, table, lines.where(F.col("ingest_id") == ingest_id))
    rows = frames.normalized(history.read_history(spark, table).collect())
    assert rows == frames.normalized(jobs.sale_history(spark, tiny).collect())
