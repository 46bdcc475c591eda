"""Nearest-rank and weighted quantiles against brute force."""

import math
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricemart.functions.quantiles import nearest_rank_quantiles, weighted_quantiles


def brute_nearest(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(Decimal(str(p)) * len(s))) - 1]


def brute_weighted(pairs, p):
    total = sum(w for _, w in pairs)
    target = math.ceil(Decimal(str(p)) * total)
    cum = 0
    for v, w in sorted(pairs):
        cum += w
        if cum >= target:
            return v
    return None


def _groups_frame(spark, groups):
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("accuracy, direct_limit", [(10_000, None), (8, 0), (40, 3)])
def test_nearest_rank_matches_brute_force(spark, accuracy, direct_limit):
    rnd = random.Random(7)
    groups = {
        "one": [5.0],
        "two": [1000.0, 2000.0],
        "ties": [1.0, 1.0, 1.0, 2.0, 2.0, 9.0],
        "big": [rnd.choice([rnd.random() * 1000, 500.0]) for _ in range(700)],
        "sorted": [float(i) for i in range(1, 101)],
    }
    df = _groups_frame(spark, groups)
    out = nearest_rank_quantiles(
        df, ["g"], "v", probs=(0.25, 0.5, 0.75), names=["a", "b", "c"], accuracy=accuracy, direct_limit=direct_limit
    )
    got = {r.g: (r.n, r.a, r.b, r.c) for r in out.collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g] == (len(vals), brute_nearest(vals, 0.25), brute_nearest(vals, 0.5), brute_nearest(vals, 0.75)), g


def test_null_keys_form_groups(spark):
    df = spark.createDataFrame([(None, 3.0), (None, 1.0), ("x", 2.0)], "g string, v double")
    got = {r.g: r.b for r in nearest_rank_quantiles(df, ["g"], "v", names=["a", "b", "c"]).collect()}
    assert got == {None: 1.0, "x": 2.0}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=60), st.sampled_from([0.25, 0.5, 0.75]))
def test_nearest_rank_property(spark, values, p):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    out = nearest_rank_quantiles(df, ["g"], "v", probs=(p,), names=["q"], accuracy=8, direct_limit=0).collect()
    assert out[0].q == brute_nearest([float(v) for v in values], p)


def test_weighted_fixture(spark):
    # Weighted quantile cases: no interpolation, weights count, ties meeting the threshold, one row.
    rows = [
        ("a", 1000.0, 1), ("a", 2000.0, 1),
        ("b", 1000.0, 1), ("b", 2000.0, 2), ("b", 3000.0, 7),
        ("c", 1000.0, 2), ("c", 1000.0, 3), ("c", 4000.0, 5),
        ("d", 2500.0, 9),
    ]
    df = spark.createDataFrame(rows, "g string, value double, weight bigint")
    out = weighted_quantiles(df, ["g"], "value", "weight", probs=(0.25, 0.5, 0.75), names=["p25", "med", "p75"])
    got = {r.g: (r.p25, r.med, r.p75) for r in out.collect()}
    assert got == {
        "a": (1000.0, 1000.0, 2000.0),
        "b": (2000.0, 3000.0, 3000.0),
        "c": (1000.0, 1000.0, 4000.0),
        "d": (2500.0, 2500.0, 2500.0),
    }


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5)), min_size=1, max_size=30))
def test_weighted_property(spark, pairs):
    df = spark.createDataFrame([("g", float(v), w) for v, w in pairs], "g string, value double, weight bigint")
    out = weighted_quantiles(df, ["g"], "value", "weight", probs=(0.5,), names=["m"], total_name="w").collect()
    assert out[0].m == brute_weighted([(float(v), w) for v, w in pairs], 0.5)
    assert out[0].w == sum(w for _, w in pairs)


def test_direct_limit_groups_are_exact_after_merges(spark):
    # Groups right at the direct limit, spread over many partitions so that
    # partial sketches are merged, must still give exact nearest ranks.
    rnd = random.Random(11)
    groups = {
        "limit": [round(rnd.uniform(200, 20000), 3) for _ in range(2500)],
        "ties": [float(rnd.randint(1, 40)) for _ in range(2400)],
        "small": [rnd.random() for _ in range(37)],
    }
    df = _groups_frame(spark, groups).repartition(8)
    out = nearest_rank_quantiles(df, ["g"], "v", probs=(0.25, 0.5, 0.75), names=["a", "b", "c"])
    got = {r.g: (r.n, r.a, r.b, r.c) for r in out.collect()}
    for g, vals in groups.items():
        assert got[g] == (len(vals), brute_nearest(vals, 0.25), brute_nearest(vals, 0.5), brute_nearest(vals, 0.75)), g


def test_refinement_on_a_dominant_group(spark):
    # One group holds most rows; the refinement path (forced) must stay exact.
    rnd = random.Random(5)
    groups = {"hot": [round(rnd.gauss(3000, 800), 2) for _ in range(6000)], "cold": [1.0, 2.0, 3.0]}
    df = _groups_frame(spark, groups).repartition(8)
    out = nearest_rank_quantiles(df, ["g"], "v", names=["a", "b", "c"], accuracy=400, direct_limit=50, salt_buckets=4)
    got = {r.g: (r.a, r.b, r.c) for r in out.collect()}
    for g, vals in groups.items():
        assert got[g] == (brute_nearest(vals, 0.25), brute_nearest(vals, 0.5), brute_nearest(vals, 0.75)), g
