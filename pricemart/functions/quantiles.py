"""Nearest-rank and weighted quantiles as distributed DataFrame plans.

Definitions
-----------
* Nearest rank: for a group of n values sorted ascending and a probability p,
  the value at 1-based position ceil(p * n). No interpolation, so every result
  is an observed value.
* Weighted: the smallest value v such that the weights of values <= v sum to at
  least ceil(p * W), W the group's total weight. With integer weights this is
  the nearest-rank quantile of the values repeated `weight` times.

Scale
-----
``nearest_rank_quantiles`` never sends a whole group to one task. One GK
sketch per group (``percentile_approx``, merged map-side) answers small groups
exactly. For a large group it brackets each target rank between two observed
values whose ranks lie a few n/accuracy positions on either side; the exact
answer is then found by counting the rows below the bracket (a partial
aggregate) and ranking only the distinct values inside it. The join of rows to
their bracket is salted, so a group holding a large share of all rows is spread
over ``salt_buckets`` tasks, and the bracket table (one row per large group and
salt) is broadcast by adaptive execution when it is small. The window that
ranks values sees at most about 6 * n / accuracy distinct values per group.

``weighted_quantiles`` is meant for inputs that are already aggregated (one row
per commune and month, say), whose groups are bounded by a reference dimension
rather than by the number of sales; it ranks each group in one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)

_SKETCH_ACCURACY = 10_000
_SALT_BUCKETS = 16


def rank_target(p: float, n: Column) -> Column:
    """1-based nearest rank ceil(p * n), computed without floating-point drift."""
    # p * n is evaluated in decimal arithmetic so that, for example, 0.25 * 4 is exactly 1.
    return F.ceil(F.lit(p).cast("decimal(10,6)") * n.cast("decimal(20,0)")).cast("long")


def _null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], right_prefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[right_prefix + k])
        cond = c if cond is None else cond & c
    return cond


def nearest_rank_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] | None = None,
    count_name: str | None = "n",
    accuracy: int = _SKETCH_ACCURACY,
    salt_buckets: int = _SALT_BUCKETS,
    direct_limit: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per group of ``keys``.

    NULL keys form their own groups; NULL values are ignored. Returns one row
    per group with the keys, the group size (``count_name``, when given) and one
    column per probability, named by ``names``. The sketch works in doubles, so
    values must be exactly representable as doubles (any double, or integers
    below 2**53).

    Groups of at most ``direct_limit`` rows (default ``accuracy // 4``) are
    answered by the sketch itself: Spark's GK summary keeps every value while
    the group has fewer than ``accuracy / 2`` rows, so its answer is the exact
    nearest rank. Larger groups are refined as described in the module notes.

    With ``materialize`` (the default) the per-group sketch table is
    written as Parquet under the session's checkpoint directory, which cuts its lineage
    and lets the refinement be skipped entirely when no group is large. This
    runs one Spark job when the function is called.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{int(p * 100)}" for p in probs]
    if len(names) != len(probs):
        raise ValueError("one name per probability is required")
    if direct_limit is None:
        direct_limit = accuracy // 4
    m = len(probs)
    delta = 3.0 / accuracy
    # Sketch percentages: the probabilities, then a lower and an upper bracket for each.
    lo_pcts = [max(0.0, p - delta) for p in probs]
    hi_pcts = [min(1.0, p + delta) for p in probs]

    rows = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())

    # 1. Group size and sketch. Partial aggregation keeps this skew-free.
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", list(probs) + lo_pcts + hi_pcts, accuracy).alias("_b"),
    )
    needs_refinement = True
    if materialize:
        from pricemart.session import materialize

        stats = materialize(stats, "quantile_sketches")
        needs_refinement = not stats.where(F.col("_n") > direct_limit).isEmpty()

    # 2. Small groups: the sketch holds every value, its answer is exact.
    direct = stats.where(F.col("_n") <= direct_limit).select(
        *keys, "_n", *[F.col("_b")[i].alias(names[i]) for i in range(m)]
    )

    cols = list(keys)
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    if not needs_refinement:
        return direct.select(*cols, *names)

    # 3. Large groups: brackets around each target rank, salted over tasks.
    pre = "_s_"
    large = stats.where(F.col("_n") > direct_limit).select(
        *[F.col(k).alias(pre + k) for k in keys],
        "_n",
        F.array(*[F.col("_b")[m + i] for i in range(m)]).alias("_lo"),
        F.array(*[F.col("_b")[2 * m + i] for i in range(m)]).alias("_hi"),
        F.array(*[rank_target(p, F.col("_n")) for p in probs]).alias("_r"),
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt_s"),
    )
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64("_v"), F.lit(salt_buckets)))
    cond = _null_safe_join_condition(salted_rows, large, keys, pre) & (salted_rows["_salt"] == large["_salt_s"])
    joined = salted_rows.join(large, cond, "inner")

    # 4. For each probability: rows below the bracket collapse into one count,
    #    rows inside it collapse per distinct value; rows above it are dropped.
    per_prob = joined.select(
        *keys,
        "_n",
        "_v",
        "_r",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("k"),
                        (F.col("_v") < F.col("_lo")[i]).alias("below"),
                        (F.col("_v") <= F.col("_hi")[i]).alias("keep"),
                    )
                    for i in range(m)
                ]
            )
        ).alias("_t"),
    ).where(F.col("_t.keep"))
    per_prob = per_prob.select(
        *keys,
        "_n",
        F.col("_t.k").alias("_k"),
        F.col("_t.below").alias("_below"),
        F.when(~F.col("_t.below"), F.col("_v")).alias("_v"),
        F.col("_r")[F.col("_t.k")].alias("_target"),
    )
    compact = per_prob.groupBy(*keys, "_n", "_k", "_below", "_v", "_target").agg(F.count(F.lit(1)).alias("_c"))

    # 5. Rank inside each bracket: the below-count row sorts first.
    w = Window.partitionBy(*keys, "_k").orderBy(F.col("_below").desc(), F.col("_v").asc_nulls_first())
    ranked = compact.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    hits = ranked.where(
        ~F.col("_below") & (F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_c") < F.col("_target"))
    )

    # 6. One row per large group, one column per probability.
    refined = hits.groupBy(*keys, "_n").agg(
        *[F.max(F.when(F.col("_k") == i, F.col("_v"))).alias(names[i]) for i in range(m)]
    )
    return direct.unionByName(refined).select(*cols, *names)


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    probs: Sequence[float] = (0.5,),
    names: Sequence[str] | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Weighted quantiles: the smallest ``value`` whose cumulative weight reaches ceil(p * W).

    Rows with a NULL value are ignored for the quantile; ``total_name`` (when
    given) is the sum of all weights of the group. Ties in value are merged
    first, so the per-group window holds one row per distinct value.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{int(p * 100)}" for p in probs]
    # One exchange on the group keys serves both the merge of equal values and
    # the ranking window; the input is already aggregated, so a map-side
    # combine before the exchange would save nothing.
    per_value = df.repartition(*keys).groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    w_all = Window.partitionBy(*keys)
    w_run = w_all.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    valued = F.col(value).isNotNull()
    ranked = per_value.select(
        *keys,
        value,
        "_w",
        F.sum(F.when(valued, F.col("_w"))).over(w_run).alias("_cum"),
        F.sum(F.when(valued, F.col("_w"))).over(w_all).alias("_tot"),
        F.sum("_w").over(w_all).alias("_all"),
    )
    aggs = []
    if total_name:
        aggs.append(F.first("_all").alias(total_name))
    for p, nm in zip(probs, names):
        aggs.append(
            F.min(F.when(valued & (F.col("_cum") >= rank_target(p, F.col("_tot"))), F.col(value))).alias(nm)
        )
    return ranked.groupBy(*keys).agg(*aggs)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] | None = None,
    accuracy: int = 200,
    count_name: str | None = "n",
) -> DataFrame:
    """Quantiles from one mergeable GK sketch per group (rank error <= n / accuracy).

    One sketch answers all probabilities, so results are monotone in p.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{int(p * 100)}" for p in probs]
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(*aggs)
    return out.select(*keys, *([count_name] if count_name else []), *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
