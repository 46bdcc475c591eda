"""Joins on keys that may be NULL, where NULL must match NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the key columns appear once.

    Spark plans ``<=>`` keys as ordinary equi-join keys, so this is still a
    hash or sort-merge join, never a nested loop. Both sides are aliased, so
    joining two DataFrames derived from the same source is unambiguous.
    """
    keys = list(keys)
    tag = "_r_"
    lcols = list(left.columns)
    rrest = [c for c in right.columns if c not in keys]
    l_ = left.alias("_nsl")
    r_ = right.select(*[F.col(k).alias(tag + k) for k in keys], *rrest).alias("_nsr")
    cond = None
    for k in keys:
        c = F.col(f"_nsl.`{k}`").eqNullSafe(F.col(f"_nsr.`{tag}{k}`"))
        cond = c if cond is None else cond & c
    joined = l_.join(r_, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.select(*[F.col(f"_nsl.`{c}`").alias(c) for c in lcols])
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        key_cols = [F.coalesce(F.col(f"_nsl.`{k}`"), F.col(f"_nsr.`{tag}{k}`")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_nsl.`{k}`").alias(k) for k in keys]
    rest_left = [F.col(f"_nsl.`{c}`").alias(c) for c in lcols if c not in keys]
    rest_right = [F.col(f"_nsr.`{c}`").alias(c) for c in rrest]
    return joined.select(*key_cols, *rest_left, *rest_right)


# Largest row count of a reference table that joins may broadcast.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with one small job (``limit(max_rows + 1)``), so a
    table that grows past the bound is joined by a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
