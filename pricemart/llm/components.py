"""Connected components of a graph given by its links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (``node``, ``root``).

    ``links`` has two long columns ``a`` and ``b``; NULLs and loops are
    ignored, and roots have no row. Alternating star contraction: every node
    passes the smallest neighbour it knows to its larger neighbours, then to
    its smaller ones, until each component is a star around its smallest node.
    The number of passes grows with the logarithm of the longest chain. Each
    pass is written once, so a lost executor repeats one pass at most.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(small.union(lowest).distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
