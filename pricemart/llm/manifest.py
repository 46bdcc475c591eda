"""Merkle manifests: one digest that vouches for a whole dataset, and a short proof for each document.

The documents of a partition, in id order, are the leaves of a tree in which
every two neighbours are hashed together, level by level. Its partitions' roots
form a last tree. Trees are built in blocks of neighbouring leaves: within a
block each level is a window at a fixed distance, and only the block's own root
goes on, so no task ever holds a whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.joins import broadcast_if_small, null_safe_join
from pricemart.llm.texts import unused
from pricemart.session import materialize

LEVELS = 8  # levels in a block, which has 2 ** LEVELS nodes


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and itself; ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows``, written, with ``slot`` (the place in its tree, from 0) and ``size`` (the tree's rows).

    Rows are sorted in ranges over the cluster. Each range tells how many rows
    of a tree it holds, and only these counts are summed up in order.
    """
    sort = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    # Written first, so that finding the ranges doesn't compute the rows twice.
    ranged = materialize(rows, "leaves").repartitionByRange(*sort).sortWithinPartitions(*sort)
    ranged = materialize(ranged.withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ranges")
    counts = ranged.groupBy(tree, "range").agg(F.count("*").alias("n"), F.min("at").alias("opens"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(tree, "range", (before - F.col("opens")).alias("shift"), F.sum("n").over(whole).alias("size"))
    placed = null_safe_join(ranged, starts, [tree, "range"])
    return materialize(placed.withColumn("slot", F.col("at") + F.col("shift")).drop("range", "at", "shift"), "slots")


def _climb(nodes: DataFrame, tree: str) -> DataFrame:
    """``nodes`` (``slot``, ``size``, ``node``) with ``path``, the siblings up to the root of the block, and ``top``, that root (on its first row).

    At level ``i`` a node stands on the first of its ``2 ** i`` rows, and its
    sibling that many rows before or after. The last one may have none.
    """
    block = Window.partitionBy(tree, F.shiftright("slot", LEVELS)).orderBy("slot")
    found, siblings = nodes.withColumn("top", F.col("node")), []
    for level in range(LEVELS):
        width = 1 << level
        grows = F.col("size") > width  # more than one node is left
        first = grows & (F.col("slot") % width == 0)
        found = found.withColumns({"before": F.lag("top", width).over(block), "after": F.lead("top", width).over(block)})
        right = F.shiftright("slot", level) % 2 == 1
        sibling = F.struct(
            F.when(right, F.col("before")).otherwise("").alias("before"),
            F.when(right, "").otherwise(F.coalesce("after", F.lit(""))).alias("after"),
        )
        siblings.append(f"level{level}")
        found = found.withColumn(siblings[-1], F.when(first, sibling))
        parent = F.when(first & ~right, _parent(F.col("top"), F.col(siblings[-1])))
        found = found.withColumn("top", F.when(grows, parent).otherwise(F.col("top")))
    # Every row takes its node's sibling from the node's first row.
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    levels = [F.when(F.col("size") > (1 << i), F.last(name, ignorenulls=True).over(so_far)) for i, name in enumerate(siblings)]
    return found.withColumn("path", F.array_compact(F.array(*levels))).drop("before", "after", *siblings)


def _parent(node: Column, sibling: Column) -> Column:
    return F.sha2(F.concat(sibling["before"], node, sibling["after"]), 256)


def fold(leaf: str | Column, siblings: str) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf, _parent)


def path_digest(siblings: str) -> Column:
    """SHA-256 of all siblings, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _proofs(leaves: DataFrame, tree: str) -> DataFrame:
    """``leaves`` (``slot``, ``size``, ``node``) with ``path`` to their tree's root, and ``root``."""
    bands = [leaves]
    while bands[-1].where(F.col("size") > 1 << LEVELS).limit(1).count():
        below = _climb(bands[-1].select(tree, "slot", "size", "node"), tree).where(F.col("slot") % (1 << LEVELS) == 0)
        above = below.select(tree, F.shiftright("slot", LEVELS).alias("slot"), F.shiftright(F.col("size") + (1 << LEVELS) - 1, LEVELS).alias("size"), F.col("top").alias("node"))
        bands.append(materialize(above, "tree_nodes"))
    top = _climb(bands.pop(), tree)
    proven = top.withColumn("root", F.first("top").over(Window.partitionBy(tree).orderBy("slot")))
    while bands:
        higher = materialize(proven.select(tree, F.col("slot").alias("block"), F.col("path").alias("onward"), "root"), "tree_proofs")
        lower = _climb(bands.pop(), tree).withColumn("block", F.shiftright("slot", LEVELS))
        proven = null_safe_join(lower, higher, [tree, "block"]).withColumn("path", F.concat("path", "onward")).drop("block", "onward")
    return proven.drop("top")


def prove(leaves: DataFrame, partition: str = "lang", order: str = "doc_id") -> DataFrame:
    """``leaves`` with ``subroot`` (of their partition), ``root`` (of the dataset) and ``siblings``, the path up to it.

    Column ``leaf`` holds each row's digest, as ``leaf_digest`` makes it; other
    columns pass through. Leaves stand in the order of ``order``, equal ids in
    that of their digests, NULL first; a NULL partition is one of its own. One
    row per input row, repeated rows included; no rows give no rows. ``fold``
    of a leaf and its siblings gives the root exactly when the row is unchanged.
    """
    row, tree, place = unused(leaves, "row", "tree", "place")
    wide = leaves.select(F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias(row), F.col(partition).alias(tree), F.col(order).alias(place), F.col("leaf").alias("node"))
    trees = _proofs(_numbered(wide, tree, [place, "node"]), tree)
    trees = materialize(trees.select(row, tree, "path", F.col("root").alias("subroot")), "partition_proofs")
    roots = _numbered(trees.select(F.lit(0).alias("all"), F.col(tree).alias("name"), F.col("subroot").alias("node")).distinct(), "all", ["name"])
    over = _proofs(roots, "all").select(F.col("name").alias(tree), F.col("path").alias("onward"), "root")
    joined = null_safe_join(trees, broadcast_if_small(over), [tree])
    return joined.select(f"{row}.*", "subroot", "root", F.concat("path", "onward").alias("siblings"))


def manifest(docs: DataFrame, partition: str = "lang", order: str = "doc_id") -> DataFrame:
    """Digest of every document over all its columns, with its partition's and the dataset's root and its path to them."""
    return prove(docs.select(partition, order, leaf_digest(*docs.columns).alias("leaf")), partition, order)


def verify(proven: DataFrame) -> DataFrame:
    """Check rows of a manifest against their digests as they are now, in column ``leaf_now``.

    Replaces ``siblings`` by their digest ``proof_sha256`` and adds
    ``folded_root``, the root that follows from the row as it is now, and
    ``verified``, whether that is the dataset's root.
    """
    folded = proven.withColumns({"proof_sha256": path_digest("siblings"), "folded_root": fold("leaf_now", "siblings")})
    return folded.withColumn("verified", F.col("folded_root") == F.col("root")).drop("siblings")
