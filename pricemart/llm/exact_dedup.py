"""Exact duplicates, with very frequent texts split off before the shuffle, in DataFrame functions only.

Texts are compared by digest. A Misra-Gries pass names the few digests that can
make up a notable share of all rows. Those are counted exactly and broadcast,
so their copies are settled where they lie; all other digests meet in an
ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.texts import unused
from pricemart.session import materialize

FREQUENT = 0.001  # least share of all rows that makes a text frequent; at most its inverse are broadcast


def text_digest(text: str) -> Column:
    """SHA-256 of a text in which every run of ASCII white space is one blank; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _first_copies(rows: DataFrame) -> DataFrame:
    """For every digest its number of rows and its first ``place``."""
    return rows.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.min("place").alias("first"))


def _with_first_copies(rows: DataFrame, frequent: float) -> DataFrame:
    """``rows`` (written: ``place``, ``text_sha256``) with ``group_size`` and ``first``."""
    candidates = rows.freqItems(["text_sha256"], frequent).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    counted = _first_copies(rows.join(F.broadcast(candidates), "text_sha256", "left_semi"))
    # The pass also names rare digests; only verified ones are split off.
    heavy = materialize(counted.where(F.col("group_size") >= frequent * rows.count()), "frequent_texts")
    settled = rows.join(F.broadcast(heavy), "text_sha256")
    others = rows.join(F.broadcast(heavy.select("text_sha256")), "text_sha256", "left_anti")
    return settled.unionByName(others.join(_first_copies(others), "text_sha256"))


def find_copies(docs: DataFrame, frequent: float = FREQUENT) -> DataFrame:
    """For every document the one that stays of its equal texts.

    Returns (``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``),
    one row per input row. The smallest id stays, a NULL id only where the group
    has no other. Of rows that repeat an id and its text, one is ``kept``. NULL
    and empty texts are equal; other columns are ignored.
    """
    place = F.struct(F.col("doc_id").isNull().alias("anonymous"), "doc_id", F.monotonically_increasing_id().alias("row"))
    # Written once: row numbers then stay the same in every later pass.
    rows = materialize(docs.select(place.alias("place"), text_digest("text").alias("text_sha256")), "text_digests")
    return _with_first_copies(rows, frequent).select(
        F.col("place.doc_id").alias("doc_id"),
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place.row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def remove_copies(docs: DataFrame, frequent: float = FREQUENT) -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the smallest id, as ``find_copies`` tells.

    All columns stay. Copies of frequent texts go before the texts are shuffled.
    """
    digest, keep_id, n = unused(docs, "digest", "keep_id", "n")
    found = materialize(find_copies(docs, frequent), "copies")
    firsts = found.where("kept").select(F.col("text_sha256").alias(digest), F.col("keep_id").alias(keep_id), F.col("group_size").alias(n))
    heavy = firsts.where(F.col(n) >= frequent * found.count())
    marked = docs.withColumn(digest, text_digest("text"))
    same = F.col("doc_id").eqNullSafe(F.col(keep_id))
    left = marked.join(F.broadcast(heavy), digest, "left").where(F.col(n).isNull() | same).drop(keep_id, n)
    kept = left.join(firsts.drop(n), digest).where(same)
    return kept.dropDuplicates([digest]).select(*[F.col(f"`{c}`") for c in docs.columns])
