"""Near-duplicate documents by SimHash fingerprints.

Candidates come from an inverted index over the positions of a fingerprint's
eight bytes. Fingerprints with at most ``max_bits`` differing bits share at
least ``8 - max_bits`` positional bytes. Posting lists are therefore keyed by
that many positions at a time: two fingerprints meet in a list exactly when
their tally of shared bytes reaches the guaranteed minimum. The bit distance
then verifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.components import components
from pricemart.llm.texts import map_texts, unused
from pricemart.session import materialize

SEED = 42


def fingerprint(shingle_words: int) -> Callable[[str], tuple[int]]:
    """The function from a text to its 64-bit fingerprint, as a signed number.

    A to Z are lower-cased and words split at ASCII white space. Shingles
    count as often as they occur; a bit is set when over half of the shingle
    hashes have it. A text with fewer words is one shingle; without words the
    fingerprint is 0.
    """

    def score(text: str) -> tuple[int]:
        words = text.encode().lower().split()
        if not words:
            return (0,)
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        last = ends[shingle_words - 1 :].tolist() or [len(line)]
        first = [0, *(ends[: len(last) - 1] + 1).tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(line[i:j], SEED) for i, j in zip(first, last, strict=True)], ">u8")
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 4096):
            ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        return (int(np.packbits(2 * ones > len(hashes)).view(">i8")[0]),)

    return score


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``print`` within ``max_bits`` of each other.

    A posting list holds distinct fingerprints that differ in ``max_bits``
    bytes only, so at two bits it has at most 65,536 entries, however many
    documents there are. Inside a list each entry is linked to the smallest one
    it reaches; pairs are never written out.
    """
    positions = list(combinations(range(8), max_bits))  # the bytes that may differ
    free = [sum(255 << 8 * p for p in chosen) for chosen in positions]
    keys = F.array(*[F.struct(F.lit(i).alias("list"), F.col("print").bitwiseAND(F.lit(_signed(~bits))).alias("key")) for i, bits in enumerate(free)])
    lists = (
        prints.select("print", F.explode(keys).alias("at"))
        .groupBy("at.list", "at.key")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
    )
    flips = []
    for chosen in positions:
        bits = [8 * p + i for p in chosen for i in range(8)]
        flips.append(np.array([sum(1 << b for b in some) for n in range(max_bits + 1) for some in combinations(bits, n)], np.uint64))

    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, roots = [np.array([], np.int64)], [np.array([], np.int64)]
            for which, entry in zip(batch.column("list").to_pylist(), batch.column("prints"), strict=True):
                own = np.sort(entry.values.to_numpy().astype(np.int64).view(np.uint64))
                near = own[:, None] ^ flips[which][None, :]  # all that lie within the distance
                place = np.minimum(np.searchsorted(own, near), len(own) - 1)
                place = np.where(own[place] == near, place, np.arange(len(own))[:, None])
                label = np.arange(len(own))
                while (lower := label[place].min(axis=1)).tolist() != label.tolist():
                    label = lower
                moved = label != np.arange(len(own))
                ends.append(own[moved].view(np.int64))
                roots.append(own[label[moved]].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ends)), pa.array(np.concatenate(roots))], names=["a", "b"])

    return lists.select("list", "prints").mapInArrow(connect, "a long, b long")


def _signed(bits: int) -> int:
    bits &= (1 << 64) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def _grouped(places: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``place``, ``print`` and the smallest place of the group (``first``) of every row of ``places`` (``place``, ``text``)."""
    prints = materialize(map_texts(places, fingerprint(shingle_words), {"print": "long"}), "fingerprints")
    firsts = materialize(prints.groupBy("print").agg(F.min("place").alias("first")), "distinct_fingerprints")
    roots = components(links(firsts.select("print"), max_bits))
    grouped = firsts.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = grouped.groupBy("root").agg(F.min("first").alias("least"))
    of_print = grouped.join(least, "root").select("print", F.col("least").alias("first"))
    return prints.join(of_print, "print")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document: (``doc_id``, ``fingerprint``, ``component_id``).

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that a document
    reaches over links. One row per input row, repeated rows included. NULL,
    empty and blank texts share fingerprint 0. A NULL id is never a
    ``component_id`` unless its group has no other. Other columns are ignored.
    """
    found = _grouped(docs.select(F.col("doc_id").alias("place"), "text"), shingle_words, max_bits)
    return found.select(F.col("place").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns stay. A hash of the text tells texts under one id apart, also
    under a missing id, which comes last; of equal rows one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("anonymous"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    found = _grouped(docs.select(place.alias("place"), "text"), shingle_words, max_bits)
    own, other = unused(docs, "own_place", "other_place")
    others = found.where("place != first").select(F.col("place").alias(other)).distinct()
    kept = docs.withColumn(own, place).join(others, F.col(own) == F.col(other), "left_anti")
    return kept.dropDuplicates([own]).select(*[F.col(f"`{c}`") for c in docs.columns])
