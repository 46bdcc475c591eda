"""Language identification with language-bitmask n-gram filters.

One bit-sliced Bloom filter serves all languages: a slot has one bit for each
language, and the slots of an n-gram, taken together, name every language that
has the n-gram among its common ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.texts import held_out, map_texts, small_batches, texts_of

GRAM = 4  # bytes
HASHES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)  # odd multipliers, one slot each
CHUNK = 4 << 20  # bytes counted at a time


def grams(data: bytes) -> np.ndarray:
    """Every n-gram of ``data`` as a number."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    found = codes[: max(0, len(codes) - GRAM + 1)].copy()
    for shift in range(1, GRAM):
        found = (found << np.uint32(8)) | codes[shift : len(found) + shift]
    return found


def prepared(text: str) -> bytes:
    """Lower-cased, with a blank at both ends, so that word ends count everywhere."""
    return f" {text.lower()} ".encode()


def common_grams(docs: DataFrame, share: float) -> dict[str, np.ndarray]:
    """N-grams that make up at least ``share`` of a language's n-grams: at most ``1 / share`` for each."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str) -> pa.RecordBatch:
            found, n = np.unique(grams(b"".join(texts.pop(lang))), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

        texts: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch.column("text")), strict=True):
                texts.setdefault(lang, []).append(data := prepared(text))
                sizes[lang] = sizes.get(lang, 0) + len(data)
                if sizes[lang] > CHUNK:
                    sizes[lang] = 0
                    yield rows(lang)
        for lang in list(texts):
            yield rows(lang)

    counts = small_batches(docs).select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= share * F.col("total")).select("lang", "gram").collect()
    found: dict[str, list[int]] = {}
    for r in common:
        found.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(sorted(g), np.uint32) for lang, g in sorted(found.items())}


@dataclass(frozen=True)
class Filter:
    """``slots`` has a row for each slot and a bit for each language, eight to a byte."""

    languages: list[str]
    slots: np.ndarray
    false_share: np.ndarray  # share of foreign n-grams that a language's bits claim by chance

    @staticmethod
    def of(common: dict[str, np.ndarray]) -> Filter:
        entries = max(1, sum(map(len, common.values())))
        bits = max(10, int(np.ceil(np.log2(8 * entries))))
        slots = np.zeros((1 << bits, (len(common) + 7) // 8), np.uint8)
        filled = []
        for i, found in enumerate(common.values()):
            own = np.zeros(1 << bits, bool)
            for factor in HASHES:
                own[(found * np.uint32(factor)) >> np.uint32(32 - bits)] = True
            slots[:, i // 8] |= own.astype(np.uint8) << np.uint8(i % 8)
            filled.append(own.mean())
        return Filter(list(common), slots, np.array(filled) ** len(HASHES))

    def shares(self, data: bytes) -> np.ndarray:
        """Share of the n-grams that each language has, corrected for false positives."""
        found = grams(data)
        shift = np.uint32(33 - len(self.slots).bit_length())
        places = [(found * np.uint32(factor)) >> shift for factor in HASHES]
        counts = []
        for column in self.slots.T:
            both = column[places[0]]
            for place in places[1:]:
                both = both & column[place]
            by_mask = np.bincount(both, minlength=256)
            counts += [int(by_mask[np.arange(256) >> i & 1 == 1].sum()) for i in range(8)]
        raw = np.array(counts[: len(self.languages)]) / max(1, len(found))
        return np.clip((raw - self.false_share) / (1 - self.false_share), 0, None)


def identify(docs: DataFrame, share: float = 1e-4) -> DataFrame:
    """Language of every document: (``doc_id``, ``held_out``, ``lang_pred``, ``score``).

    Learns from ``text`` and ``lang`` of the documents that are not held out
    and have both. The score is the language's part of all languages' shares.
    A NULL text or one without a letter is ``und`` with score 0, as is every
    text when there is nothing to learn from; ties go to the first language by
    name. One row per input row.
    """
    held = held_out(3, 1)
    known = Filter.of(common_grams(docs.where(~held & F.col("lang").isNotNull() & F.col("text").isNotNull()), share))

    def score(text: str) -> tuple[str, float]:
        if not known.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        shares = known.shares(prepared(text))
        best = int(shares.argmax())
        return known.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0

    return map_texts(docs.select("doc_id", held.alias("held_out"), "text"), score, {"lang_pred": "string", "score": "double"})
