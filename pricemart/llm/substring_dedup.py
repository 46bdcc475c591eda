"""Removal of passages that repeat across documents, by hashes of whole sentences and lines.

A text is cut into units at line ends, after sentence ends, and before
capitalised words, so that a passage pasted into a sentence still begins a unit
of its own; long units have further borders, set by their words alone. The text
from each border up to ``min_words`` words makes one paragraph, and paragraphs
are compared by digest over all documents. Of equal
ones, only the one that comes first by document id and offset stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.texts import UNSPACED, small_batches, texts_of, unused
from pricemart.session import materialize

WINDOW = 12  # words; a longer unit has a border in each such window
TOGETHER = 1 << 17  # characters cut at a time

# What a character is to the cutting of a text, by code point up to 0xFFFF.
SPACE, ALONE, CAPITAL, STOP, END, LINE = (1 << i for i in range(6))
KIND = np.array([SPACE * chr(c).isspace() | CAPITAL * (c < 0x530 and chr(c).isupper()) for c in range(0x10000)], np.uint8)  # Latin, Greek and Cyrillic capitals
KIND[[m.start() for m in re.finditer(f"[{UNSPACED}]", "".join(map(chr, range(0x10000))))]] |= ALONE
KIND[[ord(c) for c in ".!?"]] |= STOP  # ends a sentence where a blank follows
KIND[[ord(c) for c in "。！？｡।॥؟۔።။"]] |= END
KIND[ord("\n")] |= LINE
LOWER = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x10000)], np.uint64)

_RANDOM = np.random.default_rng(0)
PLACES = _RANDOM.integers(0, 1 << 63, 1024, np.uint64) * 2 + 1  # weight of a character by its place in a word
FACTORS = [int(f) * 2 + 1 for f in _RANDOM.integers(1 << 61, 1 << 63, 2, np.uint64)]


def mix(numbers: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(32))


def cut(text: str) -> tuple[np.ndarray, ...]:
    """Start, end and hash of each word, and the words that begin a unit. Case makes no difference."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    near = codes & 0xFFFF
    kinds = KIND[near]
    if not text.isascii() and codes.max() > 0xFFFF:
        kinds[codes > 0xFFFF] = 0
        kinds[(codes >= 0x20000) & (codes < 0x40000)] = ALONE
    # A word ends at white space, and each letter of a script without blanks is one.
    edge = np.concatenate([[True], (kinds[1:] | kinds[:-1]) & (SPACE | ALONE) > 0, [True]])
    inside = kinds & SPACE == 0
    opens = edge[:-1] & inside
    starts, ends = np.flatnonzero(opens), np.flatnonzero(edge[1:] & inside) + 1
    if not len(starts):
        return starts, ends, np.array([], np.uint64), starts
    place = np.arange(len(codes), dtype=np.int32) - np.repeat(np.append(0, starts).astype(np.int32), np.diff(starts, prepend=0, append=len(codes)))
    letters = LOWER[near] * PLACES[place & 1023]
    letters[kinds & SPACE > 0] = 0
    blank_after = np.append(kinds[1:] & SPACE > 0, False)
    breaks = np.flatnonzero((kinds & (LINE | END) > 0) | ((kinds & STOP > 0) & blank_after)) + 1
    capitals = starts[(kinds[starts] & CAPITAL > 0) & (starts > 0) & (kinds[starts - 1] & SPACE > 0)]
    first = np.unique(np.searchsorted(starts, np.concatenate([[0], breaks, capitals])))
    return starts, ends, mix(np.add.reduceat(letters, starts)), first[first < len(starts)]


def run_digests(words: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each run of words, from sums over all words: a run's hashes are the same wherever it stands."""
    found = []
    for factor in FACTORS:
        powers, back = (np.full(len(words) + 1, f, np.uint64) for f in (factor, pow(factor, -1, 1 << 64)))
        powers[0] = back[0] = 1
        powers, back = powers.cumprod(), back.cumprod()
        sums = np.zeros(len(words) + 1, np.uint64)
        sums[1:] = (mix(words + np.uint64(factor)) * powers[:-1]).cumsum()
        found.append(mix((sums[closes] - sums[opens]) * back[opens]).view(np.int64))
    return found


def borders(hashes: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The word with the smallest hash in each window that lies within one unit: the same places wherever the text stands."""
    if len(hashes) < WINDOW:
        return np.array([], np.int64)
    inside = np.flatnonzero(units[WINDOW - 1 :] == units[: len(units) - WINDOW + 1])
    return np.unique(inside + np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[inside].argmin(axis=1)) if len(inside) else inside


def paragraphs(texts: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """Number of the text, two digests, start and end of the runs of words to compare.

    From each unit on, the shortest run of units with ``min_words`` words; and
    exactly ``min_words`` words from each border inside a long unit, and from
    units whose run is long. So texts that share ``2 * min_words`` words share
    a run, whatever surrounds them. Case and white space make no difference.
    """
    starts, ends, words, first = cut("\n".join(texts))
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_of = np.searchsorted(begins, starts, side="right") - 1
    # A text's first word begins a unit, so no unit reaches into the next text.
    closing = np.searchsorted(text_of, text_of, side="right") if len(words) else starts
    closes = np.append(first, len(words))
    last = closes[np.minimum(np.searchsorted(closes, first + min_words), len(first))]
    long = first + min_words > closing[first]
    inner = borders(words, np.searchsorted(first, np.arange(len(words)), side="right"))
    fixed = np.union1d(inner, first[long | (last - first > 2 * min_words - WINDOW)])
    fixed = fixed[fixed + min_words <= closing[fixed]]
    width = len(words) + 1
    runs = np.unique(np.concatenate([first[~long] * width + last[~long], fixed * width + fixed + min_words]))
    opens, closes = np.divmod(runs, width)
    a, b = run_digests(words, opens, closes)
    number = text_of[opens]
    return number, a, b >> 32, starts[opens] - begins[number], ends[closes - 1] - begins[number]


def _digests(docs: DataFrame, min_words: int) -> DataFrame:
    """Every paragraph of every document: digests ``a`` and ``b``, the document, ``start`` and ``end``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, at = [], 0, 0
            for i, text in enumerate(texts_of(batch.column("text")), 1):
                held.append(text)
                size += len(text)
                if size > TOGETHER or i == batch.num_rows:
                    number, *columns = paragraphs(held, min_words)
                    rows = pa.array(number + at)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(rows), batch.column("version").take(rows), pa.array(columns[0].astype(np.int64)), *[pa.array(c.astype(np.int32)) for c in columns[1:]]],
                        names=["doc_id", "version", "a", "b", "start", "end"],
                    )
                    held, size, at = [], 0, i

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs).select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(run, f"doc_id {kind}, version long, a long, b int, start int, end int")


def repeated(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """The passages to remove: (``doc_id``, ``version``, ``start``, ``end``, ``first_doc_id``, ``first_start``).

    Offsets count characters of the original text, and passages of a document
    do not overlap. ``first_doc_id`` and ``first_start`` tell where the earlier
    text of the passage's beginning stands. ``version`` is a hash of the text, to tell
    texts under one id apart; equal rows count as one document. Texts with
    fewer than ``min_words`` words, empty and NULL ones have no passages.
    """
    found = _digests(docs, min_words)
    place = F.struct("doc_id", "version", "start")
    # Written, so that the join below can split a passage that very many documents share.
    firsts = materialize(found.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first != final").select("a", "b", "first"), "repeated_passages")
    later = found.join(firsts, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))
    document = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    reached = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("opens", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int")).withColumn("run", F.sum("opens").over(document.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("doc_id", "version", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first", "start").alias("first"))
        .select("doc_id", "version", "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    )


def remove_repeated(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` without the repeated passages; all rows and columns stay, and ``n_chars`` follows the text.

    What is left of a text keeps its order; a text may end up empty.
    """
    found_id, version, spans = unused(docs, "found_id", "version", "spans")
    removed = (
        repeated(docs, min_words)
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans))
        .select(F.col("doc_id").alias(found_id), F.col("version").alias(version), spans)
    )
    joined = docs.join(removed, F.col("doc_id").eqNullSafe(F.col(found_id)) & (F.xxhash64("text") == F.col(version)), "left")
    # What stays lies between the end of one removed passage and the start of the next.
    opens = F.concat(F.array(F.lit(0)), F.col(f"{spans}.end"))
    closes = F.concat(F.col(f"{spans}.start"), F.array(F.char_length("text")))
    kept = F.array_join(F.zip_with(opens, closes, lambda a, b: F.col("text").substr(a + 1, b - a)), "")
    whole = F.col(spans).isNull()
    changed = joined.withColumn("text", F.when(whole, F.col("text")).otherwise(F.trim(kept)))
    if "n_chars" in docs.columns:
        # In a step of its own: the text is then built once and counted as it is.
        changed = changed.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.char_length("text").cast(docs.schema["n_chars"].dataType)))
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])
