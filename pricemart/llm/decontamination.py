"""Benchmark leaks in documents, found by latent semantic retrieval.

Documents are read as short overlapping passages. A randomised singular value
decomposition of their TF-IDF vectors gives a small latent space; passages
whose cosine with a benchmark item is high enough become candidates. A longest
common subsequence, and for paraphrases the item's answer, then decide.

Only the benchmark's own terms count, for no other word can match an item.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.texts import UNSPACED, small_batches, texts_of, unused

STEP = 8  # words between the starts of two passages
LONG, SHORT = 4, 2  # steps in a passage for long and for short items
SLICE = 128  # documents worked on at a time
ITEMS = 5000  # benchmark items searched in one pass over the documents
TERM_GROUPS = 16
PAIRS = 4_000_000  # pairs of terms summed at a time

# ASCII letters and digits stay, in lower case; other ASCII characters become blanks.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


@dataclass(frozen=True)
class Limits:
    """``rank`` of the latent space; least ``cosine`` of a candidate; least share of an item's words
    that follow in order (``copied``), and the share that is enough when the whole answer does (``answered``);
    items with fewer than ``min_words`` words count only where they stand whole."""

    rank: int = 96
    cosine: float = 0.6
    copied: float = 0.8
    answered: float = 0.6
    min_words: int = 8


LETTER = re.compile(f"([{UNSPACED}])")


def plain(text: str) -> bytes:
    """Lower-case words between blanks; letters of scripts without blanks are words."""
    text = text.lower()
    return (text if text.isascii() else LETTER.sub(r" \1 ", text)).encode().translate(PLAIN)


def words(text: str) -> list[bytes]:
    return plain(text).split()


def answer(text: str) -> str:
    """What follows the last question mark; without one, the last sentence."""
    asked = text.rpartition("?")[2]
    return asked if asked != text and words(asked) else next((s for s in reversed(re.split(r"(?<=[.!?])\s", text)) if words(s)), text)


def term_rows(column: pa.Array, terms: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, term number of every word (-1 for others), and word counts."""
    for at in range(0, len(column), SLICE):
        texts = pa.array([plain(t) for t in texts_of(column.slice(at, SLICE))], pa.large_binary()).cast(pa.large_string())
        split = pc.ascii_split_whitespace(texts)
        found = pc.index_in(split.flatten(), value_set=terms)
        # An edge of white space splits off an empty word, which is no term.
        yield at, pc.fill_null(found, -1).to_numpy(), pc.list_value_length(split).to_numpy()


def step_sums(ids: np.ndarray, counts: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of the term vectors in each step of each text, with empty steps after every text; first step of each text; step of each word."""
    steps = -(-counts // STEP) + LONG - 1
    first = np.cumsum(steps) - steps
    begins = np.cumsum(counts) - counts
    step = np.repeat(first, counts) + (np.arange(len(ids)) - np.repeat(begins, counts)) // STEP
    # Every step as a row of STEP terms; words that are no terms point to a last vector of zeros.
    terms = np.full((int(steps.sum()), STEP), len(vectors))
    terms[step, (np.arange(len(ids)) - np.repeat(begins, counts)) % STEP] = np.where(ids >= 0, ids, len(vectors))
    vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    sums = vectors[terms[:, 0]]
    for place in range(1, STEP):
        sums += vectors[terms[:, place]]
    return sums, first, step


def term_pairs(ids: np.ndarray, counts: np.ndarray, n_terms: int) -> np.ndarray:
    """Each two terms that stand in the same step of a text, as one number."""
    begins = np.repeat(np.cumsum(counts) - counts, counts)
    known = np.flatnonzero(ids >= 0)
    step = (begins + (np.arange(len(ids)) - begins) // STEP)[known]
    terms = ids[known].astype(np.int64)
    together = [np.flatnonzero(step[apart:] == step[:-apart]) for apart in range(1, STEP)]
    return np.concatenate([terms[at] * n_terms + terms[at + apart] for apart, at in enumerate(together, 1)])


def add_image(image: np.ndarray, pairs: list[np.ndarray], random: np.ndarray) -> None:
    """Add to ``image`` the symmetric matrix of pair counts times ``random``."""
    different, n = np.unique(np.concatenate(pairs), return_counts=True)
    for at in range(0, len(different), 1 << 16):
        one, other = np.divmod(different[at : at + (1 << 16)], len(random))
        times = n[at : at + (1 << 16), None].astype(np.float32)
        for row, column in ((one, other), (other, one)):
            order = np.argsort(row, kind="stable")
            opens = np.flatnonzero(np.diff(row[order], prepend=-1))
            image[row[order][opens]] += np.add.reduceat(random[column[order]] * times[order], opens, axis=0)


def latent_space(docs: DataFrame, terms: pa.Array, limits: Limits) -> np.ndarray:
    """For each term its inverse document frequency times its place in the latent space.

    One pass over all documents: tasks count the documents of each term and,
    with ``C`` the term counts of the documents' steps and ``R`` a random
    matrix, sum ``C' C R``. Few terms stand together, so their pairs are
    counted before ``R`` comes in. Scaled by the frequencies this is the TF-IDF
    Gram matrix times a random matrix, from which the Nystrom method gives the
    leading singular vectors.
    """
    rank = min(limits.rank, len(terms))
    random = np.random.default_rng(0).standard_normal((len(terms), rank + 8)).astype(np.float32)
    groups = np.arange(len(terms)) % TERM_GROUPS

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(terms), random.shape[1] + 2))
        words_of, pairs = np.zeros(len(terms)), []
        for batch in batches:
            for _, ids, counts in term_rows(batch.column("text"), terms):
                known = np.flatnonzero(ids >= 0)
                held = np.zeros((len(counts), len(terms)), bool)
                held[np.repeat(np.arange(len(counts)), counts)[known], ids[known]] = True
                sums[:, 0] += held.sum(axis=0)
                sums[:, 1] += len(counts)
                words_of += np.bincount(ids[known], minlength=len(terms))
                pairs.append(term_pairs(ids, counts, len(terms)))
                if sum(map(len, pairs)) > PAIRS:
                    add_image(sums[:, 2:], pairs, random)
                    pairs = []
        if pairs:
            add_image(sums[:, 2:], pairs, random)
        sums[:, 2:] += words_of[:, None] * random
        yield pa.RecordBatch.from_arrays([pa.array(range(TERM_GROUPS), pa.int32()), pa.array([sums[groups == g].astype(np.float32).tobytes() for g in range(TERM_GROUPS)], pa.binary())], names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0.0, None
        for batch in batches:
            part = batch.column("part").slice(0, 1)
            for sums in batch.column("sums").to_pylist():
                total = total + np.frombuffer(sums, np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([part, pa.array([total.tobytes()], pa.binary())], names=["part", "sums"])

    sums = np.zeros((len(terms), random.shape[1] + 2))
    schema = "part int, sums binary"
    for row in small_batches(docs).select("text").mapInArrow(sketch, schema).groupBy("part").applyInArrow(add, schema).collect():
        sums[groups == row["part"]] = np.frombuffer(row["sums"]).reshape(-1, sums.shape[1])
    idf = np.log1p((1 + sums[:, 1]) / (1 + sums[:, 0]))
    test, image = random / idf[:, None], sums[:, 2:] * idf[:, None]
    shift = 1e-6 * max(1.0, np.linalg.norm(image))
    image = image + shift * test
    core = test.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    values = np.maximum(values, 1e-9 * max(1.0, values.max()))
    basis = np.linalg.svd(image @ (vectors / np.sqrt(values)), full_matrices=False)[0]
    return (basis[:, :rank] * idf[:, None]).astype(np.float32)


def common_words(order: dict[int, int], length: int, text: list[int]) -> int:
    """Length of the longest common subsequence; ``order`` has a bit set for each place of a term in the item."""
    full = (1 << length) - 1
    row = full
    for term in text:
        if places := order.get(term):
            both = row & places
            row = ((row + both) | (row - both)) & full
    return length - row.bit_count()


def places(ids: list[int]) -> dict[int, int]:
    found: dict[int, int] = {}
    for i, term in enumerate(ids):
        found[term] = found.get(term, 0) | 1 << i
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _leaks(docs: DataFrame, items: list, limits: Limits, item_type: str) -> DataFrame:
    texts = [words(r["text"]) for r in items]
    number: dict[bytes, int] = {}
    coded = [[number.setdefault(w, len(number)) for w in text] for text in texts]
    answers = [[number.get(w, -1) for w in words(answer(r["text"]))] for r in items]
    terms = pa.array([w.decode() for w in number], pa.large_string())
    short = [i for i, ids in enumerate(coded) if len(ids) < limits.min_words]
    vectors = latent_space(docs, terms, limits) if len(short) < len(coded) else np.zeros((len(terms), 1), np.float32)
    # A long item is searched by pieces as long as a passage, the last one at its end.
    queries = {SHORT: [], LONG: []}
    for i, ids in enumerate(coded):
        if len(ids) < limits.min_words:
            continue
        size = LONG if len(ids) >= STEP * (LONG - 1) else SHORT
        length = size * STEP
        for at in {*range(0, max(1, len(ids) - length + 1), length), max(0, len(ids) - length)}:
            queries[size].append((i, vectors[ids[at : at + length]].sum(axis=0)))
    tables = {size: (np.array([i for i, _ in found]), _unit(np.array([v for _, v in found])).T.astype(np.float32)) for size, found in queries.items() if found}
    item_ids = pa.array([r["item_id"] for r in items])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, closing = [places(ids) for ids in coded], [places(ids) for ids in answers]
        different = [np.unique(np.array(ids, np.int64), return_counts=True) for ids in coded]
        for batch in batches:
            found: list[tuple[int, int, float, float]] = []
            for start, ids, counts in term_rows(batch.column("text"), terms):
                sums, first, _ = step_sums(ids, counts, vectors)
                begins = np.cumsum(counts) - counts
                best: dict[tuple[int, int], tuple[float, float]] = {}
                known = np.flatnonzero(ids >= 0)
                held = np.zeros((len(terms), len(counts)), bool)
                held[ids[known], np.repeat(np.arange(len(counts)), counts)[known]] = True
                # Every term's places in order, to see whether it stands between two of them.
                width = len(ids) + 1
                stands = np.append(np.sort(ids[known].astype(np.int64) * width + known), np.iinfo(np.int64).max)
                for size, (item, table) in tables.items():
                    passages = sum(sums[i : len(sums) - size + 1 + i] for i in range(size)) if len(sums) >= size else sums[:0]
                    for at in range(0, len(passages), 4096):
                        cosines = _unit(passages[at : at + 4096]) @ table
                        query, passage = np.nonzero((cosines >= limits.cosine).T)
                        for own in np.split(np.arange(len(query)), np.flatnonzero(np.diff(item[query])) + 1) if len(query) else []:
                            i = int(item[query[own[0]]])
                            length, enough = len(coded[i]), limits.answered * len(coded[i])
                            # Common words bring many passages near an item; few have enough of its other words.
                            doc = np.searchsorted(first, at + passage[own], side="right") - 1
                            likely = (held[coded[i]].sum(axis=0) >= enough)[doc]
                            if not likely.any():
                                continue
                            own, doc = own[likely], doc[likely]
                            # The item may reach over both ends of the passage.
                            middle, reach = (at + passage[own] - first[doc]) * STEP, length + STEP
                            opens, ends = begins[doc] + np.maximum(0, middle - reach), begins[doc] + np.minimum(counts[doc], middle + size * STEP + reach)
                            # In ascending order, which a search in sorted places profits from.
                            term, n = different[i]
                            keys = (term * width)[:, None]
                            there = stands[np.searchsorted(stands, keys + opens)] < keys + ends
                            for k in np.flatnonzero(n @ there >= enough).tolist():
                                pair = int(doc[k]), i
                                if best.get(pair, (0, 0))[1] >= limits.copied:
                                    continue
                                around = ids[opens[k] : ends[k]].tolist()
                                share = common_words(order[i], length, around) / length
                                if share >= limits.copied or share >= limits.answered and common_words(closing[i], len(answers[i]), around) == len(answers[i]):
                                    best[pair] = max(best.get(pair, (0, 0)), (float(cosines[passage[own[k]], query[own[k]]]), share), key=lambda x: x[1])
                of_word = np.repeat(np.arange(len(counts)), counts)
                for i in short:
                    at = np.flatnonzero(ids[: max(0, len(ids) - len(coded[i]) + 1)] == coded[i][0])
                    for k, term in enumerate(coded[i]):
                        at = at[ids[at + k] == term]
                    best |= {(doc, i): (1.0, 1.0) for doc in of_word[at[of_word[at] == of_word[at + len(coded[i]) - 1]]].tolist()}
                found += [(start + doc, i, *scores) for (doc, i), scores in best.items()]
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("version").take(rows), item_ids.take(pa.array([f[1] for f in found], pa.int64())), pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.float64())],
                names=["doc_id", "version", "item_id", "cosine", "copied"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(search, f"doc_id {kind}, version long, item_id {item_type}, cosine double, copied double")


def leaks(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Benchmark items in documents: (``doc_id``, ``version``, ``item_id``, ``cosine``, ``copied``).

    One row per document row and item it holds, with the share of the item's
    words that follow in order. ``version`` is a hash of the text, to tell
    texts under one id apart. Items without a word are not searched; equal items are reported each. Large benchmarks are searched
    in blocks, so what every task holds stays small. NULL and empty texts hold
    no item; an empty benchmark gives no rows.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    usable = benchmark.where("text IS NOT NULL").select("item_id", "text")
    n_blocks = max(1, math.ceil(usable.count() / ITEMS))
    found = None
    for block in range(n_blocks):
        items = [r for r in usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect() if words(r["text"])]
        if items:
            part = _leaks(docs, sorted(items, key=lambda r: (r["text"], str(r["item_id"]))), limits, kind)
            found = part if found is None else found.union(part)
    if found is None:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"doc_id {id_type}, version long, item_id {kind}, cosine double, copied double")
    return found


def remove_leaking(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; the columns stay."""
    found_id, version = unused(docs, "found_id", "version")
    found = leaks(docs, benchmark, limits).select(F.col("doc_id").alias(found_id), F.col("version").alias(version)).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(found_id)) & (F.xxhash64("text") == F.col(version)), "left_anti")
