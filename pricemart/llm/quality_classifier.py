"""Quality classifier: a linear support vector machine on n-gram indicators scaled by Naive Bayes log-count ratios."""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm import logistic
from pricemart.llm.texts import held_out, labelled_sample, map_texts

BITS = 18  # hashed n-gram indicators: 2 ** BITS
ORDERS = (1, 2, 3, 4)  # bytes in an n-gram
MULTIPLIER = 0x9E3779B1  # odd, for multiplicative hashing
REPEATS = (1, 4, 16)  # so many words equal to the word before them set an indicator each


def indicators(text: str) -> np.ndarray:
    """Sorted numbers of the n-grams that the text holds, and of its repeats of a word by itself."""
    data = text.encode()
    found = np.zeros((1 << BITS) + len(REPEATS), bool)
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = np.zeros(len(codes), np.uint32)
    for order in ORDERS:
        if len(data) < order:
            break
        grams = (grams[: len(codes) - order + 1] << np.uint32(8)) | codes[order - 1 :]
        found[(grams * np.uint32(MULTIPLIER) + np.uint32(order * 0x11ED270B)) >> np.uint32(32 - BITS)] = True
    words = data.split()
    repeats = sum(map(eq, words, words[1:]))
    for i, least in enumerate(REPEATS):
        found[(1 << BITS) + i] = repeats >= least
    return np.flatnonzero(found)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Naive Bayes log ratio of each indicator's share among label 1 and label 0."""
    size = (1 << BITS) + len(REPEATS)
    counts = [1 + np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == label] or [np.array([], np.int64)]), minlength=size) for label in (0, 1)]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def hinge_fit(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, epochs: int = 15) -> np.ndarray:
    """Weights of the scaled indicators and, last, the intercept, by dual coordinate descent.

    Each row is scaled to unit length, so long texts weigh no more than short
    ones. The rarer label costs more, in inverse proportion to its count.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    most = {s: cost * len(signs) / (2 * max(1, (signs == s).sum())) for s in (1.0, -1.0)}
    values = [ratios[r] / max(1e-9, np.linalg.norm(ratios[r])) for r in rows]
    weights, alpha, bias = np.zeros(len(ratios)), np.zeros(len(rows)), 0.0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), most[signs[i]])  # the row and its constant 1 have squared length 2
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return np.append(weights * ratios, bias)


def score_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.3, max_sample: int = 6000) -> DataFrame:
    """Probability that each document has quality label 1: (``doc_id``, ``held_out``, ``score``, ``predicted``).

    ``labels`` has ``doc_id`` and ``quality``; held-out documents are never
    learned from. The model is fitted on about ``max_sample`` labelled
    documents: two thirds for the weights, the rest for the probabilities.
    Every text is scored whole, one row per input row; NULL counts as empty.
    Without usable labels every score is 0.5.
    """
    sample = map_texts(labelled_sample(docs, labels, "quality", max_sample), lambda text: (indicators(text).astype(np.int32).tobytes(),), {"found": "binary"})
    drawn = sample.orderBy(F.xxhash64("doc_id"), "found").collect()
    rows = [np.frombuffer(r["found"], np.int32) for r in drawn]
    known = np.array([r["label"] for r in drawn], float)
    fitted, rest = np.arange(len(rows)) % 3 > 0, np.arange(len(rows)) % 3 == 0

    if len(rows) < 3:
        weights, scale = np.zeros((1 << BITS) + len(REPEATS) + 1), np.zeros(2)
    else:
        own = [r for r, use in zip(rows, fitted, strict=True) if use]
        ratios = log_count_ratios(own, known[fitted])
        weights = hinge_fit(own, known[fitted], ratios).astype(np.float32)
        squares = (ratios**2).astype(np.float32)

    def margin(found: np.ndarray) -> float:
        return float(weights[found].sum() / max(1e-6, np.sqrt(squares[found].sum())) + weights[-1])

    if len(rows) >= 3:
        scale = logistic.fit(np.array([[margin(r)] for r, use in zip(rows, rest, strict=True) if use]), known[rest])
    else:
        squares = np.zeros(len(weights))

    def score(text: str) -> tuple[float, int]:
        p = logistic.probability(scale, [margin(indicators(text))])
        return p, int(p >= least_score)

    return map_texts(docs.select("doc_id", held_out(5, 0).alias("held_out"), "text"), score, {"score": "double", "predicted": "int"})
