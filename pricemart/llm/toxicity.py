"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is toxic or not. A word's evidence is the sum of its features'
weights: the word itself and its beginnings. Token labels come from labelled
documents: in a toxic document, the words whose features are far more frequent
among toxic documents. Forward-backward marginals then judge words in context.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm import logistic
from pricemart.llm.texts import held_out, labelled_sample, map_texts

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(4, 9)  # letters of a word's beginning
SEGMENT = 32  # words in a training sequence
FAR = 64  # between words this far apart, the chain has forgotten its state


def features(word: str) -> list[str]:
    return [f"{word}$", *(word[:n] for n in PREFIXES if n < len(word))]


def telling_features(texts: list[tuple[int, str]], min_documents: int, min_ratio: float) -> list[str]:
    """Features found in at least ``min_documents`` toxic texts and ``min_ratio`` times as often there as in the others."""

    def of(text: str) -> set[str]:
        return {f for word in set(WORD.findall(text.lower())) for f in features(word)}

    toxic = Counter(f for label, text in texts if label for f in of(text))
    toxic = {f: n for f, n in toxic.items() if n >= min_documents}
    clean = Counter(f for label, text in texts if not label for f in of(text) & toxic.keys())
    n_toxic = max(1, sum(label for label, _ in texts))
    n_clean = max(1, len(texts) - n_toxic)
    return sorted(f for f, n in toxic.items() if n / n_toxic >= min_ratio * (clean[f] + 1) / n_clean)


@dataclass(frozen=True)
class Chain:
    """A two-state chain: feature weights for state 1, the state's bias, and the transition scores."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray

    def steps(self) -> np.ndarray:
        """For each gap, the product of the transitions over so many words without features."""
        one = np.exp(self.moves + [0, self.bias])
        made = [np.eye(2)]
        for _ in range(FAR):
            made.append(made[-1] @ one)
            made[-1] /= made[-1].sum()
        return np.array(made)


def fit_chain(names: list[str], texts: Iterable[tuple[int, str]], rounds: int = 80, ridge: float = 1e-3) -> Chain:
    """Fit the chain by gradient ascent on the labelled words of ``texts`` (label, text)."""
    number = {f: i for i, f in enumerate(names)}
    memo: dict[str, list[int]] = {}
    at, which, toxic, length = [], [], [], 0
    for label, text in texts:
        for word in WORD.findall(text.lower()):
            if (own := memo.get(word)) is None:
                own = memo[word] = [number[f] for f in features(word) if f in number]
            if own:
                at += [length] * len(own)
                which += own
                if label:
                    toxic.append(length)
            length += 1
        length += -length % SEGMENT  # each text begins a sequence; the rest of its last one is plain words
    at, which = np.array(at, np.int64), np.array(which, np.int64)
    state = np.zeros(length, np.int64)
    state[toxic] = 1
    state = state.reshape(-1, SEGMENT)
    # Sequences without any feature are all alike: one stands for them, with their number as its weight.
    busy = np.zeros(len(state), bool)
    busy[at // SEGMENT] = True
    rank = np.cumsum(busy) - 1
    at = rank[at // SEGMENT] * SEGMENT + at % SEGMENT
    state = np.vstack([state[busy], np.zeros((1, SEGMENT), np.int64)])
    times = np.append(np.ones(busy.sum()), (~busy).sum())
    total = times.sum() * SEGMENT

    w, moves, bias = np.zeros(len(names)), np.zeros((2, 2)), -3.0
    first, second = np.zeros(len(names) + 5), np.zeros(len(names) + 5)
    seen = np.bincount(which, weights=state.ravel()[at], minlength=len(names))
    seen_moves = np.array([[(times * ((state[:, :-1] == a) & (state[:, 1:] == b)).sum(1)).sum() for b in (0, 1)] for a in (0, 1)])
    seen_bias = (times * state.sum(1)).sum()
    for turn in range(1, rounds + 1):
        score = np.bincount(at, weights=w[which], minlength=state.size).reshape(state.shape) + bias
        emit = np.stack([np.ones_like(score), np.exp(np.clip(score, -30, 30))], axis=2)
        go = np.exp(moves)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        forward[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
        for t in range(1, SEGMENT):
            forward[:, t] = (forward[:, t - 1] @ go) * emit[:, t]
            forward[:, t] /= forward[:, t].sum(1, keepdims=True)
        for t in range(SEGMENT - 2, -1, -1):
            backward[:, t] = (emit[:, t + 1] * backward[:, t + 1]) @ go.T
            backward[:, t] /= backward[:, t].sum(1, keepdims=True)
        both = forward * backward
        marginal = both[:, :, 1] / both.sum(2)
        pair = forward[:, :-1, :, None] * go * (emit * backward)[:, 1:, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        gradient = np.concatenate([
            seen - np.bincount(which, weights=marginal.ravel()[at], minlength=len(names)) - ridge * total * 0.01 * w,
            (seen_moves - (times[:, None, None] * pair.sum(1)).sum(0)).ravel(),
            [seen_bias - (times * marginal.sum(1)).sum()],
        ])
        gradient /= np.abs(gradient).max() + 1e-9
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        step = 0.2 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-4)
        w, moves, bias = w + step[: len(names)], moves + step[-5:-1].reshape(2, 2), bias + step[-1]
    return Chain(dict(zip(names, w.tolist(), strict=True)), float(bias), moves)


class Tagger:
    """Marginal probability of each word that has a feature; the others share one background.

    Between two such words only their distance matters, so a prepared product
    of transitions replaces the steps. The marginals are those of the full
    forward-backward pass.
    """

    def __init__(self, chain: Chain) -> None:
        self.chain, self.steps, self.memo = chain, chain.steps().tolist(), {}

    def evidence(self, word: str) -> float | None:
        if word not in self.memo:
            if len(self.memo) > 500_000:
                self.memo.clear()
            own = [self.chain.weights[f] for f in features(word) if f in self.chain.weights]
            self.memo[word] = float(np.exp(np.clip(sum(own) + self.chain.bias, -30, 30))) if own else None
        return self.memo[word]

    def tag(self, text: str) -> tuple[int, list[int], list[float]]:
        """Number of words; positions among them of those with features; their marginals."""
        words = WORD.findall(text.lower())
        evidence = self.evidence
        found = [(i, e) for i, e in enumerate(map(evidence, words)) if e is not None]
        if not found:
            return len(words), [], []
        (a, b), (c, d) = np.exp(self.chain.moves).tolist()
        ahead, x, y, last = [], 1.0, 0.0, -1
        for i, e in found:
            (p, q), (r, s) = self.steps[min(i - last - 1, FAR)]
            x, y = x * p + y * r, x * q + y * s
            x, y = x * a + y * c, (x * b + y * d) * e
            x, y, last = x / (x + y), y / (x + y), i
            ahead.append((x, y))
        marginals, x, y, after = [], 1.0, 1.0, len(words)
        for (i, e), (f0, f1) in zip(reversed(found), reversed(ahead), strict=True):
            (p, q), (r, s) = self.steps[min(after - i - 1, FAR)]
            x, y = p * x + q * y, r * x + s * y
            marginals.append(f1 * y / (f0 * x + f1 * y))
            x, y = a * x + b * e * y, c * x + d * e * y
            x, y, after = x / (x + y), y / (x + y), i
        return len(words), [i for i, _ in found], marginals[::-1]


def evidence_of(n_words: int, marginals: list[float]) -> list[float]:
    """What a document's score rests on: expected toxic words, their share, and the surest one."""
    total = float(sum(marginals))
    return [float(np.log1p(total)), float(np.log1p(100 * total / max(1, n_words))), max(marginals, default=0.0)]


def score_toxicity(docs: DataFrame, labels: DataFrame, least_score: float = 0.5, max_sample: int = 8000) -> DataFrame:
    """Toxicity of each document: (``doc_id``, ``held_out``, ``score``, ``predicted``, ``starts``, ``ends``).

    ``labels`` has ``doc_id`` and ``toxic``; held-out documents are never
    learned from, and the model is fitted on about ``max_sample`` others.
    ``starts`` and ``ends`` are the character offsets of words with a marginal
    of at least one half. Every text is tagged whole, one row per input row;
    NULL counts as empty. Without labels of both kinds no word has a feature
    and every score is the same.
    """
    sample = labelled_sample(docs, labels, "toxic", max_sample)
    drawn = [(r["label"], r["text"]) for r in sample.orderBy(F.xxhash64("doc_id"), "text").select("label", "text").collect()]
    names = telling_features(drawn, min_documents=5, min_ratio=4.0)
    chain = fit_chain(names, drawn) if names else Chain({}, -3.0, np.zeros((2, 2)))
    tagger = Tagger(chain)
    table = np.array([evidence_of(n, m) for n, _, m in (tagger.tag(text) for _, text in drawn)]).reshape(-1, 3)
    scale = logistic.fit(table, np.array([label for label, _ in drawn], float))
    tagger.memo.clear()

    def score(text: str) -> tuple[float, int, list[int], list[int]]:
        n_words, places, marginals = tagger.tag(text)
        p = logistic.probability(scale, evidence_of(n_words, marginals))
        toxic = {i for i, m in zip(places, marginals, strict=True) if m >= 0.5}
        lowered = text.lower()
        # Lower-casing lengthens a few rare letters; offsets then come from the text as it is.
        spans = [m.span() for i, m in enumerate(WORD.finditer(lowered if len(lowered) == len(text) else text)) if i in toxic] if toxic else []
        return p, int(p >= least_score), [a for a, _ in spans], [b for _, b in spans]

    fields = {"score": "double", "predicted": "int", "starts": "array<int>", "ends": "array<int>"}
    return map_texts(docs.select("doc_id", held_out(5, 0).alias("held_out"), "text"), score, fields)
