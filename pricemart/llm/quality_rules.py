"""Quality rules: word and line counts, and the divergence of a text from its language's usual make-up.

Each language's reference has two histograms taken over all of its documents:
shares of character classes, and shares of its common words. A text is kept
when it passes the count rules and lies near at least one language's
reference, by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.texts import map_texts, small_batches, texts_of, unused
from pricemart.session import materialize

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MOST_COUNTED = 100_000  # distinct words of a language that a task holds before it passes their counts on
CLASSES = ("lower", "upper", "digit", "white", "mark", "symbol", "beyond ASCII")


def _classes() -> np.ndarray:
    """Class of each byte; every byte of a character beyond ASCII has the last class."""
    table = np.full(256, CLASSES.index("beyond ASCII"), np.int64)
    for byte in range(128):
        c = chr(byte)
        name = "lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit() else "white" if byte in WHITE else "mark" if c in ".,;:!?'\"()-" else "symbol"
        table[byte] = CLASSES.index(name)
    return table


CLASS_OF = _classes()

FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "class_distance": "double", "word_distance": "double",
}


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    ``min_words``: fewer words fail. ``max_repeat_percent``: largest share of
    words in repeated three-word windows. ``max_class_distance`` and
    ``max_word_distance``: largest distance from the nearest reference.
    ``min_compared_words``: texts with fewer words have too rough a word
    histogram, and only their character classes are compared.
    ``common_share``: a word is common when it makes up this share of its
    language's words, so a language has at most ``1 / common_share`` of them.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.38
    min_compared_words: int = 50
    common_share: float = 0.004


@dataclass(frozen=True)
class Reference:
    classes: np.ndarray  # share of each character class
    words: list[bytes]  # common words
    shares: np.ndarray  # their shares, then the share of all other words


def repeated_words(ids: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice, the first occurrence included."""
    if len(ids) < 4:
        return 0
    n = int(ids.max()) + 1
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = count[place] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance to base 2: 0 for equal shares, 1 for shares without overlap."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        total = np.where(p > 0, p * np.log2(p / m), 0).sum() + np.where(q > 0, q * np.log2(q / m), 0).sum()
    return float(np.sqrt(max(0.0, total / 2)))


def class_counts(data: bytes) -> np.ndarray:
    return np.bincount(CLASS_OF[np.frombuffer(data, np.uint8)], minlength=len(CLASSES))


def references(docs: DataFrame, rules: Rules) -> dict[str, Reference]:
    """Class and common-word shares of every language, over all documents with a language.

    Each task sums its own counts first; what comes back is bounded by the
    number of languages times the common words a language can have.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str) -> pa.RecordBatch:
            counter = counts.pop(lang)
            return pa.RecordBatch.from_arrays([pa.array([lang], pa.string()).take(pa.array(np.zeros(len(counter), np.int64))), pa.array(list(counter), pa.binary()), pa.array(list(counter.values()), pa.int64())], names=["lang", "word", "n"])

        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch.column("text")), strict=True):
                data = text.encode()
                counter = counts.setdefault(lang, Counter())
                counter.update(data.split())
                # No word holds a blank, so these keys cannot meet a word.
                counter.update({b" %d" % i: int(n) for i, n in enumerate(class_counts(data)) if n})
                if len(counter) > MOST_COUNTED:
                    yield rows(lang)
        for lang in list(counts):
            yield rows(lang)

    counted = small_batches(docs).where("lang IS NOT NULL").select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
    # Written, since it is read for the totals and again for the common words.
    summed = materialize(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word_counts")
    is_class = F.substring("word", 1, 1) == F.lit(b" ")
    total = F.sum(F.when(~is_class, F.col("n")))
    totals = {r["lang"]: r["n"] or 0 for r in summed.groupBy("lang").agg(total.alias("n")).collect()}
    if not totals:
        return {}
    least = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, rules.common_share * n)])
    found: dict[str, dict[bytes, int]] = {}
    for r in summed.where(is_class | (F.col("n") >= least[F.col("lang")])).collect():
        found.setdefault(r["lang"], {})[bytes(r["word"])] = r["n"]
    made = {}
    for lang, counts in sorted(found.items()):
        classes = np.array([counts.pop(b" %d" % i, 0) for i in range(len(CLASSES))], float)
        if not totals[lang]:
            continue
        shares = np.array([*counts.values(), 0], float) / totals[lang]
        shares[-1] = 1 - shares.sum()
        made[lang] = Reference(classes / classes.sum(), list(counts), shares)
    return made


def judge(known: dict[str, Reference], rules: Rules) -> Callable[[str], tuple]:
    """The function from a text to its ``FIELDS``."""

    def score(text: str) -> tuple:
        data = text.encode()
        words = data.split()
        index: dict[bytes, int] = {}
        ids = np.array([index.setdefault(w, len(index)) for w in words], np.int64)
        n_words, repeats = len(words), repeated_words(ids)
        failed = n_words < rules.min_words or 100 * repeats > rules.max_repeat_percent * n_words
        by_class = by_word = None
        if known and data:
            classes = class_counts(data) / len(data)
            by_class = min(distance(classes, ref.classes) for ref in known.values())
            if n_words >= rules.min_compared_words:
                counts = np.append(np.bincount(ids), 0)
                by_word = 1.0
                for ref in known.values():
                    own = np.append(counts[[index.get(w, -1) for w in ref.words]], 0) / n_words
                    own[-1] = 1 - own.sum()
                    by_word = min(by_word, distance(np.maximum(own, 0), np.maximum(ref.shares, 0)))
        kept = not failed and (by_class or 0) <= rules.max_class_distance and (by_word or 0) <= rules.max_word_distance
        white = len(data) - len(data.translate(None, WHITE))
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        return n_words, len(text) - white, symbols, repeated_lines(data), repeats, failed, kept, by_class, by_word

    return score


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    verdicts = judge(references(docs, rules), rules)
    place = list(FIELDS).index("kept")
    (good,) = unused(docs, "good")
    return map_texts(docs, lambda text: (verdicts(text)[place],), {good: "boolean"}, keep_text=True).where(good).drop(good)


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Counts, distances and verdict of every document of ``docs`` (``doc_id``, ``text``, ``lang``).

    One row per input row, repeated rows included. A NULL or empty text has no
    words and fails. Without any document of a known language only the count
    rules decide. ``lang`` serves the references alone: a text may lie near any
    of them. Other columns are ignored.
    """
    return map_texts(docs.select("doc_id", "text"), judge(references(docs, rules), rules), FIELDS)
