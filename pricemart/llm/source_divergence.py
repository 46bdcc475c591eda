"""How much the sources of each language differ in their words, and which words set each apart.

Texts are read as bytes: one translate call lowers letters and blanks
everything that separates words, and a counter per document gives the words'
frequencies. They are summed where they lie, so few rows are shuffled. All
shares are whole billionths, so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.texts import small_batches, texts_of
from pricemart.session import materialize

# Bytes of ASCII letters, in lower case, and of other characters stay; all else becomes a blank.
TRANSLATE = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SCALE = 1_000_000_000  # shares are counted in billionths
SMOOTHING = 5  # added to every count
HELD = 300_000  # counts that a task holds before it passes them on
CELLS = 100_000  # counts compared in one task: sources times terms


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every ``term`` in each ``lang`` and ``source``; missing ones are named ''.

    Each group also has a row for the empty term, which no text holds, so that
    groups without words are known too.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts_of(batch.column("text"))):
                words = Counter(text.encode().translate(TRANSLATE).split())
                n, held = found[lang, source]
                n.update(words)
                held.update(words.keys())
                held[b""] += 1
            if sum(len(held) for _, held in found.values()) > HELD:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, held) in found.items():
            terms = list(held)
            columns = [[lang] * len(terms), [source] * len(terms), [t.decode() for t in terms], [n[t] for t in terms], [held[t] for t in terms]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(),) * 3 + (pa.int64(),) * 2)], names=["lang", "source", "term", "n", "docs"])

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counts = small_batches(docs).select(*named).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    wide = "decimal(38,0)"
    return F.call_function("div", (n + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + n_terms * SMOOTHING).cast(wide)) + 1


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed difference ``value`` of the shares of each source of a language and each other one (``item``).

    The terms are dealt into blocks. A block takes the shares of its terms in
    all sources, and compares one source at a time with all others.
    """
    block = F.pmod(F.xxhash64("term"), F.col("n_blocks")).cast("int").alias("block")
    # A source's row without a term carries the share of all terms that it lacks.
    every = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    bases = groups.select("lang", every, "source", F.lit(None).cast("string").alias("term"), F.col("base").alias("p"))
    rows = shares.select("lang", block, "source", "term", "p").unionByName(bases)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        base = table.filter(pc.is_null(table["term"])).sort_by("source")
        own = table.filter(pc.is_valid(table["term"]))
        sources = base["source"].combine_chunks()
        terms = own["term"].combine_chunks().dictionary_encode()
        grid = np.repeat(base["p"].to_numpy()[:, None], len(terms.dictionary), axis=1)
        grid[pc.index_in(own["source"].combine_chunks(), sources).to_numpy(), terms.indices.to_numpy()] = own["p"].to_numpy()
        lang = pa.repeat(table["lang"][0], len(sources))
        for i, source in enumerate(sources):
            yield pa.RecordBatch.from_arrays([lang, pa.repeat(source, len(sources)), sources, pa.array(np.abs(grid - grid[i]).sum(axis=1))], names=["lang", "source", "item", "value"])

    parts = rows.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """For each source of a language, its distance from every other source and its most typical terms.

    Returns (``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``). In
    part ``pair`` the item is another source and the value the sum over all
    terms of the difference of their smoothed shares, in billionths. In part
    ``term`` it is one of up to ``top`` terms of the source whose share exceeds
    that in the whole language most. Only terms in at least ``min_docs``
    documents of the language count. NULL texts are empty; a missing language or
    source is named ''. Repeated rows count each. Other columns are ignored, and
    no rows give no rows.
    """
    counts = materialize(term_counts(docs), "term_counts")
    kept = materialize(
        counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("of_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"), "kept_terms"
    )
    langs = counts.where("term = ''").groupBy("lang").agg(F.count("*").alias("n_sources"))
    langs = langs.join(kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("of_lang").alias("lang_total")), "lang", "left").fillna(0)
    known = materialize(counts.where("n > 0").join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "of_lang"), "kept_counts")
    totals = known.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0).join(langs, "lang")
    # One row for each source of a language.
    base = F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(0)
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("n_sources") * F.col("n_terms") / CELLS)).cast("int")
    groups = materialize(groups.withColumns({"base": base, "n_blocks": n_blocks}), "source_groups")
    shares = known.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))
    gain = F.col("p") - share(F.col("of_lang"), F.col("lang_total"), F.col("n_terms"))
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gain.alias("value")).where("value > 0")
    pairs = _distances(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(best)
