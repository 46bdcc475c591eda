"""Helpers shared by the text operators: per-text Arrow mapping, held-out rows, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}

# Letters of scripts that put no blanks between words, for a character class; each counts as a word:
# Thai, Lao, Myanmar, Khmer, Japanese kana and Chinese characters.
UNSPACED = "\u0e01-\u0eff\u1000-\u109f\u1780-\u17d3\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

# Texts turned into Python strings at a time; very long texts then never pile up.
SLICE = 128


# Rows that Spark hands to Python at a time. The default suits narrow rows; as many whole texts would fill an executor.
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that passes at most ``BATCH_ROWS`` rows to Python at a time, and about 16 MB unless set otherwise."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH)) <= BATCH_ROWS:
        conf.set(BATCH, str(BATCH_ROWS))
    if conf.get(BATCH_SIZE, None) is None:
        conf.set(BATCH_SIZE, "16m")
    return docs


def unused(table: DataFrame, *names: str) -> list[str]:
    """Names for further columns that ``table`` doesn't have, in any case, each beginning with one of ``names``."""
    taken = {c.lower() for c in table.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def texts_of(column: pa.Array) -> Iterator[str]:
    """Each text of an Arrow column, NULL as the empty text."""
    for start in range(0, len(column), SLICE):
        for text in column.slice(start, SLICE).to_pylist():
            yield text or ""


def map_texts(docs: DataFrame, score: Callable[[str], tuple], fields: dict[str, str], keep_text: bool = False) -> DataFrame:
    """Replace column ``text`` by ``fields``, computed from each whole text by ``score``.

    The other columns pass through unchanged, NULLs included, and so does the
    text with ``keep_text``. A NULL text counts as empty. No rows move between
    partitions.
    """
    rest = [c for c in docs.columns if c != "text" or keep_text]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in rest] + [f"`{n}` {t}" for n, t in fields.items()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [score(text) for text in texts_of(batch.column("text"))]
            made = [pa.array([row[i] for row in rows], type=ARROW[kind]) for i, kind in enumerate(fields.values())]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + made, names=[*rest, *fields])

    return small_batches(docs).select(*[F.col(f"`{c}`") for c in docs.columns]).mapInArrow(run, schema)


def remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; NULL ids give NULL."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def held_out(divisor: int, value: int) -> Column:
    """True for the documents kept out of learning; false for a NULL id."""
    return F.coalesce(remainder("doc_id", divisor) == value, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and 0/1 labels of about ``max_rows`` labelled documents that are not held out.

    Ids are sampled by hash, evenly over all labelled rows, so the sample is
    the same in every run. An id labelled twice takes its smaller label; NULL
    labels are left out. The sampled ids are bounded, so they are broadcast
    and the texts never shuffle.
    """
    known = (
        labels.where(F.col(label).isNotNull() & ~held_out(5, 0))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
    )
    share = min(1.0, max_rows / max(1, known.count()))
    ids = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids), "doc_id")
