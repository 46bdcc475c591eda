"""Byte-pair encoding through a table of distinct words, and decoding through an id-to-piece join.

Each block of documents is split at ASCII white space, where no vocabulary
piece crosses, and keeps its texts as places in its own list of distinct words.
Only those lists travel: equal words of all blocks meet, each is encoded once,
and the ids go back to the blocks, where they take the words' places.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricemart.llm.texts import small_batches
from pricemart.session import new_work_dir, table_name_for

BLOCK_BYTES = 16 << 20
SLICE = 512  # documents put together at a time
GROUPS = "spark.sql.shuffle.partitions"
MOST_BUCKETS = 100_000  # Spark's limit for a table


def pack(numbers: np.ndarray) -> bytes:
    """Small whole numbers, compressed byte by byte of their width."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 3)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


@lru_cache(maxsize=2)
def load(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``BLOCK_BYTES``: the larger, the fewer words repeat between them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) >= BLOCK_BYTES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _blocks(docs: DataFrame, n_groups: int) -> DataFrame:
    """One row for each batch of documents: their ids, word counts and word places, and the distinct words by group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = uuid.uuid4().hex
        for block, batch in enumerate(joined(batches)):
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            split = pc.ascii_split_whitespace(texts)
            coded = split.flatten().dictionary_encode()
            places, words = coded.indices.to_numpy(), coded.dictionary
            # The most frequent word gets place 0, and so on, which packs best.
            order = np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            words = words.take(pa.array(order))
            group = np.array([xxhash.xxh32_intdigest(w) % n_groups for w in words.to_pylist()], np.int32)
            parts = []
            for g in np.unique(group):
                own = np.flatnonzero(group == g)
                # No word holds a line end.
                parts.append({"group": int(g), "places": pack(np.diff(own, prepend=0)), "words": zstandard.compress("\n".join(words.take(pa.array(own)).to_pylist()).encode(), 3)})
            yield pa.RecordBatch.from_pylist([{"task": task, "block": block, "doc_ids": batch.column("doc_id").to_pylist(), "n_words": pc.list_value_length(split).to_pylist(), "text": pack(rank[places]), "parts": parts}], schema=schema)

    kind = batch_type(docs)
    schema = pa.schema([
        ("task", pa.string()), ("block", pa.int32()), ("doc_ids", pa.list_(kind)), ("n_words", pa.list_(pa.int32())), ("text", pa.binary()),
        ("parts", pa.list_(pa.struct([("group", pa.int32()), ("places", pa.binary()), ("words", pa.binary())]))),
    ])
    name = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs).select("doc_id", "text").mapInArrow(run, f"task string, block int, doc_ids array<{name}>, n_words array<int>, text binary, parts array<struct<group: int, places: binary, words: binary>>")


def _stored(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """``blocks`` written once, bucketed by the task that made them.

    The texts then stay where they are when the ids join them, and each task
    writes one file.
    """
    spark, name = blocks.sparkSession, table_name_for("word_blocks")
    blocks.write.format("parquet").option("path", new_work_dir(spark, "word_blocks")).bucketBy(n_buckets, "task").saveAsTable(name)
    stored = spark.table(name)
    # The catalog forgets the name; the files stay, for the table lies outside the warehouse.
    spark.sql(f"DROP TABLE {name}")
    return stored


def batch_type(docs: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema["doc_id"].dataType)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text, without added special tokens: (``doc_id``, ``ids``).

    ``vocabulary`` is the text of a tokenizer file whose pieces never hold
    white space. The ids equal those of the tokenizer on the whole text,
    special tokens written in it included. One row per input row; NULL, empty
    and blank texts have no ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    n_groups = min(int(spark.conf.get(GROUPS)), MOST_BUCKETS)
    blocks = _stored(_blocks(docs, n_groups), n_groups)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Word lists pass by one at a time; only the group's distinct words stay, with the bytes of their ids.
        known: dict[str, bytes] = {}
        for batch in batches:
            lengths, ids = [], []
            for packed in batch.column("words").to_pylist():
                words = zstandard.decompress(packed).decode().split("\n")
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 10_000):
                    part = new[at : at + 10_000]
                    known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, load(vocabulary).encode_batch_fast(part, add_special_tokens=False), strict=True))
                found = [known[w] for w in words]
                lengths.append(pack(np.array([len(f) // 4 for f in found])))
                ids.append(pack(np.frombuffer(b"".join(found), "<u4")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("task", "block", "group")), pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())],
                names=["task", "block", "group", "lengths", "ids"],
            )

    words = blocks.select("task", "block", F.explode("parts").alias("part")).select("task", "block", "part.group", "part.words")
    coded = words.groupBy("group").applyInArrow(encode_words, "task string, block int, group int, lengths binary, ids binary")
    coded = coded.repartition(n_groups, "task").groupBy("task", F.col("block").alias("of_block")).agg(F.collect_list(F.struct("group", "lengths", "ids")).alias("coded"))
    places = F.transform("parts", lambda p: F.struct(p["group"].alias("group"), p["places"].alias("places"))).alias("parts")

    def put_together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                coded = {c["group"]: (unpack(c["lengths"]), unpack(c["ids"])) for c in row.column("coded")[0].as_py() or []}
                parts = [(np.cumsum(unpack(p["places"]), dtype=np.int32), *coded[p["group"]]) for p in row.column("parts")[0].as_py()]
                place = np.concatenate([p[0] for p in parts] or [np.array([], np.int32)])
                lengths, starts = np.zeros(len(place), np.int32), np.zeros(len(place), np.int32)
                lengths[place] = np.concatenate([p[1] for p in parts] or [place])
                starts[place] = np.cumsum(lengths[place]) - lengths[place]
                ids = np.concatenate([p[2] for p in parts] or [place])
                text = unpack(row.column("text")[0].as_py())
                bounds = np.concatenate([[0], np.cumsum(row.column("n_words")[0].values.to_numpy(), dtype=np.int64)])
                doc_ids = row.column("doc_ids")[0].values
                for at in range(0, len(doc_ids), SLICE):
                    ends = bounds[at : at + SLICE + 1]
                    own = text[ends[0] : ends[-1]]
                    n = lengths[own]
                    total = np.concatenate([[0], np.cumsum(n)])
                    taken = ids[np.repeat(starts[own] - total[:-1], n) + np.arange(total[-1])]
                    lists = pa.ListArray.from_arrays(pa.array(total[ends - ends[0]].astype(np.int32)), pa.array(taken))
                    yield pa.RecordBatch.from_arrays([doc_ids.slice(at, SLICE), lists], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = blocks.select("task", "block", "doc_ids", "n_words", "text", places)
    # Only the task may be a join key, as the texts are bucketed by it alone; so blocks are compared by their difference.
    same_block = (texts["task"] == coded["task"]) & (texts["block"] - coded["of_block"] == 0)
    return texts.join(coded, same_block, "left").select("doc_ids", "n_words", "text", "parts", "coded").mapInArrow(put_together, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` (with column ``ids``) with the text of the ids in column ``decoded``, special tokens included.

    Each id meets its piece in the vocabulary's table, by number, and blanks
    join the pieces. The vocabulary has a fixed size, so the table is a constant.
    """
    vocab = load(vocabulary).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocab.values()) + 1)
    for piece, number in vocab.items():
        pieces[number] = piece
    # No piece holds a line end, so the table is passed on as one text.
    table = F.split(F.lit("\n".join(pieces)), "\n")
    return tokens.withColumn("decoded", F.array_join(F.transform("ids", lambda i: F.get(table, i)), " "))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    decoded = decode(encode(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
