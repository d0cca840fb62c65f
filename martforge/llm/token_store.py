"""Token ids of a corpus on disk, compressed document by document.

Short documents compress badly on their own, and compressing many together
means unpacking many to read one.  Here one zstandard dictionary, trained on a
sample of serialized id arrays, is shared by all documents, and each document
is a frame of its own.  An index of frame lengths finds a document in its block.

A store is a folder of Parquet files that any executor can write and read:

``dictionary/``  one row: ``hash`` (SHA-256) and ``content``
``blocks/``      runs of documents in ascending id order, with the ``hash`` of
                 their dictionary, the ``doc_ids``, frame ``sizes`` and token
                 ``counts`` of the documents, and the ``frames`` joined

A block also knows its ``part`` and the tokens of that part before it, so the
place of every document in the whole stream of ids follows from one sum per part.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martforge.llm.shared import stored, table
from martforge.llm.tokens import in_steps, text_encoder
from martforge.sources.storage import new_workspace

END_ID = 0
LEVEL = 3
# The dictionary is trained on this many documents, and on so many ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 1000, 2048
DICTIONARY_BYTES = 64 * 1024
# Lengths of the segments that make up the dictionary and of the strings they are scored by.
SEGMENT_BYTES, SCORED_BYTES = 256, 8
# Compressed bytes that one task brings into order, and those of a block.
PART_BYTES, BLOCK_BYTES = 32_000_000, 1_000_000
# Parts whose places in the stream are sent to every task when a store is read: 16 MB.
MOST_SENT_PARTS = 1_000_000

BLOCK_SCHEMA = (
    "part int, start long, tokens long, hash string, first_id long, last_id long, "
    "doc_ids array<long>, sizes array<int>, counts array<long>, frames binary"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def train_dictionary(docs: DataFrame, vocabulary: str) -> bytes:
    """A dictionary for id arrays from a bounded sample of documents, picked by hash.

    A corpus too small to train on gives the sampled ids themselves, and an
    empty one an empty dictionary.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary).encode
        for part in batches:
            texts = part["text"].to_pylist()
            yield pa.RecordBatch.from_pydict({"ids": [encode(t or "")[:SAMPLE_IDS].tobytes() for t in texts]})

    order = F.xxhash64("doc_id")
    last = docs.select(order.alias("h")).orderBy("h").limit(SAMPLE_DOCUMENTS).agg(F.max("h")).first()[0]
    chosen = docs.where(order <= F.lit(last)).limit(SAMPLE_DOCUMENTS)
    samples = [bytes(row.ids) for row in chosen.select("text").mapInArrow(encoded, "ids binary").collect() if row.ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=SCORED_BYTES).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _frames(docs: DataFrame, vocabulary: str, content: bytes, end_id: int) -> DataFrame:
    """Every document's ids as a frame, with what its place in the store follows from."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary).encode
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(content)).compress
        end = np.array([end_id], "<u4")
        for part in batches:
            for first, texts in in_steps(part["text"].to_pylist()):
                ids = [np.concatenate([encode(text), end]) for text in texts]
                frames = [compress(x.tobytes()) for x in ids]
                keys = [part[c].slice(first, len(texts)) for c in ("doc_id", "tie")]
                numbers = [pa.array(list(map(len, x)), pa.int64()) for x in (ids, frames)]
                yield pa.RecordBatch.from_arrays([*keys, *numbers, pa.array(frames, pa.binary())], ["doc_id", "tie", "count", "size", "frame"])

    tie = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("tie")
    return docs.select(F.col("doc_id").cast("long"), tie, "text").mapInArrow(
        encoded, "doc_id long, tie long, count long, size long, frame binary"
    )


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id`` and ``text`` and write the store to the new folder ``path``.

    ``end_id`` closes every document.  NULL and empty texts are documents of
    that one id.  Documents without id come first; repeated ids follow each
    other, ordered by the CRC-32 of their texts.

    Texts are encoded where they are read.  Only the compressed frames are
    brought into order, in parts of about ``PART_BYTES``; an id that very many
    documents share is spread over several.
    """
    spark = docs.sparkSession
    content = train_dictionary(docs, vocabulary)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "hash string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for part in batches:
            sizes = part["size"].to_numpy()
            number = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), part.num_rows]
            for first, last in zip(edges, edges[1:], strict=False):
                here = part.slice(first, last - first).to_pydict()
                tokens, doc_ids = sum(here["count"]), here["doc_id"]
                row = {
                    "part": TaskContext.get().partitionId(), "start": start, "tokens": tokens, "hash": digest,
                    "first_id": next((i for i in doc_ids if i is not None), None), "last_id": doc_ids[-1], "doc_ids": doc_ids,
                    "sizes": here["size"], "counts": here["count"], "frames": b"".join(here["frame"]),
                }
                yield pa.RecordBatch.from_pylist([row], BLOCK_ARROW)
                start += tokens

    # Finding the borders of the parts reads the frames once more, so they are stored.
    frames = stored(_frames(docs, vocabulary, content, end_id), "token-frames")
    parts = -(-(frames.agg(F.sum("size")).first()[0] or 1) // PART_BYTES)
    frames.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie", "frame").mapInArrow(
        blocks, BLOCK_SCHEMA
    ).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()), ("hash", pa.string()),
    ("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64())), ("frames", pa.binary()),
])


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  With ``doc_ids``, only the blocks
    whose id range holds one of them are read, and only those documents are
    unpacked.
    """
    saved = spark.read.parquet(f"{path}/dictionary").first()
    digest, content = saved["hash"], bytes(saved["content"])
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(W.orderBy("part")) - F.col("part_tokens")
    places = parts.select("part", before.alias("before"))
    # Sent to every task unless there are very many parts, so the frames needn't be shuffled.
    if (blocks.agg(F.max("part")).first()[0] or 0) < MOST_SENT_PARTS:
        places = F.broadcast(places)
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        ranges = (F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in sorted(wanted))
        blocks = blocks.where(reduce(or_, ranges, F.lit(False)))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(content)).decompress
        for part in batches:
            for block in part.to_pylist():
                if block["hash"] != digest:
                    raise ValueError(f"block needs dictionary {block['hash']}, the store has {digest}")
                rows, start, at = [], block["start"], 0
                for doc_id, size, count in zip(block["doc_ids"], block["sizes"], block["counts"], strict=True):
                    if wanted is None or doc_id in wanted:
                        rows.append((doc_id, start, count, decompress(block["frames"][at : at + size])))
                    start, at = start + count, at + size
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "n_tokens", "ids"]
                )

    placed = blocks.join(places, "part")
    return placed.withColumn("start", F.col("start") + F.col("before")).select(
        "hash", "start", "doc_ids", "sizes", "counts", "frames"
    ).mapInArrow(unpacked, DOCUMENT_SCHEMA)


def stored_token_stream(spark: SparkSession, location: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and list where each lies in the stream."""
    path = new_workspace(spark, "token-store")
    write_tokens(table(spark, location, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
