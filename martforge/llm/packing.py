"""Pack documents into training sequences of a fixed number of tokens.

Harmonic packing: a piece between 1/(k+1) and 1/k of a sequence belongs to
class k, and k pieces of that class fill one sequence.  No search for a fitting
bin is needed, so every worker fills the sequences of its own documents while
it reads them, and nothing is shuffled.

A document is cut into whole sequences, then into halves, quarters and so on,
as long as no scrap is left.  These pieces fill their sequences exactly; only
the last piece of a document brings padding, at most 1/(k+1) of a sequence of
many small pieces.  What is left in the classes when a worker is done goes into
shared sequences, largest piece first.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import table
from martforge.llm.tokens import in_steps, text_encoder

CAPACITY = 1024
END_ID = 0
# A cut never leaves a piece shorter than this.
SHORTEST_PIECE = 32

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)

Piece = tuple[int | None, int, np.ndarray, int]


def piece_lengths(tokens: int, capacity: int) -> Iterator[int]:
    """Cut a document: whole sequences, then halves of halves while no scrap is left, then the rest."""
    part = capacity
    while part >= SHORTEST_PIECE:
        while tokens >= part and (tokens == part or tokens - part >= SHORTEST_PIECE):
            yield part
            tokens -= part
        if part % 2:
            break
        part //= 2
    while tokens > capacity:
        yield capacity
        tokens -= capacity
    if tokens:
        yield tokens


class Packer:
    """Fills the sequences of one worker."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.classes: dict[int, list[Piece]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; yield the pieces of every sequence that it completes."""
        start = 0
        for length in piece_lengths(len(ids), self.capacity):
            open_ = self.classes[self.capacity // length]
            open_.append((doc_id, start, ids[start : start + length], len(ids)))
            start += length
            if len(open_) == self.capacity // length:
                yield from self._sequence(open_)
                open_.clear()

    def rest(self) -> Iterator[tuple]:
        """Put the pieces of unfilled classes together, each into the fullest sequence with room."""
        left = sorted((p for open_ in self.classes.values() for p in open_), key=lambda p: -len(p[2]))
        bins: list[list[Piece]] = []
        room = np.empty(0, np.int64)
        for piece in left:
            fitting = np.where(room >= len(piece[2]), room, self.capacity + 1)
            best = int(fitting.argmin()) if len(room) else 0
            if not len(room) or fitting[best] > self.capacity:
                best, room = len(bins), np.append(room, self.capacity)
                bins.append([])
            bins[best].append(piece)
            room[best] -= len(piece[2])
        for pieces in bins:
            yield from self._sequence(pieces)

    def _sequence(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), tokens, self.sequence, offset
            offset += len(ids)
        self.sequence += 1


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with the sequence and the offset where each lies.

    ``vocabulary`` is the path of a byte-level vocabulary file; ``end_id``
    closes every document.  Per piece: ``doc_id``, ``start`` (tokens of its
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  A sequence holds at most
    ``capacity`` tokens without gaps.  NULL and empty texts are documents of
    one token.  NULL ids and repeated rows are packed like any other; an empty
    table gives no pieces.  A worker's sequences are numbered from its
    partition, so a task that runs again numbers them alike.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary).encode
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4")

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for part in batches:
            ids = part["doc_id"].to_pylist()
            for first, texts in in_steps(part["text"].to_pylist()):
                rows = []
                for doc_id, text in zip(ids[first:], texts, strict=False):
                    rows += packer.add(doc_id, np.concatenate([encode(text), end]))
                yield batch(rows)
        yield batch(list(packer.rest()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, location, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
