"""Exact duplicates, found against an index of all texts seen before.

A growing corpus meets the same texts again in every new crawl.  The index of
earlier texts is a minimal perfect hash over their distinct digests: each
digest has one slot, which holds the full digest and the document that stays.
A new text costs one slot look-up and one comparison of digest bytes; texts
the index does not hold are grouped among themselves.

The index is a table with one row per range of digests, built and looked up in
parallel.  Digests are uniform, so the rows stay equally small, however often
a text repeats: copies are counted before anything is shuffled by digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import BLANK, stored, table

DIGEST_BYTES = 32
# Digests per row of the index; a power of two of rows is used.
SLOTS_PER_SHARD = 4096
# Stands for a NULL id inside the index.
NO_ID = -(2**63)

INDEX_SCHEMA = "shard int, levels array<binary>, digests binary, keepers array<long>, copies array<long>"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space as one space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{BLANK}]+", " "), 256))


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest would go in the bit table of one level."""
    return ((words[:, 0] ^ (words[:, 2] * np.uint64(2 * level + 1))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash: n distinct digests map to the slots 0 to n - 1.

    Level by level, every digest that is alone at its place in a bit table is
    settled there; those that collide go on to the next, smaller table.  A slot
    number is the count of set bits before the digest's own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.starts = np.cumsum([0] + [int(bits.sum()) for bits in levels])
        self.ranks = [np.cumsum(bits) - bits for bits in levels]

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        levels = []
        while len(words):
            size = 2 * len(words) + 1
            places = _positions(words, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone.astype(np.int64))
            words = words[~alone[places]]
        return cls(levels)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """Slot per digest; digests the hash was not built on get an arbitrary slot or -1."""
        found, open_ = np.full(len(words), -1, np.int64), np.arange(len(words))
        for level, bits in enumerate(self.levels):
            places = _positions(words[open_], level, len(bits))
            hit = bits[places] == 1
            found[open_[hit]] = self.starts[level] + self.ranks[level][places[hit]]
            open_ = open_[~hit]
        return found

    def packed(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits.astype(np.uint8)).tobytes() for bits in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        sizes = [int.from_bytes(x[:8], "little") for x in levels]
        return cls([
            np.unpackbits(np.frombuffer(x, np.uint8, offset=8), count=n).astype(np.int64)
            for n, x in zip(sizes, levels, strict=True)
        ])


def _words(column: pa.ChunkedArray) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, DIGEST_BYTES // 8)


def _build_shard(rows: pa.Table) -> pa.Table:
    words = _words(rows["digest"])
    hashed = PerfectHash.build(words)
    order = np.argsort(hashed.slots(words))
    return pa.table({
        "shard": pa.array([rows["shard"][0].as_py()], pa.int32()),
        "levels": pa.array([hashed.packed()], pa.list_(pa.binary())),
        "digests": pa.array([words[order].tobytes()], pa.binary()),
        "keepers": pa.array([rows["doc_id"].to_numpy()[order]], pa.list_(pa.int64())),
        "copies": pa.array([rows["copies"].to_numpy()[order]], pa.list_(pa.int64())),
    })


def _look_up(index: pa.Table, batch: pa.Table) -> pa.Table:
    """All groups of one shard: known texts with their new copies added, then the new texts."""
    digests, keepers, copies = np.empty((0, 4), "<u8"), np.empty(0, np.int64), np.empty(0, np.int64)
    new = np.arange(batch.num_rows)
    words = _words(batch["digest"]) if batch.num_rows else digests
    if index.num_rows:
        digests = np.frombuffer(index["digests"][0].as_py(), "<u8").reshape(-1, 4)
        keepers, copies = (np.array(index[c][0].as_py(), np.int64) for c in ("keepers", "copies"))
        slots = PerfectHash.unpacked(index["levels"][0].as_py()).slots(words)
        known = (slots >= 0) & (digests[slots] == words).all(axis=1)
        copies[slots[known]] += batch["copies"].to_numpy()[known]
        new = new[~known]
    if len(new):
        digests = np.concatenate([digests, words[new]])
        keepers = np.concatenate([keepers, batch["doc_id"].to_numpy()[new]])
        copies = np.concatenate([copies, batch["copies"].to_numpy()[new]])
    flat = pa.py_buffer(np.ascontiguousarray(digests).tobytes())
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST_BYTES), len(digests), [None, flat])
    return pa.table({"digest": fixed.cast(pa.binary()), "keep_id": keepers, "group_size": copies})


def _distinct_texts(rows: DataFrame, shards: int) -> DataFrame:
    """One row per digest: the smallest id, the number of rows, and the index row it belongs to."""
    head = F.conv(F.hex(F.substring("digest", 29, 4)), 16, 10).cast("long")
    return (
        rows.groupBy("digest")
        .agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("shard", (head % shards).cast("int"))
    )


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The index of ``history``, which has ``doc_id`` and ``digest``; the smallest id of a text stays.

    An empty history gives an empty index.  Store the result to look up later batches.
    """
    return _distinct_texts(history, shards).groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA)


def match_batch(index: DataFrame, batch: DataFrame, shards: int) -> DataFrame:
    """Groups of equal texts over the index and a new ``batch`` of ``doc_id`` and ``digest``.

    One row per distinct digest: ``keep_id``, the document that stays (the
    indexed one where there is one, else the smallest new id; NULL if all ids
    are NULL), and ``group_size``.  ``shards`` is what the index was built with.
    """
    groups = (
        index.groupBy("shard")
        .cogroup(_distinct_texts(batch, shards).groupBy("shard"))
        .applyInArrow(_look_up, GROUP_SCHEMA)
    )
    return groups.withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts in ``docs`` (``doc_id`` and ``digest``), one row per distinct digest.

    The older half by id is indexed and the newer half looked up, as if it were
    the next crawl.  An older id is always smaller, so the smallest id of every
    text stays.  Rows without id count as newest.
    """
    count, middle = docs.agg(F.count("*"), F.percentile_approx("doc_id", 0.5)).first()
    shards = 1 << max(6, (count // SLOTS_PER_SHARD).bit_length())
    older = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("long"), F.lit(False))
    index = stored(build_index(docs.where(older), shards), "text-index")
    return match_batch(index, docs.where(~older), shards)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier document has, white space aside.

    NULL and empty texts are equal.  Rows that repeat the id as well as the
    text all stay or go together, since nothing tells them apart; so do the
    rows of a text that has no id at all.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    kept = mark_duplicates(stored(digests, "text-digests")).select(F.col("digest").alias("_digest"), "keep_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (
        rows.join(kept, text_digest(F.col("doc.text")) == F.col("_digest"))
        .where(F.col("doc.doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc.*")
    )


def duplicate_texts(spark: SparkSession, location: str) -> DataFrame:
    """For every document the one that stays of those with its text, and how many there are."""
    docs = table(spark, location, "documents").select("doc_id", text_digest(F.col("text")).alias("digest"))
    rows = stored(docs, "text-digests")
    return rows.join(mark_duplicates(rows), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
