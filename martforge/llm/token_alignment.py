"""Which tokens of two vocabularies stand for the same bytes of a text.

Both vocabularies cut a text into tokens that cover it without gaps.  All tokens
are sorted by where they start; as long as a start lies before the farthest end
so far, its token belongs to the same group.  Within a group, every token is
linked with those of the other vocabulary that share a byte with it.

How often two ids are linked over the whole corpus tells which translation of an
id is the usual one.  Documents are aligned in batches, and every batch has a
dictionary of its links, so the corpus-wide counts are looked up once per batch
and link instead of once per document and link.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import stored, table
from martforge.llm.token_counts import MARK
from martforge.llm.tokens import LONG_BLANK, in_steps, text_encoder

ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "batch long, links array<int>, times array<int>, pairs array<long>, pair_docs array<int>"
)


class ByteVocabulary:
    """Ids of a byte-level vocabulary file and the bytes of each; special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.path, self.encoding = path, text_encoder(path).encoding
        entries = {self.encoding.encode_single_token(entry): entry for entry in self.encoding.token_byte_values()}
        self.bytes_of = [entries.get(i, b"") for i in range(max(entries) + 1)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._long(text) if len(text) >= 100_000 and LONG_BLANK.search(text) else self.encoding.encode_ordinary(text)
                for text in texts]

    def _long(self, text: str) -> list[int]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids


class PieceVocabulary:
    """Ids of a sentencepiece model file and the bytes of each; it puts a space before every text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        ids = range(self.processor.get_piece_size())
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace(MARK, " ").encode()
            for i, piece in zip(ids, map(self.processor.id_to_piece, ids), strict=True)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def vocabularies(path_a: str, path_b: str) -> tuple[ByteVocabulary, PieceVocabulary, np.ndarray, np.ndarray, list[str]]:
    """The worker's vocabularies, the lengths of their entries in bytes, and every id as text before each separator."""
    a, b = ByteVocabulary(path_a), PieceVocabulary(path_b)
    lengths = [np.array([len(t) for t in v.bytes_of], np.int64) for v in (a, b)]
    most = max(len(a.bytes_of), len(b.bytes_of))
    return a, b, *lengths, [f"{i}{mark}" for i in range(most) for mark in (",", "|", ";")]


def token_groups(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all tokens by start, and the number of each one's group in that order."""
    order = np.lexsort((side, starts))
    farthest = np.maximum.accumulate(ends[order])
    new = np.zeros(len(order), np.int64)
    new[1:] = starts[order][1:] >= farthest[:-1]
    return order, np.cumsum(new)


def overlaps(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (position in a, position in b) of tokens that share a byte."""
    low = np.searchsorted(end_b, start_a, "right")
    count = np.searchsorted(start_b, end_a, "left") - low
    one = np.repeat(np.arange(len(start_a)), count)
    return one, low[one] + np.arange(len(one)) - (np.cumsum(count) - count)[one]


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, kind))


def _aligned(texts: list[str], batch: int, path_a: str, path_b: str) -> list[pa.Array]:
    """The columns of ``ALIGNED_SCHEMA`` after ``doc_id`` for one batch of texts."""
    a, b, length_a, length_b, names = vocabularies(path_a, path_b)
    ids_a, ids_b = a.encode([" " + t if t else "" for t in texts]), b.encode(texts)
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(v.bytes_of.__getitem__, ids[i])) != whole for v, ids in ((a, ids_a), (b, ids_b))):
            ids_a[i], ids_b[i] = [], []
    n = len(texts)
    n_a, n_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
    flat_a, flat_b = (np.array([i for own in ids for i in own], np.int64) for ids in (ids_a, ids_b))
    end_a, end_b = np.cumsum(length_a[flat_a]), np.cumsum(length_b[flat_b])
    start_a, start_b = end_a - length_a[flat_a], end_b - length_b[flat_b]
    doc_a, doc_b = np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)

    # Both vocabularies cover the same bytes of every text, so no group reaches over the end of one.
    side = np.repeat([0, 1], [len(flat_a), len(flat_b)])
    order, group = token_groups(np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b]), side)
    doc = np.concatenate([doc_a, doc_b])[order]
    n_groups = np.bincount(doc[np.diff(group, prepend=-1) > 0], minlength=n)
    # As text: a's ids of a group come before b's.
    inner = np.lexsort((side[order], group))
    group, side = group[inner], side[order][inner]
    mark = np.full(len(group), 2)
    mark[:-1][group[1:] == group[:-1]] = 1
    mark[:-1][(group[1:] == group[:-1]) & (side[1:] == side[:-1])] = 0
    written = list(map(names.__getitem__, (np.concatenate([flat_a, flat_b])[order][inner] * 3 + mark).tolist()))
    bounds = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    groups = ["".join(written[i:j])[:-1] for i, j in zip(bounds, bounds[1:], strict=False)]

    one, two = overlaps(start_a, end_a, start_b, end_b)
    pairs, link = np.unique(flat_a[one] << 32 | flat_b[two], return_inverse=True)
    held, times = np.unique(doc_a[one] * max(len(pairs), 1) + link, return_counts=True)
    owner, link = np.divmod(held, max(len(pairs), 1))
    first = np.zeros(n, np.int64)
    first[0] = len(pairs)
    return [
        *(pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups, np.bincount(doc_a[one], minlength=n))),
        pa.array(groups, pa.string()), pa.array(np.full(n, batch), pa.int64()),
        _lists(link, np.bincount(owner, minlength=n), pa.int32()), _lists(times, np.bincount(owner, minlength=n), pa.int32()),
        _lists(pairs, first, pa.int64()), _lists(np.bincount(link, minlength=len(pairs)), first, pa.int32()),
    ]


def align_tokens(docs: DataFrame, vocabulary_a: str, vocabulary_b: str) -> DataFrame:
    """Align the tokens of a byte-level (a) and a sentencepiece (b) vocabulary file over every text.

    Both see the text with a space before it.  Per row of ``docs``: ``doc_id``,
    the number of tokens, groups and links, and ``groups`` as text: ids of a,
    a bar, ids of b, a semicolon between groups.  Texts that are NULL or empty,
    or that a vocabulary doesn't give back byte by byte, have no tokens.  NULL
    ids and repeated rows are aligned like any other; other columns are
    ignored, and an empty table gives no rows.

    The remaining columns hold the links for ``link_support``: rows of one
    ``batch`` share the dictionary ``pairs`` (a * 2**32 + b) of its first row,
    with the number of rows that hold each; ``links`` are places in it, and
    ``times`` says how often a row has each.
    """

    names = [field.split()[0] for field in ALIGNED_SCHEMA.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        for part in batches:
            for first, texts in in_steps(part["text"].to_pylist()):
                columns = _aligned(texts, batch, vocabulary_a, vocabulary_b)
                yield pa.RecordBatch.from_arrays([part["doc_id"].slice(first, len(texts)), *columns], names)
                batch += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the number of rows that hold it (``held``), and whether its id of a has no pair held more often (``best``)."""
    entries = aligned.select(F.inline(F.arrays_zip("pairs", "pair_docs"))).toDF("pair", "docs")
    counts = stored(entries.groupBy("pair").agg(F.sum("docs").alias("held")), "link-counts")
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("held").alias("most"))
    return counts.join(most, "a").select("pair", "held", (F.col("held") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """How usual the links of every row are: ``n_best`` and ``count_sum`` beside the columns before ``batch``.

    ``aligned`` is a stored result of ``align_tokens``; its ``groups`` may be
    left out or replaced.  A link counts as often as it occurs: ``count_sum``
    adds up in how many rows its pair is held, ``n_best`` counts links whose
    pair is the most held one of its id of a, ties included.
    """
    entries = aligned.where(F.size("pairs") > 0).select(F.col("batch").alias("of"), F.posexplode("pairs").alias("link", "pair"))
    looked_up = entries.join(link_counts(aligned), "pair").select("of", "link", "held", "best")
    kept = aligned.columns[: aligned.columns.index("batch")]
    rows = aligned.select(*kept, "batch", "links", "times")

    def add_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        place = counts["link"].to_numpy()
        held, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        held[place], best[place] = counts["held"].to_numpy(), counts["best"].to_numpy()
        links = rows["links"].combine_chunks()
        at = links.flatten().to_numpy()
        times = rows["times"].combine_chunks().flatten().to_numpy()
        bounds = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
        sums = (np.diff(np.concatenate([[0], np.cumsum(times * c[at])])[bounds]) for c in (best, held))
        return pa.table([*(rows[c] for c in kept), *(pa.array(s, pa.int64()) for s in sums)], [*kept, "n_best", "count_sum"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema), "n_best long", "count_sum long"])
    return rows.groupBy("batch").cogroup(looked_up.groupBy("of")).applyInArrow(add_up, schema)


def aligned_vocabularies(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        table(spark, location, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    columns = [digest if c == "groups" else F.col(c) for c in aligned.columns]
    return link_support(stored(aligned.select(*columns), "alignments")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
