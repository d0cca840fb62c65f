"""Remove passages that occur more than once, in one document or across documents.

A byte is part of a repeated passage if a string of ``length`` bytes over it
also starts somewhere else.  The question is answered with suffix order: in the
array of suffixes sorted by their first ``length`` bytes, with equal ones in
text order, the neighbours of a suffix in its run of equals are the previous
and the next smaller positions of the longest-previous-factor method.  Its
longest previous factor reaches ``length`` exactly if the neighbour before it
is in the same run.  Later copies can go and the first stay, or all of them go.

Sorting every suffix of a corpus would multiply its size.  Two steps leave only
those that can matter:

* Each window of ``length`` bytes is named after the smallest hash of the short
  strings in it.  Equal windows have equal names, and neighbouring windows
  mostly share one, so a text falls into a few segments per window length.  A
  name that occurs once in the corpus holds no repeat.
* Segments that are equal as a whole are counted, not sorted.

What remains are the segments at the borders of repeated passages.  They are
dealt by name, and each task sorts the suffixes of its own.  A name with very
many different segments, such as a common sentence in ever new surroundings,
would be one unbounded task; the windows of these are grouped by their hash,
which any number of tasks can share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import stored, table
from martforge.llm.shingles import mixed, powers_of

LENGTH = 200
# Bytes of the short strings that name a window.
GRAM = 16
# Bytes taken apart at a time; longer texts are cut into overlapping blocks.
STEP = 2_000_000
# Segments that one task sorts together on average, and different segments of one name beyond which its windows are
# grouped by hash instead: some 5 MB of text, which take about 300 MB to sort.
BIN_SEGMENTS, MOST_SEGMENTS = 1024, 16_384
BASE = 0xD6E8FEB86659FD93

SEGMENT_SCHEMA = "row long, start long, windows int, name long, content long"
BYTES_SCHEMA = "name long, content long, copies long, row long, start long, windows int, busy boolean, data binary"
SPANS = "array<struct<a:int,b:int>>"


def _blocks(rows: list[int], texts: Iterable[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Runs of about ``STEP`` bytes as (row, offset, bytes); the blocks of a long text overlap by a window less one."""
    run, size = [], 0
    for row, text in zip(rows, texts, strict=True):
        for at in range(0, max(1, len(text) - length + 1), STEP):
            run.append((row, at, text[at : at + STEP + length - 1]))
            size += len(run[-1][2])
            if size >= STEP:
                yield run
                run, size = [], 0
    if run:
        yield run


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in every window of ``width`` values, by doubling the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def cut_segments(blocks: list[tuple[int, int, bytes]], length: int) -> dict[str, np.ndarray]:
    """Runs of windows that share a name: row, first start, number of windows, name, and hash of all their bytes."""
    data = np.frombuffer(b"".join(b for _, _, b in blocks), np.uint8)
    sizes = np.array([len(b) for _, _, b in blocks])
    ends = np.cumsum(sizes)
    columns = ("row", "start", "windows", "name", "content")
    if len(data) < length:
        return dict.fromkeys(columns, np.empty(0, np.int64))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data) + 1,), "<u8", padded.tobytes(), strides=(1,))
    grams = mixed(words[: len(data) - GRAM + 1] * np.uint64(BASE) + mixed(words[8 : len(data) - GRAM + 9]))
    names = _window_minimum(grams, length - GRAM + 1)

    # A window must not reach over the end of its block.
    start_of = np.repeat(ends - sizes, np.maximum(sizes - length + 1, 0))
    within = np.arange(len(start_of)) - np.repeat(
        np.cumsum(np.maximum(sizes - length + 1, 0)) - np.maximum(sizes - length + 1, 0), np.maximum(sizes - length + 1, 0)
    )
    windows = start_of + within
    if not len(windows):
        return dict.fromkeys(columns, np.empty(0, np.int64))
    named = names[windows]
    new = np.ones(len(windows), bool)
    # A name is tied to one place: where that place is left behind, the next equal hash starts a new segment.
    new[1:] = (named[1:] != named[:-1]) | (within[1:] == 0) | (grams[windows[1:] - 1] == named[1:])
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(windows))
    at = windows[first]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        mixed(data.astype(np.uint64) + np.uint64(1)) * powers_of(BASE, len(data)), dtype=np.uint64)])
    inverse = powers_of(pow(BASE, -1, 1 << 64), len(data) + 1)
    content = mixed((sums[at + count + length - 1] - sums[at]) * inverse[at] + count.astype(np.uint64))
    block = np.searchsorted(ends, at, side="right")
    return {
        "row": np.array([r for r, _, _ in blocks], np.int64)[block],
        "start": at - (ends - sizes)[block] + np.array([o for _, o, _ in blocks], np.int64)[block],
        "windows": count,
        "name": named[first].view(np.int64),
        "content": content.view(np.int64),
    }


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes; equal ones share a rank.

    Built by prefix doubling: ranks by short beginnings make up the keys for longer ones.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.ndarray((len(data),), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    if length < 8:
        keys >>= np.uint64(8 * (8 - length))
    done, bits = min(8, length), len(data).bit_length()
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(len(data), np.uint64)
        ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        if done >= length:
            return ranks
        # As many ranks as fit into 64 bits, each of the text after the one before it.
        keys, reach = ranks, done
        for _ in range(64 // bits - 1):
            step = min(reach, length - done)
            following = np.zeros(len(data), np.uint64)
            following[: max(0, len(data) - step)] = ranks[step:]
            keys = (keys << np.uint64(bits)) | following
            reach = step + done
            if reach >= length:
                break
        done = reach


def _as_spans(flags: np.ndarray) -> list[dict[str, int]]:
    """Runs of set flags as half-open ranges."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"a": int(a), "b": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _sort_segments(length: int, keep_first: bool):
    def repeated(rows: pa.Table) -> pa.Table:
        """Windows of each segment's first copy that are to go, from the suffix order of all segments of the bin."""
        rows = rows.sort_by([("row", "ascending"), ("start", "ascending")])
        parts = rows["data"].to_pylist()
        windows = rows["windows"].to_numpy().astype(np.int64)
        ends = np.cumsum(list(map(len, parts)))
        ranks = suffix_ranks(np.frombuffer(b"".join(parts), np.uint8), length)
        owner = np.repeat(np.arange(len(parts)), windows)
        within = np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
        ranks = ranks[(ends - list(map(len, parts)))[owner] + within]
        # Segments are in text order, so a stable sort leaves equal suffixes in text order too.
        order = np.argsort(ranks, kind="stable")
        equal = ranks[order][1:] == ranks[order][:-1]
        gone = np.zeros(len(order), bool)
        gone[order[1:]] = equal
        if not keep_first:
            gone[order[:-1]] |= equal
            gone |= (rows["copies"].to_numpy() > 1)[owner]
        spans = [_as_spans(x) for x in np.split(gone, np.cumsum(windows)[:-1])]
        return pa.table({
            "name": rows["name"], "content": rows["content"],
            "spans": pa.array(spans, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))),
        })

    return repeated


def _window_hashes(length: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per window of a segment, with the hash of its bytes."""
        inverse, powers = powers_of(pow(BASE, -1, 1 << 64), 4 * length), powers_of(BASE, 4 * length)
        for part in batches:
            for i in range(0, part.num_rows, 2000):
                rows = part.slice(i, 2000)
                found = []
                for data in rows["data"].to_pylist():
                    values = mixed(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * powers[: len(data)]
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                    found.append(mixed((sums[length:] - sums[:-length]) * inverse[: len(data) - length + 1]).view(np.int64))
                owner = np.repeat(np.arange(rows.num_rows), list(map(len, found)))
                taken = rows.select(["name", "content", "copies", "row", "start"]).take(pa.array(owner))
                at = np.concatenate([np.arange(len(x)) for x in found]) if found else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(at.astype(np.int32)), pa.array(np.concatenate(found) if found else at)],
                    ["name", "content", "copies", "row", "start", "at", "window"],
                )

    return hashed


def _packed(docs: DataFrame) -> DataFrame:
    """Every text with a row number, compressed for its way between tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for part in batches:
            texts = [compress(t or b"") for t in part["data"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], pa.array(texts, pa.binary())], ["row", "doc_id", "packed"])

    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data")
    ).mapInArrow(pack, "row long, doc_id long, packed binary")


def _segments(packed: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for part in batches:
            for run in _blocks(part["row"].to_pylist(), map(unpack, part["packed"].to_pylist()), length):
                columns = cut_segments(run, length)
                columns["windows"] = columns["windows"].astype(np.int32)
                yield pa.RecordBatch.from_pydict(columns)

    return packed.select("row", "packed").mapInArrow(cut, SEGMENT_SCHEMA)


def _first_copies(length: int):
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the segments listed for each text."""
        unpack = zstandard.ZstdDecompressor().decompress
        names = ["name", "content", "copies", "row", "start", "windows", "busy"]
        for part in batches:
            segments = part["wanted"].flatten()
            columns = dict(zip(names, segments.flatten(), strict=True))
            owners = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["wanted"]).to_numpy())
            data, text, last = [], b"", -1
            for owner, at, n in zip(owners.tolist(), columns["start"].to_pylist(), columns["windows"].to_pylist(), strict=True):
                if owner != last:
                    text, last = unpack(part["packed"][owner].as_py()), owner
                data.append(text[at : at + n + length - 1])
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(data, pa.binary())], [*names, "data"])

    return take


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Ranges that overlap or touch joined to one."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], True)].tolist(), strict=True))


def _cut_out(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every text without the bytes under its repeated windows."""
        unpack = zstandard.ZstdDecompressor().decompress
        for part in batches:
            flat = part["spans"].flatten().flatten()
            starts, ends = flat[0].to_numpy(), flat[1].to_numpy() + length - 1
            upto = np.cumsum(pc.list_value_length(part["spans"]).fill_null(0).to_numpy()).tolist()
            sizes, kept, removed = [], [], []
            for packed, first, last in zip(part["packed"].to_pylist(), [0, *upto], upto, strict=False):
                text = unpack(packed)
                spans = _merged(starts[first:last], ends[first:last])
                edges = [0, *(x for span in spans for x in span), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"a": a, "b": b} for a, b in spans])
            columns = zip((sizes, kept, removed), CLEANED.types[1:], strict=True)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(c, t) for c, t in columns)], schema=CLEANED)

    return cut


CLEANED = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
    ("removed", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))),
])


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the bytes of repeated passages.

    One row per document: ``doc_id``, ``n_bytes`` of the whole text, ``kept``
    (the remaining bytes joined) and ``removed`` (the maximal ranges cut out).
    With ``keep_first`` the first occurrence of every passage, in the order of
    the rows, stays; without it every occurrence goes.  Passages are judged on
    the texts as given, overlapping ones count, and none reaches over the end
    of a document.  NULL counts as empty; texts shorter than ``length`` stay
    whole.  Repeated rows and NULL ids are documents of their own.
    """
    if not GRAM <= length < 2**16:
        raise ValueError(f"length must be at least {GRAM} bytes and under 65536")
    # The row numbers depend on how Spark splits the files, so they are given once and stored.
    packed = stored(_packed(docs), "packed-texts")
    segments = stored(_segments(packed, length), "segments")
    # Stored apart, so Spark can split the segments of a very common name in the join.
    names = stored(
        segments.groupBy("name")
        .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1").drop("n"),
        "shared-names",
    )
    shared = stored(segments.join(names, "name"), "shared-segments")
    classes = stored(
        shared.groupBy("name", "content", "differ")
        .agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows")).alias("first"))
        .select("name", "content", "differ", "copies", "first.*"),
        "segment-classes",
    )
    border = classes.where("differ")
    busy = border.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") > MOST_SEGMENTS).select("name", F.lit(True).alias("busy"))
    wanted = (
        border.join(busy, "name", "left").withColumn("busy", F.coalesce("busy", F.lit(False)))
        .groupBy("row").agg(F.collect_list(F.struct("name", "content", "copies", "row", "start", "windows", "busy")).alias("wanted"))
    )
    first_copies = stored(
        packed.join(wanted, "row").select("packed", "wanted").mapInArrow(_first_copies(length), BYTES_SCHEMA), "border-segments"
    )

    calm = first_copies.where("NOT busy")
    bins = max(64, -(-calm.count() // BIN_SEGMENTS))
    sorted_out = calm.groupBy(F.pmod("name", F.lit(bins)).alias("bin")).applyInArrow(
        _sort_segments(length, keep_first), f"name long, content long, spans {SPANS}"
    )
    every = first_copies.where("busy").mapInArrow(
        _window_hashes(length), "name long, content long, copies long, row long, start long, at int, window long"
    )
    place = F.struct("row", (F.col("start") + F.col("at")).alias("position"))
    groups = every.groupBy("name", "window").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    gone = place != F.col("first") if keep_first else F.lit(True)
    grouped = (
        every.join(groups, ["name", "window"]).where(gone).groupBy("name", "content")
        .agg(F.collect_list(F.struct(F.col("at").alias("a"), (F.col("at") + 1).alias("b"))).alias("spans"))
    )
    found = stored(sorted_out.unionByName(grouped), "repeated-windows")

    # The first copy of a segment loses what was found; the others lose all of it.
    whole: Column = F.array(F.struct(F.lit(0).alias("a"), F.col("s.windows").alias("b")))
    is_first = (F.col("s.row") == F.col("c.row")) & (F.col("s.start") == F.col("c.start"))
    kept_whole = is_first & F.lit(True) if keep_first else is_first & (F.col("copies") == 1)
    # Stored apart like the names, so that a passage with very many copies is split in the join.
    known = stored(
        classes.join(found, ["name", "content"], "left").select("name", "content", "copies", "row", "start", "spans"), "segment-spans"
    )
    spans = (
        shared.alias("s").join(known.alias("c"), ["name", "content"])
        .select(F.col("s.row").alias("row"), F.col("s.start").alias("start"), F.explode(F.when(kept_whole, F.col("spans")).otherwise(whole)).alias("span"))
        .groupBy("row")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("span.a")).alias("a"), (F.col("start") + F.col("span.b")).alias("b"))).alias("spans"))
    )
    return packed.join(spans, "row", "left").select("doc_id", "packed", "spans").mapInArrow(
        _cut_out(length), "doc_id long, n_bytes long, kept binary, removed array<struct<a:long,b:long>>"
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document is left when all passages of 200 repeated bytes are cut out."""
    cleaned = remove_repeats(table(spark, location, "documents"), LENGTH, keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
