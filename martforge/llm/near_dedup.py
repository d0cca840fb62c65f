"""Near-duplicate documents by MinHash, verified step by step.

A document is the set of its word shingles, and two documents are linked if the
Jaccard similarity of their sets reaches a threshold.  Signatures are cut into
bands, and documents that agree in a band are candidates.  Verification is
sequential and Bayesian: the signatures of a pair are compared batch by batch,
and the pair is dropped as soon as, given the matches so far, the probability
that it reaches the threshold is below a chosen miss probability.  Survivors
are compared on their full sets, so every link is exact.

Groups of copies can be very large, and the pairs within them would grow with
the square.  Documents with equal sets are therefore one representative, and a
bucket is first compared with single leaders.  Once those links have merged it
into components, only pairs between different components are left; all of them
are tried, in blocks, so that no component misses a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import stored, table
from martforge.llm.shingles import mixed, shingle_sets
from martforge.llm.tokens import in_steps
from martforge.operators.components import connected_components

BAND_ROWS = 5
# Signature positions compared before the next look at the posterior.
BATCH = 20
# Probability of missing a pair at the threshold, by the bands and by the verification.
MISS = 1e-4
# Rounds in which the members of a bucket are compared with one leader, before all remaining pairs are.
LEADER_ROUNDS = 3

# For what the leaders leave open: positions per band, documents per block, and positions compared step by step.
SHORT_BAND, BLOCK, FINE_STEPS = 3, 512, (60, 240, 960)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_key binary, signature binary"


def bands_for(threshold: float, miss: float = MISS) -> int:
    """Bands needed so that a pair at the threshold shares none with at most probability ``miss``."""
    return ceil(log(miss) / log(1 - threshold**BAND_ROWS))


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest matches in ``compared`` positions with which a pair still has a chance of ``miss`` to be a link.

    Under a uniform prior, the posterior of reaching the threshold after m
    matches is the chance of at most m hits in one more throw than compared.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def _seeds(positions: int, first: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that make each signature position a hash function of its own."""
    numbers = np.arange(first, first + positions, dtype=np.uint64)
    return mixed(numbers), mixed(numbers + np.uint64(1 << 32)) | np.uint64(1)


def min_hashes(hashes: np.ndarray, starts: np.ndarray, seeds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Signature of each set: the smallest value of every hash function, as 32-bit numbers; zeros for an empty set."""
    signs = np.zeros((len(starts) - 1, len(seeds[0])), "<u4")
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        for k, (seed, factor) in enumerate(zip(*seeds, strict=True)):
            signs[full, k] = np.minimum.reduceat((hashes ^ seed) * factor, starts[:-1][full]) >> np.uint64(32)
    return signs


def signatures(docs: DataFrame, words: int, positions: int) -> DataFrame:
    """Number of shingles, a key of the whole set and the MinHash signature of every document."""
    seeds = _seeds(positions)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for first, texts in in_steps(part["text"].to_pylist()):
                hashes, starts = shingle_sets(texts, words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                signs = min_hashes(hashes, starts, seeds)
                keys = np.zeros((len(texts), 2), "<u8")
                if len(full):
                    at = starts[:-1][full]
                    keys[full, 0] = np.add.reduceat(hashes, at)
                    keys[full, 1] = np.add.reduceat(mixed(hashes + np.uint64(1)), at)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].slice(first, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array([k.tobytes() for k in keys], pa.binary()), pa.array([s.tobytes() for s in signs], pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def _likely(pairs: DataFrame, signs: DataFrame, threshold: float, positions: int, miss: float) -> DataFrame:
    """Pairs (``a``, ``b``) that survive the sequential comparison, with their share of ``matches``."""
    steps = [*range(BATCH, positions, BATCH), positions]
    needed = [(n, least_matches(n, threshold, miss / len(steps))) for n in steps]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            left, right = (
                np.frombuffer(b"".join(part[c].to_pylist()), "<u4").reshape(-1, positions) for c in ("sign_a", "sign_b")
            )
            going, matches, done = np.arange(part.num_rows), np.zeros(part.num_rows, np.int64), 0
            for upto, least in needed:
                matches[going] += (left[going, done:upto] == right[going, done:upto]).sum(axis=1)
                going, done = going[matches[going] >= least], upto
            kept = part.select(["a", "b"]).take(pa.array(going))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(matches[going])], ["a", "b", "matches"])

    one = signs.select(F.col("doc_id").alias("a"), F.col("signature").alias("sign_a"))
    two = signs.select(F.col("doc_id").alias("b"), F.col("signature").alias("sign_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "sign_a", "sign_b").mapInArrow(
        compare, "a long, b long, matches long"
    )


def _linked(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold; ``texts`` has the texts of all candidates."""
    hundredths = round(100 * threshold)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            texts = [t for pair in zip(part["text_a"].to_pylist(), part["text_b"].to_pylist(), strict=True) for t in pair]
            kept, done = [], 0
            for _, run in _even_steps(texts):
                hashes, at = shingle_sets(run, words)
                for i in range(0, len(run), 2):
                    one, two = hashes[at[i] : at[i + 1]], hashes[at[i + 1] : at[i + 2]]
                    common = len(np.intersect1d(one, two, assume_unique=True))
                    kept.append(100 * common >= hundredths * (len(one) + len(two) - common) and common > 0)
                done += len(run)
            yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")
    )


def _even_steps(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole pairs from a list in which the two texts of a pair follow each other."""
    run: list[str] = []
    for start, part in in_steps(texts):
        run += part
        if len(run) % 2 == 0:
            yield start, run
            run = []


def _links_across(members: DataFrame, texts: DataFrame, words: int, threshold: float, miss: float) -> DataFrame:
    """Links that join documents (``doc_id``, ``part``, ``signature``) of different components.

    These documents resemble each other, but mostly less than the threshold, so
    they get signatures long enough to tell.  Documents that agree in a short
    band meet in blocks of bounded size, and a block of a large band meets all
    others of it.  Pairs that survive are confirmed on their full sets where
    they meet, so a pair that is no link never leaves its task, and a block gives
    fewer links than it has documents.
    """
    bands = ceil(log(miss) / log(1 - threshold**SHORT_BAND))
    steps = [(n, least_matches(n, threshold, miss / len(FINE_STEPS))) for n in FINE_STEPS]
    seeds = _seeds(FINE_STEPS[-1], 5000)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for first, run in in_steps(part["text"].to_pylist()):
                hashes, starts = shingle_sets(run, words)
                signs = min_hashes(hashes, starts, seeds).astype(np.uint8)
                sets = [hashes[i:j].tobytes() for i, j in pairwise(starts)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].slice(first, len(run)), pa.array([s.tobytes() for s in signs], pa.binary()), pa.array(sets, pa.binary())],
                    ["doc_id", "fine", "shingles"],
                )

    width = 4 * SHORT_BAND
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(F.lit("short"), i, F.col("signature").substr(i * width + 1, F.lit(width))),
    )
    members = members.withColumn("keys", keys)
    keyed = members.select("doc_id", "part", F.posexplode("keys").alias("band", "key"))
    sizes = (
        keyed.groupBy("key").agg(F.count("*").alias("n"), (F.min("part") < F.max("part")).alias("open")).where("open")
        .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    fine = texts.join(members.select("doc_id").distinct(), "doc_id").select("doc_id", "text").mapInArrow(
        sign, "doc_id long, fine binary, shingles binary"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (
        keyed.join(sizes, "key").withColumn("own", own)
        .select("key", "band", "doc_id", "part", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            "band", "doc_id", "part", F.when(F.col("own") != F.col("other"), F.col("own")).otherwise(-1).alias("own"),
        )
    )
    signed = stored(fine.join(members.select("doc_id", "keys"), "doc_id"), "fine-signatures")
    placed = stored(cells, "blocks")
    bins = max(64, placed.count() // (4 * BLOCK))

    def compare(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["cell"].to_numpy(), kind="stable")
        cell, ids, part, own, band = (rows[c].to_numpy()[order] for c in ("cell", "doc_id", "part", "own", "band"))
        keys = np.array(rows["keys"].to_pylist()).reshape(len(order), -1)[order]
        signs = np.frombuffer(b"".join(rows["fine"].to_pylist()), np.uint8).reshape(len(order), -1)[order]
        sets = rows["shingles"]
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
        found = [np.empty((0, 2), np.int64)]
        for start, end in pairwise(edges):
            # Where two blocks meet, the pairs within each have a cell of their own.
            part_, own_ = part[start:end], own[start:end]
            meet = (part_[:, None] != part_) & ((own_[:, None] != own_) | (own_ == -1))
            one, two = np.nonzero(np.triu(meet, 1))
            one, two, matches, done = one + start, two + start, 0, 0
            for upto, least in steps:
                matches = matches + _equal(signs, one, two, done, upto)
                going, done = matches >= least, upto
                one, two, matches = one[going], two[going], matches[going]
            # A pair that agrees in several bands is looked at in the first of them.
            first = (keys[one] == keys[two]).argmax(axis=1) == band[one]
            one, two = one[first], two[first]
            if len(one):
                used, place = np.unique(np.concatenate([one, two]), return_inverse=True)
                full = [np.frombuffer(sets[int(order[i])].as_py(), np.uint64) for i in used]
                joined = joining_links(*place.reshape(2, -1), full, part[used], threshold)
                found.append(ids[used[np.array(joined, np.int64).reshape(-1, 2)]])
        links = np.concatenate(found)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    filled = placed.join(signed, "doc_id")
    return filled.groupBy(F.pmod("cell", F.lit(bins)).alias("bin")).applyInArrow(compare, "a long, b long")


def joining_links(
    one: np.ndarray, two: np.ndarray, sets: list[np.ndarray], parts: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Links among the pairs (``one``, ``two``) of ``sets`` that join two components each, and all that are needed.

    ``one`` is sorted.  Pairs whose components have been joined meanwhile are passed over.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(known), bool)
    parts, links = parts.copy(), []
    firsts = np.flatnonzero(np.diff(one, prepend=-1))
    for start, end in pairwise([*firsts.tolist(), len(one)]):
        doc, others = one[start], two[start:end]
        others = others[parts[others] != parts[doc]]
        own = numbers[bounds[doc] : bounds[doc + 1]]
        held[own] = True
        for other in others.tolist():
            if parts[other] != parts[doc]:
                common = np.count_nonzero(held[numbers[bounds[other] : bounds[other + 1]]])
                if 100 * common >= round(100 * threshold) * (sizes[doc] + sizes[other] - common):
                    links.append((int(doc), other))
                    parts[parts == parts[other]] = parts[doc]
        held[own] = False
    return links


def _equal(signs: np.ndarray, one: np.ndarray, two: np.ndarray, start: int, end: int) -> np.ndarray:
    """Equal positions of many pairs of signatures, some thousand pairs at a time."""
    parts = [np.empty(0, np.int64)]
    for i in range(0, len(one), 20_000):
        parts.append((signs[one[i : i + 20_000], start:end] == signs[two[i : i + 20_000], start:end]).sum(axis=1))
    return np.concatenate(parts)


def _placed(members: DataFrame, parts: DataFrame | None) -> DataFrame:
    """Members of buckets with the component they are in so far."""
    if parts is None:
        return members.withColumn("part", F.col("doc_id"))
    return members.join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("part")
    )


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, miss: float = MISS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links lead to, its own included.
    Documents without words (NULL, empty or blank texts) and without id are
    linked with nothing.  Rows that share an id are one document, linked with
    whatever any of its texts is.  An empty table gives an empty result.
    """
    bands = bands_for(threshold, miss)
    positions = bands * BAND_ROWS
    signed = stored(signatures(docs, words, positions), "signatures")
    usable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    signs = stored(usable.join(first, ["set_key", "doc_id"]).dropDuplicates(["set_key", "doc_id"]), "set-signatures")

    width = 4 * BAND_ROWS
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.col("signature").substr(i * width + 1, F.lit(width))),
    )
    banded = signs.select("doc_id", F.explode(band_keys).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(banded.join(shared, "bucket"), "buckets")
    # The texts of all candidates are fetched once, by a join that moves them at every size alike.
    candidates = members.select("doc_id").distinct().hint("merge")
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(candidates, "doc_id"), "candidate-texts")

    links = parts = None
    for turn in range(LEADER_ROUNDS):
        placed = _placed(members, parts)
        # Every bucket has its own leader, so a document meets several of its group in one round.
        order = F.struct(F.xxhash64(F.lit(turn), "bucket", "doc_id") if turn else F.lit(0), "doc_id", "part")
        leaders = (
            placed.groupBy("bucket").agg(F.min(order).alias("lead"), (F.min("part") < F.max("part")).alias("open"))
            .where("open").select("bucket", F.col("lead.doc_id").alias("b"), F.col("lead.part").alias("part_b"))
        )
        led = placed.join(leaders, "bucket").where("part <> part_b").select(F.col("doc_id").alias("a"), "b").distinct()
        best = (
            _likely(led, signs, threshold, positions, miss)
            .groupBy("a").agg(F.max(F.struct("matches", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
        )
        new = stored(_linked(best, texts, words, threshold), "links")
        links = new if links is None else links.union(new)
        parts = connected_components(links)

    # Then all pairs of documents that share a bucket with another component.
    placed = stored(_placed(members, parts), "placed")
    open_ = placed.groupBy("bucket").agg((F.min("part") < F.max("part")).alias("open")).where("open").select("bucket")
    apart = placed.join(open_, "bucket").select("doc_id", "part").distinct()
    apart = stored(apart.join(signs.select("doc_id", "signature"), "doc_id"), "documents-apart")
    parts = connected_components(links.union(stored(_links_across(apart, texts, words, threshold, miss), "links-across")))

    # Back from representatives to all documents; copies of one set share its component.
    keyed = signs.join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    return signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(
        keyed, "set_key", "left"
    ).select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of every group of near duplicates: the one with the smallest id."""
    extra = near_duplicates(docs, words, threshold).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(extra, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of words."""
    groups = near_duplicates(table(spark, location, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
