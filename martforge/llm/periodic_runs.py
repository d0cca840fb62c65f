"""Stretches of words that repeat with a period: stuck generators, boilerplate lists, copied lines.

A run is a stretch whose words repeat with a smallest period q, three times or
more, and that no neighbouring word extends.  Documents are searched at doubling
scales.  At the scale of B words, every run whose period lies between B and 2B
holds an aligned block of B words that occurs again one period later.  All
places of the window after a block are compared with it at once, by a
convolution: the sum of squared differences is zero where the block occurs.
The sums are exact integers modulo a prime, by number-theoretic transforms.
Each such distance is a seed that is extended to both sides.

Words become numbers spread over the prime's range, so a sum is hardly ever zero
by chance; every run is compared word by word before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.shingles import BASE, mixed, powers_of
from martforge.llm.tokens import in_steps

# A prime of 31 bits with roots of unity for transforms of up to 2**27 numbers, and a generator of its residues.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
# Shortest run in words, and the fewest periods that it holds.
SHORTEST, PERIODS = 24, 3
# Words of the smallest blocks; a run of 24 words holds one for every period below 16.
FIRST_BLOCK = 8
# Numbers that are transformed at a time.
STEP = 1 << 20

RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

_P = np.uint64(PRIME)


def _reduced(x: np.ndarray) -> np.ndarray:
    """Modulo the prime; dividing by a constant is faster than the remainder."""
    return x - x // _P * _P


def _roots(order: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // order, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < order // 2:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers[:, None]


def transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every column, in bit-reversed order; the length is a power of two."""
    n, m = columns.shape
    result, half = columns.copy(), n // 2
    while half:
        pairs = result.reshape(-1, 2, half, m)
        total, difference = pairs[:, 0] + pairs[:, 1], pairs[:, 0] + (_P - pairs[:, 1])
        pairs[:, 0] = _reduced(total)
        pairs[:, 1] = _reduced(difference * _roots(2 * half, inverse=False))
        half //= 2
    return result


def inverse_transform(columns: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    n, m = columns.shape
    result, half = columns.copy(), 1
    while half < n:
        pairs = result.reshape(-1, 2, half, m)
        turned = _reduced(pairs[:, 1] * _roots(2 * half, inverse=True))
        pairs[:, 1] = _reduced(pairs[:, 0] + (_P - turned))
        pairs[:, 0] = _reduced(pairs[:, 0] + turned)
        half *= 2
    return _reduced(result * np.uint64(pow(n, -1, PRIME)))


class RunFinder:
    """Finds the runs in a sequence of word numbers."""

    def __init__(self, words: np.ndarray):
        self.words, self.n = words, len(words)
        self.values = _reduced(mixed(words.astype(np.uint64) + np.uint64(1)))
        self.powers = powers_of(BASE, self.n + 1)
        # Prefix sums that compare any two stretches of words in one step.
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.values) * self.powers[:-1], dtype=np.uint64)])
        # Words until the same word comes next; a word that never does has a distance beyond the end.
        order = np.argsort(words, kind="stable")
        self.next = np.full(self.n, self.n, np.int64)
        again = words[order[1:]] == words[order[:-1]]
        self.next[order[:-1][again]] = (order[1:] - order[:-1])[again]

    def find(self, longest: int) -> np.ndarray:
        """Rows (start, end, period) of all runs of at most ``longest`` words, by start and period."""
        runs, block = np.empty((0, 3), np.int64), FIRST_BLOCK
        while block * PERIODS <= max(longest, PERIODS * FIRST_BLOCK) and block < self.n:
            first = 1 if block == FIRST_BLOCK else block
            for at, distance in self._seeds(block, first, 2 * block - 1, runs):
                # The nearest occurrences come first: a short period explains most of the others.
                nearest = np.ones(len(at), bool)
                nearest[1:] = at[1:] != at[:-1]
                runs = self._with(runs, at[nearest], distance[nearest])
                left = ~nearest & (self._covered(runs, block)[at] < at + distance + block)
                runs = self._with(runs, at[left], distance[left])
            block *= 2
        # A multiple of a period spans the same words as the period itself.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        smallest = np.ones(len(runs), bool)
        smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[smallest]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    def _covered(self, runs: np.ndarray, block: int) -> np.ndarray:
        """For every word, the farthest end of a known run that starts at or before it.

        Only periods up to the block's length count: within such a run, a block
        that occurs again does so by that run's own period.
        """
        ends = np.zeros(self.n, np.int64)
        short = runs[runs[:, 2] <= block]
        np.maximum.at(ends, short[:, 0], short[:, 1])
        return np.maximum.accumulate(ends)

    def _seeds(self, block: int, first: int, last: int, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where blocks start and the distances from ``first`` to ``last`` at which they occur again."""
        whole = self.n // block
        gaps = self.next[: whole * block].reshape(whole, block).max(axis=1)
        at = np.arange(whole) * block
        # A block occurs again only if all of its words do, and a block deep within a known run tells nothing new.
        at = at[(gaps <= last) & (self._covered(runs, block)[at] < at + last + block)]
        size = 4 * block if first == 1 else 2 * block
        distances = np.arange(first, last + 1)
        padded = np.concatenate([self.values, np.zeros(last + size, np.uint64)])
        squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_reduced(padded * padded), dtype=np.uint64)])
        step = max(1, STEP // size)
        for i in range(0, len(at), step):
            starts = at[i : i + step]
            pattern = np.zeros((size, len(starts)), np.uint64)
            pattern[-np.arange(block)] = padded[starts + np.arange(block)[:, None]]
            window = padded[starts + first + np.arange(size)[:, None]]
            products = inverse_transform(_reduced(transform(pattern) * transform(window)))[: len(distances)]
            places = starts + distances[:, None]
            own = squares[starts + block] - squares[starts]
            there = squares[places + block] - squares[places]
            zero = _reduced(own + there + np.uint64(2) * (_P - products)) == 0
            k, d = np.nonzero(zero.T)
            yield starts[k], distances[d]

    def _with(self, runs: np.ndarray, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Add the runs that seeds extend to."""
        start = at - self._reach(at, distance, -1)
        end = at + self._reach(at, distance, 1) + distance
        long = end - start >= np.maximum(SHORTEST, PERIODS * distance)
        found = np.unique(np.stack([start[long], end[long], distance[long], at[long]], axis=1), axis=0)
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :3] != found[:-1, :3]).any(axis=1)
        checked = [self._checked(*run) for run in found[new].tolist()]
        return np.unique(np.concatenate([runs, *[c for c in checked if c is not None]]), axis=0)

    def _reach(self, at: np.ndarray, distance: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``distance`` later, by halving steps."""
        reach = np.zeros(len(at), np.int64)
        room = self.n - at - distance if way > 0 else at
        step = 1 << max(self.n.bit_length() - 1, 0)
        while step:
            longer = reach + step
            fits = np.flatnonzero(longer <= room)
            low = at[fits] + (reach[fits] if way > 0 else -longer[fits])
            high, d = low + step, distance[fits]
            same = (self.sums[high] - self.sums[low]) * self.powers[d] == self.sums[high + d] - self.sums[low + d]
            reach[fits[same]] += step
            step //= 2
        return reach

    def _checked(self, start: int, end: int, period: int, at: int) -> np.ndarray | None:
        """The run as a row, after comparing its words; shorter if the sums were equal by chance."""
        differ = np.flatnonzero(self.words[start : end - period] != self.words[start + period : end]) + start
        if len(differ):
            i = np.searchsorted(differ, at)
            start = differ[i - 1] + 1 if i else start
            end = differ[i] + period if i < len(differ) else end
        return np.array([[start, end, period]]) if end - start >= max(SHORTEST, PERIODS * period) else None


def runs_in(texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """Number of words, runs (start, length, period) and collapsed text of each text."""
    split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    numbers: dict[bytes, int] = {}
    bounds = np.concatenate([[0], np.cumsum([len(words) + 1 for words in split])])
    flat = np.empty(bounds[-1], np.int64)
    for i, words in enumerate(split):
        flat[bounds[i] : bounds[i + 1] - 1] = [numbers.setdefault(w, len(numbers)) for w in words]
        flat[bounds[i + 1] - 1] = -1 - i  # between two texts stands a word of its own
    runs = RunFinder(flat).find(max(map(len, split), default=0))
    extra = np.zeros(len(flat) + 1, np.int64)
    np.add.at(extra, runs[:, 0] + runs[:, 2], 1)
    np.add.at(extra, runs[:, 1], -1)
    extra = np.cumsum(extra) > 0
    owners = np.searchsorted(runs[:, 0], bounds)
    for i, words in enumerate(split):
        start = int(bounds[i])
        own = [(s - start, e - s, p) for s, e, p in runs[owners[i] : owners[i + 1]].tolist()]
        if own:
            words = [w for w, drop in zip(words, extra[start : bounds[i + 1] - 1].tolist(), strict=True) if not drop]
        yield len(split[i]), own, b" ".join(words).decode("utf-8", "surrogatepass")


def find_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with one period left of each.

    Words are what stands between spaces and the control characters from tab to
    carriage return.  Per row of ``docs``: ``doc_id``, ``n_words``, ``runs``
    (``start`` as the number of its first word, ``length`` and ``period`` in
    words, by start and period) and ``collapsed``, the words outside of runs and
    the first period of each, joined by single spaces; a word that one run drops
    is dropped though another keeps it.  NULL and blank texts have no words and
    an empty ``collapsed``; NULL ids and repeated rows are treated like any
    other, other columns are ignored, and an empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for part in batches:
            for first, texts in in_steps(part["text"].to_pylist()):
                counts, runs, collapsed = zip(*runs_in(texts), strict=True)
                named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].slice(first, len(texts)), pa.array(counts, pa.int64()), pa.array(named, pa.list_(run)),
                     pa.array(collapsed, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RUN_SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the one that repeats most often, and digests of the runs and the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    ))
    return find_runs(docs).withColumn("most", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("-1000 * most.length div most.period").cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
