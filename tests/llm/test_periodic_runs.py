"""Periodic runs against trying every period from every word."""

import hashlib
import random

import numpy as np

from martforge.llm.periodic_runs import PRIME, RunFinder, find_runs, inverse_transform, run_report, runs_in, transform
from tests.llm.rows import ODD, documents


def all_runs(words):
    """(start, length, period) of every run, by start and period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_texts():
    """Sequences of few words with many and nested periods."""
    pick = random.Random(3)
    yield from (pick.choices("ab", k=n) for n in range(0, 300, 7))
    for _ in range(60):
        words = []
        while len(words) < 250:
            words += pick.choices("abc", k=pick.randint(1, 40)) * pick.randint(1, 6)
            del words[len(words) - pick.randint(0, 3) :]
        yield words
    for n in range(1, 40, 3):
        yield (["a"] * n + ["b"]) * pick.randint(2, 9) + ["a"] * n
    one, two = ["a"], ["a", "b"]
    for _ in range(12):
        one, two = two, two + one
    yield two  # a Fibonacci word has runs at every scale
    yield [str(i.bit_count() % 2) for i in range(5000)] * 3  # sums modulo a power of two are blind to this word


def test_transforms_undo_each_other_and_multiply():
    rows = np.random.default_rng(1).integers(0, PRIME, (16, 3)).astype(np.uint64)
    assert (inverse_transform(transform(rows)) == rows).all()
    one = np.zeros((16, 3), np.uint64)
    one[1] = 1  # multiplying by this shifts a column by one place
    product = transform(rows) * transform(one)
    assert (inverse_transform(product % np.uint64(PRIME)) == np.roll(rows, 1, axis=0)).all()


def test_runs_equal_those_of_all_periods():
    texts = list(periodic_texts())
    for (n, runs, left), words in zip(runs_in([" ".join(w) for w in texts]), texts, strict=True):
        expected = all_runs(words) if len(words) < 5000 else [(0, 15000, 5000)]
        assert n == len(words) and set(runs) >= set(expected)
        if len(words) < 5000:
            assert runs == expected and left == collapsed(words, runs)


def test_stretches_whose_sums_agree_by_chance_are_compared_word_by_word():
    finder = RunFinder(np.array([1, 2] * 20 + [3] + [1, 2] * 20))
    assert finder._checked(0, 81, 2, 10).tolist() == [[0, 40, 2]]
    assert finder._checked(0, 81, 2, 50).tolist() == [[41, 81, 2]]
    assert finder._checked(0, 81, 20, 10) is None


def test_the_report_on_odd_rows(spark):
    docs = [*ODD, (30, "a b " * 20 + "c"), (31, "x " * 24), (32, "x " * 23), (33, "a b " * 20 + "c " * 40)]
    found = sorted(run_report(documents(spark, docs)).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert len(found) == len(docs)
    last = {r.doc_id: r for r in found}
    assert [tuple(last[i])[1:6] for i in (30, 31, 32, 33)] == [
        (1, 0, 40, 2, 20_000), (1, 0, 24, 1, 24_000), (0, None, None, None, None), (2, 40, 40, 1, 40_000)
    ]
    assert last[33].runs_sha256 == hashlib.sha256(b"0,40,2\n40,40,1\n").hexdigest()
    assert last[33].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert last[1].runs_sha256 == last[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_runs(documents(spark, [])).isEmpty()
