"""Repeated passages against looking at every window."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from martforge.llm import passage_dedup
from martforge.llm.passage_dedup import remove_repeats, suffix_ranks
from tests.llm.rows import ODD, documents, sentence


def cut(texts, length, keep_first):
    """Remaining bytes of each text; of equal windows the first in row order may stay."""
    windows = [[t[i : i + length] for i in range(len(t) - length + 1)] for t in texts]
    count, seen, kept = Counter(w for row in windows for w in row), set(), []
    for text, row in zip(texts, windows, strict=True):
        gone = np.zeros(len(text), bool)
        for i, window in enumerate(row):
            if window in seen or (not keep_first and count[window] > 1):
                gone[i : i + length] = True
            seen.add(window)
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    return kept


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_segments", [2, 512])
def test_what_is_left_equals_brute_force(spark, monkeypatch, keep_first, most_segments):
    monkeypatch.setattr(passage_dedup, "MOST_SEGMENTS", most_segments)
    common, other = sentence(60, 1), sentence(45, 2)
    texts = [(i, f"{sentence(20 + i, 100 + i)} {common} {sentence(9, 200 + i)}") for i in range(12)]
    texts += [(20, other + "!" + other), (21, "ab" * 400), (22, "x" + "ab" * 100), (23, common[3:-5]), *ODD]
    docs = documents(spark, texts, partitions=1).orderBy("doc_id", "text").coalesce(1)
    rows = docs.collect()
    expected = cut([(r.text or "").encode() for r in rows], 64, keep_first)
    found = defaultdict(list)
    for r in remove_repeats(docs, 64, keep_first).collect():
        assert r.n_bytes - len(r.kept) == sum(s.b - s.a for s in r.removed)
        found[r.doc_id].append(bytes(r.kept))
    wanted = defaultdict(list)
    for r, kept in zip(rows, expected, strict=True):
        wanted[r.doc_id].append(kept)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in wanted.items()}


def test_long_texts_are_cut_into_overlapping_blocks(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "STEP", 500)
    texts = [sentence(400, 1), sentence(300, 2) + sentence(400, 1)[700:1300], "short"]
    docs = documents(spark, list(enumerate(texts)), partitions=1)
    rows = docs.collect()
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, 100, keep_first=False).collect()}
    assert [found[r.doc_id] for r in rows] == cut([r.text.encode() for r in rows], 100, False)


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_suffixes_are_ranked_by_their_first_bytes():
    data = np.frombuffer(b"abracadabra" * 20 + sentence(50, 3).encode(), np.uint8)
    text = data.tobytes()
    for length in (5, 8, 16, 50):
        ranks = suffix_ranks(data, length)[: len(data) - length]
        order = sorted({text[i : i + length] for i in range(len(ranks))})
        place = {w: i for i, w in enumerate(order)}
        assert np.array_equal(np.unique(ranks, return_inverse=True)[1], [place[text[i : i + length]] for i in range(len(ranks))])
