"""Near duplicates against comparing every pair of sets."""

import random
import re

import numpy as np

from martforge.llm.near_dedup import bands_for, drop_near_duplicates, joining_links, least_matches, near_duplicates
from martforge.llm.shingles import shingle_sets
from martforge.operators.components import connected_components
from tests.llm.rows import ODD, documents, sentence


def shingles(text, words):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
    return {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, min(1, len(found))))}


def groups(texts, words):
    """Smallest reachable id by id, from all pairs."""
    sets = {}
    for doc_id, text, *_ in texts:
        if doc_id is not None:
            sets.setdefault(doc_id, []).append(shingles(text, words))
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = any(100 * len(x & y) >= 80 * len(x | y) > 0 for x in sets[a] for y in sets[b])
                if linked and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def altered(text, changes, seed):
    words, pick = text.split(), random.Random(seed)
    for i in pick.sample(range(len(words)), changes):
        words[i] = f"w{seed}x{i}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    texts = [*ODD]
    for family in range(4):
        original = sentence(120, 50 + family)
        texts += [(100 * (family + 1) + i, altered(original, i % 14, i)) for i in range(25)]
    for words in (2, 5):
        found = near_duplicates(documents(spark, texts), words=words).collect()
        assert len(found) == len(texts)
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == groups(texts, words)
        assert all(r.component_id is None for r in found if r.doc_id is None)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [(1, "a b c d e f"), (2, "A b  c d e f"), (3, "x"), (4, None), (5, ""), (None, "a b c d e f")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_verification_keeps_what_may_reach_the_threshold():
    assert (1 - 0.8**5) ** bands_for(0.8) <= 1e-4
    assert 0 < least_matches(20, 0.8, 1e-4) < 16
    assert least_matches(20, 0.8, 1e-4) <= least_matches(20, 0.8, 1e-2)


def test_documents_just_below_the_threshold_stay_apart(spark):
    # Every text lacks other words of one original, so any two share about three quarters of their pairs of words.
    texts = [(i, altered(sentence(300, 9), 22, i)) for i in range(60)] + [(100, altered(sentence(300, 9), 22, 5) + " end")]
    found = near_duplicates(documents(spark, texts), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(texts, 2)
    assert len({r.component_id for r in found}) > 50


def test_only_links_that_join_components_are_kept():
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(i) for i in (0, 1, 2, 50, 51)]
    one, two = np.triu_indices(5, 1)
    links = joining_links(one, two, sets, np.array([7, 8, 9, 10, 7]), 0.8)
    assert links == [(0, 1), (0, 2), (3, 4)]
    assert joining_links(one, two, sets, np.array([7, 7, 7, 7, 7]), 0.8) == []


def test_long_words_that_a_polynomial_confuses_are_told_apart():
    words = ["".join("ab"[(i.bit_count() + flip) % 2] for i in range(2048)) for flip in (0, 1)]
    hashes, starts = shingle_sets(words, 2)
    assert starts.tolist() == [0, 1, 2] and hashes[0] != hashes[1]
