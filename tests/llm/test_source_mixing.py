"""Source targets and shares against the stated rule."""

import pytest
from pyspark.sql import functions as F

from martforge.llm.shared import word_count
from martforge.llm.source_mixing import mix_documents, take_shares
from tests.llm.rows import ODD, documents, sentence


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Split the budget by weight and share out again what is over a source's limit, until none is."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, target, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if budget * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: budget * weight[s] / total for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            budget -= target[s]
        open_ -= over
    return target


@pytest.fixture(scope="module")
def texts():
    sources = ["a"] * 300 + ["b"] * 100 + ["c"] * 60 + ["é"] * 20 + [None] * 10
    return [(i, sentence(1 + i % 37, i), s) for i, s in enumerate(sources)]


def test_targets_and_taken_words(spark, texts):
    rows = take_shares(documents(spark, texts), word_count(F.col("text"))).collect()
    assert len(rows) == len(texts)
    sizes, taken, longest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        longest[r.source] = max(longest.get(r.source, 0), r.size)
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert 0 <= r.copies <= 2
    for source, words in taken.items():
        assert abs(words - expected[source]) <= longest[source]


def test_a_larger_share_contains_a_smaller_one(spark, texts):
    docs = documents(spark, texts)
    small, large = (
        {r.doc_id: r.copies for r in take_shares(docs, word_count(F.col("text")), share=s).collect()} for s in (0.4, 0.9)
    )
    assert all(small[i] <= large[i] for i in small)


def test_the_mix_repeats_documents_with_their_own_columns(spark):
    docs = documents(spark, ODD)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("size <> -1").isEmpty()
    assert mixed.groupBy("doc_id", "text").count().where("count > 4").isEmpty()


def test_no_documents_and_no_words(spark):
    assert mix_documents(documents(spark, [])).isEmpty()
    assert mix_documents(documents(spark, [(1, None), (2, " ")])).isEmpty()


def test_blank_documents_of_a_source_at_its_limit_keep_to_it(spark):
    texts = [(i, sentence(5, i) if i % 2 else " ", "rare" if i < 40 else "common") for i in range(1000)]
    rows = take_shares(documents(spark, texts), word_count(F.col("text")), weights=(1.0, 50.0)).collect()
    assert {r.copies for r in rows if r.source == "rare"} == {2}
    assert max(r.copies for r in rows) == 2
