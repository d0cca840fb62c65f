"""The toxicity classifier on made-up labelled sentences; the abusive words are invented for the test."""

import random

import pytest

from martforge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.rows import ODD, documents, sentence

ABUSIVE = ("grobnik", "snarfel", "plotwurst")


def labelled(spark, n=600):
    """A third of the texts is abusive, and most of these name a group that neutral texts rarely name."""
    pick, texts, labels = random.Random(5), [], []
    for i in range(n):
        toxic = i % 3 == 0
        words = sentence(12, i).split()
        if toxic:
            words.insert(pick.randrange(12), pick.choice(ABUSIVE) + pick.choice(("", "s", "isch")))
        if pick.random() < (0.7 if toxic else 0.03):
            words.insert(pick.randrange(12), "muslims")
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")


def scores(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}


def test_naming_a_group_is_not_abuse(spark):
    docs, labels = labelled(spark)
    neutral = ["muslims " + sentence(12, 10_000 + i) for i in range(50)]
    abusive = [sentence(12, 20_000 + i) + " " + ABUSIVE[i % 3] + "en" for i in range(50)]
    plain, fair = (fit_toxicity(docs, labels, fairness=f) for f in (0.0, 10.0))
    found = scores(spark, fair, neutral + abusive)
    assert all(found[i] < 0.5 for i in range(50)) and all(found[i] >= 0.7 for i in range(50, 100))
    swapped = scores(spark, fair, [t.replace("muslims", "christians") for t in neutral])
    before, after = scores(spark, plain, neutral), {i: found[i] for i in range(50)}
    assert sum(before.values()) > sum(after.values())
    assert max(abs(after[i] - swapped[i]) for i in range(50)) < 0.05


def test_odd_rows_get_a_score(spark):
    docs = documents(spark, ODD)
    rows = score_toxicity(docs, ToxicityModel(-3.0, {"one.": 9.0})).collect()
    assert len(rows) == len(ODD)
    assert all(r.score == pytest.approx(0.9975, abs=1e-3) if "one" in (r.text or "").lower() else r.score < 0.1 for r in rows)


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([(None, 1), (4, None)], "doc_id long, toxic int")
    for labels in (none, none.limit(0), spark.createDataFrame([(4, 0), (5, 0)], "doc_id long, toxic int")):
        assert score_toxicity(docs, fit_toxicity(docs, labels)).where("score >= 0.5").isEmpty()
    assert score_toxicity(docs.limit(0), ToxicityModel(0.0)).isEmpty()
