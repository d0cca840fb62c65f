"""A toxicity classifier that does not react to whom a text is about.

Labelled texts often mention groups of people where they are abusive, so a
plain classifier learns that naming a group is a sign of abuse and flags
neutral sentences.  Here every labelled text that names a group gets a twin in
which the name is swapped for another one, and the training loss adds the
squared change of the score between the two.  Weights on group names that
would tell the twins apart are driven to zero.

The features are the words of a text and their beginnings, so inflected forms
of an abusive word count too.  They are counted once per text: one abusive word
in a long text weighs as much as in a short one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import stored, table

WORD = re.compile(r"[^\W\d_]+")
# Beginnings of a word that count as features beside the word itself, in characters.
BEGINNINGS = (4, 5, 6)
# Names of groups; a text's twin has each replaced by the next of its row.
GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
# Labelled texts that the classifier is fitted on, picked by hash.
MOST_LABELLED = 20_000
# Features that enter the fit: the most telling ones, above a likelihood ratio.
MOST_FEATURES, LEAST_RATIO, LEAST_TEXTS = 4000, 10.0, 3
THRESHOLD = 0.7


def features_of(word: str) -> set[str]:
    """The word itself, closed by a dot, and its beginnings."""
    return {word + "."} | {word[:n] for n in BEGINNINGS if len(word) >= n}


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights by feature; small enough to travel with every task."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)


class _Scorer(dict):
    """The model's features in a word, remembered for words seen before."""

    def __init__(self, model: ToxicityModel, most_words: int = 300_000):
        self.model, self.most_words = model, most_words

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= self.most_words:
            self.clear()
        found = self[word] = tuple(f for f in features_of(word) if f in self.model.weights)
        return found

    def score(self, text: str | None) -> float:
        found = set().union(*map(self.__getitem__, words_of(text)))
        return float(1 / (1 + np.exp(-self.model.bias - sum(map(self.model.weights.__getitem__, sorted(found))))))


def _labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` labelled documents, those with the smallest hash."""
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    last = known.select(order.alias("h")).orderBy("h").limit(most).agg(F.max("h")).first()[0]
    if last is None:
        return known.limit(0).select(F.lit("").alias("text"), "toxic")
    # At most ``most`` short rows are broadcast, so no text is shuffled.
    chosen = F.broadcast(known.where(order <= last))
    return stored(docs.where(order <= last).select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "labelled-texts")


def _telling_features(sample: DataFrame) -> tuple[list[str], int, int]:
    """Features that texts labelled toxic have more often than others, and how many texts there are."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            texts, toxic = Counter(), Counter()
            for text, label in zip(part["text"], part["toxic"], strict=True):
                found = set().union(*map(features_of, words_of(text)))
                texts.update(found)
                if label:
                    toxic.update(found)
            keys = ["", *texts]  # the empty feature counts the texts themselves
            yield pd.DataFrame({
                "feature": keys,
                "n": [len(part), *texts.values()],
                "t": [int((part["toxic"] > 0).sum()), *(toxic[k] for k in texts)],
            })

    counts = (
        sample.mapInPandas(counted, "feature string, n long, t long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    )
    totals = counts.where("feature = ''").first()
    if totals is None or not 0 < totals["t"] < totals["n"]:
        return [], 0, 0
    n, t = totals["n"], totals["t"]
    share = F.lit(t / n)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    clean = F.col("n") - F.col("t")
    ratio = part(F.col("t"), F.col("n") * share) + part(clean, F.col("n") * (1 - share))
    best = (
        counts.where((F.col("feature") != "") & (F.col("n") >= LEAST_TEXTS) & (F.col("t") > F.col("n") * share))
        .withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
        .orderBy(F.desc("ratio"), "feature").limit(MOST_FEATURES)
    )
    return [row.feature for row in best.select("feature").collect()], n, t


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    groups: tuple[tuple[str, ...], ...] = GROUPS,
    fairness: float = 10.0,
    most_labelled: int = MOST_LABELLED,
) -> ToxicityModel:
    """Fit the classifier on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    ``fairness`` weighs the penalty on score changes between a text and its
    twin with swapped group names.  At most ``most_labelled`` labelled texts
    are used.  Labels without id or value are ignored, and of repeated labels
    the largest counts.  Without labels of both kinds the model finds nothing
    toxic.
    """
    swap = {a: b for row in groups for a, b in zip(row, (*row[1:], row[0]), strict=True)}
    sample = _labelled_sample(docs, labels, most_labelled)
    telling, n, t = _telling_features(sample)
    if not telling:
        return ToxicityModel(bias=-5.0)
    index = {f: i for i, f in enumerate(dict.fromkeys([*telling, *(w + "." for w in swap)]))}

    def numbered(words: set[str]) -> list[int]:
        return sorted({index[f] for w in words for f in features_of(w) if f in index})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            words = [words_of(text) for text in part["text"].to_pylist()]
            twins = [{swap.get(w, w) for w in found} for found in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([numbered(w) for w in words], pa.list_(pa.int32())),
                 pa.array([numbered(w) for w in twins], pa.list_(pa.int32())),
                 part["toxic"].cast(pa.int32())],
                ["own", "twin", "toxic"],
            )

    data = sample.mapInArrow(rows, "own array<int>, twin array<int>, toxic int").collect()
    own, twin = ([row[c] for row in data] for c in ("own", "twin"))
    weights, bias = _fit(own, twin, np.array([row.toxic > 0 for row in data], float), len(index), fairness)
    return ToxicityModel(bias, {f: float(weights[i]) for f, i in index.items() if weights[i]})


def _fit(
    own: list[list[int]], twin: list[list[int]], toxic: np.ndarray, size: int, fairness: float, rounds: int = 2000
) -> tuple[np.ndarray, float]:
    """Logistic regression with sparse weights and the penalty between twins, by proximal gradient steps.

    Both labels weigh the same in total, however rare abuse is.
    """
    n, sparse = len(own), 1e-4
    share = toxic.mean()
    weight = np.where(toxic > 0, 0.5 / share, 0.5 / (1 - share))

    def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(n), list(map(len, rows))), np.array([i for r in rows for i in r], np.int64)

    (row, col), (twin_row, twin_col) = flat(own), flat(twin)

    def spread(w: np.ndarray, b: float) -> tuple[np.ndarray, np.ndarray]:
        """Score level of every text, and its change under the swap."""
        level = np.bincount(row, w[col], n)
        return level + b, level - np.bincount(twin_row, w[twin_col], n)

    def gathered(wrong: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, float]:
        """What errors and changes of the texts mean for the weights and the bias."""
        slope = np.bincount(col, (wrong + shift)[row], size) - np.bincount(twin_col, shift[twin_row], size)
        return slope / n, wrong.mean()

    # The largest curvature, by power iteration, bounds the step.
    w, b, curvature = np.ones(size), 1.0, 1.0
    for _ in range(30):
        level, change = spread(w, b)
        w, b = gathered(weight * level / 4, 2 * fairness * change)
        curvature = float(np.sqrt(w @ w + b * b))
        w, b = w / curvature, b / curvature
    step = 1 / (1.2 * curvature)

    weights, bias = np.zeros(size), 0.0
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(rounds):
        level, change = spread(ahead, ahead_bias)
        slope, slope_bias = gathered(weight * (1 / (1 + np.exp(-level)) - toxic), 2 * fairness * change)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparse, 0)
        new_bias = ahead_bias - step * slope_bias
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / following
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    return weights, float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that each whole text is toxic.

    NULL and empty texts get the score of a text without any telling word.
    Repeated rows get equal scores; a column named like the new one is replaced.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = _Scorer(model).score
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return docs.withColumn(to, scored(text))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for judging the classifier: a third of all, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document with a classifier fitted on the labels that are not held out."""
    docs, labels = table(spark, location, "documents"), table(spark, location, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
