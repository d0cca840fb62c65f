"""Small made-up documents with the oddities that operators must stand."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score double"


def sentence(words: int, seed: int) -> str:
    """Random words; equal seeds give equal texts."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple], partitions: int = 3) -> DataFrame:
    """Documents from (id, text[, source]), with extra columns named like some that operators add."""
    rows = [(t[0], t[1], "en", t[2] if len(t) > 2 else "web", 7, -1, -1.0) for t in texts]
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.repartition(partitions, "doc_id") if rows else frame


ODD = [
    (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One  two"), (6, "one two"), (7, "one\ttwo"),
    (8, "one two "), (9, "one two"), (9, "one two"), (None, "one two"), (None, None),
    (10, sentence(3000, 1)), (11, sentence(3000, 1)), (12, "naïve 日本語 🏳️ \x00 \x1c x"), (13, "x" * 60_000),
    (14, "<|endoftext|> a<|endoftext|>"), (15, "▁ a▁b  c "), (16, None, None), (17, "one two", None),
]
