"""From raw documents to packed training sequences.

Every stage takes (spark, docs, location) and works on all that the stage
before it kept; its result is written and read back before the next one starts,
so a stage that fails is repeated from files.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import exact_dedup, near_dedup, packing, source_mixing, toxicity
from martforge.llm.shared import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents that a classifier fitted on the labelled ones finds toxic."""
    model = toxicity.fit_toxicity(docs, table(spark, location, "labels"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text"))
    return toxicity.score_toxicity(rows, model).where(F.col("score") < toxicity.THRESHOLD).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return source_mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenize the mix and cut it into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; the pieces of the packed sequences."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
