"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.storage import stored

__all__ = ["BLANK", "stored", "table", "word_count"]

# Space and the five ASCII control characters that count as white space.
BLANK = r"\x20\x09-\x0D"


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters that are not white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")
