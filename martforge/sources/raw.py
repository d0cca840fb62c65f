"""Reading the shop's raw tables from a folder of Parquet files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import ts_literal
from martforge.schemas import RAW_SCHEMAS


def table_path(location: str, name: str) -> str:
    """Where raw table ``name`` lives under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(
    spark: SparkSession,
    location: str,
    name: str,
    loaded_before: dt.datetime | None = None,
) -> DataFrame:
    """Scan raw table ``name`` with its declared schema.

    ``loaded_before`` keeps only rows whose ``_loaded_at`` is earlier, which
    replays the table as it stood at that moment; the filter reaches the
    Parquet scan as a pushed predicate.
    """
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(location, name))
    if loaded_before is not None:
        df = df.where(F.col("_loaded_at") < ts_literal(loaded_before))
    return df


def latest_extract(extracts: DataFrame) -> DataFrame:
    """The newest of several dated full copies of a table, in the form of the raw table itself."""
    newest = extracts.agg(F.max("extracted_at")).first()[0]
    moment = ts_literal(newest) if newest else F.lit(None).cast("timestamp_ntz")
    return extracts.where(F.col("extracted_at") == moment).withColumnRenamed("extracted_at", "_loaded_at")
