"""Describe every column of the raw tables and marts: nulls, distinct values and range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from martforge.operators.periods import SKETCH_BITS
from martforge.operators.quality import union_all
from martforge.plans.build import write_marts
from martforge.plans.models import ShopModels
from martforge.schemas import RAW_TABLES
from martforge.sources.storage import new_workspace

# Says when a mart was built, not what it holds.
NOT_PROFILED = ("dbt_updated_at",)


def as_text(value: Column, data_type: DataType) -> Column:
    """A value in writing; times always carry six decimals, whatever the session's time format."""
    text = value.cast("string")
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return F.rpad(F.concat(text, F.when(F.contains(text, F.lit(".")), F.lit("")).otherwise(F.lit("."))), 26, "0")
    return text


def profile(table: DataFrame) -> DataFrame:
    """One row per column: ``row_count``, ``null_count``, ``distinct_count``, ``min_value`` and ``max_value``.

    One pass over the table serves all columns, and each task passes on one row.
    Distinct values are counted by sketches of at most 64 KB over the values'
    hashes, off by about 0.4 %, and nearly exact for a few thousand values; all
    other figures are exact.  NULL isn't a value; text is ordered by code point.
    """
    fields = [f for f in table.schema if f.name not in NOT_PROFILED]
    figures: list[Column] = []
    rows: list[Column] = []
    for i, field in enumerate(fields):
        value = table[f"`{field.name}`"]
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)
        figures += [
            F.count(value).alias(f"filled_{i}"), F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(f"distinct_{i}"),
            F.min(value).alias(f"min_{i}"), F.max(value).alias(f"max_{i}"),
        ]
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col("row_count"), (F.col("row_count") - F.col(f"filled_{i}")).alias("null_count"),
            F.col(f"distinct_{i}").cast("long").alias("distinct_count"), as_text(F.col(f"min_{i}"), field.dataType).alias("min_value"),
            as_text(F.col(f"max_{i}"), field.dataType).alias("max_value"),
        ))
    return table.agg(F.count(F.lit(1)).alias("row_count"), *figures).select(F.inline(F.array(*rows)))


def profile_tables(spark: SparkSession, location: str) -> DataFrame:
    """Build the marts and describe every column of theirs and of the raw tables."""
    models = ShopModels(spark, location)
    tables = {name: models.raw(name) for name in RAW_TABLES}
    marts = write_marts(models, new_workspace(spark, "profiled_marts"))
    tables |= {name: mart.read() for name, mart in marts.items()}
    return union_all([profile(table).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()])
