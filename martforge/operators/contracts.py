"""Schema contracts: declared column names, types and required columns.

Parquet accepts a NULL into a column declared required and Spark's casts do
not complain about a missing column, so a contract is checked here: the
schema is compared on the driver (it is metadata), and required columns are
guarded inside the write itself, so the data is scanned once and a failing
row aborts the job before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

VIOLATION_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("problem", StringType()),
        StructField("rows", LongType()),
    ]
)


class ContractViolation(ValueError):
    """Raised when a relation does not conform to its declared contract."""


def schema_violations(schema: StructType, contract: StructType) -> list[tuple[str, str, int]]:
    """Missing, extra and retyped columns of ``schema`` against ``contract``."""
    actual = {f.name: f.dataType for f in schema.fields}
    declared = {f.name: f.dataType for f in contract.fields}
    problems: list[tuple[str, str, int]] = []
    for name, dtype in declared.items():
        if name not in actual:
            problems.append((name, "missing", 0))
        elif actual[name] != dtype:
            problems.append((name, "type", 0))
    problems.extend((name, "extra", 0) for name in actual if name not in declared)
    return problems


def contract_violations(df: DataFrame, contract: StructType, required: tuple[str, ...]) -> DataFrame:
    """One row per violation: (column_name, problem, rows).

    ``rows`` counts the NULLs of a required column for a ``null`` problem and
    is 0 for the schema problems.
    """
    spark = df.sparkSession
    found = spark.createDataFrame(schema_violations(df.schema, contract), VIOLATION_SCHEMA)
    present = [c for c in required if c in df.columns]
    if not present:
        return found
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in present])
    nulls = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), F.lit("null").alias("problem"), F.col(c).alias("rows")
                    )
                    for c in present
                ]
            )
        ).alias("v")
    ).select("v.*")
    return found.unionByName(nulls.where(F.col("rows") > 0))


def enforce_contract(df: DataFrame, contract: StructType, required: tuple[str, ...]) -> DataFrame:
    """``df`` in the contract's column order, with a guard on every required column.

    Schema problems raise ``ContractViolation`` at once.  A NULL in a
    required column raises while the result is being computed, which fails
    the write that consumes it before it can publish anything.
    """
    problems = schema_violations(df.schema, contract)
    if problems:
        raise ContractViolation(f"contract violated: {problems}")
    guarded = df.select(*[f.name for f in contract.fields])
    for c in required:
        message = F.lit(f"contract violated: NULL in required column {c}")
        guarded = guarded.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(message)).otherwise(F.col(c)))
    return guarded
