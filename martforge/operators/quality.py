"""Data checks: each returns the rows or values that fail, so zero rows is a pass.

The generic checks (not null, unique, relationships, accepted values,
positive, not in future) take column names and work on any relation.  For
reporting many checks at once, ``row_check_counts`` folds every row-level
check on one relation into a single aggregate pass, so a suite of checks
costs one scan per relation plus one grouping per uniqueness check and one
anti join per relationship.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martforge.functions import date_literal, ts_literal

CHECK_RESULT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("status", StringType()),
    ]
)


# Failing-row checks ---------------------------------------------------------


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field`` of ``parent``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def accepted_values(df: DataFrame, column: str, values: list[str] | tuple[str, ...]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with their counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def positive_value(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is zero or less; NULL passes."""
    return df.where(F.col(column) <= 0)


def not_in_future(df: DataFrame, column: str, as_of: dt.date | str) -> DataFrame:
    """Rows dated after ``as_of``; ``as_of`` itself and NULL pass."""
    return df.where(F.col(column) > date_literal(as_of))


# Counting many checks at once ----------------------------------------------


@dataclass(frozen=True)
class RowCheck:
    """A check decided row by row: ``fails`` is true on a failing row."""

    name: str
    fails: Column
    severity: str = "error"


def null_check(name: str, column: str, severity: str = "error") -> RowCheck:
    return RowCheck(name, F.col(column).isNull(), severity)


def positive_check(name: str, column: str, severity: str = "error") -> RowCheck:
    return RowCheck(name, F.col(column) <= 0, severity)


def future_check(name: str, column: str, as_of: dt.date | str, severity: str = "error") -> RowCheck:
    return RowCheck(name, F.col(column) > date_literal(as_of), severity)


def accepted_check(name: str, column: str, values, severity: str = "error") -> RowCheck:
    c = F.col(column)
    return RowCheck(name, c.isNotNull() & ~c.isin(*values), severity)


def graded(failures: Column, severity: Column | str = "error") -> Column:
    """``pass`` for no failures, else the check's severity."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.when(failures == 0, F.lit("pass")).otherwise(sev)


def row_check_counts(df: DataFrame, checks: list[RowCheck], with_severity: bool = False) -> DataFrame:
    """Failure counts of many row checks in one pass: (check_name, failures, status).

    ``with_severity`` adds each check's severity before the status.
    """
    counts = df.agg(
        *[F.count(F.when(c.fails, F.lit(1))).alias(f"c{i}") for i, c in enumerate(checks)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("check_name"),
                    F.col(f"c{i}").alias("failures"),
                    F.lit(c.severity).alias("severity"),
                )
                for i, c in enumerate(checks)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select(
        "r.check_name",
        F.col("r.failures").cast("bigint").alias("failures"),
        *([F.col("r.severity").alias("severity")] if with_severity else []),
        graded(F.col("r.failures"), F.col("r.severity")).alias("status"),
    )


def count_result(name: str, failing: DataFrame, severity: str = "error", with_severity: bool = False) -> DataFrame:
    """One (check_name, failures, status) row counting the rows of ``failing``."""
    return failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"),
        "failures",
        *([F.lit(severity).alias("severity")] if with_severity else []),
        graded(F.col("failures"), severity).alias("status"),
    )


def unique_result(
    name: str, df: DataFrame, column: str, severity: str = "error", with_severity: bool = False
) -> DataFrame:
    """One result row counting the distinct values of ``column`` that repeat."""
    return count_result(name, unique(df, column), severity, with_severity)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Singular business checks ---------------------------------------------------


def order_amount_mismatch(
    orders: DataFrame, order_items: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Orders whose gross differs from the sum of their fact lines by more than ``tolerance``."""
    expected = order_items.groupBy("order_id").agg(
        F.sum("line_amount").cast("decimal(28,2)").alias("expected_amount")
    )
    joined = orders.select("order_id", "gross_order_amount").join(expected, "order_id", "inner")
    return joined.where(
        F.abs(F.col("gross_order_amount") - F.col("expected_amount")) > F.lit(tolerance)
    )


def paid_orders_without_payment(orders: DataFrame) -> DataFrame:
    """Paid orders with nothing received, before refunds."""
    return orders.where(F.col("is_paid_order") & (F.col("paid_amount") <= 0)).select(
        "order_id", "order_status", "paid_amount"
    )


# Freshness --------------------------------------------------------------------


def source_freshness(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    as_of: dt.datetime | str,
    warn_after_seconds: int = 24 * 3600,
    error_after_seconds: int = 72 * 3600,
    loaded_at: str = "_loaded_at",
) -> DataFrame:
    """Grade each table by the age of its newest load: pass, warn or error.

    Age is whole seconds, rounded down; an empty table is an error.  Each
    table contributes one max() over its load column, which Parquet
    statistics make cheap.
    """
    now = ts_literal(as_of)
    per_table = [
        df.agg(F.max(loaded_at).alias("max_loaded_at")).select(
            F.lit(name).alias("table_name"), "max_loaded_at"
        )
        for name, df in tables.items()
    ]
    latest = union_all(per_table)
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now) / F.lit(1_000_000)).cast("bigint")
    return latest.select("table_name", "max_loaded_at", age.alias("age_seconds")).withColumn(
        "status",
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(F.col("age_seconds") > error_after_seconds, F.lit("error"))
        .when(F.col("age_seconds") > warn_after_seconds, F.lit("warn"))
        .otherwise(F.lit("pass")),
    )
