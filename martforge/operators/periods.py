"""Different customers over any period of days, from one small summary per day.

Counts of different customers cannot be added up over days.  Each day keeps a
mergeable sketch of its customers instead, some 64 KB at most however many there
are, and a period is counted from the union of its days' sketches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import date_literal

# Registers of a sketch as a power of two; unions are then off by about 0.4 %.
SKETCH_BITS = 16


def daily_customer_summaries(orders: DataFrame) -> DataFrame:
    """Per ``order_date``: ``order_count`` and ``customers``, a sketch of the ``customer_id`` values.

    The sketches are built before the shuffle, so a busy day or customer sends
    one row per task.
    """
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")
    )


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: ``customers`` and ``order_count`` from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("order_date").between(date_literal(first), date_literal(last)))
    return days.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count"),
    )


def _union(one: Column, two: Column) -> Column:
    return F.coalesce(F.hll_union(one, two), one, two)


def customers_per_period(summaries: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """``paying_customers`` and ``order_count`` of the periods of each length that end on each day.

    There is a row for every calendar day from the first to the last and every
    length in days.  Sketches may overlap in a union, so a period is made of two
    blocks whose length is a power of two, and the blocks double from step to
    step: a year takes nine unions per day instead of 365.  The windows hold one
    row per calendar day, however many orders there are.
    """
    bounds = summaries.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    days = bounds.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("order_date"))
    rows = days.join(summaries, "order_date", "left").select(
        F.col("order_date").alias("period_end"), F.coalesce("order_count", F.lit(0)).alias("orders"), F.col("customers").alias("block")
    )
    by_day, span, found = Window.orderBy("period_end"), 1, []
    for length in sorted(set(lengths)):
        while 2 * span <= length:
            rows = rows.withColumn("earlier", F.lag("block", span).over(by_day)).withColumn("block", _union(F.col("block"), F.col("earlier")))
            span *= 2
        rows = rows.withColumn("earlier", F.lag("block", length - span).over(by_day)) if length > span else rows.withColumn("earlier", F.lit(None))
        period = _union(F.col("block"), F.col("earlier")) if length > span else F.col("block")
        rows = rows.withColumn(f"customers_{length}", F.coalesce(F.hll_sketch_estimate(period), F.lit(0)).cast("long")).withColumn(
            f"orders_{length}", F.sum("orders").over(by_day.rowsBetween(1 - length, 0))
        )
        found.append(F.struct(
            F.lit(length).alias("period_days"), F.col(f"customers_{length}").alias("paying_customers"), F.col(f"orders_{length}").alias("order_count")
        ))
    return rows.select("period_end", F.inline(F.array(*found)))
