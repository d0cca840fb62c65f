"""Revenue roll-ups of the order fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import MONEY, divide_half_away, month_start
from martforge.operators.marts import not_cancelled


def run_timestamp() -> Column:
    """The run's wall-clock time as ``timestamp_ntz``; one value per query."""
    return F.localtimestamp()


def daily_revenue(
    orders: DataFrame,
    updated_at: Column | None = None,
    average_scale: int = 6,
    extra_measures: dict[str, Column] | None = None,
) -> DataFrame:
    """Per order date, over orders not cancelled: counts, gross, net and the paid average.

    The average divides net revenue, which includes money paid on orders that
    are not paid orders, by the number of paid orders; it is NULL when there
    are none and exact to ``average_scale`` places.  Days with no qualifying
    order get no row.  ``extra_measures`` adds named aggregates after the
    standard columns.
    """
    extra = dict(extra_measures or {})
    measures = [
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(F.col("is_paid_order"), F.lit(1))).alias("paid_order_count"),
        F.sum("gross_order_amount").alias("_gross"),
        F.sum("net_paid_amount").alias("_net"),
    ] + [agg.alias(name) for name, agg in extra.items()]
    daily = orders.where(not_cancelled()).groupBy(F.col("order_date").alias("revenue_date")).agg(*measures)
    stamp = updated_at if updated_at is not None else run_timestamp()
    return daily.select(
        "revenue_date",
        "order_count",
        "paid_order_count",
        F.col("_gross").cast(MONEY).alias("gross_order_amount"),
        F.col("_net").cast(MONEY).alias("net_revenue"),
        divide_half_away(F.col("_net"), F.col("paid_order_count"), average_scale).alias(
            "average_paid_order_value"
        ),
        stamp.cast("timestamp_ntz").alias("dbt_updated_at"),
        *extra.keys(),
    )


def monthly_customer_revenue(orders: DataFrame, sort: bool = True) -> DataFrame:
    """Per month and customer, over paid orders: order count and net revenue.

    Sorted by month, then customer with NULL last; the sort is a range
    shuffle, so it stays distributed.  ``sort=False`` leaves the rows unsorted
    for callers that store or merge them.
    """
    monthly = (
        orders.where(F.col("is_paid_order"))
        .groupBy(month_start("order_date").alias("revenue_month"), "customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("net_paid_amount").cast("decimal(28,2)").alias("net_revenue"),
        )
    )
    if not sort:
        return monthly
    return monthly.orderBy(F.col("revenue_month").asc(), F.col("customer_id").asc_nulls_last())
