"""Customers who moved between value segments from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import MONEY, date_literal, month_start
from martforge.operators.marts import DEFAULT_HIGH_VALUE_THRESHOLD, not_cancelled, value_segment
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models

FIRST_MONTH, MONTHS = dt.date(2025, 1, 1), 12


def segment_movements(orders: DataFrame, customers: DataFrame, first: dt.date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Customers per month and pair of segments, the month before's and the month's own, and their change in value.

    A customer's value at a month is the net money of their orders, not
    cancelled, in the 12 months that end with it.  All months are summed in one
    grouping by customer, which adds up a busy customer's orders before the
    shuffle; every customer counts at every month, whenever created.
    """
    ends = [F.add_months(date_literal(first), n) for n in range(-1, months)]
    month = month_start("order_date")
    values = orders.where(not_cancelled() & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.array(*[F.sum(F.when((month > F.add_months(end, -12)) & (month <= end), F.col("net_paid_amount"))) for end in ends]).alias("values")
    )

    def value(place: int) -> F.Column:
        return F.coalesce(F.get("values", F.lit(place)), F.lit(0)).cast(MONEY)

    steps = [F.struct(ends[n].alias("segment_month"), value(n - 1).alias("before"), value(n).alias("value")) for n in range(1, months + 1)]
    moves = customers.select("customer_id").join(values, "customer_id", "left").select(F.inline(F.array(*steps)))
    threshold = DEFAULT_HIGH_VALUE_THRESHOLD
    return moves.groupBy(
        "segment_month", value_segment(F.col("before"), threshold).alias("from_segment"), value_segment(F.col("value"), threshold).alias("to_segment")
    ).agg(F.count(F.lit(1)).alias("customer_count"), F.sum(F.col("value") - F.col("before")).cast("decimal(28,2)").alias("value_change"))


def customer_segment_movements(spark: SparkSession, location: str) -> DataFrame:
    """Movements between segments in every month of 2025."""
    m = ShopModels(spark, location)
    return segment_movements(m.fct_orders, m.stg_customers)


SEGMENT_MOVEMENTS_SQL = over_models(
    """
, months as (select unnest(generate_series(date '2024-12-01', date '2025-12-01', interval 1 month))::date as m),
spent as (
  select customer_id, m, sum(net_paid_amount) as v
  from fct_orders join months on date_trunc('month', order_date) > m - interval 12 month and date_trunc('month', order_date) <= m
  where order_status <> 'cancelled' group by 1, 2
), s as (
  select c.customer_id, m, coalesce(v, 0) as v, case when coalesce(v, 0) >= 200 then 'high_value' when v > 0 then 'active' else 'prospect' end as segment
  from dim_customers c cross join months left join spent using (customer_id, m)
)
select b.m as segment_month, a.segment as from_segment, b.segment as to_segment, count(*)::bigint as customer_count,
       sum(b.v - a.v)::decimal(28,2) as value_change
from s b join s a on a.customer_id = b.customer_id and a.m = b.m - interval 1 month
group by 1, 2, 3
"""
)
