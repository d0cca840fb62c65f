"""Profit after refunds, from facts that are stored so that joining them by order needs no shuffle.

Orders and order lines are the largest tables and are nearly always joined by
order.  Both are stored in the same number of buckets by order id, so each task
joins one bucket of either and no row moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import month_start
from martforge.operators.marts import not_cancelled
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.sources.catalogue import publish_bucketed
from martforge.sources.storage import new_workspace

ORDERS, LINES = "orders_by_id", "order_lines_by_id"


def publish_by_order(models: ShopModels, folder: str, database: str = "default", buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Store both facts in buckets by order id under catalogue names; returns orders and lines as stored."""
    spark = models.spark
    facts = {ORDERS: models.fct_orders, LINES: models.fct_order_items}
    for name, fact in facts.items():
        publish_bucketed(fact, f"{database}.{name}", folder, "order_id", buckets)
    return spark.table(f"{database}.{ORDERS}"), spark.table(f"{database}.{LINES}")


def profit_by_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order not cancelled: the margin of its lines, the money refunded, and what is left."""
    margins = lines.groupBy("order_id").agg(F.sum("gross_margin").alias("margin"))
    kept = orders.where(not_cancelled()).select("order_id", "order_date", "refunded_amount")
    margin = F.coalesce("margin", F.lit(0).cast("decimal(28,2)"))
    return kept.join(margins, "order_id", "left").select(
        "order_id", "order_date", margin.alias("gross_margin"), "refunded_amount", (margin - F.col("refunded_amount")).alias("profit")
    )


def profit_after_refunds_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Per order month: margin, refunds and profit, and how many orders lost money."""
    orders, lines = publish_by_order(ShopModels(spark, location), new_workspace(spark, "facts_by_order"))
    return profit_by_order(orders, lines).groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(F.col("profit") < 0, 1)).alias("loss_order_count"),
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("gross_margin", "refunded_amount", "profit")],
    )


PROFIT_AFTER_REFUNDS_MONTHLY_SQL = over_models(
    """
, margins as (select order_id, sum(gross_margin) as margin from fct_order_items group by 1),
p as (
  select order_date, coalesce(margin, 0) as margin, refunded_amount, coalesce(margin, 0) - refunded_amount as profit
  from fct_orders left join margins using (order_id) where order_status <> 'cancelled'
)
select date_trunc('month', order_date)::date as order_month, count(*)::bigint as order_count,
       (count(*) filter (where profit < 0))::bigint as loss_order_count, sum(margin)::decimal(28,2) as gross_margin,
       sum(refunded_amount)::decimal(28,2) as refunded_amount, sum(profit)::decimal(28,2) as profit
from p group by 1
"""
)
