"""Remove rows that were delivered more than once, and show which orders they had distorted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.quality import unique
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.sources.sinks import write_table
from martforge.sources.storage import new_workspace, stored

DELIVERED_TWICE = {"shop_order_items": "order_item_id", "shop_payments": "payment_id"}


class StillRepeated(ValueError):
    """Raised when a repaired table repeats a key."""


def repair(rows: DataFrame, key: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store ``rows`` with one row per ``key``, and the other copies in a table of their own; returns both.

    Rows without a key are kept.  Of rows that differ in spite of an equal key,
    the smallest stays, so a repeated run chooses the same.
    """
    others = [c for c in rows.columns if c != key]
    copy = F.row_number().over(Window.partitionBy(key).orderBy(*others))
    numbered = stored(rows.withColumn("_copy", F.when(F.col(key).isNull(), 1).otherwise(copy)), "numbered-copies")
    kept, removed = (
        write_table(numbered.where(condition).drop("_copy"), f"{folder}/{name}", "repair").read()
        for name, condition in (("repaired", "_copy = 1"), ("removed", "_copy > 1"))
    )
    if not unique(kept, key).isEmpty():
        raise StillRepeated(f"{folder}/repaired repeats values of {key}")
    return kept, removed


def repair_repeated_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Repair order lines and payments; per order with a removed row, its money before and after.

    Both order facts are computed for the affected orders alone.
    """
    delivered, folder = ShopModels(spark, location), new_workspace(spark, "repaired")
    repaired, removed = {}, {}
    for name, key in DELIVERED_TWICE.items():
        repaired[name], removed[name] = repair(delivered.raw(name), key, f"{folder}/{name}")
    lines, payments = (
        removed[name].select("order_id", F.lit(int(name == "shop_order_items")).alias("line"), F.lit(int(name == "shop_payments")).alias("payment"))
        for name in DELIVERED_TWICE
    )
    counts = stored(
        lines.union(payments).groupBy("order_id").agg(F.sum("line").alias("removed_lines"), F.sum("payment").alias("removed_payments")),
        "removed-by-order",
    )
    before = delivered.for_orders(counts).fct_orders.select("order_id", "gross_order_amount", "net_paid_amount")
    after = ShopModels(spark, location, tables=repaired).for_orders(counts).fct_orders.select(
        "order_id", F.col("gross_order_amount").alias("corrected_gross_order_amount"), F.col("net_paid_amount").alias("corrected_net_paid_amount")
    )
    return counts.join(before, "order_id").join(after, "order_id").select(
        "order_id", "removed_lines", "removed_payments", "gross_order_amount", "corrected_gross_order_amount",
        "net_paid_amount", "corrected_net_paid_amount",
    )


REPAIRED_DELIVERIES_SQL = over_models(
    """
, l as (
  select order_id, sum(n - 1) as removed, sum(line_amount) as gross
  from (select order_item_id, any_value(order_id) as order_id, any_value(line_amount) as line_amount, count(*) as n from stg_order_items group by 1)
  group by 1
), p as (
  select order_id, sum(n - 1) as removed, sum(case payment_status when 'succeeded' then amount when 'refunded' then -amount else 0 end) as net
  from (select payment_id, any_value(order_id) as order_id, any_value(payment_status) as payment_status, any_value(payment_amount) as amount,
               count(*) as n from stg_payments group by 1)
  group by 1
)
select order_id, coalesce(l.removed, 0)::bigint as removed_lines, coalesce(p.removed, 0)::bigint as removed_payments, gross_order_amount,
       coalesce(gross, 0)::decimal(18,2) as corrected_gross_order_amount, net_paid_amount, coalesce(net, 0)::decimal(18,2) as corrected_net_paid_amount
from fct_orders left join l using (order_id) left join p using (order_id)
where coalesce(l.removed, 0) + coalesce(p.removed, 0) > 0
"""
)
