"""Stored monthly customer revenue kept exact by refreshing only touched groups.

A materialized view done as a job: orders with any row (the order, a line or
a payment) loaded since the last refresh are the changed orders; every
(month, customer) group such an order belonged to before or belongs to now
is recomputed from all data, groups left empty are removed, and all other
groups keep their stored rows.  Each month is split by a hash of the customer,
and only the parts that hold touched groups are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import month_start
from martforge.operators.incremental import changed_keys, null_safe_match, refresh_groups
from martforge.operators.revenue import monthly_customer_revenue
from martforge.plans.models import ShopModels
from martforge.sources.storage import new_workspace, stored
from martforge.sources.tables import StoredTable, month_period

DEFAULT_CUT = dt.datetime(2025, 12, 1, 0, 0, 0)
GROUP_KEYS = ["revenue_month", "customer_id"]


# Parts of a month; more parts leave more of a large month alone, at the price of more files.
MONTH_PARTS = 8


def monthly_revenue_table(spark: SparkSession, root: str, parts: int = MONTH_PARTS) -> StoredTable:
    """Stored monthly customer revenue, split by month and customer; NULL customers share one part."""

    def part(df: DataFrame) -> Column:
        return F.concat_ws("-", month_period("revenue_month")(df), F.pmod(F.xxhash64("customer_id"), F.lit(parts)))

    return StoredTable(spark, root, period_of=part, sort_by=("customer_id",))


def _groups_of(orders: DataFrame, changed: DataFrame) -> DataFrame:
    """The (month, customer) groups of the staged orders listed in ``changed``."""
    return orders.join(changed, "order_id", "left_semi").select(
        month_start("order_date").alias("revenue_month"), "customer_id"
    )


def refresh_monthly_revenue(
    before: ShopModels, now: ShopModels, table: StoredTable, since: dt.datetime, label: str
) -> list[str]:
    """Bring the stored table from the state of ``before`` to that of ``now``.

    ``since`` is the load time from which rows count as changes.  Group keys
    come from the staged orders alone; the order fact is then computed only
    for the orders of touched groups, with their lines and payments cut to
    those orders before aggregating.  Returns the parts rewritten.
    """
    raw = [now.raw("shop_orders"), now.raw("shop_order_items"), now.raw("shop_payments")]
    changed = changed_keys([r.select("order_id", "_loaded_at") for r in raw], "order_id", "_loaded_at", since)
    touched = _groups_of(before.stg_orders, changed).unionByName(_groups_of(now.stg_orders, changed)).distinct()
    grouped = now.stg_orders.withColumn("revenue_month", month_start("order_date"))
    members = grouped.join(touched, null_safe_match(grouped, touched, GROUP_KEYS), "left_semi").select("order_id")
    recomputed = monthly_customer_revenue(now.for_orders(members).fct_orders, sort=False)
    snap = table.snapshot()
    parts = sorted(r[0] for r in touched.select(table.period_of(touched)).distinct().collect())
    held = table.read(periods=[p for p in parts if p in snap.segments], snapshot=snap)
    fresh = refresh_groups(held, recomputed, touched, GROUP_KEYS)
    return table.replace_periods(fresh, label, periods=parts)


def apply_order_differences(table: StoredTable, before: DataFrame, after: DataFrame, label: str) -> list[str]:
    """Bring the stored table up to date by what changed orders add and take away.

    ``before`` and ``after`` hold the changed orders as order-fact rows, as they
    were when the table was last written and as they are now; either may lack
    some.  Unlike a refresh of groups, this reads no order that stayed as it
    was, so a late refund of a customer with very many orders costs one row.  A
    group without orders is removed.  Applying a ``label`` again changes nothing.
    Returns the parts rewritten.
    """
    if table.committed(label):
        return []
    taken = monthly_customer_revenue(before, sort=False).select(
        *GROUP_KEYS, (-F.col("order_count")).alias("order_count"), (-F.col("net_revenue")).alias("net_revenue")
    )

    def added_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*GROUP_KEYS).agg(
            F.sum("order_count").alias("order_count"), F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue")
        )

    changes = added_up(taken.unionByName(monthly_customer_revenue(after, sort=False))).where("order_count <> 0 OR net_revenue <> 0")
    changes = stored(changes, "revenue-differences")
    snap = table.snapshot()
    parts = sorted(r[0] for r in changes.select(table.period_of(changes)).distinct().collect())
    held = table.read(periods=[p for p in parts if p in snap.segments], snapshot=snap)
    return table.replace_periods(added_up(held.unionByName(changes)).where("order_count <> 0"), label, periods=parts)


def monthly_revenue_by_differences(spark: SparkSession, location: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Store orders and view as of ``cut``, then apply the difference that everything loaded since makes."""
    now = ShopModels(spark, location)
    orders = stored(ShopModels(spark, location, loaded_before=cut).fct_orders, "orders-before")
    table = monthly_revenue_table(spark, new_workspace(spark, "monthly_revenue_differences"))
    table.replace_all(monthly_customer_revenue(orders, sort=False), f"build before {cut:%Y-%m-%d}")
    raw = [now.raw(name).select("order_id", "_loaded_at") for name in ("shop_orders", "shop_order_items", "shop_payments")]
    changed = stored(changed_keys(raw, "order_id", "_loaded_at", cut), "changed-orders")
    apply_order_differences(table, orders.join(changed, "order_id", "left_semi"), now.for_orders(changed).fct_orders, "differences")
    return table.read()


def refresh_monthly_revenue_view(spark: SparkSession, location: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Store the view as of ``cut``, refresh it with everything loaded since, and read it back."""
    before = ShopModels(spark, location, loaded_before=cut)
    now = ShopModels(spark, location)
    table = monthly_revenue_table(spark, new_workspace(spark, "monthly_customer_revenue"))
    table.replace_all(monthly_customer_revenue(before.fct_orders, sort=False), f"build before {cut:%Y-%m-%d}")
    refresh_monthly_revenue(before, now, table, cut, "refresh")
    return table.read().orderBy(F.col("revenue_month").asc(), F.col("customer_id").asc_nulls_last())
