"""Order-grain intermediates: line and payment aggregates and the enriched order.

Lines and payments are each reduced to one row per order *before* they meet
the order, so several lines never multiply several payments.  All three
relations are keyed by ``order_id``: Spark hash-partitions each input once on
that key, does the aggregation partially on the map side, and the two left
joins reuse that partitioning without a further exchange.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statuses that make an order a paid order, whatever its payments say.
PAID_ORDER_STATUSES = ("paid", "shipped", "completed")

def _zero_money():
    return F.lit(Decimal("0.00")).cast("decimal(28,2)")


def order_item_aggregates(items: DataFrame) -> DataFrame:
    """Per order: line count, total quantity and gross amount.

    Needs only ``order_id``, ``quantity`` and ``line_amount``.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("item_quantity"),
        F.sum("line_amount").cast("decimal(28,2)").alias("gross_order_amount"),
    )


def order_payment_aggregates(payments: DataFrame) -> DataFrame:
    """Per order: paid and refunded money, last successful payment, failed attempts.

    All four measures come from one pass; statuses other than succeeded,
    refunded and failed add nothing but still give the order its row.
    """
    status = F.col("payment_status")
    succeeded = status == "succeeded"
    return payments.groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(succeeded, F.col("payment_amount"))), _zero_money())
        .cast("decimal(28,2)")
        .alias("paid_amount"),
        F.coalesce(F.sum(F.when(status == "refunded", F.col("payment_amount"))), _zero_money())
        .cast("decimal(28,2)")
        .alias("refunded_amount"),
        F.max(F.when(succeeded, F.col("paid_at"))).alias("last_paid_at"),
        F.count(F.when(status == "failed", F.lit(1))).alias("failed_payment_count"),
    )


def orders_enriched(orders: DataFrame, item_aggs: DataFrame, payment_aggs: DataFrame) -> DataFrame:
    """Every staged order with its aggregates, net paid amount and paid flag.

    Missing counts and amounts become 0; ``last_paid_at`` stays NULL.
    ``is_paid_order`` follows the status alone and is NULL for a NULL status.
    """
    joined = orders.join(item_aggs, "order_id", "left").join(payment_aggs, "order_id", "left")
    paid = F.coalesce(F.col("paid_amount"), _zero_money())
    refunded = F.coalesce(F.col("refunded_amount"), _zero_money())
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_date",
        "created_at",
        "updated_at",
        F.coalesce(F.col("line_count"), F.lit(0).cast("bigint")).alias("line_count"),
        F.coalesce(F.col("item_quantity"), F.lit(0).cast("bigint")).alias("item_quantity"),
        F.coalesce(F.col("gross_order_amount"), _zero_money()).alias("gross_order_amount"),
        paid.alias("paid_amount"),
        refunded.alias("refunded_amount"),
        (paid - refunded).alias("net_paid_amount"),
        "last_paid_at",
        F.coalesce(F.col("failed_payment_count"), F.lit(0).cast("bigint")).alias("failed_payment_count"),
        F.col("order_status").isin(*PAID_ORDER_STATUSES).alias("is_paid_order"),
    )
