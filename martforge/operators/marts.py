"""Marts: the order and order-line facts and the customer and product dimensions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import MONEY

DEFAULT_HIGH_VALUE_THRESHOLD = Decimal("200")

# Segments of the customer dimension, from the highest value down.
CUSTOMER_SEGMENTS = ("high_value", "active", "prospect")


def not_cancelled(status: str = "order_status"):
    """Orders that count as revenue: a known status other than exactly ``cancelled``."""
    return F.col(status).isNotNull() & (F.col(status) != "cancelled")


def value_segment(value: Column, high_value_threshold: Decimal | int | str) -> Column:
    """The segment of a customer who is worth ``value``."""
    high, active, prospect = CUSTOMER_SEGMENTS
    return F.when(value >= F.lit(Decimal(str(high_value_threshold))), F.lit(high)).when(value > 0, F.lit(active)).otherwise(F.lit(prospect))


def fct_orders(enriched: DataFrame) -> DataFrame:
    """One row per staged order; the four money columns as ``decimal(18,2)``."""
    return enriched.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_date",
        "created_at",
        "updated_at",
        "line_count",
        "item_quantity",
        F.col("gross_order_amount").cast(MONEY).alias("gross_order_amount"),
        F.col("paid_amount").cast(MONEY).alias("paid_amount"),
        F.col("refunded_amount").cast(MONEY).alias("refunded_amount"),
        F.col("net_paid_amount").cast(MONEY).alias("net_paid_amount"),
        "last_paid_at",
        "failed_payment_count",
        "is_paid_order",
    )


def fct_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per line that has both a staged order and a product.

    ``line_cost`` is the quantity at the product's *current* cost and
    ``gross_margin`` the line amount less that cost, both exact.  The join to
    products carries no hint: Spark broadcasts the catalogue when its
    measured size is under the broadcast threshold, and otherwise adaptive
    execution splits the partition of a very frequent product.
    """
    o = orders.select("order_id", "customer_id", "order_date", "order_status")
    p = products.select("product_id", "unit_cost")
    joined = items.join(o, "order_id", "inner").join(p, "product_id", "inner")
    line_cost = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_cost")).cast(MONEY)
    return joined.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "order_status",
        "quantity",
        "unit_price",
        "unit_cost",
        "line_amount",
        line_cost.alias("line_cost"),
        (F.col("line_amount") - line_cost).cast(MONEY).alias("gross_margin"),
    )


def customer_order_metrics(enriched: DataFrame) -> DataFrame:
    """Per customer, over orders not cancelled: first and last date, count, lifetime value.

    A partial aggregate runs before the shuffle, so a customer with a large
    share of all orders sends one row per map task, not all of its orders.
    """
    return (
        enriched.where(not_cancelled())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
            F.count(F.lit(1)).alias("lifetime_order_count"),
            F.sum("net_paid_amount").cast("decimal(38,2)").alias("lifetime_value"),
        )
    )


def dim_customers(
    customers: DataFrame,
    metrics: DataFrame,
    high_value_threshold: Decimal | int | str = DEFAULT_HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Every staged customer with full name, order metrics and a value segment."""
    value = F.coalesce(F.col("lifetime_value"), F.lit(Decimal("0.00"))).cast(MONEY)
    joined = customers.join(metrics, "customer_id", "left")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "email",
        "country_code",
        "created_at",
        "first_order_date",
        "most_recent_order_date",
        F.coalesce(F.col("lifetime_order_count"), F.lit(0).cast("bigint")).alias("lifetime_order_count"),
        value.alias("lifetime_value"),
        value_segment(value, high_value_threshold).alias("customer_segment"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """The staged catalogue without its load time."""
    return products.select(
        "product_id", "product_name", "product_category", "unit_cost", "created_at", "updated_at"
    )
