"""Staging: one cleaned, typed relation per raw table.

Staging never drops or merges rows (except the order date floor), so a
repeated raw row stays repeated and the checks downstream can see it.  Each
function is a single projection that Catalyst fuses into the scan's
whole-stage code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import (
    MONEY,
    cents_to_dollars,
    clean_lower,
    clean_upper,
    date_literal,
    trim_spaces,
)

DEFAULT_MINIMUM_ORDER_DATE = dt.date(2024, 1, 1)


def stg_customers(raw: DataFrame) -> DataFrame:
    """Trimmed names, trimmed lower-case email, trimmed upper-case country code."""
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        clean_lower("email").alias("email"),
        clean_upper("country_code").alias("country_code"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"),
    )


def stg_orders(raw: DataFrame, minimum_order_date: dt.date | str = DEFAULT_MINIMUM_ORDER_DATE) -> DataFrame:
    """Orders dated on or after ``minimum_order_date``, status trimmed and lower-cased.

    The date filter is written against the raw column so it reaches the
    Parquet scan as a pushed predicate.
    """
    return raw.where(F.col("order_date") >= date_literal(minimum_order_date)).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        clean_lower("status").alias("order_status"),
        F.col("order_date").cast("date").alias("order_date"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Lines with the unit price in dollars and the exact line amount."""
    unit_price = cents_to_dollars("unit_price_cents")
    line_amount = (F.col("quantity").cast("decimal(20,0)") * unit_price).cast(MONEY)
    return raw.select(
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("unit_price_cents").cast("bigint").alias("unit_price_cents"),
        unit_price.alias("unit_price"),
        line_amount.alias("line_amount"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Catalogue with a trimmed name, lower-case category and unit cost in dollars."""
    return raw.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        trim_spaces("product_name").alias("product_name"),
        clean_lower("category").alias("product_category"),
        cents_to_dollars("unit_cost_cents").alias("unit_cost"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"),
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Payments with method and status cleaned and the amount in dollars."""
    return raw.select(
        F.col("payment_id").cast("bigint").alias("payment_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        clean_lower("payment_method").alias("payment_method"),
        clean_lower("payment_status").alias("payment_status"),
        cents_to_dollars("amount_cents").alias("payment_amount"),
        F.col("paid_at").cast("timestamp_ntz").alias("paid_at"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"),
    )
