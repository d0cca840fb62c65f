"""Declared schemas of the raw tables, the status lookup and the order fact.

Raw tables land as Parquet with integer cents and timestamps without time
zone.  Every raw column is declared required except ``shop_payments.paid_at``;
Parquet cannot enforce that, so the typed load and the checks do.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


TS = TimestampNTZType()
MONEY = DecimalType(18, 2)

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_customers": _fields(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("country_code", StringType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("_loaded_at", TS),
    ),
    "shop_orders": _fields(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("status", StringType()),
        ("order_date", DateType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("_loaded_at", TS),
    ),
    "shop_order_items": _fields(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", LongType()),
        ("unit_price_cents", LongType()),
        ("_loaded_at", TS),
    ),
    "shop_products": _fields(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("unit_cost_cents", LongType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("_loaded_at", TS),
    ),
    "shop_payments": _fields(
        ("payment_id", LongType()),
        ("order_id", LongType()),
        ("payment_method", StringType()),
        ("payment_status", StringType()),
        ("amount_cents", LongType()),
        ("paid_at", TS),
        ("_loaded_at", TS),
    ),
    "customer_extracts": _fields(
        ("extracted_at", TS),
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("country_code", StringType()),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "order_status_seed": _fields(
        ("order_status", StringType()),
        ("status_group", StringType()),
        ("is_terminal", BooleanType()),
    ),
}

# The five raw tables of the shop, in catalogue order.
RAW_TABLES = ("shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_payments")

# Columns each raw table's source schema allows to be null.
NULLABLE_RAW_COLUMNS = {("shop_payments", "paid_at")}

# Declared maximum text lengths: the 2-letter country code and the lookup's codes.
RAW_MAX_LENGTHS = {("shop_customers", "country_code"): 2}
SEED_MAX_LENGTH = 20

# The declared contract of the order fact: names, types and order.
FCT_ORDERS_CONTRACT = _fields(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_status", StringType()),
    ("order_date", DateType()),
    ("created_at", TS),
    ("updated_at", TS),
    ("line_count", LongType()),
    ("item_quantity", LongType()),
    ("gross_order_amount", MONEY),
    ("paid_amount", MONEY),
    ("refunded_amount", MONEY),
    ("net_paid_amount", MONEY),
    ("last_paid_at", TS),
    ("failed_payment_count", LongType()),
    ("is_paid_order", BooleanType()),
)
FCT_ORDERS_REQUIRED = ("order_id",)

# Customer attributes the history keeps, in order.
HISTORY_SOURCE_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "country_code",
    "created_at",
    "updated_at",
)
