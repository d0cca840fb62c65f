"""Data-check jobs of ``(spark, location)``: the declared checks and their reports."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality as q
from martforge.operators.contracts import ContractViolation, contract_violations
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.sources.storage import new_workspace
from martforge.schemas import (
    FCT_ORDERS_CONTRACT,
    FCT_ORDERS_REQUIRED,
    NULLABLE_RAW_COLUMNS,
    RAW_SCHEMAS,
    RAW_TABLES,
)

DEFAULT_AS_OF_DATE = dt.date(2026, 1, 3)
DEFAULT_AS_OF_TIME = dt.datetime(2026, 1, 3, 0, 0, 0)

# The id column each raw table declares as its key, in catalogue order.
RAW_KEYS = {
    "shop_customers": "customer_id",
    "shop_orders": "order_id",
    "shop_order_items": "order_item_id",
    "shop_products": "product_id",
    "shop_payments": "payment_id",
}

# Accepted values declared on staged and mart columns.
ACCEPTED_COUNTRY_CODES = ("VN", "SG", "TH")
ACCEPTED_ORDER_STATUSES = ("placed", "paid", "shipped", "completed", "cancelled")
ACCEPTED_SEGMENTS = ("high_value", "active", "prospect")


def raw_key_checks(spark: SparkSession, location: str) -> DataFrame:
    """Not-null and unique ids of the five raw tables, and orders with a customer."""
    m = ShopModels(spark, location)
    results = []
    for table, key in RAW_KEYS.items():
        raw = m.raw(table)
        nulls = [q.null_check(f"{table}.{key}.not_null", key)]
        if table == "shop_orders":
            nulls.append(q.null_check("shop_orders.customer_id.not_null", "customer_id"))
        results.append(q.row_check_counts(raw, nulls))
        results.append(q.unique_result(f"{table}.{key}.unique", raw, key))
    return q.union_all(results)


def _duplicates(name: str, df: DataFrame, column: str) -> DataFrame:
    return q.unique(df, column).select(
        F.lit(name).alias("check_name"),
        F.col(column).cast("string").alias("value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Repeated values in columns declared unique on staged tables and the customer dimension."""
    m = ShopModels(spark, location)
    return q.union_all(
        [
            _duplicates("stg_customers.customer_id", m.stg_customers, "customer_id"),
            _duplicates("stg_orders.order_id", m.stg_orders, "order_id"),
            _duplicates("stg_order_items.order_item_id", m.stg_order_items, "order_item_id"),
            _duplicates("stg_products.product_id", m.stg_products, "product_id"),
            _duplicates("stg_payments.payment_id", m.stg_payments, "payment_id"),
            _duplicates("dim_customers.customer_id", m.dim_customers, "customer_id"),
            _duplicates("dim_customers.email", m.dim_customers, "email"),
        ]
    )


def _orphans(name: str, child: DataFrame, column: str, row_id: str, parent: DataFrame, field: str) -> DataFrame:
    return q.relationships(child, column, parent, field).select(
        F.lit(name).alias("check_name"),
        F.col(row_id).cast("bigint").alias("row_id"),
        F.col(column).cast("bigint").alias("missing_value"),
    )


def relationship_violations(spark: SparkSession, location: str) -> DataFrame:
    """Child rows whose reference has no parent, for the seven declared relationships."""
    m = ShopModels(spark, location)
    return q.union_all(
        [
            _orphans("stg_orders.customer_id -> stg_customers", m.stg_orders, "customer_id", "order_id",
                     m.stg_customers, "customer_id"),
            _orphans("stg_order_items.order_id -> stg_orders", m.stg_order_items, "order_id", "order_item_id",
                     m.stg_orders, "order_id"),
            _orphans("stg_order_items.product_id -> stg_products", m.stg_order_items, "product_id",
                     "order_item_id", m.stg_products, "product_id"),
            _orphans("stg_payments.order_id -> stg_orders", m.stg_payments, "order_id", "payment_id",
                     m.stg_orders, "order_id"),
            _orphans("fct_orders.customer_id -> dim_customers", m.fct_orders, "customer_id", "order_id",
                     m.dim_customers, "customer_id"),
            _orphans("fct_order_items.order_id -> fct_orders", m.fct_order_items, "order_id", "order_item_id",
                     m.fct_orders, "order_id"),
            _orphans("fct_order_items.product_id -> dim_products", m.fct_order_items, "product_id",
                     "order_item_id", m.dim_products, "product_id"),
        ]
    )


def _unaccepted(name: str, df: DataFrame, column: str, values) -> DataFrame:
    return q.accepted_values(df, column, values).select(
        F.lit(name).alias("check_name"),
        F.col(column).cast("string").alias("value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def accepted_value_violations(spark: SparkSession, location: str) -> DataFrame:
    """Values outside the accepted lists, with counts."""
    m = ShopModels(spark, location)
    return q.union_all(
        [
            _unaccepted("stg_customers.country_code", m.stg_customers, "country_code", ACCEPTED_COUNTRY_CODES),
            _unaccepted("stg_orders.order_status", m.stg_orders, "order_status", ACCEPTED_ORDER_STATUSES),
            _unaccepted("dim_customers.customer_segment", m.dim_customers, "customer_segment", ACCEPTED_SEGMENTS),
        ]
    )


def nonpositive_values(spark: SparkSession, location: str) -> DataFrame:
    """Counts of values that must be positive but are zero or less."""
    m = ShopModels(spark, location)
    return q.union_all(
        [
            q.row_check_counts(m.stg_order_items, [q.positive_check("stg_order_items.quantity", "quantity")]),
            q.row_check_counts(
                m.fct_orders, [q.positive_check("fct_orders.gross_order_amount", "gross_order_amount")]
            ),
            q.row_check_counts(
                m.daily_revenue, [q.positive_check("fct_daily_revenue.order_count", "order_count")]
            ),
        ]
    )


def future_dates(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Counts of rows dated after ``as_of``."""
    m = ShopModels(spark, location)
    return q.union_all(
        [
            q.row_check_counts(m.stg_orders, [q.future_check("stg_orders.order_date", "order_date", as_of)]),
            q.row_check_counts(
                m.daily_revenue, [q.future_check("fct_daily_revenue.revenue_date", "revenue_date", as_of)]
            ),
        ]
    )


def missing_required_values(spark: SparkSession, location: str) -> DataFrame:
    """Null counts in raw columns the source schema declares required; one pass per table."""
    m = ShopModels(spark, location)
    frames = []
    for table in RAW_TABLES:
        columns = [f.name for f in RAW_SCHEMAS[table].fields if (table, f.name) not in NULLABLE_RAW_COLUMNS]
        counts = m.raw(table).agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        )
        frames.append(
            counts.select(stacked.alias("v")).select(
                F.lit(table).alias("table_name"), "v.column_name", F.col("v.null_rows").cast("bigint").alias("null_rows")
            )
        )
    return q.union_all(frames).where(F.col("null_rows") > 0)


def order_amount_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose gross differs from their fact lines by more than a cent (a warning)."""
    m = ShopModels(spark, location)
    return q.order_amount_mismatch(m.fct_orders, m.fct_order_items)


def paid_orders_without_payment(spark: SparkSession, location: str) -> DataFrame:
    """Paid orders with no money received (an error)."""
    return q.paid_orders_without_payment(ShopModels(spark, location).fct_orders)


def source_freshness(spark: SparkSession, location: str, as_of: dt.datetime = DEFAULT_AS_OF_TIME) -> DataFrame:
    """Freshness grade of each raw table: warn after 24 hours, error after 72."""
    m = ShopModels(spark, location)
    return q.source_freshness(spark, {t: m.raw(t).select("_loaded_at") for t in RAW_TABLES}, as_of)


def enforce_fct_orders_contract(spark: SparkSession, location: str) -> DataFrame:
    """Try to store the order fact under its declared contract; the violations, empty when it conforms.

    A violation of any kind refuses the write, and the table keeps what it had.
    """
    from martforge.plans.build import write_fct_orders

    models = ShopModels(spark, location)
    try:
        written = write_fct_orders(models, f"{new_workspace(spark, 'contract')}/fct_orders", "build").read()
    except (ContractViolation, PySparkException) as refused:
        if "contract violated" not in str(refused):
            raise
        written = models.fct_orders
    return contract_violations(written, FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED)


# The same checks stated in SQL over the model CTEs, for comparison in tests.
def _raw_key_sql() -> str:
    parts = []
    for table, key in RAW_KEYS.items():
        parts.append(f"select '{table}.{key}.not_null' as check_name, count(*) filter (where {key} is null) as f from {table}")
        parts.append(
            f"select '{table}.{key}.unique', count(*) from "
            f"(select {key} from {table} where {key} is not null group by 1 having count(*) > 1)"
        )
    parts.append("select 'shop_orders.customer_id.not_null', count(*) filter (where customer_id is null) from shop_orders")
    return (
        "select check_name, f::bigint as failures, case when f = 0 then 'pass' else 'error' end as status from ("
        + " union all ".join(parts)
        + ")"
    )


RAW_KEY_CHECKS_SQL = _raw_key_sql()

DUPLICATE_KEYS_SQL = over_models(
    """
select * from (
  select 'stg_customers.customer_id' as check_name, customer_id::varchar as value, count(*)::bigint as occurrences
  from stg_customers where customer_id is not null group by 2 having count(*) > 1
  union all select 'stg_orders.order_id', order_id::varchar, count(*) from stg_orders
  where order_id is not null group by 2 having count(*) > 1
  union all select 'stg_order_items.order_item_id', order_item_id::varchar, count(*) from stg_order_items
  where order_item_id is not null group by 2 having count(*) > 1
  union all select 'stg_products.product_id', product_id::varchar, count(*) from stg_products
  where product_id is not null group by 2 having count(*) > 1
  union all select 'stg_payments.payment_id', payment_id::varchar, count(*) from stg_payments
  where payment_id is not null group by 2 having count(*) > 1
  union all select 'dim_customers.customer_id', customer_id::varchar, count(*) from dim_customers
  where customer_id is not null group by 2 having count(*) > 1
  union all select 'dim_customers.email', email, count(*) from dim_customers
  where email is not null group by 2 having count(*) > 1
)
"""
)

RELATIONSHIP_VIOLATIONS_SQL = over_models(
    """
select 'stg_orders.customer_id -> stg_customers' as check_name, order_id as row_id, customer_id as missing_value
from stg_orders where customer_id is not null and customer_id not in (select customer_id from stg_customers where customer_id is not null)
union all
select 'stg_order_items.order_id -> stg_orders', order_item_id, order_id
from stg_order_items where order_id is not null and order_id not in (select order_id from stg_orders where order_id is not null)
union all
select 'stg_order_items.product_id -> stg_products', order_item_id, product_id
from stg_order_items where product_id is not null and product_id not in (select product_id from stg_products where product_id is not null)
union all
select 'stg_payments.order_id -> stg_orders', payment_id, order_id
from stg_payments where order_id is not null and order_id not in (select order_id from stg_orders where order_id is not null)
union all
select 'fct_orders.customer_id -> dim_customers', order_id, customer_id
from fct_orders where customer_id is not null and customer_id not in (select customer_id from dim_customers where customer_id is not null)
union all
select 'fct_order_items.order_id -> fct_orders', order_item_id, order_id
from fct_order_items where order_id is not null and order_id not in (select order_id from fct_orders where order_id is not null)
union all
select 'fct_order_items.product_id -> dim_products', order_item_id, product_id
from fct_order_items where product_id is not null and product_id not in (select product_id from dim_products where product_id is not null)
"""
)

ACCEPTED_VALUE_VIOLATIONS_SQL = over_models(
    """
select 'stg_customers.country_code' as check_name, country_code as value, count(*)::bigint as occurrences
from stg_customers where country_code is not null and country_code not in ('VN', 'SG', 'TH') group by 2
union all
select 'stg_orders.order_status', order_status, count(*) from stg_orders
where order_status is not null and order_status not in ('placed', 'paid', 'shipped', 'completed', 'cancelled') group by 2
union all
select 'dim_customers.customer_segment', customer_segment, count(*) from dim_customers
where customer_segment is not null and customer_segment not in ('high_value', 'active', 'prospect') group by 2
"""
)

NONPOSITIVE_VALUES_SQL = over_models(
    """
select check_name, f::bigint as failures, case when f = 0 then 'pass' else 'error' end as status from (
  select 'stg_order_items.quantity' as check_name, count(*) filter (where quantity <= 0) as f from stg_order_items
  union all select 'fct_orders.gross_order_amount', count(*) filter (where gross_order_amount <= 0) from fct_orders
  union all select 'fct_daily_revenue.order_count', count(*) filter (where order_count <= 0) from daily_revenue
)
"""
)

FUTURE_DATES_SQL = over_models(
    """
select check_name, f::bigint as failures, case when f = 0 then 'pass' else 'error' end as status from (
  select 'stg_orders.order_date' as check_name, count(*) filter (where order_date > date '2026-01-03') as f
  from stg_orders
  union all select 'fct_daily_revenue.revenue_date', count(*) filter (where revenue_date > date '2026-01-03')
  from daily_revenue
)
"""
)


def _missing_sql() -> str:
    parts = []
    for table in RAW_TABLES:
        for f in RAW_SCHEMAS[table].fields:
            if (table, f.name) in NULLABLE_RAW_COLUMNS:
                continue
            parts.append(
                f"select '{table}' as table_name, '{f.name}' as column_name, "
                f"count(*) filter (where {f.name} is null) as n from {table}"
            )
    return (
        "select table_name, column_name, n::bigint as null_rows from ("
        + " union all ".join(parts)
        + ") where n > 0"
    )


MISSING_REQUIRED_VALUES_SQL = _missing_sql()

ORDER_AMOUNT_MISMATCH_SQL = over_models(
    """
select o.order_id, o.gross_order_amount, e.expected_amount
from fct_orders o
join (select order_id, sum(line_amount)::decimal(28,2) as expected_amount from fct_order_items group by 1) e
  using (order_id)
where abs(o.gross_order_amount - e.expected_amount) > 0.01
"""
)

PAID_ORDERS_WITHOUT_PAYMENT_SQL = over_models(
    """
select order_id, order_status, paid_amount from fct_orders where is_paid_order and paid_amount <= 0
"""
)

SOURCE_FRESHNESS_SQL = """
with t as (
  select 'shop_customers' as table_name, max(_loaded_at) as max_loaded_at from shop_customers
  union all select 'shop_orders', max(_loaded_at) from shop_orders
  union all select 'shop_order_items', max(_loaded_at) from shop_order_items
  union all select 'shop_products', max(_loaded_at) from shop_products
  union all select 'shop_payments', max(_loaded_at) from shop_payments
), a as (
  select table_name, max_loaded_at,
         floor(epoch_us(timestamp '2026-01-03 00:00:00') - epoch_us(max_loaded_at)) // 1000000 as age
  from t
)
select table_name, max_loaded_at, age::bigint as age_seconds,
       case when max_loaded_at is null or age > 259200 then 'error' when age > 86400 then 'warn' else 'pass' end
         as status
from a
"""

ENFORCE_FCT_ORDERS_CONTRACT_SQL = """
select 'order_id' as column_name, 'null' as problem, 0::bigint as rows where false
"""
