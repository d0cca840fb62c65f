"""Jobs that return the staged relations, intermediates and marts of one folder.

Each job takes ``(spark, location)``, where ``location`` is the folder of raw
Parquet tables.  Staged relations are lazy and also published as temporary
views under their model names, since staging is meant to be queried, not
stored.  The facts and dimensions are rebuilt as stored tables and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.build import write_fct_orders, write_mart
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.sources.sinks import publish_view
from martforge.sources.storage import new_workspace


def stg_customers(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned customers, published as the view ``stg_customers``."""
    return publish_view(ShopModels(spark, location).stg_customers, "stg_customers")


def stg_orders(spark: SparkSession, location: str) -> DataFrame:
    """Orders from the date floor on with a cleaned status, as the view ``stg_orders``."""
    return publish_view(ShopModels(spark, location).stg_orders, "stg_orders")


def stg_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Lines with prices in exact dollars, as the view ``stg_order_items``."""
    return publish_view(ShopModels(spark, location).stg_order_items, "stg_order_items")


def stg_products(spark: SparkSession, location: str) -> DataFrame:
    """The cleaned catalogue, as the view ``stg_products``."""
    return publish_view(ShopModels(spark, location).stg_products, "stg_products")


def stg_payments(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned payments in exact dollars, as the view ``stg_payments``."""
    return publish_view(ShopModels(spark, location).stg_payments, "stg_payments")


def order_item_aggregates(spark: SparkSession, location: str) -> DataFrame:
    """Per order: line count, quantity and gross amount."""
    return ShopModels(spark, location).order_item_aggregates


def order_payment_aggregates(spark: SparkSession, location: str) -> DataFrame:
    """Per order: paid, refunded, last payment time and failed attempts."""
    return ShopModels(spark, location).order_payment_aggregates


def orders_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Every staged order with its line and payment measures."""
    return ShopModels(spark, location).orders_enriched


def fct_orders(spark: SparkSession, location: str) -> DataFrame:
    """The order fact: checked against its contract, stored by order month and read back."""
    return write_fct_orders(ShopModels(spark, location), f"{new_workspace(spark, 'marts')}/fct_orders", "build").read()


def _stored(spark: SparkSession, location: str, name: str) -> DataFrame:
    df = getattr(ShopModels(spark, location), name)
    return write_mart(name, df, f"{new_workspace(spark, 'marts')}/{name}", "build").read()


def fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    """The order-line fact with current product cost and margin."""
    return _stored(spark, location, "fct_order_items")


def customer_order_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Per customer order metrics over orders not cancelled."""
    return ShopModels(spark, location).customer_order_metrics


def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """The customer dimension with value segments."""
    return _stored(spark, location, "dim_customers")


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    """The product dimension."""
    return _stored(spark, location, "dim_products")


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue over all current data."""
    return ShopModels(spark, location).daily_revenue


def monthly_customer_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Monthly paid-order revenue per customer, sorted."""
    return ShopModels(spark, location).monthly_customer_revenue


# The same models stated in SQL, for comparison in tests.
STG_CUSTOMERS_SQL = over_models("select * from stg_customers")
STG_ORDERS_SQL = over_models("select * from stg_orders")
STG_ORDER_ITEMS_SQL = over_models("select * from stg_order_items")
STG_PRODUCTS_SQL = over_models("select * from stg_products")
STG_PAYMENTS_SQL = over_models("select * from stg_payments")
ORDER_ITEM_AGGREGATES_SQL = over_models("select * from order_item_aggregates")
ORDER_PAYMENT_AGGREGATES_SQL = over_models("select * from order_payment_aggregates")
ORDERS_ENRICHED_SQL = over_models("select * from orders_enriched")
FCT_ORDERS_SQL = over_models("select * from fct_orders")
FCT_ORDER_ITEMS_SQL = over_models("select * from fct_order_items")
CUSTOMER_ORDER_METRICS_SQL = over_models("select * from customer_order_metrics")
DIM_CUSTOMERS_SQL = over_models("select * from dim_customers")
DIM_PRODUCTS_SQL = over_models("select * from dim_products")
MONTHLY_CUSTOMER_REVENUE_SQL = over_models(
    """
select date_trunc('month', order_date)::date as revenue_month, customer_id,
       count(*)::bigint as order_count, sum(net_paid_amount)::decimal(28,2) as net_revenue
from fct_orders
where is_paid_order
group by 1, 2
order by revenue_month, customer_id nulls last
"""
)
