"""Stored orders that can be found by id or customer without reading all of them.

Orders are stored in date order, so the rows of one customer are spread over all
files and their minimum and maximum tell a reader nothing.  A Bloom filter per
row group does: Parquet readers skip every row group that surely lacks the value.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.reports import top_customers_by_value
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.sources.catalogue import write_build
from martforge.sources.storage import new_workspace

# Spark hands a list of values to the Parquet reader one by one only up to this length.
VALUES_PER_FILTER = 10


def find_rows(rows: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` is one of ``values``, a short list, as filters that the Parquet reader can use."""
    parts = [F.col(column).isin(values[i : i + VALUES_PER_FILTER]) for i in range(0, len(values), VALUES_PER_FILTER)]
    return rows.where(reduce(or_, parts, F.lit(False)) if parts else F.lit(False))


def write_searchable_orders(orders: DataFrame, folder: str) -> str:
    """Store the order fact for searches by order and by customer; returns the folder of its files."""
    return write_build(orders, folder, ("order_date", "order_id"), look_up_by=("order_id", "customer_id"))


def orders_of_top_customers(spark: SparkSession, location: str, customers: int = 10) -> DataFrame:
    """All orders of the most valuable customers, for their account managers."""
    models = ShopModels(spark, location)
    orders = spark.read.parquet(write_searchable_orders(models.fct_orders, new_workspace(spark, "searchable_orders")))
    models.use_stored("orders_enriched", orders)
    top = top_customers_by_value(models.dim_customers, customers).select("customer_id").collect()
    return find_rows(orders, "customer_id", [r.customer_id for r in top])


ORDERS_OF_TOP_CUSTOMERS_SQL = over_models(
    """
select * from fct_orders
where customer_id in (select customer_id from dim_customers order by lifetime_value desc, customer_id limit 10)
"""
)
