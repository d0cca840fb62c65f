"""Publish the marts under lasting table names for tools that only know names and files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import marts as mart_ops
from martforge.operators.contracts import enforce_contract
from martforge.operators.quality import union_all
from martforge.operators.revenue import daily_revenue
from martforge.plans.build import COLUMN_COMMENTS, MART_NAMES, TABLE_COMMENTS
from martforge.plans.models import ShopModels
from martforge.plans.revenue_runs import DAILY_REVENUE_COLUMN_COMMENTS, DAILY_REVENUE_COMMENT
from martforge.plans.shop_sql import over_models
from martforge.schemas import FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED
from martforge.sources.catalogue import location_of, publish_build, write_build
from martforge.sources.sinks import describe_columns
from martforge.sources.storage import new_workspace

SORTED_BY = {"fct_orders": ("order_date", "order_id"), "fct_daily_revenue": ("revenue_date",)}
FIRST_BUILD = dt.datetime(2025, 12, 1, 0, 0, 0)


def publish_marts(models: ShopModels, folder: str, database: str = "default") -> None:
    """Rebuild the five marts and move their names in ``database`` to the new files.

    All five are written before the first name moves, so if one fails, every
    name keeps its old table.  The customer dimension and daily revenue are
    computed from the order fact's files, so its joins run once.
    """
    spark = models.spark
    comments = COLUMN_COMMENTS | {"fct_daily_revenue": DAILY_REVENUE_COLUMN_COMMENTS}
    builds: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> None:
        builds[name] = write_build(describe_columns(df, comments[name]), f"{folder}/{name}", SORTED_BY.get(name, ()))

    write("fct_orders", enforce_contract(models.fct_orders, FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED))
    orders = spark.read.parquet(builds["fct_orders"])
    write("fct_order_items", models.fct_order_items)
    metrics = mart_ops.customer_order_metrics(orders)
    write("dim_customers", mart_ops.dim_customers(models.stg_customers, metrics, models.high_value_threshold))
    write("dim_products", models.dim_products)
    write("fct_daily_revenue", daily_revenue(orders))
    for name, path in builds.items():
        publish_build(spark, f"{database}.{name}", path, (TABLE_COMMENTS | {"fct_daily_revenue": DAILY_REVENUE_COMMENT})[name])


def published_rows(spark: SparkSession, database: str = "default") -> DataFrame:
    """Rows of every published mart, read by name and from all files in the table's folder."""

    def rows(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(column))

    found = []
    for name in MART_NAMES:
        table = f"{database}.{name}"
        files = spark.read.option("recursiveFileLookup", "true").parquet(location_of(spark, table))
        both = rows(spark.table(table), "rows_by_name").crossJoin(rows(files, "rows_in_files"))  # one row each
        found.append(both.select(F.lit(name).alias("table_name"), "rows_by_name", "rows_in_files"))
    return union_all(found)


def publish_marts_for_other_tools(
    spark: SparkSession, location: str, first_build: dt.datetime = FIRST_BUILD, database: str = "default"
) -> DataFrame:
    """Publish the marts as of ``first_build``, replace them by a build of all rows, and count what readers find."""
    folder = new_workspace(spark, "published_marts")
    publish_marts(ShopModels(spark, location, loaded_before=first_build), folder, database)
    publish_marts(ShopModels(spark, location), folder, database)
    return published_rows(spark, database)


PUBLISHED_MARTS_SQL = over_models(
    """
, counts as (
  select 'fct_orders' as table_name, count(*)::bigint as n from fct_orders
  union all select 'fct_order_items', count(*) from fct_order_items
  union all select 'dim_customers', count(*) from dim_customers
  union all select 'dim_products', count(*) from dim_products
  union all select 'fct_daily_revenue', count(*) from daily_revenue
)
select table_name, n as rows_by_name, n as rows_in_files from counts
"""
)
