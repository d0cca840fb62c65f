"""A small copy of the raw tables for developers: related rows stay together, names and addresses don't come along."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import clean_lower
from martforge.operators.quality import union_all
from martforge.plans.models import ShopModels
from martforge.schemas import RAW_TABLES
from martforge.sources.raw import read_source, table_path
from martforge.sources.storage import new_workspace

# One customer in so many is copied, chosen by id, so every copy holds the same people.
ONE_CUSTOMER_IN = 16


def without_personal_data(customers: DataFrame, secret: str) -> DataFrame:
    """Customers with invented names and e-mail addresses; NULLs stay NULL.

    Stand-ins are digests keyed with ``secret``, so nobody without it can find
    out whether a known address is among them.  Addresses that differ only in
    case or outer spaces share a stand-in, so accounts of one person can still
    be found.  Names follow from the customer id and say nothing about the name.
    """

    def stand_in(start: str, value: Column, end: str = "", digits: int = 10) -> Column:
        return F.concat(F.lit(start), F.substring(F.sha2(F.concat(F.lit(f"{secret}{start}"), value), 256), 1, digits), F.lit(end))

    owner = F.col("customer_id").cast("string")
    return customers.withColumns({
        "first_name": F.when(F.col("first_name").isNotNull(), stand_in("Given-", owner)),
        "last_name": F.when(F.col("last_name").isNotNull(), stand_in("Family-", owner)),
        "email": stand_in("person-", clean_lower("email"), "@example.com", 40),
    })


def copy_for_developers(models: ShopModels, folder: str, one_customer_in: int = ONE_CUSTOMER_IN, secret: str | None = None) -> None:
    """Write the five raw tables to ``folder``, cut to some customers and everything that belongs to them.

    The folder can be read like the raw tables' own.  Orders of customers who
    were deleted since are copied too.  Each table is cut by the one written
    before it, so a reference that holds in the raw tables holds in the copy.
    Personal data is replaced before anything is written; the key for that is
    drawn anew for each copy unless ``secret`` names one, and isn't kept.
    """
    spark = models.spark

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(table_path(folder, name))
        return read_source(spark, folder, name)

    def chosen(name: str) -> DataFrame:
        return models.raw(name).where(F.col("customer_id") % one_customer_in == 0)

    def related(name: str, to: DataFrame, key: str) -> DataFrame:
        return models.raw(name).join(to, key, "left_semi").select(*models.raw(name).columns)

    write("shop_customers", without_personal_data(chosen("shop_customers"), secret or secrets.token_hex(32)))
    orders = write("shop_orders", chosen("shop_orders")).select("order_id")
    lines = write("shop_order_items", related("shop_order_items", orders, "order_id"))
    write("shop_payments", related("shop_payments", orders, "order_id"))
    write("shop_products", related("shop_products", lines.select("product_id").distinct(), "product_id"))


def developer_copy_of_raw_tables(spark: SparkSession, location: str, one_customer_in: int = ONE_CUSTOMER_IN) -> DataFrame:
    """Write a developers' copy of the raw tables; rows per copied table."""
    folder = new_workspace(spark, "developer_copy")
    copy_for_developers(ShopModels(spark, location), folder, one_customer_in)
    return union_all([
        read_source(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in RAW_TABLES
    ])


DEVELOPER_COPY_SQL = """
with o as (select order_id from shop_orders where customer_id % 16 = 0),
i as (select product_id from shop_order_items where order_id in (select order_id from o))
select 'shop_customers' as table_name, count(*)::bigint as row_count from shop_customers where customer_id % 16 = 0
union all select 'shop_orders', count(*) from o
union all select 'shop_order_items', count(*) from i
union all select 'shop_products', count(*) from shop_products where product_id in (select product_id from i)
union all select 'shop_payments', count(*) from shop_payments where order_id in (select order_id from o)
"""
