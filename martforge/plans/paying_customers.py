"""Paying customers of any period, answered from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.intermediate import PAID_ORDER_STATUSES
from martforge.operators.periods import customers_per_period, daily_customer_summaries
from martforge.plans.models import ShopModels
from martforge.sources.storage import new_workspace
from martforge.sources.tables import StoredTable, month_period

PERIODS = (1, 30, 365)


def customer_summary_table(spark: SparkSession, root: str) -> StoredTable:
    """Stored daily summaries, a file per month."""
    return StoredTable(spark, root, period_of=month_period("order_date"), sort_by=("order_date",), layout="hash")


def store_customer_summaries(models: ShopModels, table: StoredTable, label: str) -> None:
    """Summarise the paying customers of every order date.

    Whether an order is paid follows from its status, so lines and payments
    are not read.
    """
    paying = models.stg_orders.where(F.col("order_status").isin(*PAID_ORDER_STATUSES) & F.col("customer_id").isNotNull())
    table.replace_all(daily_customer_summaries(paying), label, "Orders and a sketch of the paying customers per order date.")


def paying_customers_any_period(spark: SparkSession, location: str) -> DataFrame:
    """Different paying customers in the day, the 30 days and the 365 days that end with each calendar day."""
    table = customer_summary_table(spark, new_workspace(spark, "daily_customers"))
    store_customer_summaries(ShopModels(spark, location), table, "build")
    return customers_per_period(table.read(), PERIODS)
