"""How long orders stay in each status, from a type-2 history of the order table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import clean_lower
from martforge.operators.history import VALID_FROM, VALID_TO
from martforge.plans.history_runs import history_table, read_history, snapshot_extracts
from martforge.plans.models import ShopModels
from martforge.sources.storage import new_workspace
from martforge.sources.tables import StoredTable

ORDER_COLUMNS = ("order_id", "status", "updated_at")
CURRENT_ORDERS_AS_OF = dt.datetime(2026, 1, 3, 0, 0, 0)


def build_order_history(spark: SparkSession, location: str, table: StoredTable) -> StoredTable:
    """Snapshot each dated extract of the orders, then the current table; orders that left are closed."""
    m = ShopModels(spark, location)
    return snapshot_extracts(table, m.raw("shop_orders_extracts"), m.raw("shop_orders"), CURRENT_ORDERS_AS_OF, ORDER_COLUMNS)


def status_stays(history: DataFrame) -> DataFrame:
    """The unbroken times that each order spent in one status.

    Versions that follow each other without a gap and share a cleaned status
    are one stay; NULL is a status of its own.  ``left_at`` is NULL while the
    stay goes on.  An order has one version per change, so its window is small,
    and the shuffle by order serves the grouping as well.
    """
    versions = history.select("order_id", clean_lower("status").alias("order_status"), VALID_FROM, VALID_TO)
    by_time = Window.partitionBy("order_id").orderBy(VALID_FROM)
    goes_on = (F.lag(VALID_TO).over(by_time) == F.col(VALID_FROM)) & F.lag("order_status").over(by_time).eqNullSafe(F.col("order_status"))
    marked = versions.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    return (
        marked.withColumn("stay", F.sum("starts").over(by_time)).groupBy("order_id", "stay")
        .agg(
            F.max("order_status").alias("order_status"),
            F.min(VALID_FROM).alias("entered_at"),
            F.max_by(VALID_TO, VALID_FROM).alias("left_at"),
        )
        .select("order_id", "order_status", "entered_at", "left_at")
    )


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Every stay of every order in a status, over all extracts and the current table."""
    table = history_table(spark, new_workspace(spark, "order_history"))
    return status_stays(read_history(build_order_history(spark, location, table), ORDER_COLUMNS))
