"""Daily revenue kept exact while orders, lines and payments stream in.

The three raw streams are read as one, each row tagged with its table, and
folded by a single streaming aggregation keyed by ``order_id``.  Spark's
state store keeps, per order, what the order fact needs: the latest order
row, line counts and amounts, paid and refunded money, the last successful
payment and failed attempts, plus every order date the order has had.  So a
refund that lands weeks late updates its order without any rescan.

Each micro-batch emits the orders it changed.  They are merged into a
stored order fact laid out by month, rewriting only the months the changed
orders are or were in; the days those orders are or were on are then
recomputed from those months alone and replaced in the stored daily
revenue, and a day left with no qualifying order is deleted.  Both tables
commit under the batch id, so a batch replayed after a restart skips what
it already committed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martforge.functions import cents_to_dollars, clean_lower, date_literal
from martforge.operators.intermediate import PAID_ORDER_STATUSES
from martforge.operators.marts import fct_orders as order_fact_columns
from martforge.operators.revenue import daily_revenue
from martforge.operators.staging import DEFAULT_MINIMUM_ORDER_DATE
from martforge.schemas import RAW_SCHEMAS
from martforge.sources.tables import StoredTable, month_period
from martforge.streaming.payment_aggregates import batch_label

STREAMED = ("shop_orders", "shop_order_items", "shop_payments")
SOURCE = "_table"


def _wide_schema() -> StructType:
    fields: dict[str, StructField] = {}
    for name in STREAMED:
        for f in RAW_SCHEMAS[name].fields:
            fields.setdefault(f.name, f)
    return StructType([StructField(SOURCE, StringType()), *fields.values()])


def _as_wide(df: DataFrame, name: str, wide: StructType) -> DataFrame:
    cols = [F.lit(name).alias(SOURCE)]
    for f in wide.fields[1:]:
        cols.append(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def order_state(rows: DataFrame) -> DataFrame:
    """Per order, everything the order fact needs, as one aggregation over tagged raw rows.

    Works on a batch or a stream alike; on a stream Spark keeps it as state.
    """
    is_order = F.col(SOURCE) == "shop_orders"
    is_line = F.col(SOURCE) == "shop_order_items"
    is_payment = F.col(SOURCE) == "shop_payments"
    status = clean_lower("payment_status")
    amount = cents_to_dollars("amount_cents")
    line_amount = (F.col("quantity").cast("decimal(20,0)") * cents_to_dollars("unit_price_cents")).cast("decimal(18,2)")
    order_row = F.struct(
        F.col("customer_id"), clean_lower("status").alias("order_status"), F.col("order_date"),
        F.col("created_at"), F.col("updated_at"),
    )
    zero = F.lit(Decimal("0.00"))
    return rows.groupBy("order_id").agg(
        F.max_by(F.when(is_order, order_row), F.when(is_order, F.col("_loaded_at"))).alias("o"),
        F.collect_set(F.when(is_order, F.col("order_date"))).alias("order_dates"),
        F.count(F.when(is_line, F.lit(1))).alias("line_count"),
        F.coalesce(F.sum(F.when(is_line, F.col("quantity"))), F.lit(0).cast("bigint")).alias("item_quantity"),
        F.coalesce(F.sum(F.when(is_line, line_amount)), zero).alias("gross"),
        F.coalesce(F.sum(F.when(is_payment & (status == "succeeded"), amount)), zero).alias("paid"),
        F.coalesce(F.sum(F.when(is_payment & (status == "refunded"), amount)), zero).alias("refunded"),
        F.max(F.when(is_payment & (status == "succeeded"), F.col("paid_at"))).alias("last_paid_at"),
        F.count(F.when(is_payment & (status == "failed"), F.lit(1))).alias("failed_payment_count"),
    )


def order_fact_from_state(state: DataFrame, minimum_order_date: dt.date | str) -> DataFrame:
    """Order-fact rows of the orders in ``state`` that have an order row on or after the date floor."""
    staged = state.where(F.col("o").isNotNull() & (F.col("o.order_date") >= date_literal(minimum_order_date)))
    enriched = staged.select(
        "order_id",
        F.col("o.customer_id").alias("customer_id"),
        F.col("o.order_status").alias("order_status"),
        F.col("o.order_date").alias("order_date"),
        F.col("o.created_at").alias("created_at"),
        F.col("o.updated_at").alias("updated_at"),
        "line_count",
        "item_quantity",
        F.col("gross").alias("gross_order_amount"),
        F.col("paid").alias("paid_amount"),
        F.col("refunded").alias("refunded_amount"),
        (F.col("paid") - F.col("refunded")).alias("net_paid_amount"),
        "last_paid_at",
        "failed_payment_count",
        F.col("o.order_status").isin(*PAID_ORDER_STATUSES).alias("is_paid_order"),
    )
    return order_fact_columns(enriched)


class DailyRevenueUpsert:
    """State and storage of the streaming daily revenue job under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.datetime | None = None,
        minimum_order_date: dt.date | str = DEFAULT_MINIMUM_ORDER_DATE,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.minimum_order_date = minimum_order_date
        self.orders = StoredTable(
            spark, f"{self.root}/fct_orders", period_of=month_period("order_date"), sort_by=("order_date", "order_id"),
        )
        self.revenue = StoredTable(
            spark, f"{self.root}/daily_revenue", period_of=month_period("revenue_date"),
            sort_by=("revenue_date",), layout="hash",
        )

    def _stamp(self) -> Column:
        if self.as_of is None:
            return F.localtimestamp()
        return F.lit(self.as_of.isoformat(" ")).cast("timestamp_ntz")

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of changed order states into the stored tables."""
        label = batch_label(batch_id)
        changed = changed.persist()
        try:
            days = changed.select(F.explode("order_dates").alias("revenue_date")).distinct()
            month = month_period("revenue_date")
            months = sorted({str(r[0]) for r in days.select(month(days)).distinct().collect()})
            fresh_orders = order_fact_from_state(changed, self.minimum_order_date)

            snap = self.orders.snapshot()
            if snap is None or snap.label < label:
                if snap is None:
                    stored = fresh_orders.limit(0)
                else:
                    stored = self.orders.read(periods=[m for m in months if m in snap.segments], snapshot=snap)
                kept = stored.join(changed.select("order_id"), "order_id", "left_anti")
                self.orders.replace_periods(kept.unionByName(fresh_orders), label, periods=months)

            rsnap = self.revenue.snapshot()
            if rsnap is not None and rsnap.label >= label:
                return
            osnap = self.orders.snapshot()
            in_months = self.orders.read(periods=[m for m in months if m in osnap.segments], snapshot=osnap)
            on_days = in_months.join(days.withColumnRenamed("revenue_date", "order_date"), "order_date", "left_semi")
            recomputed = daily_revenue(on_days, self._stamp())
            if rsnap is None:
                old = recomputed.limit(0)
            else:
                old = self.revenue.read(periods=[m for m in months if m in rsnap.segments], snapshot=rsnap)
            kept_days = old.join(days, "revenue_date", "left_anti")
            self.revenue.replace_periods(kept_days.unionByName(recomputed), label, periods=months)
        finally:
            changed.unpersist()

    def run(self, landing: dict[str, str], checkpoint: str, max_files_per_trigger: int = 32) -> DataFrame:
        """Process every landed file not yet seen; ``landing`` maps table name to path or glob."""
        wide = _wide_schema()
        streams = [
            _as_wide(
                self.spark.readStream.schema(RAW_SCHEMAS[name])
                .option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(path),
                name,
                wide,
            )
            for name, path in landing.items()
        ]
        rows = streams[0]
        for s in streams[1:]:
            rows = rows.unionByName(s)
        query = (
            order_state(rows)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        """The stored daily revenue."""
        if self.revenue.exists():
            return self.revenue.read()
        return self.spark.createDataFrame([], daily_revenue(self.spark.createDataFrame([], _empty_fact_schema())).schema)


def _empty_fact_schema() -> StructType:
    from martforge.schemas import FCT_ORDERS_CONTRACT

    return FCT_ORDERS_CONTRACT
