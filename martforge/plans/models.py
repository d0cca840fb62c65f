"""The shop's model graph over one folder of raw tables.

``ShopModels`` builds each relation lazily and once, so a job that needs both
the order fact and the customer dimension composes them into one Catalyst
plan, where a shared sub-plan can reuse its exchange.  Callers decide what to
compute or write; only models cut to a date run a small job, which finds the
window's range of order ids.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import date_literal

from martforge.operators import intermediate, marts, revenue, staging
from martforge.operators.incremental import id_block, rows_of_likely_ids, rows_of_listed_ids
from martforge.sources.raw import read_source

# A window of up to so many orders sends their ids to every task, in some 16 MB, so that no other line is shuffled.
FEW_ORDERS = 500_000
# A larger window sends its ids as one number for each block of 64 ids, as long as they lie in up to so many blocks.
# Ids scattered over more blocks are hashed, which drops most other lines before the shuffle.
FEW_BLOCKS = 500_000


class ShopModels:
    """Staged, intermediate and mart relations over the raw tables at ``location``.

    ``loaded_before`` replays the warehouse as it stood at that moment: every
    raw table is cut to rows whose ``_loaded_at`` is earlier.  ``tables``
    supplies raw tables as DataFrames instead, for instance rows landed by a
    stream so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        minimum_order_date: dt.date | str = staging.DEFAULT_MINIMUM_ORDER_DATE,
        high_value_threshold: Decimal | int | str = marts.DEFAULT_HIGH_VALUE_THRESHOLD,
        loaded_before: dt.datetime | None = None,
        tables: dict[str, DataFrame] | None = None,
        orders_dated_from: dt.date | None = None,
        order_ids: DataFrame | None = None,
    ):
        self.spark = spark
        self.location = location
        self.minimum_order_date = minimum_order_date
        self.high_value_threshold = high_value_threshold
        self.loaded_before = loaded_before
        self.tables = dict(tables or {})
        self.orders_dated_from = orders_dated_from
        self.order_ids = order_ids
        self._stored: dict[str, DataFrame] = {}

    def orders_from(self, start: dt.date) -> ShopModels:
        """The same models cut to orders dated on or after ``start``.

        Lines and payments are semi-joined to those orders *before* they are
        aggregated, so an incremental run reads every line once but shuffles
        and aggregates only the lines of its window.
        """
        return ShopModels(
            self.spark,
            self.location,
            self.minimum_order_date,
            self.high_value_threshold,
            self.loaded_before,
            self.tables,
            start,
        )

    def for_orders(self, order_ids: DataFrame) -> ShopModels:
        """The same models cut to the orders whose ids ``order_ids`` lists.

        As with ``orders_from``, lines and payments are cut before they are
        aggregated, so the work follows the number of orders asked for.
        """
        return ShopModels(
            self.spark,
            self.location,
            self.minimum_order_date,
            self.high_value_threshold,
            self.loaded_before,
            self.tables,
            self.orders_dated_from,
            order_ids.select("order_id"),
        )

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Take relation ``name`` from a stored table from now on, instead of computing it.

        Relations planned so far are planned anew when next asked for, so they read the stored table too.
        """
        self._stored[name.replace("fct_daily_revenue", "daily_revenue")] = df
        planned = [n for n in self.__dict__ if isinstance(getattr(type(self), n, None), cached_property)]
        for relation in planned:
            del self.__dict__[relation]
        self.__dict__.update(self._stored)

    @cached_property
    def _window_ids(self) -> tuple[int, int, int, int]:
        """Lowest and highest id of the window's orders, their number and about how many blocks of ids they lie in.

        A scan of the orders alone finds all four.
        """
        first, last, orders, blocks = self.stg_orders.agg(
            F.min("order_id"), F.max("order_id"), F.count("order_id"), F.approx_count_distinct(id_block("order_id"))
        ).first()
        return (0, -1, 0, 0) if first is None else (first, last, orders, blocks)

    def _of_window(self, df: DataFrame) -> DataFrame:
        if self.orders_dated_from is None and self.order_ids is None:
            return df
        ids = self.stg_orders.select("order_id")
        if self.orders_dated_from is not None:
            # Ids rise with time, so this range lets the scan skip the row groups of older orders.
            first, last, orders, blocks = self._window_ids
            df = df.where(F.col("order_id").between(first, last))
            # Orders dated ahead bring ids from several months into the window, so the range holds many other orders.
            if orders <= FEW_ORDERS:
                ids = F.broadcast(ids)
            elif blocks <= FEW_BLOCKS:
                return rows_of_listed_ids(df, ids, "order_id")
            else:
                df = rows_of_likely_ids(df, ids, "order_id")
        return df.join(ids, "order_id", "left_semi").select(*df.columns)

    def raw(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.location is None:
            raise KeyError(f"no raw table {name!r} given")
        return read_source(self.spark, self.location, name, self.loaded_before)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("shop_customers"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        staged = staging.stg_orders(self.raw("shop_orders"), self.minimum_order_date)
        if self.orders_dated_from is not None:
            staged = staged.where(F.col("order_date") >= date_literal(self.orders_dated_from))
        if self.order_ids is not None:
            staged = staged.join(self.order_ids, "order_id", "left_semi")
        return staged

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._of_window(staging.stg_order_items(self.raw("shop_order_items")))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw("shop_products"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._of_window(staging.stg_payments(self.raw("shop_payments")))

    # intermediates
    @cached_property
    def order_item_aggregates(self) -> DataFrame:
        return intermediate.order_item_aggregates(self.stg_order_items)

    @cached_property
    def order_payment_aggregates(self) -> DataFrame:
        return intermediate.order_payment_aggregates(self.stg_payments)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return intermediate.orders_enriched(
            self.stg_orders, self.order_item_aggregates, self.order_payment_aggregates
        )

    # marts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.orders_enriched)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.stg_order_items, self.stg_orders, self.stg_products)

    @cached_property
    def customer_order_metrics(self) -> DataFrame:
        return marts.customer_order_metrics(self.orders_enriched)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.customer_order_metrics, self.high_value_threshold)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return revenue.daily_revenue(self.fct_orders)

    @cached_property
    def monthly_customer_revenue(self) -> DataFrame:
        return revenue.monthly_customer_revenue(self.fct_orders)
