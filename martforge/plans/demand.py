"""How many units of each product will probably sell in the next four weeks, for restocking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import date_literal
from martforge.operators.marts import not_cancelled
from martforge.plans.models import ShopModels
from martforge.sources.storage import stored

AS_OF = dt.date(2025, 10, 1)
PERIOD_DAYS = 28
# A year of periods to learn from, and the latest ones, whose mean is the shop's present level of sales.
PERIODS, LEVEL_PERIODS = 13, 3


def units_by_period(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product, an array ``units`` of those sold in each of the last 13 periods of 28 days before ``as_of``, latest first.

    Partial sums are built before the shuffle, so a bestseller sends one row per task.
    """
    first_day = as_of - dt.timedelta(days=PERIODS * PERIOD_DAYS)
    sold = lines.where(not_cancelled() & (F.col("order_date") >= date_literal(first_day)) & (F.col("order_date") < date_literal(as_of)))
    period = F.floor((F.date_diff(date_literal(as_of), "order_date") - 1) / PERIOD_DAYS)
    sums = [F.coalesce(F.sum(F.when(period == n, F.col("quantity"))), F.lit(0)) for n in range(PERIODS)]
    return sold.groupBy("product_id").agg(F.array(*sums).alias("units"))


def demand_forecast(lines: DataFrame, products: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per product: ``units_before`` in the 28 days before ``as_of`` and ``forecast_units`` in the 28 days from then on.

    One period of a single product is mostly chance, so the forecast is the
    median of up to 13.  Before that, each period is scaled from the shop's
    sales at the time to its present level, so growth and seasons that all
    products share don't count as a product's own.  Periods before the shop's
    first sale or the product's creation are left out.  The median keeps the
    sum of absolute errors small; it is lower than the mean for products that
    rarely sell, so add safety stock where running out is costly.
    """
    units = stored(units_by_period(lines, as_of), "units-by-period")
    totals = [t or 0 for t in units.agg(*[F.sum(F.col("units")[n]) for n in range(PERIODS)]).first()]
    known = max((n + 1 for n, total in enumerate(totals) if total > 0), default=1)
    level = sum(totals[:LEVEL_PERIODS]) / min(known, LEVEL_PERIODS)
    scaled = F.array(*[F.col("units")[n] * F.lit(level / total if total > 0 else 0.0) for n, total in enumerate(totals[:known])])

    age = F.date_diff(date_literal(as_of), F.col("created_at").cast("date"))
    periods = F.least(F.lit(known), F.greatest(F.lit(1), F.ceil(age / PERIOD_DAYS).cast("int")))
    in_order = F.array_sort(F.slice(scaled, 1, F.coalesce(periods, F.lit(known))))
    middle = F.size("in_order") / 2
    median = (F.col("in_order")[F.ceil(middle).cast("int") - 1] + F.col("in_order")[F.floor(middle).cast("int")]) / 2
    return (
        products.join(units, "product_id", "left").withColumn("in_order", in_order)
        .select(
            "product_id", F.coalesce(F.col("units")[0], F.lit(0)).cast("long").alias("units_before"),
            F.greatest(F.coalesce(median, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
        )
    )


def product_demand_forecast(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The forecast for every product of the catalogue."""
    m = ShopModels(spark, location)
    return demand_forecast(m.fct_order_items, m.dim_products, as_of)
