"""Extracts, lookups and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import iso_day_of_week, mask_email, month_start
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.sources.storage import new_workspace
from martforge.sources.tables import StoredTable

DEFAULT_COUNTRY = "SG"


def restricted_customers(customers: DataFrame, country: str) -> DataFrame:
    """A shareable slice of the customer dimension: one country, e-mail masked, no names.

    This is a copy to hand out, not access control.
    """
    return customers.where(F.col("country_code") == F.lit(country)).select(
        "customer_id",
        "country_code",
        mask_email("email").alias("masked_email"),
        "customer_segment",
        "lifetime_order_count",
        "lifetime_value",
    )


def restricted_customer_extract(spark: SparkSession, location: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Write the extract for ``country`` as its own stored table and return it."""
    table = StoredTable(spark, f"{new_workspace(spark, 'restricted_customer_extract')}/customers_{country.lower()}")
    table.replace_all(
        restricted_customers(ShopModels(spark, location).dim_customers, country),
        f"extract {country}",
        comment=f"Customers of {country} with masked e-mail, for sharing.",
    )
    return table.read()


def lookup(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``; a key listed twice gives one row.

    A semi join: Spark broadcasts the batch of keys when its measured size
    allows, otherwise both sides are shuffled on the key.
    """
    return df.join(keys.select(F.col(keys.columns[0]).alias(key)), key, "left_semi")


def calendar_spine(dates: DataFrame, date_column: str) -> DataFrame:
    """One row per calendar day from the earliest to the latest date, with weekday and month.

    The range is one min/max aggregate; the days are generated from it, so
    the output grows with the span of the calendar, not with the data.
    """
    bounds = dates.agg(F.min(date_column).alias("lo"), F.max(date_column).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("interval 1 day"))).alias("date_day")
    )
    return days.select(
        "date_day", iso_day_of_week("date_day").alias("day_of_week"), month_start("date_day").alias("month_start")
    )


def revenue_calendar(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily revenue on every day of the spine, zeros where a day has no row."""
    zero = F.lit(0).cast("bigint")
    money0 = F.lit("0.00").cast("decimal(18,2)")
    d = daily.select(
        F.col("revenue_date").alias("date_day"),
        "order_count",
        "paid_order_count",
        "gross_order_amount",
        "net_revenue",
        "average_paid_order_value",
    )
    return spine.select("date_day").join(d, "date_day", "left").select(
        "date_day",
        F.coalesce("order_count", zero).alias("order_count"),
        F.coalesce("paid_order_count", zero).alias("paid_order_count"),
        F.coalesce("gross_order_amount", money0).alias("gross_order_amount"),
        F.coalesce("net_revenue", money0).alias("net_revenue"),
        "average_paid_order_value",
    )


def date_spine(spark: SparkSession, location: str) -> DataFrame:
    """Every day across the staged orders' date range."""
    return calendar_spine(ShopModels(spark, location).stg_orders, "order_date")


def daily_revenue_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue over every calendar day of the order range."""
    m = ShopModels(spark, location)
    return revenue_calendar(calendar_spine(m.stg_orders, "order_date"), m.daily_revenue)


# The same extracts stated in SQL over the model CTEs, for comparison in tests.
DATE_SPINE_SQL = over_models(
    """
select d::date as date_day, isodow(d)::int as day_of_week, date_trunc('month', d)::date as month_start
from (select unnest(generate_series(min(order_date)::timestamp, max(order_date)::timestamp, interval 1 day)) as d
      from stg_orders)
"""
)
DAILY_REVENUE_CALENDAR_SQL = over_models(
    """
, spine as (
  select unnest(generate_series(min(order_date)::timestamp, max(order_date)::timestamp, interval 1 day))::date as date_day
  from stg_orders
)
select s.date_day, coalesce(r.order_count, 0)::bigint as order_count,
       coalesce(r.paid_order_count, 0)::bigint as paid_order_count,
       coalesce(r.gross_order_amount, 0)::decimal(18,2) as gross_order_amount,
       coalesce(r.net_revenue, 0)::decimal(18,2) as net_revenue, r.average_paid_order_value
from spine s left join daily_revenue r on r.revenue_date = s.date_day
"""
)
RESTRICTED_CUSTOMER_EXTRACT_SQL = over_models(
    """
select customer_id, country_code,
       case when email is null then null
            when position('@' in email) = 0 then '***'
            else left(email, 1) || '***' || substr(email, length(email) - strpos(reverse(email), '@') + 1)
       end as masked_email,
       customer_segment, lifetime_order_count, lifetime_value
from dim_customers where country_code = 'SG'
"""
)
