"""Customer accounts that belong to one person, found through shared e-mail addresses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import clean_lower
from martforge.operators.components import connected_components
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.sources.storage import stored


def person_of_account(emails: DataFrame) -> DataFrame:
    """``customer_id`` and ``person_id`` (the smallest id of the person's accounts) for every id in ``emails``.

    ``emails`` holds (``customer_id``, ``email``), any number per account.  Two
    accounts that share an address are one person, and so are chains of them.
    Case and outer spaces don't matter; NULL and empty addresses link nobody.

    Each account of an address is linked with the smallest one only, so an
    address shared by very many accounts gives as many links, not their square.
    """
    used = stored(emails.select("customer_id", clean_lower("email").alias("email")).distinct(), "account-addresses")
    known = used.where("email <> ''")
    # Stored apart from the accounts, so Spark can split the accounts of a very common address in the join.
    first = stored(
        known.groupBy("email").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "shared-addresses",
    )
    people = connected_components(known.join(first, "email").select(F.col("customer_id").alias("a"), "b"))
    accounts = used.select("customer_id").distinct()
    return accounts.join(people, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id")
    )


def identity_groups(emails: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every account with its person, the number of that person's accounts and their lifetime value together."""
    people = stored(person_of_account(emails), "people")
    value = metrics.select("customer_id", "lifetime_value")
    totals = stored(
        people.join(value, "customer_id", "left").groupBy("person_id").agg(
            F.count(F.lit(1)).alias("account_count"),
            F.coalesce(F.sum("lifetime_value"), F.lit(Decimal("0.00"))).cast("decimal(38,2)").alias("person_lifetime_value"),
        ),
        "person-totals",
    )
    return people.join(totals, "person_id").select("customer_id", "person_id", "account_count", "person_lifetime_value")


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """All accounts that ever were in the customer table, grouped into people."""
    m = ShopModels(spark, location)
    now, before = (m.raw(t).select("customer_id", "email") for t in ("shop_customers", "customer_extracts"))
    return identity_groups(now.union(before), m.customer_order_metrics)


CUSTOMER_IDENTITY_GROUPS_SQL = over_models(
    """
, seen as (
  select distinct customer_id, nullif(lower(trim(email, ' ')), '') as email from shop_customers
  union select distinct customer_id, nullif(lower(trim(email, ' ')), '') from customer_extracts
), linked as (
  select distinct a.customer_id, b.customer_id as other from seen a join seen b using (email)
), walked as (
  with recursive w as (
    select customer_id, customer_id as other from seen
    union select w.customer_id, l.other from w join linked l on l.customer_id = w.other
  ) select * from w
), people as (select customer_id, min(other) as person_id from walked group by 1),
totals as (
  select person_id, count(*)::bigint as account_count, coalesce(sum(lifetime_value), 0)::decimal(38,2) as person_lifetime_value
  from people left join customer_order_metrics using (customer_id) group by 1
)
select customer_id, person_id, account_count, person_lifetime_value from people join totals using (person_id)
"""
)
