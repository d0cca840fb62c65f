"""Merges into stored tables: changed customer details, and guarded revenue updates.

A merge reads and rewrites only the parts of a table that its updates fall
into, and publishes them in one commit; a merge that is refused or fails leaves
the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import ts_literal
from martforge.operators.incremental import SchemaChangeError, merge_by_key
from martforge.plans.models import ShopModels
from martforge.plans.revenue_runs import DEFAULT_CUT, daily_revenue_table
from martforge.plans.shop_sql import over_models
from martforge.sources.raw import latest_extract
from martforge.sources.storage import new_workspace, stored
from martforge.sources.tables import StoredTable

# Parts of the stored customer dimension; each holds the customers of one share of the key's hash values.
CUSTOMER_PARTS = 64
CONTACT_COLUMNS = ("customer_id", "first_name", "last_name", "customer_name", "email", "country_code", "created_at")


def customer_table(spark: SparkSession, root: str, parts: int = CUSTOMER_PARTS) -> StoredTable:
    """A stored customer dimension, split by a hash of the customer id."""
    return StoredTable(
        spark, root, period_of=lambda df: F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int"), sort_by=("customer_id",), layout="hash"
    )


def merge_into(table: StoredTable, updates: DataFrame, keys: list[str], label: str) -> list[str]:
    """Merge ``updates`` into a stored table by ``keys``; returns the parts rewritten.

    ``updates`` is read twice, so pass a stored or cheap frame.  The table's
    parts must follow from the keys.  Repeated keys and changed column types
    are refused with an error that names them; columns that the updates lack
    keep their stored values.
    """
    snap = table.snapshot()
    touched = sorted(str(r[0]) for r in updates.select(table.period_of(updates)).distinct().collect())
    held = table.read(periods=[p for p in touched if p in snap.segments], snapshot=snap)
    return table.replace_periods(merge_by_key(held, updates, keys), label, periods=touched)


def contact_updates(customers: DataFrame) -> DataFrame:
    """The columns of the customer dimension that come from the customer itself."""
    return customers.withColumn("customer_name", F.concat("first_name", F.lit(" "), "last_name")).select(*CONTACT_COLUMNS)


def merge_customer_contact_changes(spark: SparkSession, location: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Store the customer dimension as of the latest extract, then merge the customers loaded since ``cut``."""
    now = ShopModels(spark, location)
    before = ShopModels(spark, location, loaded_before=cut)
    before.tables["shop_customers"] = latest_extract(now.raw("customer_extracts"))
    table = customer_table(spark, new_workspace(spark, "dim_customers"))
    table.replace_all(before.dim_customers, "build from the latest extract")
    changed = now.stg_customers.where(F.col("_loaded_at") >= ts_literal(cut))
    merge_into(table, contact_updates(changed), ["customer_id"], "contact changes")
    return table.read()


def refuse_faulty_revenue_updates(spark: SparkSession, location: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Try two faulty merges and a sound one on stored daily revenue; what the table holds after each."""
    table = daily_revenue_table(spark, new_workspace(spark, "guarded_revenue"))
    table.replace_all(ShopModels(spark, location, loaded_before=cut).daily_revenue, "build")
    sound = stored(ShopModels(spark, location).daily_revenue, "revenue-updates")
    attempts = {
        "repeated_key": sound.union(sound),
        "changed_type": sound.withColumn("order_count", F.col("order_count").cast("string")),
        "sound": sound,
    }
    report = []
    for name, updates in attempts.items():
        accepted = try_merge(table, updates, ["revenue_date"], name) is None
        held = table.read().agg(F.count(F.lit(1)), F.sum("order_count"), F.sum("net_revenue").cast("decimal(28,2)")).first()
        report.append((name, accepted, *held))
    schema = "attempt string, accepted boolean, stored_days bigint, stored_orders bigint, stored_net_revenue decimal(28,2)"
    return spark.createDataFrame(report, schema)


def try_merge(table: StoredTable, updates: DataFrame, keys: list[str], label: str) -> str | None:
    """Merge, or say why the updates were refused; any other failure is raised."""
    try:
        merge_into(table, updates, keys, label)
    except SchemaChangeError as fault:
        return str(fault)
    except PySparkException as fault:
        if "updates repeat the key" not in str(fault):
            raise
        return str(fault)
    return None


# The raw tables as they were when the dimension was stored, under the names that the models read.
MERGED_CUSTOMERS_SQL = over_models(
    """
select coalesce(u.customer_id, s.customer_id) as customer_id,
       case when u.customer_id is null then s.first_name else u.first_name end as first_name,
       case when u.customer_id is null then s.last_name else u.last_name end as last_name,
       case when u.customer_id is null then s.customer_name else u.customer_name end as customer_name,
       case when u.customer_id is null then s.email else u.email end as email,
       case when u.customer_id is null then s.country_code else u.country_code end as country_code,
       case when u.customer_id is null then s.created_at else u.created_at end as created_at,
       s.first_order_date, s.most_recent_order_date, s.lifetime_order_count, s.lifetime_value, s.customer_segment
from dim_customers s full join updates u on u.customer_id = s.customer_id
"""
).replace(
    "with stg_customers as",
    """with updates as (
    select customer_id, trim(first_name, ' ') as first_name, trim(last_name, ' ') as last_name,
           trim(first_name, ' ') || ' ' || trim(last_name, ' ') as customer_name, lower(trim(email, ' ')) as email,
           upper(trim(country_code, ' ')) as country_code, created_at
    from memory.main.shop_customers where _loaded_at >= timestamp '2025-12-01'
),
shop_customers as (
    select *, extracted_at as _loaded_at from customer_extracts where extracted_at = (select max(extracted_at) from customer_extracts)
),
shop_orders as (select * from memory.main.shop_orders where _loaded_at < timestamp '2025-12-01'),
shop_order_items as (select * from memory.main.shop_order_items where _loaded_at < timestamp '2025-12-01'),
shop_payments as (select * from memory.main.shop_payments where _loaded_at < timestamp '2025-12-01'),
stg_customers as""",
    1,
)
