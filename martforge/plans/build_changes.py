"""What a new build of the marts changes, column by column, for a look at it before it replaces the old one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import ts_literal
from martforge.operators.quality import union_all
from martforge.plans.build import write_marts
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import SHOP_MODELS_CTES
from martforge.sources.raw import latest_extract
from martforge.sources.storage import new_workspace
from martforge.sources.tables import StoredTable

MART_KEYS = {
    "fct_orders": "order_id", "fct_order_items": "order_item_id", "dim_customers": "customer_id", "dim_products": "product_id",
    "fct_daily_revenue": "revenue_date",
}
# Holds the time of the build, so it always differs.
BUILD_TIME = "dbt_updated_at"
OLD_PAYMENTS_BEFORE = dt.datetime(2025, 12, 18, 0, 0, 0)


def changed_columns(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Per column: keys added, keys removed, and keys in both tables whose values differ.

    Both tables are grouped by key in one shuffle, so no join follows.  NULLs
    equal each other; a column that one table lacks is NULL there.  Of rows that
    share a key the smallest counts, so exact copies count once, and rows
    without a key count as one.
    """
    types = {f.name: f.dataType for df in (old, new) for f in df.schema if f.name not in (key, BUILD_TIME)}

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        return df.select(key, F.struct(*values).alias(name))

    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True)
    rows = both.groupBy(key).agg(F.min("old").alias("old"), F.min("new").alias("new"))
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differs = [F.count_if(in_both & ~F.col("old")[c].eqNullSafe(F.col("new")[c])).alias(f"changed_{i}") for i, c in enumerate(types)]
    counts = rows.agg(F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"), *differs)
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col("added").alias("rows_added"), F.col("removed").alias("rows_removed"),
            F.col(f"changed_{i}").alias("rows_changed"),
        )
        for i, c in enumerate(types)
    ])))


def compare_builds(old: dict[str, StoredTable], new: dict[str, StoredTable]) -> DataFrame:
    """The changed columns of every mart between two stored builds."""
    return union_all([
        changed_columns(old[name].read(), new[name].read(), key).select(F.lit(name).alias("table_name"), "*")
        for name, key in MART_KEYS.items()
    ])


def compare_mart_builds(spark: SparkSession, location: str, payments_before: dt.datetime = OLD_PAYMENTS_BEFORE) -> DataFrame:
    """Build the marts from the latest extracts and earlier payments, then from current rows beside it, and compare.

    The new build has a folder of its own, so readers of the old one see no
    change until someone decides to replace it.
    """
    now = ShopModels(spark, location)
    then = ShopModels(spark, location, tables={
        "shop_customers": latest_extract(now.raw("customer_extracts")),
        "shop_orders": latest_extract(now.raw("shop_orders_extracts")),
        "shop_payments": now.raw("shop_payments").where(F.col("_loaded_at") < ts_literal(payments_before)),
    })
    folder = new_workspace(spark, "compared_builds")
    return compare_builds(write_marts(then, f"{folder}/old"), write_marts(now, f"{folder}/new"))


# Every value of every mart as text, one row per key and column.
_ALL_VALUES_SQL = "\nunion all\n".join(
    f"""select '{mart}' as table_name, k, column_name, v
from (select distinct {key}::varchar as k, columns(* exclude ({key}))::varchar from {mart.replace("fct_daily", "daily")})
unpivot include nulls (v for column_name in (columns(* exclude (k))))"""
    for mart, key in MART_KEYS.items()
)

_OLD_MODELS_CTES = (
    SHOP_MODELS_CTES
    .replace("from shop_payments", "from (select * from shop_payments where _loaded_at < timestamp '2025-12-18')")
    .replace("from shop_customers", """from (
        select *, extracted_at as _loaded_at from customer_extracts where extracted_at = (select max(extracted_at) from customer_extracts))""")
    .replace("from shop_orders", """from (
        select *, extracted_at as _loaded_at from shop_orders_extracts where extracted_at = (select max(extracted_at) from shop_orders_extracts))""")
)

COMPARED_BUILDS_SQL = f"""
select table_name, column_name, count(*) filter (where o.k is null)::bigint as rows_added, count(*) filter (where n.k is null)::bigint as rows_removed,
       count(*) filter (where o.k is not null and n.k is not null and o.v is distinct from n.v)::bigint as rows_changed
from ({_OLD_MODELS_CTES}{_ALL_VALUES_SQL}) o full join ({SHOP_MODELS_CTES}{_ALL_VALUES_SQL}) n using (table_name, column_name, k)
group by table_name, column_name
"""
