"""Whole-warehouse jobs: build the marts, run the declared checks, gate each layer.

``write_marts`` stages the raw tables as views, checks the order fact
against its contract inside the write, stores the five marts with their
descriptions, and feeds the customer dimension and daily revenue from the
*stored* order fact, so the staging and order joins run once per build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martforge.operators import marts as mart_ops
from martforge.operators import quality as q
from martforge.operators.contracts import ContractViolation, enforce_contract
from martforge.operators.revenue import daily_revenue
from martforge.plans import checks
from martforge.plans.history_runs import build_customer_history, history_table, read_history
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.plans.revenue_runs import DAILY_REVENUE_COLUMN_COMMENTS, DAILY_REVENUE_COMMENT, daily_revenue_table
from martforge.schemas import FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED
from martforge.sources.loading import SeedError, load_seed, read_seed
from martforge.sources.raw import table_path
from martforge.sources.sinks import describe_columns, publish_view, write_table
from martforge.sources.storage import new_workspace, stored
from martforge.sources.tables import StoredTable, month_period

MART_NAMES = ("fct_orders", "fct_order_items", "dim_customers", "dim_products", "fct_daily_revenue")

# Relations that several marts and checks read; jobs that need them more than once store them.
SHARED_BY_MARTS = ("order_item_aggregates", "order_payment_aggregates", "orders_enriched")

TABLE_COMMENTS = {
    "fct_orders": "One row per staged order with line, payment and paid-status measures.",
    "fct_order_items": "One row per order line with a staged order and a product; margin at current cost.",
    "dim_customers": "One row per staged customer with order metrics and a value segment.",
    "dim_products": "The staged product catalogue.",
}

COLUMN_COMMENTS = {
    "fct_orders": {
        "order_id": "Order id; the key.",
        "gross_order_amount": "Sum of the order's line amounts; 0.00 without lines.",
        "paid_amount": "Money received by successful payments.",
        "refunded_amount": "Money refunded.",
        "net_paid_amount": "Paid less refunded; may be negative.",
        "is_paid_order": "Status is paid, shipped or completed; NULL for an unknown status.",
    },
    "fct_order_items": {
        "unit_cost": "The product's current unit cost.",
        "line_cost": "Quantity times current unit cost.",
        "gross_margin": "Line amount less line cost.",
    },
    "dim_customers": {
        "customer_name": "First and last name joined by a space.",
        "lifetime_value": "Net paid over orders not cancelled.",
        "customer_segment": "high_value, active or prospect by lifetime value.",
    },
    "dim_products": {"unit_cost": "Unit cost in dollars."},
}


def fct_orders_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored order fact: months of order_date, rows in date order within each."""
    return StoredTable(spark, root, period_of=month_period("order_date"), sort_by=("order_date", "order_id"), layout="range")


def write_fct_orders(models: ShopModels, root: str, label: str) -> StoredTable:
    """Check the order fact against its contract while writing it, laid out by month.

    A schema problem raises before anything runs; a NULL order id fails the
    write job itself, before the commit, so the previous table stays.
    """
    table = fct_orders_table(models.spark, root)
    checked = enforce_contract(models.fct_orders, FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED)
    table.replace_all(describe_columns(checked, COLUMN_COMMENTS["fct_orders"]), label, TABLE_COMMENTS["fct_orders"])
    return table


def write_fct_orders_clustered(spark: SparkSession, location: str) -> DataFrame:
    """Store the order fact by order month, sorted by date, and read it back."""
    table = write_fct_orders(ShopModels(spark, location), f"{new_workspace(spark, 'fct_orders')}/fct_orders", "build")
    return table.read()


def write_mart(name: str, df: DataFrame, root: str, label: str) -> StoredTable:
    """Rebuild a mart in full, with its table and column descriptions."""
    return write_table(df, root, label, TABLE_COMMENTS.get(name), COLUMN_COMMENTS.get(name, {}))


def write_marts(models: ShopModels, warehouse: str, label: str = "build") -> dict[str, StoredTable]:
    """Publish the staged views and rebuild the five marts under ``warehouse``."""
    spark = models.spark
    for name in ("stg_customers", "stg_orders", "stg_order_items", "stg_products", "stg_payments"):
        publish_view(getattr(models, name), name)
    tables = {"fct_orders": write_fct_orders(models, f"{warehouse}/fct_orders", label)}
    stored_orders = tables["fct_orders"].read()

    def plain(name: str, df: DataFrame) -> StoredTable:
        return write_mart(name, df, f"{warehouse}/{name}", label)

    tables["fct_order_items"] = plain("fct_order_items", models.fct_order_items)
    metrics = mart_ops.customer_order_metrics(stored_orders)
    tables["dim_customers"] = plain(
        "dim_customers", mart_ops.dim_customers(models.stg_customers, metrics, models.high_value_threshold)
    )
    tables["dim_products"] = plain("dim_products", models.dim_products)
    revenue = daily_revenue_table(spark, f"{warehouse}/fct_daily_revenue")
    revenue.replace_all(
        describe_columns(daily_revenue(stored_orders), DAILY_REVENUE_COLUMN_COMMENTS), label, DAILY_REVENUE_COMMENT
    )
    tables["fct_daily_revenue"] = revenue
    return tables


def row_counts(tables: dict[str, StoredTable]) -> DataFrame:
    """(table_name, row_count) of stored tables, counted from their files."""
    return q.union_all(
        [
            t.read().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n, t in tables.items()
        ]
    )


def build_marts(spark: SparkSession, location: str) -> DataFrame:
    """Stage the raw tables and rebuild all five marts; one row count per mart."""
    tables = write_marts(ShopModels(spark, location), new_workspace(spark, "build_marts"))
    return row_counts(tables)


# The declared checks -------------------------------------------------------

SUITE_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("severity", StringType()),
        StructField("status", StringType()),
    ]
)


# Each relation's layer and the relations it is built from.
LAYERS = {
    "shop_customers": "raw", "shop_orders": "raw", "shop_order_items": "raw", "shop_products": "raw",
    "shop_payments": "raw", "order_status_seed": "seeds",
    "stg_customers": "staging", "stg_orders": "staging", "stg_order_items": "staging", "stg_products": "staging",
    "stg_payments": "staging",
    "order_item_aggregates": "intermediate", "order_payment_aggregates": "intermediate",
    "orders_enriched": "intermediate",
    "fct_orders": "marts", "fct_order_items": "marts", "dim_customers": "marts", "dim_products": "marts",
    "fct_daily_revenue": "finance", "customer_history": "snapshots",
}
PARENTS = {
    "stg_customers": ("shop_customers",),
    "stg_orders": ("shop_orders",),
    "stg_order_items": ("shop_order_items",),
    "stg_products": ("shop_products",),
    "stg_payments": ("shop_payments",),
    "order_item_aggregates": ("stg_order_items",),
    "order_payment_aggregates": ("stg_payments",),
    "orders_enriched": ("stg_orders", "order_item_aggregates", "order_payment_aggregates"),
    "fct_orders": ("orders_enriched",),
    "fct_order_items": ("stg_order_items", "stg_orders", "stg_products"),
    "dim_customers": ("stg_customers", "orders_enriched"),
    "dim_products": ("stg_products",),
    "fct_daily_revenue": ("fct_orders",),
    "customer_history": ("shop_customers",),
}


def _keyed(name: str, df: DataFrame, key: str, extra: list[q.RowCheck] = ()) -> list[DataFrame]:
    """not_null and unique on ``key`` plus ``extra`` row checks: one pass and one grouping."""
    return [
        q.row_check_counts(df, [q.null_check(f"{name}.{key}.not_null", key), *extra], with_severity=True),
        q.unique_result(f"{name}.{key}.unique", df, key, with_severity=True),
    ]


def _related(name: str, child: DataFrame, column: str, parent: DataFrame, field_: str, severity="error"):
    failing = q.relationships(child, column, parent, field_)
    return q.count_result(f"{name}.{column}.relationships", failing, severity, with_severity=True)


def snapshot_checks(history: DataFrame) -> list[DataFrame]:
    """The three checks declared on the customer history."""
    return _keyed(
        "customer_history", history, "dbt_scd_id",
        [q.null_check("customer_history.customer_id.not_null", "customer_id")],
    )


def declared_checks(
    models: ShopModels, seed: DataFrame, history: DataFrame | None, as_of: dt.date = checks.DEFAULT_AS_OF_DATE
) -> dict[str, list[DataFrame]]:
    """The 67 declared checks, keyed by the relation they test (64 without a history).

    A relationship check belongs to its child relation, the two singular
    business checks to the order fact.
    """
    m = models
    found: dict[str, list[DataFrame]] = {}
    for table, key in checks.RAW_KEYS.items():
        extra = [q.null_check("shop_orders.customer_id.not_null", "customer_id")] if table == "shop_orders" else []
        found[table] = _keyed(table, m.raw(table), key, extra)
    found["order_status_seed"] = _keyed("order_status_seed", seed, "order_status")
    found["stg_customers"] = _keyed(
        "stg_customers", m.stg_customers, "customer_id",
        [q.null_check("stg_customers.email.not_null", "email"),
         q.accepted_check("stg_customers.country_code.accepted_values", "country_code", checks.ACCEPTED_COUNTRY_CODES)],
    )
    found["stg_orders"] = _keyed(
        "stg_orders", m.stg_orders, "order_id",
        [q.null_check("stg_orders.customer_id.not_null", "customer_id"),
         q.accepted_check("stg_orders.order_status.accepted_values", "order_status", checks.ACCEPTED_ORDER_STATUSES),
         q.null_check("stg_orders.order_date.not_null", "order_date"),
         q.future_check("stg_orders.order_date.not_in_future", "order_date", as_of)],
    ) + [_related("stg_orders", m.stg_orders, "customer_id", m.stg_customers, "customer_id")]
    found["stg_order_items"] = _keyed(
        "stg_order_items", m.stg_order_items, "order_item_id",
        [q.positive_check("stg_order_items.quantity.positive_value", "quantity")],
    ) + [
        _related("stg_order_items", m.stg_order_items, "order_id", m.stg_orders, "order_id"),
        _related("stg_order_items", m.stg_order_items, "product_id", m.stg_products, "product_id"),
    ]
    found["stg_products"] = _keyed("stg_products", m.stg_products, "product_id")
    found["stg_payments"] = _keyed("stg_payments", m.stg_payments, "payment_id") + [
        _related("stg_payments", m.stg_payments, "order_id", m.stg_orders, "order_id")
    ]
    for name in ("order_item_aggregates", "order_payment_aggregates", "orders_enriched"):
        found[name] = _keyed(name, getattr(m, name), "order_id")
    found["dim_customers"] = _keyed(
        "dim_customers", m.dim_customers, "customer_id",
        [q.null_check("dim_customers.email.not_null", "email"),
         q.accepted_check("dim_customers.customer_segment.accepted_values", "customer_segment",
                          checks.ACCEPTED_SEGMENTS)],
    ) + [q.unique_result("dim_customers.email.unique", m.dim_customers, "email", with_severity=True)]
    found["dim_products"] = _keyed("dim_products", m.dim_products, "product_id")
    found["fct_orders"] = _keyed(
        "fct_orders", m.fct_orders, "order_id",
        [q.null_check("fct_orders.customer_id.not_null", "customer_id"),
         q.positive_check("fct_orders.gross_order_amount.positive_value", "gross_order_amount")],
    ) + [
        _related("fct_orders", m.fct_orders, "customer_id", m.dim_customers, "customer_id"),
        q.count_result("fct_orders.gross_order_amount.matches_lines", q.order_amount_mismatch(m.fct_orders, m.fct_order_items),
                       "warn", with_severity=True),
        q.count_result("fct_orders.is_paid_order.has_payment", q.paid_orders_without_payment(m.fct_orders), "error",
                       with_severity=True),
    ]
    found["fct_order_items"] = _keyed("fct_order_items", m.fct_order_items, "order_item_id") + [
        _related("fct_order_items", m.fct_order_items, "order_id", m.fct_orders, "order_id"),
        _related("fct_order_items", m.fct_order_items, "product_id", m.dim_products, "product_id"),
    ]
    found["fct_daily_revenue"] = _keyed(
        "fct_daily_revenue", m.daily_revenue, "revenue_date",
        [q.future_check("fct_daily_revenue.revenue_date.not_in_future", "revenue_date", as_of),
         q.null_check("fct_daily_revenue.order_count.not_null", "order_count"),
         q.positive_check("fct_daily_revenue.order_count.positive_value", "order_count"),
         q.null_check("fct_daily_revenue.net_revenue.not_null", "net_revenue")],
    )
    if history is not None:
        found["customer_history"] = snapshot_checks(history)
    return found


def check_frame(relation: str, frames: list[DataFrame]) -> DataFrame:
    """One relation's check results with its layer: (layer, check_name, failures, severity, status)."""
    out = q.union_all(frames)
    return out.select(F.lit(LAYERS[relation]).alias("layer"), "check_name", "failures", "severity", "status")


def _seed(spark: SparkSession, location: str) -> DataFrame:
    return read_seed(spark, table_path(location, "order_status_seed"))


def run_quality_suite(spark: SparkSession, location: str) -> DataFrame:
    """All 67 declared checks: failures, severity and status per check.

    The order aggregates, the enriched orders and the marts are stored first
    and the checks read the stored tables, so a bad write fails them and the
    joins run once.  Row-level checks on one
    relation share one aggregate pass; each uniqueness check is one grouping
    and each relationship one anti join.
    """
    models = ShopModels(spark, location)
    warehouse = new_workspace(spark, "quality_suite")
    for name in SHARED_BY_MARTS:
        models.use_stored(name, stored(getattr(models, name), name))
    for name, table in write_marts(models, warehouse).items():
        models.use_stored(name, table.read())
    history = read_history(build_customer_history(spark, location, history_table(spark, f"{warehouse}/history")))
    found = declared_checks(models, _seed(spark, location), history)
    return q.union_all([check_frame(r, f) for r, f in found.items()])


def build_and_test(spark: SparkSession, location: str) -> DataFrame:
    """Build every relation in dependency order, test it, and skip what lies downstream of an error.

    A relation is built only if none of the relations it is built from
    failed an error-level check or was skipped; its own checks then run.
    Warnings never block.  Returns one row per check run and one per build
    step, with ``status`` built or skipped for the steps.
    """
    models = ShopModels(spark, location)
    warehouse = new_workspace(spark, "build_and_test")
    seed = _seed(spark, location)
    history: list[DataFrame] = []

    def write(name: str, df: DataFrame) -> None:
        models.use_stored(name, write_mart(name, df, f"{warehouse}/{name}", "build").read())

    def write_orders() -> None:
        models.use_stored("fct_orders", write_fct_orders(models, f"{warehouse}/fct_orders", "build").read())

    def write_daily() -> None:
        table = daily_revenue_table(spark, f"{warehouse}/fct_daily_revenue")
        table.replace_all(describe_columns(daily_revenue(models.fct_orders), DAILY_REVENUE_COLUMN_COMMENTS),
                          "build", DAILY_REVENUE_COMMENT)
        models.use_stored("fct_daily_revenue", table.read())

    def snapshot() -> None:
        history_root = history_table(spark, f"{warehouse}/customer_history")
        history.append(read_history(build_customer_history(spark, location, history_root)))

    actions = {
        "order_status_seed": lambda: load_seed(seed, StoredTable(spark, f"{warehouse}/order_status_seed"), "build"),
        **{n: (lambda n=n: publish_view(getattr(models, n), n))
           for n in ("stg_customers", "stg_orders", "stg_order_items", "stg_products", "stg_payments")},
        **{n: (lambda n=n: models.use_stored(n, stored(getattr(models, n), n))) for n in SHARED_BY_MARTS},
        "fct_orders": write_orders,
        "fct_order_items": lambda: write("fct_order_items", models.fct_order_items),
        "dim_customers": lambda: write("dim_customers", models.dim_customers),
        "dim_products": lambda: write("dim_products", models.dim_products),
        "fct_daily_revenue": write_daily,
        "customer_history": snapshot,
    }
    report: list[tuple] = []
    failed: set[str] = set()
    for relation in LAYERS:
        layer = LAYERS[relation]
        if any(p in failed for p in PARENTS.get(relation, ())):
            failed.add(relation)
            report.append((layer, relation, None, None, "skipped"))
            continue
        if relation in actions:
            try:
                actions[relation]()
            except (SeedError, ContractViolation, PySparkException):
                failed.add(relation)
                report.append((layer, relation, None, "error", "error"))
                continue
            report.append((layer, relation, None, None, "built"))
        # Built anew for each relation, so the checks read what has been stored by now.
        found = declared_checks(models, seed, history[0] if history else None)
        if relation in found:
            for r in check_frame(relation, found[relation]).collect():
                report.append((r.layer, r.check_name, r.failures, r.severity, r.status))
                if r.status == "error":
                    failed.add(relation)
    return spark.createDataFrame(report, SUITE_SCHEMA)


# The row counts of a build stated in SQL over the model CTEs, for comparison in tests.
BUILD_MARTS_SQL = over_models(
    """
select 'fct_orders' as table_name, count(*)::bigint as row_count from fct_orders
union all select 'fct_order_items', count(*) from fct_order_items
union all select 'dim_customers', count(*) from dim_customers
union all select 'dim_products', count(*) from dim_products
union all select 'fct_daily_revenue', count(*) from daily_revenue
"""
)
