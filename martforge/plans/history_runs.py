"""Customer history jobs: snapshot runs over dated extracts and the current table.

The history is stored with its open versions in one segment, rewritten each
run, and the versions each run closes in a segment of their own, written
once.  Every run is one commit, so the history after each run is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import clean_upper, month_start, ts_literal
from martforge.operators import quality as q
from martforge.operators.history import SCD_ID, VALID_FROM, VALID_TO, empty_history, snapshot_rows
from martforge.plans.models import ShopModels
from martforge.schemas import HISTORY_SOURCE_COLUMNS
from martforge.sources.storage import new_workspace
from martforge.sources.tables import Snapshot, StoredTable

CURRENT_TABLE_AS_OF = dt.datetime(2026, 1, 2, 0, 0, 0)
OPEN_SEGMENT = "open"
GONE_SEGMENT = "gone"
CLOSED_PREFIX = "closed-"
HISTORY_COLUMNS = (*HISTORY_SOURCE_COLUMNS, SCD_ID, VALID_FROM, VALID_TO)


def closed_segments(snap: Snapshot) -> list[str]:
    """Names of the segments that hold closed versions."""
    return sorted(s for s in snap.segments if s.startswith(CLOSED_PREFIX))


def snapshot_run(
    table: StoredTable,
    source: DataFrame,
    as_of: dt.datetime,
    label: str,
    invalidate_hard_deletes: bool = True,
    columns: tuple[str, ...] = HISTORY_SOURCE_COLUMNS,
) -> None:
    """Apply one snapshot of ``source`` to the stored history and commit it.

    ``columns`` are those to keep; the first is the key, and ``updated_at``
    must be among them.  The history keeps three kinds of segment: ``open`` (the open versions,
    rewritten each run), one closed segment per run (written once) and
    ``gone``, a tombstone per key with no open version carrying its last
    close time.  A run reads only ``open`` and ``gone``, never the
    closed versions, and writes all three from one pass over one join.
    """
    source, key = source.select(*columns), columns[0]
    snap = table.snapshot()
    if snap is None:
        open_rows, gone, last_closed = empty_history(source), None, 0
    else:
        open_rows = table.read(periods=[OPEN_SEGMENT], snapshot=snap)
        gone = table.read(periods=[GONE_SEGMENT], snapshot=snap).select(
            key, F.col(VALID_TO).alias("last_close")
        )
        last_closed = max((int(s.removeprefix(CLOSED_PREFIX)) for s in closed_segments(snap)), default=0)
    rows = snapshot_rows(open_rows, gone, source, key, "updated_at", as_of, invalidate_hard_deletes)
    closed_name = f"{CLOSED_PREFIX}{last_closed + 1:06d}"
    table.period_of = lambda df: (
        F.when(F.col(SCD_ID).isNull(), F.lit(GONE_SEGMENT))
        .when(F.col(VALID_TO).isNull(), F.lit(OPEN_SEGMENT))
        .otherwise(F.lit(closed_name))
    )
    table.replace_periods(rows, label, periods=[OPEN_SEGMENT, GONE_SEGMENT])


def history_table(spark: SparkSession, root: str) -> StoredTable:
    """A stored customer history: ``open``, ``gone`` (tombstones) and one closed segment per run."""
    return StoredTable(spark, root, layout="as_is")


def extract_times(extracts: DataFrame) -> list[dt.datetime]:
    """The distinct extract times, ascending; one short list to the driver."""
    return [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]


def build_customer_history(
    spark: SparkSession,
    location: str,
    table: StoredTable,
    invalidate_hard_deletes: bool = True,
    current_as_of: dt.datetime = CURRENT_TABLE_AS_OF,
) -> StoredTable:
    """Snapshot each extract in time order, then the current customer table."""
    m = ShopModels(spark, location)
    return snapshot_extracts(
        table, m.raw("customer_extracts"), m.raw("shop_customers"), current_as_of, HISTORY_SOURCE_COLUMNS, invalidate_hard_deletes
    )


def snapshot_extracts(
    table: StoredTable,
    extracts: DataFrame,
    current: DataFrame,
    current_as_of: dt.datetime,
    columns: tuple[str, ...],
    invalidate_hard_deletes: bool = True,
) -> StoredTable:
    """Snapshot each extract in time order, then the current table; every run is a commit."""
    for t in extract_times(extracts):
        source = extracts.where(F.col("extracted_at") == ts_literal(t))
        snapshot_run(table, source, t, f"snapshot of extract {t:%Y-%m-%dT%H:%M:%S}", invalidate_hard_deletes, columns)
    snapshot_run(
        table, current, current_as_of, f"snapshot of current table {current_as_of:%Y-%m-%d}", invalidate_hard_deletes, columns
    )
    return table


def read_history(table: StoredTable, columns: tuple[str, ...] = HISTORY_SOURCE_COLUMNS) -> DataFrame:
    """Every version: the open segment and the closed ones, without the tombstones."""
    snap = table.snapshot()
    versions = [s for s in snap.segments if s != GONE_SEGMENT]
    return table.read(periods=versions, snapshot=snap).select(*columns, SCD_ID, VALID_FROM, VALID_TO)


def customer_history(spark: SparkSession, location: str, invalidate_hard_deletes: bool = True) -> DataFrame:
    table = history_table(spark, new_workspace(spark, "customer_history"))
    return read_history(build_customer_history(spark, location, table, invalidate_hard_deletes))


def customer_history_from_extracts(spark: SparkSession, location: str) -> DataFrame:
    """Customer history over the extracts and the current table, closing hard deletes."""
    return customer_history(spark, location, invalidate_hard_deletes=True)


def customer_history_ignore_deletes(spark: SparkSession, location: str) -> DataFrame:
    """The same history, but customers missing from a source keep their open version."""
    return customer_history(spark, location, invalidate_hard_deletes=False)


def history_checks(history: DataFrame) -> DataFrame:
    """The declared checks on a history plus range sanity: (check_name, failures, status)."""
    rows = q.row_check_counts(
        history,
        [
            q.null_check("dbt_scd_id.not_null", SCD_ID),
            q.null_check("customer_id.not_null", "customer_id"),
            q.RowCheck("valid_range.ordered", F.col(VALID_TO).isNotNull() & (F.col(VALID_TO) <= F.col(VALID_FROM))),
        ],
    )
    open_twice = (
        history.where(F.col(VALID_TO).isNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return q.union_all(
        [
            rows,
            q.unique_result("dbt_scd_id.unique", history, SCD_ID),
            q.count_result("open_versions.at_most_one", open_twice),
        ]
    )


def snapshot_history_checks(spark: SparkSession, location: str) -> DataFrame:
    """Checks on the customer history built from the extracts."""
    return history_checks(customer_history_from_extracts(spark, location))


def attribute_changes_monthly(history: DataFrame) -> DataFrame:
    """Per month of version start, how many follow-on versions changed what.

    The window runs per customer over its handful of versions.
    """
    by_customer = Window.partitionBy("customer_id").orderBy(VALID_FROM)
    prev = {c: F.lag(c).over(by_customer) for c in ("first_name", "last_name", "email", "country_code", "created_at")}
    with_prev = history.select(
        "customer_id",
        VALID_FROM,
        *[F.col(c) for c in prev],
        *[prev[c].alias(f"prev_{c}") for c in prev],
        F.row_number().over(by_customer).alias("_n"),
    ).where(F.col("_n") > 1)
    changed = {c: ~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in prev}
    same = None
    for c in prev:
        s = F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        same = s if same is None else same & s
    return with_prev.groupBy(month_start(F.to_date(VALID_FROM)).alias("change_month")).agg(
        F.count(F.lit(1)).alias("new_versions"),
        F.count(F.when(changed["email"], F.lit(1))).alias("email_changes"),
        F.count(F.when(changed["country_code"], F.lit(1))).alias("country_changes"),
        F.count(F.when(changed["last_name"], F.lit(1))).alias("last_name_changes"),
        F.count(F.when(same, F.lit(1))).alias("no_visible_change"),
    )


def customer_attribute_changes_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly counts of customer versions by what changed."""
    return attribute_changes_monthly(customer_history_from_extracts(spark, location))


def deleted_customers_with_orders(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no open version who still have orders in the order fact.

    Orders are summed per customer before the join, so a customer with a
    large share of orders is one row by then.
    """
    deleted = (
        history.groupBy("customer_id")
        .agg(
            F.count(F.when(F.col(VALID_TO).isNull(), F.lit(1))).alias("open_versions"),
            F.max(VALID_TO).alias("deleted_at"),
        )
        .where(F.col("open_versions") == 0)
    )
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.max("order_date").alias("last_order_date"),
        F.sum("net_paid_amount").cast("decimal(28,2)").alias("net_paid"),
    )
    return deleted.join(per_customer, "customer_id", "inner").select(
        "customer_id", "deleted_at", "order_count", "last_order_date", "net_paid"
    )


def hard_deleted_customers_with_orders(spark: SparkSession, location: str) -> DataFrame:
    """Customers removed from the source whose orders remain, for follow-up."""
    history = customer_history_from_extracts(spark, location)
    return deleted_customers_with_orders(history, ShopModels(spark, location).fct_orders)


def country_at_order_time(orders: DataFrame, history: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's country as of the order's creation and today.

    Each customer's few versions are first gathered into one row, beside the
    current country.  The orders then need a single join on the customer id,
    and adaptive execution splits a customer with a very large share of them.
    """
    version = F.struct(
        F.col(VALID_FROM).alias("start"), F.col(VALID_TO).alias("end"), clean_upper("country_code").alias("country_code")
    )
    versions = history.groupBy("customer_id").agg(F.collect_list(version).alias("versions"))
    current = customers.select("customer_id", F.col("country_code").alias("current_country_code"))
    known = versions.join(current, "customer_id", "full_outer")
    created = F.col("created_at")
    then = F.filter("versions", lambda v: (v["start"] <= created) & (v["end"].isNull() | (v["end"] > created)))
    return orders.select("order_id", "customer_id", "created_at").join(known, "customer_id", "left").select(
        "order_id", "customer_id", "created_at",
        F.get(then, F.lit(0))["country_code"].alias("history_country_code"), "current_country_code",
    )


def order_country_at_order_time(spark: SparkSession, location: str) -> DataFrame:
    """Orders with the customer's country from history at order time and from the dimension."""
    m = ShopModels(spark, location)
    history = customer_history_from_extracts(spark, location)
    # The dimension's country is the staged value, one row per staged
    # customer, so the staged table gives it without the order metrics.
    return country_at_order_time(m.stg_orders, history, m.stg_customers)
