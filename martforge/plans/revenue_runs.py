"""Stored daily revenue: full builds, incremental runs with a lookback, and replays.

The stored table is split into months of ``revenue_date`` and sorted by date
inside each month.  An incremental run recomputes every day from the stored
latest date minus the lookback, merges those days by date and rewrites only
the months that hold them; every other month keeps its files.  A run
publishes in one commit, so a run that stops leaves the previous table, and
a replay skips the runs already committed and repeats the unfinished one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import MONEY, ts_literal
from martforge.operators.incremental import align_updates, lookback_slice, lookback_start, merge_by_key
from martforge.operators.revenue import daily_revenue
from martforge.plans.models import ShopModels
from martforge.sources.sinks import describe_columns
from martforge.sources.storage import new_workspace
from martforge.sources.tables import StoredTable, month_period

DEFAULT_LOOKBACK_DAYS = 3
DEFAULT_CUT = dt.datetime(2025, 12, 1, 0, 0, 0)
FIRST_MONTHLY_RUN = dt.datetime(2024, 1, 1, 3, 0, 0)
LAST_MONTHLY_RUN = dt.datetime(2026, 2, 1, 3, 0, 0)

DAILY_REVENUE_COMMENT = "Revenue per order date over orders not cancelled; merged by date with a lookback."
DAILY_REVENUE_COLUMN_COMMENTS = {
    "revenue_date": "Order date; the table's key.",
    "order_count": "Orders on the date whose status is known and not cancelled.",
    "paid_order_count": "Of those, orders in a paid, shipped or completed status.",
    "gross_order_amount": "Sum of the orders' line amounts.",
    "net_revenue": "Sum of money paid less refunds on those orders.",
    "average_paid_order_value": "Net revenue over paid orders, 6 places; NULL without paid orders.",
    "dbt_updated_at": "Time of the run that last wrote the row.",
}


def daily_revenue_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored daily revenue at ``root``: months of revenue_date, sorted by date.

    A month holds at most 31 rows however large the shop grows, so each month
    is written by one task as one file.
    """
    return StoredTable(
        spark, root, period_of=month_period("revenue_date"), sort_by=("revenue_date",), layout="hash"
    )


def _period_of(date: dt.date) -> str:
    return f"{date.year * 100 + date.month}"


def refresh_daily_revenue(
    models: ShopModels,
    table: StoredTable,
    label: str,
    run_time: dt.datetime | None = None,
    full_refresh: bool = False,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    on_schema_change: str = "append_new_columns",
    extra_measures: dict[str, Column] | None = None,
    before_commit: Callable[[dict[str, str]], None] | None = None,
) -> list[str]:
    """One run of the daily revenue table; returns the months it rewrote.

    A first run or a full refresh rebuilds every day.  Otherwise the run
    reads the stored latest date (from the newest month only), recomputes
    every day from that date minus ``lookback_days`` on, replaces stored days
    that have a new row, inserts new days and keeps all other rows, even if
    their orders changed since.
    """
    stamp = ts_literal(run_time) if run_time is not None else None
    snap = table.snapshot()
    if snap is None or full_refresh:
        rows = daily_revenue(models.fct_orders, stamp, extra_measures=extra_measures)
        rows = describe_columns(rows, DAILY_REVENUE_COLUMN_COMMENTS)
        table.replace_all(rows, label, DAILY_REVENUE_COMMENT, before_commit=before_commit)
        return sorted(table.snapshot().segments)

    newest = table.read(periods=[max(snap.segments)], snapshot=snap) if snap.segments else None
    start = lookback_start(newest, "revenue_date", lookback_days)
    window = lookback_slice(models.orders_from(start).fct_orders, "order_date", start)
    updates = daily_revenue(window, stamp, extra_measures=extra_measures)
    updates = align_updates([f.name for f in snap.schema.fields], updates, on_schema_change)

    months = [p for p in snap.segments if p >= _period_of(start)]
    merged = merge_by_key(table.read(periods=months, snapshot=snap), updates, ["revenue_date"])
    merged = describe_columns(merged, DAILY_REVENUE_COLUMN_COMMENTS)
    return table.replace_periods(
        merged, label, periods=months, allow_new_columns=on_schema_change == "append_new_columns", before_commit=before_commit,
        snapshot=snap,
    )


def monthly_run_times(first: dt.datetime = FIRST_MONTHLY_RUN, last: dt.datetime = LAST_MONTHLY_RUN) -> list[dt.datetime]:
    """Run times on the first day of each month from ``first`` to ``last``."""
    times, t = [], first
    while t <= last:
        times.append(t)
        t = t.replace(year=t.year + (t.month == 12), month=t.month % 12 + 1)
    return times


def run_label(run_time: dt.datetime) -> str:
    return f"daily_revenue run {run_time:%Y-%m-%dT%H:%M:%S}"


def replay_daily_revenue_runs(
    spark: SparkSession,
    location: str,
    table: StoredTable,
    run_times: list[dt.datetime],
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    before_commit: Callable[[dt.datetime], Callable[[dict[str, str]], None] | None] | None = None,
) -> StoredTable:
    """Run the daily revenue job at each time, seeing only rows loaded before it.

    Runs already committed to ``table`` are skipped, so calling this again
    after a stop repeats the unfinished run and carries on from there.
    """
    done = table.labels()
    for run_time in run_times:
        label = run_label(run_time)
        if label in done:
            continue
        models = ShopModels(spark, location, loaded_before=run_time)
        refresh_daily_revenue(
            models,
            table,
            label,
            run_time=run_time,
            lookback_days=lookback_days,
            before_commit=before_commit(run_time) if before_commit else None,
        )
    return table


def daily_revenue_monthly_runs(spark: SparkSession, location: str) -> DataFrame:
    """The stored table after monthly runs from 2024-01-01 to 2026-02-01 over data as it arrived."""
    table = daily_revenue_table(spark, new_workspace(spark, "daily_revenue_monthly_runs"))
    replay_daily_revenue_runs(spark, location, table, monthly_run_times())
    return table.read()


def _build_then(spark: SparkSession, location: str, job: str, cut: dt.datetime) -> StoredTable:
    """A stored table built from rows loaded before ``cut``."""
    table = daily_revenue_table(spark, new_workspace(spark, job))
    refresh_daily_revenue(ShopModels(spark, location, loaded_before=cut), table, f"build before {cut:%Y-%m-%d}")
    return table


def daily_revenue_incremental_run(spark: SparkSession, location: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """The table built before ``cut``, after one incremental run over all data."""
    table = _build_then(spark, location, "daily_revenue_incremental_run", cut)
    refresh_daily_revenue(ShopModels(spark, location), table, "incremental run")
    return table.read()


def refunded_measure() -> dict[str, Column]:
    """An extra daily measure: money refunded on the day's orders."""
    return {"refunded_amount": F.sum("refunded_amount").cast(MONEY)}


def merge_daily_revenue_new_column(
    spark: SparkSession, location: str, cut: dt.datetime = DEFAULT_CUT, on_schema_change: str = "append_new_columns"
) -> DataFrame:
    """An incremental run whose updates add ``refunded_amount`` to the stored table."""
    table = _build_then(spark, location, "merge_daily_revenue_new_column", cut)
    refresh_daily_revenue(
        ShopModels(spark, location),
        table,
        "incremental run with refunds",
        on_schema_change=on_schema_change,
        extra_measures=refunded_measure(),
    )
    return table.read()


def daily_revenue_full_refresh(spark: SparkSession, location: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """A stored table rebuilt from scratch over all data, replacing what it held."""
    table = _build_then(spark, location, "daily_revenue_full_refresh", cut)
    refresh_daily_revenue(ShopModels(spark, location), table, "full refresh", full_refresh=True)
    return table.read()


def drift_days(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Days where two versions of daily revenue differ in counts or money, or where one lacks the day."""
    measures = ["order_count", "paid_order_count", "gross_order_amount", "net_revenue"]
    i = incremental.select("revenue_date", *[F.col(m).alias(f"i_{m}") for m in measures])
    f = full.select("revenue_date", *[F.col(m).alias(f"f_{m}") for m in measures])
    both = i.join(f, "revenue_date", "full_outer")
    differs = None
    for m in measures:
        d = ~F.col(f"i_{m}").eqNullSafe(F.col(f"f_{m}"))
        differs = d if differs is None else differs | d
    return both.where(differs).select(
        "revenue_date",
        F.col("i_order_count").alias("incremental_order_count"),
        F.col("f_order_count").alias("full_order_count"),
        F.col("i_net_revenue").alias("incremental_net_revenue"),
        F.col("f_net_revenue").alias("full_net_revenue"),
    )


def incremental_drift_days(spark: SparkSession, location: str) -> DataFrame:
    """Days where the monthly-kept table differs from a rebuild over all data."""
    kept = daily_revenue_monthly_runs(spark, location)
    return drift_days(kept, ShopModels(spark, location).daily_revenue)
