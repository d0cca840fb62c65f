"""Customers of any period, revenue kept by differences, searches by Bloom filter and joins without a shuffle."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.functions import safe_divide
from martforge.operators.marts import fct_orders
from martforge.operators.periods import customers_between, customers_per_period, daily_customer_summaries
from martforge.operators.revenue import monthly_customer_revenue
from martforge.plans import marts, order_search, paying_customers, profit, revenue_views
from martforge.plans.models import ShopModels
from martforge.sources.catalogue import write_build
from martforge.sources.storage import new_workspace
from tests import sample
from tests.compare import assert_same_rows

FIRST = dt.date(2025, 1, 1)


def near(found: int, exact: int) -> bool:
    return abs(found - exact) <= max(1, 0.02 * exact)


def exact_periods(rows: list[tuple[dt.date, int]], lengths) -> dict:
    """Periods counted day by day."""
    by_day: dict = {}
    for day, customer in rows:
        by_day.setdefault(day, []).append(customer)
    found, day = {}, min(by_day)
    while day <= max(by_day):
        for n in lengths:
            period = [c for i in range(n) for c in by_day.get(day - dt.timedelta(days=i), [])]
            found[day, n] = (len(set(period)), len(period))
        day += dt.timedelta(days=1)
    return found


def test_customers_of_every_period_match_sets(spark, small):
    paid = ShopModels(spark, small).fct_orders.where("is_paid_order AND customer_id IS NOT NULL")
    rows = [tuple(r) for r in paid.select("order_date", "customer_id").collect()]
    expected = exact_periods(rows, paying_customers.PERIODS)
    found = {(r.period_end, r.period_days): r for r in paying_customers.paying_customers_any_period(spark, small).collect()}
    assert set(found) == set(expected)
    for key, (customers, orders) in expected.items():
        assert found[key].order_count == orders and near(found[key].paying_customers, customers), key


def test_periods_with_gaps_and_one_busy_customer(spark):
    # Made-up orders: customer 1 orders 500 times, 3,000 others once, and nobody does for two weeks.
    rows = [(FIRST, 1)] * 500 + [(FIRST + dt.timedelta(days=i % 3), i) for i in range(2, 3002)] + [(FIRST + dt.timedelta(days=17), 1)]
    summaries = daily_customer_summaries(spark.createDataFrame(rows, "order_date date, customer_id bigint"))
    expected = exact_periods(rows, (1, 2, 7, 16, 18))
    for r in customers_per_period(summaries, (7, 1, 2, 16, 18, 7)).collect():
        customers, orders = expected.pop((r.period_end, r.period_days))
        assert r.order_count == orders and near(r.paying_customers, customers)
    assert not expected
    whole, empty = (customers_between(summaries, FIRST + dt.timedelta(days=a), FIRST + dt.timedelta(days=b)).first() for a, b in ((0, 17), (5, 9)))
    assert near(whole.customers, 3001) and whole.order_count == 3501
    assert tuple(empty) == (0, 0)
    assert customers_per_period(summaries.limit(0), (1, 30)).isEmpty()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_revenue_kept_by_differences_matches_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(revenue_views.monthly_revenue_by_differences(spark, location), marts.MONTHLY_CUSTOMER_REVENUE_SQL, location)


def test_late_refunds_and_moved_orders_change_only_their_groups(spark):
    frames = sample.frames(spark)
    old = ShopModels(spark, None, tables=frames).fct_orders
    table = revenue_views.monthly_revenue_table(spark, new_workspace(spark, "differences"), parts=64)
    table.replace_all(monthly_customer_revenue(old, sort=False), "build")
    before = table.snapshot().segments
    # Made-up changes: a late refund on order 202, and order 203 goes to customer 14 and back to May.
    refund = spark.createDataFrame([(67, 202, "cod", "refunded", 700, sample.T, sample.T)], frames["shop_payments"].schema)
    moved = frames["shop_orders"].withColumn("customer_id", F.when(F.col("order_id") == 203, 14).otherwise(F.col("customer_id")).cast("long"))
    moved = moved.withColumn("order_date", F.when(F.col("order_id") == 203, F.lit("2025-05-02").cast("date")).otherwise(F.col("order_date")))
    new = ShopModels(spark, None, tables=frames | {"shop_orders": moved, "shop_payments": frames["shop_payments"].union(refund)}).fct_orders
    changed = F.col("order_id").isin(202, 203)
    expected = sorted(map(tuple, monthly_customer_revenue(new).collect()))
    for turn in range(2):  # a repeated run changes nothing
        touched = revenue_views.apply_order_differences(table, old.where(changed), new.where(changed), "changes")
        assert sorted(map(tuple, table.read().collect())) == expected
        assert bool(touched) == (turn == 0)
        after = table.snapshot().segments
        if touched:
            assert {p for p in before.keys() | after.keys() if before.get(p) != after.get(p)} == set(touched)
    assert fct_orders(old).count() == 6


def rows_read(df) -> int:
    """Rows that the scan of a plan executed once handed on."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_searches_skip_row_groups_without_the_customer(spark):
    # Every file covers the whole range of customers, so only a filter on single values can tell them apart.
    orders = spark.range(40_000).select(
        F.col("id").alias("order_id"), (F.col("id") * 7919 % 40_009).alias("customer_id"), F.expr("DATE'2025-01-01' + CAST(id DIV 400 AS INT)").alias("order_date")
    )
    folder = new_workspace(spark, "searchable")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # 8 files in spite of their small size
    try:
        found = spark.read.parquet(order_search.write_searchable_orders(orders, folder))
        plain = spark.read.parquet(write_build(orders, folder, ("order_date", "order_id")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    searches = [order_search.find_rows(table, "customer_id", [7919, 7919 * 2]) for table in (found, plain)]
    assert all(sorted(r.order_id for r in search.collect()) == [1, 2] for search in searches)
    assert rows_read(searches[0]) < 10_000 < 40_000 == rows_read(searches[1])
    many = [i * 7919 % 40_009 for i in range(35)]
    assert sorted(r.order_id for r in order_search.find_rows(found, "customer_id", many).collect()) == list(range(35))
    assert order_search.find_rows(found, "customer_id", []).isEmpty()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_orders_of_top_customers_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(order_search.orders_of_top_customers(spark, location), order_search.ORDERS_OF_TOP_CUSTOMERS_SQL, location)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_profit_after_refunds_matches_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(profit.profit_after_refunds_monthly(spark, location), profit.PROFIT_AFTER_REFUNDS_MONTHLY_SQL, location)


def test_facts_in_buckets_join_without_a_shuffle(spark):
    models = ShopModels(spark, None, tables=sample.frames(spark))
    folder = new_workspace(spark, "buckets")
    for _ in range(2):  # a later build takes over the names
        orders, lines = profit.publish_by_order(models, folder, buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = profit.profit_by_order(orders, lines)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        # Order 205 earned 42.80 on its lines and gave 12.80 back.
        assert {r.order_id: str(r.profit) for r in joined.collect()}[205] == "30.00"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_safe_divide_gives_null_for_zero(spark):
    rows = spark.createDataFrame([(6.0, 3.0), (6.0, 0.0), (0.0, 0.0), (None, 2.0), (1.0, None)], "a double, b double")
    assert [r[0] for r in rows.select(safe_divide(F.col("a"), F.col("b"))).collect()] == [2.0, None, None, None, None]
