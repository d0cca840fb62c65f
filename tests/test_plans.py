"""Plan shapes: filters reach the scan, columns are pruned, no cartesian products or Python UDFs."""

from __future__ import annotations

import pytest

from martforge.plans import checks, marts, reports
from martforge.plans.models import ShopModels

JOBS = [
    marts.fct_orders, marts.fct_order_items, marts.dim_customers, marts.daily_revenue,
    marts.monthly_customer_revenue, reports.product_category_margin_monthly, reports.negative_margin_products,
    reports.customer_cohort_revenue, reports.revenue_by_country_monthly, reports.approx_monthly_paying_customers,
    checks.relationship_violations, checks.raw_key_checks,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_python(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_date_floor_reaches_the_scan(spark, small):
    plan = _plan(marts.stg_orders(spark, small))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan


def test_load_cut_reaches_the_scan(spark, small):
    import datetime as dt

    plan = _plan(ShopModels(spark, small, loaded_before=dt.datetime(2025, 1, 1)).fct_orders)
    assert plan.count("LessThan(_loaded_at,2025-01-01T00:00") >= 3


def test_an_incremental_window_skips_older_lines(spark, small):
    import datetime as dt

    plan = _plan(ShopModels(spark, small).orders_from(dt.date(2025, 12, 1)).stg_order_items)
    assert "GreaterThanOrEqual(order_id," in plan and "LessThanOrEqual(order_id," in plan


def test_a_window_of_few_orders_shuffles_no_other_lines(spark, small):
    import datetime as dt

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the orders were too many to be sent around
    try:
        window = ShopModels(spark, small).orders_from(dt.date(2025, 12, 1))
        plans = [_plan(window.stg_order_items), _plan(window.stg_payments)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for plan in plans:
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_windows_of_few_and_of_many_orders_hold_the_same_rows(spark, small, monkeypatch):
    import datetime as dt

    from martforge.plans import models

    def rows():
        window = ShopModels(spark, small).orders_from(dt.date(2025, 12, 1))
        return sorted(map(str, window.fct_orders.collect())), window.stg_order_items.count(), window.stg_payments.count()

    few = rows()
    monkeypatch.setattr(models, "FEW_ORDERS", 0)
    assert few == rows() and few[1]


def test_a_window_of_many_orders_shuffles_no_other_lines(spark, small, monkeypatch):
    import datetime as dt

    from martforge.plans import models

    def rows(window):
        tables = window.stg_order_items, window.stg_payments
        return [_plan(t) for t in tables], [sorted(map(str, t.collect())) for t in tables]

    few = rows(ShopModels(spark, small).orders_from(dt.date(2025, 6, 1)))[1]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the orders were too many to be sent around
    monkeypatch.setattr(models, "FEW_ORDERS", 0)
    try:
        plans, many = rows(ShopModels(spark, small).orders_from(dt.date(2025, 6, 1)))
        monkeypatch.setattr(models, "FEW_BLOCKS", 0)
        scattered = rows(ShopModels(spark, small).orders_from(dt.date(2025, 6, 1)))[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert few == many == scattered and all(few)
    for plan in plans:
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_window_of_many_scattered_orders_drops_other_lines_before_the_shuffle(spark, small, monkeypatch):
    import datetime as dt

    from martforge.plans import models

    monkeypatch.setattr(models, "FEW_ORDERS", 0)
    monkeypatch.setattr(models, "FEW_BLOCKS", 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the orders were too many to be sent around
    try:
        window = ShopModels(spark, small).orders_from(dt.date(2025, 12, 1))
        plans = [_plan(window.stg_order_items), _plan(window.stg_payments)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for plan in plans:
        assert 0 < plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_order_fact_reads_only_needed_columns(spark, small):
    plan = _plan(ShopModels(spark, small).fct_orders)
    assert "ReadSchema: struct<order_id:bigint,quantity:bigint,unit_price_cents:bigint>" in plan
    assert "_loaded_at" not in plan.split("shop_order_items")[1].split("ReadSchema")[1].split("\n")[0]


def test_order_history_join_is_an_equi_join(spark, tiny):
    from martforge.plans import history_runs

    plan = _plan(history_runs.order_country_at_order_time(spark, tiny))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, tiny):
    from martforge.plans import history_runs

    jobs = [checks.source_freshness, reports.daily_cash_received, reports.late_loaded_orders,
            reports.payment_latency_by_method, history_runs.customer_history_from_extracts]
    original = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ("UTC", "Asia/Ho_Chi_Minh", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append([sorted(map(str, job(spark, tiny).collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert seen[0] == seen[1] == seen[2]


def test_a_product_on_a_third_of_all_lines_is_split_across_tasks(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from martforge.operators import staging
    from martforge.operators.marts import fct_order_items

    # Made-up lines: product 1 is on every third line, the rest spread over 997 products.
    stamp = F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    items = spark.range(200000).select(
        F.col("id").alias("order_item_id"), (F.col("id") % 5000).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("bigint").alias("product_id"),
        F.lit(1).cast("bigint").alias("quantity"), F.lit(100).cast("bigint").alias("unit_price_cents"),
        stamp.alias("_loaded_at"))
    orders = spark.range(5000).select(
        F.col("id").alias("order_id"), F.lit(1).cast("bigint").alias("customer_id"), F.lit("paid").alias("status"),
        F.lit(dt.date(2025, 5, 1)).alias("order_date"), stamp.alias("created_at"), stamp.alias("updated_at"),
        stamp.alias("_loaded_at"))
    products = spark.range(1, 1000).select(
        F.col("id").alias("product_id"), F.lit("p").alias("product_name"), F.lit("c").alias("category"),
        F.lit(50).cast("bigint").alias("unit_cost_cents"), stamp.alias("created_at"), stamp.alias("updated_at"),
        stamp.alias("_loaded_at"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = fct_order_items(staging.stg_order_items(items), staging.stg_orders(orders), staging.stg_products(products))
        assert len(df.collect()) == 200000
        plan = _plan(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan


def test_a_customer_with_a_third_of_all_orders_is_split_across_tasks(spark):
    from pyspark.sql import functions as F

    from martforge.plans.history_runs import country_at_order_time

    # Made-up orders: customer 1 places every third order; each customer has two history versions.
    stamp = F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    orders = spark.range(200000).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 4999 + 2).cast("bigint").alias("customer_id"),
        (stamp - F.expr("make_interval(0, 0, 0, 0, 0, 0, 0)") + F.expr("make_interval(0, 0, 0, cast(id % 60 as int))"))
        .alias("created_at"),
    )
    history = spark.range(1, 5001).select(F.col("id").alias("customer_id")).crossJoin(
        spark.createDataFrame([(0,), (1,)], "v int")
    ).select(
        "customer_id",
        F.when(F.col("v") == 0, F.lit("vn")).otherwise(F.lit("SG ")).alias("country_code"),
        F.when(F.col("v") == 0, stamp).otherwise(stamp + F.expr("make_interval(0, 0, 0, 30)")).alias("dbt_valid_from"),
        F.when(F.col("v") == 0, stamp + F.expr("make_interval(0, 0, 0, 30)")).alias("dbt_valid_to"),
    )
    customers = spark.range(1, 5001).select(F.col("id").alias("customer_id"), F.lit("SG").alias("country_code"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = country_at_order_time(orders, history, customers)
        rows = df.collect()
        plan = _plan(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 200000
    assert {r.history_country_code for r in rows} == {"VN", "SG"}
    assert "skew=true" in plan
