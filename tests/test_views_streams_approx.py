"""Group refresh, streaming jobs and approximate reports against exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from martforge.functions import month_start
from martforge.operators.marts import not_cancelled
from martforge.plans import marts, reports, revenue_views
from martforge.plans.models import ShopModels
from martforge.sources.raw import read_source
from martforge.streaming.daily_revenue_upsert import STREAMED, DailyRevenueUpsert


def _bag(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=str)


def test_view_refresh_equals_full_recompute(spark, small):
    refreshed = revenue_views.refresh_monthly_revenue_view(spark, small)
    assert [tuple(r) for r in refreshed.collect()] == [tuple(r) for r in marts.monthly_customer_revenue(spark, small).collect()]


def _land(spark, location, table, landing, wave):
    df = read_source(spark, location, table)
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    part = df.where(F.col("_loaded_at") < cut) if wave == 1 else df.where(F.col("_loaded_at") >= cut)
    part.repartitionByRange(6, "_loaded_at").write.parquet(f"{landing}/{table}/wave{wave}")


def test_approx_paying_customers_within_bounds(spark, small):
    approx = {r.order_month: (r.paying_customers, r.order_count) for r in
              reports.approx_monthly_paying_customers(spark, small).collect()}
    fct = ShopModels(spark, small).fct_orders.where(F.col("is_paid_order") & F.col("customer_id").isNotNull())
    exact = fct.groupBy(month_start("order_date").alias("m")).agg(
        F.count_distinct("customer_id").alias("d"), F.count(F.lit(1)).alias("n"))
    for r in exact.collect():
        est, n = approx[r.m]
        assert n == r.n
        if r.d <= 1000:
            assert est == r.d
        else:
            assert abs(est - r.d) <= 0.02 * r.d


def test_approx_quantiles_within_rank_tolerance(spark, small):
    got = {r.order_month: r for r in reports.approx_order_value_quantiles(spark, small).collect()}
    fct = ShopModels(spark, small).fct_orders.where(not_cancelled())
    values: dict = {}
    for r in fct.select(month_start("order_date").alias("m"), "gross_order_amount").collect():
        values.setdefault(r.m, []).append(r.gross_order_amount)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[m].order_count == n
        for q, v in ((0.5, got[m].p50_gross), (0.9, got[m].p90_gross), (0.99, got[m].p99_gross)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_odd_rows_flow_through_the_history(spark, odd):
    from martforge.plans import history_runs

    checks = history_runs.history_checks(history_runs.customer_history_from_extracts(spark, odd)).collect()
    assert {r.check_name for r in checks} == {
        "dbt_scd_id.not_null", "dbt_scd_id.unique", "customer_id.not_null", "valid_range.ordered",
        "open_versions.at_most_one"}
    assert os.path.isdir(odd)
