"""Reports agree with their SQL statement."""

from __future__ import annotations

import pytest

from martforge.plans import reports
from tests.compare import assert_same_rows

REPORTS = [
    "product_category_margin_monthly",
    "top_products_by_margin",
    "negative_margin_products",
    "payment_method_mix_monthly",
    "failed_payment_rate_by_method",
    "daily_cash_received",
    "refund_summary_monthly",
    "payment_gross_reconciliation",
    "customer_cohort_revenue",
    "repeat_customer_rate_monthly",
    "revenue_by_country_monthly",
    "customer_segment_summary",
    "top_customers_by_value",
    "orders_by_status_group",
    "stale_open_orders",
    "late_loaded_orders",
    "lapsed_customers_by_segment",
    "load_volume_anomalies",
    "order_status_transitions",
    "products_bought_together",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, small, name):
    sql = getattr(reports, f"{name.upper()}_SQL")
    assert_same_rows(getattr(reports, name)(spark, small), sql, small)


def test_payment_latency_by_method(spark, small):
    from tests.compare import run_duckdb

    got = {r.payment_method: r for r in reports.payment_latency_by_method(spark, small).collect()}
    sql = reports.over_models(
        """
, f as (
  select order_id, arg_min(payment_method, (paid_at, payment_method)) as payment_method, min(paid_at) as paid_at
  from stg_payments where payment_status = 'succeeded' and paid_at is not null group by 1
), w as (
  select f.payment_method, (epoch(f.paid_at) - epoch(o.created_at)) / 3600.0 as hours
  from f join stg_orders o using (order_id)
)
select payment_method, count(*) as orders, avg(hours) as avg_hours,
       list_sort(list(hours)) as hs, count(*) filter (where hours < 0) as neg
from w group by 1
"""
    )
    _, rows = run_duckdb(sql, small)
    assert len(rows) == len(got)
    for method, n, avg, hs, neg in rows:
        r = got[method]
        assert (r.orders, r.negative_latency_orders) == (n, neg)
        assert abs(r.avg_latency_hours - avg) < 1e-6
        for q, v in ((0.5, r.p50_latency_hours), (0.9, r.p90_latency_hours)):
            import math

            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(hs) if abs(x - v) < 1e-9]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    sql = getattr(reports, f"{name.upper()}_SQL")
    assert_same_rows(getattr(reports, name)(spark, odd), sql, odd)


def test_category_refund_rate_matches_sql(spark, small):
    from tests.compare import run_duckdb

    def known(values):
        return tuple(-1.0 if v is None else v for v in values)

    got = {r[:2]: known(r[2:]) for r in reports.category_refund_rate_monthly(spark, small).collect()}
    _, rows = run_duckdb(reports.CATEGORY_REFUND_RATE_MONTHLY_SQL, small)
    assert got == {tuple(r[:2]): pytest.approx(known(r[2:]), rel=1e-9, abs=1e-9) for r in rows}
