"""Staged models, intermediates and marts agree with their SQL statement."""

from __future__ import annotations

import pytest

from martforge.plans import marts
from tests.compare import assert_same_rows

MODELS = [
    ("stg_customers", marts.STG_CUSTOMERS_SQL),
    ("stg_orders", marts.STG_ORDERS_SQL),
    ("stg_order_items", marts.STG_ORDER_ITEMS_SQL),
    ("stg_products", marts.STG_PRODUCTS_SQL),
    ("stg_payments", marts.STG_PAYMENTS_SQL),
    ("order_item_aggregates", marts.ORDER_ITEM_AGGREGATES_SQL),
    ("order_payment_aggregates", marts.ORDER_PAYMENT_AGGREGATES_SQL),
    ("orders_enriched", marts.ORDERS_ENRICHED_SQL),
    ("fct_orders", marts.FCT_ORDERS_SQL),
    ("fct_order_items", marts.FCT_ORDER_ITEMS_SQL),
    ("customer_order_metrics", marts.CUSTOMER_ORDER_METRICS_SQL),
    ("dim_customers", marts.DIM_CUSTOMERS_SQL),
    ("dim_products", marts.DIM_PRODUCTS_SQL),
]


@pytest.mark.parametrize("name,sql", MODELS, ids=[m[0] for m in MODELS])
def test_model_matches_sql(spark, small, name, sql):
    assert_same_rows(getattr(marts, name)(spark, small), sql, small)


def test_daily_revenue_matches_sql(spark, small):
    from martforge.plans.shop_sql import over_models

    df = marts.daily_revenue(spark, small)
    assert_same_rows(df, over_models("select * from daily_revenue"), small, drop=("dbt_updated_at",))


def test_monthly_customer_revenue_sorted(spark, small):
    assert_same_rows(
        marts.monthly_customer_revenue(spark, small), marts.MONTHLY_CUSTOMER_REVENUE_SQL, small, ordered=True
    )


@pytest.mark.parametrize("name,sql", MODELS, ids=[m[0] for m in MODELS])
def test_model_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(marts, name)(spark, odd), sql, odd)
