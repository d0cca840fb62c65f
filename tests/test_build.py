"""The mart build stores described tables; build-and-test stops downstream of an error."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.plans import build
from martforge.plans.models import ShopModels
from martforge.sources.storage import new_workspace
from tests import sample
from tests.sample import day


def test_build_marts_counts_layout_and_descriptions(spark, tiny):
    m = ShopModels(spark, tiny)
    tables = build.write_marts(m, new_workspace(spark, "build"))
    counts = {r.table_name: r.row_count for r in build.row_counts(tables).collect()}
    assert counts == {
        "fct_orders": m.fct_orders.count(),
        "fct_order_items": m.fct_order_items.count(),
        "dim_customers": m.dim_customers.count(),
        "dim_products": m.dim_products.count(),
        "fct_daily_revenue": m.daily_revenue.count(),
    }
    orders = tables["fct_orders"]
    assert all(len(p) == 6 and p.isdigit() for p in orders.snapshot().segments)
    assert orders.snapshot().comment
    assert orders.read().schema["net_paid_amount"].metadata["comment"]
    month = orders.read(periods=["202503"])
    assert month.where(F.date_format("order_date", "yyyyMM") != "202503").count() == 0
    assert month.count() == m.fct_orders.where(F.date_format("order_date", "yyyyMM") == "202503").count()


def test_build_and_test_skips_only_what_depends_on_an_error(spark, tiny):
    report = build.build_and_test(spark, tiny).collect()
    statuses = {r.check_name: r.status for r in report}
    assert statuses["shop_order_items.order_item_id.unique"] == "error"
    for downstream in ("stg_order_items", "order_item_aggregates", "orders_enriched", "fct_orders",
                       "fct_order_items", "dim_customers", "fct_daily_revenue"):
        assert statuses[downstream] == "skipped"
    # Relations that do not depend on the failing tables are still built and tested.
    for independent in ("order_status_seed", "stg_products", "dim_products", "customer_history"):
        assert statuses[independent] == "built"
    assert statuses["dim_products.product_id.unique"] == "pass"
    assert "customer_history.dbt_scd_id.unique" in statuses


def test_build_and_test_builds_every_layer_on_a_clean_sample(spark):
    folder = new_workspace(spark, "clean-sample")
    sample.write(spark, folder)
    seed = spark.createDataFrame(
        [("placed", "open", False), ("paid", "open", False), ("shipped", "open", False),
         ("completed", "closed", True), ("cancelled", "closed", True)],
        "order_status string, status_group string, is_terminal boolean",
    )
    seed.write.parquet(f"{folder}/order_status_seed.parquet")
    extract = spark.read.parquet(f"{folder}/shop_customers.parquet").drop("_loaded_at")
    taken = F.lit(day(-20).isoformat(" ")).cast("timestamp_ntz")
    extract.select(taken.alias("extracted_at"), *extract.columns).write.parquet(
        f"{folder}/customer_extracts.parquet")
    report = build.build_and_test(spark, folder).collect()
    assert [r for r in report if r.status in ("error", "skipped")] == []
    assert {r.check_name for r in report if r.status == "built"} == {
        "order_status_seed", "stg_customers", "stg_orders", "stg_order_items", "stg_products", "stg_payments",
        "order_item_aggregates", "order_payment_aggregates", "orders_enriched",
        "fct_orders", "fct_order_items", "dim_customers", "dim_products", "fct_daily_revenue",
        "customer_history"}
    assert sum(1 for r in report if r.status in ("pass", "warn")) == 67
