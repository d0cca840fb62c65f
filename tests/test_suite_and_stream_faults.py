"""Faults on purpose: a corrupted stored mart is reported, and a stopped stream batch is repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.operators.quality import union_all
from martforge.plans import build
from martforge.plans.models import ShopModels
from martforge.sources.storage import new_workspace
from martforge.streaming import daily_revenue_upsert as upsert
from tests import sample


def failures(models: ShopModels, seed) -> dict[str, int]:
    found = build.declared_checks(models, seed, None)
    report = union_all([build.check_frame(name, found[name]) for name in ("dim_products", "fct_orders", "fct_order_items")])
    return {r.check_name: r.failures for r in report.collect() if r.failures}


def test_the_suite_reports_a_corrupted_stored_mart(spark):
    models = ShopModels(spark, None, tables=sample.frames(spark))
    seed = spark.createDataFrame([("placed", "open", False)], "order_status string, status_group string, is_terminal boolean")
    tables = build.write_marts(models, new_workspace(spark, "marts"))
    for name, table in tables.items():
        models.use_stored(name, table.read())
    assert failures(models, seed) == {}

    # Corrupted on purpose: one order loses its lines' amount, and one product is stored twice.
    orders, products = tables["fct_orders"], tables["dim_products"]
    amount = F.when(F.col("order_id") == 203, 0).otherwise(F.col("gross_order_amount")).cast("decimal(18,2)")
    orders.replace_all(orders.read().withColumn("gross_order_amount", amount), "corrupted")
    products.replace_all(products.read().union(products.read().where("product_id = 31")), "corrupted")
    models.use_stored("fct_orders", orders.read())
    models.use_stored("dim_products", products.read())
    assert failures(models, seed) == {
        "fct_orders.gross_order_amount.positive_value": 1, "fct_orders.gross_order_amount.matches_lines": 1, "dim_products.product_id.unique": 1,
    }


def test_a_batch_that_stopped_between_its_two_commits_is_completed(spark, monkeypatch):
    frames = sample.frames(spark)
    wide = upsert._wide_schema()
    rows = union_all([upsert._as_wide(frames[name], name, wide) for name in upsert.STREAMED])
    state = upsert.order_state(rows)
    job = upsert.DailyRevenueUpsert(spark, new_workspace(spark, "upsert"))
    job.apply(state.where("order_id < 204"), 0)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the second commit")

    with monkeypatch.context() as patched:
        patched.setattr(job.revenue, "replace_periods", stop)
        with pytest.raises(RuntimeError, match="second commit"):
            job.apply(state.where("order_id >= 203"), 1)
    orders, days = job.orders.snapshot(), job.current().count()
    for _ in range(2):
        job.apply(state.where("order_id >= 203"), 1)
        assert job.orders.snapshot() == orders  # the first commit isn't repeated
    expected = ShopModels(spark, None, tables=frames).daily_revenue.drop("dbt_updated_at")
    assert days < expected.count()
    assert sorted(map(tuple, job.current().drop("dbt_updated_at").collect())) == sorted(map(tuple, expected.collect()))
