"""Tables that others rely on: published names, merged dimensions, refused updates and erased histories."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from martforge.operators.incremental import SchemaChangeError
from martforge.operators.revenue import monthly_customer_revenue
from martforge.plans import erasure, merges, publishing
from martforge.plans.history_runs import build_customer_history, history_table, read_history, snapshot_run
from martforge.plans.models import ShopModels
from martforge.plans.revenue_runs import daily_revenue_table
from martforge.plans.revenue_views import monthly_revenue_table, refresh_monthly_revenue
from martforge.sources.catalogue import location_of, publish_build, write_build
from martforge.sources.storage import new_workspace
from tests import sample
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_published_marts_hold_exactly_the_current_rows(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(publishing.publish_marts_for_other_tools(spark, location), publishing.PUBLISHED_MARTS_SQL, location)
    orders = spark.catalog.listColumns("default.fct_orders")
    assert "key" in next(c.description for c in orders if c.name == "order_id")
    assert spark.catalog.getTable("default.fct_orders").description.startswith("One row per staged order")


def test_a_failed_rebuild_keeps_every_published_table(spark):
    folder = new_workspace(spark, "published")
    publishing.publish_marts(ShopModels(spark, None, tables=sample.frames(spark)), folder)
    before = {name: location_of(spark, f"default.{name}") for name in publishing.MART_NAMES}
    broken = sample.frames(spark)
    # The first mart can still be written; the line fact fails in its job.
    fault = F.when(F.col("product_id") == 33, F.raise_error("a made-up fault").cast("long")).otherwise(F.col("unit_cost_cents"))
    broken["shop_products"] = broken["shop_products"].withColumn("unit_cost_cents", fault)
    with pytest.raises(Exception, match="a made-up fault"):
        publishing.publish_marts(ShopModels(spark, None, tables=broken), folder)
    assert {name: location_of(spark, f"default.{name}") for name in publishing.MART_NAMES} == before
    assert spark.table("default.fct_order_items").count() == 7


def test_a_build_with_other_columns_takes_over_the_name(spark):
    folder = new_workspace(spark, "published")
    for df in (spark.range(3), spark.range(5), spark.range(2).selectExpr("id", "'x' AS letter")):
        publish_build(spark, "default.made_up_numbers", write_build(df, folder))
        assert sorted(spark.table("default.made_up_numbers").collect()) == sorted(df.collect())
    spark.sql("DROP TABLE default.made_up_numbers")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_merged_contact_changes_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(merges.merge_customer_contact_changes(spark, location), merges.MERGED_CUSTOMERS_SQL, location)


def customer_dimension(spark):
    table = merges.customer_table(spark, new_workspace(spark, "customers"))
    table.replace_all(ShopModels(spark, None, tables=sample.frames(spark)).dim_customers, "build")
    return table


def test_a_merge_touches_only_the_parts_of_its_keys(spark):
    table = customer_dimension(spark)
    before, files = {r.customer_id: r for r in table.read().collect()}, table.snapshot().segments
    # Made-up changes: customer 13 loses the address, and 99 is new.
    changed = spark.createDataFrame(
        [(13, "Wei", "Tan", None, "SG", sample.T), (99, "Mai", "Le", "mai@example.net", "VN", sample.T)],
        "customer_id bigint, first_name string, last_name string, email string, country_code string, created_at timestamp_ntz",
    )
    for _ in range(2):  # merging again changes nothing
        touched = merges.merge_into(table, merges.contact_updates(changed), ["customer_id"], "changes")
        after = {r.customer_id: r for r in table.read().collect()}
        assert set(after) == {11, 12, 13, 14, 15, 99} and len(touched) <= 2
        assert all(after[i] == before[i] for i in (11, 12, 14, 15))
        assert (after[13].customer_name, after[13].email) == ("Wei Tan", None)
        assert after[13].lifetime_value == before[13].lifetime_value and after[13].customer_segment == before[13].customer_segment
        assert after[99].customer_name == "Mai Le" and after[99].lifetime_order_count is None
        assert all(table.snapshot().segments[p] == path for p, path in files.items() if p not in touched)


def test_refused_merges_leave_the_table_as_it_was(spark, tiny):
    table = customer_dimension(spark)
    version = table.snapshot().version
    twice = merges.contact_updates(ShopModels(spark, None, tables=sample.frames(spark)).stg_customers)
    with pytest.raises(Exception, match="repeat the key"):
        merges.merge_into(table, twice.union(twice), ["customer_id"], "twice")
    with pytest.raises(SchemaChangeError, match="email"):
        merges.merge_into(table, twice.selectExpr("customer_id", "1 AS email"), ["customer_id"], "number")
    assert table.snapshot().version == version

    report = {r.attempt: r for r in merges.refuse_faulty_revenue_updates(spark, tiny).collect()}
    stored = daily_revenue_table(spark, new_workspace(spark, "before"))
    stored.replace_all(ShopModels(spark, tiny, loaded_before=merges.DEFAULT_CUT).daily_revenue, "build")
    days = stored.read().count()
    assert [(report[a].accepted, report[a].stored_days) for a in ("repeated_key", "changed_type")] == [(False, days)] * 2
    full = ShopModels(spark, tiny).daily_revenue.selectExpr("count(*)", "sum(order_count)", "sum(net_revenue)").first()
    # No day lost all of its orders since, so the merged table is the full one.
    assert report["sound"][1:] == (True, *full)


def test_erased_customers_leave_no_file_with_their_data(spark, small):
    root = new_workspace(spark, "history")
    table = build_customer_history(spark, small, history_table(spark, root))
    before = {r.dbt_scd_id: r for r in read_history(table).collect()}
    deleted = {r.customer_id for r in before.values()} - {r.customer_id for r in before.values() if r.dbt_valid_to is None}
    assert deleted
    for turn in range(2):
        assert erasure.erase_deleted(table, "erase") == []
        version = table.snapshot().version
        after = {r.dbt_scd_id: r for r in read_history(table).collect()}
        assert set(after) == set(before)
        for key, row in after.items():
            if row.customer_id in deleted:
                assert (row.first_name, row.last_name, row.email) == (None, None, None)
                assert (row.country_code, row.dbt_valid_to) == (before[key].country_code, before[key].dbt_valid_to)
            else:
                assert row == before[key]
        files = glob.glob(f"{root}/data/**/*.parquet", recursive=True)
        left = spark.read.schema("customer_id bigint, email string, last_name string").parquet(*files)
        assert left.where("email IS NOT NULL OR last_name IS NOT NULL").where(left.customer_id.isin(deleted)).isEmpty()
        if turn:
            assert version == erased  # nothing was left to erase, so nothing was written
        erased = version

    # The history goes on: a deleted customer who returns gets a new version with their data.
    back = before[next(k for k, r in before.items() if r.customer_id in deleted)]
    source = spark.createDataFrame([back[:7]], read_history(table).schema[:7])
    snapshot_run(table, source, dt.datetime(2026, 2, 1), "return", invalidate_hard_deletes=False)
    versions = read_history(table)
    assert versions.count() == len(before) + 1
    assert [r.email for r in versions.where("dbt_valid_from >= '2026-01-01' OR dbt_valid_to IS NULL").where(
        versions.customer_id == back.customer_id).collect()] == [back.email]


def test_files_of_other_writers_are_reported_not_deleted(spark):
    root = new_workspace(spark, "history")
    columns = "customer_id bigint, first_name string, last_name string, email string, country_code string, created_at timestamp_ntz, updated_at timestamp_ntz"
    day = dt.datetime(2025, 1, 1)
    # A made-up customer who is deleted in the second run.
    one = spark.createDataFrame([(1, "An", "Vo", "an@example.net", "VN", day, day)], columns)
    snapshot_run(history_table(spark, root), one, day, "first")
    snapshot_run(history_table(spark, root), one.limit(0), dt.datetime(2025, 2, 1), "second")
    left = erasure.erase_deleted(history_table(spark, root), "erase")
    assert len(left) >= 2 and all(glob.glob(f"{path.removeprefix('file:')}/*.parquet") for path in left)


def test_refreshing_the_monthly_view_leaves_other_customers_of_a_month_alone(spark):
    frames = sample.frames(spark)
    now = ShopModels(spark, None, tables=frames)
    table = monthly_revenue_table(spark, new_workspace(spark, "view"), parts=64)
    table.replace_all(monthly_customer_revenue(now.fct_orders, sort=False), "build")
    before = table.snapshot().segments
    later = sample.T + dt.timedelta(days=1)
    # A made-up late refund of customer 12's order.
    refund = spark.createDataFrame([(67, 202, "cod", "refunded", 700, later, later)], frames["shop_payments"].schema)
    changed = ShopModels(spark, None, tables=frames | {"shop_payments": frames["shop_payments"].union(refund)})
    touched = refresh_monthly_revenue(now, changed, table, later, "refresh")
    after = table.snapshot().segments
    assert len(touched) == 1 and len(before) > 2
    assert {p for p in before if before[p] != after.get(p)} == set(touched)
    expected = sorted(map(tuple, monthly_customer_revenue(changed.fct_orders).collect()))
    assert sorted(map(tuple, table.read().collect())) == expected
