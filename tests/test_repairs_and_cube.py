"""Repaired deliveries, the sales cube and movements between segments against SQL and small made-up rows."""

from __future__ import annotations

import pytest

from martforge.plans import deliveries, sales_cube, segment_movements
from martforge.plans.models import ShopModels
from martforge.sources.storage import new_workspace
from tests import sample
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_repaired_orders_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(deliveries.repair_repeated_deliveries(spark, location), deliveries.REPAIRED_DELIVERIES_SQL, location)


def test_a_repair_keeps_one_copy_and_a_second_finds_nothing(spark):
    # Made-up repeats: line 801 comes three times; line 899 only looks like it.
    lines = sample.order_items()
    rows = sample.frames(spark, shop_order_items=[*lines, lines[0], lines[0], (899, *lines[0][1:])])["shop_order_items"]
    kept, removed = deliveries.repair(rows, "order_item_id", new_workspace(spark, "repair"))
    assert sorted(map(tuple, kept.collect())) == sorted([*lines, (899, *lines[0][1:])])
    assert list(map(tuple, removed.collect())) == [lines[0]] * 2
    again, nothing = deliveries.repair(kept, "order_item_id", new_workspace(spark, "repair"))
    assert again.count() == kept.count() and nothing.isEmpty()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_cube_matches_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(sales_cube.sales_cube_with_subtotals(spark, location), sales_cube.SALES_CUBE_SQL, location)


def test_an_order_with_two_categories_counts_once_in_its_total(spark):
    m = ShopModels(spark, None, tables=sample.frames(spark))
    cube = {tuple(r[:5]): r for r in sales_cube.sales_cube(m.fct_order_items, m.dim_customers, m.dim_products).collect()}
    # Order 203 holds paper and kitchen goods; order 206 is cancelled.
    assert cube["", None, None, None, None].order_count == 5 and cube["", None, None, None, None].customer_count == 4
    assert [cube["product_category", None, None, None, c].order_count for c in ("lighting", "paper", "kitchen")] == [2, 2, 2]
    assert len({key[0] for key in cube}) == 16


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_segment_movements_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    found = segment_movements.customer_segment_movements(spark, location)
    assert_same_rows(found, segment_movements.SEGMENT_MOVEMENTS_SQL, location)
    totals = found.groupBy("segment_month").sum("customer_count").collect()
    assert {r[1] for r in totals} == {ShopModels(spark, location).stg_customers.count()} and len(totals) == 12
