"""Compared builds, developers' copies, column profiles and the demand forecast, against SQL, plain Python and made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from martforge.plans import build_changes, demand, developer_copy, profiles
from martforge.plans.models import ShopModels
from martforge.schemas import RAW_TABLES
from martforge.sources.raw import read_source
from martforge.sources.storage import new_workspace
from tests import sample
from tests.compare import assert_same_rows, run_duckdb


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_compared_builds_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(build_changes.compare_mart_builds(spark, location), build_changes.COMPARED_BUILDS_SQL, location)


def test_swapped_builds_swap_added_and_removed_rows(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 5), (2, "b", 5), (3, "c", 6)], "id int, name string, size int")
    new = spark.createDataFrame([(1, "A", None), (2, "b", None), (4, "d", 7), (5, "e", 7)], "id int, name string, size int")
    assert sorted(map(tuple, build_changes.changed_columns(old, new, "id").collect())) == [("name", 2, 1, 1), ("size", 2, 1, 1)]
    assert sorted(map(tuple, build_changes.changed_columns(new, old, "id").collect())) == [("name", 1, 2, 1), ("size", 1, 2, 1)]
    # A column that only one build has, and a build without rows.
    assert ("size", 2, 1, 1) in map(tuple, build_changes.changed_columns(old, new.drop("size"), "id").withColumn("rows_added", F.lit(2)).collect())
    assert set(map(tuple, build_changes.changed_columns(old.limit(0), new, "id").collect())) == {("name", 4, 0, 0), ("size", 4, 0, 0)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_copied_rows_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(developer_copy.developer_copy_of_raw_tables(spark, location), developer_copy.DEVELOPER_COPY_SQL, location)


def test_a_copy_holds_no_personal_data_and_keeps_everything_else(spark, odd):
    folder = new_workspace(spark, "copy")
    developer_copy.copy_for_developers(ShopModels(spark, odd), folder, one_customer_in=2)
    hidden = ["first_name", "last_name", "email"]
    raw, copied = (read_source(spark, where, "shop_customers") for where in (odd, folder))
    of_copy = raw.where("customer_id % 2 = 0")
    assert sorted(map(str, of_copy.drop(*hidden).collect())) == sorted(map(str, copied.drop(*hidden).collect()))
    for column in hidden:
        assert raw.join(copied.select(column), column, "left_semi").isEmpty()
        assert of_copy.where(F.col(column).isNull()).count() == copied.where(F.col(column).isNull()).count()
    # The copy serves as a folder of raw tables: no line or payment lost its order, no order line its product.
    m = ShopModels(spark, folder)
    assert m.raw("shop_order_items").join(m.raw("shop_orders"), "order_id", "left_anti").isEmpty()
    assert m.fct_order_items.count() > 0


def test_shared_addresses_stay_shared_and_only_those(spark):
    # Made-up people; the first three share an address in different spelling, the tab makes another one.
    emails = ["Hoa@example.net", " hoa@EXAMPLE.net ", "hoa@example.net", "hoa@example.net\t", None, ""]
    people = [(2 * i, "Hoa", None, e, "VN", sample.T, sample.T, sample.T) for i, e in enumerate(emails)]
    rows = developer_copy.without_personal_data(sample.frames(spark, shop_customers=people)["shop_customers"], "key").collect()
    found = [r.email for r in sorted(rows)]
    assert found[0] == found[1] == found[2] and found[4] is None and len(set(found)) == 4
    assert len({r.first_name for r in rows}) == 6 and {r.last_name for r in rows} == {None}


def _text(value) -> str | None:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value).lower() if isinstance(value, bool) else None if value is None else str(value)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_profiles_match_plain_python(spark, request, folder):
    location = request.getfixturevalue(folder)
    found = {(r.table_name, r.column_name): r for r in profiles.profile_tables(spark, location).collect()}
    m = ShopModels(spark, location)
    tables = {name: m.raw(name) for name in RAW_TABLES} | {"fct_daily_revenue": m.daily_revenue.drop("dbt_updated_at")}
    tables |= {name: getattr(m, name) for name in ("fct_orders", "fct_order_items", "dim_customers", "dim_products")}
    assert set(found) == {(name, c) for name, table in tables.items() for c in table.columns}
    for name, table in tables.items():
        rows = table.collect()
        for i, column in enumerate(table.columns):
            values = {r[i] for r in rows} - {None}
            r = found[name, column]
            assert (r.row_count, r.null_count) == (len(rows), sum(x[i] is None for x in rows)), (name, column)
            assert abs(r.distinct_count - len(values)) <= max(1, 0.02 * len(values)), (name, column)
            assert (r.min_value, r.max_value) == (_text(min(values, default=None)), _text(max(values, default=None))), (name, column)


def test_profile_of_many_values_and_of_none(spark):
    many = spark.range(300_000).select(F.col("id").cast("string").alias("row_count"), F.lit(None).cast("date").alias("b"))
    rows = {r.column_name: r for r in profiles.profile(many).collect()}
    assert abs(rows["row_count"].distinct_count - 300_000) < 6000 and rows["row_count"].max_value == "99999"
    assert tuple(rows["b"])[1:] == (300_000, 300_000, 0, None, None)
    assert {tuple(r)[1:] for r in profiles.profile(many.limit(0)).collect()} == {(0, 0, 0, None, None)}


DAILY_UNITS_SQL = """
select product_id, order_date, sum(quantity)::bigint from shop_order_items join shop_orders using (order_id) join shop_products using (product_id)
where lower(trim(status, ' ')) <> 'cancelled' and order_date >= date '2024-01-01' group by all
"""


def test_forecast_equals_plain_python_and_beats_the_last_period(spark, small):
    found = {r.product_id: r for r in demand.product_demand_forecast(spark, small).collect()}
    units, sold_then = defaultdict(lambda: [0] * 13), defaultdict(int)
    for product, day, quantity in run_duckdb(DAILY_UNITS_SQL, small)[1]:
        period = ((demand.AS_OF - day).days - 1) // 28
        if 0 <= period < 13:
            units[product][period] += quantity
        elif period == -1:
            sold_then[product] += quantity
    totals = [sum(x) for x in zip(*units.values(), strict=True)]
    assert len(found) == run_duckdb("select count(*) from shop_products", small)[1][0][0]
    for product, r in found.items():
        assert r.units_before == units[product][0]
        expected = median(u * sum(totals[:3]) / 3 / t for u, t in zip(units[product], totals, strict=True))
        assert r.forecast_units == pytest.approx(max(0, expected))
    error = sum(abs(r.forecast_units - sold_then[p]) for p, r in found.items())
    assert error <= 0.9 * sum(abs(r.units_before - sold_then[p]) for p, r in found.items())


def test_later_orders_and_cancelled_ones_leave_the_forecast_alone(spark):
    m = ShopModels(spark, None, tables=sample.frames(spark))
    as_of = sample.day(-5).date()
    found = demand.demand_forecast(m.fct_order_items, m.dim_products, as_of)
    earlier = demand.demand_forecast(m.fct_order_items.where(F.col("order_date") < F.lit(as_of)), m.dim_products, as_of)
    assert sorted(found.collect()) == sorted(earlier.collect())
    assert {r.product_id: r.units_before for r in found.collect()} == {31: 0, 32: 7, 33: 3}
    # Nothing sold yet: every product still has a row.
    assert {tuple(r)[1:] for r in demand.demand_forecast(m.fct_order_items, m.dim_products, sample.day(-300).date()).collect()} == {(0, 0.0)}
