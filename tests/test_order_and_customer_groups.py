"""Order status stays, people behind accounts, the revenue dashboard and status transitions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from martforge.operators.reports import order_status_transitions, revenue_dashboard_monthly
from martforge.plans import identities, order_history, reports
from martforge.sources.storage import new_workspace
from tests.compare import assert_same_rows
from tests.test_history import _pd_rows, simulate

DAY = dt.datetime(2025, 5, 1)


def day(n: int) -> dt.datetime:
    return DAY + dt.timedelta(days=n)


def simulated_stays(location: str) -> list[tuple]:
    """Stays found by walking over each order's versions."""
    extracts = pd.read_parquet(os.path.join(location, "shop_orders_extracts.parquet"))
    current = pd.read_parquet(os.path.join(location, "shop_orders.parquet"))
    columns = list(order_history.ORDER_COLUMNS)

    def rows(df):
        return [{**r, "customer_id": r["order_id"]} for r in _pd_rows(df[columns])]

    runs = [(pd.Timestamp(t).to_pydatetime(), rows(extracts[extracts["extracted_at"] == t])) for t in sorted(extracts["extracted_at"].unique())]
    versions = simulate([*runs, (order_history.CURRENT_ORDERS_AS_OF, rows(current))], invalidate=True)
    stays: list[list] = []
    for v in sorted(versions, key=lambda v: (v["order_id"], v["dbt_valid_from"])):
        status = None if v["status"] is None else v["status"].strip(" ").lower()
        last = stays[-1] if stays else None
        if last and last[:2] == [v["order_id"], status] and last[3] == v["dbt_valid_from"]:
            last[3] = v["dbt_valid_to"]
        else:
            stays.append([v["order_id"], status, v["dbt_valid_from"], v["dbt_valid_to"]])
    return [tuple(s) for s in stays]


def test_order_status_stays_match_a_walk_over_the_versions(spark, small):
    found = order_history.order_status_history(spark, small).collect()
    assert sorted(map(tuple, found), key=str) == sorted(simulated_stays(small), key=str)


def test_a_rerun_changes_no_order_version(spark, tiny):
    table = order_history.build_order_history(spark, tiny, order_history.history_table(spark, new_workspace(spark, "orders")))
    before = sorted(order_history.read_history(table, order_history.ORDER_COLUMNS).collect(), key=str)
    source = spark.read.parquet(os.path.join(tiny, "shop_orders.parquet"))
    order_history.snapshot_extracts(
        table, spark.createDataFrame([], "extracted_at timestamp_ntz"), source, order_history.CURRENT_ORDERS_AS_OF, order_history.ORDER_COLUMNS
    )
    assert sorted(order_history.read_history(table, order_history.ORDER_COLUMNS).collect(), key=str) == before


def test_stays_end_at_gaps_and_at_other_statuses(spark):
    versions = [
        (1, "placed", day(0), day(1)), (1, " PLACED ", day(1), day(3)), (1, "paid", day(3), day(4)),
        (1, "paid", day(5), None),  # the order was gone for a day
        (2, None, day(0), day(1)), (2, None, day(1), None),
    ]
    history = spark.createDataFrame(versions, "order_id bigint, status string, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")
    assert sorted(map(tuple, order_history.status_stays(history).collect()), key=str) == sorted([
        (1, "placed", day(0), day(3)), (1, "paid", day(3), day(4)), (1, "paid", day(5), None), (2, None, day(0), None),
    ], key=str)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_identity_groups_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(identities.customer_identity_groups(spark, location), identities.CUSTOMER_IDENTITY_GROUPS_SQL, location)


def test_chains_and_very_common_addresses_make_one_person(spark):
    # Made-up accounts: a chain of 40, 3,000 that share one address, and some that share nothing.
    chain = [(i, f"{a}@example.net") for i in range(1, 41) for a in (i, i + 1)]
    crowd = [(i, ("Team@example.org", " team@EXAMPLE.org ")[i % 2]) for i in range(1000, 4000)]
    alone = [(5000, None), (5001, None), (5002, " "), (5003, ""), (5004, "tab\t@example.net"), (5005, "tab@example.net")]
    emails = spark.createDataFrame(chain + crowd + alone, "customer_id bigint, email string")
    metrics = spark.createDataFrame(
        [(1, Decimal("2.50")), (40, Decimal("1.25")), (3999, Decimal("7.00")), (None, Decimal("9.00"))],
        "customer_id bigint, lifetime_value decimal(38,2)",
    )
    found = {r.customer_id: r[1:] for r in identities.identity_groups(emails, metrics).collect()}
    assert len(found) == 40 + 3000 + 6
    assert {found[i] for i in range(1, 41)} == {(1, 40, Decimal("3.75"))}
    assert {found[i] for i in range(1000, 4000)} == {(1000, 3000, Decimal("7.00"))}
    assert all(found[i] == (i, 1, Decimal("0.00")) for i in range(5000, 5006))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_revenue_dashboard_matches_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(reports.revenue_dashboard_monthly(spark, location), reports.REVENUE_DASHBOARD_MONTHLY_SQL, location)


def test_the_dashboard_keeps_gaps_between_months(spark):
    def revenue(date, paid, net):
        return (dt.date.fromisoformat(date), 2, paid, Decimal("10.00"), Decimal(net))

    daily = spark.createDataFrame(
        [revenue("2024-01-31", 1, "1.00"), revenue("2024-03-01", 2, "2.00"), revenue("2024-03-09", 1, "0.01"),
         revenue("2025-02-01", 0, "-4.00"), revenue("2025-03-31", 3, "8.00")],
        "revenue_date date, order_count bigint, paid_order_count bigint, gross_order_amount decimal(18,2), net_revenue decimal(18,2)",
    )
    customers = spark.createDataFrame(
        [(1, dt.date(2024, 3, 5)), (2, dt.date(2024, 3, 31)), (3, None), (4, dt.date(2024, 2, 1))], "customer_id bigint, first_order_date date"
    )
    found = [
        (str(r.revenue_month), r.order_count, str(r.average_paid_order_value), str(r.net_revenue_year_to_date), r.net_revenue_year_before, r.new_customers)
        for r in revenue_dashboard_monthly(daily, customers).orderBy("revenue_month").collect()
    ]
    assert found == [
        ("2024-01-01", 2, "1.000000", "1.00", None, 0),
        ("2024-03-01", 4, "0.670000", "3.01", None, 2),
        ("2025-02-01", 2, "None", "-4.00", None, 0),  # no row for February 2024
        ("2025-03-01", 2, "2.666667", "4.00", Decimal("2.01"), 0),
    ]


def test_a_load_without_staged_orders_still_separates_its_neighbours(spark):
    staged = spark.createDataFrame(
        [(1, "placed", day(0), day(1)), (1, "paid", day(2), day(3)), (1, "paid", day(2), day(4))],
        "order_id bigint, order_status string, updated_at timestamp_ntz, extracted_at timestamp_ntz",
    )
    # The extract of day 2 holds only orders before the date floor, so none of them is staged.
    loads = spark.createDataFrame([(day(n),) for n in (1, 2, 3, 4)], "extracted_at timestamp_ntz")
    assert list(map(tuple, order_status_transitions(staged, loads).collect())) == [(day(4), "paid", "paid", 1, 48.0)]
