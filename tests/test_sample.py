"""Golden results on the hand-worked sample, and the edge cases it lacks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from martforge.operators import intermediate, quality, reports, revenue
from martforge.plans.models import ShopModels
from tests import sample
from tests.sample import T, day


def models(spark, **overrides) -> ShopModels:
    return ShopModels(spark, None, tables=sample.frames(spark, **overrides))


def test_order_item_aggregates_unit_case(spark):
    items = spark.createDataFrame(
        [(1001, 1, D("20.00")), (1001, 2, D("30.00")), (1002, 1, D("15.00"))],
        "order_id bigint, quantity bigint, line_amount decimal(18,2)",
    )
    got = sorted(map(tuple, intermediate.order_item_aggregates(items).collect()))
    assert got == [(1001, 2, 3, D("50.00")), (1002, 1, 1, D("15.00"))]


def test_fct_orders_and_margins(spark):
    m = models(spark)
    orders = {r.order_id: r for r in m.fct_orders.collect()}
    expected = {
        201: (1, 1, D("39.90"), D("39.90"), D("0.00"), D("39.90"), day(-40), 0, True),
        202: (1, 6, D("27.00"), D("27.00"), D("0.00"), D("27.00"), day(-11), 1, True),
        203: (2, 3, D("42.30"), D("42.30"), D("0.00"), D("42.30"), day(-9), 0, True),
        204: (1, 1, D("18.90"), D("0.00"), D("0.00"), D("0.00"), None, 0, False),
        205: (1, 2, D("77.80"), D("77.80"), D("12.80"), D("65.00"), day(-4), 0, True),
        206: (1, 3, D("13.50"), D("0.00"), D("0.00"), D("0.00"), None, 0, False),
    }
    for oid, want in expected.items():
        r = orders[oid]
        assert (
            r.line_count, r.item_quantity, r.gross_order_amount, r.paid_amount, r.refunded_amount,
            r.net_paid_amount, r.last_paid_at, r.failed_payment_count, r.is_paid_order,
        ) == want
    lines = {r.order_item_id: (r.line_cost, r.gross_margin) for r in m.fct_order_items.collect()}
    assert lines == {
        801: (D("17.50"), D("22.40")),
        802: (D("13.20"), D("13.80")),
        803: (D("19.80"), D("18.00")),
        804: (D("2.20"), D("2.30")),
        805: (D("9.90"), D("9.00")),
        806: (D("35.00"), D("42.80")),
        807: (D("6.60"), D("6.90")),
    }


def test_dim_customers(spark):
    got = {r.customer_id: r for r in models(spark).dim_customers.collect()}

    def d(n: int) -> dt.date:
        return day(n).date()

    expected = {
        11: ("Hoa Pham", d(-40), d(-9), 2, D("82.20"), "active"),
        12: ("Somchai Dee", d(-12), d(-12), 1, D("27.00"), "active"),
        13: ("Wei Lim", d(-6), d(-6), 1, D("0.00"), "prospect"),
        14: ("Quynh Vo", d(-4), d(-4), 1, D("65.00"), "active"),
        15: ("Arun Chai", None, None, 0, D("0.00"), "prospect"),
    }
    for cid, want in expected.items():
        r = got[cid]
        assert (r.customer_name, r.first_order_date, r.most_recent_order_date, r.lifetime_order_count,
                r.lifetime_value, r.customer_segment) == want
    assert got[11].email == "hoa@example.net" and got[11].country_code == "VN"


def test_dim_products(spark):
    got = {r.product_id: (r.unit_cost, r.product_category) for r in models(spark).dim_products.collect()}
    assert got == {31: (D("17.50"), "lighting"), 32: (D("2.20"), "paper"), 33: (D("9.90"), "kitchen")}


def test_daily_revenue(spark):
    got = {r.revenue_date: r for r in models(spark).daily_revenue.collect()}
    assert day(-2).date() not in got
    expected = {-40: ("39.90", "39.90"), -12: ("27.00", "27.00"), -9: ("42.30", "42.30"), -4: ("77.80", "65.00")}
    for offset, (gross, net) in expected.items():
        r = got[day(offset).date()]
        assert (r.order_count, r.paid_order_count, r.gross_order_amount, r.net_revenue) == (1, 1, D(gross), D(net))
        assert r.average_paid_order_value == D(net).quantize(D("0.000001"))
    r = got[day(-6).date()]
    assert (r.order_count, r.paid_order_count, r.net_revenue, r.average_paid_order_value) == (1, 0, D("0.00"), None)


def test_monthly_customer_revenue(spark):
    got = [tuple(r) for r in models(spark).monthly_customer_revenue.collect()]
    assert got == [
        (dt.date(2025, 5, 1), 11, 1, D("39.90")),
        (dt.date(2025, 6, 1), 11, 1, D("42.30")),
        (dt.date(2025, 6, 1), 12, 1, D("27.00")),
        (dt.date(2025, 6, 1), 14, 1, D("65.00")),
    ]


# Edge cases ------------------------------------------------------------------


def test_date_floor_keeps_the_floor_day(spark):
    rows = [(1, 1, "paid", dt.date(2024, 1, 1), T, T, T), (2, 1, "paid", dt.date(2023, 12, 31), T, T, T)]
    got = [r.order_id for r in models(spark, shop_orders=rows).stg_orders.collect()]
    assert got == [1]


def test_lines_and_payments_do_not_multiply(spark):
    order = [(1, 1, "paid", day(-1).date(), T, T, T)]
    lines = [(11, 1, 31, 1, 1000, T), (12, 1, 32, 2, 500, T)]
    pays = [
        (21, 1, "card", "succeeded", 1000, day(-1), T),
        (22, 1, "card", "succeeded", 1000, day(-1), T),
        (23, 1, "card", "failed", 500, None, T),
    ]
    r = models(spark, shop_orders=order, shop_order_items=lines, shop_payments=pays).fct_orders.first()
    assert (r.line_count, r.item_quantity, r.gross_order_amount, r.paid_amount, r.failed_payment_count) == (
        2, 3, D("20.00"), D("20.00"), 1)


def test_order_without_lines_fails_positive_but_not_mismatch(spark):
    order = [(1, 1, "paid", day(-1).date(), T, T, T)]
    m = models(spark, shop_orders=order, shop_order_items=[], shop_payments=[])
    r = m.fct_orders.first()
    assert (r.line_count, r.gross_order_amount, r.paid_amount, r.last_paid_at) == (0, D("0.00"), D("0.00"), None)
    assert quality.positive_value(m.fct_orders, "gross_order_amount").count() == 1
    assert quality.order_amount_mismatch(m.fct_orders, m.fct_order_items).count() == 0


def test_pending_payment_only(spark):
    pays = [(21, 201, "card", "pending", 4500, None, T)]
    r = [x for x in models(spark, shop_payments=pays).fct_orders.collect() if x.order_id == 201][0]
    assert (r.paid_amount, r.refunded_amount, r.last_paid_at, r.failed_payment_count) == (
        D("0.00"), D("0.00"), None, 0)


def test_null_status_is_unknown_and_left_out(spark):
    rows = [(1, 1, None, day(-2).date(), T, T, T), (2, 1, "paid", day(-2).date(), T, T, T)]
    m = models(spark, shop_orders=rows)
    flags = {r.order_id: r.is_paid_order for r in m.fct_orders.collect()}
    assert flags == {1: None, 2: True}
    assert m.daily_revenue.first().order_count == 1
    assert m.customer_order_metrics.first().lifetime_order_count == 1


def test_status_with_a_tab_is_its_own_value(spark):
    rows = [(1, 1, " Paid\t", day(-2).date(), T, T, T), (2, 1, "  PAID  ", day(-2).date(), T, T, T)]
    got = {r.order_id: (r.order_status, r.is_paid_order) for r in models(spark, shop_orders=rows).fct_orders.collect()}
    assert got == {1: ("paid\t", False), 2: ("paid", True)}


def test_line_without_product_is_dropped_and_flagged(spark):
    lines = [(11, 201, 31, 1, 4500, T), (12, 201, 999, 1, 1000, T)]
    m = models(spark, shop_order_items=lines)
    assert [r.order_item_id for r in m.fct_order_items.where("order_id = 201").collect()] == [11]
    flagged = quality.order_amount_mismatch(m.fct_orders, m.fct_order_items).collect()
    assert [(r.order_id, r.gross_order_amount, r.expected_amount) for r in flagged] == [
        (201, D("55.00"), D("45.00"))]


def test_segments_at_the_edges(spark):
    from martforge.operators.marts import dim_customers

    customers = spark.createDataFrame(
        [(i, "A", "B", "a@b", "VN", T) for i in range(1, 6)],
        "customer_id bigint, first_name string, last_name string, email string, country_code string, "
        "created_at timestamp_ntz",
    )
    metrics = spark.createDataFrame(
        [(i, None, None, 1, D(v)) for i, v in enumerate(["200.00", "199.99", "0.01", "0.00", "-5.00"], 1)],
        "customer_id bigint, first_order_date date, most_recent_order_date date, lifetime_order_count bigint, "
        "lifetime_value decimal(38,2)",
    )
    got = [r.customer_segment for r in dim_customers(customers, metrics).orderBy("customer_id").collect()]
    assert got == ["high_value", "active", "active", "prospect", "prospect"]


def test_average_is_exact_and_mixes_populations(spark):
    rows = [(i, 1, "paid", day(-2).date(), T, T, T) for i in (1, 2, 3)] + [(4, 1, "placed", day(-4).date(), T, T, T)]
    pays = [(20 + i, i, "card", "succeeded", c, day(-2), T) for i, c in ((1, 3334), (2, 3333), (3, 3333))]
    pays.append((30, 4, "card", "succeeded", 1000, day(-4), T))
    m = models(spark, shop_orders=rows, shop_payments=pays)
    got = {r.revenue_date: r.average_paid_order_value for r in m.daily_revenue.collect()}
    assert got[day(-2).date()] == D("33.333333")
    assert got[day(-4).date()] is None
    two = revenue.daily_revenue(m.fct_orders, average_scale=2).collect()
    assert {r.revenue_date: r.average_paid_order_value for r in two}[day(-2).date()] == D("33.33")


def test_daily_and_monthly_disagree_on_placed_orders(spark):
    rows = [(1, 1, "paid", day(-2).date(), T, T, T), (2, 1, "placed", day(-2).date(), T, T, T)]
    pays = [(21, 1, "card", "succeeded", 1000, day(-2), T), (22, 2, "card", "succeeded", 1000, day(-2), T)]
    m = models(spark, shop_orders=rows, shop_payments=pays)
    daily = m.daily_revenue.first()
    assert (daily.net_revenue, daily.average_paid_order_value) == (D("20.00"), D("20.000000"))
    assert m.monthly_customer_revenue.first().net_revenue == D("10.00")


def test_prospect_can_have_orders_and_negative_value(spark):
    rows = [(1, 11, "completed", day(-2).date(), T, T, T)]
    pays = [(21, 1, "card", "refunded", 500, day(-1), T)]
    m = models(spark, shop_orders=rows, shop_payments=pays)
    r = [x for x in m.dim_customers.collect() if x.customer_id == 11][0]
    assert (r.lifetime_order_count, r.lifetime_value, r.customer_segment) == (1, D("-5.00"), "prospect")


def test_checks_pass_on_the_sample(spark):
    from martforge.plans.build import check_frame, declared_checks

    m = models(spark)
    seed = spark.createDataFrame(
        [("placed", "open", False), ("paid", "open", False), ("shipped", "open", False),
         ("completed", "closed", True), ("cancelled", "closed", True)],
        "order_status string, status_group string, is_terminal boolean",
    )
    found = declared_checks(m, seed, None, as_of=T.date())
    results = quality.union_all([check_frame(r, f) for r, f in found.items()])
    failing = [(r.check_name, r.failures) for r in results.collect() if r.status != "pass"]
    assert failing == []
    assert results.count() == 64


def test_cohort_and_country_reports_on_sample(spark):
    m = models(spark)
    cohorts = {(r.cohort_month, r.months_since): (r.customers, r.order_count) for r in
               reports.customer_cohort_revenue(m.fct_orders).collect()}
    assert cohorts[(dt.date(2025, 5, 1), 1)] == (1, 1)
    assert cohorts[(dt.date(2025, 6, 1), 0)] == (3, 3)
    countries: dict[str, int] = {}
    for r in reports.revenue_by_country_monthly(m.fct_orders, m.dim_customers).collect():
        countries[r.country_code] = countries.get(r.country_code, 0) + r.order_count
    assert countries == {"VN": 3, "SG": 1, "TH": 1}


def test_refunds_are_split_over_the_categories_of_an_order(spark):
    m = models(spark)
    got = {r[:2]: r[2:] for r in
           reports.category_refund_rate_monthly(m.fct_orders, m.stg_order_items, m.stg_products).collect()}
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    assert got[may, "lighting"] == (39.9, 0.0, 0.0)
    assert got[june, "lighting"] == (77.8, 12.8, 12.8 / 77.8)
    # Order 203 has lines of two categories; order 204 is not paid, and the cancelled one does not count.
    assert [round(got[june, c][0], 2) for c in ("kitchen", "paper")] == [37.8, 31.5]


def test_lookback_keeps_three_days_back_and_drops_four(spark):
    from martforge.operators.incremental import lookback_slice, lookback_start

    target = spark.createDataFrame([(dt.date(2025, 6, 10),), (dt.date(2025, 6, 1),)], "revenue_date date")
    start = lookback_start(target, "revenue_date", 3)
    assert start == dt.date(2025, 6, 7)
    source = spark.createDataFrame([(dt.date(2025, 6, 7),), (dt.date(2025, 6, 6),)], "order_date date")
    assert [r.order_date for r in lookback_slice(source, "order_date", start).collect()] == [dt.date(2025, 6, 7)]


def test_a_day_whose_orders_are_all_cancelled_keeps_its_row(spark):
    from martforge.plans import revenue_runs as rr
    from martforge.sources.storage import new_workspace

    table = rr.daily_revenue_table(spark, new_workspace(spark, "cancelled-day"))
    rr.refresh_daily_revenue(models(spark), table, "build")
    before = {r.revenue_date: r.order_count for r in table.read().collect()}
    cancelled = [(o, c, "cancelled" if o == 205 else s, d, cr, u, lo) for o, c, s, d, cr, u, lo in sample.orders()]
    rr.refresh_daily_revenue(models(spark, shop_orders=cancelled), table, "run")
    after = {r.revenue_date: r.order_count for r in table.read().collect()}
    assert after[day(-4).date()] == before[day(-4).date()] == 1
    full = {r.revenue_date for r in models(spark, shop_orders=cancelled).daily_revenue.collect()}
    assert day(-4).date() not in full


def test_nulls_pass_the_generic_checks(spark):
    df = spark.createDataFrame([(None, None, None), (1, "VN", dt.date(2030, 1, 1))], "k bigint, c string, d date")
    assert quality.unique(df, "k").count() == 0
    assert quality.accepted_values(df, "c", ["VN"]).count() == 0
    assert quality.positive_value(df, "k").count() == 0
    assert quality.not_in_future(df, "d", dt.date(2030, 1, 1)).count() == 0
    assert quality.not_null(df, "k").count() == 1
    child = spark.createDataFrame([(None,), (2,)], "k bigint")
    assert [r.k for r in quality.relationships(child, "k", df, "k").collect()] == [2]


def test_amount_mismatch_tolerance_is_strict(spark):
    orders = spark.createDataFrame([(1, D("10.01")), (2, D("10.02"))], "order_id bigint, gross_order_amount decimal(18,2)")
    lines = spark.createDataFrame([(1, D("10.00")), (2, D("10.00"))], "order_id bigint, line_amount decimal(18,2)")
    assert [r.order_id for r in quality.order_amount_mismatch(orders, lines).collect()] == [2]


def test_lookup_returns_each_found_key_once(spark):
    from martforge.plans.extracts import lookup

    keys = spark.createDataFrame([(201,), (201,), (204,), (0,), (-1,)], "order_id bigint")
    got = sorted(r.order_id for r in lookup(models(spark).fct_orders, "order_id", keys).collect())
    assert got == [201, 204]
