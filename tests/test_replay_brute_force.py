"""The monthly daily-revenue replay and history-derived reports against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd

from martforge.plans import history_runs
from martforge.plans import revenue_runs as rr
from martforge.plans.shop_sql import over_models
from martforge.sources.storage import new_workspace

MEASURES = ("revenue_date", "order_count", "paid_order_count", "gross_order_amount", "net_revenue",
            "average_paid_order_value")


def _daily_as_of(location: str, cut: dt.datetime, since: dt.date | None):
    """Daily revenue over rows loaded before ``cut``, from orders dated on or after ``since``."""
    con = duckdb.connect()
    for t in ("shop_orders", "shop_order_items", "shop_payments", "shop_customers", "shop_products"):
        path = os.path.join(location, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}') where _loaded_at < timestamp '{cut}'")
    where = f"where revenue_date >= date '{since}'" if since else ""
    rows = con.execute(over_models(f"select * from daily_revenue {where}")).fetchall()
    con.close()
    return {r[0]: tuple(r) for r in rows}


def test_monthly_replay_matches_a_brute_force_merge(spark, tiny):
    table = rr.daily_revenue_table(spark, new_workspace(spark, "replay"))
    rr.replay_daily_revenue_runs(spark, tiny, table, rr.monthly_run_times())
    got = {r.revenue_date: tuple(r[c] for c in MEASURES) for r in table.read().collect()}

    stored: dict = {}
    for run in rr.monthly_run_times():
        if not stored:
            stored = _daily_as_of(tiny, run, None)
            continue
        start = max(stored) - dt.timedelta(days=3)
        stored.update(_daily_as_of(tiny, run, start))
    assert got == stored


def test_history_reports_match_pandas(spark, tiny):
    from martforge.plans.models import ShopModels

    history = history_runs.customer_history_from_extracts(spark, tiny)
    h = history.toPandas()
    # Attribute changes: compare each follow-on version with the one before it.
    h = h.sort_values(["customer_id", "dbt_valid_from"])
    cols = ["first_name", "last_name", "email", "country_code", "created_at"]
    prev = h.groupby("customer_id")[cols].shift(1)
    follow = h.groupby("customer_id").cumcount() > 0

    def differs(c):
        a, b = h[c], prev[c]
        return ~((a == b) | (a.isna() & b.isna()))

    f = h[follow].assign(
        change_month=pd.to_datetime(h.loc[follow, "dbt_valid_from"]).dt.to_period("M").dt.to_timestamp().dt.date,
        email=differs("email")[follow], country=differs("country_code")[follow],
        last=differs("last_name")[follow],
        same=~(differs("first_name") | differs("last_name") | differs("email") | differs("country_code")
               | differs("created_at"))[follow],
    )
    want = {m: (len(g), int(g.email.sum()), int(g.country.sum()), int(g["last"].sum()), int(g.same.sum()))
            for m, g in f.groupby("change_month")}
    got = {r.change_month: (r.new_versions, r.email_changes, r.country_changes, r.last_name_changes,
                            r.no_visible_change)
           for r in history_runs.attribute_changes_monthly(history).collect()}
    assert got == want

    # Deleted customers with orders: no open version, at least one order.
    orders = ShopModels(spark, tiny).fct_orders.toPandas()
    open_ids = set(h.loc[h.dbt_valid_to.isna(), "customer_id"])
    deleted = h[~h.customer_id.isin(open_ids)].groupby("customer_id").dbt_valid_to.max()
    mine = orders[orders.customer_id.isin(deleted.index)]
    want = {c: (deleted[c].to_pydatetime(), len(g), g.order_date.max(), g.net_paid_amount.sum())
            for c, g in mine.groupby("customer_id")}
    got = {r.customer_id: (r.deleted_at, r.order_count, r.last_order_date, r.net_paid)
           for r in history_runs.deleted_customers_with_orders(history, ShopModels(spark, tiny).fct_orders).collect()}
    assert got == want


def test_country_at_order_time_matches_pandas(spark, tiny):
    from martforge.plans.models import ShopModels

    m = ShopModels(spark, tiny)
    history = history_runs.customer_history_from_extracts(spark, tiny)
    got = {r.order_id: (r.history_country_code, r.current_country_code) for r in
           history_runs.country_at_order_time(m.stg_orders, history, m.stg_customers).collect()}
    versions: dict = {}
    for v in history.collect():
        versions.setdefault(v.customer_id, []).append(v)
    current = {c.customer_id: c.country_code for c in m.stg_customers.collect()}
    want = {}
    for o in m.stg_orders.collect():
        held = [v for v in versions.get(o.customer_id, [])
                if v.dbt_valid_from <= o.created_at and (v.dbt_valid_to is None or v.dbt_valid_to > o.created_at)]
        code = held[0].country_code.strip(" ").upper() if held and held[0].country_code is not None else None
        want[o.order_id] = (code, current.get(o.customer_id))
    assert got == want
