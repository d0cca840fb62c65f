"""Incremental daily revenue: merge semantics, schema change, full refresh and restart."""

from __future__ import annotations

import datetime as dt

import pytest

from martforge.operators.incremental import SchemaChangeError, lookback_start, merge_by_key, rows_of_likely_ids, rows_of_listed_ids
from martforge.plans import revenue_runs as rr
from martforge.plans.models import ShopModels
from martforge.sources.storage import new_workspace

MEASURES = ["revenue_date", "order_count", "paid_order_count", "gross_order_amount", "net_revenue",
            "average_paid_order_value"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*MEASURES).collect())


def test_merge_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    updates = spark.createDataFrame([(2, "B", 1), (3, "C", 1), (None, "N", 1)], "k bigint, v string, extra int")
    got = sorted(map(tuple, merge_by_key(target, updates, ["k"]).collect()), key=str)
    assert got == sorted([(1, "a", None), (2, "B", 1), (3, "C", 1), (None, "n", None), (None, "N", 1)], key=str)


def test_merge_refuses_faulty_updates_and_keeps_absent_columns(spark):
    target = spark.createDataFrame([(1, "a", 7), (2, "b", 8)], "k bigint, v string, w int")
    got = merge_by_key(target, spark.createDataFrame([(2, "B"), (3, "C")], "k bigint, v string"), ["k"])
    assert got.columns == ["k", "v", "w"]
    assert sorted(map(tuple, got.collect())) == [(1, "a", 7), (2, "B", 8), (3, "C", None)]
    with pytest.raises(SchemaChangeError, match="type"):
        merge_by_key(target, spark.createDataFrame([(2, "9")], "k bigint, w string"), ["k"])
    twice = spark.createDataFrame([(2, "B"), (2, "B")], "k bigint, v string")
    with pytest.raises(Exception, match="repeat the key"):
        merge_by_key(target, twice, ["k"]).collect()


def test_rows_of_listed_ids_are_exact_at_the_edges_of_blocks(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 127, 128, 200000000001, 2**63 - 1]
    near = {i + d for i in ids for d in (-1, 0, 1) if -(2**63) <= i + d < 2**63}
    df = spark.createDataFrame([(i, v) for i in [*near, None] for v in "ab"], "k bigint, v string")
    listed = spark.createDataFrame([(i,) for i in [*ids, 63, None]], "k bigint")
    got = rows_of_listed_ids(df, listed, "k")
    assert got.columns == ["k", "v"]
    assert sorted(map(tuple, got.collect())) == sorted((i, v) for i in ids for v in "ab")


def test_rows_of_likely_ids_lose_none_and_keep_few_others(spark):
    df = spark.range(-5000, 5000).selectExpr("id * 1000000007 as k", "id as v")
    listed = df.where("v % 100 = 0").select("k").union(spark.sql("select cast(null as bigint)"))
    got = rows_of_likely_ids(df, listed, "k", places=6400)
    assert got.columns == ["k", "v"]
    found = [r.v for r in got.collect()]
    assert {v for v in range(-5000, 5000) if v % 100 == 0} <= set(found)
    assert len(found) == len(set(found)) < 600


def test_lookback_start_of_empty_target(spark):
    empty = spark.createDataFrame([], "revenue_date date")
    assert lookback_start(empty, "revenue_date", 3) == dt.date(1899, 12, 29)


def test_incremental_equals_full_when_changes_fall_in_the_window(spark, tiny):
    cut = dt.datetime(2025, 12, 1)
    table = rr.daily_revenue_table(spark, new_workspace(spark, "inc"))
    rr.refresh_daily_revenue(ShopModels(spark, tiny, loaded_before=cut), table, "build")
    stored = table.read()
    start = lookback_start(stored, "revenue_date", 3)
    rr.refresh_daily_revenue(ShopModels(spark, tiny), table, "run")
    after = {r[0]: r for r in _rows(table.read())}
    full = {r[0]: r for r in _rows(ShopModels(spark, tiny).daily_revenue)}
    old = {r[0]: r for r in _rows(stored)}
    for d, row in after.items():
        if d >= start:
            assert row == full[d]
        else:
            assert row == old[d]
    assert set(after) == set(old) | {d for d in full if d >= start}


def test_rerun_is_idempotent(spark, tiny):
    table = rr.daily_revenue_table(spark, new_workspace(spark, "inc"))
    rr.refresh_daily_revenue(ShopModels(spark, tiny), table, "build")
    first = _rows(table.read())
    rr.refresh_daily_revenue(ShopModels(spark, tiny), table, "again")
    assert _rows(table.read()) == first


def test_new_column_is_appended_with_nulls_on_kept_rows(spark, tiny):
    out = rr.merge_daily_revenue_new_column(spark, tiny)
    assert out.columns[-1] == "refunded_amount" and out.columns[:-1] == list(rr.DAILY_REVENUE_COLUMN_COMMENTS)
    nulls = out.where("refunded_amount is null").count()
    assert 0 < nulls < out.count()


def test_forbidden_schema_change_fails_and_keeps_the_table(spark, tiny):
    cut = dt.datetime(2025, 12, 1)
    table = rr.daily_revenue_table(spark, new_workspace(spark, "inc"))
    rr.refresh_daily_revenue(ShopModels(spark, tiny, loaded_before=cut), table, "build")
    before = _rows(table.read())
    with pytest.raises(SchemaChangeError):
        rr.refresh_daily_revenue(ShopModels(spark, tiny), table, "run", on_schema_change="fail",
                                 extra_measures=rr.refunded_measure())
    assert _rows(table.read()) == before and table.snapshot().label == "build"


def test_full_refresh_replaces_everything(spark, tiny):
    out = rr.daily_revenue_full_refresh(spark, tiny)
    assert _rows(out) == _rows(ShopModels(spark, tiny).daily_revenue)


def test_restart_after_a_stop_matches_an_uninterrupted_sequence(spark, tiny):
    times = rr.monthly_run_times()
    straight = rr.daily_revenue_table(spark, new_workspace(spark, "straight"))
    rr.replay_daily_revenue_runs(spark, tiny, straight, times)

    class Stop(Exception):
        pass

    def stop_at(run_time):
        if run_time != dt.datetime(2025, 7, 1, 3):
            return None

        def hook(segments):
            raise Stop()

        return hook

    root = new_workspace(spark, "stopped")
    with pytest.raises(Stop):
        rr.replay_daily_revenue_runs(spark, tiny, rr.daily_revenue_table(spark, root), times, before_commit=stop_at)
    restarted = rr.daily_revenue_table(spark, root)
    assert not restarted.committed(rr.run_label(dt.datetime(2025, 7, 1, 3)))
    rr.replay_daily_revenue_runs(spark, tiny, restarted, times)
    assert sorted(map(tuple, restarted.read().collect())) == sorted(map(tuple, straight.read().collect()))


def test_a_restart_with_windows_of_many_orders_matches_an_uninterrupted_sequence(spark, tiny, monkeypatch):
    from martforge.plans import models

    times = rr.monthly_run_times(dt.datetime(2025, 6, 1, 3), dt.datetime(2025, 8, 1, 3))
    straight = rr.daily_revenue_table(spark, new_workspace(spark, "straight"))
    rr.replay_daily_revenue_runs(spark, tiny, straight, times)

    class Stop(Exception):
        pass

    def stop(segments):
        raise Stop()

    monkeypatch.setattr(models, "FEW_ORDERS", 0)  # every window counts as one of many orders
    root = new_workspace(spark, "stopped")
    with pytest.raises(Stop):
        rr.replay_daily_revenue_runs(spark, tiny, rr.daily_revenue_table(spark, root), times,
                                     before_commit=lambda run_time: stop if run_time == times[1] else None)
    restarted = rr.daily_revenue_table(spark, root)
    rr.replay_daily_revenue_runs(spark, tiny, restarted, times)
    assert sorted(map(tuple, restarted.read().collect())) == sorted(map(tuple, straight.read().collect()))


def test_drift_lists_only_differing_days(spark):
    inc = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 1, 1, 1, 1), (dt.date(2025, 1, 2), 1, 1, 1, 1)],
        "revenue_date date, order_count bigint, paid_order_count bigint, gross_order_amount bigint, net_revenue bigint",
    )
    full = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 1, 1, 1, 1), (dt.date(2025, 1, 2), 2, 1, 1, 1), (dt.date(2025, 1, 3), 1, 1, 1, 1)],
        "revenue_date date, order_count bigint, paid_order_count bigint, gross_order_amount bigint, net_revenue bigint",
    )
    got = sorted(tuple(r) for r in rr.drift_days(inc, full).collect())
    assert got == [(dt.date(2025, 1, 2), 1, 2, 1, 1), (dt.date(2025, 1, 3), None, 1, None, 1)]
