"""Customer history against a row-by-row simulation of the snapshot rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pandas as pd
import pytest

from martforge.plans import history_runs
from martforge.schemas import HISTORY_SOURCE_COLUMNS


def _scd_id(key, start: dt.datetime) -> str:
    return hashlib.md5(f"{key}|{start:%Y-%m-%d %H:%M:%S.%f}".encode()).hexdigest()


def simulate(runs, invalidate: bool):
    """Apply the snapshot rules one key at a time; runs are (as_of, list of row dicts)."""
    versions: dict[int, list[dict]] = {}
    for as_of, rows in runs:
        present = {}
        for r in rows:
            present.setdefault(r["customer_id"], r)
        for key, vs in versions.items():
            open_v = [v for v in vs if v["dbt_valid_to"] is None]
            if open_v and key not in present and invalidate:
                open_v[0]["dbt_valid_to"] = as_of
        for key, r in present.items():
            vs = versions.setdefault(key, [])
            open_v = [v for v in vs if v["dbt_valid_to"] is None]
            if open_v:
                if r["updated_at"] > open_v[0]["dbt_valid_from"]:
                    open_v[0]["dbt_valid_to"] = r["updated_at"]
                    start = r["updated_at"]
                else:
                    continue
            elif vs:
                last = max(v["dbt_valid_to"] for v in vs)
                start = r["updated_at"] if r["updated_at"] > last else as_of
            else:
                start = r["updated_at"]
            vs.append({**r, "dbt_scd_id": _scd_id(key, start), "dbt_valid_from": start, "dbt_valid_to": None})
    return [v for vs in versions.values() for v in vs]


def _pd_rows(df: pd.DataFrame):
    out = []
    for rec in df.to_dict("records"):
        out.append({k: (None if pd.isna(v) else (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v))
                    for k, v in rec.items()})
    return out


def expected(location: str, invalidate: bool):
    ex = pd.read_parquet(os.path.join(location, "customer_extracts.parquet"))
    cur = pd.read_parquet(os.path.join(location, "shop_customers.parquet"))
    runs = []
    for t in sorted(ex["extracted_at"].unique()):
        part = ex[ex["extracted_at"] == t][list(HISTORY_SOURCE_COLUMNS)]
        runs.append((pd.Timestamp(t).to_pydatetime(), _pd_rows(part)))
    runs.append((history_runs.CURRENT_TABLE_AS_OF, _pd_rows(cur[list(HISTORY_SOURCE_COLUMNS)])))
    return simulate(runs, invalidate)


def _key(r):
    return tuple(r[c] for c in history_runs.HISTORY_COLUMNS)


@pytest.mark.parametrize("invalidate", [True, False], ids=["invalidate", "ignore"])
def test_history_matches_simulation(spark, tiny, invalidate):
    got = history_runs.customer_history(spark, tiny, invalidate_hard_deletes=invalidate).collect()
    want = expected(tiny, invalidate)
    assert sorted(map(_key, [r.asDict() for r in got]), key=str) == sorted(map(_key, want), key=str)


def test_rerun_changes_nothing(spark, tiny):
    from martforge.sources.storage import new_workspace

    table = history_runs.history_table(spark, new_workspace(spark, "history-rerun"))
    history_runs.build_customer_history(spark, tiny, table)
    before = sorted(map(tuple, history_runs.read_history(table).collect()), key=str)
    source = spark.read.parquet(os.path.join(tiny, "shop_customers.parquet"))
    history_runs.snapshot_run(table, source, history_runs.CURRENT_TABLE_AS_OF, "again")
    after = sorted(map(tuple, history_runs.read_history(table).collect()), key=str)
    assert before == after


def test_history_invariants(spark, tiny):
    checks = history_runs.history_checks(history_runs.customer_history_from_extracts(spark, tiny)).collect()
    assert len(checks) == 5 and all(r.failures == 0 for r in checks)


def test_different_rows_with_one_key_fail_the_run(spark):
    from martforge.operators.history import empty_history, snapshot_rows

    now = dt.datetime(2025, 6, 1)
    one, other = (1, "VN", now), (1, "SG", now)
    columns = "customer_id bigint, country_code string, updated_at timestamp_ntz"

    def run(rows):
        source = spark.createDataFrame(rows, columns)
        return snapshot_rows(empty_history(source), None, source, "customer_id", "updated_at", now).collect()

    assert [r.country_code for r in run([one, one])] == ["VN"]
    with pytest.raises(Exception, match="different rows with key 1"):
        run([one, other])
