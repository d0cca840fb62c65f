"""Incremental maintenance: lookback slices, keyed merges and group refreshes.

These operators return DataFrames; publishing the result is the stored
table's job, so a merge that fails part-way never leaves a half-merged table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

EARLIEST_DATE = dt.date(1900, 1, 1)
SCHEMA_CHANGE_MODES = ("ignore", "fail", "append_new_columns")


class SchemaChangeError(ValueError):
    """Raised when updates change the stored schema under ``on_schema_change="fail"``."""


def lookback_start(target: DataFrame | None, date_column: str, days: int) -> dt.date:
    """The target's latest date minus ``days``; an empty target counts as 1900-01-01.

    One scalar travels to the driver; the maximum itself is computed where
    the data lies.
    """
    latest = None
    if target is not None:
        latest = target.agg(F.max(date_column)).first()[0]
    return (latest or EARLIEST_DATE) - dt.timedelta(days=days)


def lookback_slice(source: DataFrame, source_column: str, start: dt.date) -> DataFrame:
    """Rows of ``source`` dated on or after ``start``; the filter reaches the scan."""
    return source.where(F.col(source_column) >= F.lit(start.isoformat()).cast("date"))


def id_block(key: str) -> Column:
    """The block of 64 consecutive ids that ``key`` lies in."""
    return F.shiftright(key, 6)


def rows_of_listed_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose bigint ``key`` is in ``ids``; no row of ``df`` is shuffled.

    The ids of a block become the bits of one number, and these numbers are
    sent to every task.  Where ids are dense, as those of a sequence are,
    that takes up to 64 times less memory than the ids themselves.
    """
    place = F.col(key).bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    blocks = ids.where(F.col(key).isNotNull()).groupBy(id_block(key).alias("_block")).agg(F.bit_or(bit).alias("_listed"))
    listed = (id_block(key) == F.col("_block")) & (F.getbit("_listed", place) == 1)
    return df.join(F.broadcast(blocks), listed, "left_semi")


def rows_of_likely_ids(df: DataFrame, ids: DataFrame, key: str, places: int = 32_000_000) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``, and a few others; no row of ``df`` is shuffled.

    Each id is hashed to one of ``places`` bits, so every task gets at most
    one number for 64 places, however scattered the ids are.  Rows whose id
    shares a place with a listed one stay too: some 3 % of all others for a
    million ids.  An exact join of what is left drops them.
    """
    place = F.pmod(F.xxhash64(key), F.lit(places)).alias("_place")
    return rows_of_listed_ids(df.select("*", place), ids.select(place), "_place").select(*df.columns)


def align_updates(target_columns: list[str], updates: DataFrame, on_schema_change: str) -> DataFrame:
    """Updates shaped for a merge into a table with ``target_columns``.

    ``ignore`` drops new columns, ``fail`` raises on them and
    ``append_new_columns`` keeps them after the stored ones.  Stored columns
    that the updates lack stay out; a merge keeps their stored values.
    """
    if on_schema_change not in SCHEMA_CHANGE_MODES:
        raise ValueError(f"on_schema_change must be one of {SCHEMA_CHANGE_MODES}")
    new_columns = [c for c in updates.columns if c not in target_columns]
    if new_columns and on_schema_change == "fail":
        raise SchemaChangeError(f"updates add columns {new_columns}")
    kept_new = new_columns if on_schema_change == "append_new_columns" else []
    return updates.select(*[c for c in target_columns if c in updates.columns], *kept_new)


def merge_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """The target with each row replaced by the update of its key, and new keys inserted.

    Nothing is deleted, and a NULL key never matches.  A column that the
    updates lack keeps its stored value, NULL on inserted rows; a column that
    only they have is NULL on rows without an update.  A column whose type
    differs raises at once.  Keys that repeat in the updates fail the job that
    computes the merge, since no order says which row should win.
    """
    types = dict(target.dtypes)
    if changed := [c for c, t in updates.dtypes if types.get(c, t) != t]:
        raise SchemaChangeError(f"updates change the type of {changed}")
    values = [c for c in updates.columns if c not in keys]
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    repeated = known & (F.count(F.lit(1)).over(W.partitionBy(*keys)) > 1)
    message = F.concat(F.lit("updates repeat the key "), F.to_json(F.struct(*keys)))
    update = F.struct(F.lit(True).alias("_new"), *values)
    checked = updates.select(*keys, F.when(repeated, F.raise_error(message)).otherwise(update).alias("_update"))
    joined = target.join(checked, keys, "full_outer")
    updated = F.col("_update").isNotNull()

    def merged(c: str) -> Column:
        if c not in values:
            return F.col(c)
        return F.when(updated, F.col(f"_update.{c}")).otherwise(F.col(c) if c in types else F.lit(None)).alias(c)

    return joined.select(*[merged(c) for c in [*target.columns, *[c for c in values if c not in types]]])


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition equating ``keys``, with NULL matching NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def refresh_groups(
    stored: DataFrame,
    recomputed: DataFrame,
    touched: DataFrame,
    keys: list[str],
) -> DataFrame:
    """A stored aggregate with the ``touched`` groups replaced by ``recomputed``.

    ``recomputed`` holds the new rows of touched groups; a touched group that
    has no new row is dropped.  Group keys compare null-safely, so a NULL key
    is a group like any other.
    """
    t = touched.select(*keys).distinct()
    kept = stored.join(t, null_safe_match(stored, t, keys), "left_anti")
    fresh = recomputed.join(t, null_safe_match(recomputed, t, keys), "left_semi")
    return kept.unionByName(fresh).select(*stored.columns)


def changed_keys(frames: list[DataFrame], key: str, loaded_at: str, since: dt.datetime) -> DataFrame:
    """Distinct ``key`` values of rows loaded at or after ``since`` in any frame."""
    from martforge.functions import ts_literal

    parts = [f.where(F.col(loaded_at) >= ts_literal(since)).select(key) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()

