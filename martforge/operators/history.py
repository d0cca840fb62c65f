"""Type-2 history: one row per version of a key, with a half-open validity range.

A snapshot run compares the source with the *open* versions only, matching
by key and detecting change by the ``updated_at`` timestamp:

- a key never seen opens a version from its ``updated_at``;
- an open key whose source ``updated_at`` is later than the version's start
  is closed at that time and a new version opens there;
- an equal or earlier ``updated_at`` changes nothing, even if other columns
  differ;
- an open key missing from the source is closed at ``as_of`` when hard
  deletes are invalidated, and left open when they are ignored;
- a key whose versions are all closed and that is present again opens from
  its ``updated_at`` if that is after the last close, else from ``as_of``.

Open versions have a NULL ``dbt_valid_to``.  ``dbt_scd_id`` is the MD5 of the
key, ``|`` and the start formatted as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.  Running
the same source twice changes nothing.

Closed versions never change again.  The only thing a run needs from them
is the latest close of keys with no open version, which the history keeps
as one tombstone per such key; so a run joins the open versions, the
tombstones and the source, and writes the next open set, the versions it
closed and the next tombstones from one pass over that join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import ts_literal

VALID_FROM = "dbt_valid_from"
VALID_TO = "dbt_valid_to"
SCD_ID = "dbt_scd_id"


def scd_id(key: Column, valid_from: Column) -> Column:
    """Version id: MD5 hex of the key, '|', and the start time to the microsecond."""
    return F.md5(
        F.concat(key.cast("string"), F.lit("|"), F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    )


def empty_history(source: DataFrame) -> DataFrame:
    """A history with no versions, shaped after ``source``."""
    return source.limit(0).select(
        *source.columns,
        F.lit(None).cast("string").alias(SCD_ID),
        F.lit(None).cast("timestamp_ntz").alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
    )


def snapshot_rows(
    open_rows: DataFrame,
    gone: DataFrame | None,
    source: DataFrame,
    key: str,
    updated_at: str,
    as_of: dt.datetime | str,
    invalidate_hard_deletes: bool = True,
) -> DataFrame:
    """One snapshot run: every row the run writes, from one pass over one join.

    ``open_rows`` are the history's open versions, ``gone`` has (``key``,
    ``last_close``) for keys with no open version, and ``source`` the current
    rows, one per key.  The result holds
    the open versions after the run (NULL ``dbt_valid_to``), the versions
    this run closes, and a tombstone per key left with no open version: a
    row with only the key and its last close in ``dbt_valid_to`` and a NULL
    ``dbt_scd_id``.  A NULL key or ``updated_at`` in the source fails the run.
    """
    columns = source.columns
    attributes = [c for c in columns if c != key]
    now = ts_literal(as_of)
    guard = F.lit("snapshot source has a NULL key or updated_at")
    # Exact copies of a row are one; different rows that share a key fail the run.
    row_of = F.struct(*attributes)
    repeated = F.concat(F.lit("snapshot source has different rows with key "), F.col(key).cast("string"))
    latest = (
        source.groupBy(key).agg(F.min(row_of).alias("_low"), F.max(row_of).alias("_r"))
        .select(key, F.when(F.col("_low").eqNullSafe(F.col("_r")), F.col("_r")).otherwise(F.raise_error(repeated)).alias("_r"))
        .select(key, "_r.*")
    )
    src = latest.select(
        F.when(F.col(key).isNull() | F.col(updated_at).isNull(), F.raise_error(guard))
        .otherwise(F.col(key))
        .alias(key),
        *[F.col(c).alias(f"s_{c}") for c in attributes],
        F.lit(True).alias("_in_source"),
    )
    hist = open_rows.select(
        key,
        *[F.col(c).alias(f"h_{c}") for c in attributes],
        F.col(SCD_ID).alias("h_scd"),
        F.col(VALID_FROM).alias("h_from"),
        F.lit(True).alias("_in_history"),
    )
    joined = hist.join(src, key, "full_outer")
    if gone is not None:
        joined = joined.join(gone.select(key, "last_close"), key, "full_outer")
    else:
        joined = joined.withColumn("last_close", F.lit(None).cast("timestamp_ntz"))

    in_hist = F.coalesce(F.col("_in_history"), F.lit(False))
    in_src = F.coalesce(F.col("_in_source"), F.lit(False))
    was_gone = F.col("last_close").isNotNull()
    src_time = F.col(f"s_{updated_at}")
    newer = in_hist & in_src & (src_time > F.col("h_from"))
    deleted_now = in_hist & ~in_src & F.lit(invalidate_hard_deletes)

    def row(values: dict[str, Column], scd: Column, start: Column, end: Column) -> Column:
        return F.struct(
            *[values[c].alias(c) for c in columns],
            scd.alias(SCD_ID),
            start.cast("timestamp_ntz").alias(VALID_FROM),
            end.cast("timestamp_ntz").alias(VALID_TO),
        )

    key_col = F.col(key)
    held = {key: key_col, **{c: F.col(f"h_{c}") for c in attributes}}
    fresh = {key: key_col, **{c: F.col(f"s_{c}") for c in attributes}}
    blank = {key: key_col, **{c: F.lit(None).cast(source.schema[c].dataType) for c in attributes}}
    reopen_from = (
        F.when(newer, src_time)
        .when(~was_gone | (src_time > F.col("last_close")), src_time)
        .otherwise(now)
    )
    held_end = F.when(newer, src_time).when(deleted_now, now)
    candidates = F.array(
        F.when(in_hist, row(held, F.col("h_scd"), F.col("h_from"), held_end)),
        F.when(in_src & (newer | ~in_hist), row(fresh, scd_id(key_col, reopen_from), reopen_from, F.lit(None))),
        F.when(deleted_now | (was_gone & ~in_src),
               row(blank, F.lit(None).cast("string"), F.lit(None), F.when(deleted_now, now).otherwise(F.col("last_close")))),
    )
    return joined.select(F.explode(candidates).alias("r")).where(F.col("r").isNotNull()).select("r.*")


def latest_close(closed_rows: DataFrame, key: str) -> DataFrame:
    """Per key, the latest end of its closed versions."""
    return closed_rows.groupBy(key).agg(F.max(VALID_TO).alias("last_close"))
