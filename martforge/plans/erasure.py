"""Erase the personal data of deleted customers from the stored customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.history_runs import GONE_SEGMENT, build_customer_history, closed_segments, history_table, read_history
from martforge.sources.storage import new_workspace
from martforge.sources.tables import StoredTable

PERSONAL_COLUMNS = ("first_name", "last_name", "email")
SEGMENT = r"_period=([^/]+)/"


def erase_deleted(table: StoredTable, label: str) -> list[str]:
    """Set the names and addresses of customers without an open version to NULL, in every version.

    Deleted customers are those with a tombstone, and all their versions are
    closed.  Only the closed segments that hold something to erase are
    rewritten, into one; the other versions in them keep their values.  The
    files replaced, and those of earlier runs that ``table`` wrote, are deleted
    after the commit.  Folders that another writer left behind may hold erased
    values too; they are returned for the storage's owner to remove.  Erasing
    again changes nothing.
    """
    snap = table.snapshot()
    closed = closed_segments(snap)
    deleted = table.read(periods=[GONE_SEGMENT], snapshot=snap).select("customer_id").distinct()
    if closed:
        versions = table.read(periods=closed, snapshot=snap)
        told = F.coalesce(*PERSONAL_COLUMNS).isNotNull()
        touched = [
            r[0] for r in versions.where(told).select("customer_id", F.regexp_extract("_metadata.file_path", SEGMENT, 1).alias("segment"))
            .join(deleted, "customer_id", "left_semi").select("segment").distinct().collect()
        ]
        if touched:
            gone = deleted.withColumn("erased", F.lit(True))
            rewritten = table.read(periods=touched, snapshot=snap).join(gone, "customer_id", "left").select(
                *[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in versions.columns]
            )
            table.period_of = lambda df: F.lit(min(touched))
            table.replace_periods(rewritten, label, periods=touched)
    return table.remove_superseded()


def erase_deleted_customers(spark: SparkSession, location: str) -> DataFrame:
    """The customer history over all extracts, stored, erased and read back."""
    table = build_customer_history(spark, location, history_table(spark, new_workspace(spark, "erased_history")))
    erase_deleted(table, "erasure of deleted customers")
    return read_history(table)
