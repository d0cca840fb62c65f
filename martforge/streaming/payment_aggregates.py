"""Per-order payment totals kept current while payments stream in.

Spark's streaming aggregation keeps each order's running totals in its state
store, so a refund that lands weeks after the payment still updates the
right order.  Each micro-batch emits the orders it changed; they are
appended to a stored change log under the batch id, and the current totals
are the latest row per order.  A batch replayed after a restart finds its id
already committed and is skipped, so none is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.intermediate import order_payment_aggregates
from martforge.operators.staging import stg_payments
from martforge.schemas import RAW_SCHEMAS
from martforge.sources.tables import StoredTable

BATCH = "_batch_id"
AGGREGATE_COLUMNS = ("paid_amount", "refunded_amount", "last_paid_at", "failed_payment_count")


def batch_label(batch_id: int) -> str:
    return f"batch {batch_id:012d}"


def append_once(table: StoredTable, batch: DataFrame, batch_id: int, compact_after: int = 64) -> None:
    """Append a micro-batch's rows unless that batch is already committed.

    Once the log holds more than ``compact_after`` segments it is folded
    into one segment of the latest row per order, so a long-running stream
    keeps a bounded log.  The compaction commits under a label that sorts
    after the batch's own and before the next batch's, so a replay still
    recognises both.
    """
    label = batch_label(batch_id)
    snap = table.snapshot()
    if snap is not None and snap.label >= label:
        return
    table.append(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), label)
    if len(table.snapshot().segments) > compact_after:
        folded = current_totals(table).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        table.replace_all(folded, f"{label} compacted")


def payment_aggregates_stream(
    spark: SparkSession,
    landing: str,
    changes: StoredTable,
    checkpoint: str,
    max_files_per_trigger: int = 32,
    compact_after: int = 64,
) -> StoredTable:
    """Fold every landed payment file not yet seen into the per-order totals."""
    raw = (
        spark.readStream.schema(RAW_SCHEMAS["shop_payments"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    totals = order_payment_aggregates(stg_payments(raw))
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_once(changes, batch, batch_id, compact_after))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return changes


def current_totals(changes: StoredTable) -> DataFrame:
    """The latest totals per order from the change log."""
    log = changes.read()
    latest = F.max_by(F.struct(*AGGREGATE_COLUMNS), F.col(BATCH))
    return log.groupBy("order_id").agg(latest.alias("t")).select("order_id", *[f"t.{c}" for c in AGGREGATE_COLUMNS])
