"""Stage raw orders continuously as their load batches land.

Landed files are read by Spark's file source, staged as in batch and
appended by the Parquet file sink.  The checkpoint records which files each
micro-batch took, and the sink's own log records which output files each
batch committed, so a stopped job resumes after the last committed batch and
readers never see a half-written one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martforge.operators.staging import DEFAULT_MINIMUM_ORDER_DATE, stg_orders
from martforge.schemas import RAW_SCHEMAS


def stage_orders_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 32,
    minimum_order_date: dt.date | str = DEFAULT_MINIMUM_ORDER_DATE,
) -> DataFrame:
    """Process every landed order file not yet staged, then return the staged table.

    ``landing`` is a path or glob of raw order Parquet files.  Running this
    again later picks up only files that landed since.
    """
    raw = (
        spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    query = (
        stg_orders(raw, minimum_order_date)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return spark.read.parquet(target)
