"""Session settings the jobs are designed for.

The jobs never force a join strategy or a partition count.  They rely on
adaptive query execution to size shuffles from the data actually seen, to
split a partition that one hot key (a customer with a large share of orders,
a product on many lines) has made much larger than the rest, and to turn a
join into a broadcast when one side turns out small.  These settings make
that explicit rather than leaving it to a cluster's defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that every job here assumes.
RECOMMENDED_CONF = {
    # Money is exact decimal arithmetic; an overflow must fail, not turn NULL.
    "spark.sql.ansi.enabled": "true",
    # Wall-clock timestamps without zone; run times are stamped in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's partition even where that costs an extra shuffle, as
    # when two joins on the customer id share one stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Filters on joined keys may prune the other side's scan at run time.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Streaming state (per-order totals kept for late refunds) lives on local
    # disk in RocksDB, not on the JVM heap, and checkpoints as a changelog.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shuffle_partitions_for(shuffle_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> int:
    """A starting shuffle partition count: enough for ``partition_bytes`` each, at least one per core.

    Adaptive execution coalesces from this start, so erring high is cheap;
    erring low makes tasks spill.
    """
    return max(cores, -(-shuffle_bytes // partition_bytes))


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` and, if given, the starting shuffle partition count."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(shuffle_partitions))
    return builder
