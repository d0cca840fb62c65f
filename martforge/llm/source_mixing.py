"""Mix the sources of a corpus to target weights.

Each source gets a token budget from its weight.  A source whose budget is
above its size is repeated; the part of a budget that is no whole copy is met
by taking the documents whose hash lies under a threshold.  Since the taken
set only grows with the threshold, a larger budget always contains a smaller
one, and reruns agree.

The threshold comes from histograms, not from sorting documents: sizes are
summed by source and hash bucket, the bucket in which the budget is reached is
found in the running sums, and only the documents in that bucket are summed
again by finer buckets.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martforge.llm.shared import stored, table, word_count

# Hash bits of the first histogram, and as many again inside its boundary bucket.
BUCKET_BITS = 12
DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Budget per source from ``(source, source_size)``, one row per source.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    split ``share`` times the total size.  No source gets more than ``most``
    times its size; what is cut off goes to the others by weight.  With the
    sources ordered by the level at which they reach their limit, the limited
    ones are a prefix, so running sums give the common level of the rest.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    order = W.orderBy("limit_level", F.col("source").asc_nulls_last())
    whole = W.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(whole) * F.lit(float(share)))
        .withColumn("spent", F.coalesce(F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("spent")) / F.col("open_weight"))
        .withColumn("common", F.max(F.when(F.col("limit_level") > F.col("level"), F.col("level"))).over(whole))
        .select("source", "source_size", F.coalesce(F.least("limit", F.col("common") * F.col("weight")), "limit").alias("target"))
    )


def _bucket(key_hash: Column, level: int) -> Column:
    """Bucket number of a hash: its first bits at level 0, the next ones at level 1."""
    return F.shiftrightunsigned(key_hash, 64 - BUCKET_BITS * (level + 1)).bitwiseAND((1 << BUCKET_BITS) - 1).cast("int")


def take_shares(
    docs: DataFrame,
    size: Column,
    keys: tuple[str, ...] = ("doc_id",),
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``copies`` says how often the mix takes the document: 0 or more, at most
    ``most`` rounded up.  Documents that agree in ``keys`` are taken or left
    together, so repeated rows and NULL keys are safe but move as one.  A
    source without any words has target 0 and its documents copies 0.  An
    empty table gives an empty result.  Columns of ``docs`` that have the name
    of an added one are replaced.
    """
    sized = docs.drop("source_size", "target", "copies").withColumn("size", F.coalesce(size, F.lit(0)).cast("long"))
    hashed = sized.withColumn("_hash", F.xxhash64(F.lit(seed), *keys))
    coarse = stored(
        hashed.groupBy("source", _bucket(F.col("_hash"), 0).alias("bucket")).agg(F.sum("size").alias("tokens")),
        "mix-histogram",
    )
    targets = source_targets(
        coarse.groupBy("source").agg(F.sum("tokens").alias("source_size")), weights, share, most
    ).withColumns({
        "whole": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"),
    }).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # The boundary bucket: the budget is reached between its start and its end.
    running = W.partitionBy("source").orderBy("bucket")
    t = targets.withColumnRenamed("source", "t_source")
    boundary = (
        coarse.withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
        .join(t, F.col("source").eqNullSafe(F.col("t_source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("tokens")))
        .select("t_source", "source_size", "target", "whole", "rest", "bucket", "before")
    )
    # Sum only the boundary bucket again, by the next bits, and cut where the sum comes nearest.
    edge = boundary.select("t_source", F.col("bucket").alias("t_bucket"), "before", "rest")
    fine = (
        hashed.select("source", "size", "_hash")
        .join(edge, F.col("source").eqNullSafe(F.col("t_source")) & (_bucket(F.col("_hash"), 0) == F.col("t_bucket")))
        .groupBy("t_source", "t_bucket", "before", "rest", _bucket(F.col("_hash"), 1).alias("fine"))
        .agg(F.sum("size").alias("tokens"))
        .withColumn("upto", F.col("before") + F.sum("tokens").over(W.partitionBy("t_source").orderBy("fine")))
    )
    width = 1 << BUCKET_BITS
    nearest = (
        fine.groupBy("t_source", "t_bucket", "before", "rest")
        .agg(F.min(F.struct(F.abs(F.col("upto") - F.col("rest")).alias("off"), "fine")).alias("cut"))
        .select(
            F.col("t_source").alias("c_source"),
            (F.col("t_bucket") * width + F.when(F.col("rest") - F.col("before") <= F.col("cut.off"), -1)
             .otherwise(F.col("cut.fine"))).alias("cutoff"),
        )
    )
    plan = stored(
        t.join(nearest, F.col("t_source").eqNullSafe(F.col("c_source")), "left")
        .select("t_source", "source_size", "target", "whole", F.coalesce("cutoff", F.lit(-1)).alias("cutoff")),
        "mix-plan",
    )
    position = F.shiftrightunsigned("_hash", 64 - 2 * BUCKET_BITS)
    return (
        hashed.join(plan, F.col("source").eqNullSafe(F.col("t_source")))
        .withColumn("copies", F.least(F.col("whole") + (position <= F.col("cutoff")).cast("int"), F.lit(ceil(most))))
        .drop("t_source", "whole", "cutoff", "_hash")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "source")
    taken = take_shares(rows, word_count(F.col("doc.text")))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    docs = table(spark, location, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return take_shares(stored(docs, "document-sizes"), F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
