"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable id) for every id in ``links`` (``a``, ``b``).

    Every round folds each node into one neighbour and redraws the links
    between what is left, until none is.  The neighbour is the one with the
    smallest id, or, in every second round, the smallest hash, so long chains
    shrink by a constant share as well.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        rank = F.col("to") if turn % 2 == 0 else F.xxhash64(F.lit(turn), "to")
        both = edges.select("a", F.col("b").alias("to")).union(edges.select(F.col("b").alias("a"), F.col("a").alias("to")))
        whole = both.union(both.select("a", F.col("a").alias("to")))
        parents = stored(
            whole.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "to")).alias("best"))
            .select(F.col("a").alias("child"), F.col("best.to").alias("parent")),
            "parents",
        )
        labels = stored(
            labels.join(parents, F.col("root") == F.col("child"), "left")
            .select("node", F.coalesce("parent", "root").alias("root")),
            "labels",
        )
        edges = stored(
            edges.join(parents, F.col("a") == F.col("child")).select(F.col("parent").alias("a"), "b")
            .join(parents, F.col("b") == F.col("child")).select("a", F.col("parent").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "links",
        )
        turn += 1
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
