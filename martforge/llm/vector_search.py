"""Exact search for the vectors with the highest inner product.

The vectors are dealt into shards, and each shard is a ball tree: every node is
a ball around the mean of its vectors, and no vector inside can have a higher
inner product with a query q than q . centre + |q| * radius.  A search visits
the leaf with the highest bound first and then only leaves whose bound reaches
the k-th best score found so far.

The k-th score is shared between shards.  A query is first searched in the
shard that it lies in itself; the score found there goes with the query to all
others, so most of their leaves are never opened.

Shards and blocks of queries are single rows, and every shard meets every block
once.  The work is that of a stated query set against all rows; nothing is
broadcast, and no task holds more than one shard and one block.  Since every
query travels to every shard, shards are as large as a task can hold with ease,
and numbers are stored in as few bytes as keep them exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martforge.llm.shared import stored, table

# Numbers per shard and per block of queries, with at least so many shards.
SHARD_NUMBERS, BLOCK_NUMBERS, LEAST_SHARDS = 1 << 22, 1 << 19, 64
LEAF_ROWS = 128

SHARD_SCHEMA = (
    "shard int, dims int, ids array<long>, vectors binary, cuts array<int>, "
    "query_ids array<long>, queries binary, kth array<double>"
)
HIT_SCHEMA = "query_id long, vec_id long, score long"
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BallTree:
    """Vectors in leaf order with the ball of every node, as a complete binary tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cuts: np.ndarray):
        self.ids, self.vectors, self.cuts = ids, vectors, cuts
        self.centres, self.radii = [], []
        while len(cuts) > 1:  # from the leaves to the root
            parts = [vectors[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            centres = np.array([p.mean(axis=0) for p in parts])
            self.centres.insert(0, centres)
            self.radii.insert(0, np.array([
                np.sqrt(((p - c) ** 2).sum(axis=1).max()) for p, c in zip(parts, centres, strict=True)
            ]))
            if len(cuts) == 2:
                break
            cuts = cuts[::2]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        """Halve the vectors at the median of their widest dimension until the leaves are small."""
        order, cuts = np.arange(len(ids)), [0, len(ids)]
        while cuts[1] - cuts[0] > LEAF_ROWS:
            halves = [0]
            for a, b in zip(cuts, cuts[1:], strict=False):
                part, middle = vectors[order[a:b]], (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(part[:, part.var(axis=0).argmax()], middle)]
                halves += [a + middle, b]
            cuts = halves
        return cls(ids[order], vectors[order], np.array(cuts))

    def bounds(self, queries: np.ndarray, kth: np.ndarray) -> np.ndarray:
        """Highest possible score per query and leaf; -inf under a node that cannot reach the k-th score."""
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        open_ = np.ones((len(queries), 1), bool)
        for centres, radii in zip(self.centres, self.radii, strict=True):
            # A little more than the bound makes up for rounding.
            bound = (queries @ centres.T + lengths * radii) * 1.000001 + 1 + lengths * 1e-6
            bound = np.maximum(bound, queries @ centres.T)
            open_ = np.repeat(open_, len(radii) // open_.shape[1], axis=1) & (bound >= kth[:, None])
        return np.where(open_, bound, -np.inf)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int) -> Hits:
        """The k best vectors of each query that reach its ``kth`` score, as (query position, id, score)."""
        kth, bounds = kth.copy(), self.bounds(queries, kth).T.copy()
        nearest = bounds.argmax(axis=0)
        found: list[Hits] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        new = 0
        # First the most promising leaf of each query, which raises its k-th score, then all that may still hold better ones.
        for first in (True, False):
            for leaf, bound in enumerate(bounds):
                here = np.flatnonzero(((nearest == leaf) == first) & (bound >= kth) & np.isfinite(bound))
                if len(here):
                    a, b = self.cuts[leaf : leaf + 2]
                    scores = queries[here] @ self.vectors[a:b].T
                    row, col = np.nonzero((scores >= kth[here][:, None]) & (self.ids[a:b] != query_ids[here][:, None]))
                    found.append((here[row], self.ids[a:b][col], scores[row, col]))
                    new += len(row)
                if new > k * len(queries) or leaf == len(bounds) - 1:
                    best, full = _best(*map(np.concatenate, zip(*found, strict=True)), k)
                    kth[full[0]] = np.maximum(kth[full[0]], full[1])
                    found, new = [best], 0
        return found[0]


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[Hits, tuple[np.ndarray, np.ndarray]]:
    """The k best hits per query, smaller ids first among equals, and the k-th score of queries that have k."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    last = place == k - 1
    return (query[place < k], ids[place < k], scores[place < k]), (query[last], scores[last])


def _packed(matrix: np.ndarray) -> bytes:
    """The numbers in the smallest of three types that holds each of them exactly."""
    for kind in ("<i2", "<i4"):
        limits = np.iinfo(kind)
        if not matrix.size or (matrix.min() >= limits.min and matrix.max() <= limits.max and (matrix == np.rint(matrix)).all()):
            return matrix.astype(kind).tobytes()
    return matrix.astype("<f8").tobytes()


def _matrix(data: bytes, rows: int, dims: int) -> np.ndarray:
    """What ``_packed`` has packed; the length tells the type."""
    kind = {2: "<i2", 4: "<i4"}.get(len(data) // max(1, rows * dims), "<f8")
    return np.frombuffer(data, kind).astype(float).reshape(rows, dims)


def _widened(matrix: np.ndarray, dims: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, dims - matrix.shape[1])))


def _build_shard(k: int):
    def build(rows: pa.Table) -> pa.Table:
        ids, lists = rows["vec_id"].to_numpy(), rows["vector"].combine_chunks()
        # Of rows that share an id, one takes part: the smallest vector.
        order = np.argsort(ids, kind="stable")
        _, first, copies = np.unique(ids[order], return_index=True, return_counts=True)
        kept = order[first]
        for n in np.flatnonzero(copies > 1):
            kept[n] = min(order[first[n] : first[n] + copies[n]], key=lambda i: lists[int(i)].as_py())
        lengths = lists.value_lengths().to_numpy()[kept]
        dims = int(lengths.max())
        vectors = np.zeros((len(kept), dims))
        vectors[np.arange(dims) < lengths[:, None]] = lists.take(pa.array(kept)).flatten().to_numpy()
        tree = BallTree.build(ids[kept], vectors)
        asked = rows["asked"].to_numpy(zero_copy_only=False)[kept]
        queries, query_ids = vectors[asked], ids[kept][asked]
        kth = np.full(len(queries), -np.inf)
        if len(queries):
            hits = tree.search(query_ids, queries, kth, k)
            full = _best(*hits, k)[1]
            kth[full[0]] = full[1]
        return pa.Table.from_pylist([{
            "shard": rows["shard"][0].as_py(), "dims": dims, "ids": tree.ids, "vectors": _packed(tree.vectors),
            "cuts": tree.cuts, "query_ids": query_ids, "queries": _packed(queries), "kth": kth,
        }], pa.schema([
            ("shard", pa.int32()), ("dims", pa.int32()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()),
            ("cuts", pa.list_(pa.int32())), ("query_ids", pa.list_(pa.int64())), ("queries", pa.binary()),
            ("kth", pa.list_(pa.float64())),
        ]))

    return build


def _search_cells(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for i in range(part.num_rows):
                cell = part.slice(i, 1).to_pylist()[0]
                blocks = [b for b in cell["block_queries"] if b["query_ids"]]
                dims = max([cell["dims"], *(b["dims"] for b in blocks)])
                tree = BallTree(
                    np.array(cell["ids"], np.int64), _widened(_matrix(cell["vectors"], len(cell["ids"]), cell["dims"]), dims),
                    np.array(cell["cuts"]),
                )
                if not blocks:
                    continue
                query_ids = np.array([q for b in blocks for q in b["query_ids"]], np.int64)
                queries = np.concatenate([_widened(_matrix(b["queries"], len(b["query_ids"]), b["dims"]), dims) for b in blocks])
                kth = np.array([x for b in blocks for x in b["kth"]])
                query, ids, scores = tree.search(query_ids, queries, kth, k)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": query_ids[query], "vec_id": ids, "score": scores.astype(np.int64)}
                )

    return search


def top_inner_products(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """For every row that ``asked`` picks, the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers as
    double).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    of equal scores the smaller id ranks first.  Scores are exact as long as
    they stay under 2**53.  Rows without id or vector, or with a component that
    is NULL or not finite, take no part; rows that repeat an id count once; a
    shorter vector counts as filled up with zeros.  A query with fewer than
    ``k`` others gets them all, and an empty table gives no rows.
    """
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~wrong)
    size = F.size("vector") + 1
    numbers, queried = (n or 0 for n in rows.agg(F.sum(size), F.sum(F.when(asked, size))).first())
    shards = max(LEAST_SHARDS, -(-numbers // SHARD_NUMBERS))
    parts = min(shards, -(-queried // BLOCK_NUMBERS) or 1)
    trees = stored(
        rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
            F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), F.coalesce(asked, F.lit(False)).alias("asked"),
        ).groupBy("shard").applyInArrow(_build_shard(k), SHARD_SCHEMA),
        "ball-trees",
    )
    blocks = trees.groupBy((F.col("shard") % parts).alias("block")).agg(
        F.collect_list(F.struct("dims", "query_ids", "queries", "kth")).alias("block_queries")
    )
    # The queries, a small share of all vectors, travel to the shards, and every shard is a key of its own.  Without the
    # hint, Spark judges them by their size before they are repeated for each shard, and may send all through the driver.
    sent = blocks.select("block_queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    cells = sent.hint("merge").join(trees, "shard")
    hits = cells.select("dims", "ids", "vectors", "cuts", "block_queries").mapInArrow(_search_cells(k), HIT_SCHEMA)
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, on components scaled to whole numbers."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table(spark, location, "embeddings").where(usable).select("vec_id", scaled.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
