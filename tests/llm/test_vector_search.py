"""Exact vector search against scoring every pair."""

import random

from pyspark.sql import functions as F

from martforge.llm.vector_search import top_inner_products


def test_best_matches_equal_brute_force(spark):
    pick = random.Random(3)
    rows = [(i, [float(pick.randint(-3, 3)) for _ in range(6)]) for i in range(1500)]
    rows += [(2000 + i, [1.0, 2.0, 3.0, 0.0, 0.0, 0.0]) for i in range(400)]  # one very common vector
    rows += [(3000, [9.0]), (3001, []), (3001, [])]
    wrong = [(4000, None), (4001, [1.0, None]), (4002, [float("nan")]), (4003, [float("inf")]), (None, [1.0])]
    vectors = spark.createDataFrame(rows + wrong, "vec_id long, vector array<double>").repartition(4)
    found = {}
    for r in top_inner_products(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    held = dict(rows)
    for query in (i for i in held if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(held[query], v, strict=False)), i) for i, v in held.items() if i != query)
        assert found.pop(query) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert not found


def test_fewer_vectors_than_asked_for(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, vector array<double>")
    rows = top_inner_products(few, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(rows)] == [(1, 1, 2), (2, 2, 2)]
    assert top_inner_products(few.limit(0), F.col("vec_id") == 0).isEmpty()


def test_vectors_without_dimensions_score_zero(spark):
    rows = [(0, []), (1, [1.0]), (2, [-2.0]), (3, [])]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") < 2, k=2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0), (0, 2, 2, 0), (1, 1, 0, 0), (1, 2, 3, 0)]
    empty = spark.createDataFrame([(0, []), (1, [])], "vec_id long, vector array<double>")
    assert list(map(tuple, top_inner_products(empty, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 0)]


def test_queries_reach_the_shards_without_the_driver(spark):
    vectors = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 5).cast("array<double>").alias("vector"))
    found = top_inner_products(vectors, F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 40
    plan = found._jdf.queryExecution().executedPlan().toString()  # the plan that ran
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_large_numbers_keep_exact_scores(spark):
    rows = [(0, [3.0]), (1, [40_000.0]), (2, [-5.0e9]), (3, [5.0e9 + 1]), (4, [32_767.0])]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") == 0, k=4)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(3, 15_000_000_003), (1, 120_000), (4, 98_301), (2, -15_000_000_000)]
