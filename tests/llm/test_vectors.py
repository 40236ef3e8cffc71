"""Both vector searches against brute force on rows that the test builds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskhouse.llm import collision_search, exact_topk
from deskhouse.llm.vector_blocks import distinct_vectors, search_blocks, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, vector string"


def _rows(count, seed=3):
    points = np.random.default_rng(seed).standard_normal((count, 16)).astype(np.float32)
    points[5:9] = points[4]  # ties
    return [(i, [float(x) for x in p], "clash") for i, p in enumerate(points)]


def _brute(points, queries, k):
    out = {}
    for q in queries:
        scores = {i: float(np.dot(points[q], p)) for i, p in points.items() if i != q and len(p) == len(points[q])}
        out[q] = sorted(scores, key=lambda i: (-scores[i], i))[:k]
    return out


def _found(result):
    rows = sorted(result.collect(), key=lambda r: (r.query_id, r.rank))
    return {q: [r.vec_id for r in rows if r.query_id == q] for q in {r.query_id for r in rows}}


def test_exact_search_equals_brute_force(spark):
    odd = [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 16, ""), (None, [1.0] * 16, ""), (3, None, "")]
    rows = _rows(300)
    vectors = exact_topk.scaled_embeddings(spark.createDataFrame(rows + odd + rows[:20], SCHEMA))
    points = {i: np.floor(64 * np.array(p, float)) for i, p, _ in rows}
    got = _found(exact_topk.top_k(spark, vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=7))
    assert got == _brute(points, range(0, 300, 20), 7)


def test_fewer_candidates_than_asked(spark):
    df = spark.createDataFrame([(0, [1.0, 0.5], ""), (1, [-1.0, 0.0], ""), (2, [1.0], "")], SCHEMA)
    assert _found(exact_topk.top_k(spark, v := exact_topk.scaled_embeddings(df), v, k=5)) == {0: [1], 1: [0]}
    vectors = distinct_vectors(df, "vec_id", "embedding", zero_too=False)
    assert _found(collision_search.search(spark, vectors, vectors, k=5)) == {0: [1], 1: [0]}


@pytest.mark.parametrize("run", [exact_topk.top_k, collision_search.search])
def test_empty_table(spark, run):
    vectors = distinct_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", zero_too=False)
    assert run(spark, vectors, vectors).count() == 0


def test_collision_search_recall(spark):
    rows = [(i, [x * (1 + i % 3) for x in p], "") for i, p, _ in _rows(6000)]
    vectors = distinct_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", zero_too=False)
    got = _found(collision_search.search(spark, vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=20))
    want = _brute({i: np.array(p) for i, p, _ in rows}, range(0, 6000, 100), 20)
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9


def test_copied_queries_are_not_broadcast(spark, tmp_path):
    vectors = distinct_vectors(spark.createDataFrame(_rows(50), SCHEMA), "vec_id", "embedding", zero_too=False)
    vectors.write.parquet(f"{tmp_path}/queries")
    vector_blocks(vectors, 40).write.parquet(f"{tmp_path}/blocks")
    found = search_blocks(spark.read.parquet(f"{tmp_path}/blocks"), spark.read.parquet(f"{tmp_path}/queries"), 40,
                          lambda ids, *_: [ids], "vec_id long")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
