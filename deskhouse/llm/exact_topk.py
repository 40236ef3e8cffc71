"""Exact top-k search by distributed histogram selection.

All vectors are scored against all queries block by block. Instead of sending
scores around, each pass counts them in histograms; the summed histogram of a
query tells in which bin its k-th highest score lies, and the next pass divides
that bin again until it holds one integer. A last pass returns what reaches the
k-th score, with ties going to the smaller id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskhouse.llm.vector_blocks import best, distinct_vectors, search_blocks, slots_for, vector_blocks
from deskhouse.session import new_workspace

#: Histogram bins of a pass.
BINS = 128
#: Doubles hold every integer up to here.
EXACT = 2.0 ** 53


def _scores(matrix: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products, a row per query."""
    if matrix.shape[1] * (np.abs(matrix).max(initial=0) * np.abs(queries).max(initial=0)) < EXACT:
        return (queries @ matrix.T).astype(np.int64)
    return queries.astype(np.int64) @ matrix.astype(np.int64).T


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    Both tables have ``vec_id`` (distinct) and ``vector`` (whole numbers as
    doubles). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    A query isn't its own candidate; with fewer than ``k`` candidates all are
    returned, and vectors only meet queries of their length. Scores follow
    64-bit integer arithmetic.
    """
    folder = new_workspace(spark, "exact-top-k")
    count, most = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    slots = slots_for(count)
    vector_blocks(vectors, slots).write.parquet(f"{folder}/vectors")
    blocks = spark.read.parquet(f"{folder}/vectors")
    # By Cauchy and Schwarz no score is further from 0 than the greatest squared length.
    reach = int(min(most or 0.0, 2.0 ** 62)) + 1
    low, span = -reach, 2 * reach + 1
    width = -(-span // BINS)
    state = queries.select("vec_id", "vector", F.lit(low).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    state.write.parquet(f"{folder}/queries-0")
    state, step = spark.read.parquet(f"{folder}/queries-0"), 0

    while True:
        def histogram(ids, matrix, query_ids, asked, carried, width=width, span=span):
            rows: list[list[np.ndarray]] = [[], [], []]
            for query, own, lowest, need in zip(_scores(matrix, asked), query_ids, *carried):
                within = query[(ids != own) & (query >= lowest) & (query < lowest + span)]
                bins = np.bincount((within - lowest) // width, minlength=BINS)
                # Lower bins can't hold the k-th score once this block alone has enough above them.
                above = np.cumsum(bins[::-1])[::-1] - bins
                kept = np.flatnonzero((bins > 0) & (above < need))
                for column, values in zip(rows, (np.full(len(kept), own), kept, bins[kept])):
                    column.append(values)
            return [np.concatenate(column) for column in rows]

        counts = search_blocks(blocks, state, slots, histogram, "vec_id long, bin long, scores long", ["low", "need"]) \
            .groupBy("vec_id", "bin").agg(F.sum("scores").alias("scores"))
        down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        reached = counts.withColumn("total", F.sum("scores").over(down)).join(state.select("vec_id", "need"), "vec_id") \
            .filter(F.col("total") >= F.col("need")) \
            .groupBy("vec_id").agg(F.max(F.struct("bin", (F.col("need") - F.col("total") + F.col("scores"))
                                                  .alias("need"))).alias("at"))
        step += 1
        # Without k candidates no bin is reached: the lower end stays and everything above it is returned.
        state.join(reached, "vec_id", "left").select(
            "vec_id", "vector", (F.col("low") + F.coalesce("at.bin", F.lit(0)) * F.lit(width)).alias("low"),
            F.coalesce("at.need", "need").alias("need")).write.parquet(f"{folder}/queries-{step}")
        state = spark.read.parquet(f"{folder}/queries-{step}")
        if width == 1:
            break
        span, width = width, -(-width // BINS)

    def reaching(ids, matrix, query_ids, asked, carried):
        rows: list[list[np.ndarray]] = [[], [], []]
        for query, own, lowest in zip(_scores(matrix, asked), query_ids, carried[0]):
            near = np.flatnonzero((query >= lowest) & (ids != own))
            near = near[best(query[near], ids[near], k)]
            for column, values in zip(rows, (np.full(len(near), own), ids[near], query[near])):
                column.append(values)
        return [np.concatenate(column) for column in rows]

    found = search_blocks(blocks, state, slots, reaching, "query_id long, vec_id long, score long", ["low"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def scaled_embeddings(df: DataFrame, scale: int = 64) -> DataFrame:
    """Vectors with every component turned into the floor of ``scale`` times it."""
    return distinct_vectors(df, "vec_id", "embedding", zero_too=True) \
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def nearest_by_integer_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search the embedding table, every twentieth vector being a query."""
    vectors = scaled_embeddings(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return top_k(spark, vectors, vectors.filter(F.col("vec_id") % 20 == 0))
