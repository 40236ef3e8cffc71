"""Approximate nearest neighbours by query-centred collision counting.

Every vector block is indexed by sorted arrays of single random projections.
A query opens a window around its own projection in each array. Windows grow
together, which stands for hashing again with wider buckets. Vectors that fall
into enough windows are verified with the exact inner product, and the search
stops once enough have been.

Largest inner product becomes smallest distance by one added component that
gives all vectors the same length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskhouse.llm.vector_blocks import best, distinct_vectors, search_blocks, slots_for, vector_blocks
from deskhouse.session import new_workspace

#: Projections, and the windows that a vector must share with a query to be verified.
PROJECTIONS, COLLISIONS = 80, 49
#: First half-width of the windows for unit vectors, and its growth.
FIRST_WIDTH, GROWTH = 1.16, 1.1
#: Vectors of a block that are verified before a search stops: this many times k, plus this share of the block.
VERIFIED_TIMES, VERIFIED_SHARE = 3, 0.2


class SortedProjections:
    """Sorted projections of one block of vectors, and each vector's place in them."""

    def __init__(self, matrix: np.ndarray, longest: float):
        self.directions = np.random.default_rng(7).standard_normal((matrix.shape[1] + 1, PROJECTIONS))
        unit = matrix / longest
        rest = np.sqrt(np.maximum(0, 1 - (unit ** 2).sum(axis=1)))
        places = (unit @ self.directions[:-1] + rest[:, None] * self.directions[-1]).T
        order = np.argsort(places, axis=1, kind="stable")
        self.sorted = np.take_along_axis(places, order, axis=1)
        self.ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(order.shape[1], dtype=np.uint16)[None, :], axis=1)

    def windows(self, centres: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """First rank and length of each query's window in each sorted array."""
        low = np.stack([np.searchsorted(s, c - width) for s, c in zip(self.sorted, centres.T)], axis=1)
        high = np.stack([np.searchsorted(s, c + width, "right") for s, c in zip(self.sorted, centres.T)], axis=1)
        return low.astype(np.uint16)[:, :, None], (high - low).astype(np.uint16)[:, :, None]

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """For each query, positions of the vectors that share enough windows with it."""
        size = self.ranks.shape[1]
        centres = queries / np.linalg.norm(queries, axis=1)[:, None] @ self.directions[:-1]
        found: list[np.ndarray] = [np.arange(size)] * len(queries)
        active, width = np.arange(len(queries)), FIRST_WIDTH
        while len(active) and enough < size:
            going = []
            for query, low, length in zip(active, *self.windows(centres[active], width)):
                # Ranks before the window wrap around to large numbers.
                shared = np.add.reduce((self.ranks - low) < length, axis=0, dtype=np.uint8)
                hit = np.flatnonzero(shared >= COLLISIONS)
                if len(hit) >= enough:
                    found[query] = hit
                else:
                    going.append(query)
            active, width = np.array(going, int), width * GROWTH
        return found


def search(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors found to have the largest inner product with each query.

    Both tables have ``vec_id`` (distinct) and ``vector`` (finite doubles, not
    all zero). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the exact inner product. A query isn't its own candidate, ties go to the
    smaller id, and all candidates are returned if there are no more than
    ``k``. Every vector is indexed.
    """
    folder = new_workspace(spark, "collision-search")
    count, longest = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    longest, slots = float(np.sqrt(longest or 1.0)), slots_for(count)
    vector_blocks(vectors, slots).write.parquet(folder)

    index: dict[bytes, SortedProjections] = {}

    def near(ids, matrix, query_ids, asked, _):
        key = ids.tobytes()
        if key not in index:
            index.clear()
            index[key] = SortedProjections(matrix, longest)
        enough = VERIFIED_TIMES * (k + 1) + int(VERIFIED_SHARE * len(ids))
        rows: list[list[np.ndarray]] = [[], [], []]
        for query, own, hit in zip(asked, query_ids, index[key].candidates(asked, enough)):
            hit = hit[ids[hit] != own]
            scores = np.einsum("ij,j->i", matrix[hit], query)
            kept = best(scores, ids[hit], k)
            for column, values in zip(rows, (np.full(len(kept), own), ids[hit][kept], scores[kept])):
                column.append(values)
        return [np.concatenate(column) for column in rows]

    found = search_blocks(spark.read.parquet(folder), queries, slots, near, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search the embedding table, every twentieth vector being a query."""
    vectors = distinct_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding",
                               zero_too=False)
    return search(spark, vectors, vectors.filter(F.col("vec_id") % 20 == 0))
