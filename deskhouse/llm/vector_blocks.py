"""Vectors packed into matrices, and queries brought to every block of them.

A vector table becomes blocks of a bounded number of rows, one table row per
block. Query blocks are copied to each slot of vector blocks and meet them by
an ordinary join on the slot, so the work spreads over all tasks and no task or
driver ever holds a whole side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a vector block and of a query block.
VECTOR_ROWS, QUERY_ROWS = 4096, 512


def usable(vector: Column, zero_too: bool) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    found = vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, wrong)
    return F.coalesce(found if zero_too else found & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(df: DataFrame, id_col: str, vector_col: str, zero_too: bool) -> DataFrame:
    """Columns ``vec_id`` and ``vector`` (doubles), one row per id; of several vectors of an id the greatest counts."""
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"), zero_too)) \
        .groupBy("vec_id").agg(F.max("vector").alias("vector"))


def pack(df: DataFrame, rows: int, carried: list[str] | None = None) -> DataFrame:
    """Blocks of up to ``rows`` vectors of equal length, as columns ``size``, ``ids`` and ``data`` (bytes).

    ``carried`` names further long columns that go along, one after another in
    ``carried``. Blocks of a task differ in size only at its end.
    """
    carried = carried or []

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}

        def emit(size: int) -> pa.RecordBatch:
            part = held.pop(size)
            columns = [np.array([r[k] for r in part], np.int64).tobytes() for k in range(1 + len(carried))]
            data = np.array([r[-1] for r in part], np.float64).tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), pa.array(columns[:1], pa.binary()), pa.array([data], pa.binary()),
                 pa.array([b"".join(columns[1:])], pa.binary())], ["size", "ids", "data", "carried"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(len(row[-1]), []).append(row)
                if len(held[len(row[-1])]) >= rows:
                    yield emit(len(row[-1]))
        for size in list(held):
            yield emit(size)

    return df.select("vec_id", *carried, "vector") \
        .mapInArrow(blocks, "size int, ids binary, data binary, carried binary")


def slots_for(count: int) -> int:
    return max(1, -(-count // VECTOR_ROWS))


def vector_blocks(vectors: DataFrame, slots: int) -> DataFrame:
    """Vector blocks dealt evenly over ``slots`` slots."""
    return pack(vectors.repartition(slots), VECTOR_ROWS).withColumn("slot", F.spark_partition_id())


def search_blocks(vectors: DataFrame, queries: DataFrame, slots: int, search: Callable, result: str,
                  carried: list[str] | None = None) -> DataFrame:
    """Run ``search`` on every pair of a vector block and a query block of equal vector length.

    ``search(ids, matrix, query_ids, query_matrix, carried)`` returns columns
    of the schema ``result``; ``carried`` has a row for each carried column.
    """
    carried = carried or []
    asked = pack(queries.repartition(max(1, slots // 4)), QUERY_ROWS, carried) \
        .select("size", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), "carried",
                F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    # The copies of the queries outgrow every estimate, so a broadcast of them could fill the driver.
    pairs = vectors.drop("carried").repartition(slots, "slot") \
        .join(asked.repartition(slots, "slot").hint("merge"), ["slot", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, data, query_ids, query_data, extra in zip(*batch.columns):
                ids, query_ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, query_ids))
                matrix, asked = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, size.as_py())
                                 for x in (data, query_data))
                extra = np.frombuffer(extra.as_buffer(), np.int64).reshape(len(carried), len(query_ids))
                columns = search(ids, matrix, query_ids, asked, extra)
                if len(columns[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = [field.split()[0] for field in result.split(", ")]
    return pairs.select("size", "ids", "data", "query_ids", "query_data", "carried").mapInArrow(run, result)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        level = level[np.argsort(ids[level], kind="stable")[:k - len(above)]]
        keep = np.concatenate([above, level])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))]
