"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhouse.session import new_workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable ``node`` of every node, as ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b``. In turns, every node's larger and
    smaller neighbours are linked to the smallest one, until all edges point at
    the smallest node of their component. A round's edges are written, so a
    lost executor costs one round at most; the number of rounds grows with the
    logarithm of the longest path.
    """
    spark, folder = edges.sparkSession, new_workspace(edges.sparkSession, "components")
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges.filter("a != b").select(larger, smaller).distinct().write.parquet(f"{folder}/0")
    now, before, step = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # Larger neighbours go to the smallest node of the neighbourhood.
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Then each node and its smaller neighbours go to the smallest of these.
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        step += 1
        small.filter("a != b").distinct().write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node") \
                .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
