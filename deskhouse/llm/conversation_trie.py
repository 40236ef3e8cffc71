"""The trie of conversations that begin alike: what they share, and what sharing it saves.

A node is a distinct sequence of first turns. It is named by its depth and 128
bits that mix the place, role and text of its turns, so that rows find their
node without comparing texts. Sums over subtrees are rolled up by depth bands:
a node is exploded only to its ancestors back to the top of its band. The tops
of bands form a smaller trie, whose sums are found in the same way and then
passed to the ancestors within the band above. The explosion stays below the
height of a band, and the rounds grow with the logarithm of the longest
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.session import new_workspace

#: Levels of a band.
BAND_HEIGHT = 16
#: Ids joined to one piece of text before hashing.
PIECE_IDS = 2_000

WORD = r"[^\x20\x09-\x0D]+"


def turn_positions(turns: DataFrame, *order: str | Column) -> DataFrame:
    """``turns`` with ``position``, from 1 in the order of each ``conv_id``.

    All rows are sorted in ranges, so one very long conversation is spread over
    several tasks; each range then gets the number of turns before it.
    """
    return _carry_on(_sorted_ranges(turns, *order), F.lit(1), F.sum, lambda a, b: a + b, "position")


def _sorted_ranges(turns: DataFrame, *order: str | Column) -> DataFrame:
    spark, folder = turns.sparkSession, new_workspace(turns.sparkSession, "turns")
    keys = ["conv_id", *order]
    turns.repartitionByRange(*keys).sortWithinPartitions(*keys) \
        .withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder).withColumn("range", F.shiftright("place", 33))


def _carry_on(rows: DataFrame, value: Column, total, add, name: str) -> DataFrame:
    """Running totals of ``value`` over the ``place`` of each conversation's rows, across ranges."""
    inside = Window.partitionBy("range", "conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("range", "conv_id").agg(total(value).alias("own")) \
        .select(F.col("range").alias("r"), F.col("conv_id").alias("c"),
                F.coalesce(total("own").over(before), F.lit(0)).alias("carried"))
    return rows.withColumn(name, total(value).over(inside)) \
        .join(carried, (F.col("range") == F.col("r")) & F.col("conv_id").eqNullSafe(F.col("c"))) \
        .withColumn(name, add(F.col(name), F.col("carried"))).drop("r", "c", "carried")


def conversation_steps(turns: DataFrame) -> DataFrame:
    """For every turn the node that it leads to: ``conv_id``, ``node``, ``parent`` and the ``words`` of its text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    slim = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turn_positions(slim, F.col("turn").asc_nulls_first(), "x", "y")
    mix = lambda a, b: a.bitwiseXOR(b)
    for own, name in ((F.xxhash64("position", "x"), "x"), (F.xxhash64("y", "position"), "y")):
        rows = _carry_on(rows.withColumn(name, own), F.col(name), F.bit_xor, mix, f"node_{name}")
    top = F.col("position") == 1
    above = [F.when(top, 0).otherwise(mix(F.col(f"node_{c}"), F.col(c))) for c in "xy"]
    return rows.select("conv_id", _node(F.col("position"), F.col("node_x"), F.col("node_y")).alias("node"),
                       _node(F.col("position") - 1, *above).alias("parent"), "words")


def _node(depth: Column, x: Column, y: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), x.cast("long").alias("x"), y.cast("long").alias("y"))


def subtree_sums(steps: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``values`` summed over the subtree of every ``node``, itself included.

    ``steps`` lists the nodes of each path ``conv_id`` with their ``level``,
    from 0 without gaps.
    """
    spark, folder = steps.sparkSession, new_workspace(steps.sparkSession, "bands")
    # The top of a band is also the last level of the band above it.
    band = F.floor(F.col("level") / BAND_HEIGHT)
    bands = F.when(F.col("level") % BAND_HEIGHT > 0, F.array(band)).otherwise(F.array(band, band - 1))
    paths = steps.select("conv_id", F.explode(bands).alias("band"), F.struct("level", "node").alias("step")) \
        .groupBy("conv_id", "band").agg(F.sort_array(F.collect_list("step")).alias("path"))
    is_top = F.col("step.level") % BAND_HEIGHT == 0
    # All paths through a node have the same nodes above it.
    paths.select("path", F.posexplode("path").alias("place", "step")).filter("place > 0") \
        .groupBy(F.col("step.node").alias("node"), is_top.alias("is_top")) \
        .agg(F.first(F.slice("path.node", F.lit(1), F.col("place"))).alias("above")) \
        .write.parquet(f"{folder}/above")
    above = spark.read.parquet(f"{folder}/above")

    def passed_up(of: DataFrame, nodes: DataFrame) -> DataFrame:
        """``of`` with what its nodes get from ``nodes`` below them in their bands."""
        exploded = nodes.select(F.explode("above").alias("node"), *columns)
        return of.select("node", *columns).unionByName(exploded).groupBy("node") \
            .agg(*(F.sum(c).alias(c) for c in columns))

    passed_up(values, above.filter("not is_top").join(values, "node")).write.parquet(f"{folder}/within")
    within = spark.read.parquet(f"{folder}/within")
    tops = above.filter("is_top").select("node", "above")
    if tops.isEmpty():
        return within
    upper = steps.filter(F.col("level") % BAND_HEIGHT == 0).withColumn("level", F.floor(F.col("level") / BAND_HEIGHT))
    upper_nodes = tops.select("node").unionByName(steps.filter("level = 0").select("node").distinct())
    totals = subtree_sums(upper, within.join(upper_nodes, "node", "left_semi"), columns)
    lower = passed_up(within.join(upper_nodes, "node", "left_anti"), tops.join(totals, "node"))
    return lower.join(upper_nodes, "node", "left_anti").unionByName(totals)


def joined_id_hashes(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of every ``node``: of its ``conv_id`` values in ascending order, joined by commas.

    Ranges of sorted ids become pieces of text, and the pieces of a node are
    hashed one after the other, so no list of all its ids is ever held.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, start = batch.to_pylist(), 0
            pieces = []
            for end in range(1, len(rows) + 1):
                if end == len(rows) or rows[end]["node"] != rows[start]["node"] or end - start == PIECE_IDS:
                    ids = [r["conv_id"] for r in rows[start:end]]
                    pieces.append({"node": rows[start]["node"], "first": ids[0], "ids": ",".join(map(str, ids))})
                    start = end
            yield pa.RecordBatch.from_pylist(pieces, schema=pa.schema(
                [batch.schema.field("node"), ("first", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("node"), []
            for piece in batch.to_pylist():
                if piece["node"] == node:
                    state.update(b",")
                else:
                    if node:
                        done.append({"node": node, "ends_sha256": state.hexdigest()})
                    node, state = piece["node"], hashlib.sha256()
                state.update(piece["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema([kind, ("ends_sha256", pa.string())]))
        if node:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}],
                                             schema=pa.schema([kind, ("ends_sha256", pa.string())]))
    kind = ends.schema["node"].dataType.simpleString()
    pieces = ends.filter("conv_id is not null").select("node", "conv_id").repartitionByRange("node", "conv_id") \
        .sortWithinPartitions("node", "conv_id").mapInArrow(join, f"node {kind}, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first") \
        .mapInArrow(digest, f"node {kind}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns count in the order of ``turn``, null first, repeated
    numbers in an order that depends on their content only. A null role or text
    is empty. Turns without a ``conv_id`` form one conversation, which counts
    but has no id. ``conversations`` may list ids that count even without
    turns. Without any row there is no trie.

    Returns ``conv_id`` (the smallest id below the node), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words of the shared turns that need not be stored or
    computed again, in the whole subtree) and ``ends_sha256`` (of the ids that
    end here).
    """
    spark, folder = turns.sparkSession, new_workspace(turns.sparkSession, "trie")
    conversation_steps(turns).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    root = _node(F.lit(0), F.lit(0), F.lit(0))
    ids = steps.select("conv_id") if conversations is None else \
        steps.select("conv_id").unionByName(conversations.select(F.col("conv_id").cast("long")))
    starts = ids.distinct().select("conv_id", root.alias("node"), F.lit(None).cast(steps.schema["node"].dataType)
                                   .alias("parent"), F.lit(0).cast("long").alias("words"))
    every = steps.unionByName(starts)

    every.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                              F.first("parent").alias("parent"), F.first("words").alias("words")) \
        .write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))) \
        .write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")

    own = counted.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = subtree_sums(every.select("conv_id", "node", F.col("node.depth").alias("level")), own,
                        ["n_leaves", "saved_tokens"])
    ends = joined_id_hashes(every.groupBy("conv_id").agg(F.max("node").alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left") \
        .select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
