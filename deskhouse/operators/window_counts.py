"""Rows and distinct ids in very many time windows at once, without matching rows to windows.

Distinct ids can't be added up from smaller counts, but an id's first row in a
window is the one whose previous row lies before the window. So each row is
placed between the windows' edges, together with the row before it of the same
id, and counted in a tree of stretches of edges. A window asks the few
stretches that it is made of. The work grows with rows and windows, each times
the depth of the tree, also if every window covers every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _placed(times: DataFrame, by: Sequence[str]) -> DataFrame:
    """``times`` with ``slot``, the number of edges (rows whose ``edge`` is 1) of the group at or before the time ``at``.

    Days are counted by themselves and then summed up, so no task needs a whole group.
    """
    both = times.withColumn("day", F.floor(F.unix_micros("at") / DAY_MICROS))
    earlier = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*by, "day").agg(F.sum("edge").alias("edges")) \
        .select(*by, "day", F.coalesce(F.sum("edges").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy(*by, "day").orderBy("at", F.desc("edge")).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("within", F.sum("edge").over(so_far)).join(days, [*by, "day"]) \
        .withColumn("slot", F.col("before") + F.col("within")).drop("day", "within", "before")


def count_in_windows(points: DataFrame, windows: DataFrame, by: Sequence[str]) -> DataFrame:
    """``records`` and ``distinct_ids`` of every different window with rows.

    ``points`` has the columns ``by``, ``id`` and the time ``at``; ``windows``
    has ``by``, ``window_start`` and ``window_end``, which is not in the window.
    Points without a time or a value of ``by`` are in no window; those without
    an id count as records only.
    """
    by, span = list(by), ["window_start", "window_end"]
    windows = windows.select(*by, *span).distinct()
    edges = windows.select(*by, F.explode(F.array(*span)).alias("at")).distinct().withColumn("edge", F.lit(1))
    slots = _placed(edges, by)
    rows = points.select(*by, "id", "at", F.lit(0).alias("edge")).filter(F.col("at").isNotNull())
    placed = _placed(rows.unionByName(edges, allowMissingColumns=True), by).filter("edge = 0")
    asked = windows.join(slots.select(*by, F.col("at").alias("window_start"), F.col("slot").alias("low")), [*by, "window_start"]) \
        .join(slots.select(*by, F.col("at").alias("window_end"), F.col("slot").alias("high")), [*by, "window_end"])

    # Rows of one id between the same edges count once; -1 stands before all edges.
    of_id = placed.groupBy(*by, "id", "slot").agg(F.count(F.lit(1)).alias("records"))
    previous = F.coalesce(F.lag("slot").over(Window.partitionBy(*by, "id").orderBy("slot")), F.lit(-1))
    cells = of_id.withColumn("previous", previous).groupBy(*by, "slot", "previous").agg(
        F.sum("records").alias("records"), F.count("id").alias("ids"))

    # Level by level, a stretch is twice as long. A window takes at most two of each level.
    depth = edges.groupBy(*by).agg(F.length(F.bin(F.count(F.lit(1)))).alias("depth"))
    level = F.explode(F.sequence(F.lit(0), F.col("depth") - 1)).alias("level")
    length = F.expr("shiftleft(1L, level)")
    tree = cells.join(depth, by).select("*", level).groupBy(
        *by, "level", F.floor(F.col("slot") / length).alias("stretch"), F.col("previous").alias("place")).agg(
        F.sum("records").alias("records"), F.sum("ids").alias("ids"))
    first, end = F.ceil(F.col("low") / length), F.floor(F.col("high") / length)
    parts = asked.join(depth, by).select("*", level).withColumn("first", first).withColumn("end", end) \
        .filter("first < end").select(*by, *span, "level", F.col("low").alias("place"), F.explode(F.array_compact(F.array(
            F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1)))).alias("stretch"))

    # Of a stretch, all records count, and the ids whose previous row is before the window.
    stretch = [*by, "level", "stretch"]
    before = Window.partitionBy(*stretch).orderBy("place", F.col("window_start").isNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    answered = tree.unionByName(parts, allowMissingColumns=True) \
        .withColumn("ids", F.sum("ids").over(before)).filter(F.col("window_start").isNotNull())
    totals = tree.groupBy(*stretch).agg(F.sum("records").alias("total"))
    return answered.join(totals, stretch).groupBy(*by, *span).agg(
        F.sum("total").alias("records"), F.coalesce(F.sum("ids"), F.lit(0)).alias("distinct_ids"))
