"""Stream metric points into tumbling windows, each reported once.

A point belongs to the window of its event time and counts only if it was
received within an hour of the window's end. So the stream's clock is the
greatest time of receipt, not of events: a point dated ahead waits for its
window and moves nothing. Every micro-batch writes its points by window,
then the figures of the windows whose hour has passed on the clock since the
last batch, and then the new clock. A window falls due once, so it is reported
once, also after a restart; a batch that is repeated overwrites its own output.
Late points are kept apart and counted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.plans.telemetry import metric_window_stats
from deskhouse.sources.lake import SCHEMAS
from deskhouse.sources.published import read_or_empty

WINDOW_MINUTES = 5
LATENESS = timedelta(hours=1)
#: Points may arrive this much out of order; a window is reported that much after its hour.
DISORDER = timedelta(minutes=15)

GROUP = ["window_start", "name", "tenant_id", "table_name"]
POINTS = f"{SCHEMAS['metric_points']}, window_start timestamp, due timestamp, batch long, is_late boolean"
FIGURES = ("window_start timestamp, name string, tenant_id string, table_name string, points long, sum double, avg double, "
           "p95 double, p99 double, success_rate double, batch long")
#: The clock after each batch, in microseconds since 1970.
CLOCK = "batch long, time long"


def _micros(wait: timedelta) -> int:
    return wait // timedelta(microseconds=1)


def _after(instant: Column, wait: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + _micros(wait))


def _reported_by(time: int) -> Column:
    """Whether a window has been reported once the clock shows ``time``."""
    return F.col("due") <= F.timestamp_micros(F.lit(time - _micros(DISORDER)))


def _figures(points: DataFrame, minutes: int) -> DataFrame:
    return metric_window_stats(points.filter("not is_late"), minutes, LATENESS // timedelta(hours=1))


def apply_batch(batch: DataFrame, batch_id: int, root: str, minutes: int = WINDOW_MINUTES) -> None:
    """Take in one batch of points and report the windows that have fallen due."""
    spark = batch.sparkSession
    clock = read_or_empty(spark, f"{root}/clock", CLOCK)
    before, applied = clock.agg(F.max("time"), F.max(F.col("batch") == batch_id)).first()
    if applied:
        return
    start = F.window("ts", f"{minutes} minutes")
    placed = batch.withColumn("window_start", start["start"]).withColumn("due", _after(start["end"], LATENESS))
    # What comes after its window has been reported is late too.
    reported = F.lit(False) if before is None else _reported_by(before)
    path = f"{root}/points/batch={batch_id}"
    placed.withColumn("is_late", (F.col("received_at") >= F.col("due")) | reported) \
        .repartitionByRange("window_start", "name").sortWithinPartitions("window_start") \
        .write.mode("overwrite").partitionBy("is_late").parquet(path)
    newest = spark.read.schema("received_at timestamp").parquet(path).agg(F.unix_micros(F.max("received_at"))).first()[0]
    now = max((t for t in (before, newest) if t is not None), default=None)
    if now is not None:
        passed = _reported_by(now) if before is None else _reported_by(now) & ~_reported_by(before)
        points = spark.read.schema(POINTS).parquet(f"{root}/points").filter(passed)
        _figures(points, minutes).write.mode("overwrite").parquet(f"{root}/figures/batch={batch_id}")
    spark.createDataFrame([(batch_id, now)], CLOCK).write.mode("append").parquet(f"{root}/clock")


def window_figures(spark: SparkSession, root: str, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """The figures of every window: those reported, and those still open with their points so far."""
    clock = read_or_empty(spark, f"{root}/clock", CLOCK)
    reported = read_or_empty(spark, f"{root}/figures", FIGURES).join(clock.select("batch"), "batch", "left_semi")
    now = clock.agg(F.max("time")).first()[0]
    points = read_or_empty(spark, f"{root}/points", POINTS).join(clock.select("batch"), "batch", "left_semi")
    still_open = points if now is None else points.filter(~_reported_by(now))
    return reported.select(*_figures(still_open, minutes).columns).unionByName(_figures(still_open, minutes))


def window_lateness(spark: SparkSession, root: str, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """For every window with any point: ``points`` in its figures, ``late_points`` and whether it is ``final``.

    A window is final once something was received an hour after its end.
    """
    now = read_or_empty(spark, f"{root}/clock", CLOCK).agg(F.max("time")).first()[0]
    late = read_or_empty(spark, f"{root}/points", POINTS).filter("is_late and value is not null").select(
        "window_start", "name", F.col("dimensions.tenant_id").alias("tenant_id"),
        F.col("dimensions.table_name").alias("table_name"), F.lit(0).alias("points"), F.lit(1).alias("late_points"))
    counted = window_figures(spark, root, minutes).select(*GROUP, "points", F.lit(0).alias("late_points"))
    due = _after(F.col("window_start"), timedelta(minutes=minutes) + LATENESS)
    return counted.unionByName(late).groupBy(*GROUP).agg(
        F.sum("points").alias("points"), F.sum("late_points").alias("late_points")) \
        .withColumn("final", F.lit(False) if now is None else due <= F.timestamp_micros(F.lit(now)))


def run(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
        max_files_per_trigger: int | None = None, minutes: int = WINDOW_MINUTES) -> None:
    """Take in every metric file that has landed since the last run."""
    reader = spark.readStream.schema(SCHEMAS["metric_points"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    (reader.parquet(landing_dir).writeStream.foreachBatch(lambda df, n: apply_batch(df, n, root, minutes))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
