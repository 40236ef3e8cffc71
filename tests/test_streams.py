"""Streams that are stopped, restarted and fed batches twice, against one pass over the same rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from deskhouse.operators import scd
from deskhouse.plans.mappings import SPECS
from deskhouse.plans.telemetry import metric_window_stats
from deskhouse.plans.warehouse import change_columns
from deskhouse.sources.lake import SCHEMAS
from deskhouse.streaming import metric_windows, scd_apply
from deskhouse.streaming.canonicalize import map_batch

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _tickets(spark):
    # Made-up ticket records; tenants have names that look like numbers or hold signs that paths escape.
    rng = random.Random(4)
    rows = [(rng.choice(["007", "7", "acme:eu", "a/b =c%"]), rng.randrange(5), rng.randrange(60), rng.choice(["New", "Done"]), n)
            for n in range(240)]
    return spark.createDataFrame(rows, "tenant_id string, id long, day int, status string, n int").select(
        "tenant_id", F.lit("connectwise").alias("service"), F.lit("service/tickets").alias("endpoint"), "id",
        F.lit("b").alias("batch_id"), F.lit("s").alias("summary"),
        (F.lit(T0) + F.make_interval(mins=F.col("n"))).alias("landed_at"),
        F.struct(F.lit(1).cast("long").alias("id"), F.col("status").alias("name")).alias("status"),
        F.struct(F.date_format(F.lit(T0) + F.make_interval(days=F.col("day")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("lastUpdated"),
                 F.lit(None).cast("string").alias("updatedBy"), F.lit(None).cast("string").alias("dateEntered"))
        .alias("_info"), "n")


def _as_landed(spark, rows):
    schema = spark.createDataFrame([], SCHEMAS["cw_ticket_records"]).schema
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema])


def test_ticket_stream_equals_one_load(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scd_apply, "COMPACT_EVERY", 2)
    landing, root, checkpoint = (str(tmp_path / n) for n in ("landing", "serving", "checkpoint"))
    rows = _tickets(spark)
    for part in (2, 0, 1):
        _as_landed(spark, rows.filter(F.col("n") % 3 == part)).coalesce(1).write.mode("append").parquet(landing)
        found = scd_apply.run_to_end(spark, landing, root, checkpoint)
    # Batches that come twice, in full or after a stop halfway, change nothing.
    scd_apply.apply_batch(spark, _as_landed(spark, rows), 1, root)
    loaded = map_batch(_as_landed(spark, rows), "tickets")
    expected = scd.version_history(scd.dedup_replays_latest_landed(loaded), change_columns(SPECS["tickets"]))
    result = scd_apply.serving_table(spark, root).select(*found.columns)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, expected.select(*found.columns).collect()), key=str)
    assert {r.tenant_id for r in result.collect()} == {"007", "7", "acme:eu", "a/b =c%"}


def test_unpublished_ticket_batch_is_not_read(spark, tmp_path, monkeypatch):
    root, rows = str(tmp_path / "serving"), _as_landed(spark, _tickets(spark))

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(scd_apply, "_publish", stop)
        scd_apply.apply_batch(spark, rows, 0, root)
    assert scd_apply.serving_table(spark, root).count() == 0
    scd_apply.apply_batch(spark, rows, 0, root)
    assert scd_apply.serving_table(spark, root).filter("is_current").count() == rows.select("tenant_id", "id").distinct().count()


def _points(spark):
    # Made-up metric points: some late, some dated days ahead, some without a value or dimensions.
    rng = random.Random(8)
    rows = []
    for n in range(600):
        received = T0 + timedelta(minutes=n)
        wait = rng.choice([0, 1, 3, 50, 70, 200, -6000 if n < 5 else 0])
        dims = None if n % 11 == 0 else (rng.choice(["a", None]), "tickets", None, None, None)
        rows.append((rng.choice(["ChunksCompleted", "ChunkErrors"]), None if n % 17 == 0 else float(rng.randrange(9)), "Count",
                     received - timedelta(minutes=wait), received, dims))
    return spark.createDataFrame(rows, SCHEMAS["metric_points"])


@pytest.mark.parametrize("cuts", [[0, 600], [0, 100, 101, 400, 600]])
def test_metric_windows_are_reported_once(spark, tmp_path, cuts):
    landing, root, checkpoint = (str(tmp_path / n) for n in ("landing", "windows", "checkpoint"))
    points = _points(spark)
    minute = (F.unix_micros("received_at") - int(T0.timestamp() * 1e6)) / 60_000_000
    seen = []
    for low, high in zip(cuts, cuts[1:]):
        points.filter((minute >= low) & (minute < high)).repartition(3).write.mode("append").parquet(landing)
        metric_windows.run(spark, landing, root, checkpoint)
        seen = spark.read.parquet(f"{root}/figures").select(*metric_windows.GROUP).collect()
        assert len(seen) == len(set(seen))
    metric_windows.apply_batch(points, 0, root)
    keys = [*metric_windows.GROUP, "points"]
    figures = [*keys, "sum", "p95", F.round("avg", 6), F.round("success_rate", 6)]
    found, expected = metric_windows.window_figures(spark, root), metric_window_stats(points)
    assert sorted(map(tuple, found.select(*figures).collect()), key=str) == \
        sorted(map(tuple, expected.select(*figures).collect()), key=str)

    late = metric_windows.window_lateness(spark, root).collect()
    assert len(late) == len({tuple(r)[:4] for r in late})
    assert sum(r.points + r.late_points for r in late) == points.filter("value is not null").count()
    assert sum(r.points for r in late) == sum(r.points for r in expected.collect()) and sum(r.late_points for r in late) > 0
    end = (T0 + timedelta(minutes=599 - 65)).timestamp()
    assert all(r.final == (r.window_start.timestamp() <= end) for r in late) and 0 < sum(r.final for r in late) < len(late)
