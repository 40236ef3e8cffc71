"""Counts in overlapping windows against a direct count, and how much work they take."""

from datetime import datetime, timedelta, timezone

from deskhouse.operators.window_counts import count_in_windows

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
POINTS, WINDOWS = "g string, id long, at timestamp", "g string, window_start timestamp, window_end timestamp"


def _at(hours):
    return T0 + timedelta(hours=hours)


def test_overlapping_windows_match_a_direct_count(spark):
    points = [(g, i * i % 17, _at(i * 37 % 400)) for g in "ab" for i in range(150)]
    points += [("a", None, _at(5)), ("a", 3, None), (None, 3, _at(5)), ("c", 1, _at(1)), ("a", 0, _at(0)), ("a", 0, _at(0))]
    windows = [(g, _at(s), _at(s + n)) for g in "ab" for s in range(-30, 420, 19) for n in (1, 24, 95, 500)]
    found = {(r.g, r.window_start, r.window_end): (r.records, r.distinct_ids) for r in count_in_windows(
        spark.createDataFrame(points, POINTS), spark.createDataFrame(windows + windows[:5], WINDOWS), ["g"]).collect()}
    naive = lambda t: t.astimezone().replace(tzinfo=None)
    expected = {}
    for g, start, end in windows:
        ids = [i for own, i, at in points if own == g and at is not None and start <= at < end]
        if ids:
            expected[g, naive(start), naive(end)] = len(ids), len(set(ids) - {None})
    assert found == expected


def test_rows_are_not_matched_with_every_window_that_covers_them(spark, tmp_path):
    """600 rows in 600 windows each would make 360,000 matches."""
    points = spark.createDataFrame([("a", i, _at(i)) for i in range(600)], POINTS)
    windows = spark.createDataFrame([("a", _at(-i), _at(600 + i)) for i in range(1, 601)], WINDOWS)
    counts = count_in_windows(points, windows, ["g"])
    assert {(r.records, r.distinct_ids) for r in counts.collect()} == {(600, 600)}
    plans, most = [counts._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
            continue
        if "QueryStage" in name:
            plans.append(plan.plan())
            continue
        rows = plan.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    assert 600 <= most < 30_000
