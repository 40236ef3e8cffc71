"""Type 2 history, repairs and merges against brute-force expectations on small made-up rows."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from deskhouse.operators import scd
from deskhouse.operators.dedup import latest_per_key, newest_per_key_type1, replay_dedup

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "tenant_id string, id string, status string, hours double, last_updated timestamp, landed_at timestamp, record_hash string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_history(rows):
    """Plain Python versioning of (tenant, id, status, hours, last_updated) tuples."""
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), {})[r[4]] = r
    out = []
    for key, versions in by_key.items():
        kept = []
        for lu in sorted(versions):
            r = versions[lu]
            if not kept or (kept[-1][2], kept[-1][3]) != (r[2], r[3]):
                kept.append(r)
        for i, r in enumerate(kept):
            end = kept[i + 1][4] if i + 1 < len(kept) else None
            out.append((key[0], key[1], r[2], r[3], r[4], end, end is None, i + 1))
    return sorted(out, key=lambda x: (x[0], x[1], x[4]))


def _collect_history(df):
    rows = df.select("tenant_id", "id", "status", "hours", "effective_start_date", "effective_end_date",
                     "is_current", "record_version").collect()
    norm = []
    for r in rows:
        start = r[4].replace(tzinfo=timezone.utc) if r[4].tzinfo is None else r[4]
        end = None if r[5] is None else (r[5].replace(tzinfo=timezone.utc) if r[5].tzinfo is None else r[5])
        norm.append((r[0], r[1], r[2], r[3], start, end, r[6], r[7]))
    return sorted(norm, key=lambda x: (x[0], x[1], x[4]))


def _change_log(seed=7, hot_rows=60):
    rnd = random.Random(seed)
    rows = []
    # One hot key with many changes, some repeated statuses, some null hours.
    for i in range(hot_rows):
        rows.append(("big", "1", rnd.choice(["Open", "Open", "Closed", None]), rnd.choice([1.0, None]),
                     T0 + timedelta(minutes=rnd.randint(0, 5000)), T0, "h"))
    for k in range(2, 12):
        for i in range(rnd.randint(1, 5)):
            rows.append((rnd.choice(["a", "b"]), str(k), rnd.choice(["Open", "Closed"]), 2.0,
                         T0 + timedelta(days=rnd.randint(0, 30)), T0, "h"))
    # The same id under two tenants stays two tickets.
    rows.append(("a", "99", "Open", None, T0, T0, "h"))
    rows.append(("b", "99", "New", None, T0, T0, "h"))
    dedup = {}
    for r in rows:
        dedup[(r[0], r[1], r[4])] = r
    return list(dedup.values())


def test_history_matches_brute_force_whole_and_in_pieces(spark):
    rows = _change_log()
    df = _rows(spark, rows)
    expected = brute_history([(r[0], r[1], r[2], r[3], r[4].astimezone(timezone.utc)) for r in rows])
    plain = scd.version_history(df, ["status", "hours"], pieces=1)
    cut = scd.version_history(df, ["status", "hours"], pieces=25)
    assert _collect_history(plain) == expected
    assert _collect_history(cut) == expected


def test_history_of_one_busy_key_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [("t", "hot", rnd.choice(["Open", "Closed"]), None, T0 + timedelta(seconds=s), T0, "h") for s in range(1500)]
    rows += [("t", "still", "Open", 1.0, T0 + timedelta(seconds=s), T0, "h") for s in range(700)]  # one long version
    rows.append(("t", "other", "New", 1.0, T0, T0, "h"))
    history = scd.version_history(_rows(spark, rows), ["status", "hours"], pieces=16)
    assert _collect_history(history) == brute_history([r[:5] for r in rows])


def test_history_of_no_rows_is_empty(spark):
    assert scd.version_history(_rows(spark, []), ["status"]).count() == 0


def test_history_documented_vector(spark):
    rows = [("t", "1", "Open", None, T0, T0, "h"), ("t", "1", "In Progress", None, T0 + timedelta(days=1), T0, "h")]
    out = _collect_history(scd.version_history(_rows(spark, rows), ["status"]))
    assert out[0][5] == T0 + timedelta(days=1) and out[0][6] is False
    assert out[1][5] is None and out[1][6] is True and out[1][7] == 2


def test_history_independent_of_arrival_order(spark):
    rows = _change_log(seed=3)
    a = _collect_history(scd.version_history(_rows(spark, rows), ["status", "hours"], pieces=9))
    b = _collect_history(scd.version_history(_rows(spark, list(reversed(rows))), ["status", "hours"], pieces=9))
    assert a == b


VSCHEMA = ("tenant_id string, id string, last_updated timestamp, ingestion_timestamp timestamp, record_hash string, "
           "effective_start_date timestamp, effective_end_date timestamp, is_current boolean, record_version int")


def test_fix_overlaps_leaves_one_current_even_for_copies(spark):
    t1, t2 = T0, T0 + timedelta(days=1)
    rows = [("t", "1", t1, t1, "a", t1, None, True, 1), ("t", "1", t2, t2, "b", t2, None, True, 2),
            ("t", "1", t2, t2, "b", t2, None, True, 2),  # an exact copy of the newest row
            ("t", "2", t1, t1, "c", t1, t2, False, 1)]
    fixed = scd.fix_overlaps(spark.createDataFrame(rows, VSCHEMA), T0 + timedelta(days=9))
    cur = fixed.filter("is_current").groupBy("tenant_id", "id").count().collect()
    assert sorted((r[1], r[2]) for r in cur) == [("1", 1)]
    assert fixed.count() == 4
    closed = fixed.filter((F.col("id") == "1") & ~F.col("is_current")).collect()
    assert all(r["effective_end_date"] is not None for r in closed)


def test_maintenance_is_idempotent(spark, sf_small):
    from deskhouse.sources.lake import Lake
    table = Lake(spark, sf_small).table("ticket_versions")
    once = scd.maintain(table, T0.replace(year=2025, month=7))
    twice = scd.maintain(once, T0.replace(year=2025, month=7))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_retention_cut():
    assert scd.retention_cut("2025-07-01T00:00:00Z") == datetime(2018, 7, 1, tzinfo=timezone.utc)
    assert scd.retention_cut("2025-01-15T10:00:00Z", 1) == datetime(2024, 12, 1, tzinfo=timezone.utc)


def test_replay_and_latest_pickers(spark):
    rows = [("t", "1", T0, T0, "a", T0, None, True, 1), ("t", "1", T0, T0 + timedelta(hours=1), "b", T0, None, True, 1),
            ("t", "1", T0 + timedelta(days=1), T0, "c", T0, None, True, 2)]
    df = spark.createDataFrame(rows, VSCHEMA)
    assert sorted(r["record_hash"] for r in replay_dedup(df).collect()) == ["b", "c"]
    assert [r["record_hash"] for r in latest_per_key(df).collect()] == ["c"]


def test_type1_keeps_earliest_landed_on_ties(spark):
    rows = [("t", "1", "x", 1.0, T0, T0 + timedelta(hours=2), "h1"), ("t", "1", "y", 1.0, T0, T0 + timedelta(hours=1), "h2"),
            ("t", "1", "z", 1.0, None, T0, "h3")]
    out = newest_per_key_type1(_rows(spark, rows)).collect()
    assert [r["status"] for r in out] == ["y"]


def test_merge_equals_full_rebuild(spark):
    rows = _change_log(seed=11)
    cut = T0 + timedelta(days=10)
    df = _rows(spark, rows).withColumn("landed_at", F.col("last_updated"))
    early, late = df.filter(F.col("landed_at") < F.lit(cut)), df.filter(F.col("landed_at") >= F.lit(cut))
    compare = ["status", "hours"]
    target = scd.version_history(early, compare)
    actions, merged = scd.merge_type2(target, early, late, compare)
    full = scd.version_history(df, compare)
    assert _collect_history(merged) == _collect_history(full)
    assert {r["action"] for r in actions.collect()} <= {"inserted", "versioned", "skipped"}


def test_upsert_equals_full_load(spark):
    rows = [("t", "1", "a", 1.0, T0, T0, "h1"), ("t", "2", "b", 1.0, T0, T0, "h2"),
            ("t", "1", "a2", 1.0, T0 + timedelta(days=1), T0 + timedelta(days=5), "h3"),  # newer: update
            ("t", "2", "b-old", 1.0, T0 - timedelta(days=1), T0 + timedelta(days=5), "h4"),  # older: skip
            ("t", "3", "c", 1.0, T0, T0 + timedelta(days=5), "h5"),  # new key: insert
            ("t", "4", "d", 1.0, None, T0 + timedelta(days=5), "h6")]  # no update time: skip
    df = _rows(spark, rows)
    cut = F.lit(T0 + timedelta(days=2))
    target = newest_per_key_type1(df.filter(F.col("landed_at") < cut))
    actions, table = scd.upsert_type1(target, df.filter(F.col("landed_at") >= cut))
    assert {(r["id"], r["action"]) for r in actions.collect()} == {("1", "update"), ("2", "skip"), ("3", "insert"),
                                                                  ("4", "skip")}
    full = newest_per_key_type1(df)
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0


def test_history_of_landed_moves_no_content_before_the_end(spark):
    at = lambda day: datetime(2025, 1, day, tzinfo=timezone.utc)
    rows = [("t", "1", at(1), landed, "h1", "new", "long text") for landed in (at(5), at(5), None)] + \
           [("t", "1", at(2), at(6), "h2", "new", "other text"), ("t", "1", at(3), at(7), "h3", "done", None),
            ("t", "2", at(1), None, "h4", None, "text"), ("t", "2", None, at(1), "h5", "new", "text")]
    log = spark.createDataFrame(rows, "tenant_id string, id string, last_updated timestamp, landed_at timestamp, "
                                      "record_hash string, status string, description string")
    assert "description" not in scd.landed_versions(log, ["status"]).columns
    plain = scd.version_history(scd.dedup_replays_latest_landed(log), ["status"])
    found = scd.history_of_landed(log, ["status"]).select(*plain.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect())) and found.count() == 3
