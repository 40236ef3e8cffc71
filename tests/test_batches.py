"""Batches replaced one by one, listed files, page blocks, lost ids and field changes, on small made-up rows."""

import os
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from deskhouse.operators.schema import batch_fields, field_changes
from deskhouse.plans import batches
from deskhouse.plans.mappings import SPECS
from deskhouse.sources.pages import write_raw_layer

SOURCE = ("connectwise", "service/tickets")
AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)


@pytest.fixture()
def landed(spark):
    # Made-up tickets: batch b1 has an old and a recent row, b2 only old ones, the null batch a recent one.
    rows = [("007", "b1", 1, "one", "2025-06-01 00:00:00", "ann", "Ann"), ("007", "b1", 2, "two", "2025-06-30 00:00:00", "bob", "Bob"),
            ("007", "b2", 3, "old", "2025-06-01 00:00:00", "cat", "Cat"), ("a:b", "b1", 4, "old", "2025-06-28 00:00:00", "dan", "Dan"),
            ("a:b", None, 5, "new", "2025-06-29 00:00:00", "eve", "Eve"), ("a:b", "b1", 4, "old", "2025-06-28 00:00:00", "dan", "Dan"),
            ("007", "b1", 6, None, "2025-06-30 00:00:00", "fay", "Fay")]
    return spark.createDataFrame(rows, "tenant_id string, batch_id string, id long, summary string, at string, i string, n string") \
        .select("tenant_id", "batch_id", "id", "summary", F.expr("to_timestamp(at || '+00:00')").alias("landed_at"),
                F.struct(F.col("i").alias("identifier"), F.col("n").alias("name")).alias("owner"))


def test_only_recent_batches_are_replaced(spark, landed, tmp_path):
    root, old = str(tmp_path / "layer"), SPECS["tickets"]
    new = replace(old, sources=old.sources | {SOURCE: old.source_paths(*SOURCE) | {"owner_name": "owner__identifier"}})
    mapped = batches.map_batches(landed, old, *SOURCE)
    batches.store_batches(mapped, landed, root)
    before = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(f"{root}/rows") for f in fs}

    def names(passed=True):
        rows = batches.stored_rows(spark, root, mapped.schema).filter((F.size("missing") == 0) == passed)
        return sorted((r.tenant_id, r.batch_id or "", r.id, r.owner_name) for r in rows.collect())

    want = [("007", "b1", "1", "ann"), ("007", "b1", "2", "bob"), ("007", "b2", "3", "Cat"),
            ("a:b", "", "5", "eve"), ("a:b", "b1", "4", "Dan"), ("a:b", "b1", "4", "Dan")]
    for _ in range(2):  # a second run changes nothing
        batches.remap_recent(landed, new, *SOURCE, root, AS_OF)
        assert names() == want
    assert names(passed=False) == [("007", "b1", "6", "fay")]
    assert all(os.path.getmtime(f) == t for f, t in before.items())
    # Rows of a run that ended before it published its batches are not read.
    mapped.write.partitionBy("tenant_id").parquet(f"{root}/rows/run=9000000000000000000")
    assert names() == want


def test_raw_files_hold_25_pages_in_fetch_order(spark, tmp_path):
    # Made-up fetches of two pages each, one page stored twice, for a large and a small tenant.
    records = spark.range(240).selectExpr(
        "if(id % 4 = 3, '007', 'big') tenant_id", "'s' service", "'e' endpoint", "'companies' canonical_table",
        "timestamp_seconds(id div 2) fetched_at", "int(id % 2 + 1) page_number", "1 position", "'{}' record")
    root = str(tmp_path / "raw")
    write_raw_layer(records.unionByName(records.filter("fetched_at = timestamp_seconds(0)")), root)
    landed = spark.read.parquet(root).withColumn("f", F.col("_metadata.file_path"))
    assert landed.count() == 242
    files = landed.groupBy("tenant_id", "f").agg(F.count_distinct("fetched_at", "page_number").alias("n"),
                                                 F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b")).orderBy("a").collect()
    big = [r for r in files if r.tenant_id == "big"]
    assert [r.n for r in big] == [25] * 7 + [5] and all(x.b <= y.a for x, y in zip(big, big[1:]))
    assert sorted(r.n for r in files if r.tenant_id != "big") == [10, 25, 25]


def test_field_changes_between_batches(spark):
    # Made-up records; the middle day's only record is empty.
    rows = [("2025-01-01T23:59:59Z", {"a": "1", "name": None}), ("2025-01-01T10:00:00Z", {"b": "1"}),
            ("2025-01-02T00:00:00Z", {}), ("2025-03-01T00:00:00Z", {"a": None, "Name": "x"}), (None, {"z": "1"})]
    records = spark.createDataFrame([("t", "s", "e", *r) for r in rows] * 2,
                                    "tenant_id string, service string, endpoint string, f string, record_map map<string,string>") \
        .withColumn("fetched_at", F.col("f").cast("timestamp"))
    got = sorted((str(r.batch_day), str(r.previous_day), r.change, r.field) for r in field_changes(batch_fields(records)).collect())
    assert got == [("2025-01-02", "2025-01-01", "vanished", f) for f in ("a", "b", "name")] + \
        [("2025-03-01", "2025-01-02", "appeared", f) for f in ("Name", "a")]
