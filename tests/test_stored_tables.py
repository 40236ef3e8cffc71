"""What the warehouse stores and how often wide rows are sorted for it."""

import os

import pytest
from pyspark.sql import functions as F

from deskhouse.plans.mappings import SPECS
from deskhouse.plans.warehouse import Warehouse, serving_rows


@pytest.fixture(scope="module")
def warehouse(spark, sf_small, tmp_path_factory):
    return Warehouse(spark, sf_small, workspace=str(tmp_path_factory.mktemp("warehouse")))


def test_page_records_are_stored_once_as_text(spark, warehouse):
    records = warehouse.page_records()
    stored = spark.read.parquet(os.path.join(warehouse.workspace, "page_records"))
    assert "record" in stored.columns and "record_map" not in stored.columns
    assert records.filter(F.col("record_map").isNull()).count() == 0 < records.count()


@pytest.mark.parametrize("table", ["tickets", "companies"])
def test_wide_rows_are_sorted_once_for_joining_and_writing(spark, warehouse, table):
    rows = warehouse.canonical(table)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        served = serving_rows(rows, SPECS[table]).sortWithinPartitions("tenant_id", "id", "last_updated")
        plan = served._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above_join = plan[:plan.index("SortMergeJoin")].splitlines()
    assert not [line for line in above_join if line.lstrip(" +-:*(0123456789)").startswith("Sort [")]
