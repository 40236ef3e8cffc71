"""Physical plan checks: pushdown, partial limits, no Python UDFs, no cartesian products."""

import pytest
from pyspark.sql import functions as F

from deskhouse.plans import ingest, reports, telemetry, warehouse
from deskhouse.sources.lake import Lake


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_scan_pushes_the_time_filter(spark, sf_small):
    plan = _plan(ingest.raw_scan_recent(spark, sf_small))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at" in plan


def test_record_limit_cuts_groups_before_the_shuffle(spark, sf_small):
    plan = _plan(ingest.record_limit(spark, sf_small))
    first_limit = plan.rfind("WindowGroupLimit")
    last_exchange = plan.rfind("Exchange hashpartitioning")
    assert first_limit > last_exchange > 0


@pytest.mark.parametrize("job", [reports.ticket_status_now, reports.child_rows, reports.company_overview,
                                 ingest.canonical_tickets, telemetry.sustained_alarms, ingest.coerce_dates])
def test_no_python_and_no_cartesian_product(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_reports_read_only_needed_columns(spark, sf_small):
    plan = _plan(reports.ticket_status_now(spark, sf_small))
    schema = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    assert "description" not in schema and "status" in schema


def test_pages_are_sorted_before_their_records_are_parsed(spark, sf_small):
    plan = _plan(warehouse.records_by_endpoint(Lake(spark, sf_small).table("api_pages")))
    assert 0 < plan.index("Generate") < plan.index("Sort [service")


def test_canonical_rows_are_written_where_they_were_mapped(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).selectExpr("'t' tenant_id", "'b' batch_id", "id", "spark_partition_id() part")
    warehouse.write_canonical(rows, str(tmp_path / "rows"), by_batch=False)
    files = spark.read.parquet(str(tmp_path / "rows")).groupBy(F.input_file_name()).agg(F.count_distinct("part").alias("n"))
    assert [r.n for r in files.collect()] == [1, 1, 1, 1]
