"""Readers of the raw inputs, each with a declared schema.

Raw files are never schema-inferred: inference differs file by file and
``mergeSchema`` fails on a column that is long in one file and double in
another. Declared schemas also let Parquet prune columns, nested fields
included, and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_ID_NAME = "struct<id:bigint,name:string>"
_ID_IDENT_NAME = "struct<id:bigint,identifier:string,name:string>"
_LANDING = ("tenant_id string, service string, endpoint string, batch_id string, landed_at timestamp, "
            "source_file string, page_number int")

SCHEMAS = {
    "cw_ticket_records": (
        f"{_LANDING}, id bigint, summary string, board {_ID_NAME}, status {_ID_NAME}, "
        f"company {_ID_IDENT_NAME}, contact {_ID_NAME}, type {_ID_NAME}, subType {_ID_NAME}, "
        f"item {_ID_NAME}, team {_ID_NAME}, owner {_ID_IDENT_NAME}, priority {_ID_NAME}, "
        "severity string, impact string, urgency string, initialDescription string, enteredBy string, "
        "dateEntered string, requiredDate string, budgetHours double, actualHours double, approved boolean, "
        "closedDate string, closedBy string, "
        "_info struct<lastUpdated:string,updatedBy:string,dateEntered:string>"),
    "cw_time_records": (
        f"{_LANDING}, id bigint, company {_ID_IDENT_NAME}, chargeToId bigint, chargeToType string, "
        f"member {_ID_IDENT_NAME}, locationId bigint, businessUnitId bigint, workType {_ID_NAME}, "
        f"workRole {_ID_NAME}, agreement {_ID_NAME}, timeStart string, timeEnd string, hoursDeduct double, "
        "actualHours double, billableOption string, notes string, internalNotes string, dateEntered string, "
        "enteredBy string, _info struct<lastUpdated:string,updatedBy:string>"),
    "api_pages": ("tenant_id string, service string, endpoint string, request string, page_number int, "
                  "fetched_at timestamp, http_status int, body string"),
    "ticket_versions": (
        "tenant_id string, id string, ticket_number string, summary string, status string, priority string, "
        "company_id string, company_name string, owner_id string, owner_name string, board_name string, "
        "created_date timestamp, closed_date timestamp, budget_hours double, actual_hours double, "
        "last_updated timestamp, last_updated_by string, ingestion_timestamp timestamp, record_hash string, "
        "effective_start_date timestamp, effective_end_date timestamp, is_current boolean, record_version int"),
    "tenant_services": ("tenant_id string, service string, enabled boolean, secret_name string, "
                        "created_at timestamp, updated_at timestamp, company_name string"),
    "sync_marks": "tenant_id string, table_name string, last_updated timestamp, updated_at timestamp",
    "pipeline_jobs": ("job_id string, tenant_id string, table_name string, job_type string, status string, "
                      "records_processed bigint, error_count bigint, created_at timestamp, completed_at timestamp"),
    "chunk_results": ("job_id string, chunk_id string, tenant_id string, service string, table_name string, "
                      "status string, records_processed bigint, processing_time_seconds double, "
                      "files_written array<string>, api_calls bigint, api_errors bigint, started_at timestamp, "
                      "completed_at timestamp"),
    "backfill_jobs": ("job_id string, tenant_id string, service_name string, table_name string, "
                      "start_date timestamp, end_date timestamp, chunk_size_days int, job_status string, "
                      "created_at timestamp"),
    "metric_points": ("name string, value double, unit string, ts timestamp, received_at timestamp, "
                      "dimensions struct<tenant_id:string,table_name:string,stage:string,service:string,"
                      "function_name:string>"),
    "log_events": "log_group string, event_ts timestamp, line string",
}


class Lake:
    """The raw inputs of one source folder, read with declared schemas.

    ``root`` holds one Parquet file or folder per table, named
    ``<table>.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path(table))
