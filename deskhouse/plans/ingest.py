"""Ingest jobs: landing, routing, canonical tables, loads, conversions and scans.

Each job takes ``(spark, source_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that publish data (landing, canonical sink) write to a
fresh folder under the session's checkpoint root unless given a path.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskhouse.functions import coerce as C
from deskhouse.functions.json_values import get_key
from deskhouse.operators import schema as schema_ops
from deskhouse.operators.analytics import first_n_per_group
from deskhouse.operators.scd import ts_lit
from deskhouse.operators.window_counts import count_in_windows
from deskhouse.plans.mappings import LANDED_TABLES, SPECS, TABLE_NAMES
from deskhouse.plans.warehouse import DEFAULT_AS_OF, Warehouse, write_canonical
from deskhouse.session import new_workspace
from deskhouse.sources import pages as P
from deskhouse.sources.lake import Lake

_LANDING_COLUMNS = ["tenant_id", "service", "endpoint", "batch_id", "landed_at", "source_file", "page_number"]


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.shared(spark, source_dir)


# Landing and routing ----------------------------------------------------------

def land_api_pages(spark: SparkSession, source_dir: str, raw_root: str | None = None) -> DataFrame:
    """Unwrap every successful page into records and land them in the raw layer.

    The raw layer is partitioned by tenant, service and table with a new
    file every 25 pages; the landed records are read back and returned.
    """
    root = raw_root or new_workspace(spark, "raw")
    records = P.landed_records(Lake(spark, source_dir).table("api_pages"))
    P.write_raw_layer(records, root)
    landed = spark.read.schema(
        "endpoint string, canonical_table string, fetched_at timestamp, page_number int, position int, "
        "record string, tenant_id string, service string, table string, page_block int").parquet(root)
    return landed.select("tenant_id", "service", "endpoint", "canonical_table", "fetched_at", "page_number",
                         "position", "record")


def route_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed ``(service, endpoint)`` with its canonical table and data class."""
    return P.route_endpoints(Lake(spark, source_dir).table("api_pages"))


def enabled_tenant_rows(spark: SparkSession, source_dir: str, tenant: str | None = None) -> DataFrame:
    """Pages of tenant and service pairs that are enabled (or of one named tenant)."""
    lake = Lake(spark, source_dir)
    pages = lake.table("api_pages")
    if tenant is not None:
        kept = pages.filter(F.col("tenant_id") == tenant)
    else:
        enabled = lake.table("tenant_services").filter(F.coalesce(F.col("enabled"), F.lit(False))) \
            .select("tenant_id", "service").distinct()
        kept = pages.join(enabled, ["tenant_id", "service"], "left_semi")
    return kept.select("tenant_id", "service", "endpoint", "page_number", "fetched_at")


def record_limit(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """At most ``n`` landed records per tenant and endpoint, in source order, with their rank.

    Source order is fetch time, then page number, then position in the page.
    The ``rank <= n`` filter over a per-group row number lets Spark cut each
    group to ``n`` rows before the shuffle.
    """
    records = _wh(spark, source_dir).page_records()
    order = [F.col("fetched_at"), F.col("page_number"), F.col("position")]
    return first_n_per_group(records, ["tenant_id", "endpoint"], order, n) \
        .select("tenant_id", "endpoint", "rank", "fetched_at", "page_number", "position")


# Canonical tables ---------------------------------------------------------------

def _canonical(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    spec = SPECS[table]
    return _wh(spark, source_dir).canonical(table).select(*[c for c, _ in spec.canonical_columns])


def canonical_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw companies record of all services, typed, gated and hashed."""
    return _canonical(spark, source_dir, "companies")


def canonical_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw contacts record of all services, typed, gated and hashed."""
    return _canonical(spark, source_dir, "contacts")


def canonical_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw ticket record of all mapped services, typed, gated and hashed."""
    return _canonical(spark, source_dir, "tickets")


def canonical_time_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw time entry record of all services, typed, gated and hashed."""
    return _canonical(spark, source_dir, "time_entries")


def publish_canonical(spark: SparkSession, source_dir: str, table: str, root: str) -> DataFrame:
    """Write ``table``'s canonical rows under ``root`` partitioned by tenant and batch,
    and its quarantine beside them; returns the rows written per tenant."""
    wh = _wh(spark, source_dir)
    write_canonical(wh.canonical(table), f"{root}/{table}", by_batch=True)
    wh.quarantine(table).write.mode("overwrite").partitionBy("tenant_id").parquet(f"{root}/{table}_quarantine")
    return spark.read.parquet(f"{root}/{table}").groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"))


def required_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine of all four tables: mapped rows lacking a required field."""
    wh = _wh(spark, source_dir)
    parts = [wh.quarantine(t).select(F.lit(t).alias("table_name"), "tenant_id", "source_system", "source_table",
                                     "id", "missing") for t in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """The content hash of every canonical ticket row."""
    return _wh(spark, source_dir).canonical("tickets").select("tenant_id", "id", "last_updated", "record_hash")


# Serving loads -----------------------------------------------------------------

def _serving(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return _wh(spark, source_dir).serving(table)


def load_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type 1 companies table: newest version per tenant and id."""
    return _serving(spark, source_dir, "companies")


def load_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type 1 contacts table: newest version per tenant and id."""
    return _serving(spark, source_dir, "contacts")


def load_time_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type 1 time entries table: newest version per tenant and id."""
    return _serving(spark, source_dir, "time_entries")


def load_tickets_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type 2 tickets table: adjoining intervals, one current version per ticket."""
    return _serving(spark, source_dir, "tickets")


def load_report(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Loaded rows and distinct keys of a serving table per tenant."""
    wh = _wh(spark, source_dir)
    serving = wh.serving(table)
    return serving.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("loaded"),
                                            F.count_distinct("id").alias("keys"))


# Conversions -------------------------------------------------------------------

_TICKET_DATE_FIELDS = [("dateEntered", "dateEntered"), ("requiredDate", "requiredDate"),
                       ("closedDate", "closedDate"), ("_info.lastUpdated", "`_info`.lastUpdated")]


def _ticket_date_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Lake(spark, source_dir).table("cw_ticket_records")
    entries = F.array(*[F.struct(F.lit(name).alias("field"), F.expr(sql).alias("raw"))
                        for name, sql in _TICKET_DATE_FIELDS])
    return raw.select("tenant_id", "id", F.explode(entries).alias("e")).select("tenant_id", "id", "e.field", "e.raw")


def coerce_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket date text converted to dates by the loader's rules, with failures flagged."""
    rows = _ticket_date_texts(spark, source_dir).withColumn("_t", F.expr(C.trim_sql("raw")))
    rows = rows.withColumn("_lead", F.expr(C.leading_date_sql("_t")))
    rows = rows.withColumn("value", C.coerce_date("_t", trimmed=True, lead="_lead"))
    return rows.select("tenant_id", "id", "field", "raw", "value",
                       C.conversion_failed("raw", "value").alias("failed"))


def coerce_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket date text converted to UTC timestamps, with failures flagged."""
    rows = _ticket_date_texts(spark, source_dir).withColumn("_t", F.expr(C.trim_sql("raw")))
    rows = rows.withColumn("value", C.coerce_timestamp("_t", trimmed=True))
    return rows.select("tenant_id", "id", "field", "raw", "value",
                       C.conversion_failed("raw", "value").alias("failed"))


def normalize_datetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket update times rewritten to ISO text ending in Z; unknown text kept."""
    raw = Lake(spark, source_dir).table("cw_ticket_records")
    return raw.select("tenant_id", "id", F.col("_info.lastUpdated").alias("raw")) \
        .select("tenant_id", "id", "raw", C.normalize_datetime("raw").alias("normalized"))


def _page_values(spark: SparkSession, source_dir: str, fields: list[tuple[str, str]]) -> DataFrame:
    """``(tenant_id, endpoint, field, raw)`` for each record of the given endpoints and field."""
    records = _wh(spark, source_dir).page_records()
    endpoints = sorted({e for e, _ in fields})
    rows = records.filter(F.col("endpoint").isin(endpoints))
    entries = F.array(*[F.when(F.col("endpoint") == e, F.struct(F.lit(f).alias("field"),
                                                                  get_key(F.col("record_map"), f).alias("raw")))
                        for e, f in fields])
    return (rows.select("tenant_id", "endpoint", F.explode(F.array_compact(entries)).alias("e"))
            .select("tenant_id", "endpoint", "e.field", "e.raw"))


def coerce_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric raw values as doubles, employee counts also as integers through a float."""
    fields = [("core_company", "employees"), ("Account", "NumberOfEmployees"), ("Account", "AnnualRevenue"),
              ("time_card", "duration")]
    rows = _page_values(spark, source_dir, fields)
    integer = F.col("field").isin("employees", "NumberOfEmployees")
    return rows.select("tenant_id", "endpoint", "field", "raw", C.coerce_double("raw").alias("as_double"),
                       F.when(integer, C.coerce_bigint("raw")).alias("as_bigint"),
                       C.number_failed("raw").alias("failed"))


def coerce_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag values as booleans by the loader's words; unknown words are failures."""
    pages = _page_values(spark, source_dir, [("company/contacts", "inactiveFlag"), ("sys_user", "active")]) \
        .select(F.lit("contacts").alias("table_name"), "tenant_id", "field", "raw")
    tickets = Lake(spark, source_dir).table("cw_ticket_records").select(
        F.lit("tickets").alias("table_name"), "tenant_id", F.lit("approved").alias("field"),
        F.col("approved").cast("string").alias("raw"))
    rows = pages.unionByName(tickets)
    return rows.select("table_name", "tenant_id", "field", "raw", C.coerce_flag("raw").alias("value"),
                       C.flag_failed("raw").alias("failed"))


# Raw layer scans ----------------------------------------------------------------

def _landed_union(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake(spark, source_dir)
    parts = [lake.table(raw).select(F.lit(table).alias("table_name"), *_LANDING_COLUMNS, "id",
                                    F.col("_info.lastUpdated").alias("last_updated_text"))
             for table, raw in LANDED_TABLES.items()]
    return parts[0].unionByName(parts[1])


def lake_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table and tenant: files, newest file, rows and last landing time."""
    rows = _landed_union(spark, source_dir)
    return rows.groupBy("table_name", "tenant_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.max_by("source_file", F.struct("landed_at", "source_file")).alias("newest_file"),
        F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("last_landed"))


def raw_scan_recent(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    hours: int = 72) -> DataFrame:
    """Raw rows landed strictly within the ``hours`` before ``as_of`` (filter pushed to the scan)."""
    start = as_of - timedelta(hours=hours)
    rows = _landed_union(spark, source_dir).filter((F.col("landed_at") > ts_lit(start))
                                                   & (F.col("landed_at") < ts_lit(as_of)))
    return rows.select("tenant_id", "table_name", "source_file", "id", "last_updated_text")


def latest_batch_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each tenant's newest landed batch of each raw table."""
    rows = _landed_union(spark, source_dir)
    newest = rows.groupBy("table_name", "tenant_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["table_name", "tenant_id", "batch_id"], "left_semi") \
        .select("tenant_id", "table_name", "batch_id", "source_file", "id")


def flatten_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested raw ticket records flattened to one column per leaf."""
    return schema_ops.flatten(Lake(spark, source_dir).table("cw_ticket_records"))


def schema_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The batch in which each field appeared in, or vanished from, a source's page records.

    The field list of every batch is kept under ``root``. Lists kept there by
    earlier runs take part, so new batches are compared with those before them.
    """
    root = root or new_workspace(spark, "batch-fields")
    fields = schema_ops.batch_fields(_wh(spark, source_dir).page_records())
    fields.write.mode("append").parquet(root)
    return schema_ops.field_changes(spark.read.schema(fields.schema).parquet(root))


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw fields the mapping lacks (added) and mapped fields never present (missing)."""
    wh = _wh(spark, source_dir)
    page_keys = (wh.page_records().select("tenant_id", "endpoint", F.explode(F.map_entries("record_map")).alias("kv"))
                 .select("tenant_id", "endpoint", F.col("kv.key").alias("field")))
    raw = wh.lake.table(LANDED_TABLES["tickets"])
    record_cols = [c for c in raw.columns if c not in _LANDING_COLUMNS]
    counts = raw.groupBy("tenant_id", "endpoint").agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in record_cols])
    stacked = counts.select("tenant_id", "endpoint", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").alias("n")) for c in record_cols])).alias("e"))
    present = page_keys.unionByName(
        stacked.filter(F.col("e.n") > 0).select("tenant_id", "endpoint", F.col("e.field").alias("field")))
    mapping = None
    for t in TABLE_NAMES:
        keys = schema_ops.mapping_keys(spark, SPECS[t])
        mapping = keys if mapping is None else mapping.unionByName(keys)
    return schema_ops.drift(present, mapping.distinct())


def schema_evolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """The existing ticket table rewritten to the current mapping's columns."""
    return schema_ops.evolve(Lake(spark, source_dir).table("ticket_versions"), SPECS["tickets"])


# Reconciliation, incremental and backfill --------------------------------------------

def stage_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of raw, canonical and serving layers per table, with a score and verdict."""
    wh = _wh(spark, source_dir)
    raw_pages = wh.page_records().filter(F.col("canonical_table").isin(TABLE_NAMES)) \
        .groupBy(F.col("canonical_table").alias("table_name")).agg(F.count(F.lit(1)).alias("n"))
    raw_parts = [raw_pages] + [wh.lake.table(raw).agg(F.count(F.lit(1)).alias("n"))
                               .withColumn("table_name", F.lit(t)) for t, raw in LANDED_TABLES.items()]
    raw = raw_parts[0]
    for p in raw_parts[1:]:
        raw = raw.unionByName(p)
    raw = raw.groupBy("table_name").agg(F.sum("n").alias("raw"))
    canon = None
    serve = None
    for t in TABLE_NAMES:
        c = wh.canonical(t).agg(F.count(F.lit(1)).alias("canonical")).withColumn("table_name", F.lit(t))
        s = wh.serving(t).agg(F.count(F.lit(1)).alias("serving")).withColumn("table_name", F.lit(t))
        canon = c if canon is None else canon.unionByName(c)
        serve = s if serve is None else serve.unionByName(s)
    names = spark.createDataFrame([(t,) for t in TABLE_NAMES], "table_name string")
    out = names.join(raw, "table_name", "left").join(canon, "table_name", "left").join(serve, "table_name", "left")
    out = out.select("table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("raw", "canonical", "serving")])
    ratio = F.least(F.when(F.col("raw") > 0, F.col("canonical") / F.col("raw")).otherwise(F.lit(0.0)),
                    F.when(F.col("canonical") > 0, F.col("serving") / F.col("canonical")).otherwise(F.lit(0.0)))
    score = F.when(F.col("raw") == 0, F.when((F.col("canonical") == 0) & (F.col("serving") == 0), F.lit(1.0))
                   .otherwise(F.lit(0.0))).otherwise(ratio)
    scored = out.withColumn("score", score.cast("double"))
    # Four rows: the run verdict is their mean score, repeated on each row.
    return scored.withColumn("passed", F.avg("score").over(Window.partitionBy()) > 0.95)


def incremental_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each tenant and table must load since its high-water mark, and the new marks.

    A missing or null mark means a full load; otherwise rows with
    ``last_updated >= mark`` are selected, and the replay dedup of the load
    absorbs the overlap at the mark. This job only reports;
    ``loads.load_increment`` loads the rows and stores the marks.
    """
    wh = _wh(spark, source_dir)
    marks = wh.lake.table("sync_marks").select("tenant_id", "table_name", F.col("last_updated").alias("mark")) \
        .distinct()
    parts = []
    for t in TABLE_NAMES:
        rows = wh.canonical(t).select("tenant_id", "last_updated").withColumn("table_name", F.lit(t))
        parts.append(rows)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    joined = rows.join(marks, ["tenant_id", "table_name"], "left")
    full = F.col("mark").isNull()
    selected = full | (F.col("last_updated") >= F.col("mark"))
    return joined.groupBy("tenant_id", "table_name").agg(
        F.bool_and(full).alias("full_load"),
        F.count_if(F.coalesce(selected, F.lit(False))).cast("bigint").alias("selected"),
        F.coalesce(F.max(F.when(selected, F.col("last_updated"))), F.max("mark")).alias("new_mark"))


def backfill_windows(jobs: DataFrame) -> DataFrame:
    """Adjoining date windows of each valid backfill request, the last clipped at its end."""
    size = F.coalesce(F.col("chunk_size_days"), F.lit(30))
    valid = jobs.filter((F.col("start_date") < F.col("end_date")) & (size > 0)).withColumn("_size", size)
    span = F.unix_micros(F.col("end_date")) - F.unix_micros(F.col("start_date"))
    n = F.ceil(span / (F.col("_size") * F.lit(86_400_000_000))).cast("int")
    win = valid.withColumn("window_index", F.explode(F.sequence(F.lit(0), n - 1)))
    day = F.lit(86_400_000_000)
    start = F.timestamp_micros(F.unix_micros("start_date") + F.col("window_index") * F.col("_size") * day)
    end = F.least(F.timestamp_micros(F.unix_micros("start_date") + (F.col("window_index") + 1) * F.col("_size") * day),
                  F.col("end_date"))
    return win.select("job_id", "tenant_id", "service_name", "table_name", "start_date", "end_date", "_size",
                      F.col("window_index").cast("int"), start.alias("window_start"), end.alias("window_end"))


def backfill_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """True record counts per window of each ticket and time backfill request.

    Windows of many requests may cover the same rows, so all are counted
    together; empty windows are kept.
    """
    lake = Lake(spark, source_dir)
    jobs = lake.table("backfill_jobs").filter((F.col("service_name") == "connectwise")
                                             & F.col("table_name").isin("tickets", "time_entries"))
    windows = backfill_windows(jobs)
    raw = _landed_union(spark, source_dir).select(
        "table_name", "tenant_id", "id", C.coerce_timestamp("last_updated_text").alias("at"))
    group = ["tenant_id", "table_name"]
    counts = count_in_windows(raw, windows, group)
    out = windows.join(counts, [*group, "window_start", "window_end"], "left")
    return out.select("job_id", "window_index", "window_start", "window_end",
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"))


def backfill_gaps(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Enabled tenant services with no backfill pending or in progress."""
    lake = Lake(spark, source_dir)
    enabled = lake.table("tenant_services").filter(F.coalesce(F.col("enabled"), F.lit(False)))
    flight = lake.table("backfill_jobs").filter(F.col("job_status").isin("pending", "in_progress")) \
        .select("tenant_id", F.col("service_name").alias("service"))
    gaps = enabled.join(flight, ["tenant_id", "service"], "left_anti")
    recent = (F.col("created_at") >= ts_lit(as_of - timedelta(hours=24))) & (F.col("created_at") < ts_lit(as_of))
    return gaps.groupBy("tenant_id", "service").agg(F.bool_or(recent).alias("recent"))


def full_ingest_run(spark: SparkSession, source_dir: str, run_root: str | None = None) -> DataFrame:
    """Run the whole ingest for enabled tenant services and return its job records.

    Pages are landed in the raw layer, every entity is mapped into the
    canonical layer (with its quarantine) and loaded into its serving
    table, all under ``run_root``. The result has one job record per tenant
    and table, in the shape of the job log: records loaded into serving,
    quarantined rows as errors, and the run's start and end.
    """
    root = run_root or new_workspace(spark, "ingest-run")
    started = datetime.now().astimezone()
    wh = Warehouse(spark, source_dir, workspace=root, run_time=started, enabled_only=True)
    wh.build()
    P.write_raw_layer(wh.page_records().select("tenant_id", "service", "endpoint", "canonical_table", "fetched_at",
                                               "page_number", "position", "record"), f"{root}/raw")
    parts = []
    for t in TABLE_NAMES:
        served = wh.serving(t).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("records_processed"))
        failed = wh.quarantine(t).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("error_count"))
        parts.append(served.join(failed, "tenant_id", "full").withColumn("table_name", F.lit(t)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    finished = datetime.now().astimezone()
    return out.select(F.expr("uuid()").alias("job_id"), "tenant_id", "table_name", F.lit("regular").alias("job_type"),
                      F.lit("completed").alias("status"),
                      F.coalesce("records_processed", F.lit(0)).cast("bigint").alias("records_processed"),
                      F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"),
                      ts_lit(started).alias("created_at"), ts_lit(finished).alias("completed_at"))


# Reference SQL (DuckDB, tables as views of the same names) stating what some jobs return.
LAKE_MANIFEST_SQL = """
WITH r AS (SELECT 'tickets' AS table_name, tenant_id, source_file, landed_at FROM cw_ticket_records
           UNION ALL SELECT 'time_entries', tenant_id, source_file, landed_at FROM cw_time_records)
SELECT table_name, tenant_id, count(DISTINCT source_file) AS files,
       arg_max(source_file, (landed_at, source_file)) AS newest_file, count(*) AS rows, max(landed_at) AS last_landed
FROM r GROUP BY 1, 2
"""

LATEST_BATCH_SCAN_SQL = """
WITH r AS (SELECT 'tickets' AS table_name, tenant_id, batch_id, source_file, id FROM cw_ticket_records
           UNION ALL SELECT 'time_entries', tenant_id, batch_id, source_file, id FROM cw_time_records)
SELECT tenant_id, table_name, batch_id, source_file, id FROM r
WHERE (table_name, tenant_id, batch_id) IN (SELECT table_name, tenant_id, max(batch_id) FROM r GROUP BY 1, 2)
"""

RAW_SCAN_RECENT_SQL = """
WITH r AS (SELECT tenant_id, 'tickets' AS table_name, source_file, id, _info.lastUpdated AS last_updated_text,
                  landed_at FROM cw_ticket_records
           UNION ALL SELECT tenant_id, 'time_entries', source_file, id, _info.lastUpdated, landed_at FROM cw_time_records)
SELECT tenant_id, table_name, source_file, id, last_updated_text FROM r
WHERE landed_at > TIMESTAMPTZ '2025-06-28 00:00:00+00' AND landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

ENABLED_TENANT_ROWS_SQL = """
SELECT p.tenant_id, p.service, p.endpoint, p.page_number, p.fetched_at FROM api_pages p
WHERE EXISTS (SELECT 1 FROM tenant_services s WHERE s.tenant_id = p.tenant_id AND s.service = p.service
              AND s.enabled)
"""

BACKFILL_GAPS_SQL = """
SELECT tenant_id, service,
       bool_or(created_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
         AS recent
FROM tenant_services s
WHERE enabled AND NOT EXISTS (SELECT 1 FROM backfill_jobs b WHERE b.tenant_id = s.tenant_id
                              AND b.service_name = s.service AND b.job_status IN ('pending', 'in_progress'))
GROUP BY 1, 2
"""


ROUTE_ENDPOINTS_SQL = """
WITH p AS (SELECT DISTINCT service, endpoint FROM api_pages),
     r AS (SELECT *, CASE WHEN endpoint IN ('company/companies', 'core_company', 'Account') THEN 'companies'
                          WHEN endpoint IN ('company/contacts', 'sys_user', 'user', 'Contact') THEN 'contacts'
                          WHEN endpoint IN ('service/tickets', 'incident', 'Case') THEN 'tickets'
                          WHEN endpoint IN ('time/entries', 'time_card') THEN 'time_entries'
                          ELSE endpoint END AS canonical_table FROM p)
SELECT service, endpoint, canonical_table,
       CASE WHEN canonical_table IN ('companies', 'contacts') THEN 'master'
            WHEN canonical_table IN ('tickets', 'time_entries') THEN 'transactional' END AS data_class
FROM r
"""


def _duck_timestamp(s: str) -> str:
    """DuckDB expression parsing trimmed raw text ``s`` by the same rules as ``coerce_timestamp``."""
    year = r"(19\d{2}|20\d{2}|2100)"
    return rf"""CASE
    WHEN {s} IS NULL OR {s} = '' OR lower({s}) IN ('nan', 'none', 'null', 'na') OR {s} = '0000-00-00' THEN NULL
    WHEN regexp_full_match({s}, '[0-9]{{1,18}}') THEN CASE
         WHEN TRY_CAST({s} AS BIGINT) BETWEEN 1000000000 AND 2147483647 THEN to_timestamp(TRY_CAST({s} AS BIGINT))
         WHEN TRY_CAST({s} AS BIGINT) BETWEEN 1000000000000 AND 2147483647000
           THEN make_timestamptz(TRY_CAST({s} AS BIGINT) * 1000) END
    WHEN regexp_full_match({s}, '{year}-\d{{2}}-\d{{2}}([T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?\s*(Z|[+-]\d{{2}}(:?\d{{2}})?)?)?')
      THEN TRY_CAST({s} AS TIMESTAMPTZ)
    WHEN regexp_full_match({s}, '\d{{1,2}}/\d{{1,2}}/{year}[ T]\d{{1,2}}:\d{{1,2}}:\d{{1,2}}')
      THEN coalesce(try_strptime({s}, '%m/%d/%Y %H:%M:%S'), try_strptime({s}, '%d/%m/%Y %H:%M:%S'))
    WHEN regexp_full_match({s}, '\d{{1,2}}/\d{{1,2}}/{year}')
      THEN coalesce(try_strptime({s}, '%m/%d/%Y'), try_strptime({s}, '%d/%m/%Y'))
    END"""


_DUCK_TRIM = "trim({}, E' \\t\\n\\r\\x0b\\x0c')"

COERCE_TIMESTAMPS_SQL = f"""
WITH v AS (
  SELECT tenant_id, id, unnest(['dateEntered', 'requiredDate', 'closedDate', '_info.lastUpdated']) AS field,
         unnest([dateEntered, requiredDate, closedDate, _info.lastUpdated]) AS raw
  FROM cw_ticket_records),
t AS (SELECT *, {_DUCK_TRIM.format('raw')} AS s FROM v),
p AS (SELECT *, {_duck_timestamp('s')} AS value FROM t)
SELECT tenant_id, id, field, raw, value,
       raw IS NOT NULL AND NOT (s = '' OR lower(s) IN ('nan', 'none', 'null', 'na') OR s = '0000-00-00')
         AND value IS NULL AS failed
FROM p
"""

BACKFILL_RUN_SQL = f"""
WITH j AS (SELECT job_id, tenant_id, table_name, start_date, end_date, coalesce(chunk_size_days, 30) AS size
           FROM backfill_jobs
           WHERE service_name = 'connectwise' AND table_name IN ('tickets', 'time_entries')
             AND start_date < end_date AND coalesce(chunk_size_days, 30) > 0),
n AS (SELECT *, CAST(ceil((epoch_us(end_date) - epoch_us(start_date)) / (size * 86400000000.0)) AS BIGINT) AS windows
      FROM j),
w AS (SELECT job_id, tenant_id, table_name, CAST(k AS INTEGER) AS window_index,
             make_timestamptz(epoch_us(start_date) + k * size * 86400000000) AS window_start,
             least(make_timestamptz(epoch_us(start_date) + (k + 1) * size * 86400000000), end_date) AS window_end
      FROM n, LATERAL (SELECT unnest(range(windows)) AS k)),
raw AS (SELECT 'tickets' AS table_name, tenant_id, id, {_DUCK_TRIM.format('_info.lastUpdated')} AS s
        FROM cw_ticket_records
        UNION ALL SELECT 'time_entries', tenant_id, id, {_DUCK_TRIM.format('_info.lastUpdated')} FROM cw_time_records),
r AS (SELECT table_name, tenant_id, id, {_duck_timestamp('s')} AS ts FROM raw)
SELECT w.job_id, w.window_index, w.window_start, w.window_end, count(r.id) AS records,
       count(DISTINCT r.id) AS distinct_ids
FROM w LEFT JOIN r ON r.tenant_id = w.tenant_id AND r.table_name = w.table_name
                  AND r.ts >= w.window_start AND r.ts < w.window_end
GROUP BY ALL
"""


def _duck_date(s: str) -> str:
    """DuckDB expression parsing trimmed raw text ``s`` by the same rules as ``coerce_date``."""
    year = r"(19\d{2}|20\d{2}|2100)"
    lead_re = r"(\S+?)[ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?|[AaPp][Mm])?"
    lead = f"CASE WHEN regexp_full_match({s}, '{lead_re}') THEN regexp_extract({s}, '^{lead_re}$', 1) ELSE {s} END"
    return rf"""CASE
    WHEN {s} IS NULL OR {s} = '' OR lower({s}) IN ('nan', 'none', 'null', 'na') OR {s} = '0000-00-00' THEN NULL
    WHEN regexp_full_match({s}, '[0-9]{{1,18}}') THEN CAST(CASE
         WHEN TRY_CAST({s} AS BIGINT) BETWEEN 1000000000 AND 2147483647 THEN to_timestamp(TRY_CAST({s} AS BIGINT))
         WHEN TRY_CAST({s} AS BIGINT) BETWEEN 1000000000000 AND 2147483647000
           THEN make_timestamptz(TRY_CAST({s} AS BIGINT) * 1000) END AS DATE)
    WHEN regexp_full_match({s}, '{year}-\d{{2}}-\d{{2}}') THEN TRY_CAST({s} AS DATE)
    WHEN regexp_full_match({lead}, '\d{{1,2}}/\d{{1,2}}/{year}')
      THEN CAST(coalesce(try_strptime({lead}, '%m/%d/%Y'), try_strptime({lead}, '%d/%m/%Y')) AS DATE)
    WHEN regexp_full_match({s}, '{year}-\d{{2}}-\d{{2}}([T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?\s*(Z|[+-]\d{{2}}(:?\d{{2}})?)?)?')
      THEN CAST(TRY_CAST({s} AS TIMESTAMPTZ) AS DATE)
    WHEN regexp_full_match({lead}, '{year}/\d{{1,2}}/\d{{1,2}}') THEN CAST(try_strptime({lead}, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match({lead}, '\d{{1,2}}-\d{{1,2}}-{year}') THEN CAST(try_strptime({lead}, '%d-%m-%Y') AS DATE)
    END"""


COERCE_DATES_SQL = f"""
WITH v AS (
  SELECT tenant_id, id, unnest(['dateEntered', 'requiredDate', 'closedDate', '_info.lastUpdated']) AS field,
         unnest([dateEntered, requiredDate, closedDate, _info.lastUpdated]) AS raw
  FROM cw_ticket_records),
t AS (SELECT *, {_DUCK_TRIM.format('raw')} AS s FROM v),
p AS (SELECT *, {_duck_date('s')} AS value FROM t)
SELECT tenant_id, id, field, raw, value,
       raw IS NOT NULL AND NOT (s = '' OR lower(s) IN ('nan', 'none', 'null', 'na') OR s = '0000-00-00')
         AND value IS NULL AS failed
FROM p
"""

NORMALIZE_DATETIMES_SQL = r"""
WITH v AS (SELECT tenant_id, id, _info.lastUpdated AS raw FROM cw_ticket_records),
p AS (SELECT *, CASE
    WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
      OR regexp_full_match(raw, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
      OR regexp_full_match(raw, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(raw AS TIMESTAMPTZ)
    WHEN regexp_full_match(raw, '\d{1,2}/\d{1,2}/\d{4}[ T]\d{1,2}:\d{1,2}:\d{1,2}')
      THEN try_strptime(raw, '%m/%d/%Y %H:%M:%S') END AS ts FROM v)
SELECT tenant_id, id, raw,
       CASE WHEN raw IS NULL OR raw = '' THEN NULL
            WHEN ts IS NOT NULL THEN strftime(ts, '%Y-%m-%dT%H:%M:%SZ') ELSE raw END AS normalized
FROM p
"""


FLATTEN_RECORDS_SQL = """
SELECT tenant_id, id, status.name AS status__name, company.id AS company__id, company.name AS company__name,
       owner.identifier AS owner__identifier, contact.id AS contact__id, _info.lastUpdated AS _info__lastUpdated,
       actualHours
FROM cw_ticket_records
"""

_DUCK_TYPES = {"string": "VARCHAR", "timestamp": "TIMESTAMPTZ", "double": "DOUBLE", "boolean": "BOOLEAN",
               "int": "INTEGER", "bigint": "BIGINT"}


def _schema_evolve_sql() -> str:
    from deskhouse.plans.mappings import SCD2_COLUMNS
    from deskhouse.sources.lake import SCHEMAS
    existing = [part.strip().split(" ")[0] for part in SCHEMAS["ticket_versions"].split(",")]
    spec = SPECS["tickets"]
    cols = [c for c in spec.canonical_columns] + SCD2_COLUMNS
    select = [c if c in existing else f"CAST(NULL AS {_DUCK_TYPES[t]}) AS {c}" for c, t in cols]
    return "SELECT " + ", ".join(select) + " FROM ticket_versions"


SCHEMA_EVOLVE_SQL = _schema_evolve_sql()
