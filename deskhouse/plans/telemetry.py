"""Run-log and telemetry jobs: job and chunk rollups, throughput, logs, metrics, alarms."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskhouse.functions.coerce import utc_hour
from deskhouse.operators.scd import ts_lit
from deskhouse.plans.mappings import TABLE_NAMES
from deskhouse.plans.quality import parsed_logs
from deskhouse.plans.warehouse import DEFAULT_AS_OF
from deskhouse.sources.lake import Lake

# Freshness limits in minutes per table.
FRESHNESS_MINUTES = {"tickets": 15, "time_entries": 15, "companies": 60, "contacts": 60}
HOUR_MICROS = 3_600_000_000


def job_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job: completed records, tenants that completed or not, and the job status."""
    jobs = Lake(spark, source_dir).table("pipeline_jobs").distinct()
    done = F.coalesce(F.col("status") == "completed", F.lit(False))
    per_tenant = jobs.groupBy("job_id", "tenant_id").agg(
        F.sum(F.when(done, F.coalesce(F.col("records_processed"), F.lit(0)))).alias("_rec"),
        F.bool_and(done).alias("_ok"))
    out = per_tenant.groupBy("job_id").agg(
        F.coalesce(F.sum("_rec"), F.lit(0)).cast("bigint").alias("completed_records"),
        F.count_if(F.col("_ok")).cast("bigint").alias("completed_tenants"),
        F.count_if(~F.col("_ok")).cast("bigint").alias("failed_tenants"))
    status = (F.when(F.col("completed_tenants") == 0, "failed")
              .when(F.col("failed_tenants") > 0, "partial_success").otherwise("completed"))
    return out.withColumn("status", status)


def chunk_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job, tenant, service and table: records, completed chunks with files, their files."""
    chunks = Lake(spark, source_dir).table("chunk_results")
    with_files = (F.col("status") == "completed") & (F.coalesce(F.size("files_written"), F.lit(0)) > 0)
    return chunks.groupBy("job_id", "tenant_id", "service", "table_name").agg(
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("records"),
        F.count_if(with_files).cast("bigint").alias("chunks_with_files"),
        F.array_sort(F.flatten(F.collect_list(F.when(with_files, F.col("files_written"))))).alias("files"))


def throughput_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per second, API efficiency and records per call per tenant and table."""
    chunks = Lake(spark, source_dir).table("chunk_results")
    agg = chunks.groupBy("tenant_id", "table_name").agg(
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("processing_time_seconds"), F.lit(0.0)).alias("seconds"),
        F.coalesce(F.sum("api_calls"), F.lit(0)).alias("_calls"), F.coalesce(F.sum("api_errors"), F.lit(0)).alias("_err"))
    return agg.select("tenant_id", "table_name", "records", "seconds",
                      F.when(F.col("seconds") != 0, F.col("records") / F.col("seconds")).alias("records_per_second"),
                      F.when(F.col("_calls") != 0, 100.0 * (F.col("_calls") - F.col("_err")) / F.col("_calls"))
                      .alias("api_efficiency"),
                      F.when(F.col("_calls") != 0, F.col("records") / F.col("_calls")).alias("records_per_call"))


def log_slow_operations(spark: SparkSession, source_dir: str, threshold: float = 300.0, n: int = 100) -> DataFrame:
    """The newest ``n`` logged operations slower than ``threshold`` seconds."""
    logs = parsed_logs(spark, source_dir).filter(F.col("execution_time") > threshold)
    return (logs.orderBy(F.desc("event_ts"), F.asc("request_id"), F.asc("line")).limit(n)
            .select("event_ts", "log_group", "request_id", "operation", "tenant_id", "execution_time"))


def log_error_counts(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    """The top ``n`` error types by tenant from the function logs."""
    logs = parsed_logs(spark, source_dir).filter(F.col("level") == "ERROR")
    return (logs.groupBy("error_type", "tenant_id").agg(F.count(F.lit(1)).alias("errors"))
            .orderBy(F.desc("errors"), F.asc_nulls_last("error_type"), F.asc_nulls_last("tenant_id")).limit(n))


def log_latency_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average, maximum and count of API latency by endpoint and execution time by operation."""
    logs = parsed_logs(spark, source_dir)
    ep = logs.filter(F.col("endpoint").isNotNull() & F.col("latency_ms").isNotNull()) \
        .groupBy(F.col("endpoint").alias("name")).agg(F.avg("latency_ms").alias("avg_value"),
                                                      F.max("latency_ms").alias("max_value"),
                                                      F.count(F.lit(1)).alias("count")) \
        .withColumn("kind", F.lit("endpoint"))
    op = logs.filter(F.col("operation").isNotNull() & F.col("execution_time").isNotNull()) \
        .groupBy(F.col("operation").alias("name")).agg(F.avg("execution_time").alias("avg_value"),
                                                       F.max("execution_time").alias("max_value"),
                                                       F.count(F.lit(1)).alias("count")) \
        .withColumn("kind", F.lit("operation"))
    return ep.unionByName(op).select("kind", "name", "avg_value", "max_value", "count")


REPORT_MEMORY_RE = r"Max Memory Used: (\d+) MB"


def log_memory_by_function(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak and average memory per function from the runtime's report lines."""
    logs = Lake(spark, source_dir).table("log_events")
    reports = logs.filter(F.col("line").startswith("REPORT RequestId:") & F.col("line").rlike(REPORT_MEMORY_RE))
    mem = F.regexp_extract("line", REPORT_MEMORY_RE, 1).cast("bigint")
    return reports.groupBy("log_group").agg(F.count(F.lit(1)).alias("reports"), F.max(mem).alias("max_memory_mb"),
                                            F.avg(mem).alias("avg_memory_mb"))


def freshness_sla(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Minutes since the last successful load of each tenant and table, against its limit."""
    lake = Lake(spark, source_dir)
    tenants = lake.table("tenant_services").select("tenant_id").distinct()
    limits = F.create_map(*[x for t, m in FRESHNESS_MINUTES.items() for x in (F.lit(t), F.lit(m))])
    grid = tenants.select("tenant_id", F.explode(F.array(*[F.lit(t) for t in TABLE_NAMES])).alias("table_name"))
    last = lake.table("pipeline_jobs").filter(F.col("status") == "completed") \
        .groupBy("tenant_id", "table_name").agg(F.max("completed_at").alias("last_success"))
    out = grid.join(last, ["tenant_id", "table_name"], "left")
    micros = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("last_success"))
    out = out.withColumn("_us", micros)
    return out.select("tenant_id", "table_name", "last_success", F.expr("_us div 60000000").alias("minutes"),
                      F.element_at(limits, F.col("table_name")).cast("int").alias("limit_minutes")) \
        .withColumn("breached", F.col("minutes").isNull() | (F.col("minutes") > F.col("limit_minutes")))


def metric_percentiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Hourly p95 and p99 of each metric per tenant from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries across tasks; its rank error is at most 1/accuracy.
    """
    pts = Lake(spark, source_dir).table("metric_points").filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.95, 0.99], accuracy)
    return (pts.groupBy(utc_hour(F.col("ts")).alias("hour"), "name", F.col("dimensions.tenant_id").alias("tenant_id"))
            .agg(F.count(F.lit(1)).alias("points"), q.alias("_q"))
            .select("hour", "name", "tenant_id", "points", F.col("_q")[0].alias("p95_approx"),
                    F.col("_q")[1].alias("p99_approx")))


# Alarms: (name, metric, statistic, dimension, comparison, threshold, N periods, M breaches).
ALARMS = [
    ("stage_score", "DataQualityScore", "avg", "stage", "<", 75.0, 2, 2),
    ("table_score", "DataQualityScore", "avg", "table_name", "<", 80.0, 2, 2),
    ("chunk_errors", "ChunkErrors", "sum", "table_name", ">", 5.0, 2, 2),
    ("throughput", "RecordsPerSecond", "avg", "table_name", "<", 100.0, 3, 2),
    ("data_age", "DataAgeHours", "max", "table_name", ">", 24.0, 1, 1),
]


def sustained_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alarms firing when M of the last N hourly periods breach a threshold.

    Each breaching period is counted toward the N windows that contain it
    (itself and the N-1 periods after it), so the check is one aggregate
    with no window over a series; periods without points never breach.
    """
    pts = Lake(spark, source_dir).table("metric_points").filter(F.col("value").isNotNull())
    parts = []
    for name, metric, stat, dim, op, thr, n, m in ALARMS:
        agg_fn = {"avg": F.avg, "sum": F.sum, "max": F.max}[stat]
        per = (pts.filter((F.col("name") == metric) & F.col(f"dimensions.{dim}").isNotNull())
               .groupBy(F.col(f"dimensions.{dim}").alias("dimension_value"),
                        F.floor(F.unix_micros("ts") / F.lit(HOUR_MICROS)).alias("_p"))
               .agg(agg_fn("value").alias("_v")))
        breach = per.filter(F.col("_v") < thr if op == "<" else F.col("_v") > thr)
        spread = breach.select("dimension_value", F.explode(F.sequence(F.col("_p"), F.col("_p") + F.lit(n - 1)))
                               .alias("_end"))
        fired = spread.groupBy("dimension_value", "_end").agg(F.count(F.lit(1)).alias("_b")).filter(F.col("_b") >= m)
        parts.append(fired.select(F.lit(name).alias("alarm"), "dimension_value",
                                  F.timestamp_micros(F.col("_end") * F.lit(HOUR_MICROS)).alias("period_start")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metric_window_stats(points: DataFrame, minutes: int = 5, lateness_hours: int = 1) -> DataFrame:
    """Tumbling-window statistics of metric points (the batch form of the metric stream).

    A point counts toward window ``[floor(ts), +minutes)`` only if it arrived
    before the window end plus the lateness bound. Percentiles are exact with
    linear interpolation; ``success_rate`` is set on ChunksCompleted rows.
    """
    width = minutes * 60_000_000
    start_us = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(width))
    p = points.filter(F.col("value").isNotNull()).withColumn("_ws", start_us)
    p = p.filter(F.unix_micros("received_at") < F.col("_ws") + F.lit(width) + F.lit(lateness_hours * HOUR_MICROS))
    stats = p.groupBy("_ws", "name", F.col("dimensions.tenant_id").alias("tenant_id"),
                      F.col("dimensions.table_name").alias("table_name")).agg(
        F.count(F.lit(1)).alias("points"), F.sum("value").alias("sum"), F.avg("value").alias("avg"),
        F.percentile("value", F.array(F.lit(0.95), F.lit(0.99))).alias("_q"))
    return with_success_rate(stats.select(F.timestamp_micros("_ws").alias("window_start"), "name", "tenant_id",
                                          "table_name", "points", "sum", "avg", F.col("_q")[0].alias("p95"),
                                          F.col("_q")[1].alias("p99")))


def with_success_rate(stats: DataFrame) -> DataFrame:
    """Add ``success_rate`` = 100·completed/(completed + errors) on ChunksCompleted rows."""
    w = Window.partitionBy("window_start", "tenant_id", "table_name")
    errors = F.max(F.when(F.col("name") == "ChunkErrors", F.col("sum"))).over(w)
    done = F.col("sum")
    denom = done + F.coalesce(errors, F.lit(0.0))
    rate = F.when((F.col("name") == "ChunksCompleted") & (denom != 0), 100.0 * done / denom)
    return stats.withColumn("success_rate", rate)


def metric_windows_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The metric window statistics computed over the whole table at once."""
    return metric_window_stats(Lake(spark, source_dir).table("metric_points"))


# Reference SQL (DuckDB, tables as views of the same names) stating what some jobs return.
JOB_ROLLUP_SQL = """
WITH j AS (SELECT DISTINCT * FROM pipeline_jobs),
     t AS (SELECT job_id, tenant_id,
                  sum(CASE WHEN status = 'completed' THEN coalesce(records_processed, 0) END) AS rec,
                  bool_and(coalesce(status = 'completed', false)) AS ok
           FROM j GROUP BY 1, 2)
SELECT job_id, coalesce(sum(rec), 0) AS completed_records, count(*) FILTER (WHERE ok) AS completed_tenants,
       count(*) FILTER (WHERE NOT ok) AS failed_tenants,
       CASE WHEN count(*) FILTER (WHERE ok) = 0 THEN 'failed'
            WHEN count(*) FILTER (WHERE NOT ok) > 0 THEN 'partial_success' ELSE 'completed' END AS status
FROM t GROUP BY 1
"""

THROUGHPUT_SUMMARY_SQL = """
WITH a AS (SELECT tenant_id, table_name, coalesce(sum(records_processed), 0) AS records,
                  coalesce(sum(processing_time_seconds), 0.0) AS seconds,
                  coalesce(sum(api_calls), 0) AS calls, coalesce(sum(api_errors), 0) AS errors
           FROM chunk_results GROUP BY 1, 2)
SELECT tenant_id, table_name, records, seconds,
       CASE WHEN seconds <> 0 THEN records / seconds END AS records_per_second,
       CASE WHEN calls <> 0 THEN 100.0 * (calls - errors) / calls END AS api_efficiency,
       CASE WHEN calls <> 0 THEN records / calls END AS records_per_call
FROM a
"""

LOG_MEMORY_BY_FUNCTION_SQL = """
WITH r AS (SELECT log_group, CAST(regexp_extract(line, 'Max Memory Used: (\\d+) MB', 1) AS BIGINT) AS mb
           FROM log_events
           WHERE starts_with(line, 'REPORT RequestId:') AND regexp_matches(line, 'Max Memory Used: (\\d+) MB'))
SELECT log_group, count(*) AS reports, max(mb) AS max_memory_mb, avg(mb) AS avg_memory_mb FROM r GROUP BY 1
"""

FRESHNESS_SLA_SQL = """
WITH t AS (SELECT DISTINCT tenant_id FROM tenant_services),
     g AS (SELECT tenant_id, unnest(['companies', 'contacts', 'tickets', 'time_entries']) AS table_name FROM t),
     l AS (SELECT tenant_id, table_name, max(completed_at) AS last_success FROM pipeline_jobs
           WHERE status = 'completed' GROUP BY 1, 2)
SELECT g.tenant_id, g.table_name, l.last_success,
       CAST(trunc(date_diff('microsecond', l.last_success, TIMESTAMPTZ '2025-07-01 00:00:00+00') / 60000000.0) AS BIGINT)
         AS minutes,
       CASE WHEN g.table_name IN ('tickets', 'time_entries') THEN 15 ELSE 60 END AS limit_minutes,
       minutes IS NULL OR minutes > limit_minutes AS breached
FROM g LEFT JOIN l USING (tenant_id, table_name)
"""

CHUNK_ROLLUP_SQL = """
SELECT job_id, tenant_id, service, table_name, coalesce(sum(records_processed), 0) AS records,
       count(*) FILTER (WHERE status = 'completed' AND coalesce(len(files_written), 0) > 0) AS chunks_with_files,
       list_sort(flatten(coalesce(list(files_written) FILTER (WHERE status = 'completed'
                                                             AND coalesce(len(files_written), 0) > 0), []))) AS files
FROM chunk_results GROUP BY 1, 2, 3, 4
"""

LOG_ERROR_COUNTS_SQL = """
WITH l AS (SELECT line FROM log_events WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT line ->> 'error_type' AS error_type, line ->> 'tenant_id' AS tenant_id, count(*) AS errors
FROM l WHERE line ->> 'level' = 'ERROR' GROUP BY 1, 2
ORDER BY errors DESC, error_type ASC NULLS LAST, tenant_id ASC NULLS LAST LIMIT 50
"""

LOG_LATENCY_STATS_SQL = """
WITH l AS (SELECT line FROM log_events WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
     e AS (SELECT 'endpoint' AS kind, line ->> 'endpoint' AS name, CAST(line ->> 'latency_ms' AS DOUBLE) AS v FROM l),
     o AS (SELECT 'operation' AS kind, line ->> 'operation' AS name, CAST(line ->> 'execution_time' AS DOUBLE) AS v
           FROM l)
SELECT kind, name, avg(v) AS avg_value, max(v) AS max_value, count(*) AS count
FROM (SELECT * FROM e UNION ALL SELECT * FROM o) WHERE name IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
"""

LOG_SLOW_OPERATIONS_SQL = """
WITH l AS (SELECT log_group, event_ts, line FROM log_events WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT event_ts, log_group, line ->> 'request_id' AS request_id, line ->> 'operation' AS operation,
       line ->> 'tenant_id' AS tenant_id, CAST(line ->> 'execution_time' AS DOUBLE) AS execution_time
FROM l WHERE CAST(line ->> 'execution_time' AS DOUBLE) > 300
ORDER BY event_ts DESC, request_id ASC NULLS FIRST, line ASC LIMIT 100
"""

SUSTAINED_ALARMS_SQL = """
WITH p AS (SELECT name, value, dimensions, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS h
           FROM metric_points WHERE value IS NOT NULL),
a AS (
  SELECT 'stage_score' AS alarm, dimensions.stage AS dim, h, avg(value) < 75 AS breach, 2 AS n, 2 AS m FROM p
  WHERE name = 'DataQualityScore' AND dimensions.stage IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'table_score', dimensions.table_name, h, avg(value) < 80, 2, 2 FROM p
  WHERE name = 'DataQualityScore' AND dimensions.table_name IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'chunk_errors', dimensions.table_name, h, sum(value) > 5, 2, 2 FROM p
  WHERE name = 'ChunkErrors' AND dimensions.table_name IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'throughput', dimensions.table_name, h, avg(value) < 100, 3, 2 FROM p
  WHERE name = 'RecordsPerSecond' AND dimensions.table_name IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'data_age', dimensions.table_name, h, max(value) > 24, 1, 1 FROM p
  WHERE name = 'DataAgeHours' AND dimensions.table_name IS NOT NULL GROUP BY 2, 3),
s AS (SELECT alarm, dim, h + k AS e, m FROM a, LATERAL (SELECT unnest(range(n)) AS k) WHERE breach)
SELECT alarm, dim AS dimension_value, make_timestamp(e * 3600000000) AS period_start
FROM s GROUP BY alarm, dim, e HAVING count(*) >= max(m)
"""

METRIC_WINDOWS_SQL = """
WITH p AS (SELECT *, epoch_us(ts) - epoch_us(ts) % 300000000 AS ws FROM metric_points WHERE value IS NOT NULL),
f AS (SELECT * FROM p WHERE epoch_us(received_at) < ws + 300000000 + 3600000000),
s AS (SELECT ws, name, dimensions.tenant_id AS tenant_id, dimensions.table_name AS table_name, count(*) AS points,
             sum(value) AS sum, avg(value) AS avg, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
      FROM f GROUP BY ALL),
e AS (SELECT *, max(sum) FILTER (WHERE name = 'ChunkErrors') OVER (PARTITION BY ws, tenant_id, table_name) AS err
      FROM s)
SELECT make_timestamp(ws) AS window_start, name, tenant_id, table_name, points, sum, avg, p95, p99,
       CASE WHEN name = 'ChunksCompleted' AND sum + coalesce(err, 0) <> 0
            THEN 100 * sum / (sum + coalesce(err, 0)) END AS success_rate
FROM e
"""
