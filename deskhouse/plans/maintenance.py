"""Maintenance and profiling jobs over an existing type 2 ticket table.

The input is the ticket history as earlier loads left it (``ticket_versions``
in a source folder). Every job reads it once with a declared schema; the
repairs never change a row that is not an issue, so they are idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.operators import dedup, profile, scd
from deskhouse.plans.warehouse import DEFAULT_AS_OF
from deskhouse.session import new_workspace
from deskhouse.sources.lake import Lake

# Columns whose change makes a new version when history is rebuilt from the table itself.
HISTORY_TRACKED = ["status", "priority", "summary", "company_id", "owner_id", "board_name", "closed_date",
                   "budget_hours", "actual_hours"]


def _versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Lake(spark, source_dir).table("ticket_versions")


def replay_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per ticket version: newest ingestion, then greatest hash."""
    return dedup.replay_dedup(_versions(spark, source_dir))


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of each ticket key."""
    return dedup.latest_per_key(_versions(spark, source_dir))


def scd2_history(spark: SparkSession, source_dir: str, pieces: int | None = None) -> DataFrame:
    """Rebuild adjoining intervals from the table as a change log, ignoring its SCD columns."""
    versions = _versions(spark, source_dir)
    cols = versions.columns
    rows = dedup.replay_dedup(versions).drop("effective_start_date", "effective_end_date", "is_current",
                                             "record_version")
    return scd.version_history(rows, HISTORY_TRACKED, pieces=pieces).select(*cols)


def scd2_validate(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Integrity counts and verdict of the type 2 table."""
    return scd.validate(_versions(spark, source_dir), as_of)


def scd2_fix_orphans(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Close closed versions that have no end."""
    return scd.fix_orphans(_versions(spark, source_dir), as_of)


def scd2_fix_overlaps(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leave exactly one current version per key."""
    return scd.fix_overlaps(_versions(spark, source_dir), as_of)


def scd2_retention(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   months: int = scd.RETENTION_MONTHS) -> DataFrame:
    """Rows left after purging closed versions that ended before the retention cut."""
    return scd.purge_expired(_versions(spark, source_dir), as_of, months)


def scd2_retention_report(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          months: int = scd.RETENTION_MONTHS) -> DataFrame:
    """How many rows the retention purge deletes, and the cut it applies."""
    versions = _versions(spark, source_dir)
    cut = scd.ts_lit(scd.retention_cut(as_of, months))
    expired = ~F.col("is_current") & (F.col("effective_end_date") < cut)
    return versions.agg(F.count_if(F.coalesce(expired, F.lit(False))).alias("deleted")) \
        .withColumn("cut", cut)


def scd_maintenance(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    months: int = scd.RETENTION_MONTHS, output_dir: str | None = None) -> DataFrame:
    """Validate, repair and purge the table in one pass and publish it as a new snapshot.

    The snapshot is written to a fresh folder (never over the input) and
    read back; the validation report, deleted-row count and statistics are
    available from ``maintenance_reports``.
    """
    maintained = scd.maintain(_versions(spark, source_dir), as_of, months)
    path = output_dir or new_workspace(spark, "ticket-snapshot")
    maintained.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*maintained.columns)


def maintenance_reports(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        months: int = scd.RETENTION_MONTHS) -> dict[str, DataFrame]:
    """The reports of the maintenance pass: validation before repair, deletions, statistics."""
    versions = _versions(spark, source_dir)
    repaired = scd.fix_overlaps(scd.fix_orphans(versions, as_of), as_of)
    cut = scd.ts_lit(scd.retention_cut(as_of, months))
    deleted = repaired.agg(F.count_if(F.coalesce(~F.col("is_current") & (F.col("effective_end_date") < cut),
                                                 F.lit(False))).alias("deleted"))
    kept = scd.purge_expired(repaired, as_of, months)
    return {"validation": scd.validate(versions, as_of), "deleted": deleted,
            "stats": scd.stats(kept), "versions": scd.version_distribution(kept)}


def maintenance_report(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       months: int = scd.RETENTION_MONTHS) -> DataFrame:
    """What the maintenance pass found, repaired and deleted, per tenant."""
    versions = _versions(spark, source_dir)
    repaired = scd.fix_overlaps(scd.fix_orphans(versions, as_of), as_of)
    kept = scd.purge_expired(repaired, as_of, months)
    without_end = ~F.col("is_current") & F.col("effective_end_date").isNull()
    before = versions.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_rows"), F.count_if(without_end).alias("ends_set"),
                                               F.count_if("is_current").alias("_current"))
    after = repaired.groupBy("tenant_id").agg(F.count_if("is_current").alias("_still_current"))
    left = kept.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_left"))
    found = scd.validate(versions, as_of, ["tenant_id"]).select("tenant_id", F.col("total_issues").alias("issues_before"))
    open_issues = scd.validate(kept, as_of, ["tenant_id"]).select("tenant_id", F.col("total_issues").alias("_issues_left"))
    out = before.join(found, "tenant_id").join(after, "tenant_id").join(left, "tenant_id", "left") \
        .join(open_issues, "tenant_id", "left").withColumn("rows_left", F.coalesce("_left", F.lit(0)))
    return out.select("tenant_id", "issues_before", "ends_set",
                      (F.col("_current") - F.col("_still_current")).alias("versions_closed"),
                      (F.col("_rows") - F.col("rows_left")).alias("deleted"), "rows_left",
                      F.coalesce("_issues_left", F.lit(0)).alias("issues_left"))


def scd2_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, current and historical rows per tenant and overall."""
    return scd.stats(_versions(spark, source_dir))


def scd2_version_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows per record_version."""
    return scd.version_distribution(_versions(spark, source_dir))


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket keys with more than one current row."""
    return profile.duplicate_current_keys(_versions(spark, source_dir))


def dq_scd_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant: whether type 2 rows carry their SCD columns."""
    return profile.scd_structure(_versions(spark, source_dir))


def dq_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns, nulls per column, surplus identical rows, distinct and null ids."""
    return profile.profile(_versions(spark, source_dir))


def health_loading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loading health of the type 2 table: duplicated current keys per 100 current rows."""
    return profile.loading_health(_versions(spark, source_dir))


# Reference SQL (DuckDB, tables as views of the same names) stating what some jobs return.
SCD2_STATS_SQL = """
SELECT tenant_id, count(*) AS total, count(*) FILTER (WHERE is_current) AS current,
       count(*) FILTER (WHERE NOT is_current OR is_current IS NULL) AS historical
FROM ticket_versions GROUP BY ROLLUP (tenant_id)
"""

SCD2_VALIDATE_SQL = """
WITH k AS (SELECT tenant_id, id FROM ticket_versions WHERE is_current GROUP BY 1, 2 HAVING count(*) > 1),
     c AS (SELECT
        (SELECT count(*) FROM k) AS multiple_current,
        count(*) FILTER (WHERE NOT is_current AND effective_end_date IS NULL) AS missing_end,
        count(*) FILTER (WHERE effective_start_date > TIMESTAMPTZ '2025-07-01 00:00:00+00') AS future_start,
        count(*) FILTER (WHERE effective_end_date <= effective_start_date) AS bad_interval
      FROM ticket_versions)
SELECT *, multiple_current + missing_end + future_start + bad_interval AS total_issues,
       CASE WHEN multiple_current + missing_end + future_start + bad_interval = 0 THEN 'healthy'
            ELSE 'issues_found' END AS status
FROM c
"""

DQ_DUPLICATE_KEYS_SQL = """
SELECT tenant_id, id, count(*) AS current_rows FROM ticket_versions WHERE is_current
GROUP BY 1, 2 HAVING count(*) > 1
"""

DQ_SCD_STRUCTURE_SQL = """
SELECT tenant_id, count(*) AS rows,
       count(*) FILTER (WHERE effective_start_date IS NULL OR is_current IS NULL) AS missing_scd,
       count(*) FILTER (WHERE is_current = false AND effective_end_date IS NULL) AS closed_without_end,
       count(*) FILTER (WHERE effective_start_date IS NULL OR is_current IS NULL) = 0
         AND count(*) FILTER (WHERE is_current = false AND effective_end_date IS NULL) = 0 AS ok
FROM ticket_versions GROUP BY 1
"""

SCD2_VERSION_DISTRIBUTION_SQL = """
SELECT record_version, count(*) AS current_rows FROM ticket_versions WHERE is_current GROUP BY 1
"""

SCD2_RETENTION_SQL = """
SELECT * FROM ticket_versions
WHERE NOT coalesce(NOT is_current AND effective_end_date < TIMESTAMPTZ '2018-07-01 00:00:00+00', false)
"""

SCD2_FIX_ORPHANS_SQL = """
SELECT * REPLACE (CASE WHEN NOT is_current AND effective_end_date IS NULL
                       THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE effective_end_date END AS effective_end_date)
FROM ticket_versions
"""

LATEST_PER_KEY_SQL = """
SELECT * FROM ticket_versions
QUALIFY row_number() OVER (PARTITION BY tenant_id, id
                           ORDER BY last_updated DESC, ingestion_timestamp DESC, record_hash DESC,
                           ticket_number DESC NULLS LAST, summary DESC NULLS LAST,
                           status DESC NULLS LAST, priority DESC NULLS LAST, company_id DESC NULLS LAST,
                           company_name DESC NULLS LAST, owner_id DESC NULLS LAST, owner_name DESC NULLS LAST,
                           board_name DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST,
                           budget_hours DESC NULLS LAST, actual_hours DESC NULLS LAST) = 1
"""

REPLAY_DEDUP_SQL = """
SELECT * FROM ticket_versions
QUALIFY row_number() OVER (PARTITION BY tenant_id, id, last_updated
                           ORDER BY ingestion_timestamp DESC, record_hash DESC,
                           ticket_number DESC NULLS LAST, summary DESC NULLS LAST,
                           status DESC NULLS LAST, priority DESC NULLS LAST, company_id DESC NULLS LAST,
                           company_name DESC NULLS LAST, owner_id DESC NULLS LAST, owner_name DESC NULLS LAST,
                           board_name DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST,
                           budget_hours DESC NULLS LAST, actual_hours DESC NULLS LAST) = 1
"""

HEALTH_LOADING_SQL = """
WITH k AS (SELECT tenant_id, id, count(*) AS n FROM ticket_versions WHERE is_current GROUP BY 1, 2),
     a AS (SELECT coalesce(sum(n), 0) AS current_rows, count(*) FILTER (WHERE n > 1) AS duplicate_keys FROM k)
SELECT 'tickets' AS table_name, current_rows, duplicate_keys, duplicate_keys AS scd_violations,
       CASE WHEN current_rows > 0 THEN 100.0 * duplicate_keys / current_rows ELSE 0.0 END AS dup_pct,
       greatest(0.0, 100.0 - CASE WHEN current_rows > 0 THEN 100.0 * duplicate_keys / current_rows ELSE 0.0 END)
         AS score
FROM a
"""


def publish_merge(spark: SparkSession, actions: DataFrame, table: DataFrame, output_dir: str | None = None,
                  ) -> tuple[DataFrame, DataFrame]:
    """Write a merged or upserted table as a new snapshot, never over its input.

    Returns the actions per key (as given) and their counts per action, read
    from what was written.
    """
    root = output_dir or new_workspace(spark, "merge-snapshot")
    (table.write.mode("errorifexists").option("compression", "zstd").partitionBy("tenant_id")
     .parquet(f"{root}/table"))
    actions.write.mode("errorifexists").parquet(f"{root}/actions")
    written = spark.read.parquet(f"{root}/actions")
    return written, written.groupBy("action").agg(F.count(F.lit(1)).alias("keys"))


SCD2_HISTORY_SQL = """
WITH d AS (
  SELECT * FROM ticket_versions
  QUALIFY row_number() OVER (PARTITION BY tenant_id, id, last_updated
                             ORDER BY ingestion_timestamp DESC, record_hash DESC,
                             ticket_number DESC NULLS LAST, summary DESC NULLS LAST,
                             status DESC NULLS LAST, priority DESC NULLS LAST, company_id DESC NULLS LAST,
                             company_name DESC NULLS LAST, owner_id DESC NULLS LAST, owner_name DESC NULLS LAST,
                             board_name DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST,
                             budget_hours DESC NULLS LAST, actual_hours DESC NULLS LAST) = 1),
k AS (
  SELECT *, lag(struct_pack(status, priority, summary, company_id, owner_id, board_name, closed_date,
                            budget_hours, actual_hours))
              OVER (PARTITION BY tenant_id, id ORDER BY last_updated) AS prev,
            struct_pack(status, priority, summary, company_id, owner_id, board_name, closed_date,
                        budget_hours, actual_hours) AS cur
  FROM d),
v AS (SELECT * FROM k WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT tenant_id, id, ticket_number, summary, status, priority, company_id, company_name, owner_id, owner_name,
       board_name, created_date, closed_date, budget_hours, actual_hours, last_updated, last_updated_by,
       ingestion_timestamp, record_hash, last_updated AS effective_start_date,
       lead(last_updated) OVER (PARTITION BY tenant_id, id ORDER BY last_updated) AS effective_end_date,
       lead(last_updated) OVER (PARTITION BY tenant_id, id ORDER BY last_updated) IS NULL AS is_current,
       CAST(row_number() OVER (PARTITION BY tenant_id, id ORDER BY last_updated) AS INTEGER) AS record_version
FROM v
"""


SCD2_FIX_OVERLAPS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN is_current THEN row_number() OVER (
              PARTITION BY tenant_id, id, is_current
              ORDER BY effective_start_date DESC, ingestion_timestamp DESC, record_hash DESC,
                       ticket_number DESC NULLS LAST, summary DESC NULLS LAST, status DESC NULLS LAST,
                       priority DESC NULLS LAST, company_id DESC NULLS LAST, company_name DESC NULLS LAST,
                       owner_id DESC NULLS LAST, owner_name DESC NULLS LAST, board_name DESC NULLS LAST,
                       created_date DESC NULLS LAST, closed_date DESC NULLS LAST, budget_hours DESC NULLS LAST,
                       actual_hours DESC NULLS LAST, last_updated DESC NULLS LAST, last_updated_by DESC NULLS LAST,
                       effective_end_date DESC NULLS LAST, record_version DESC NULLS LAST) END AS rn
  FROM ticket_versions)
SELECT * EXCLUDE (rn) REPLACE (
    CASE WHEN is_current AND rn > 1 THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE effective_end_date END
      AS effective_end_date,
    CASE WHEN is_current AND rn > 1 THEN false ELSE is_current END AS is_current)
FROM r
"""

SCD_MAINTENANCE_SQL = """
WITH o AS (
  SELECT * REPLACE (CASE WHEN NOT is_current AND effective_end_date IS NULL
                         THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE effective_end_date END AS effective_end_date)
  FROM ticket_versions),
r AS (
  SELECT *, CASE WHEN is_current THEN row_number() OVER (
              PARTITION BY tenant_id, id, is_current
              ORDER BY effective_start_date DESC, ingestion_timestamp DESC, record_hash DESC,
                       ticket_number DESC NULLS LAST, summary DESC NULLS LAST, status DESC NULLS LAST,
                       priority DESC NULLS LAST, company_id DESC NULLS LAST, company_name DESC NULLS LAST,
                       owner_id DESC NULLS LAST, owner_name DESC NULLS LAST, board_name DESC NULLS LAST,
                       created_date DESC NULLS LAST, closed_date DESC NULLS LAST, budget_hours DESC NULLS LAST,
                       actual_hours DESC NULLS LAST, last_updated DESC NULLS LAST, last_updated_by DESC NULLS LAST,
                       effective_end_date DESC NULLS LAST, record_version DESC NULLS LAST) END AS rn
  FROM o),
f AS (
  SELECT * EXCLUDE (rn) REPLACE (
      CASE WHEN is_current AND rn > 1 THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE effective_end_date END
        AS effective_end_date,
      CASE WHEN is_current AND rn > 1 THEN false ELSE is_current END AS is_current)
  FROM r)
SELECT * FROM f
WHERE NOT coalesce(NOT is_current AND effective_end_date < TIMESTAMPTZ '2018-07-01 00:00:00+00', false)
"""


# Columns of the ticket history table, in table order.
TICKET_VERSION_COLUMNS = ["tenant_id", "id", "ticket_number", "summary", "status", "priority", "company_id",
                          "company_name", "owner_id", "owner_name", "board_name", "created_date", "closed_date",
                          "budget_hours", "actual_hours", "last_updated", "last_updated_by", "ingestion_timestamp",
                          "record_hash", "effective_start_date", "effective_end_date", "is_current", "record_version"]

DQ_PROFILE_SQL = "\nUNION ALL ".join(
    ["SELECT 'rows' AS metric, NULL AS column_name, count(*) AS value FROM ticket_versions",
     f"SELECT 'columns', NULL, {len(TICKET_VERSION_COLUMNS)}",
     "SELECT 'duplicate_rows', NULL, (SELECT count(*) FROM ticket_versions)"
     " - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_versions))",
     "SELECT 'distinct_ids', NULL, count(DISTINCT id) FROM ticket_versions",
     "SELECT 'null_ids', NULL, count(*) FILTER (WHERE id IS NULL) FROM ticket_versions"]
    + [f"SELECT 'nulls', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM ticket_versions"
       for c in TICKET_VERSION_COLUMNS])
