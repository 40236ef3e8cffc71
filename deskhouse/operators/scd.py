"""Type 2 history: build, merge, validate, repair, purge and query versions.

``version_history`` turns a change log into adjoining validity intervals. The
log is cut into ranges by key and update time, each range is versioned by
itself, and keys cut by a border are stitched with one small summary per range.
No task holds a whole key, however many changes it has and however close
together they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.functions.hashing import content_hash
from deskhouse.operators.dedup import pick_max, row_version, whole_rows
from deskhouse.session import new_workspace

KEY = ["tenant_id", "id"]
VALIDITY = ["effective_start_date", "effective_end_date", "is_current", "record_version"]
# Closed versions older than this many months before the start of as_of's month are purged.
RETENTION_MONTHS = 84


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for an instant; naive datetimes and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def _write_pieces(rows: DataFrame, compare: Sequence[str], keys: Sequence[str], order: str,
                  pieces: int | None) -> DataFrame:
    """Version each range of the sorted change log by itself and write the result once.

    Rows are range-partitioned by key and ``order``, so a key with very many
    rows is spread over several ranges. Of each key's rows in a range the
    first is kept, and those that differ from the row before. ``_n`` numbers
    them and ``_next`` is the following kept row's ``order``.
    """
    bounds = ([pieces] if pieces else []) + [*keys, order]
    piece = Window.partitionBy("_piece", *keys).orderBy(order)
    fingerprint = F.struct(*[F.col(f"`{c}`") for c in compare])
    kept = (rows.repartitionByRange(*bounds).withColumn("_piece", F.spark_partition_id())
            .withColumn("_fp", fingerprint)
            .withColumn("_opens", F.row_number().over(piece) == 1)
            .withColumn("_same", F.lag("_fp").over(piece).eqNullSafe(F.col("_fp")))
            .filter(F.col("_opens") | ~F.col("_same")).drop("_fp", "_opens", "_same")
            .withColumn("_n", F.row_number().over(piece))
            .withColumn("_next", F.lead(order).over(piece)))
    path = new_workspace(rows.sparkSession, "history")
    kept.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(kept.schema).parquet(path)


def keys_in_several_pieces(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of a range-partitioned log that a range border cuts, at most two per range."""
    return (log.select(*keys, "_piece").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_pieces"))
            .filter("_pieces > 1").select(*keys))


def _stitches(log: DataFrame, compare: Sequence[str], keys: Sequence[str], order: str) -> DataFrame:
    """What each piece of a key must know of the key's other pieces, for keys cut by a range border.

    ``_repeats`` tells that the piece's first row equals the last row before
    it, ``_before`` counts the versions of earlier pieces, and ``_after`` is
    the first start in later ones. Only the first and last key of a range can
    be cut, so there are at most two rows per range.
    """
    fingerprint = F.struct(*[F.col(f"`{c}`") for c in compare])
    ends = log.join(keys_in_several_pieces(log, keys), list(keys), "left_semi").groupBy(*keys, "_piece").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_start"), F.min_by("_next", order).alias("_second"),
        F.min_by(fingerprint, order).alias("_first_fp"), F.max_by(fingerprint, order).alias("_last_fp"))
    by_key = Window.partitionBy(*keys).orderBy("_piece")
    linked = ends.withColumn("_repeats", (F.row_number().over(by_key) > 1)
                             & F.lag("_last_fp").over(by_key).eqNullSafe(F.col("_first_fp")))
    versions = F.col("_rows") - F.col("_repeats").cast("int")
    start = F.when(F.col("_repeats"), F.col("_second")).otherwise(F.col("_start"))
    earlier, later = by_key.rowsBetween(Window.unboundedPreceding, -1), by_key.rowsBetween(1, Window.unboundedFollowing)
    return linked.select(*keys, "_piece", "_repeats", F.coalesce(F.sum(versions).over(earlier), F.lit(0)).alias("_before"),
                         F.first(start, ignorenulls=True).over(later).alias("_after"))


def version_history(rows: DataFrame, compare: Sequence[str], keys: Sequence[str] = KEY,
                    order: str = "last_updated", pieces: int | None = None) -> DataFrame:
    """Adjoining validity intervals from a change log with one row per key and ``order``.

    A row whose ``compare`` columns equal the previous row's (null equals
    null) is not a new version. Each kept row starts at its ``order`` value
    and ends where the next kept row starts; only the last is current.
    Versions are numbered 1, 2, ... The result depends only on the set of
    rows, so late rows split intervals as if they had arrived in order.
    Keys and ``order`` are never null.

    ``pieces`` is the number of ranges the sorted log is cut into, by default
    the session's shuffle partitions. It changes the work's spread, not the
    result.
    """
    log = _write_pieces(rows, compare, keys, order, pieces)
    # Two rows per range at most, so the broadcast is bounded by the number of partitions.
    joined = log.join(F.broadcast(_stitches(log, compare, keys, order)), [*keys, "_piece"], "left")
    repeats = F.coalesce("_repeats", F.lit(False))
    return (joined.filter(~(repeats & (F.col("_n") == 1)))
            .withColumn("effective_start_date", F.col(order))
            .withColumn("effective_end_date", F.coalesce("_next", "_after"))
            .withColumn("is_current", F.col("effective_end_date").isNull())
            .withColumn("record_version", (F.col("_n") - repeats.cast("int") + F.coalesce("_before", F.lit(0))).cast("int"))
            .select(*rows.columns, "effective_start_date", "effective_end_date", "is_current", "record_version"))


def dedup_replays_latest_landed(rows: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """One row per ``(tenant_id, id, last_updated)``, the latest landed (hash breaks ties)."""
    return pick_max(rows.filter(F.col("last_updated").isNotNull()), ["tenant_id", "id", "last_updated"],
                    [F.col(landed_col), F.col("record_hash")], whole_row_ties=True)


def landed_versions(log: DataFrame, compare: Sequence[str], landed_col: str = "landed_at") -> DataFrame:
    """The versions that ``version_history`` finds among the latest landed rows of ``log``, without their content.

    Rows are compared by a hash of their ``compare`` columns, so long texts
    take no part in sorting and shuffling. ``whole_rows`` adds the content.
    """
    brief = log.select(*KEY, "last_updated", landed_col, "record_hash",
                       F.unhex(content_hash(compare)).alias("_content"))
    versions = version_history(dedup_replays_latest_landed(brief, landed_col), ["_content"])
    return versions.withColumn("_version", row_version(landed_col)).drop(landed_col, "_content")


def history_of_landed(rows: DataFrame, compare: Sequence[str], landed_col: str = "landed_at") -> DataFrame:
    """The type 2 history of landed rows, replays removed first."""
    versions = landed_versions(rows, compare, landed_col)
    return whole_rows(rows, versions.select("_version", *VALIDITY), landed_col)


def validate(table: DataFrame, as_of: datetime | str, by: Sequence[str] = ()) -> DataFrame:
    """Integrity counts of a type 2 table and an overall verdict, as one row (or one per ``by``).

    multiple_current counts keys with several current rows; missing_end
    closed rows without an end; future_start rows starting after ``as_of``;
    bad_interval rows whose end is at or before their start.
    """
    now = ts_lit(as_of)
    per_key = (table.groupBy(*KEY)
               .agg(F.count_if(F.col("is_current")).alias("_cur"),
                    F.count_if(~F.col("is_current") & F.col("effective_end_date").isNull()).alias("_me"),
                    F.count_if(F.col("effective_start_date") > now).alias("_fs"),
                    F.count_if(F.col("effective_end_date") <= F.col("effective_start_date")).alias("_bi")))
    totals = per_key.groupBy(*by).agg(F.count_if(F.col("_cur") > 1).alias("multiple_current"),
                         F.coalesce(F.sum("_me"), F.lit(0)).alias("missing_end"),
                         F.coalesce(F.sum("_fs"), F.lit(0)).alias("future_start"),
                         F.coalesce(F.sum("_bi"), F.lit(0)).alias("bad_interval"))
    total = F.col("multiple_current") + F.col("missing_end") + F.col("future_start") + F.col("bad_interval")
    return (totals.select(*by, *[F.col(c).cast("bigint").alias(c) for c in
                            ["multiple_current", "missing_end", "future_start", "bad_interval"]])
            .withColumn("total_issues", total.cast("bigint"))
            .withColumn("status", F.when(F.col("total_issues") == 0, "healthy").otherwise("issues_found")))


def fix_orphans(table: DataFrame, as_of: datetime | str) -> DataFrame:
    """Closed rows without an end get ``effective_end_date = as_of``."""
    orphan = ~F.col("is_current") & F.col("effective_end_date").isNull()
    return table.withColumn("effective_end_date",
                            F.when(orphan, ts_lit(as_of)).otherwise(F.col("effective_end_date")))


def fix_overlaps(table: DataFrame, as_of: datetime | str) -> DataFrame:
    """Leave exactly one current row per key; close the others as of ``as_of``.

    The row kept current has the greatest start, then ingestion time, then
    hash, then the greatest whole row (nulls lowest); of identical copies
    exactly one stays current. The winner per key comes from a partial
    aggregate and is joined back on its row id, so a key with many current
    rows is never gathered in one task. The rows are
    written with their ids first, so both sides of that join see the same ids.
    """
    cols = table.columns
    path = new_workspace(table.sparkSession, "row-ids")
    table.withColumn("_rid", F.monotonically_increasing_id()).write.parquet(path)
    ided = table.sparkSession.read.parquet(path)
    rest = [c for c in cols if c not in KEY + ["effective_start_date", "ingestion_timestamp", "record_hash"]]
    order = F.struct(F.col("effective_start_date"), F.col("ingestion_timestamp"), F.col("record_hash"),
                     F.struct(*[F.col(f"`{c}`") for c in rest]), F.col("_rid"))
    best = (ided.filter(F.col("is_current")).groupBy(*KEY).agg(F.max(order).alias("_b"))
            .select(*KEY, F.col("_b._rid").alias("_rid"), F.lit(True).alias("_winner")))
    marked = ided.join(best, KEY + ["_rid"], "left")
    losing = F.col("is_current") & F.col("_winner").isNull()
    return (marked.withColumn("effective_end_date",
                              F.when(losing, ts_lit(as_of)).otherwise(F.col("effective_end_date")))
            .withColumn("is_current", F.when(losing, F.lit(False)).otherwise(F.col("is_current")))
            .select(*cols))


def retention_cut(as_of: datetime | str, months: int = RETENTION_MONTHS) -> datetime:
    """Midnight UTC on the first day of ``as_of``'s month, ``months`` months earlier."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc)
    total = as_of.year * 12 + (as_of.month - 1) - months
    return datetime(total // 12, total % 12 + 1, 1, tzinfo=timezone.utc)


def purge_expired(table: DataFrame, as_of: datetime | str, months: int = RETENTION_MONTHS) -> DataFrame:
    """Drop closed rows that ended before the retention cut; null ends are kept."""
    expired = ~F.col("is_current") & (F.col("effective_end_date") < ts_lit(retention_cut(as_of, months)))
    return table.filter(~F.coalesce(expired, F.lit(False)))


def maintain(table: DataFrame, as_of: datetime | str, months: int = RETENTION_MONTHS) -> DataFrame:
    """The scheduled maintenance pass: repair orphans and overlaps, then purge.

    Both repairs touch only rows that are issues, so applying them when the
    validation finds none changes nothing; running the pass twice equals
    running it once.
    """
    return purge_expired(fix_overlaps(fix_orphans(table, as_of), as_of), as_of, months)


def stats(table: DataFrame) -> DataFrame:
    """Total, current and historical rows per tenant plus an overall row (tenant null).

    Ordered overall first, then by total descending and tenant id.
    """
    agg = (table.rollup("tenant_id")
           .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_current")).alias("current"),
                F.grouping("tenant_id").alias("_g")))
    return (agg.withColumn("historical", F.col("total") - F.col("current"))
            .orderBy(F.desc("_g"), F.desc("total"), F.asc("tenant_id"))
            .select("tenant_id", "total", F.col("current").cast("bigint").alias("current"),
                    F.col("historical").cast("bigint").alias("historical")))


def version_distribution(table: DataFrame) -> DataFrame:
    """Current rows per ``record_version``, ascending with null last."""
    return (table.filter(F.col("is_current")).groupBy("record_version")
            .agg(F.count(F.lit(1)).alias("current_rows"))
            .orderBy(F.asc_nulls_last("record_version")))


def as_of_versions(history: DataFrame, instant: datetime | str) -> DataFrame:
    """Versions valid at ``instant``: start at or before it, end after it or open."""
    t = ts_lit(instant)
    return history.filter((F.col("effective_start_date") <= t)
                          & (F.col("effective_end_date").isNull() | (t < F.col("effective_end_date"))))


def history_fingerprint(history: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key, an order-independent digest of its versions (count and two hash sums)."""
    cols = [F.col(c) for c in ("effective_start_date", "effective_end_date", "is_current", "record_version",
                               "record_hash")]
    return history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.pmod(F.xxhash64(*cols), F.lit(2_147_483_647))).alias("_h1"),
        F.sum(F.pmod(F.xxhash64(F.lit("salt"), *cols), F.lit(2_147_483_647))).alias("_h2"))


def upsert_type1(target: DataFrame, batch: DataFrame, landed_col: str = "landed_at") -> tuple[DataFrame, DataFrame]:
    """Apply a batch onto a type 1 table: insert new keys, update on a strictly newer
    ``last_updated``, skip the rest (a batch row without ``last_updated`` skips).

    The batch is first reduced to its newest row per key (ties: earliest
    landed). Returns ``(actions, table)``: one row per batch key with its
    action, and the table after the upsert. Both sides have one row per key
    when they meet, so the join is balanced however skewed the raw batch is.
    """
    newest = pick_max(batch, KEY, [F.col("last_updated"), -F.unix_micros(F.col(landed_col)), F.col("record_hash")])
    t = target.select(*KEY, F.col("last_updated").alias("_t_lu"), F.lit(True).alias("_present"))
    joined = newest.join(t, KEY, "left")
    action = (F.when(F.col("last_updated").isNull(), "skip")
              .when(F.col("_present").isNull(), "insert")
              .when(F.col("last_updated") > F.col("_t_lu"), "update")
              .otherwise("skip"))
    acted = joined.withColumn("action", action)
    actions = acted.select(*KEY, "action", "last_updated")
    changed = acted.filter(F.col("action").isin("insert", "update")).select(*target.columns)
    table = target.join(changed.select(*KEY), KEY, "left_anti").unionByName(changed)
    return actions, table


def merge_type2(target: DataFrame, changelog: DataFrame, batch: DataFrame, compare: Sequence[str],
                ) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of canonical rows into a type 2 table.

    Keys touched by the batch are re-versioned from their whole change log
    plus the batch, so late rows split intervals exactly as a full rebuild
    would; untouched keys keep their rows. Returns ``(actions, table)``:
    per batch key ``inserted`` (new key), ``versioned`` (its history
    changed) or ``skipped``, with its version count, and the merged table.
    """
    keys = batch.select(*KEY).distinct()
    news = batch.select(*changelog.columns)
    versions = landed_versions(changelog.join(keys, KEY, "left_semi").unionByName(news), compare)
    rebuilt = whole_rows(changelog.unionByName(news), versions.select("_version", *VALIDITY)).select(*target.columns)
    table = target.join(keys, KEY, "left_anti").unionByName(rebuilt)
    before = history_fingerprint(target.join(keys, KEY, "left_semi")).withColumn("_present", F.lit(True))
    after = history_fingerprint(versions).withColumnRenamed("_versions", "versions") \
        .withColumnRenamed("_h1", "_a1").withColumnRenamed("_h2", "_a2")
    joined = keys.join(after, KEY, "left").join(before, KEY, "left")
    same = (F.col("_versions") == F.col("versions")) & (F.col("_h1") == F.col("_a1")) & (F.col("_h2") == F.col("_a2"))
    action = (F.when(F.col("_present").isNull(), "inserted")
              .when(F.coalesce(same, F.lit(False)), "skipped").otherwise("versioned"))
    actions = joined.select(*KEY, action.alias("action"), F.coalesce("versions", F.lit(0)).cast("int").alias("versions"))
    return actions, table
