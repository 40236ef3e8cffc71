"""Reports over the versions of a type 2 ticket table.

Successive versions are matched by key and version number rather than by a
window over the key, so one ticket with very many versions is spread over
tasks like any other rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.functions.coerce import utc_date
from deskhouse.operators.analytics import CLOSED_STATUSES
from deskhouse.operators.scd import KEY, keys_in_several_pieces, ts_lit
from deskhouse.session import new_workspace

AUDITED = ("status", "priority", "owner_id")


def _with_previous(history: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Each version with ``_old``, the named columns of the version before it."""
    before = history.select(*KEY, (F.col("record_version") + 1).alias("record_version"),
                            F.struct(*columns).alias("_old"))
    return history.join(before, [*KEY, "record_version"], how)


def audit_trail(history: DataFrame, fields: tuple[str, ...] = AUDITED) -> DataFrame:
    """One row per version and field whose value differs from the version before.

    Text compares exactly; null equals null and differs from any text. First
    versions give no row.
    """
    linked = _with_previous(history, list(fields), "inner")
    changes = F.array(*[F.struct(F.lit(f).alias("field"), F.col("_old")[f].alias("old_value"),
                                 F.col(f).alias("new_value")) for f in fields])
    return (linked.select(*KEY, F.col("effective_start_date").alias("changed_at"),
                          F.col("last_updated_by").alias("changed_by"), F.inline(changes))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(*KEY, "changed_at", "field", "old_value", "new_value", "changed_by"))


def time_in_status(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Hours, visits and first entry of each ticket and status up to ``as_of``.

    Open and later ends count as ``as_of``; versions starting at or after it
    are left out. A visit is an unbroken run of versions in one status.
    """
    now = ts_lit(as_of)
    linked = _with_previous(history.filter(F.col("effective_start_date") < now), ["status"], "left")
    entered = F.col("_old").isNull() | ~F.col("_old.status").eqNullSafe(F.col("status"))
    open_end = F.col("effective_end_date").isNull() | (F.col("effective_end_date") >= now)
    end = F.when(open_end, now).otherwise(F.col("effective_end_date"))
    micros = F.unix_micros(end) - F.unix_micros("effective_start_date")
    return linked.groupBy(*KEY, "status").agg(
        F.min("effective_start_date").alias("first_entered"), F.count_if(entered).alias("visits"),
        (F.sum(micros) / F.lit(3_600_000_000)).alias("hours"), F.bool_or(open_end).alias("is_now"))


def backlog_daily(history: DataFrame, last_day: date) -> DataFrame:
    """Open and closed tickets of each tenant at the end of every UTC day up to ``last_day``.

    A version counts from the day it starts to the day before it ends. Each
    one adds to the first of those days and is taken off at the end, so only
    sums per tenant and day are carried forward.
    """
    closed = F.coalesce(F.col("status").isin(*CLOSED_STATUSES), F.lit(False))
    steps = F.array(F.struct(utc_date(F.col("effective_start_date")).alias("day"), F.lit(1).alias("step")),
                    F.struct(utc_date(F.col("effective_end_date")).alias("day"), F.lit(-1).alias("step")))
    daily = (history.select("tenant_id", closed.alias("_closed"), F.inline(steps))
             .filter(F.col("day") <= F.lit(last_day)).groupBy("tenant_id", "day")
             .agg(F.sum(F.when(~F.col("_closed"), F.col("step")).otherwise(0)).alias("_open"),
                  F.sum(F.when(F.col("_closed"), F.col("step")).otherwise(0)).alias("_shut")))
    calendar = daily.groupBy("tenant_id").agg(F.min("day").alias("_first")) \
        .select("tenant_id", F.explode(F.sequence("_first", F.lit(last_day))).alias("day"))
    so_far = Window.partitionBy("tenant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(daily, ["tenant_id", "day"], "left").select(
        "tenant_id", "day", F.coalesce(F.sum("_open").over(so_far), F.lit(0)).alias("open_tickets"),
        F.coalesce(F.sum("_shut").over(so_far), F.lit(0)).alias("closed_tickets"))


def state_at_event(events: DataFrame, states: DataFrame, keys: list[str], event_time: str, state_time: str,
                   values: list[str], pieces: int | None = None) -> DataFrame:
    """Each event with the ``values`` of its key's newest state at or before its time.

    Events without a key, a time or an earlier state get nulls. Both sides are
    sorted together into ranges by key and time and written once; within a
    range the newest state is carried forward, and keys cut by a range border
    take it from their earlier ranges. Work stays linear in both inputs, also
    for one key with very many events and states.
    """
    at_event = events.select(*keys, F.col(event_time).alias("_time"), F.lit(1).alias("_kind"),
                             F.struct(*events.columns).alias("_event"))
    at_state = states.select(*keys, F.col(state_time).alias("_time"), F.lit(0).alias("_kind"),
                             F.struct(*values).alias("_state"))
    both = at_event.unionByName(at_state, allowMissingColumns=True)
    bounds = ([pieces] if pieces else []) + [*keys, "_time", "_kind"]
    in_piece = Window.partitionBy("_piece", *keys).orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (both.repartitionByRange(*bounds).withColumn("_piece", F.spark_partition_id())
               .withColumn("_seen", F.last("_state", ignorenulls=True).over(in_piece)))
    path = new_workspace(events.sparkSession, "state-at-event")
    carried.write.option("compression", "zstd").parquet(path)
    log = events.sparkSession.read.schema(carried.schema).parquet(path)
    newest = F.max(F.when(F.col("_kind") == 0, F.struct("_time", "_state")))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # Two rows per range at most, so the broadcast is bounded by the number of partitions.
    brought = (log.join(keys_in_several_pieces(log, keys), keys, "left_semi").groupBy(*keys, "_piece")
               .agg(newest.alias("_newest"))
               .select(*keys, "_piece", F.last("_newest", ignorenulls=True).over(earlier)["_state"].alias("_brought")))
    found = F.coalesce("_seen", "_brought")
    return (log.filter(F.col("_kind") == 1).join(F.broadcast(brought), [*keys, "_piece"], "left")
            .select("_event.*", *[found[v].alias(v) for v in values]))
