"""Tenant-scoped aggregations over the serving tables.

Every aggregate groups by ``tenant_id`` first, so partial aggregation runs
before the shuffle and one tenant's rows never affect another's numbers.
Joins between entities aggregate the child side per link first, so each
join matches one row per key on both sides, whatever the fan-out of a
popular company or ticket.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.functions.coerce import format_utc, utc_date
from deskhouse.operators.scd import ts_lit

# Dashboard periods and their length in days; "all" means no period filter.
PERIOD_DAYS = {"7d": 7, "30d": 30, "90d": 90, "1y": 365}

# Statuses of finished tickets, as exact text.
CLOSED_STATUSES = ("Closed", "Resolved")


def in_period(ts: Column, as_of: datetime | str, period: str) -> Column:
    """``ts`` within ``[as_of - period, as_of)``; always true for period ``all``."""
    if period == "all":
        return F.lit(True)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    start = as_of - timedelta(days=PERIOD_DAYS[period])
    return (ts >= ts_lit(start)) & (ts < ts_lit(as_of))


def is_billable(column: str = "billable_option") -> Column:
    """Billable means ``billable_option`` is exactly ``Billable``."""
    return F.coalesce(F.col(column) == "Billable", F.lit(False))


def ticket_link(entries: DataFrame) -> DataFrame:
    """Time entries charged to a ticket: ``charge_to_type`` ends in ``Ticket``."""
    return entries.filter(F.col("charge_to_type").endswith("Ticket") & F.col("charge_to_id").isNotNull())


def dashboard_summary(serving: dict[str, DataFrame], as_of: datetime | str, period: str = "30d") -> DataFrame:
    """Total, current and recent rows per tenant and entity (only pairs with rows)."""
    parts = []
    for entity, table in serving.items():
        is_cur = F.col("is_current") if "is_current" in table.columns else F.lit(True)
        recent = is_cur & F.coalesce(in_period(F.col("last_updated"), as_of, period), F.lit(False))
        parts.append(table.groupBy("tenant_id").agg(
            F.count(F.lit(1)).alias("total"), F.count_if(is_cur).alias("current"),
            F.count_if(recent).alias("recent")).withColumn("entity", F.lit(entity)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tenant_id", "entity", "total", F.col("current").cast("bigint"), F.col("recent").cast("bigint"))


def ticket_status_distribution(current_tickets: DataFrame, as_of: datetime | str, period: str = "30d") -> DataFrame:
    """Per tenant and status: tickets created in the period, total and average hours."""
    rows = current_tickets.filter(F.coalesce(in_period(F.col("created_date"), as_of, period), F.lit(False)))
    return rows.groupBy("tenant_id", "status").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("actual_hours").alias("total_hours"),
        F.avg("actual_hours").alias("avg_hours"))


def ticket_status_now(current_tickets: DataFrame) -> DataFrame:
    """Per tenant and status as stored: current tickets and the hours they hold."""
    return current_tickets.groupBy("tenant_id", "status").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("actual_hours").alias("total_hours"))


def time_entry_summary(entries: DataFrame, as_of: datetime | str, period: str = "30d",
                       group: str = "member_id") -> DataFrame:
    """Per tenant and group: entries, hours, average hours, billable entries and hours."""
    rows = entries.filter(F.coalesce(in_period(F.col("time_start"), as_of, period), F.lit(False)))
    bill = is_billable()
    return rows.groupBy("tenant_id", group).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("actual_hours"), F.lit(0.0)).alias("total_hours"),
        F.avg("actual_hours").alias("avg_hours"),
        F.count_if(bill).cast("bigint").alias("billable_entries"),
        F.coalesce(F.sum(F.when(bill, F.col("actual_hours"))), F.lit(0.0)).alias("billable_hours"))


def time_entry_daily(entries: DataFrame, as_of: datetime | str, period: str = "30d") -> DataFrame:
    """Per tenant and UTC day of ``time_start``: entries and total, billable and other hours."""
    rows = entries.filter(F.coalesce(in_period(F.col("time_start"), as_of, period), F.lit(False)))
    bill = is_billable()
    return rows.groupBy("tenant_id", utc_date(F.col("time_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("actual_hours"), F.lit(0.0)).alias("total_hours"),
        F.coalesce(F.sum(F.when(bill, F.col("actual_hours"))), F.lit(0.0)).alias("billable_hours"),
        F.coalesce(F.sum(F.when(~bill, F.col("actual_hours"))), F.lit(0.0)).alias("non_billable_hours"))


def company_analytics(companies: DataFrame, start: str, end: str) -> DataFrame:
    """Per tenant over an inclusive range of UTC dates of ``last_updated``."""
    day = utc_date(F.col("last_updated"))
    rows = companies.filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("status") == "Active").cast("bigint").alias("active"),
        F.avg("number_of_employees").alias("avg_employees"),
        F.sum("annual_revenue").alias("total_revenue"))


def ticket_trends(current_tickets: DataFrame, as_of: datetime | str, period: str = "30d") -> DataFrame:
    """Per tenant and UTC creation day in the period: tickets, closed tickets, average hours."""
    rows = current_tickets.filter(F.coalesce(in_period(F.col("created_date"), as_of, period), F.lit(False)))
    return (rows.groupBy("tenant_id", utc_date(F.col("created_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status") == "Closed").cast("bigint").alias("closed"),
        F.avg("actual_hours").alias("avg_hours"))
        .orderBy("tenant_id", "day"))


def table_stats(serving: dict[str, DataFrame], approximate: bool = False, log2_size: int = 14) -> DataFrame:
    """Per serving table and tenant: row counts, update-time range and distinct ids.

    With ``approximate`` the distinct count is the estimate of a sketch of
    ``2 ** log2_size`` cells, which needs no exchange of ids.
    """
    parts = []
    for name, table in serving.items():
        is_cur = F.col("is_current") if "is_current" in table.columns else F.lit(True)
        distinct = (F.hll_sketch_estimate(F.hll_sketch_agg("id", log2_size)).alias("distinct_ids_approx") if approximate
                    else F.count_distinct("id").alias("distinct_ids"))
        parts.append(table.groupBy("tenant_id").agg(
            F.count(F.lit(1)).alias("total"), F.count_if(is_cur).cast("bigint").alias("current"),
            F.min("last_updated").alias("earliest"), F.max("last_updated").alias("latest"), distinct)
            .withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("historical", F.col("total") - F.col("current"))
    if approximate:
        return out.select("table_name", "tenant_id", "total", "distinct_ids_approx")
    return out.select("table_name", "tenant_id", "total", "current", "historical", "earliest", "latest",
                      "distinct_ids")


def ticket_time_rollup(current_tickets: DataFrame, entries: DataFrame) -> DataFrame:
    """Per current ticket: entries logged against it, logged and billable hours, budget check."""
    per_ticket = ticket_link(entries).groupBy("tenant_id", F.col("charge_to_id").alias("ticket_id")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("actual_hours").alias("logged_hours"),
        F.sum(F.when(is_billable(), F.col("actual_hours"))).alias("billable_hours"))
    t = current_tickets.select("tenant_id", F.col("id").alias("ticket_id"), "actual_hours", "budget_hours")
    joined = t.join(per_ticket, ["tenant_id", "ticket_id"], "left")
    logged = F.coalesce(F.col("logged_hours"), F.lit(0.0))
    return joined.select(
        "tenant_id", "ticket_id", F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        logged.alias("logged_hours"), F.coalesce(F.col("billable_hours"), F.lit(0.0)).alias("billable_hours"),
        "actual_hours", "budget_hours",
        F.coalesce(F.col("budget_hours").isNotNull() & (logged > F.col("budget_hours")), F.lit(False))
        .alias("over_budget"))


def company_overview(companies: DataFrame, contacts: DataFrame, current_tickets: DataFrame,
                     entries: DataFrame) -> DataFrame:
    """Per company: contacts, current and open tickets and hours logged (children aggregated first)."""
    c = contacts.groupBy("tenant_id", "company_id").agg(F.count(F.lit(1)).alias("contacts"))
    open_ = ~F.coalesce(F.col("status").isin(*CLOSED_STATUSES), F.lit(False))
    t = current_tickets.groupBy("tenant_id", "company_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(open_).alias("open_tickets"))
    h = entries.groupBy("tenant_id", "company_id").agg(F.sum("actual_hours").alias("hours"))
    base = companies.select("tenant_id", F.col("id").alias("company_id"), "company_name")
    out = base.join(c, ["tenant_id", "company_id"], "left").join(t, ["tenant_id", "company_id"], "left") \
        .join(h, ["tenant_id", "company_id"], "left")
    return out.select("tenant_id", "company_id", "company_name",
                      F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"),
                      F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
                      F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
                      F.coalesce("hours", F.lit(0.0)).alias("hours"))


def record_age(current: DataFrame, as_of: datetime | str) -> DataFrame:
    """Whole seconds from ``last_updated`` to ``as_of``, truncated toward zero."""
    diff = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("last_updated"))
    return current.select("tenant_id", "id", diff.alias("_d")) \
        .select("tenant_id", "id", F.expr("_d div 1000000").cast("bigint").alias("age_seconds"))


def export_rows(current: DataFrame, columns: list[str]) -> DataFrame:
    """Shape rows for consumers by declared type: timestamps as ISO text in UTC
    (``yyyy-MM-ddTHH:mm:ss.SSSZ``), other types kept as they are."""
    types = dict(current.dtypes)
    out = []
    for c in columns:
        if types[c] == "timestamp":
            out.append(format_utc(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias(c))
        elif types[c] in ("double", "float"):
            out.append(F.col(c).cast("double").alias(c))
        elif types[c] in ("int", "bigint", "smallint", "tinyint"):
            out.append(F.col(c).cast("bigint").alias(c))
        elif types[c] == "boolean":
            out.append(F.col(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return current.select(*out)


def top_tenant(df: DataFrame) -> DataFrame:
    """The tenant with the most rows (ties: smallest id), as a one-row DataFrame."""
    return (df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_rows"))
            .orderBy(F.desc("_rows"), F.asc("tenant_id")).limit(1).select("tenant_id"))


def paginate(rows: DataFrame, order: list[Column], page: int, size: int, key: str = "tenant_id") -> DataFrame:
    """One 1-based page of one tenant's ``rows`` in ``order``, with total, page count and flags.

    Only ``page * size`` rows are ever ordered (a top-k, not a full sort);
    the total is a per-tenant count joined on ``key``.
    """
    skip = (page - 1) * size
    page_rows = rows.orderBy(*order).limit(skip + size).offset(skip)
    total = rows.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    numbered = page_rows.withColumn("position", (F.lit(skip) + F.row_number().over(Window.orderBy(*order))).cast("int"))
    pages = F.ceil(F.col("total") / F.lit(size)).cast("int")
    return (numbered.join(total, key)
            .withColumn("total_pages", pages)
            .withColumn("has_next", F.lit(page) < pages)
            .withColumn("has_prev", F.lit(page > 1)))


def first_n_per_group(rows: DataFrame, groups: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their rank 1..n.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so at most ``n`` rows per group leave each map task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def top_companies(current_tickets: DataFrame, metric: str = "tickets", k: int = 10,
                  as_of: datetime | str | None = None, period: str = "all") -> DataFrame:
    """The top ``k`` companies of each tenant by ``tickets`` or ``hours``, with ticket
    count, total and average hours of their current tickets (created in the period)."""
    rows = current_tickets.filter(F.col("company_id").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.coalesce(in_period(F.col("created_date"), as_of, period), F.lit(False)))
    per = rows.groupBy("tenant_id", "company_id").agg(
        F.max("company_name").alias("company_name"), F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("actual_hours"), F.lit(0.0)).alias("total_hours"), F.avg("actual_hours").alias("avg_hours"))
    key = F.col("tickets") if metric == "tickets" else F.col("total_hours")
    ranked = first_n_per_group(per, ["tenant_id"], [key.desc(), F.col("company_id").asc()], k)
    return ranked.select("tenant_id", "rank", "company_id", "company_name", "tickets", "total_hours", "avg_hours")
