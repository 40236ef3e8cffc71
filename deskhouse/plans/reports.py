"""Report jobs over the serving tables of one source folder.

Each job takes ``(spark, source_dir)`` and keyword parameters and returns a
DataFrame. The serving tables come from the shared ``Warehouse`` of the
session, so consecutive reports read the same written tables.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.operators import analytics as A
from deskhouse.operators import search as S
from deskhouse.operators import ticket_history as H
from deskhouse.operators.scd import as_of_versions
from deskhouse.plans.mappings import TABLE_NAMES
from deskhouse.plans.warehouse import DEFAULT_AS_OF, Warehouse


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.shared(spark, source_dir)


def _serving_all(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.serving(t) for t in TABLE_NAMES}


def dashboard_summary(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      period: str = "30d") -> DataFrame:
    """Total, current and recent rows of each entity per tenant."""
    wh = _wh(spark, source_dir)
    return A.dashboard_summary(_serving_all(wh), as_of, period)


def ticket_status_distribution(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                               period: str = "30d") -> DataFrame:
    """Current tickets created in the period per tenant and status, with hours."""
    return A.ticket_status_distribution(_wh(spark, source_dir).current("tickets"), as_of, period)


def ticket_status_now(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current tickets and their hours per tenant and status."""
    return A.ticket_status_now(_wh(spark, source_dir).current("tickets"))


def time_entry_summary(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       period: str = "30d") -> DataFrame:
    """Time entries in the period per tenant and member."""
    return A.time_entry_summary(_wh(spark, source_dir).serving("time_entries"), as_of, period)


def time_entry_daily(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     period: str = "30d") -> DataFrame:
    """Time entries in the period per tenant and UTC day."""
    return A.time_entry_daily(_wh(spark, source_dir).serving("time_entries"), as_of, period)


def company_analytics(spark: SparkSession, source_dir: str, start: str = "2024-07-01",
                      end: str = "2025-06-30") -> DataFrame:
    """Companies, active companies, employees and revenue per tenant over a date range."""
    return A.company_analytics(_wh(spark, source_dir).serving("companies"), start, end)


def ticket_trends(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  period: str = "30d") -> DataFrame:
    """Tickets, closed tickets and average hours per tenant and creation day."""
    return A.ticket_trends(_wh(spark, source_dir).current("tickets"), as_of, period)


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, update-time range and exact distinct ids per serving table and tenant."""
    return A.table_stats(_serving_all(_wh(spark, source_dir)))


def table_stats_approx(spark: SparkSession, source_dir: str, log2_size: int = 14) -> DataFrame:
    """As ``table_stats`` with a HyperLogLog++ estimate of distinct ids."""
    return A.table_stats(_serving_all(_wh(spark, source_dir)), approximate=True, log2_size=log2_size)


def ticket_time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time logged against each current ticket, against its actual and budget hours."""
    wh = _wh(spark, source_dir)
    return A.ticket_time_rollup(wh.current("tickets"), wh.serving("time_entries"))


def company_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts, current and open tickets and hours per company."""
    wh = _wh(spark, source_dir)
    return A.company_overview(wh.serving("companies"), wh.serving("contacts"), wh.current("tickets"),
                              wh.serving("time_entries"))


def record_age(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole seconds since each current ticket's last update."""
    return A.record_age(_wh(spark, source_dir).current("tickets"), as_of)


def export_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current tickets shaped for consumers by declared column type."""
    cols = ["tenant_id", "id", "created_date", "last_updated", "actual_hours", "approved", "last_updated_by"]
    return A.export_rows(_wh(spark, source_dir).current("tickets"), cols)


def scd2_as_of(spark: SparkSession, source_dir: str, instant: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """The ticket version valid at ``instant`` for every ticket that existed then."""
    hist = _wh(spark, source_dir).serving("tickets")
    return as_of_versions(hist, instant).select("tenant_id", "id", "status", "record_version",
                                                "effective_start_date")


def paginate(spark: SparkSession, source_dir: str, page: int = 3, size: int = 20) -> DataFrame:
    """One page of the company list of the tenant with the most companies."""
    companies = _wh(spark, source_dir).serving("companies")
    tenant = A.top_tenant(companies)
    rows = companies.join(tenant, "tenant_id", "left_semi")
    out = A.paginate(rows, [F.col("company_name").asc_nulls_last(), F.col("id").asc()], page, size)
    return out.select("position", "id", "company_name", "total", "total_pages", "has_next", "has_prev")


def tenant_current_view(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """Closed current tickets of the tenant with the most landed ticket rows, newest first."""
    wh = _wh(spark, source_dir)
    tenant = A.top_tenant(wh.landed("tickets").select("tenant_id"))
    return S.tenant_current_view(wh.serving("tickets"), tenant, predicate=F.col("status") == "Closed",
                                 order=[F.col("last_updated").desc(), F.col("id").asc()], limit=limit,
                                 columns=["tenant_id", "id", "summary", "status", "company_id", "last_updated"])


def search_companies(spark: SparkSession, source_dir: str, term: str = "water",
                     activity: str = "active") -> DataFrame:
    """Current companies whose name contains ``term``, by activity."""
    return S.search_companies(_wh(spark, source_dir).serving("companies"), term, activity)


def search_contacts(spark: SparkSession, source_dir: str, term: str = "ost", active: bool | None = True,
                    company_id: str | None = None) -> DataFrame:
    """Current contacts matching ``term`` by name or e-mail, activity and company."""
    return S.search_contacts(_wh(spark, source_dir).serving("contacts"), term, active, company_id)


def search_tickets(spark: SparkSession, source_dir: str, term: str = "printer", status: str | None = None,
                   priority: str | None = "Priority 2 - High", company_id: str | None = None,
                   created_from: str | None = "2025-01-01T00:00:00Z",
                   created_to: str | None = "2025-07-01T00:00:00Z") -> DataFrame:
    """Current tickets matching text and filters."""
    return S.search_tickets(_wh(spark, source_dir).current("tickets"), term, status, priority, company_id,
                            created_from, created_to)


def search_time_entries(spark: SparkSession, source_dir: str, billable: bool | None = True,
                        start_from: str | None = "2025-06-01T00:00:00Z",
                        start_to: str | None = "2025-07-01T00:00:00Z", ticket_id: str | None = None,
                        member_id: str | None = None, company_id: str | None = None) -> DataFrame:
    """Current time entries by ticket, member, company, date range and billable flag."""
    return S.search_time_entries(_wh(spark, source_dir).serving("time_entries"), billable, start_from, start_to,
                                 ticket_id, member_id, company_id)


def child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Children of every parent within its tenant: company tickets and contacts, ticket time."""
    wh = _wh(spark, source_dir)
    return S.child_rows(wh.serving("companies"), wh.serving("contacts"), wh.current("tickets"),
                        wh.serving("time_entries"))


def entity_lookup(spark: SparkSession, source_dir: str, keys: DataFrame) -> DataFrame:
    """The current ticket for each requested ``(tenant_id, id)`` key."""
    return S.lookup(_wh(spark, source_dir).current("tickets"), keys) \
        .select("tenant_id", "id", "summary", "status", "last_updated")


def top_companies(spark: SparkSession, source_dir: str, metric: str = "tickets", k: int = 10) -> DataFrame:
    """The top companies of each tenant by current tickets (or hours)."""
    return A.top_companies(_wh(spark, source_dir).current("tickets"), metric, k)


def orphan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies, contacts and tickets that serving rows name but the warehouse lacks."""
    wh = _wh(spark, source_dir)
    return S.orphan_links(wh.serving("companies"), wh.serving("contacts"), wh.current("tickets"),
                          wh.serving("time_entries"))


def ticket_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a ticket's status, priority or owner, with its time and author."""
    return H.audit_trail(_wh(spark, source_dir).serving("tickets"))


def ticket_backlog_daily(spark: SparkSession, source_dir: str, last_day: date | None = None) -> DataFrame:
    """Open and closed tickets of each tenant at the end of every day, without gaps."""
    return H.backlog_daily(_wh(spark, source_dir).serving("tickets"),
                           last_day or (DEFAULT_AS_OF - timedelta(days=1)).date())


def ticket_time_in_status(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long each ticket was in each status, and how often it entered it."""
    return H.time_in_status(_wh(spark, source_dir).serving("tickets"), as_of)


def time_entry_ticket_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each time entry on a ticket with the ticket's state when the work began."""
    wh = _wh(spark, source_dir)
    entries = wh.serving("time_entries").filter(F.col("charge_to_type").endswith("Ticket")).select(
        "tenant_id", F.col("id").alias("entry_id"), F.col("charge_to_id").alias("ticket_id"), "time_start",
        "actual_hours")
    versions = wh.serving("tickets").withColumnRenamed("id", "ticket_id")
    return H.state_at_event(entries, versions, ["tenant_id", "ticket_id"], "time_start", "effective_start_date",
                            ["record_version", "status", "priority", "owner_id"])
