"""Report jobs against plain pandas computations over the same serving tables."""

import math
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from deskhouse.plans import reports
from deskhouse.plans.warehouse import Warehouse

AS_OF = pd.Timestamp("2025-07-01T00:00:00Z")


@pytest.fixture(scope="module")
def served(spark, sf_small):
    wh = Warehouse.shared(spark, sf_small)
    frames = {}
    for t in ["tickets", "time_entries", "companies", "contacts"]:
        pdf = wh.serving(t).toPandas()
        for c in pdf.columns:
            if str(pdf[c].dtype).startswith("datetime64"):
                pdf[c] = pd.to_datetime(pdf[c]).dt.tz_localize("UTC") if pdf[c].dt.tz is None else pdf[c]
        frames[t] = pdf
    return frames


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(float(a) - float(b)) < 1e-6


def _as_dict(rows, key, cols):
    return {tuple(r[k] for k in key): tuple(r[c] for c in cols) for r in rows}


def test_ticket_status_now(spark, sf_small, served):
    t = served["tickets"]
    cur = t[t["is_current"]]
    want = {}
    for (tenant, status), g in cur.groupby(["tenant_id", cur["status"].fillna("\0")], dropna=False):
        hours = g["actual_hours"].dropna()
        want[(tenant, None if status == "\0" else status)] = (len(g), hours.sum() if len(hours) else None)
    got = _as_dict(reports.ticket_status_now(spark, sf_small).collect(), ["tenant_id", "status"], ["tickets", "total_hours"])
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and _close(got[k][1], want[k][1])


def test_time_entry_daily(spark, sf_small, served):
    e = served["time_entries"]
    e = e[(e["time_start"] >= AS_OF - pd.Timedelta(days=30)) & (e["time_start"] < AS_OF)]
    want = {}
    for (tenant, day), g in e.groupby(["tenant_id", e["time_start"].dt.date]):
        bill = g["billable_option"] == "Billable"
        want[(tenant, day)] = (len(g), g["actual_hours"].sum(), g.loc[bill, "actual_hours"].sum(),
                               g.loc[~bill, "actual_hours"].sum())
    got = _as_dict(reports.time_entry_daily(spark, sf_small).collect(), ["tenant_id", "day"],
                   ["entries", "total_hours", "billable_hours", "non_billable_hours"])
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and all(_close(a, b) for a, b in zip(got[k][1:], want[k][1:]))


def test_ticket_time_rollup(spark, sf_small, served):
    t = served["tickets"]
    cur = t[t["is_current"]]
    e = served["time_entries"]
    linked = e[e["charge_to_type"].fillna("").str.endswith("Ticket") & e["charge_to_id"].notna()]
    agg = linked.groupby(["tenant_id", "charge_to_id"]).agg(n=("id", "size"), h=("actual_hours", "sum"))
    got = _as_dict(reports.ticket_time_rollup(spark, sf_small).collect(), ["tenant_id", "ticket_id"],
                   ["entries", "logged_hours", "over_budget"])
    assert len(got) == len(cur)
    for _, r in cur.iterrows():
        k = (r["tenant_id"], r["id"])
        n, h = (agg.loc[k, "n"], agg.loc[k, "h"]) if k in agg.index else (0, 0.0)
        over = bool(pd.notna(r["budget_hours"]) and h > r["budget_hours"])
        assert got[k][0] == n and _close(got[k][1], h) and got[k][2] == over


def test_company_overview(spark, sf_small, served):
    c, ct, t = served["companies"], served["contacts"], served["tickets"]
    cur = t[t["is_current"]]
    got = _as_dict(reports.company_overview(spark, sf_small).collect(), ["tenant_id", "company_id"],
                   ["contacts", "tickets", "open_tickets"])
    assert len(got) == len(c)
    for _, r in c.iterrows():
        k = (r["tenant_id"], r["id"])
        mine = cur[(cur["tenant_id"] == k[0]) & (cur["company_id"] == k[1])]
        opened = (~mine["status"].isin(["Closed", "Resolved"])).sum()
        n_contacts = ((ct["tenant_id"] == k[0]) & (ct["company_id"] == k[1])).sum()
        assert got[k] == (n_contacts, len(mine), opened)


def test_history_invariants(served):
    t = served["tickets"]
    for _, g in t.groupby(["tenant_id", "id"]):
        g = g.sort_values("effective_start_date")
        assert g["is_current"].sum() == 1
        assert list(g["record_version"]) == list(range(1, len(g) + 1))
        ends = list(g["effective_end_date"])
        starts = list(g["effective_start_date"])
        assert all(ends[i] == starts[i + 1] for i in range(len(g) - 1)) and pd.isna(ends[-1])


def test_approximate_distinct_counts_stay_within_five_percent(spark):
    from deskhouse.operators.analytics import table_stats
    rows = spark.range(200_000).selectExpr("concat('t', id % 200) AS tenant_id", "cast(id AS string) AS id",
                                           "current_timestamp() AS last_updated")
    found = table_stats({"tickets": rows}, approximate=True).collect()
    assert len(found) == 200 and all(abs(r.distinct_ids_approx - 1000) <= 50 for r in found)
