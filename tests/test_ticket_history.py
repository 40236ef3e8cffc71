"""Reports over ticket versions, on small made-up rows and against plain Python."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from deskhouse.operators import ticket_history as H
from deskhouse.plans import maintenance

T0 = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
HISTORY = ("tenant_id string, id string, status string, priority string, owner_id string, last_updated_by string, "
           "effective_start_date timestamp, effective_end_date timestamp, record_version int")


def _day(n, hour=12):
    return T0.replace(hour=hour) + timedelta(days=n)


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame([
        ("a", "1", "New", "low", None, "x", _day(0), _day(1), 1),
        ("a", "1", "New", "high", None, "y", _day(1), _day(3), 2),
        ("a", "1", "Closed", "high", "7", "z", _day(3), _day(5), 3),
        ("a", "1", "New", "high", "7", "z", _day(5), None, 4),
        ("a", "2", None, None, None, None, _day(2), _day(2, 15), 1),
        ("a", "2", "Closed", None, None, "w", _day(2, 15), None, 2),
        ("b", "1", "New", "low", None, "x", _day(9), None, 1)], HISTORY)


def test_audit_trail(history):
    got = {(r.tenant_id, r.id, r.field, r.old_value, r.new_value, r.changed_by) for r in H.audit_trail(history).collect()}
    assert got == {("a", "1", "priority", "low", "high", "y"), ("a", "1", "status", "New", "Closed", "z"),
                   ("a", "1", "owner_id", None, "7", "z"), ("a", "1", "status", "Closed", "New", "z"),
                   ("a", "2", "status", None, "Closed", "w")}


def test_time_in_status(history):
    got = {(r.tenant_id, r.id, r.status): (r.visits, r.hours, r.is_now)
           for r in H.time_in_status(history, _day(7)).collect()}
    assert got == {("a", "1", "New"): (2, 120.0, True), ("a", "1", "Closed"): (1, 48.0, False),
                   ("a", "2", None): (1, 3.0, False), ("a", "2", "Closed"): (1, 117.0, True)}


def test_backlog_has_a_row_for_every_day(history):
    got = [(r.day, r.open_tickets, r.closed_tickets)
           for r in H.backlog_daily(history, date(2024, 1, 7)).orderBy("day").collect()]
    assert got == [(date(2024, 1, 1), 1, 0), (date(2024, 1, 2), 1, 0), (date(2024, 1, 3), 1, 1),
                   (date(2024, 1, 4), 0, 2), (date(2024, 1, 5), 0, 2), (date(2024, 1, 6), 1, 1), (date(2024, 1, 7), 1, 1)]


@pytest.mark.parametrize("pieces", [1, 12])
def test_state_at_event_matches_a_search_of_all_states(spark, pieces):
    rnd = random.Random(3)
    states = [("t", rnd.choice("ppppq"), T0 + timedelta(seconds=10 * i), i) for i in range(200)]
    events = [("t", rnd.choice(["p", "p", "q", "none", None]), None if i % 50 == 0 else
               T0 + timedelta(seconds=rnd.randint(-50, 2500)), i) for i in range(300)]
    events.append(("u", "p", T0 + timedelta(seconds=900), 999))  # the same key of another tenant
    got = H.state_at_event(spark.createDataFrame(events, "tenant string, k string, at timestamp, event int"),
                           spark.createDataFrame(states, "tenant string, k string, since timestamp, state int"),
                           ["tenant", "k"], "at", "since", ["state"], pieces)
    want = {e[3]: max([s[3] for s in states if e[2] and s[:2] == e[:2] and s[2] <= e[2]], default=None) for e in events}
    assert {r.event: r.state for r in got.collect()} == want and got.count() == len(events)


def test_maintenance_report_adds_up(spark, sf_small):
    rows = maintenance.maintenance_report(spark, sf_small).collect()
    left = maintenance.scd_maintenance(spark, sf_small).count()
    total = maintenance.scd2_stats(spark, sf_small).filter("tenant_id is null").first().total
    assert sum(r.rows_left for r in rows) == left and sum(r.deleted for r in rows) == total - left
    assert sum(r.issues_before for r in rows) == maintenance.scd2_validate(spark, sf_small).first().total_issues
