"""Jobs over the sample tables compared with their DuckDB reference SQL."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from deskhouse.plans import maintenance

TABLES = ["cw_ticket_records", "cw_time_records", "api_pages", "ticket_versions", "tenant_services", "sync_marks",
          "pipeline_jobs", "chunk_results", "backfill_jobs", "metric_points", "log_events"]


def _norm(v):
    if isinstance(v, list):
        return ("list", tuple(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (v - epoch) // dt.timedelta(microseconds=1))
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", round(float(v), 6))
    return ("v", v)


def _key(row):
    return tuple((x[0], "" if x[1] is None else str(x[1])) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = os.path.join(data_root, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


def test_history_in_many_pieces_matches_reference_sql(spark, duck):
    con, folder = duck
    got = _rows(maintenance.scd2_history(spark, folder, pieces=50).collect())
    want = _rows(con.execute(maintenance.SCD2_HISTORY_SQL).fetchall())
    assert got == want
