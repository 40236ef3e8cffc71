"""Approximate reports stay within their stated error of exact answers."""

import os

import duckdb

from deskhouse.plans import reports, telemetry


def test_percentiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = con.execute(f"""
        SELECT epoch_us(ts) - epoch_us(ts) % 3600000000 AS h, name, dimensions.tenant_id AS tenant_id, count(*) AS n,
               quantile_disc(value, 0.94), quantile_disc(value, 0.96), quantile_disc(value, 0.98), max(value)
        FROM read_parquet('{folder}/metric_points.parquet') WHERE value IS NOT NULL GROUP BY ALL""").fetchall()
    want = {(h, name, tenant): rest for h, name, tenant, *rest in exact}
    got = telemetry.metric_percentiles_approx(spark, folder).selectExpr(
        "unix_micros(hour) AS h", "name", "tenant_id", "points", "p95_approx", "p99_approx").collect()
    assert len(got) == len(want)
    for r in got:
        n, lo95, hi95, lo99, hi99 = want[(r["h"], r["name"], r["tenant_id"])]
        assert r["points"] == n
        assert lo95 <= r["p95_approx"] <= hi95
        assert lo99 <= r["p99_approx"] <= hi99


def test_distinct_ids_within_error(spark, sf_small):
    exact = {(r["table_name"], r["tenant_id"]): r["distinct_ids"] for r in reports.table_stats(spark, sf_small).collect()}
    approx = reports.table_stats_approx(spark, sf_small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        n = exact[(r["table_name"], r["tenant_id"])]
        err = abs(r["distinct_ids_approx"] - n)
        assert (err <= 0.05 * n) if n > 1000 else (err <= 5)
