"""Page unwrapping, path lookup, typing, gating and hashing on small made-up pages."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from deskhouse.operators import canonical as canon
from deskhouse.functions.hashing import content_hash
from deskhouse.operators.schema import flatten
from deskhouse.plans.mappings import COMPANIES, CONTACTS, TICKETS
from deskhouse.sources.pages import route_endpoints, unwrap_pages

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
PAGES = "tenant_id string, service string, endpoint string, request string, page_number int, fetched_at timestamp, http_status int, body string"


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES)


def test_unwrap_shapes(spark):
    # Made-up page bodies: an array, a data wrapper, an error object, HTML, an empty array, bad JSON.
    rows = [
        ("t1", "connectwise", "company/companies", "page=1", 1, T0, 200, json.dumps([{"id": 1}, 5, {"id": 2}])),
        ("t1", "servicenow", "core_company", "offset=0", 1, T0, 200, json.dumps({"data": [{"sys_id": "a"}], "x": 1})),
        ("t1", "servicenow", "core_company", "offset=0", 1, T0, 500, json.dumps({"data": [{"sys_id": "z"}]})),
        ("t1", "connectwise", "company/companies", "page=2", 2, T0, 200, json.dumps({"error": "boom"})),
        ("t1", "connectwise", "company/companies", "page=3", 3, T0, 200, "<html>oops</html>"),
        ("t1", "connectwise", "company/companies", "page=4", 4, T0, 200, "[]"),
        ("t1", "connectwise", "company/companies", "page=5", 5, T0, 200, "[{\"id\": 9"),
    ]
    recs = unwrap_pages(_pages(spark, rows)).orderBy("endpoint", "position").collect()
    got = [(r["endpoint"], r["position"], json.loads(r["record"])) for r in recs]
    assert got == [("company/companies", 1, {"id": 1}), ("company/companies", 3, {"id": 2}),
                   ("core_company", 1, {"sys_id": "a"})]
    assert {r["canonical_table"] for r in recs} == {"companies"}


def test_page_stored_twice_yields_records_twice(spark):
    body = json.dumps([{"id": 1, "name": "A"}])
    rows = [("t1", "connectwise", "company/companies", "page=1", 1, T0, 200, body)] * 2
    assert unwrap_pages(_pages(spark, rows)).count() == 2


def test_paths_exact_then_ignoring_case_and_typing(spark):
    # Made-up records with key-case drift, a null struct and text numbers.
    recs = [
        {"id": 250.0, "Name": "Acme", "status": {"name": "Active"}, "_info": {"lastUpdated": "2024-01-05T10:15:00Z"}},
        {"id": 251, "name": "Beta", "status": "flat text", "_info": None},
        {"id": None, "name": "", "status": None},
    ]
    pages = _pages(spark, [("t1", "connectwise", "company/companies", "p", 1, T0, 200, json.dumps(recs))])
    mapped = canon.map_json_records(unwrap_pages(pages), COMPANIES, "connectwise", "company/companies", F.lit("b"))
    rows = {r["company_name"]: r for r in mapped.collect()}
    assert rows["Acme"]["id"] == "250" and rows["Acme"]["status"] == "Active"
    assert rows["Acme"]["last_updated"].replace(tzinfo=None) == datetime(2024, 1, 5, 10, 15)
    assert rows["Beta"]["status"] is None and rows["Beta"]["last_updated"] is None
    passed, failed = canon.gate(mapped, COMPANIES)
    assert passed.count() == 2
    assert [r["missing"] for r in failed.collect()] == [["id"]]


def test_servicenow_text_values_are_typed(spark):
    recs = [{"sys_id": "x", "name": "Co", "employees": "3.7", "sys_updated_on": "2021-10-20 16:14:34"}]
    pages = _pages(spark, [("t1", "servicenow", "core_company", "p", 1, T0, 200, json.dumps({"data": recs}))])
    row = canon.map_json_records(unwrap_pages(pages), COMPANIES, "servicenow", "core_company", F.lit("b")).collect()[0]
    assert row["number_of_employees"] == 3
    assert row["last_updated"].replace(tzinfo=None) == datetime(2021, 10, 20, 16, 14, 34)


def test_nested_dot_paths(spark):
    recs = [{"sys_id": "u", "first_name": "Ann", "company": {"sys_id": "c1", "name": "Co"}, "department": {"name": "IT"}}]
    pages = _pages(spark, [("t1", "servicenow", "sys_user", "p", 1, T0, 200, json.dumps({"data": recs}))])
    row = canon.map_json_records(unwrap_pages(pages), CONTACTS, "servicenow", "sys_user", F.lit("b")).collect()[0]
    assert (row["company_id"], row["company_name"], row["department"]) == ("c1", "Co", "IT")


def test_unmapped_endpoint_is_refused(spark):
    pages = _pages(spark, [("t1", "salesforce", "Case", "p", 1, T0, 200, "[]")])
    try:
        canon.map_json_records(unwrap_pages(pages), TICKETS, "salesforce", "Case", F.lit("b"))
    except ValueError as exc:
        assert "Case" in str(exc)
    else:
        raise AssertionError("Case has no ticket mapping and must be refused")


def test_hash_ignores_scd_and_ingestion_columns(spark):
    df = spark.createDataFrame([("1", "a", None, T0), ("1", "a", None, datetime(2030, 1, 1, tzinfo=timezone.utc)),
                                ("1", "b", None, T0), ("1", "a", "x", T0)],
                               "id string, status string, note string, ingestion_timestamp timestamp")
    hashes = [r[0] for r in df.select(content_hash(["id", "status", "note", "ingestion_timestamp"])).collect()]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3 and all(len(h) == 32 for h in hashes)


def test_route_endpoints(spark):
    rows = [("t", s, e, "p", 1, T0, 200, "[]") for s, e in
            [("connectwise", "service/tickets"), ("servicenow", "incident"), ("salesforce", "Case"),
             ("salesforce", "Account"), ("x", "unknown/thing")]]
    got = {(r["endpoint"], r["canonical_table"], r["data_class"]) for r in route_endpoints(_pages(spark, rows)).collect()}
    assert got == {("service/tickets", "tickets", "transactional"), ("incident", "tickets", "transactional"),
                   ("Case", "tickets", "transactional"), ("Account", "companies", "master"),
                   ("unknown/thing", "unknown/thing", None)}


def test_flatten(spark):
    df = spark.createDataFrame([({"b": 1}, [], [1])], "a struct<b:int>, c array<int>, d array<int>")
    row = flatten(df).collect()[0]
    assert row.asDict() == {"a__b": 1, "c": None, "d": "[1]"}
