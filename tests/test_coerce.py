"""Conversions of dirty raw values, checked against hand-worked vectors."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from deskhouse.functions import coerce as C


def _one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr).collect()[0][0]


@pytest.mark.parametrize("raw,expected", [
    ("01/02/2023", date(2023, 1, 2)),
    ("15/01/2023", date(2023, 1, 15)),
    ("1700000000", date(2023, 11, 14)),
    ("1700000000000", date(2023, 11, 14)),
    ("2024-01-05", date(2024, 1, 5)),
    ("2024-01-05T23:30:00-05:00", date(2024, 1, 6)),
    ("11/21/2023 14:50:40", date(2023, 11, 21)),
    ("2024/1/5", date(2024, 1, 5)),
    ("5-1-2024", date(2024, 1, 5)),
    ("NA", None), ("0000-00-00", None), ("0", None), ("12345", None), ("1899-12-31", None),
    ("  ", None), (None, None), ("garbage", None),
])
def test_coerce_date(spark, raw, expected):
    assert _one(spark, C.coerce_date("v"), raw) == expected


UTC = timezone.utc


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-05T10:15:00Z", datetime(2024, 1, 5, 10, 15, tzinfo=UTC)),
    ("2024-02-22T03:38:13.123+00:00", datetime(2024, 2, 22, 3, 38, 13, 123000, tzinfo=UTC)),
    ("2019-06-22T15:17:06.000+0000", datetime(2019, 6, 22, 15, 17, 6, tzinfo=UTC)),
    ("2021-10-20 16:14:34", datetime(2021, 10, 20, 16, 14, 34, tzinfo=UTC)),
    ("2024-01-05T10:15Z", datetime(2024, 1, 5, 10, 15, tzinfo=UTC)),
    ("1/12/2024 09:58:08", datetime(2024, 1, 12, 9, 58, 8, tzinfo=UTC)),
    ("1722883847000", datetime(2024, 8, 5, 18, 50, 47, tzinfo=UTC)),
    ("2024-01-05T10:15:00.123456+05:30", datetime(2024, 1, 5, 4, 45, 0, 123456, tzinfo=UTC)),
    ("0000-00-00T00:00:00Z", None), ("", None), ("null", None), ("now", None), ("2023", None),
])
def test_coerce_timestamp(spark, raw, expected):
    got = _one(spark, F.unix_micros(C.coerce_timestamp("v")), raw)
    want = None if expected is None else int(expected.timestamp()) * 1_000_000 + expected.microsecond
    assert got == want


def test_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-10-20 16:14:34",), ("1/12/2024 09:58:08",), ("2024-01-05",)], "v string")
    rows_utc = [r[0] for r in df.select(F.unix_micros(C.coerce_timestamp("v"))).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows_ny = [r[0] for r in df.select(F.unix_micros(C.coerce_timestamp("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows_utc == rows_ny == [1634746474000000, 1705053488000000, 1704412800000000]


def test_failed_flag_only_for_non_blank(spark):
    df = spark.createDataFrame([("bad",), ("",), (None,), ("null",), ("2024-01-05",)], "v string")
    got = [r[0] for r in df.select(C.conversion_failed("v", C.timestamp_sql("v"))).collect()]
    assert got == [True, False, False, False, False]


@pytest.mark.parametrize("raw,as_double,as_bigint,failed", [
    ("3.7", 3.7, 3, False), ("-3.7", -3.7, -3, False), ("", None, None, False), (None, None, None, False),
    ("NaN", None, None, False), ("12abc", None, None, True), (" 42 ", 42.0, 42, False),
])
def test_coerce_numbers(spark, raw, as_double, as_bigint, failed):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(C.coerce_double("v"), C.coerce_bigint("v"), C.number_failed("v")).collect()[0]
    assert (row[0], row[1], row[2]) == (as_double, as_bigint, failed)


@pytest.mark.parametrize("raw", ["12d", "3f", "0x1p3"])
def test_numbers_with_suffixes_fail(spark, raw):
    row = spark.createDataFrame([(raw,)], "v string").select(C.coerce_double("v"), C.number_failed("v")).first()
    assert (row[0], row[1]) == (None, True)


@pytest.mark.parametrize("raw,value,failed", [
    ("ON", True, False), ("no", False, False), (" Yes ", True, False), ("0", False, False),
    ("maybe", None, True), ("", None, False), (None, None, False), ("y", None, True),
])
def test_coerce_flags(spark, raw, value, failed):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(C.coerce_flag("v"), C.flag_failed("v")).collect()[0]
    assert (row[0], row[1]) == (value, failed)


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-05T10:15:00Z", "2024-01-05T10:15:00Z"),
    ("2024-01-05T10:15:00.987Z", "2024-01-05T10:15:00Z"),
    ("2024-01-05 10:15:00", "2024-01-05T10:15:00Z"),
    ("1/12/2024 09:58:08", "2024-01-12T09:58:08Z"),
    ("2024-01-05", "2024-01-05T00:00:00Z"),
    ("1722883847000", "1722883847000"),
    ("2024-02-22T03:38:13.123+00:00", "2024-02-22T03:38:13.123+00:00"),
    ("", None), (None, None),
])
def test_normalize_datetime(spark, raw, expected):
    assert _one(spark, C.normalize_datetime("v"), raw) == expected


def test_number_like_text_is_not_a_number(spark):
    from deskhouse.functions.coerce import double_sql
    texts = ["12d", "3f", "0x1p3", "NaN", "Infinity", " 1.5e3 ", "-.5", "7."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string").selectExpr("i", f"{double_sql('x')} AS d")
    assert [r.d for r in sorted(rows.collect())] == [None] * 5 + [1500.0, -0.5, 7.0]


def test_year_limit_holds_in_utc(spark):
    texts = {"2100-12-31T23:30:00-05:00": None, "1899-12-31T23:00:00-05:00": "1900-01-01T04:00:00Z",
             "1900-01-01T01:00:00+02:00": None, "2101-01-01T01:00:00+02:00": "2100-12-31T23:00:00Z",
             "2100-12-31": "2100-12-31T00:00:00Z", "2101-01-01": None, "1899-12-31": None, "2024-02-30": None}
    rows = spark.createDataFrame([(t,) for t in texts], "raw string")
    found = rows.select("raw", C.format_utc(C.coerce_timestamp("raw")).alias("value"),
                        C.coerce_date("raw").cast("string").alias("day")).collect()
    assert {r.raw: r.value for r in found} == texts
    assert {r.raw: r.day for r in found} == {t: v and v[:10] for t, v in texts.items()}


def test_normalized_text_may_have_any_year(spark):
    rows = spark.createDataFrame([("1650-01-02",), ("3/4/2500 5:06:07",), ("2650-01-02T03:04:05.5Z",)], "raw string")
    assert [r[0] for r in rows.select(C.normalize_datetime("raw")).collect()] == \
        ["1650-01-02T00:00:00Z", "2500-03-04T05:06:07Z", "2650-01-02T03:04:05Z"]
