"""Raw file scans and schema alignment on small made-up files."""

import os

from pyspark.sql import types as T

from deskhouse.operators.schema import align


def test_align_drops_adds_and_fills_tenant(spark):
    target = T.StructType([T.StructField("tenant_id", T.StringType()), T.StructField("id", T.StringType()),
                           T.StructField("hours", T.DoubleType())])
    df = spark.createDataFrame([(7, "x")], "id int, extra string")
    row = align(df, target, tenant_id="t1").collect()[0]
    assert row.asDict() == {"tenant_id": "t1", "id": "7", "hours": None}
    kept = align(spark.createDataFrame([("t9", "1")], "tenant_id string, id string"), target, tenant_id="t1")
    assert kept.collect()[0]["tenant_id"] == "t9"
