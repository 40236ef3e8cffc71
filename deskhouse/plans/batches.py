"""A canonical layer whose batches can be replaced one by one.

A batch is the rows of one ``tenant_id`` and ``batch_id``. Sources land many
small batches, so batches share files: rows are partitioned by run and tenant
and sorted by batch, which lets a scan for some batches skip most of a file.
Each run only adds files, and last of all publishes the list of batches that it
wrote. Readers take every batch from the newest run that published it. Replacing
a batch thus leaves the files of all others as they are, and a failed run changes
nothing.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskhouse.operators import canonical as canon
from deskhouse.operators.scd import ts_lit
from deskhouse.plans.mappings import TableSpec
from deskhouse.plans.warehouse import write_canonical
from deskhouse.sources.published import read_or_empty

BATCH = ["tenant_id", "batch_id"]
LOG = "run long, tenant_id string, batch_id string"


def _same_batch(other: str = "_") -> Column:
    """Equal batch keys, nulls included; the other side's columns carry a prefix."""
    return F.col("tenant_id").eqNullSafe(F.col(f"{other}tenant_id")) \
        & F.col("batch_id").eqNullSafe(F.col(f"{other}batch_id"))


def _prefixed(batches: DataFrame) -> DataFrame:
    return batches.select(*[F.col(c).alias(f"_{c}") for c in batches.columns])


def store_batches(rows: DataFrame, batches: DataFrame, root: str) -> int:
    """Store ``rows`` as the whole content of ``batches`` in the layer under ``root``; returns the run's number.

    ``rows`` carry ``missing``, their absent required fields. A batch without
    rows becomes empty.
    """
    run = time.time_ns()
    write_canonical(rows, f"{root}/rows/run={run}", by_batch=False)
    batches.select(F.lit(run).alias("run"), *BATCH).distinct().write.mode("append").parquet(f"{root}/published")
    return run


def stored_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every batch from the newest ``run`` that published it; those with ``missing`` fields are in quarantine."""
    newest = _prefixed(read_or_empty(spark, f"{root}/published", LOG).groupBy(*BATCH).agg(F.max("run").alias("run")))
    rows = read_or_empty(spark, f"{root}/rows", T.StructType([*schema.fields, T.StructField("run", T.LongType())]))
    return rows.join(newest, _same_batch() & (F.col("run") == F.col("_run")), "left_semi")


def map_batches(landed: DataFrame, spec: TableSpec, service: str, endpoint: str) -> DataFrame:
    """Landed records as rows of the layer, by the mapping in ``spec``."""
    rows = canon.stamp(canon.map_landed(landed, spec, service, endpoint), spec)
    return rows.withColumn("missing", canon.missing_required(spec))


def remap_recent(landed: DataFrame, spec: TableSpec, service: str, endpoint: str, root: str, as_of: datetime,
                 hours: int = 72) -> int:
    """Map again every batch with a record landed in the ``hours`` before ``as_of``, and replace exactly those.

    A batch is mapped whole, its earlier records included. Returns the run's number.
    """
    recent = landed.filter((F.col("landed_at") > ts_lit(as_of - timedelta(hours=hours)))
                           & (F.col("landed_at") < ts_lit(as_of))).select(*BATCH).distinct()
    whole = landed.join(_prefixed(recent), _same_batch(), "left_semi")
    return store_batches(map_batches(whole, spec, service, endpoint), recent, root)
