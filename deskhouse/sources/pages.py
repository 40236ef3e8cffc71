"""Recorded API pages: unwrap bodies into records, route and land them.

A page body is parsed once into a variant. Its records are the elements of a
top-level array, or of the array under ``data``; error objects, HTML pages,
invalid JSON and objects without records yield nothing. Only pages with
HTTP status 200 count. A page stored twice yields its records twice.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.functions.coerce import format_utc
from deskhouse.functions.json_values import parse_object
from deskhouse.plans.mappings import DATA_CLASS, ENDPOINT_TABLES
from deskhouse.session import new_workspace

PAGES_PER_FILE = 25


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def canonical_table_of(endpoint: Column) -> Column:
    """The canonical table an endpoint feeds; unknown endpoints keep their name."""
    return F.coalesce(F.try_element_at(_literal_map(ENDPOINT_TABLES), endpoint), endpoint)


def data_class_of(table: Column) -> Column:
    """``master`` or ``transactional`` for the four canonical tables, else null."""
    return F.try_element_at(_literal_map(DATA_CLASS), table)


def route_endpoints(pages: DataFrame) -> DataFrame:
    """Distinct ``(service, endpoint)`` pairs with their canonical table and data class."""
    pairs = pages.select("service", "endpoint").distinct()
    return (pairs.withColumn("canonical_table", canonical_table_of(F.col("endpoint")))
            .withColumn("data_class", data_class_of(F.col("canonical_table"))))


def page_elements(body: Column) -> Column:
    """The elements of a response body as raw JSON text, or null if it holds no records.

    A top-level array yields its elements; an object yields the array under
    ``data``; invalid JSON, error objects, HTML and objects without ``data``
    give null.
    """
    start = F.substring(F.ltrim(body), 1, 1)
    return (F.when(start == "[", F.from_json(body, "array<string>"))
            .when(start == "{", F.from_json(body, "struct<data:array<string>>").getField("data")))


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per JSON-object record of every successful page.

    Columns: the page's ``tenant_id, service, endpoint, request, page_number,
    fetched_at``, the routed ``canonical_table``, the 1-based ``position``
    of the element in its page, ``record`` (the element's JSON text) and
    ``record_map`` (its top-level keys with values as text).
    """
    ok = pages.filter(F.col("http_status") == 200)
    exploded = ok.select(
        "tenant_id", "service", "endpoint", "request", "page_number", "fetched_at",
        F.posexplode(page_elements(F.col("body"))).alias("pos", "record"))
    return (exploded.filter(F.substring(F.ltrim(F.col("record")), 1, 1) == "{")
            .select("tenant_id", "service", "endpoint", "request",
                    canonical_table_of(F.col("endpoint")).alias("canonical_table"),
                    "fetched_at", "page_number", (F.col("pos") + 1).cast("int").alias("position"),
                    "record", parse_object(F.col("record")).alias("record_map")))


def landed_records(pages: DataFrame) -> DataFrame:
    """Records as the raw layer stores them: the element as JSON text."""
    return unwrap_pages(pages).select(
        "tenant_id", "service", "endpoint", "canonical_table", "fetched_at", "page_number", "position", "record")


def number_page_blocks(records: DataFrame) -> DataFrame:
    """Add ``page_block``: the place of each record's page among its tenant, service and table's, in blocks of 25.

    Pages are numbered in fetch order without gaps, over all fetches; a page
    stored twice keeps one number. The records are written once in ranges of
    that order. Each range numbers its own pages, from the sum of the page
    counts of the ranges before it, so no task sees a whole endpoint.
    """
    spark = records.sparkSession
    group, page = ["tenant_id", "service", "canonical_table"], ["fetched_at", "page_number", "endpoint"]
    path = new_workspace(spark, "fetch-order")
    ranged = records.repartitionByRange(*group, *page).withColumn("_range", F.spark_partition_id())
    ranged.write.option("compression", "zstd").parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranged.select("_range", *group, *page).distinct().groupBy("_range", *group).agg(F.count("*").alias("_n"))
              .select(F.col("_range").alias("_r"), *[F.col(c).alias(f"_{c}") for c in group],
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    same = F.col("_range") == F.col("_r")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    place = F.dense_rank().over(Window.partitionBy("_range", *group).orderBy(*page))
    return (ranged.withColumn("_place", place).join(counts, same)
            .withColumn("page_block", F.floor((F.col("_before") + F.col("_place") - 1) / PAGES_PER_FILE).cast("int"))
            .select(*records.columns, "page_block"))


def write_raw_layer(records: DataFrame, root: str) -> DataFrame:
    """Append records under ``tenant_id=/service=/table=/page_block=``.

    A new file starts every ``PAGES_PER_FILE`` pages in fetch order: the page
    block is a partition column and each block is written by one task. Returns
    the records landed per tenant and endpoint, counted from the written files.
    """
    staged = number_page_blocks(records).withColumn("table", F.col("canonical_table"))
    (staged.repartition("tenant_id", "service", "table", "page_block")
     .sortWithinPartitions("tenant_id", "service", "table", "page_block", "fetched_at", "page_number", "position")
     .write.mode("append").option("compression", "zstd").partitionBy("tenant_id", "service", "table", "page_block")
     .parquet(root))
    landed = records.sparkSession.read.parquet(root)
    return landed.groupBy("tenant_id", "endpoint").agg(F.count(F.lit(1)).alias("records"))


def batch_of(ts: Column) -> Column:
    """A colon-free batch id from a fetch time: the UTC hour, e.g. ``20240105T100000Z``."""
    return format_utc(ts, "yyyyMMdd'T'HH'0000Z'")
