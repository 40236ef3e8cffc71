"""Schema operations: flattening nested records, drift against a mapping, evolution."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskhouse.functions.coerce import format_utc
from deskhouse.functions.json_values import split_path
from deskhouse.plans.mappings import SCD2_COLUMNS, TableSpec


def flatten(df: DataFrame, sep: str = "__") -> DataFrame:
    """One column per leaf: nested struct fields become ``parent__child`` columns.

    A null struct gives null in all its leaf columns; arrays become JSON
    text and empty arrays null; top-level leaves keep their names.
    """
    def leaves(dtype: T.DataType, col: Column, name: str) -> list[Column]:
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                out += leaves(f.dataType, col.getField(f.name), f"{name}{sep}{f.name}" if name else f.name)
            return out
        if isinstance(dtype, (T.ArrayType, T.MapType)):
            size = F.size(col)
            return [F.when(size > 0, F.to_json(col)).alias(name)]
        return [col.alias(name)]

    cols: list[Column] = []
    for f in df.schema.fields:
        cols += leaves(f.dataType, F.col(f"`{f.name}`"), f.name)
    return df.select(*cols)


def mapping_keys(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """``(endpoint, field)``: the first path segment of every mapped column, per endpoint."""
    rows = sorted({(endpoint, split_path(path)[0])
                   for (_service, endpoint), paths in spec.sources.items() for path in paths.values()})
    return spark.createDataFrame(rows, "endpoint string, field string")


def drift(present: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fields present but unmapped (``added``) and mapped but never present (``missing``).

    ``present`` holds ``(tenant_id, endpoint, field)``; only endpoints that
    have a mapping are compared. Keys compare exactly, case included.
    """
    mapped_endpoints = mapping.select("endpoint").distinct()
    present = present.join(F.broadcast(mapped_endpoints), "endpoint", "left_semi").distinct()
    added = present.join(F.broadcast(mapping), ["endpoint", "field"], "left_anti") \
        .withColumn("kind", F.lit("added"))
    pairs = present.select("tenant_id", "endpoint").distinct()
    expected = pairs.join(F.broadcast(mapping), "endpoint")
    missing = expected.join(present, ["tenant_id", "endpoint", "field"], "left_anti") \
        .withColumn("kind", F.lit("missing"))
    return added.unionByName(missing).select("tenant_id", "endpoint", "field", "kind")


def evolve(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Rewrite ``table`` to the mapping's columns, keeping every row and every old column.

    Order: the mapping's business columns in mapping order, then columns
    only in the old table sorted by name, then tenant, lineage, ingestion
    time and hash, then the SCD columns. Columns the old table lacks are
    null of their declared type; existing values are unchanged.
    """
    business = list(spec.columns)
    tail = [c for c in spec.canonical_columns if c not in business]
    scd = SCD2_COLUMNS if spec.scd_type == 2 else []
    known = {c for c, _ in business + tail + scd}
    old_only = sorted(c for c in table.columns if c not in known)
    declared = dict(business + tail + scd)
    ordered = [c for c, _ in business] + old_only + [c for c, _ in tail] + [c for c, _ in scd]
    cols = [F.col(f"`{c}`") if c in table.columns else F.lit(None).cast(declared[c]).alias(c) for c in ordered]
    return table.select(*cols)


def align(df: DataFrame, target: T.StructType, tenant_id: str | None = None) -> DataFrame:
    """Shape rows for a target table: drop columns it lacks, add missing ones as typed nulls.

    ``tenant_id`` fills the tenant column only when the rows have none.
    """
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        elif f.name == "tenant_id" and tenant_id is not None:
            cols.append(F.lit(tenant_id).alias("tenant_id"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


SOURCE = ["tenant_id", "service", "endpoint"]


def batch_fields(records: DataFrame) -> DataFrame:
    """The top-level fields of each batch: the records of a source fetched on one UTC day.

    One row per batch and field, and one with a null field for a batch whose
    records are all empty. ``records`` has ``record_map`` and ``fetched_at``;
    those without a fetch time belong to no batch.
    """
    return (records.filter(F.col("fetched_at").isNotNull())
            .select(*SOURCE, F.to_date(format_utc(F.col("fetched_at"), "yyyy-MM-dd")).alias("day"),
                    F.explode_outer(F.map_keys("record_map")).alias("field"))
            .distinct())


def field_changes(fields: DataFrame) -> DataFrame:
    """Fields that a batch has and the one before it lacks (``appeared``), or the reverse (``vanished``).

    ``fields`` holds the ``batch_fields`` of all batches, repeats allowed. The
    batch before is the source's last earlier day with records.
    """
    fields = fields.distinct()
    days = Window.partitionBy(*SOURCE).orderBy("day")
    batches = fields.select(*SOURCE, "day").distinct().select(
        *[F.col(c).alias(f"_{c}") for c in [*SOURCE, "day"]],
        F.lag("day").over(days).alias("_before"), F.lead("day").over(days).alias("_after"))
    of_field = Window.partitionBy(*SOURCE, "field").orderBy("day")
    held = fields.filter(F.col("field").isNotNull()).select(
        "*", F.lag("day").over(of_field).alias("held_before"), F.lead("day").over(of_field).alias("held_after"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*SOURCE, "day"]])

    def change(here: Column, batch: str, previous: str, name: str) -> Column:
        return F.when(here, F.struct(F.col(batch).alias("batch_day"), F.col(previous).alias("previous_day"),
                                     F.lit(name).alias("change")))

    appeared = F.col("_before").isNotNull() & ~F.col("held_before").eqNullSafe(F.col("_before"))
    vanished = F.col("_after").isNotNull() & ~F.col("held_after").eqNullSafe(F.col("_after"))
    found = held.join(batches, same).select(*SOURCE, "field", F.explode(F.array_compact(F.array(
        change(appeared, "day", "_before", "appeared"), change(vanished, "_after", "day", "vanished")))).alias("c"))
    return found.select(*SOURCE, "c.batch_day", "c.previous_day", "field", "c.change")
