"""Map source records onto canonical tables: project, type, gate and hash.

Each source is one ``select`` built from its spec: a path per column,
resolved against the landed schema (typed files) or looked up in the
record map (API pages), then converted by the column's declared type.
Rows missing a required field go to a quarantine with the list of missing
fields instead of the canonical table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskhouse.functions.coerce import (clean_double, coerce_bigint, coerce_double, coerce_flag,
                                        coerce_timestamp, trim_sql)
from deskhouse.functions.hashing import content_hash
from deskhouse.functions.json_values import get_key, parse_object, split_path, whole_number_text
from deskhouse.plans.mappings import TableSpec

# Lineage kept beside canonical rows for loading: when the row landed and its batch.
LANDED_AT = "landed_at"
BATCH_ID = "batch_id"
# The source text of the update time, kept to tell unparseable dates from missing ones.
RAW_LAST_UPDATED = "last_updated_raw"


def _struct_path(schema: T.StructType, path: str) -> tuple[Column, str, T.DataType] | None:
    """Resolve a nested path against a schema: exact name first, then ignoring case.

    Returns the column, its SQL name and its type; None if a step is missing.
    """
    col: Column | None = None
    names_sql: list[str] = []
    dtype: T.DataType = schema
    for step in split_path(path):
        if not isinstance(dtype, T.StructType):
            return None
        names = {f.name: f for f in dtype.fields}
        field = names.get(step) or next((f for f in dtype.fields if f.name.lower() == step.lower()), None)
        if field is None:
            return None
        col = F.col(f"`{field.name}`") if col is None else col.getField(field.name)
        names_sql.append(f"`{field.name}`")
        dtype = field.dataType
    return col, ".".join(names_sql), dtype


def _whole_text(c: Column) -> Column:
    return F.when(c.isNotNull() & ~F.isnan(c) & (c == F.floor(c)) & (F.abs(c) < 9.0e18),
                  c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def _typed_from_struct(col: Column, sql: str, src: T.DataType, target: str, name: str = "") -> Column:
    numeric = isinstance(src, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    fractional = isinstance(src, (T.DoubleType, T.FloatType, T.DecimalType))
    if target == "string":
        if isinstance(src, T.StringType):
            return col
        if fractional:
            return _whole_text(col.cast("double")) if _is_id(name) else col.cast("string")
        if isinstance(src, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(col)
        return col.cast("string")
    if target == "timestamp":
        if isinstance(src, T.TimestampType):
            return col
        return coerce_timestamp(sql)
    if target == "double":
        return clean_double(col.cast("double")) if (numeric or fractional) else coerce_double(sql)
    if target == "bigint":
        return coerce_bigint(sql)
    if target == "boolean":
        return col if isinstance(src, T.BooleanType) else coerce_flag(sql)
    raise ValueError(f"unsupported column type {target}")


def _is_id(name: str) -> bool:
    """Identifier columns: their numeric values are written without a fraction."""
    return name in ("id", "ticket_number") or name.endswith("_id")


def _typed_from_text(text: str, target: str, trimmed: bool = False, is_id: bool = False) -> Column:
    """Type a text column (given as a SQL name) by the declared column type."""
    if target == "string":
        col = F.col(text.strip("`"))
        return whole_number_text(col) if is_id else col
    if target == "timestamp":
        return coerce_timestamp(text, trimmed)
    if target == "double":
        return coerce_double(text, trimmed)
    if target == "bigint":
        return coerce_bigint(text, trimmed)
    if target == "boolean":
        return coerce_flag(text, trimmed)
    raise ValueError(f"unsupported column type {target}")


def _null(target: str) -> Column:
    return F.lit(None).cast(target)


def map_landed(df: DataFrame, spec: TableSpec, service: str, endpoint: str) -> DataFrame:
    """Map typed landed records (nested structs kept) onto ``spec``'s columns.

    Keeps ``tenant_id``, the lineage columns and ``landed_at``/``batch_id``.
    """
    paths = spec.source_paths(service, endpoint)
    cols = []
    for name, target in spec.columns:
        resolved = _struct_path(df.schema, paths[name]) if name in paths else None
        value = _null(target) if resolved is None else _typed_from_struct(*resolved, target, name)
        cols.append(value.alias(name))
    lu = _struct_path(df.schema, paths["last_updated"]) if "last_updated" in paths else None
    raw_lu = F.lit(None).cast("string") if lu is None else lu[0].cast("string")
    return df.select(*cols, F.col("tenant_id"), F.lit(service).alias("source_system"),
                     F.lit(endpoint).alias("source_table"), raw_lu.alias(RAW_LAST_UPDATED),
                     F.col("landed_at").alias(LANDED_AT), F.col("batch_id").alias(BATCH_ID))


def map_json_records(records: DataFrame, spec: TableSpec, service: str, endpoint: str,
                     batch: Column) -> DataFrame:
    """Map JSON records of one endpoint (from ``unwrap_pages``) onto ``spec``.

    Paths are followed one step per projection: top-level keys from the
    record map, then each nested object parsed from its text. Values are
    then typed by the declared column type. Each stage refers to the
    previous one by column name, which keeps the plan small. Raises
    ``UnmappedEndpointError`` when the endpoint has no mapping.
    """
    paths = spec.source_paths(service, endpoint)
    base = ["tenant_id", "fetched_at", "_batch"]
    df = (records.filter((F.col("service") == service) & (F.col("endpoint") == endpoint))
          .select("tenant_id", "fetched_at", batch.alias("_batch"), F.col("record_map").alias("_obj")))
    steps = {name: split_path(path) for name, path in paths.items()}
    prefixes: dict[tuple[str, ...], str] = {}
    depth = 1
    while True:
        level = sorted({tuple(p[:depth]) for p in steps.values() if len(p) >= depth})
        if not level:
            break
        objects = {}
        if depth > 1:
            parents = sorted({prefix[:-1] for prefix in level})
            objects = {p: f"_o{i}_{depth}" for i, p in enumerate(parents)}
            df = df.select("*", *[parse_object(F.col(prefixes[p])).alias(a) for p, a in objects.items()])
        cols = []
        for prefix in level:
            parent = "_obj" if depth == 1 else f"`{objects[prefix[:-1]]}`"
            alias = f"_p{len(prefixes)}"
            prefixes[prefix] = alias
            cols.append(get_key(parent, prefix[-1]).alias(alias))
        df = df.select("*", *cols)
        depth += 1
    df = df.select(*base, *[F.col(prefixes[tuple(steps[n])]).alias(f"_t_{n}") for n in paths])
    # Non-text targets parse the trimmed text; trim once here rather than in every parser branch.
    df = df.select("*", *[F.expr(trim_sql(f"`_t_{n}`")).alias(f"_x_{n}") for n, t in spec.columns
                          if n in paths and t != "string"])
    typed = [(_typed_from_text(f"`_t_{n}`" if t == "string" else f"`_x_{n}`", t, trimmed=t != "string",
                               is_id=_is_id(n))
              if n in paths else _null(t)).alias(n) for n, t in spec.columns]
    raw_lu = F.col("_t_last_updated") if "last_updated" in paths else F.lit(None).cast("string")
    return df.select(*typed, F.col("tenant_id"), F.lit(service).alias("source_system"),
                     F.lit(endpoint).alias("source_table"), raw_lu.alias(RAW_LAST_UPDATED),
                     F.col("fetched_at").alias(LANDED_AT), F.col("_batch").alias(BATCH_ID))


def union_sources(parts: list[DataFrame]) -> DataFrame:
    """Combine the sources of one entity; a field a source lacks is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def missing_required(spec: TableSpec) -> Column:
    """The required fields that are null, in spec order (empty strings pass)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]))


def stamp(mapped: DataFrame, spec: TableSpec, run_time: Column | None = None) -> DataFrame:
    """Add ingestion time and the content hash over business, tenant and lineage columns."""
    covered = spec.column_names + ["tenant_id", "source_system", "source_table"]
    return (mapped.withColumn("ingestion_timestamp", run_time if run_time is not None else F.current_timestamp())
            .withColumn("record_hash", content_hash(covered)))


def gate(mapped: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split mapped rows into those passing the required-field gate and the quarantine."""
    flagged = mapped.withColumn("_missing", missing_required(spec))
    passed = flagged.filter(F.size("_missing") == 0).drop("_missing")
    quarantined = flagged.filter(F.size("_missing") > 0).withColumnRenamed("_missing", "missing")
    return passed, quarantined


def canonical_select(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Canonical columns in order: business, tenant, lineage, ingestion time, hash."""
    return df.select(*[c for c, _ in spec.canonical_columns])
