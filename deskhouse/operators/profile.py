"""Profiles and structural checks of serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["tenant_id", "id"]


def duplicate_current_keys(table: DataFrame) -> DataFrame:
    """Keys with more than one current row, with the number of such rows (copies included)."""
    return (table.filter(F.col("is_current")).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("current_rows")).filter(F.col("current_rows") > 1))


def scd_structure(table: DataFrame) -> DataFrame:
    """Per tenant: rows, rows missing SCD columns, closed rows without an end, and a verdict."""
    missing = F.col("effective_start_date").isNull() | F.col("is_current").isNull()
    closed_open = (F.col("is_current") == F.lit(False)) & F.col("effective_end_date").isNull()
    out = table.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).cast("bigint").alias("missing_scd"),
        F.count_if(F.coalesce(closed_open, F.lit(False))).cast("bigint").alias("closed_without_end"))
    return out.withColumn("ok", (F.col("missing_scd") == 0) & (F.col("closed_without_end") == 0))


def profile(table: DataFrame) -> DataFrame:
    """(metric, column_name, value) rows: rows, columns, duplicate_rows, distinct_ids,
    null_ids, and nulls of every column.

    All counts come from one aggregate; surplus identical rows compare whole
    rows through a struct, so nulls compare equal.
    """
    cols = table.columns
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in cols])).alias("_distinct_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.col("id").isNull()).cast("bigint").alias("null_ids")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(f"_null_{i}") for i, c in enumerate(cols)]
    one = table.agg(*aggs)
    metrics = [("rows", None, F.col("rows")), ("columns", None, F.lit(len(cols)).cast("bigint")),
               ("duplicate_rows", None, F.col("rows") - F.col("_distinct_rows")),
               ("distinct_ids", None, F.col("distinct_ids")), ("null_ids", None, F.col("null_ids"))]
    metrics += [("nulls", c, F.col(f"_null_{i}")) for i, c in enumerate(cols)]
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(c).cast("string").alias("column_name"),
                                 v.cast("bigint").alias("value")) for m, c, v in metrics])
    return one.select(F.explode(entries).alias("e")).select("e.*")


def loading_health(table: DataFrame, table_name: str = "tickets") -> DataFrame:
    """Duplicated current keys per 100 current rows, and the loading score."""
    per_key = table.filter(F.col("is_current")).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("current_rows"),
                      F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"))
    dup = F.when(F.col("current_rows") > 0, 100.0 * F.col("duplicate_keys") / F.col("current_rows")) \
        .otherwise(F.lit(0.0))
    return agg.select(F.lit(table_name).alias("table_name"), "current_rows", "duplicate_keys",
                      F.col("duplicate_keys").alias("scd_violations"), dup.alias("dup_pct"),
                      F.greatest(F.lit(0.0), 100.0 - dup).alias("score"))


def tenant_isolation(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and tenant: its rows, the other tenants' rows and distinct tenants."""
    parts = []
    for name, df in tables.items():
        per = df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("tenant_rows"))
        tot = per.agg(F.sum("tenant_rows").alias("_all"), F.count(F.lit(1)).alias("tenants"))
        named = F.lit(name)
        parts.append(per.withColumn("table_name", named).join(tot.withColumn("table_name", named), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "tenant_id", "tenant_rows",
                      (F.col("_all") - F.col("tenant_rows")).cast("bigint").alias("other_rows"),
                      F.col("tenants").cast("bigint"))
