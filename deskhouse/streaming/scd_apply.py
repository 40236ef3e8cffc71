"""Apply each new canonical ticket batch to the type 2 serving table as a stream.

State lives in tables, not in the stream. Every micro-batch:

1. writes its canonical rows to the change log, in hash buckets of the ticket
   key (a replayed batch overwrites its own folder);
2. rebuilds the history of the tickets it touches from the buckets they are
   in, so late rows split intervals exactly as a full rebuild would;
3. writes the new history of these tickets, and of no others, as a change file;
4. publishes it by appending its number to a log, last.

Readers take for every ticket the newest published batch that has it. From time
to time the merged table is written as a new base, so that readers merge few
change files. A batch whose number is published is skipped, and one that failed
halfway is never read. Folders are named by numbers only, so tenants may have
any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskhouse.operators import scd
from deskhouse.operators.dedup import whole_rows
from deskhouse.operators.scd import KEY, VALIDITY
from deskhouse.plans.mappings import SPECS
from deskhouse.plans.warehouse import change_columns
from deskhouse.sources.lake import SCHEMAS
from deskhouse.sources.published import read_or_empty
from deskhouse.streaming.canonicalize import map_batch

#: Hash buckets of ticket keys in the change log.
BUCKETS = 16
#: Batches after which the merged table is written as a new base.
COMPACT_EVERY = 20

PUBLISHED = "batch long, is_base boolean"


def _with(schema: T.StructType, **partitions: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, *(T.StructField(n, k) for n, k in partitions.items())])


def _serving_schema() -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"{c} {kind}" for c, kind in SPECS["tickets"].serving_columns))


def serving_table(spark: SparkSession, root: str) -> DataFrame:
    """The serving table as published so far: for each ticket the rows of its newest batch."""
    log = read_or_empty(spark, f"{root}/published", PUBLISHED)
    base = log.agg(F.max(F.when(F.col("is_base"), F.col("batch")))).first()[0]
    schema = _with(_serving_schema(), batch=T.LongType())
    rows = read_or_empty(spark, f"{root}/changes", schema) \
        .join(log.filter("not is_base").select("batch"), "batch", "left_semi")
    if base is not None:
        rows = rows.filter(F.col("batch") > base).unionByName(
            spark.read.schema(_serving_schema()).parquet(f"{root}/base/batch={base}").withColumn("batch", F.lit(base)))
    newest = rows.groupBy(*KEY).agg(F.max("batch").alias("batch"))
    return rows.join(newest, [*KEY, "batch"], "left_semi").select(*_serving_schema().names)


def compact(spark: SparkSession, root: str, batch_id: int) -> None:
    """Write the merged table up to ``batch_id`` as the base that readers start from."""
    (serving_table(spark, root).repartitionByRange(*KEY, "last_updated").sortWithinPartitions(*KEY)
     .write.mode("overwrite").parquet(f"{root}/base/batch={batch_id}"))
    _publish(spark, root, batch_id, True)


def _publish(spark: SparkSession, root: str, batch_id: int, is_base: bool) -> None:
    spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(is_base).alias("is_base")) \
        .write.mode("append").parquet(f"{root}/published")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Apply one batch of landed ticket rows to the serving table under ``root``."""
    log = read_or_empty(spark, f"{root}/published", PUBLISHED)
    if not log.filter((F.col("batch") == batch_id) & ~F.col("is_base")).isEmpty():
        return
    spec = SPECS["tickets"]
    rows = map_batch(batch, "tickets").filter(F.size("missing") == 0).drop("missing") \
        .withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int"))
    path = f"{root}/changelog/batch={batch_id}"
    rows.write.mode("overwrite").partitionBy("bucket").parquet(path)
    keys = spark.read.schema(rows.schema).parquet(path).select("bucket", *KEY).distinct()
    # There are no more of these than buckets.
    touched = [r["bucket"] for r in keys.select("bucket").distinct().collect()]
    changelog = spark.read.schema(_with(rows.schema, batch=T.LongType())).parquet(f"{root}/changelog") \
        .filter(F.col("bucket").isin(touched))
    versions = scd.landed_versions(changelog.join(keys, ["bucket", *KEY], "left_semi"), change_columns(spec))
    rebuilt = whole_rows(changelog.drop("batch", "bucket"), versions.select("_version", *VALIDITY))
    rebuilt.select(*_serving_schema().names).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
    _publish(spark, root, batch_id, False)
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact(spark, root, batch_id)


def start(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    """Start the stream over landed ticket files; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(SCHEMAS["cw_ticket_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    return (stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_to_end(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply everything landed so far and return the serving table's keys, intervals and status."""
    start(spark, landing_dir, root, checkpoint, max_files_per_trigger).awaitTermination()
    return serving_table(spark, root).select("tenant_id", "id", "effective_start_date", "effective_end_date",
                                             "is_current", "record_version", "status", "actual_hours")
