"""Stream newly landed raw ticket and time files into the canonical layer.

Each micro-batch is mapped, typed, hashed and gated like the batch job,
then written under ``<output>/<table>/`` (rows passing the gate,
partitioned by micro-batch and tenant, the landed batch id kept as a column) and ``<output>/<table>_quarantine/``.
Writes are keyed by the micro-batch id: a batch replayed after a failure
overwrites its own output instead of adding to it, and the checkpoint
records which files were consumed, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.operators import canonical as canon
from deskhouse.plans.mappings import SPECS
from deskhouse.session import small_splits
from deskhouse.sources.lake import SCHEMAS

# Landed raw table of each streamed canonical table, with its source endpoint.
STREAMED = {"tickets": ("cw_ticket_records", "connectwise", "service/tickets"),
            "time_entries": ("cw_time_records", "connectwise", "time/entries")}


def map_batch(raw: DataFrame, table: str) -> DataFrame:
    """Map one batch of landed rows of ``table``; ``missing`` lists absent required fields."""
    spec = SPECS[table]
    _raw, service, endpoint = STREAMED[table]
    mapped = canon.stamp(canon.map_landed(raw, spec, service, endpoint), spec)
    return mapped.withColumn("missing", canon.missing_required(spec))


def _writer(table: str, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        mapped = map_batch(batch, table).withColumn("stream_batch", F.lit(batch_id))
        passed = mapped.filter(F.size("missing") == 0).drop("missing")
        failed = mapped.filter(F.size("missing") > 0)
        # Dynamic partition overwrite: a replayed batch id replaces only its own partitions.
        (passed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stream_batch", "tenant_id").parquet(f"{output}/{table}"))
        (failed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stream_batch").parquet(f"{output}/{table}_quarantine"))
    return write


def start(spark: SparkSession, landing_dir: str, table: str, output: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream of one landed table; returns the ``StreamingQuery``.

    ``landing_dir`` holds Parquet files of the landed schema of ``table``.
    """
    raw_name = STREAMED[table][0]
    reader = small_splits(spark).readStream.schema(SCHEMAS[raw_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(_writer(table, output)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_output(spark: SparkSession, output: str, table: str) -> DataFrame:
    """The canonical rows the stream has written for ``table``."""
    return spark.read.parquet(f"{output}/{table}")


def run_to_end(spark: SparkSession, landing: dict[str, str], output: str, checkpoint_root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far for each table and return the combined canonical rows.

    The tables' streams run side by side, each with its own checkpoint.
    """
    queries = [start(spark, landing_dir, table, output, f"{checkpoint_root}/{table}", max_files_per_trigger)
               for table, landing_dir in landing.items()]
    for q in queries:
        q.awaitTermination()
    parts = [read_output(spark, output, t).select(F.lit(t).alias("canonical_table"), "tenant_id", "id",
                                                  "last_updated", "source_system", "source_table", "record_hash")
             for t in landing]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
