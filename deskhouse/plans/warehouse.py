"""The ingest plan over one source folder: raw inputs to canonical and serving tables.

``Warehouse`` maps every source of an entity, writes the mapped rows once
as the canonical layer (partitioned by tenant) and builds the
serving tables from that written layer. Writing the layer cuts the lineage:
the serving plans start from Parquet, a lost executor recomputes from the
written files rather than from the raw JSON, and many queries share one
mapping pass. Serving tables are written too, partitioned by tenant and
sorted by key and update time, so analytics read them with partition
pruning.
"""

from __future__ import annotations

from datetime import datetime
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.functions.json_values import parse_object
from deskhouse.operators import canonical as canon
from deskhouse.operators.dedup import newest_per_key_type1
from deskhouse.operators.scd import history_of_landed, ts_lit
from deskhouse.plans.mappings import LANDED_TABLES, SPECS, TABLE_NAMES, TableSpec
from deskhouse.session import new_workspace, small_splits
from deskhouse.sources.lake import Lake
from deskhouse.sources.pages import batch_of, unwrap_pages

# The instant the sample data treats as "now"; jobs take their own ``as_of``.
DEFAULT_AS_OF = datetime.fromisoformat("2025-07-01T00:00:00+00:00")


_SHARED: dict[tuple[int, int], "Warehouse"] = {}


def write_canonical(df: DataFrame, path: str, by_batch: bool = True) -> None:
    """Write canonical rows partitioned by tenant and, by default, by batch.

    With ``by_batch`` rows are spread over tasks by ranges of tenant, batch and
    id, so one large batch is written in parallel. Otherwise the batch stays a
    column, clustered within each file: the layout for many small batches. Every
    task then writes the rows it has mapped, and none of them move.
    """
    staged = df.repartitionByRange("tenant_id", "batch_id", "id") if by_batch else df
    keys = ["tenant_id", "batch_id"] if by_batch else ["tenant_id"]
    (staged.sortWithinPartitions("tenant_id", "batch_id").write.mode("overwrite").option("compression", "zstd")
     .partitionBy(*keys).parquet(path))


def write_serving(df: DataFrame, path: str) -> None:
    """Write a serving table partitioned by tenant, rows sorted by id and update time.

    Rows stay in the tasks that picked them, which have them by record version,
    so a large tenant, or one ticket with very many versions, is written by
    several tasks and wide rows don't move again.
    """
    (df.sortWithinPartitions("tenant_id", "id", "last_updated")
     .write.mode("overwrite").option("compression", "zstd").partitionBy("tenant_id").parquet(path))


def records_by_endpoint(pages: DataFrame) -> DataFrame:
    """The records of ``pages``, in each task sorted by service and endpoint.

    Pages are sorted rather than their records, which take several times the memory once parsed.
    """
    return unwrap_pages(pages.filter("http_status = 200").sortWithinPartitions("service", "endpoint"))


def change_columns(spec: TableSpec) -> list[str]:
    """Columns whose change makes a new type 2 version: all business columns
    except the update time and the updating user."""
    return [c for c in spec.column_names if c not in ("last_updated", "last_updated_by")]


def serving_rows(canonical_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """What the serving table holds after loading these rows: newest per key, or full history for type 2."""
    names = [c for c, _ in spec.serving_columns]
    needed = canonical_rows.select(*[c for c in canonical_rows.columns if c in (*names, "landed_at")])
    if spec.scd_type == 2:
        rows = history_of_landed(needed, change_columns(spec))
    else:
        rows = newest_per_key_type1(needed)
    return rows.select(*names)


class Warehouse:
    """Canonical and serving tables of every tenant, built from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, workspace: str | None = None,
                 run_time: datetime | None = None, enabled_only: bool = False):
        self.spark = spark
        self.enabled_only = enabled_only
        self.source_dir = source_dir
        self.lake = Lake(spark, source_dir)
        self._raw = Lake(small_splits(spark), source_dir)  # for what is written row by row
        self.workspace = workspace or new_workspace(spark, "warehouse")
        self.run_time = run_time or datetime.now().astimezone()
        self._memo: dict[str, DataFrame] = {}
        self._locks: dict[str, RLock] = {}

    @classmethod
    def shared(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """One warehouse per session and set of source files, so queries reuse its written tables.

        Files that land later make a new one.
        """
        lake = Lake(spark, source_dir)
        files = [f for t in ("api_pages", *LANDED_TABLES.values()) for f in lake.table(t).inputFiles()]
        key = (id(spark), hash((source_dir, *sorted(files))))
        if key not in _SHARED:
            _SHARED[key] = cls(spark, source_dir)
        return _SHARED[key]

    def _path(self, *parts: str) -> str:
        return "/".join([self.workspace.rstrip("/"), *parts])

    def _once(self, name: str, build) -> DataFrame:
        with self._locks.setdefault(name, RLock()):
            if name not in self._memo:
                self._memo[name] = build()
            return self._memo[name]

    def _read_back(self, written: DataFrame, path: str) -> DataFrame:
        """The written table with the columns it had, so tenants named by digits stay text and empty tables read."""
        return self.spark.read.schema(written.schema).parquet(path).select(*written.columns)

    # Raw layer -------------------------------------------------------------

    def _enabled(self, df: DataFrame) -> DataFrame:
        """Rows of enabled tenant and service pairs ."""
        if not self.enabled_only:
            return df
        enabled = self.lake.table("tenant_services").filter(F.coalesce(F.col("enabled"), F.lit(False))) \
            .select("tenant_id", "service").distinct()
        return df.join(enabled, ["tenant_id", "service"], "left_semi")

    def page_records(self) -> DataFrame:
        """Records of all successful recorded pages (``record`` text and ``record_map``), unwrapped and written once.

        They lie sorted by service and endpoint, so a mapping reads little but its own endpoint's.
        Only the text is stored; the map is made of it where it is used.
        """
        def build():
            records = records_by_endpoint(self._enabled(self._raw.table("api_pages"))).drop("record_map")
            path = self._path("page_records")
            records.write.option("compression", "zstd").parquet(path)
            return self.spark.read.schema(records.schema).parquet(path) \
                .withColumn("record_map", parse_object(F.col("record")))
        return self._once("page_records", build)

    def landed(self, table: str) -> DataFrame:
        return self._enabled(self.lake.table(LANDED_TABLES[table]))

    # Canonical layer -------------------------------------------------------

    def mapped(self, table: str) -> DataFrame:
        """Rows of every mapped source of ``table`` before the gate, typed and hashed.

        Carries ``landed_at`` (landing or fetch time) and ``batch_id`` besides
        the canonical columns.
        """
        def build():
            spec = SPECS[table]
            parts = []
            for service, endpoint in spec.sources:
                if table in LANDED_TABLES and endpoint in ("service/tickets", "time/entries"):
                    landed = self._enabled(self._raw.table(LANDED_TABLES[table]))
                    parts.append(canon.map_landed(landed, spec, service, endpoint))
                else:
                    records = self.page_records()
                    parts.append(canon.map_json_records(records, spec, service, endpoint,
                                                        batch_of(F.col("fetched_at"))))
            stamped = canon.stamp(canon.union_sources(parts), spec, ts_lit(self.run_time))
            path = self._path("canonical", table)
            checked = stamped.withColumn("missing", canon.missing_required(spec))
            write_canonical(checked, path, by_batch=False)
            return self._read_back(checked, path)
        return self._once(f"mapped:{table}", build)

    def canonical(self, table: str) -> DataFrame:
        """Rows passing the required-field gate (with ``landed_at``, ``batch_id``)."""
        return self._once(f"canonical:{table}", lambda: self.mapped(table)
                          .filter(F.size("missing") == 0).drop("missing"))

    def quarantine(self, table: str) -> DataFrame:
        """Rows failing the gate, with the array ``missing`` of absent required fields."""
        return self._once(f"quarantine:{table}", lambda: self.mapped(table).filter(F.size("missing") > 0))

    def unmapped_records(self) -> DataFrame:
        """Page records routed to a canonical table whose endpoint has no mapping."""
        mapped = {(s, e) for t in TABLE_NAMES for (s, e) in SPECS[t].sources}
        known = F.lit(False)
        for s, e in mapped:
            known = known | ((F.col("service") == s) & (F.col("endpoint") == e))
        return self.page_records().filter(F.col("canonical_table").isin(TABLE_NAMES) & ~known)

    # Serving layer ---------------------------------------------------------

    def serving(self, table: str) -> DataFrame:
        """The serving table: newest row per key (type 1) or full history (type 2)."""
        def build():
            spec = SPECS[table]
            df = serving_rows(self.canonical(table), spec)
            path = self._path("serving", table)
            write_serving(df, path)
            return self._read_back(df, path).select(*[c for c, _ in spec.serving_columns])
        return self._once(f"serving:{table}", build)

    def build(self, tables: list[str] | None = None, threads: int = 4) -> None:
        """Write the canonical and serving tables of ``tables`` as concurrent Spark jobs.

        The tables are independent, so their jobs share the cluster's slots
        instead of queueing one after another.
        """
        from concurrent.futures import ThreadPoolExecutor
        names = tables or TABLE_NAMES
        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(self.serving, names))

    def current(self, table: str) -> DataFrame:
        """Current rows: all rows of a type 1 table, ``is_current`` rows of a type 2 table."""
        df = self.serving(table)
        return df.filter(F.col("is_current")) if SPECS[table].scd_type == 2 else df
