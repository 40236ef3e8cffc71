"""Pick one row per key without windows over the key.

Every picker here is a ``groupBy(...).agg(max_by(...))``. Spark combines
partial aggregates before the shuffle, so a key or a group of copies that
holds a large share of the rows is reduced to one row per map task before it
moves, instead of landing whole in one task as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column], whole_row_ties: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Nulls in an order column rank lowest. With ``whole_row_ties`` rows still
    tied are ordered by all their columns in table order (nulls lowest), so
    the pick is deterministic even when tied rows differ.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    if whole_row_ties:  # the order ends with the row, so it is not carried a second time
        best = F.max(F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)], row.alias("_row")))["_row"]
    else:
        best = F.max_by(row, F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*").select(*df.columns)


def row_version(landed_col: str = "landed_at") -> Column:
    """What tells the landed versions of a record apart, as one value so that nulls match too."""
    return F.struct("tenant_id", "id", "last_updated", landed_col, "record_hash")


def whole_rows(rows: DataFrame, picked: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """The rows whose ``row_version`` is in ``picked`` (as ``_version``), with its other columns.

    Picking by a few columns first means that wide rows move only once, here.
    They are also sorted only once: the join, the pick among copies and tables
    written in order of ``tenant_id, id, last_updated`` share that order. Picked
    versions have all three of these. Of several rows with one version the
    greatest is returned.
    """
    key, landing = ["tenant_id", "id", "last_updated"], [landed_col, "record_hash"]
    chosen = picked.select(*[F.col("_version")[c].alias(c) for c in key],
                           F.struct(*[F.col("_version")[c].alias(c) for c in landing]).alias("_landing"),
                           *[c for c in picked.columns if c != "_version"])
    found = rows.withColumn("_landing", F.struct(*landing)).drop(*landing).join(chosen, [*key, "_landing"])
    rest = F.struct(*[F.col(f"`{c}`") for c in found.columns if c not in (*key, "_landing")])
    return found.groupBy(*key, "_landing").agg(F.max(rest).alias("_rest")).select(*key, "_landing.*", "_rest.*") \
        .select(*rows.columns, *[c for c in picked.columns if c != "_version"])


def replay_dedup(versions: DataFrame) -> DataFrame:
    """One row per ``(tenant_id, id, last_updated)``: newest ingestion, then greatest hash,
    then the greatest whole row. Reloading the same rows changes nothing.
    """
    return pick_max(versions, ["tenant_id", "id", "last_updated"],
                    [F.col("ingestion_timestamp"), F.col("record_hash")], whole_row_ties=True)


def latest_per_key(versions: DataFrame) -> DataFrame:
    """The newest version of each ``(tenant_id, id)``: greatest last_updated,
    then ingestion time, then hash."""
    return pick_max(versions, ["tenant_id", "id"],
                    [F.col("last_updated"), F.col("ingestion_timestamp"), F.col("record_hash")], whole_row_ties=True)


def newest_per_key_type1(rows: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """Type 1 load: per ``(tenant_id, id)`` the greatest ``last_updated``.

    Rows without ``last_updated`` are set aside. A key's row is replaced only
    by a strictly newer one, so among equal ``last_updated`` the earliest
    landed row stays; the content hash breaks any remaining tie. The result
    depends only on the set of rows, never on their order or batching.
    """
    dated = rows.filter(F.col("last_updated").isNotNull())
    newest = pick_max(dated.select("tenant_id", "id", "last_updated", landed_col, "record_hash"), ["tenant_id", "id"],
                      [F.col("last_updated"), -F.unix_micros(F.col(landed_col)), F.col("record_hash")])
    return whole_rows(dated, newest.select(row_version(landed_col).alias("_version")), landed_col)
