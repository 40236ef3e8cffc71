"""Content hashes of canonical rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns a content hash never covers: the SCD bookkeeping, the hash itself
# and the load time, so a replayed or re-versioned row keeps its hash.
HASH_EXCLUDED = ("effective_start_date", "effective_end_date", "is_current",
                 "record_hash", "temp_record_hash", "ingestion_timestamp")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def content_hash(columns: Iterable[str], exclude: Iterable[str] = HASH_EXCLUDED) -> Column:
    """MD5 (32 lower-case hex) of the named columns as JSON, in name order.

    Nulls are written out, so a null and a missing value differ from any
    value; timestamps are written in UTC so the hash is stable across
    sessions. The column order is fixed by sorting the names.
    """
    skip = set(exclude)
    names = sorted(c for c in columns if c not in skip)
    return F.md5(F.to_json(F.struct(*[F.col(n) for n in names]), _JSON_OPTIONS))


def row_fingerprint(columns: Iterable[str]) -> Column:
    """A struct of the columns, for exact null-safe comparison of rows."""
    return F.struct(*[F.col(c) for c in columns])
