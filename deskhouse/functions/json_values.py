"""Helpers over raw JSON records.

A page body is parsed once with ``from_json`` into an array of
``map<string,string>``: every value is kept as text (strings unquoted,
numbers and booleans in their JSON spelling, nested objects and arrays as
JSON text, JSON null as null). Keys are matched exactly first and then
ignoring case, which struct paths and ``get_json_object`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_MAP = "map<string,string>"


def parse_records(body: Column) -> Column:
    """The records of a response body as ``array<map<string,string>>``.

    A top-level array yields its elements; an object yields the array under
    its ``data`` key. Invalid JSON, error objects, HTML and objects without
    ``data`` give null. Elements that are not objects become null entries.
    """
    as_array = F.from_json(body, f"array<{RECORD_MAP}>", {"mode": "PERMISSIVE"})
    wrapped = F.from_json(body, f"struct<data:array<{RECORD_MAP}>>", {"mode": "PERMISSIVE"})
    return F.when(F.ltrim(body).startswith("["), as_array) \
        .when(F.ltrim(body).startswith("{"), wrapped.getField("data"))


def parse_object(text: Column) -> Column:
    """JSON object text as ``map<string,string>``; null for anything else."""
    return F.when(F.ltrim(text).startswith("{"), F.from_json(text, RECORD_MAP, {"mode": "PERMISSIVE"}))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_key_sql(obj: str, key: str) -> str:
    """SQL for the value under ``key`` of a map column named ``obj``: exact name, else ignoring case."""
    k, low = _sql_text(key), _sql_text(key.lower())
    return (f"CASE WHEN map_contains_key({obj}, {k}) THEN try_element_at({obj}, {k}) "
            f"ELSE try_element_at(map_values(map_filter({obj}, (k, v) -> lower(k) = {low})), 1) END")


def get_key(obj: Column | str, key: str) -> Column:
    """Value under ``key``: the exact name if present, else the first key equal ignoring case.

    ``obj`` is a map column or the SQL name of one.
    """
    if isinstance(obj, str):
        return F.expr(get_key_sql(obj, key))
    lowered = key.lower()
    folded = F.try_element_at(
        F.map_values(F.map_filter(obj, lambda k, _v: F.lower(k) == F.lit(lowered))), F.lit(1))
    return F.when(F.map_contains_key(obj, F.lit(key)), F.try_element_at(obj, F.lit(key))).otherwise(folded)


def split_path(path: str) -> list[str]:
    """Split a source path on ``__`` and ``.``, the two nesting separators."""
    parts: list[str] = []
    for piece in path.split("__"):
        parts.extend(piece.split("."))
    return [p for p in parts if p]


def whole_number_text(text: Column) -> Column:
    """Numeric text of a whole number without its fraction (``12.0`` to ``12``)."""
    return F.when(text.rlike(r"^-?\d+\.0+$"), F.regexp_extract(text, r"^(-?\d+)\.0+$", 1)).otherwise(text)
