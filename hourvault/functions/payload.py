"""Extract the few payload fields the warehouse reads from payload JSON text.

All functions are JVM-side JSON path lookups; an absent field, a payload that
is not a JSON object, or malformed text gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_text(payload: Column | str, path: str) -> Column:
    """Value at a JSON path as text (objects and arrays as JSON text)."""
    return F.get_json_object(_col(payload), path)


def array_length(payload: Column | str, path: str) -> Column:
    """Number of elements of the array at a path; NULL if absent or not an array."""
    return F.json_array_length(field_text(payload, path))


def field_long(payload: Column | str, path: str) -> Column:
    """Integer at a JSON path; NULL if absent or not an integer."""
    return _as_long(field_text(payload, path))


def _as_long(text: Column) -> Column:
    return F.when(text.rlike(r"^-?\d+$"), text.try_cast("long"))


def top_level_keys(payload: Column | str) -> Column:
    """Top-level keys of a JSON object payload; NULL when it is not an object."""
    return F.json_object_keys(_col(payload))
