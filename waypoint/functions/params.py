"""Reading the repeated (key, value) parameter list of an event.

The list is an array of structs, not a map: a key can repeat.  The first
element whose key matches wins; asking for the integer slot of a key that
only has a string value gives NULL.  ``map_from_entries`` is avoided on
purpose because it fails on any repeated key, even an unused one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = ("string_value", "int_value", "double_value")


def param_element(params: Column | str, key: str) -> Column:
    """First element of the list whose key equals ``key`` exactly, or NULL."""
    params = F.col(params) if isinstance(params, str) else params
    return F.get(F.filter(params, lambda p: p["key"] == F.lit(key)), 0)


def event_param(params: Column | str, key: str, slot: str = "string_value",
                strict: bool = False) -> Column:
    """One slot of the first matching parameter; ``strict`` fails on a repeated key."""
    if slot not in SLOTS:
        raise ValueError(f"unknown parameter slot {slot!r}")
    value = param_element(params, key)["value"][slot]
    if not strict:
        return value
    params = F.col(params) if isinstance(params, str) else params
    matches = F.size(F.filter(params, lambda p: p["key"] == F.lit(key)))
    return F.when(matches > 1, F.raise_error(F.lit(f"parameter {key} repeats"))).otherwise(value)


def key_count(params: Column | str, key: str) -> Column:
    """How many elements of the list carry ``key`` (0 for a NULL list)."""
    params = F.col(params) if isinstance(params, str) else params
    return F.coalesce(F.size(F.filter(params, lambda p: p["key"] == F.lit(key))), F.lit(0))
