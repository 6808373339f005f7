"""Rules about event keys."""

from __future__ import annotations

from pyspark.sql import Column


def is_blank_key(key: Column) -> Column:
    """True when a key is null, empty or only white space (spaces, tabs, line breaks)."""
    return key.isNull() | key.rlike(r"^\s*$")
