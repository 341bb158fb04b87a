"""Deterministic hash keys derived from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*cols: Column) -> Column:
    """Return the MD5 hex digest of the columns concatenated as strings, or null if any is null.

    A ``timestamp_ntz`` without fractional seconds is formatted as ``yyyy-MM-dd HH:mm:ss``.
    """
    return F.md5(F.concat(*[col.cast("string") for col in cols]))
