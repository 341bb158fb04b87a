"""Helpers for referencing columns safely and evaluating expensive expressions only once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the top-level column with this literal name. A Column argument is returned unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode_outer(F.array(value))
