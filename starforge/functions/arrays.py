"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums ``[0, a, a + b, ...]`` of the integer array ``[a, b, ...]``.

    Appending to an array copies it, so long arrays are summed in chunks.
    """

    def compute_sums(values: Column) -> Column:
        def add_value(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(F.element_at(acc, -1) + value))

        def add_chunk(acc: Column, start: Column) -> Column:
            chunk_sums = F.aggregate(
                F.slice(values, start, _CHUNK_SIZE), F.slice(acc, -1, 1), add_value
            )
            return F.concat(acc, F.slice(chunk_sums, 2, _CHUNK_SIZE))

        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_CHUNK_SIZE)
        )
        return F.aggregate(chunk_starts, F.array(F.lit(0).cast("long")), add_chunk)

    return let(numbers, compute_sums)
