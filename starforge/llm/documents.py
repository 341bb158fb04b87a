"""Shared utilities for text operators: table schemas, content hashes, and joining results back to input rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.columns import evaluate_once
from starforge.operators.joins import salted_lookup
from starforge.session import setting

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_BATCH_ROWS = 64
_BATCH_BYTES = 2 << 20

DeriveFn = Callable[[Column], Mapping[str, Column]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from ``<name>.parquet`` in ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Parquet reader and Arrow batch sizes for jobs that run inside this context.

    Neither batch is tracked by Spark's memory manager. The Parquet reader buffers thousands of texts in one array,
    which it regrows in every task, and each Arrow batch sent to Python is copied several times off-heap.
    """
    with (
        setting(spark, "spark.sql.parquet.columnarReaderBatchSize", _BATCH_ROWS),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES),
    ):
        yield


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def content_id(content: Column) -> Column:
    """Return the content hash of a string or binary column: the first 16 bytes of its SHA-256."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def with_derived_columns(docs: DataFrame, value: Column, derive: DeriveFn) -> DataFrame:
    """Add the columns that ``derive`` builds from ``value``, an expensive expression evaluated once per row."""
    tmp_col = f"value_{uuid4().hex}"
    return (
        docs.select("*", evaluate_once(value).alias(tmp_col))
        .withColumns(dict(derive(F.col(tmp_col))))
        .drop(tmp_col)
    )


def with_lookup_columns(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive: DeriveFn,
    join: Callable[..., DataFrame] = salted_lookup,
) -> DataFrame:
    """Look up ``key`` in the first column of ``lookup_df`` and add the columns built by ``derive`` to ``docs``.

    ``derive`` receives the matching row as a struct, or null if there is no match. The columns of ``docs`` are
    renamed by position during the join to avoid name collisions.
    """
    aliases = [f"column{i}" for i in range(len(docs.columns))]
    keyed = docs.select("*", key).toDF(*aliases, "key")
    joined = join(
        keyed,
        lookup_df,
        [("key", lookup_df.columns[0])],
        [F.struct(*lookup_df.columns[1:]).alias("facts")],
    )
    tmp_col = f"facts_{uuid4().hex}"
    restored = joined.select(*aliases, "facts").toDF(*docs.columns, tmp_col)
    return restored.withColumns(dict(derive(F.col(tmp_col)))).drop(tmp_col)
