"""Detect fingerprints that occur in more than one text, when there are too many for one row per fingerprint.

The distinct texts are grouped into blocks. In a census pass, each block shuffles its distinct fingerprints as
one row per hash bucket, and the buckets respond with flags for each fingerprint. This limits skew: even a
fingerprint that occurs in a third of all texts reaches its bucket only once per block.

Keys are truncated for the shuffle. Collisions can cause false positives but never false negatives, so a census
is a safe prefilter for exact matching.

Keys and flags are packed into binary columns. With array columns, each flag would cost a Parquet reader over
ten bytes of heap, for thousands of blocks at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.llm.documents import content_id, small_batches, text_or_empty
from starforge.operators.keys import add_unique_key
from starforge.session import ship_package
from starforge.storage import settle

BLOCK_BYTES = 1 << 20

FLAG_SHARED = 1
"""Set when a fingerprint occurs in two or more distinct texts."""
FLAG_CONTEXT_VARIES = 2
"""Set when a fingerprint's context differs between occurrences."""
UNIQUE_CONTEXT = -1
"""Sentinel context treated as unequal to every context, including itself."""

_BLOCKS_PER_BUCKET = 4
_BLOCKS_PER_FILE = 16
_BYTES_PER_TEXT = 64


class Block(NamedTuple):
    """A batch of distinct UTF-8 texts, with their node ids, minimum ``doc_id`` and the result of each census so far."""

    number: int
    texts: list[bytes]
    nodes: pa.Array
    doc_ids: pa.Array
    answers: list[np.ndarray]


class Fingerprints(NamedTuple):
    """A block's fingerprint occurrences, each with a well-mixed 64-bit key, a text index and an optional context."""

    keys: np.ndarray
    owners: np.ndarray
    contexts: np.ndarray | None = None

    def flags(self, key_flags: np.ndarray) -> np.ndarray:
        """Return the flags of each occurrence, given the block's per-key result from a census of these fingerprints."""
        return key_flags[np.unique(self.keys, return_inverse=True)[1]]


class Corpus:
    """The deduplicated texts of ``docs``, with null text treated as empty.

    ``texts`` has one row per distinct text: ``text_id``, a unique ``node`` id, the minimum ``doc_id`` and ``n_copies``.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        ship_package(docs.sparkSession)
        doc_texts = docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        text_stats = doc_texts.groupBy(content_id(F.col("text")).alias("text_id")).agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            F.max(F.octet_length("text")).alias("n_bytes"),
            F.max(F.xxhash64("text")).alias("text_hash"),
        )
        self.texts = _materialize_in_small_batches(add_unique_key(text_stats, "node"))
        total_bytes = (
            self.texts.agg(F.sum(F.col("n_bytes") + _BYTES_PER_TEXT)).first()[0] or 0
        )
        n_blocks = total_bytes // block_bytes + 1
        self._n_buckets = n_blocks // _BLOCKS_PER_BUCKET + 1
        self._n_files = n_blocks // _BLOCKS_PER_FILE + 1
        self._answers: list[str] = []

        # collect_set deduplicates map-side, before the shuffle.
        block_texts = doc_texts.groupBy(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)).alias("block")
        )
        block_texts = block_texts.agg(
            F.collect_set("text").cast("array<binary>").alias("texts")
        )
        members = self.texts.groupBy(
            F.pmod("text_hash", F.lit(n_blocks)).alias("block")
        )
        members = members.agg(
            F.sort_array(F.collect_list(F.struct("text_id", "node", "doc_id"))).alias(
                "ids"
            )
        )
        self._blocks = block_texts.join(members, "block", "left")

    def map_blocks(
        self, func: Callable[[Block], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Apply ``func``, which yields lists of columns, to each block and materialize the rows in scratch space."""
        return _materialize_in_small_batches(self._map_lazily(func, schema))

    def _map_lazily(
        self, func: Callable[[Block], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        result_cols = list(self._answers)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    texts = sorted(
                        row["texts"].as_py(),
                        key=lambda text: hashlib.sha256(text).digest(),
                    )
                    _, nodes, doc_ids = row["ids"].values.flatten()
                    census_results = [
                        np.frombuffer(row[name].as_py() or b"", np.int8)
                        for name in result_cols
                    ]
                    for columns in func(
                        Block(
                            row["block"].as_py(), texts, nodes, doc_ids, census_results
                        )
                    ):
                        yield pa.record_batch(list(columns), schema=arrow_schema)

        return self._blocks.mapInArrow(process_batches, schema)

    def take_census(self, fingerprint_func: Callable[[Block], Fingerprints]) -> None:
        """Compute fingerprint flags across all blocks and append the result to each block's ``answers``."""
        n_buckets = self._n_buckets
        requests = self._map_lazily(
            lambda block: [
                _build_bucket_requests(block.number, fingerprint_func(block), n_buckets)
            ],
            "block long, bucket long, keys binary, flags binary, contexts binary",
        )
        responses = requests.groupBy("bucket").applyInArrow(
            _resolve_bucket_requests, "block long, bucket long, flags binary"
        )
        result_col = f"answer{len(self._answers)}"
        flag_chunks = F.sort_array(F.collect_list(F.struct("bucket", "flags")))["flags"]
        ordered_flags = F.array_join(flag_chunks.cast("array<string>"), "").cast(
            "binary"
        )
        # Flags compress so well that AQE, which sizes partitions by shuffle bytes, would coalesce them into few tasks.
        partitioned = responses.repartition(self._n_files, "block")
        block_flags = _materialize_in_small_batches(
            partitioned.groupBy("block").agg(ordered_flags.alias(result_col))
        )
        self._blocks = self._blocks.join(block_flags, "block", "left")
        self._answers.append(result_col)


def _materialize_in_small_batches(df: DataFrame) -> DataFrame:
    with small_batches(df.sparkSession):
        return settle(df)


def _pack(boundaries: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array, with one element per slice between consecutive boundaries."""
    offsets = pa.array(boundaries * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the byte strings and decode them as a single array of ``dtype``."""
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def _aggregate_key_flags(
    fingerprints: Fingerprints, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort occurrences by key, each key's start offset in that order, and each key's flags."""
    order = np.argsort(fingerprints.keys)
    keys = fingerprints.keys[order]
    flags = flags[order]
    duplicates = np.flatnonzero(keys[1:] == keys[:-1])
    current_idx = order[duplicates]
    next_idx = order[duplicates + 1]
    flags[
        duplicates[fingerprints.owners[current_idx] != fingerprints.owners[next_idx]]
    ] |= FLAG_SHARED
    if fingerprints.contexts is not None:
        flags[
            duplicates[
                fingerprints.contexts[current_idx] != fingerprints.contexts[next_idx]
            ]
        ] |= FLAG_CONTEXT_VARIES
    starts = run_starts(keys)
    return order, starts, np.bitwise_or.reduceat(flags, starts)


def _build_bucket_requests(
    block_id: int, fingerprints: Fingerprints, n_buckets: int
) -> list:
    flags = np.zeros(len(fingerprints.keys), np.int8)
    if fingerprints.contexts is not None:
        flags[fingerprints.contexts == UNIQUE_CONTEXT] = FLAG_CONTEXT_VARIES
    order, starts, flags = _aggregate_key_flags(fingerprints, flags)
    unique_idx = order[starts]
    keys = fingerprints.keys[unique_idx]
    buckets = ((keys >> 32) * n_buckets >> 32).astype(np.int64)
    boundaries = np.append(run_starts(buckets), len(keys))
    contexts = (
        (0 * boundaries, np.empty(0, np.int64))
        if fingerprints.contexts is None
        else (boundaries, fingerprints.contexts[unique_idx])
    )
    arrays = [(boundaries, keys.astype(np.int32)), (boundaries, flags), contexts]
    return [
        np.full(len(boundaries) - 1, block_id),
        buckets[boundaries[:-1]],
        *(_pack(*args) for args in arrays),
    ]


def _resolve_bucket_requests(asked: pa.Table) -> pa.Table:
    keys = _unpack(asked["keys"], np.int32)
    flags = _unpack(asked["flags"], np.int8)
    contexts = _unpack(asked["contexts"], np.int64)
    lengths = pc.binary_length(asked["flags"]).to_numpy()
    request_ids = np.repeat(np.arange(len(asked), dtype=np.int32), lengths)
    order, starts, key_flags = _aggregate_key_flags(
        Fingerprints(keys, request_ids, contexts if len(contexts) else None), flags
    )
    resolved_flags = np.empty_like(flags)
    resolved_flags[order] = np.repeat(key_flags, np.diff(starts, append=len(order)))
    block_flags = _pack(np.append(0, lengths.cumsum()), resolved_flags)
    return asked.select(["block", "bucket"]).append_column("flags", block_flags)
