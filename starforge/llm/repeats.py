"""Find substrings repeated across documents using the LCP interval tree of an enhanced suffix array.

A maximal repeat can only start where its first ``min_bytes`` bytes (a *window*) occur in two texts and are preceded
by different bytes. Two census passes find exactly those positions, so only their suffixes need to be sorted:

1. Group consecutive windows with the same minimizer into runs. Equal windows have equal minimizers, so a run
   whose minimizer occurs in no other text contains no repeat. A run that is identical at every occurrence of
   its minimizer, including the preceding byte, is inside a repeat and cannot start one.
2. Look up each window of the remaining runs individually.

Spark partitions the suffixes by their first window and sorts them. A stack-based scan over their longest common
prefix (LCP) lengths visits each interval of the tree (Abouelhoda, Kurtz and Ohlebusch, 2004) and reports it, with
all its occurrences, if it is left-diverse, i.e. the preceding bytes differ.

Suffixes are truncated to ``max_bytes`` to bound the work on near-duplicates and periodic text. Longer repeats
are reported as overlapping chunks, of which only the first is left-maximal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from starforge.llm.census import (
    BLOCK_BYTES,
    FLAG_SHARED,
    UNIQUE_CONTEXT,
    FLAG_CONTEXT_VARIES,
    Block,
    Corpus,
    Fingerprints,
)
from starforge.llm.documents import (
    content_id,
    text_or_empty,
    with_derived_columns,
    with_lookup_columns,
)
from starforge.operators.joins import salted_lookup
from starforge.storage import release, settle

MIN_BYTES = 50
MAX_BYTES = 512

_HASH_BASE = 0x9E3779B97F4A7C15
_SLICE_SIZE = 1 << 15
_ROWS_PER_BATCH = 4096
_MULTIPLE = UNIQUE_CONTEXT
_NO_ID = (1 << 63) - 1
_REPEAT_TYPE = "struct<repeat_id: binary, length: long, n_occurrences: long, first_doc_id: long, left_maximal: boolean>"


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


class _Windows:
    """Sliding windows over a block's concatenated texts, each identified by its starting byte offset."""

    def __init__(self, block: Block, width: int):
        self.block = block
        self.width = width
        self.gram = 3 * width // 5
        self.data = b"".join(block.texts)
        self.codes = np.frombuffer(self.data, np.uint8)
        self.bounds = np.cumsum([0, *map(len, block.texts)])
        self._sums = np.full(len(self.data) + 1, _HASH_BASE, np.uint64)
        self._inverses = np.full(
            len(self.data) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        )
        for powers in self._sums, self._inverses:
            np.cumprod(powers, out=powers)
        self._sums[1:] *= _splitmix64_finalize(np.arange(1, 257, dtype=np.uint64))[
            self.codes
        ]
        np.cumsum(self._sums, out=self._sums)

    def _hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def _minimizers(self, low: int, high: int) -> np.ndarray:
        """Return the offset of the leftmost minimum-hash n-gram in each window from ``low`` to ``high``."""
        grams_per_window = self.width - self.gram + 1
        high += grams_per_window - 1
        mins = self._hashes(
            slice(low, high), slice(low + self.gram, high + self.gram)
        ) & np.uint64(0xFFFFFFFF << 32)
        mins |= np.arange(low, high, dtype=np.uint64)
        covered = 1
        while step := min(covered, grams_per_window - covered):
            mins = np.minimum(mins[:-step], mins[step:])
            covered = covered + step
        return mins.astype(np.int32)

    def _owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _left(self, positions: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        return np.where(
            positions == self.bounds[text_idx],
            UNIQUE_CONTEXT,
            self.codes[positions - 1].astype(np.int64),
        )

    @cached_property
    def runs(self) -> tuple[np.ndarray, np.ndarray, Fingerprints]:
        """The start offset, window count and minimizer fingerprint of each run, with the run's bytes as context."""
        count = max(len(self.data) - self.width + 1, 0)
        slices = (
            self._minimizers(low, min(low + _SLICE_SIZE, count))
            for low in range(0, count, _SLICE_SIZE)
        )
        minimizers = np.concatenate([np.empty(0, np.int32), *slices])
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:count] = minimizers[1:] != minimizers[:-1]
        is_boundary[self.bounds] = is_boundary[
            np.maximum(self.bounds[1:] - self.width + 1, self.bounds[:-1])
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = self._owners(boundaries[:-1])
        in_bounds = boundaries[:-1] + self.width <= self.bounds[text_idx + 1]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]
        text_idx = text_idx[in_bounds]
        contexts = self._hashes(starts - 1, stops + self.width - 1).view(np.int64)
        contexts[starts == self.bounds[text_idx]] = UNIQUE_CONTEXT
        keys = _splitmix64_finalize(
            self._hashes(minimizers[starts], minimizers[starts] + self.gram)
        )
        return starts, stops - starts, Fingerprints(keys, text_idx, contexts)

    @cached_property
    def _run_flags(self) -> np.ndarray:
        return self.runs[2].flags(self.block.answers[0])

    def _in_runs(self, flags: int) -> np.ndarray:
        starts, lengths = (values[self._run_flags == flags] for values in self.runs[:2])
        return np.repeat(starts, lengths) + _concat_ranges(lengths)

    @cached_property
    def doubtful(self) -> tuple[np.ndarray, Fingerprints]:
        """The windows left unresolved by the first census pass, fingerprinted with the preceding byte as context."""
        positions = self._in_runs(FLAG_SHARED | FLAG_CONTEXT_VARIES)
        text_idx = self._owners(positions)
        keys = _splitmix64_finalize(self._hashes(positions, positions + self.width))
        return positions, Fingerprints(keys, text_idx, self._left(positions, text_idx))

    def suffixes(self, depth: int) -> Iterator[list]:
        """Yield batches of suffixes that may start a repeat, each limited to its region of shared windows.

        Where candidates are so far apart that truncating to ``depth`` would leave a gap, extra suffixes are added
        at a fixed stride. Such text has a single left context, so the extra suffixes align across its occurrences.
        """
        positions, fingerprints = self.doubtful
        flags = fingerprints.flags(self.block.answers[1])
        is_shared = np.zeros(len(self.data) + 1, bool)
        is_shared[self._in_runs(FLAG_SHARED)] = is_shared[
            positions[flags & FLAG_SHARED > 0]
        ] = True
        region_starts, region_ends = (
            np.flatnonzero(np.diff(is_shared, prepend=False)).reshape(-1, 2).T
        )

        seeds = positions[flags == FLAG_SHARED | FLAG_CONTEXT_VARIES]
        stride = depth - self.width + 1
        regions = np.searchsorted(region_starts, seeds, "right") - 1
        n_chunks = -(
            -np.minimum(
                np.diff(seeds, append=len(self.data)), region_ends[regions] - seeds
            )
            // stride
        )
        candidates = np.repeat(seeds, n_chunks) + stride * _concat_ranges(
            n_chunks
        ), np.repeat(regions, n_chunks)
        for low in range(0, n_chunks.sum(), _ROWS_PER_BATCH):
            starts, region_idx = (
                values[low : low + _ROWS_PER_BATCH] for values in candidates
            )
            text_idx, ends = self._owners(starts), np.minimum(
                starts + depth, region_ends[region_idx] + self.width - 1
            )
            yield [
                self.block.nodes.take(text_idx),
                self.block.doc_ids.take(text_idx),
                starts - self.bounds[text_idx],
                self._left(starts, text_idx),
                starts - region_starts[region_idx],
                [
                    self.data[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
            ]


@dataclass(slots=True)
class _LcpInterval:
    """A group of suffixes with a common prefix of ``length`` bytes.

    ``node`` identifies their text and ``left`` is their preceding byte; each is ``_MULTIPLE`` if it varies.
    ``lead`` is the minimum number of shared bytes preceding any of the suffixes.
    """

    length: int
    suffix: bytes
    count: int
    first_doc_id: int
    node: int
    left: int
    lead: int
    parent: _LcpInterval | None = None
    repeats: tuple = ()

    def absorb(self, child: _LcpInterval) -> None:
        self.count += child.count
        self.first_doc_id = min(self.first_doc_id, child.first_doc_id)
        self.lead = min(self.lead, child.lead)
        self.node = self.node if self.node == child.node else _MULTIPLE
        self.left = self.left if self.left == child.left else _MULTIPLE


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_len = min(len(left), len(right))
    return (
        min_len
        - (
            (
                int.from_bytes(left[:min_len]) ^ int.from_bytes(right[:min_len])
            ).bit_length()
            + 7
        )
        // 8
    )


def _scan_intervals(
    suffixes: Iterable[tuple], depth: int, every_group: bool
) -> Iterator[tuple[bytes, tuple]]:
    """Pair each suffix ID with the repeats that are prefixes of that suffix, longest first.

    ``suffixes`` must be sorted, distinct and start with the same window. Unless ``every_group`` is set,
    a repeat is omitted when a longer one has the same first document.
    """
    stack = [_LcpInterval(0, b"", 0, _NO_ID, _MULTIPLE, _MULTIPLE, 0)]
    closed = []
    leaves = []
    for (suffix_id, suffix, *stats), next_row in pairwise(
        chain(suffixes, [(None, b"")])
    ):
        leaf = _LcpInterval(len(suffix), suffix, *stats)
        lcp = _common_prefix_length(suffix, next_row[1])
        if stack[-1].length == leaf.length:
            stack[-1].absorb(leaf)
        else:
            stack.append(leaf)
        leaves.append((suffix_id, stack[-1]))
        while stack[-1].length > lcp:
            closed.append(child := stack.pop())
            if stack[-1].length < lcp:
                stack.append(replace(child, length=lcp))
            else:
                stack[-1].absorb(child)
            child.parent = stack[-1]

    for interval in reversed(closed):
        interval.repeats = inherited = interval.parent.repeats
        left_maximal = interval.left == _MULTIPLE
        # A left-extendable repeat is reported from its earlier start, unless truncation at depth may have lost its end.
        if interval.node == _MULTIPLE and (
            left_maximal or interval.lead + interval.length > depth
        ):
            first_doc_id = (
                None if interval.first_doc_id == _NO_ID else interval.first_doc_id
            )
            if inherited and inherited[0][3] == first_doc_id and not every_group:
                inherited = inherited[1:]
            repeat_id = xxh3_128_digest(interval.suffix[: interval.length])
            interval.repeats = (
                (
                    repeat_id,
                    interval.length,
                    interval.count,
                    first_doc_id,
                    left_maximal,
                ),
                *inherited,
            )
    return (
        (suffix_id, interval.repeats)
        for suffix_id, interval in leaves
        if interval.repeats
    )


def _find_occurrences(
    corpus: Corpus, width: int, depth: int, every_group: bool
) -> tuple[DataFrame, ...]:
    """Return one row per repeat occurrence in the distinct texts, plus the intermediate DataFrames it depends on."""
    if not 2 <= width <= depth:
        raise ValueError("min_bytes must lie between 2 and max_bytes")
    corpus.take_census(lambda block: _Windows(block, width).runs[2])
    corpus.take_census(lambda block: _Windows(block, width).doubtful[1])
    suffixes = corpus.map_blocks(
        lambda block: _Windows(block, width).suffixes(depth),
        "node long, doc_id long, start long, left long, lead long, suffix binary",
    )
    suffix_id = content_id(F.col("suffix")).alias("suffix_id")

    # Aggregate identical suffixes first, so a very common passage does not skew the task that scans it.
    distinct_suffixes = suffixes.groupBy("suffix").agg(
        F.count("*").alias("count"),
        F.coalesce(F.min("doc_id"), F.lit(_NO_ID)).alias("first_doc_id"),
        *[
            F.when(F.min(name) == F.max(name), F.min(name))
            .otherwise(_MULTIPLE)
            .alias(name)
            for name in ("node", "left")
        ],
        F.min("lead").alias("lead"),
    )
    schema = StructType.fromDDL(f"suffix_id binary, repeats array<{_REPEAT_TYPE}>")
    suffix_array = distinct_suffixes.repartition(
        F.substring("suffix", 1, width)
    ).sortWithinPartitions("suffix")
    scan = partial(_scan_partition, width, depth, every_group, to_arrow_schema(schema))
    repeat_groups = settle(suffix_array.select(suffix_id, "*").mapInArrow(scan, schema))
    positions = suffixes.select("node", "doc_id", "start", suffix_id)
    occurrences = salted_lookup(
        positions, repeat_groups, ["suffix_id"], ["repeats"], "inner"
    )
    return (
        occurrences.select("node", F.inline("repeats"), "doc_id", "start"),
        suffixes,
        repeat_groups,
    )


def _scan_partition(
    width: int,
    depth: int,
    every_group: bool,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in batch.to_pandas().itertuples(index=False, name=None)
    )
    windows = groupby(rows, lambda row: row[1][:width])
    results = chain.from_iterable(
        _scan_intervals(suffixes, depth, every_group) for _, suffixes in windows
    )
    while batch := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), schema=layout)


def find_maximal_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bytes: int = MAX_BYTES,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_bytes`` shared by two or more distinct texts.

    Each row has the group's ``repeat_id``, ``length``, ``n_occurrences``, ``first_doc_id`` and ``left_maximal``, plus
    one occurrence's ``doc_id`` and ``start`` (a zero-based UTF-8 byte offset). Left-maximal groups shorter than
    ``max_bytes`` are exactly the maximal repeats of those lengths; other groups are chunks covering longer repeats.

    Exact duplicates and repeated rows count as one text under their minimum ``doc_id``, which is null only if
    all their IDs are null. Null and short texts contain no repeats. Other columns are ignored.
    """
    return _find_occurrences(
        Corpus(docs, block_bytes), min_bytes, max_bytes, every_group=True
    )[0].drop("node")


def _remove_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Merge and remove each text's sorted spans, given as a flat ``[start, end, start, end, ...]`` array."""
    results = []
    for text, offsets in zip(texts, spans):
        merged = []
        for start, end in offsets.reshape(-1, 2).tolist():
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        gaps = zip(
            [0, *(span["end"] for span in merged)],
            [*(span["start"] for span in merged), len(text)],
        )
        results.append((merged, b"".join(text[start:end] for start, end in gaps)))
    return pd.DataFrame(results, columns=["removed_spans", "kept_bytes"])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bytes: int = MAX_BYTES,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate substrings across ``docs``, adding ``removed_spans``, ``kept_bytes`` and ``kept_text``.

    Texts are processed in full. A byte is removed if it is part of a ``min_bytes`` substring that also occurs in a
    document with a smaller ``doc_id``. ``removed_spans`` holds the maximal runs of removed bytes, ``kept_bytes`` the
    remainder, and ``kept_text`` the remainder as valid UTF-8, with U+FFFD where a removal split a character.
    ``max_bytes`` and ``block_bytes`` only affect performance.

    Null text is treated as empty. Rows with the same ID, such as duplicate rows, are not deduplicated against each
    other. A row with a null ID keeps its text and causes no removals. Empty input produces empty output.
    """
    corpus = Corpus(docs, block_bytes)
    occurrences, *intermediates = _find_occurrences(
        corpus, min_bytes, max_bytes, every_group=False
    )
    span = F.array("start", F.col("start") + F.col("length"))
    duplicates = occurrences.where(F.col("doc_id") > F.col("first_doc_id"))
    spans = duplicates.groupBy("node").agg(
        F.flatten(F.sort_array(F.collect_list(span))).alias("spans")
    )
    span_lookup = settle(
        corpus.texts.join(spans, "node", "left").select(
            "text_id", "doc_id", "n_bytes", "spans"
        )
    )
    release(corpus.texts, *intermediates)

    def build_span_columns(text_info):
        is_duplicate = (F.col("doc_id") > text_info["doc_id"]) & (
            text_info["n_bytes"] >= min_bytes
        )
        full_span = F.when(
            is_duplicate, F.array(F.lit(0), text_info["n_bytes"].cast("long"))
        )
        return {"removed_spans": F.coalesce(full_span, text_info["spans"], F.array())}

    def build_output_columns(result):
        kept_bytes = result["kept_bytes"]
        kept_text = F.make_valid_utf8(kept_bytes.cast("string"))
        return {
            "removed_spans": result["removed_spans"],
            "kept_bytes": kept_bytes,
            "kept_text": kept_text,
        }

    remove_udf = F.pandas_udf(
        _remove_spans,
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary",
    )
    with_spans = with_lookup_columns(
        docs, content_id(text_or_empty()), span_lookup, build_span_columns
    )
    return with_derived_columns(
        with_spans,
        remove_udf(text_or_empty().cast("binary"), "removed_spans"),
        build_output_columns,
    )
