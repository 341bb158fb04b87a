"""Benchmark contamination detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Each document window, sized to match a benchmark item, gets a 64-bit fingerprint of its weighted shingles.
Fingerprints are split into blocks. Two fingerprints within the Hamming radius must have a block that differs by
at most ``radius // num_blocks`` bits, so indexing each item under all such block values retrieves every match.
Candidates are then verified with the exact weighted Jaccard similarity.

Windows start at every word. Those with too few benchmark shingles to pass verification are pruned before
fingerprinting, which does not affect recall and reduces the cost of a clean document to one lookup per word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.arrays import array_sum, let
from starforge.llm.documents import row_key, text_or_empty, with_lookup_columns
from starforge.operators.joins import lookup, salted_lookup
from starforge.storage import materialize, release, settle

MAX_BROADCAST_ENTRIES = 1_000_000
"""Maximum number of shingles, windows or leaks in a broadcast table. Larger tables use a shuffle join."""

_NUM_BLOCKS = 8
_BLOCK_BITS = 64 // _NUM_BLOCKS
_MAX_WEIGHT = 15

_JoinFn = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def _hash_shingles(text: Column, width: int) -> Column:
    """Hash each shingle of ``width`` words, in order, ignoring case and non-alphanumeric characters."""

    def hash_ngrams(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - (width - 1))
        ).otherwise(F.array())
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, width))
        )

    return let(
        F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0),
        hash_ngrams,
    )


def _sum_weights(features: Column) -> Column:
    return array_sum(
        F.transform(features, lambda feature: feature.bitwiseAND(_MAX_WEIGHT))
    )


def _extract_bit_block(bits: Column, block_index: int) -> Column:
    return F.shiftrightunsigned(bits, block_index * _BLOCK_BITS).bitwiseAND(
        (1 << _BLOCK_BITS) - 1
    )


def _blocks() -> Column:
    blocks = [
        _extract_bit_block(F.col("fingerprint"), block_index)
        for block_index in range(_NUM_BLOCKS)
    ]
    return F.posexplode(F.array(*blocks)).alias("block", "value")


def _build_passages(benchmark: DataFrame, width: int, line_words: int) -> DataFrame:
    """Build the passages to search for: each item and each of its long lines. ``size`` is the shingle count."""
    lines = F.transform(
        F.split(text_or_empty(), r"\n"), lambda line: _hash_shingles(line, width)
    )
    long_lines = F.filter(lines, lambda line: F.size(line) > line_words - width)
    non_empty = F.filter(
        F.concat(F.array(_hash_shingles(text_or_empty(), width)), long_lines),
        lambda x: F.size(x) > 0,
    )
    passages = benchmark.select(
        "item_id", F.explode(non_empty).alias("shingles")
    ).distinct()
    return passages.withColumns(
        {"size": F.size("shingles"), "passage": F.xxhash64("item_id", "shingles")}
    )


def _is_broadcastable(df: DataFrame, entry_count: Column, max_entries: int) -> bool:
    return (df.agg(F.sum(entry_count)).first()[0] or 0) <= max_entries


def _choose_join_strategy(
    df: DataFrame, entry_count: Column, max_entries: int
) -> _JoinFn:
    """Return a join function for ``df`` or tables derived from it: broadcast if small, otherwise a salted shuffle."""
    use_broadcast = _is_broadcastable(df, entry_count, max_entries)

    def join(
        left: DataFrame, right: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        if use_broadcast:
            return left.join(F.broadcast(right), list(on), how)
        return salted_lookup(
            left, right, on, [name for name in right.columns if name not in on], how
        )

    return join


def _with_fingerprints(
    spans: DataFrame, weights: DataFrame, join: _JoinFn
) -> DataFrame:
    """Replace ``shingles`` with ``fingerprint`` and ``features`` (distinct shingles with weights in the low bits)."""
    keys = [name for name in spans.columns if name != "shingles"]
    shingles = spans.select(
        *keys, F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    weighted = join(shingles, weights, ["shingle"], "left")
    bits = [
        f"if(sum(weight * (getbit(shingle, {bit}) * 2 - 1)) > 0, shiftleft(1L, {bit}), 0L)"
        for bit in range(64)
    ]
    feature = F.col("shingle").bitwiseAND(~_MAX_WEIGHT) + F.col("weight")
    fingerprint = F.aggregate(
        F.expr(f"array({', '.join(bits)})"),
        F.lit(0).cast("long"),
        lambda a, b: a.bitwiseOR(b),
    )
    grouped = weighted.fillna(_MAX_WEIGHT, ["weight"]).groupBy(*keys)
    return grouped.agg(
        fingerprint.alias("fingerprint"), F.collect_set(feature).alias("features")
    )


def _find_candidate_windows(
    texts: DataFrame, min_hits: DataFrame, width: int, join: _JoinFn, limit: int
) -> DataFrame:
    """Return ``start``, ``size`` and ``shingles`` for windows with at least ``needed`` hits on same-size passages."""
    hashes = _hash_shingles(F.col("text"), width)
    hits = join(
        texts.select("key", F.posexplode(hashes).alias("position", "shingle")),
        min_hits,
        ["shingle"],
        "inner",
    )
    by_size = hits.select("key", "position", F.inline("needs")).groupBy("key", "size")
    by_size = by_size.agg(
        F.min("needed").alias("needed"),
        F.sort_array(F.collect_set("position")).alias("hits"),
    )

    def get_window_starts(hit: Column, index: Column) -> Column:
        """Return the start offsets of windows that have ``hit`` as their first hit and contain enough hits."""
        last_hit = F.get("hits", index + F.col("needed") - 1)
        earliest = F.greatest(
            last_hit - F.col("size") + 1, F.get("hits", index - 1) + 1, F.lit(0)
        )
        return F.when(
            last_hit.isNotNull() & (earliest <= hit), F.sequence(earliest, hit)
        ).otherwise(F.array())

    plans = by_size.select(
        "key", "size", F.flatten(F.transform("hits", get_window_starts)).alias("starts")
    )
    plans = plans.filter(F.size("starts") > 0)
    plans = settle(
        plans.groupBy("key").agg(
            F.collect_list(F.struct("size", "starts")).alias("plans")
        )
    )

    def extract_windows(shingles: Column) -> Column:
        def slice_windows(plan: Column) -> Column:
            size = plan["size"]
            valid_starts = F.filter(
                plan["starts"],
                lambda start: (start == 0) | (start + size <= F.size(shingles)),
            )
            return F.transform(
                valid_starts,
                lambda start: F.struct(start, size, F.slice(shingles, start + 1, size)),
            )

        return F.flatten(F.transform("plans", slice_windows))

    joined = _choose_join_strategy(plans, F.size(F.flatten("plans.starts")), limit)(
        texts, plans, ["key"], "inner"
    )
    return joined.select(
        "key", F.inline(let(hashes, extract_windows)).alias("start", "size", "shingles")
    )


def _match_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int, join: _JoinFn
) -> DataFrame:
    """Return one row per window and same-size ``passage`` whose fingerprints differ by at most ``radius`` bits."""
    block_radius = radius // _NUM_BLOCKS
    flip_masks = [
        mask for mask in range(1 << _BLOCK_BITS) if mask.bit_count() <= block_radius
    ]
    index = items.select(
        "passage", "size", F.col("fingerprint").alias("listed"), _blocks()
    )
    neighbours = F.transform(
        F.lit(flip_masks), lambda mask: F.col("value").bitwiseXOR(mask)
    )
    index = index.withColumn("value", F.explode(neighbours))
    pairs = join(
        windows.select("*", _blocks()), index, ["size", "block", "value"], "inner"
    )
    diff = F.col("fingerprint").bitwiseXOR(F.col("listed"))
    prior_matches = [
        (F.col("block") > n)
        & (F.bit_count(_extract_bit_block(diff, n)) <= block_radius)
        for n in range(_NUM_BLOCKS - 1)
    ]
    is_first_match = reduce(and_, [~matched for matched in prior_matches])
    return pairs.withColumn("distance", F.bit_count(diff)).filter(
        is_first_match & (F.col("distance") <= radius)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    radius: int = 15,
    line_words: int = 10,
    *,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` to ``docs``, given a ``benchmark`` with ``item_id`` and ``text`` columns.

    A window at any position is a leak if its fingerprint is within ``radius`` bits of an item's and their
    weighted Jaccard similarity is at least ``min_percent``. Shingles shared by many items are down-weighted, so
    boilerplate contributes little. Item lines with at least ``line_words`` words are also searched separately,
    to detect a question that leaked without its answer. ``leaks`` holds the best window per item (ties go to the
    longest, then earliest): ``item_id``, ``similarity``, ``distance``, ``first_word`` (zero-based) and ``n_words``.

    Texts and items that are null or shorter than a shingle never match, and an empty benchmark yields no matches.
    A text shorter than an item is treated as one window. Null ids are treated as regular ids, duplicate items
    count once, duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100 or radius < 0:
        raise ValueError(
            "shingle_words must be positive, min_percent between 1 and 100, and radius not negative"
        )
    passages = materialize(_build_passages(benchmark, shingle_words, line_words))
    join = _choose_join_strategy(passages, F.col("size"), broadcast_entries)
    postings = passages.select(
        "passage", "item_id", F.explode("shingles").alias("shingle")
    )
    weight = F.ceil(_MAX_WEIGHT / (1 + F.log2(F.count_distinct(F.struct("item_id")))))
    weights = materialize(postings.groupBy("shingle").agg(weight.alias("weight")))
    items = materialize(_with_fingerprints(passages, weights, join))

    hit_threshold = F.ceil(
        _sum_weights(F.col("features")) * min_percent / (100 * _MAX_WEIGHT)
    ).cast("int")
    min_hits = postings.join(
        items.select("passage", "size", hit_threshold.alias("needed")), "passage"
    )
    min_hits = min_hits.groupBy("shingle", "size").agg(F.min("needed").alias("needed"))
    min_hits = min_hits.groupBy("shingle").agg(
        F.collect_list(F.struct("size", "needed")).alias("needs")
    )
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    windows = settle(
        _find_candidate_windows(texts, min_hits, shingle_words, join, broadcast_entries)
    )
    fingerprints = settle(_with_fingerprints(windows, weights, join))

    targets = items.select("passage", "item_id", F.col("features").alias("wanted"))
    candidates = join(
        _match_within_hamming_radius(fingerprints, items, radius, join),
        targets,
        ["passage"],
        "inner",
    )
    overlap, union = (
        _sum_weights(set_op("features", "wanted"))
        for set_op in (F.array_intersect, F.array_union)
    )
    leak = F.struct(
        "item_id",
        (overlap / union).alias("similarity"),
        "distance",
        F.col("start").alias("first_word"),
        (F.col("size") + (shingle_words - 1)).alias("n_words"),
    )
    verified = candidates.filter(100 * overlap >= min_percent * union).select(
        "key", "item_id", leak.alias("leak")
    )
    rank_key = F.struct(
        "leak.similarity",
        "leak.n_words",
        -F.col("leak.first_word"),
        -F.col("leak.distance"),
    )
    best_matches = verified.groupBy("key", "item_id").agg(
        F.max_by("leak", rank_key).alias("leak")
    )
    leaks_by_doc = settle(
        best_matches.groupBy("key").agg(
            F.sort_array(F.collect_list("leak")).alias("leaks")
        )
    )
    release(passages, weights, items, windows, fingerprints)
    if _is_broadcastable(leaks_by_doc, F.size("leaks"), broadcast_entries):
        leaks_by_doc = F.broadcast(leaks_by_doc)

    def derive_columns(lookup_row: Column) -> dict[str, Column]:
        return {
            "contaminated": lookup_row.isNotNull(),
            "leaks": F.coalesce(lookup_row["leaks"], F.array()),
        }

    return with_lookup_columns(docs, row_key(), leaks_by_doc, derive_columns, lookup)
