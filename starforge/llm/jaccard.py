"""Exact Jaccard self-join on word shingles, using T-occurrence search with DivideSkip (Li, Lu and Lu, 2008).

1. Identical texts are deduplicated. A corpus-wide shingle count prunes texts that share too few shingles
   with the rest of the corpus to match any other text.
2. Shingles that occur in exactly the same texts have identical posting lists. These are merged into one
   weighted list, so a text is represented by a few lists instead of hundreds of shingles.
3. Texts are partitioned into shards of bounded size, co-locating likely matches. A large cluster of
   near-duplicates spans many shards.
4. Each text queries the shards that contain one of its rarest lists for smaller texts that meet the
   overlap threshold, so every link is found exactly once.
5. Links are counted within each shard, and only a spanning forest of them is emitted.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starforge.functions.arrays import array_sum, let, prefix_sums
from starforge.llm.census import (
    BLOCK_BYTES,
    FLAG_SHARED,
    Block,
    Corpus,
    Fingerprints,
    run_starts,
)
from starforge.llm.documents import (
    content_id,
    small_batches,
    text_or_empty,
    with_lookup_columns,
)
from starforge.operators.graph import connected_components
from starforge.operators.joins import salted_lookup
from starforge.session import get_shuffle_partitions
from starforge.storage import release, settle

SHARD_POSTINGS = 50_000

_PAGE_SIZE = 64
_PROBE_COST = 0.0085
_ROWS_PER_BATCH = 10_000
_REPLICA_STRIDE = 7919


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes[: max(len(words) - width + 1, 1)]
    for shift in range(1, min(width, len(words))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + hashes[shift : shift + len(shingles)]
        )
    shingles.sort()
    return shingles[run_starts(shingles)]


def _compute_fingerprints(width: int, block: Block) -> Fingerprints:
    sets = [_hash_shingles(text, width) for text in block.texts]
    return Fingerprints(
        np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    )


def _find_shared_shingles(width: int, percent: int, block: Block) -> Iterator[list]:
    """Yield each text's shingle count, plus its shared shingles if it has enough to meet the threshold."""
    fingerprints = _compute_fingerprints(width, block)
    is_shared = fingerprints.flags(block.answers[0]) & FLAG_SHARED > 0
    sizes = np.bincount(fingerprints.owners, minlength=len(block.texts))
    n_shared = np.bincount(fingerprints.owners[is_shared], minlength=len(block.texts))
    is_candidate = 100 * n_shared >= percent * sizes
    shared_keys = fingerprints.keys[is_shared & is_candidate[fingerprints.owners]].view(
        np.int64
    )
    yield [
        block.nodes,
        sizes,
        pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_shared * is_candidate)), shared_keys
        ),
    ]


def _build_weighted_posting_lists(
    shingle_sets: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return the posting lists (rarest first) and their weights for each remaining candidate text.

    A smaller match must share one of the first ``n_probed`` lists, and a larger match one of the first ``n_indexed``.
    ``anchor`` is the minimum node id in the probed lists, which tends to be the same for near-duplicates.
    """
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    lists = postings.groupBy("shingle").agg(
        F.count("*").alias("length"),
        F.bit_xor(F.xxhash64("node")).alias("list_id"),
        F.min("node").alias("least"),
    )
    list_cols = ["length", "list_id", "least"]
    shared_postings = salted_lookup(
        postings, lists.where(F.col("length") > 1), ["shingle"], list_cols, "inner"
    )
    weighted = shared_postings.groupBy("node", *list_cols).agg(
        F.count("*").alias("weight")
    )
    records = weighted.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct(*list_cols, "weight"))).alias("lists")
    )

    def get_prefix_length(numerator: int, denominator: int) -> Column:
        def count_lists(suffix_sums: Column) -> Column:
            return F.size(
                F.filter(
                    suffix_sums,
                    lambda total: denominator * total
                    >= numerator * F.col("n_shingles"),
                )
            )

        return let(prefix_sums(F.reverse("lists.weight")), count_lists)

    eligible = records.join(texts, "node").where(
        100 * array_sum(F.col("lists.weight")) >= percent * F.col("n_shingles")
    )
    return eligible.withColumn("n_probed", get_prefix_length(percent, 100)).select(
        "node",
        "n_shingles",
        "n_copies",
        F.col("lists.list_id").alias("list_ids"),
        F.col("lists.weight").alias("weights"),
        "n_probed",
        get_prefix_length(2 * percent, 100 + percent).alias("n_indexed"),
        F.array_min(F.slice("lists.least", 1, F.col("n_probed"))).alias("anchor"),
    )


def _assign_shards(records: DataFrame, shard_postings: int) -> DataFrame:
    load = F.sum(F.size("list_ids"))
    n_shards = max(
        (records.agg(load).first()[0] or 0) // shard_postings,
        get_shuffle_partitions(records.sparkSession),
    )
    splits = records.groupBy("anchor").agg(
        F.ceil(load / shard_postings).alias("pieces")
    )
    salted_shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)) + F.pmod(
        F.xxhash64("node"), "pieces"
    )
    return salted_lookup(records, splits, ["anchor"], ["pieces"], "inner").withColumn(
        "shard", salted_shard % n_shards
    )


def _route_to_shards(indexed: DataFrame) -> DataFrame:
    """Return ``(node, load, shard)`` for each shard where a text may match. ``load`` is its posting list count."""

    def explode_prefix(length_col: str) -> Column:
        return F.explode(F.slice("list_ids", 1, F.col(length_col))).alias("list_id")

    routes = (
        indexed.select("shard", explode_prefix("n_indexed"))
        .groupBy("list_id")
        .agg(F.collect_set("shard").alias("shards"))
    )
    probes = indexed.select(
        "node", F.size("list_ids").alias("load"), explode_prefix("n_probed")
    )
    routed = salted_lookup(probes, routes, ["list_id"], ["shards"], "inner").groupBy(
        "node", "load"
    )
    return routed.agg(
        F.explode(F.array_distinct(F.flatten(F.collect_list("shards")))).alias("shard")
    )


class _PostingCursor(NamedTuple):
    """A cursor over a posting list, covering the shard's entries from ``at`` to ``end`` (exclusive)."""

    page: int
    at: int
    end: int
    weight: int


class _Shard:
    """An inverted index over texts sorted by size.

    Each posting list entry is a membership bitmap for a page of consecutive texts. Merging and probing
    operate on pages, so near-duplicates are counted one page at a time.
    """

    def __init__(self, records: list):
        self.keys = [(record.n_shingles, record.node) for record in records]
        self.sizes, self.nodes = map(np.array, zip(*self.keys))
        self.copies = np.array([record.n_copies for record in records])
        list_ids = np.concatenate([record.list_ids for record in records])
        indices = np.repeat(
            np.arange(len(records)), [len(record.list_ids) for record in records]
        )
        entries, entry_ids = np.unique(
            np.column_stack([list_ids, indices // _PAGE_SIZE]),
            axis=0,
            return_inverse=True,
        )
        self.pages = entries[:, 1].tolist()
        self.marks = np.zeros((len(entries), _PAGE_SIZE), bool)
        self.marks[entry_ids, indices % _PAGE_SIZE] = True
        starts = run_starts(entries[:, 0])
        self.extents = dict(
            zip(entries[starts, 0].tolist(), pairwise([*starts.tolist(), len(entries)]))
        )

    def _seek(
        self, cursors: Iterable[_PostingCursor], page: int
    ) -> Iterator[_PostingCursor]:
        """Advance each cursor by binary search to its first entry at or after ``page``. Drop exhausted cursors."""
        for _, offset, end, weight in cursors:
            if (offset := bisect_left(self.pages, page, offset, end)) < end:
                yield _PostingCursor(self.pages[offset], offset, end, weight)

    def _merge_skip(
        self, cursors: list[_PostingCursor], threshold: int
    ) -> Iterator[list[_PostingCursor]]:
        """Heap-merge posting lists, yielding the cursors on each page where total weight reaches ``threshold``."""
        heap = sorted(cursors)
        while heap:
            page, popped, weight = heap[0].page, [], 0
            while heap and (
                heap[0].page == page or weight + heap[0].weight < threshold
            ):
                popped.append(heappop(heap))
                weight += popped[-1].weight
            if weight >= threshold:
                yield popped
            elif not heap:
                return
            # If the popped lists cannot reach the threshold alone, skip them ahead to the next page in the heap.
            for cursor in self._seek(
                popped, page + 1 if weight >= threshold else heap[0].page
            ):
                heappush(heap, cursor)

    def partners(self, query, stop: int, percent: int) -> np.ndarray:
        """Return the indices, below ``stop``, of texts that meet the similarity threshold for ``query``."""
        size = query.n_shingles
        start = bisect_left(self.keys, (-(-percent * size // 100),))
        lists = zip(
            map(self.extents.get, query.list_ids.tolist()), query.weights.tolist()
        )
        cursors = self._seek(
            (_PostingCursor(0, *extent, weight) for extent, weight in lists if extent),
            start // _PAGE_SIZE,
        )
        short = sorted(cursors, key=lambda cursor: cursor.end - cursor.at)
        long = []
        matches = [np.empty(0, int)]
        if start >= stop or not short:
            return matches[0]

        threshold = -(-percent * (size + self.keys[start][0]) // (100 + percent))
        budget = min(
            threshold - 1,
            threshold
            / (
                _PROBE_COST * math.log2(_PAGE_SIZE * (short[-1].end - short[-1].at)) + 1
            ),
        )
        while short and short[-1].weight <= budget:
            long.append(short.pop())
            budget = budget - long[-1].weight
            threshold = threshold - long[-1].weight

        for hits in self._merge_skip(short, threshold):
            page = hits[0].page
            indices = np.arange(page * _PAGE_SIZE, min((page + 1) * _PAGE_SIZE, stop))
            if not len(indices):
                break
            _, entries, _, weights = zip(
                *hits,
                *(cursor for cursor in self._seek(long, page) if cursor.page == page),
            )
            overlaps = np.array(weights) @ self.marks[entries, : len(indices)]
            matches.append(
                indices[
                    100 * overlaps >= percent * (size + self.sizes[indices] - overlaps)
                ]
            )
        return np.concatenate(matches)


def _find_links_in_shard(
    shard: _Shard, queries: Iterable, percent: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(node, connected node, newly linked document count)`` for the queries and the shard's texts."""
    roots = shard.nodes.copy()
    link_counts = np.zeros_like(shard.nodes)
    for query in queries:
        key = query.n_shingles, query.node
        idx = bisect_left(shard.keys, key)
        matches = shard.partners(query, idx, percent)
        if not len(matches):
            continue
        link_counts[matches] += query.n_copies
        linked_roots = np.unique(
            roots[
                np.append(matches, idx) if key in shard.keys[idx : idx + 1] else matches
            ]
        )
        if len(linked_roots) > 1:
            roots[np.isin(roots, linked_roots)] = linked_roots[0]
        if key in shard.keys[idx : idx + 1]:
            link_counts[idx] += shard.copies[matches].sum()
        else:
            yield query.node, linked_roots[0], shard.copies[matches].sum()
    yield from zip(
        shard.nodes[link_counts > 0],
        roots[link_counts > 0],
        link_counts[link_counts > 0],
    )


def _search_shards(
    percent: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Load one shard into memory at a time and stream its queries against it."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for (*_, is_query), group in groupby(
        rows, lambda row: (row.shard, row.replica, row.is_query)
    ):
        if not is_query:
            shard = _Shard(list(group))
            continue
        links = _find_links_in_shard(shard, group, percent)
        while batch := list(islice(links, _ROWS_PER_BATCH)):
            yield pd.DataFrame(batch, columns=["node", "other", "n_links"])


def _find_links(records: DataFrame, percent: int, shard_postings: int) -> DataFrame:
    """Search all shards, replicating hot shards to limit each task's query load to about ``shard_postings``."""
    indexed = settle(_assign_shards(records, shard_postings))
    routes = settle(_route_to_shards(indexed))
    fanout = routes.groupBy("shard").agg(
        F.ceil(F.sum("load") / shard_postings).alias("replicas")
    )
    payload_cols = ["n_shingles", "n_copies", "list_ids", "weights"]
    queries = salted_lookup(routes, fanout, ["shard"], ["replicas"], "inner").join(
        indexed.drop("shard"), "node"
    )
    queries = queries.select(
        "shard",
        F.pmod(F.hash("node"), "replicas").alias("replica"),
        "node",
        *payload_cols,
    )
    replicas = indexed.join(fanout, "shard").withColumn(
        "replica", F.explode(F.sequence(F.lit(0), F.col("replicas") - 1))
    )
    combined = queries.withColumn("is_query", F.lit(True)).union(
        replicas.select(*queries.columns, F.lit(False))
    )
    n_partitions = get_shuffle_partitions(records.sparkSession)
    partition_id = (F.col("shard") + _REPLICA_STRIDE * F.col("replica")) % n_partitions
    partitioned = combined.repartitionById(n_partitions, partition_id.cast("int"))
    ordered = partitioned.sortWithinPartitions(
        "shard", "replica", "is_query", "n_shingles", "node"
    )
    links = settle(
        ordered.mapInPandas(
            partial(_search_shards, percent), "node long, other long, n_links long"
        )
    )
    release(indexed, routes)
    return links


def _cluster_texts(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_bytes: int,
    shard_postings: int,
) -> DataFrame:
    """Return the ``text_id``, shingle count, link count and connected component of each distinct text."""
    corpus = Corpus(docs, block_bytes)
    corpus.take_census(partial(_compute_fingerprints, shingle_words))
    find_shared = partial(_find_shared_shingles, shingle_words, min_percent)
    shingle_sets = corpus.map_blocks(
        find_shared, "node long, n_shingles long, shingles array<long>"
    )
    texts = corpus.texts.join(shingle_sets.drop("shingles"), "node")
    records = settle(_build_weighted_posting_lists(shingle_sets, texts, min_percent))
    links = _find_links(records, min_percent, shard_postings)

    roots = connected_components(links.select("node", "other"))
    with_link_counts = texts.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    n_duplicates = F.when(F.col("n_shingles") > 0, F.col("n_copies") - 1).otherwise(0)
    members = settle(
        with_link_counts.join(roots, "node", "left").select(
            "text_id",
            "doc_id",
            "n_shingles",
            (F.coalesce("n_links", F.lit(0)) + n_duplicates).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    release(corpus.texts, shingle_sets, records, links, roots)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_lookup(members, component_ids, ["root"], ["component_id"])


def link_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id``, ``n_links`` and ``group_key`` to ``docs``.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is the set of ``shingle_words``-word
    shingles in its full text, or a single shingle if it has fewer words; shingles are compared by 64-bit hash.
    Two rows are linked if their Jaccard similarity is at least ``min_percent``. ``n_links`` counts a row's
    matches, and ``component_id`` is the minimum ``doc_id`` in its connected component, including its own.
    ``group_key`` is a surrogate key that distinguishes components even when their ids are null or equal.

    A null or blank text has no shingles, no links and a null key. Every row is a separate document, so duplicate
    rows link to each other and rows sharing an id are compared by their own text. A null ``doc_id`` is the minimum
    only if all are null. Empty input gives empty output. ``block_bytes`` and ``shard_postings`` only affect task size.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )

    def derive_columns(lookup_row: Column) -> dict[str, Column]:
        has_words = lookup_row["n_shingles"] > 0
        return {
            "n_shingles": lookup_row["n_shingles"],
            "component_id": F.when(has_words, lookup_row["component_id"]).otherwise(
                F.col("doc_id")
            ),
            "n_links": lookup_row["n_links"],
            "group_key": F.when(has_words, lookup_row["root"]),
        }

    with small_batches(docs.sparkSession):
        clusters = _cluster_texts(
            docs, shingle_words, min_percent, block_bytes, shard_postings
        )
        return with_lookup_columns(
            docs, content_id(text_or_empty()), clusters, derive_columns
        )
