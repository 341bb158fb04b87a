"""Near-duplicate line removal using an exact set-similarity join (PPJoin; Xiao et al., 2008).

Each line is treated as a set of words, sorted by ascending frequency. Two lines that meet the similarity
threshold must share one of their first few words, the *prefix*. Lines are joined only on prefix words, and
length and positional filters prune the pairs. A parity bitmap of each set eliminates most remaining candidates.

The full set of pairs is never materialized. Exact duplicates are dropped first, and a semi-join selects the few
lines that have a candidate match. Each is verified against the earliest line for each of its prefix words, which
resolves almost all of a large near-duplicate cluster. Only unresolved lines are compared with every earlier candidate.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.arrays import let
from starforge.llm.documents import row_key, with_derived_columns, with_lookup_columns
from starforge.operators.balance import hot_threshold
from starforge.operators.joins import lookup, salted_lookup
from starforge.operators.keys import add_unique_key
from starforge.operators.ranking import dedup_by_key
from starforge.session import setting, get_shuffle_partitions
from starforge.storage import cached, release, settle

WORD_SLOTS = 1 << 18
MAX_BROADCAST_LINES = 1_000_000
"""Maximum number of line numbers to broadcast. Above this limit, fetching the lines shuffles the documents."""

_OTHER_WHITESPACE = "\t\v\f\r"
_LINE_KEY_COLS = ["doc_id", "text_hash", "line_no"]
_LONG_LINE_THRESHOLD = 64
_BAND_BITS = 5
_SUMMARY_COLS = ["bitmap", "upper", "size", "line"]
_ENTRY_COLS = [*_SUMMARY_COLS, "position"]


def _split_normalized_lines() -> Column:
    """Split ``text`` into lines, normalizing other whitespace to spaces so words can be split without a regex."""
    text = F.col("text")
    has_other_ws = reduce(or_, map(text.contains, _OTHER_WHITESPACE))
    return F.split(
        F.when(
            has_other_ws, F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
        ).otherwise(text),
        "\n",
    )


def _hash_distinct_words(hash_fn: Callable[[Column], Column]) -> Column:
    """Hash each distinct word in ``text``, a line from :func:`_split_normalized_lines`, keeping colliding hashes."""
    words = F.array_remove(F.array_distinct(F.split("text", " ")), "")
    return F.transform(words, lambda word: hash_fn(word)).alias("tokens")


def _tokenize_lines(docs: DataFrame) -> DataFrame:
    """Hash each line's words to 32-bit ``tokens``. These are only used to filter, so collisions just add candidates."""
    lines = docs.withColumn("text_hash", F.xxhash64("text"))
    lines = lines.select(
        "doc_id",
        "text_hash",
        F.posexplode(_split_normalized_lines()).alias("line_no", "text"),
    )
    return lines.select(
        *_LINE_KEY_COLS,
        F.xxhash64("text").alias("line_hash"),
        _hash_distinct_words(F.hash),
    )


def _build_rarity_table(
    token_sets: DataFrame, slots: int, min_percent: int
) -> DataFrame:
    """Build a single-row table whose ``flips`` holds one XOR mask per hash slot, to sort tokens from rare to common.

    A token's high bits identify its slot. The mask replaces them with the slot's rank by corpus-wide line frequency.
    The table holds one value per slot regardless of corpus size. Slot collisions only make the ranking less selective.
    Masked tokens at or above ``hot_from`` are hot keys: frequent enough to exceed one task's share of all prefixes.
    """
    spark = token_sets.sparkSession
    spare_bits = _spare_bits(slots)
    # Each task emits a partial count for almost every slot, so fewer, larger partitions shuffle less data.
    num_partitions = max(
        get_shuffle_partitions(spark) // 4, spark.sparkContext.defaultParallelism
    )
    tokens = token_sets.coalesce(num_partitions).select(
        F.explode("tokens").alias("token")
    )
    slot_ids = tokens.select(
        F.coalesce(F.shiftrightunsigned("token", spare_bits), F.lit(0))
        .cast("long")
        .alias("id")
    )
    counts = slot_ids.union(spark.range(slots)).groupBy("id").count()
    ranking = counts.agg(
        F.sort_array(F.collect_list(F.struct("count", "id"))).alias("slots"),
        (
            F.sum("count") * (100 - min_percent) / 100 / get_shuffle_partitions(spark)
        ).alias("share"),
    )

    def min_token(rank: Column) -> Column:
        # Tokens sort as signed integers, so rank 0 maps to the most negative values.
        return F.shiftleft(rank.cast("long"), spare_bits) - (1 << 31)

    ranks = F.sort_array(
        F.transform("slots", lambda slot, rank: slot["id"] * slots + rank)
    )
    xor_masks = F.transform(
        ranks,
        lambda packed, slot: min_token((packed % slots).bitwiseXOR(slot)).cast("int"),
    )
    cold_slots = F.filter(
        "slots",
        lambda slot: slot["count"] <= F.greatest("share", F.lit(hot_threshold(spark))),
    )
    with (
        setting(spark, "spark.sql.codegen.aggregate.map.vectorized.enable", True),
        setting(
            spark,
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit",
            WORD_SLOTS.bit_length() - 1,
        ),
    ):
        return settle(
            ranking.select(
                xor_masks.alias("flips"),
                min_token(F.size(cold_slots)).alias("hot_from"),
            )
        )


def _spare_bits(slots: int) -> int:
    return 33 - slots.bit_length()


def _sort_tokens_by_rarity(slots: int) -> Column:
    """Apply the XOR masks in ``flips`` to a line's ``tokens`` and sort them from rare to common."""

    def apply_mask(token: Column) -> Column:
        return token.bitwiseXOR(
            F.col("flips")[F.shiftrightunsigned(token, _spare_bits(slots))]
        )

    # Non-nullable elements let Spark sort the array without boxing.
    return F.sort_array(
        F.transform("tokens", lambda token: F.coalesce(apply_mask(token), F.lit(0)))
    )


def _flip_token_bit(bits: Column, token: Column) -> Column:
    """Flip the bit in the 64-bit bitmap ``bits`` that is indexed by the token's low six bits."""
    return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), token))


def _get_first_occurrences(
    token_sets: DataFrame, rarity: DataFrame, slots: int, min_percent: int
) -> DataFrame:
    """Return the first occurrence of each line, plus all blank lines, with a unique ID in ``line``.

    A 64-bit ``bitmap`` filters long lines poorly, so ``upper`` adds one over half the token space, for 128 bits in all.
    """
    size = F.size("tokens").cast("long")
    zero = F.lit(0).cast("long")
    prefix = F.slice(
        _sort_tokens_by_rarity(slots),
        1,
        (size - F.ceil(size * min_percent / 100) + 1).cast("int"),
    )
    upper = F.aggregate(
        "tokens",
        zero,
        lambda bits, token: F.call_function(
            "if", token < 0, _flip_token_bit(bits, token), bits
        ),
    )
    # A scalar subquery reaches each task as one packed array. A literal would be boxed and printed in every plan.
    summaries = token_sets.withColumn("flips", rarity.select("flips").scalar()).select(
        *_LINE_KEY_COLS,
        F.when(size > 0, F.col("line_hash"))
        .otherwise(F.col("text_hash"))
        .alias("line_hash"),
        F.aggregate(
            "tokens",
            F.when(size > 0, zero).otherwise(F.xxhash64(*_LINE_KEY_COLS)),
            _flip_token_bit,
        ).alias("bitmap"),
        F.when(size >= _LONG_LINE_THRESHOLD, upper).alias("upper"),
        size.alias("size"),
        prefix.alias("prefix"),
    )
    return add_unique_key(
        dedup_by_key(summaries, ["line_hash", "bitmap"], _LINE_KEY_COLS).drop(
            "line_hash"
        ),
        "line",
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in df.columns})


def _may_match(min_percent: int, left: str = "", right: str = "other_") -> Column:
    """Build the bitmap, length and positional filters, assuming the lines are joined on their first shared word."""
    left_size = F.col(f"{left}size")
    right_size = F.col(f"{right}size")
    bitmap_xor, upper_xor = (
        F.col(left + name).bitwiseXOR(F.col(right + name))
        for name in ("bitmap", "upper")
    )
    distance = F.coalesce(
        F.bit_count(upper_xor) + F.bit_count(upper_xor.bitwiseXOR(bitmap_xor)),
        F.bit_count(bitmap_xor),
    )
    max_overlap = F.least(
        left_size - F.col(f"{left}position"), right_size - F.col(f"{right}position")
    )
    return (
        (F.bit_count(bitmap_xor) * min_percent <= left_size * (100 - min_percent))
        & (
            distance * (100 + min_percent)
            <= (left_size + right_size) * (100 - min_percent)
        )
        & (
            F.least(left_size, right_size) * 100
            >= F.greatest(left_size, right_size) * min_percent
        )
        & (max_overlap * (100 + min_percent) >= (left_size + right_size) * min_percent)
    )


def _build_banded_entries(unique_lines: DataFrame, min_percent: int) -> DataFrame:
    """Explode prefixes into entries with a join ``key`` of word and length band. Pairs join in the shorter line's band.

    Each band spans consecutive powers of two. Bands of longer lines need fewer of a line's prefix words.
    """
    size = F.col("size")
    min_size = F.ceil(size * min_percent / 100)
    bands = F.sequence(F.length(F.bin(min_size)) - 1, F.length(F.bin(size)) - 1)
    band_min = F.greatest(
        min_size, F.call_function("shiftleft", F.lit(1), F.col("band"))
    )
    prefix = F.slice(
        "prefix",
        1,
        (size - F.ceil((size + band_min) * min_percent / (100 + min_percent)) + 1).cast(
            "int"
        ),
    )
    # Non-nullable columns let the join skip a null check for each pair.
    non_null_cols = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("bitmap", "size", "line")
    ]
    banded = unique_lines.filter(size > 0).select(
        *non_null_cols, "upper", "prefix", F.explode(bands).alias("band")
    )
    entries = banded.select(
        *_SUMMARY_COLS, "band", F.posexplode(prefix).alias("position", "word")
    )
    return entries.select(
        *_ENTRY_COLS,
        (F.shiftleft(F.col("word").cast("long"), _BAND_BITS) + F.col("band")).alias(
            "key"
        ),
    )


def _find_candidate_lines(
    unique_lines: DataFrame, min_hot_token: int, min_percent: int
) -> DataFrame:
    """Return lines that may match another line, renumbered in corpus order, with their candidate prefix ``entries``."""
    entries = _build_banded_entries(unique_lines, min_percent)
    word = F.shiftright("key", _BAND_BITS)
    # A hot key would skew the semi-join, so its lines bypass it and are always candidates.
    is_hot = word >= min_hot_token
    left, right = (entries.filter(~is_hot).alias(side) for side in ("own", "other"))
    condition = (
        F.expr("own.key = other.key")
        & _may_match(min_percent, "own.", "other.")
        & F.expr("own.line != other.line")
    )
    candidates = left.join(right.hint("merge"), condition, "left_semi").union(
        entries.filter(is_hot)
    )
    by_line = candidates.groupBy("line").agg(
        F.collect_set(F.struct("position", word.alias("word"))).alias("entries")
    )
    return add_unique_key(
        unique_lines.drop("prefix").join(by_line, "line").orderBy(*_LINE_KEY_COLS),
        "line",
    )


def _tokenize_candidates(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    line_refs = candidates.groupBy(F.struct("doc_id", "text_hash").alias("key"))
    line_refs = line_refs.agg(
        F.collect_list(F.struct("line", "line_no")).alias("wanted")
    )
    if candidates.count() <= MAX_BROADCAST_LINES:
        line_refs = F.broadcast(line_refs)

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: ref.withField("text", lines[ref["line_no"]]).dropFields(
                "line_no"
            ),
        )

    joined = lookup(
        docs.select(row_key().alias("key"), "text"),
        line_refs,
        ["key"],
        ["wanted"],
        "inner",
    )
    return (
        joined.select(F.inline(let(_split_normalized_lines(), extract_lines)))
        .distinct()
        .select("line", _hash_distinct_words(F.xxhash64))
    )


def _verify_pairs(pairs: DataFrame, tokens: DataFrame, min_percent: int) -> DataFrame:
    """Return each ``line`` in ``pairs`` that meets the Jaccard threshold with at least one ``other_line``."""
    pairs = settle(pairs.select("line", "other_line").distinct())
    joined = salted_lookup(
        pairs, _with_other_prefix(tokens), ["other_line"], ["other_tokens"], "inner"
    )
    joined = lookup(joined, tokens, ["line"], ["tokens"], "inner")
    overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
    total_size = F.size("tokens").cast("long") + F.size("other_tokens")
    matches = settle(
        joined.filter(overlap * (100 + min_percent) >= total_size * min_percent)
        .select("line")
        .distinct()
    )
    release(pairs)
    return matches


def _find_duplicate_lines(
    candidates: DataFrame, tokens: DataFrame, min_percent: int
) -> DataFrame:
    """Return the candidate lines that are near duplicates of an earlier line."""

    def explode_entries(lines: DataFrame) -> DataFrame:
        return lines.select(*_SUMMARY_COLS, F.inline("entries"))

    entries = explode_entries(candidates)
    is_candidate = (F.col("line") > F.col("other_line")) & _may_match(min_percent)
    earliest = entries.groupBy("word").agg(
        *[F.min_by(name, "line").alias(f"other_{name}") for name in _ENTRY_COLS]
    )
    first_pass_pairs = salted_lookup(
        entries, earliest, ["word"], earliest.columns[1:], "inner"
    ).filter(is_candidate)
    first_pass_matches = _verify_pairs(first_pass_pairs, tokens, min_percent)
    remaining = explode_entries(
        candidates.join(first_pass_matches, "line", "left_anti")
    )
    pairs = salted_lookup(
        _with_other_prefix(entries),
        remaining,
        [("other_word", "word")],
        _ENTRY_COLS,
        "inner",
    )
    return first_pass_matches.union(
        _verify_pairs(pairs.filter(is_candidate), tokens, min_percent)
    )


def _get_retained_lines(unique_lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each document's ``kept`` line numbers. They are shuffled as bitmasks, where XOR clears the duplicates."""
    line_no = F.col("line_no")
    line_keys = unique_lines.select(_LINE_KEY_COLS).union(
        duplicates.select(_LINE_KEY_COLS)
    )
    masks = line_keys.groupBy(
        "doc_id", "text_hash", (line_no - line_no % 64).alias("start")
    )
    masks = masks.agg(
        F.bit_xor(
            F.call_function("shiftleft", F.lit(1).cast("long"), line_no % 64)
        ).alias("mask")
    )
    bits = F.filter(
        F.sequence(F.lit(0), F.length(F.bin("mask")) - 1),
        lambda bit: F.getbit("mask", bit) == 1,
    )
    line_numbers = F.transform(bits, lambda bit: F.col("start") + bit)
    return masks.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.flatten(F.collect_list(line_numbers))).alias("kept")
    )


def dedup_lines(
    docs: DataFrame, min_percent: int = 80, *, word_slots: int = WORD_SLOTS
) -> DataFrame:
    """Deduplicate lines, adding ``kept_text``, ``n_lines`` and ``removed_lines`` (zero-based line numbers) to ``docs``.

    Lines are split on line feeds. Words are split on ASCII whitespace and compared exactly, by 64-bit hash. A line
    is removed if the Jaccard similarity of its words with those of any earlier line, retained or not, is at least
    ``min_percent``. Lines are ordered by ``doc_id``, then by line number within the document.

    Blank lines are always retained. Null text stays null and has no lines. A null ``doc_id`` sorts first, and
    different texts with the same ID are ordered by hash. Rows with the same ID and text count as one document and get
    the same result. Empty input gives empty output. ``word_slots`` must be a power of two and only affects performance.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    texts = docs.select("doc_id", "text")
    with cached(_tokenize_lines(texts), StorageLevel.DISK_ONLY) as token_sets:
        rarity = _build_rarity_table(token_sets, word_slots, min_percent)
        unique_lines = settle(
            _get_first_occurrences(token_sets, rarity, word_slots, min_percent)
        )
    candidates = settle(
        _find_candidate_lines(
            unique_lines, rarity.select("hot_from").first()[0], min_percent
        )
    )
    tokens = settle(_tokenize_candidates(candidates, texts))
    duplicates = candidates.join(
        _find_duplicate_lines(candidates, tokens, min_percent), "line", "left_semi"
    )

    retained_by_doc = _get_retained_lines(unique_lines, duplicates)
    retained_by_doc = settle(
        retained_by_doc.select(F.struct("doc_id", "text_hash").alias("key"), "kept")
    )
    release(rarity, unique_lines, candidates, tokens)
    kept_col = f"kept_{uuid4().hex}"

    def build_columns(lines: Column) -> dict[str, Column]:
        n_lines = F.array_size(lines)
        kept_text = F.array_join(F.transform(kept_col, lambda i: lines[i]), "\n")
        return {
            "kept_text": F.when(n_lines > 0, kept_text).otherwise(F.col("text")),
            "n_lines": F.coalesce(n_lines, F.size(kept_col)).cast("long"),
            "removed_lines": F.coalesce(
                F.array_except(F.sequence(F.lit(0), n_lines - 1), kept_col), F.array()
            ),
        }

    joined = with_lookup_columns(
        docs,
        row_key(),
        retained_by_doc,
        lambda row: {kept_col: F.coalesce(row["kept"], F.array())},
        lookup,
    )
    # Only split texts that have at least one line removed.
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    return with_derived_columns(
        joined,
        F.when(F.size(kept_col) <= n_newlines, F.split("text", "\n")),
        build_columns,
    ).drop(kept_col)
