"""Find items that co-occur in multiple groups, using an exact prefix-filtered overlap join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import count_matches, lookup, salted_lookup
from starforge.operators.keys import add_unique_key
from starforge.session import get_shuffle_partitions
from starforge.storage import materialize, release

TILE_ITEMS = 512


def find_cooccurring_pairs(
    members: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return ``(item_a, item_b, shared, either)`` for items sharing at least two groups, with ``item_a < item_b``.

    ``members`` has non-null columns ``group`` and ``item``. Three lossless optimizations avoid a full or
    single-task self-join of large groups (those with more than ``tile_items`` items):

    * Items that occur in only one group are dropped first.
    * Prefix filtering excludes each item from the largest of its large groups. Items that share two groups
      still co-occur in the smaller one, and the excluded group is then checked for that candidate pair only.
    * The rest of each large group is split into tiles, which are processed by different tasks.
    """
    distinct_members = materialize(members.select("group", "item").distinct())
    group_counts = distinct_members.groupBy(F.col("item").alias("name")).agg(
        F.count("*").alias("groups")
    )
    item_ids = materialize(
        add_unique_key(group_counts.filter(F.col("groups") > 1), "id")
    )
    # Encode items as numeric ids, which are much cheaper to join and aggregate.
    encoded = salted_lookup(
        distinct_members, item_ids, [("item", "name")], ["id"], "inner"
    )
    encoded = materialize(encoded.select("group", F.col("id").alias("item")))
    with_group_size = materialize(
        count_matches(encoded, distinct_members, ["group"], "size", salted=True)
    )
    release(distinct_members, encoded)

    large_group_members = with_group_size.filter(F.col("size") > tile_items)
    exclusions = large_group_members.groupBy("item").agg(
        F.max_by("group", F.struct("size", "group")).alias("sits_out")
    )
    prefix_members = salted_lookup(with_group_size, exclusions, ["item"], ["sits_out"])
    prefix_members = prefix_members.filter(
        ~F.col("group").eqNullSafe(F.col("sits_out"))
    )
    pair_counts = (
        _meetings(prefix_members, tile_items)
        .groupBy("item_a", "item_b", "both_sit_out")
        .agg(F.count("*").alias("met"))
    )
    pairs = pair_counts.filter((F.col("met") > 1) | F.col("both_sit_out"))

    # Only the smaller of the two excluded groups can contain both items, so at most one co-occurrence was missed.
    items = materialize(lookup(item_ids, exclusions, [("id", "item")], ["sits_out"]))
    for side, other_side in ("ab", "ba"):
        item_cols = [
            F.col(name).alias(f"{name}_{side}")
            for name in ("name", "groups", "sits_out")
        ]
        pairs = salted_lookup(
            materialize(pairs), items, [(f"item_{side}", "id")], item_cols
        )
        membership_keys = [
            (f"sits_out_{side}", "group"),
            (f"item_{other_side}", "item"),
        ]
        pairs = salted_lookup(
            pairs,
            large_group_members,
            membership_keys,
            [F.lit(1).alias(f"missed_{side}")],
        )
    shared_count = F.col("met") + F.coalesce("missed_a", "missed_b", F.lit(0))
    return pairs.filter(shared_count > 1).select(
        F.least("name_a", "name_b").alias("item_a"),
        F.greatest("name_a", "name_b").alias("item_b"),
        shared_count.alias("shared"),
        (F.col("groups_a") + F.col("groups_b") - shared_count).alias("either"),
    )


def _meetings(present: DataFrame, tile_items: int) -> DataFrame:
    """Return one row per item pair and shared group. Each tile joins one block of a group's items to another."""
    num_blocks = F.ceil(F.col("size") / tile_items)
    replicated = present.select(
        "group",
        "item",
        F.col("sits_out").isNotNull().alias("sits_out"),
        F.pmod(F.xxhash64("item"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    tile_keys = ["group", "block_a", "block_b"]
    # The self-join fans out, so use all shuffle partitions even if the input is small.
    num_partitions = get_shuffle_partitions(present.sparkSession)
    left_df = replicated.toDF(
        "group", "item_a", "sits_out_a", "block_a", "block_b"
    ).repartition(num_partitions, *tile_keys)
    right_df = replicated.toDF(
        "group", "item_b", "sits_out_b", "block_b", "block_a"
    ).repartition(num_partitions, *tile_keys)
    both_have_exclusions = (F.col("sits_out_a") & F.col("sits_out_b")).alias(
        "both_sit_out"
    )
    return (
        left_df.join(right_df, tile_keys)
        .filter(F.col("item_a") < F.col("item_b"))
        .select("item_a", "item_b", both_have_exclusions)
    )
