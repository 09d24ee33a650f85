"""Item-item similarity from rating co-occurrence, which needs no fitted model.

The co-occurrence counts of all item pairs are A'A, where A is the user-item matrix. A self-join would emit a row for
every pair of a user's items, so the product is computed in tiles instead. Items are hashed into blocks and users
into shards. Each task multiplies two blocks for one shard, and a second stage sums the shards for each strip of rows
and keeps only the top entries. The product is symmetric, so only the upper-triangular tiles, including the diagonal,
are computed. Task memory does not depend on user activity or item popularity.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.model.kernels import top_jaccard_neighbours, count_cooccurrences
from tastewire.model.recommend import LIST_LENGTH
from tastewire.operators.frames import skew_aware_join, assign_block_positions
from tastewire.operators.ranking import top_per_group
from tastewire.schemas import USER_ITEM_KEY
from tastewire.session import cores, get_rows_per_task
from tastewire.storage.scratch import materialize

MIN_SHARED_USERS = 2
_STRIP_ROWS = 64
_ITEM_BYTES = 64
_STRIP_SCHEMA = (
    "left_block BIGINT, right_block BIGINT, strip BIGINT, cells BINARY, counts BINARY"
)
_NEIGHBOUR_SCHEMA = (
    "item_id BIGINT, other_item_id BIGINT, shared_users BIGINT, similarity DOUBLE"
)


def find_corated_items(
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    min_shared_users: int = MIN_SHARED_USERS,
    block_items: int = 1024,
) -> DataFrame:
    """Return each item's exact ``k`` nearest neighbours by the Jaccard ``similarity`` of their raters.

    Only items with at least ``min_shared_users`` raters in common count as neighbours.
    """
    spark = ratings.sparkSession
    pairs = materialize(ratings.select(*USER_ITEM_KEY).distinct())
    rater_counts = (
        pairs.groupBy("item_id")
        .agg(F.count("*").alias("raters"))
        .filter(F.col("raters") >= min_shared_users)
    )
    item_count, pair_count = rater_counts.agg(F.count("*"), F.sum("raters")).first()
    num_blocks = max(1, math.ceil(item_count / block_items))
    items = materialize(assign_block_positions(rater_counts, ["item_id"], num_blocks))
    block_width = (items.agg(F.max("place")).first()[0] or 0) + 1
    num_shards = max(
        1, math.ceil(2 * (pair_count or 0) / (num_blocks * get_rows_per_task(spark)))
    )

    indexed_pairs = skew_aware_join(
        pairs, items.drop("raters"), "item_id", item_count * _ITEM_BYTES
    )
    strips = _count_shared_raters(
        indexed_pairs,
        block_width,
        num_shards,
        tasks=max(cores(spark), num_shards * num_blocks),
    )
    neighbours = _top_neighbours_per_block(
        strips, items, block_width, k, min_shared_users
    )
    top_neighbours = top_per_group(
        neighbours, ["item_id"], [F.desc("similarity"), "other_item_id"], k
    )
    return top_neighbours.select(
        "item_id", "rank_no", "other_item_id", "shared_users", "similarity"
    )


def _count_shared_raters(
    indexed_pairs: DataFrame, block_width: int, num_shards: int, tasks: int
) -> DataFrame:
    """Count co-occurrences for each tile and user shard, returning them in strips of rows."""
    baskets = indexed_pairs.groupBy("user_id", "block").agg(F.collect_list("place"))
    left, right = (
        baskets.toDF("user_id", f"{side}_block", side) for side in ("left", "right")
    )
    upper_triangle = left.join(right, "user_id").filter("left_block <= right_block")
    tiled = upper_triangle.withColumn(
        "shard", F.pmod(F.xxhash64("user_id"), F.lit(num_shards))
    )
    tile_keys = ["left_block", "right_block", "shard"]

    def multiply_blocks(tile_baskets: pa.Table) -> pa.Table:
        return count_cooccurrences(tile_baskets, block_width, _STRIP_ROWS)

    # These partitions are small but compute-heavy, so Spark must not coalesce them by size.
    return (
        tiled.drop("user_id")
        .repartition(tasks, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(multiply_blocks, _STRIP_SCHEMA)
    )


def _top_neighbours_per_block(
    strips: DataFrame, items: DataFrame, block_width: int, k: int, min_shared_users: int
) -> DataFrame:
    """Return each item's top ``k`` neighbours in each block."""

    def build_item_lookup(side: str, *extra_keys) -> DataFrame:
        sorted_items = F.sort_array(
            F.collect_list(F.struct("place", "item_id", "raters"))
        )
        return items.groupBy(F.col("block").alias(f"{side}_block"), *extra_keys).agg(
            sorted_items["item_id"].alias(f"{side}_ids"),
            sorted_items["raters"].alias(f"{side}_raters"),
        )

    def select_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield top_jaccard_neighbours(
            batches, block_width, _STRIP_ROWS, k, min_shared_users
        )

    left_lookup = build_item_lookup(
        "left", F.floor(F.col("place") / _STRIP_ROWS).alias("strip")
    )
    enriched = strips.join(left_lookup, ["left_block", "strip"]).join(
        build_item_lookup("right"), "right_block"
    )
    return enriched.groupBy("left_block", "right_block", "strip").applyInArrow(
        select_neighbours, _NEIGHBOUR_SCHEMA
    )
