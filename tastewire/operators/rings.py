"""Detect rings of accounts that repeatedly rate the same items in the same batches.

Repeated ratings form a bipartite graph of users and *item-batches*, the ``(batch_start, item_id)`` pairs. Two users
are linked if they share item-batches for two different items, which forms a four-cycle in that graph.

A self-join on item-batch would explode for a large ring, and a self-join on user would explode for a hot account.
To avoid both, links are found in two phases:

1. Compare each user with one hub user per item-batch. This connects a dense group with one row per edge.
2. Search for links between different components, the only ones that can still change a ring. Each such cycle is
   enumerated from its highest-degree vertex (Chiba and Nishizeki, 1985), so no path passes *through* a hot user or
   item-batch, and users in an item-batch's largest component are not paired with each other.

The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.operators.components import connected_components
from tastewire.operators.frames import join_summary, salted_join
from tastewire.storage.scratch import materialize

_ITEM_BATCH_KEY = ["batch_start", "item_id"]
_OTHER_ITEM_BATCH_KEY = ["other_batch", "other_item"]


def detect_manipulation_rings(repeated_ratings: DataFrame) -> DataFrame:
    """Return each linked user's ``ring_id`` (the minimum user ID) and ``ring_size`` from per-batch repeated ratings."""
    edges = _get_candidate_edges(
        materialize(
            repeated_ratings.select(
                "user_id", *_ITEM_BATCH_KEY, F.col("user_id").alias("component")
            )
        )
    )
    members = materialize(connected_components(_find_links_to_hubs(edges)))

    labelled_edges = join_summary(
        edges.select("user_id", *_ITEM_BATCH_KEY),
        members.toDF("user_id", "component"),
        "user_id",
        "left",
    )
    edges = _get_candidate_edges(
        labelled_edges.withColumn("component", F.coalesce("component", "user_id"))
    )
    if not edges.isEmpty():
        edges = _with_largest_component(edges)
        links = (
            _find_links_from_users(edges)
            .union(_find_links_from_item_batches(edges))
            .distinct()
        )
        members = materialize(connected_components(links.union(members)))
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return join_summary(members, rings, "component").select(
        F.col("node").alias("user_id"), "ring_id", "ring_size"
    )


def _get_candidate_edges(edges: DataFrame) -> DataFrame:
    """Add the item-batch degree (``push_degree``) and ``user_degree`` to the edges that could yield a new link.

    Item-batches within a single component and users with a single item cannot, so they are dropped.
    """
    item_batch_stats = edges.groupBy(*_ITEM_BATCH_KEY).agg(
        F.count("*").alias("push_degree"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    mixed_edges = join_summary(
        edges, item_batch_stats.filter("is_mixed").drop("is_mixed"), _ITEM_BATCH_KEY
    )
    user_stats = mixed_edges.groupBy("user_id").agg(
        F.count("*").alias("user_degree"),
        (F.min("item_id") < F.max("item_id")).alias("several_items"),
    )
    return materialize(
        join_summary(
            mixed_edges,
            user_stats.filter("several_items").drop("several_items"),
            "user_id",
        )
    )


def _find_links_to_hubs(edges: DataFrame) -> DataFrame:
    """Find links between users and the highest-degree user in each of their item-batches."""
    hubs = edges.groupBy(*_ITEM_BATCH_KEY).agg(
        F.max(F.struct("user_degree", "user_id"))["user_id"].alias("other_user")
    )
    return _filter_multi_item_links(
        join_summary(edges, hubs, _ITEM_BATCH_KEY).filter(
            F.col("user_id") != F.col("other_user")
        )
    )


def _with_largest_component(edges: DataFrame) -> DataFrame:
    """Add each item-batch's ``largest`` component and an ``is_outside`` flag for users who are not in it."""
    component_counts = (
        edges.groupBy(*_ITEM_BATCH_KEY, "component").count().groupBy(*_ITEM_BATCH_KEY)
    )
    largest = component_counts.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    return materialize(
        join_summary(edges, largest, _ITEM_BATCH_KEY).withColumn(
            "is_outside", F.expr("component != largest")
        )
    )


def _find_links_from_users(edges: DataFrame) -> DataFrame:
    """Find links from four-cycles whose highest-degree vertex is a user.

    Paths run through item-batches of no higher degree to users in other components that rank lower by degree and ID.
    """
    target_is_outside = F.explode(
        F.when(F.col("is_outside"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    start_edges = edges.filter(F.col("user_degree") >= F.col("push_degree")).withColumn(
        "is_outside", target_is_outside
    )
    end_edges = edges.select(
        *_ITEM_BATCH_KEY, "is_outside", "user_id", "user_degree", "component"
    )
    end_edges = end_edges.toDF(
        *_ITEM_BATCH_KEY, "is_outside", "other_user", "other_degree", "other_component"
    )
    is_lower_ranked = F.struct("other_degree", "other_user") < F.struct(
        "user_degree", "user_id"
    )
    paths = salted_join(
        start_edges, end_edges, [*_ITEM_BATCH_KEY, "is_outside"]
    ).filter(is_lower_ranked & F.expr("component != other_component"))
    return _filter_multi_item_links(paths)


def _find_links_from_item_batches(edges: DataFrame) -> DataFrame:
    """Find links from four-cycles whose highest-degree vertex is an item-batch.

    Paths run through lower-degree users to item-batches of other items that rank lower by degree and key.
    Paths through the largest component are limited to item-batches that it appears in and an outside user has reached.
    All users on the paths between two item-batches are linked, so linking each to the minimum ID keeps them connected.
    """
    start_edges = edges.filter(F.col("push_degree") > F.col("user_degree"))
    pair_key = [*_ITEM_BATCH_KEY, *_OTHER_ITEM_BATCH_KEY]
    end_edges = edges.select("user_id", "component", "push_degree", *_ITEM_BATCH_KEY)
    end_edges = end_edges.toDF(
        "user_id", "largest", "other_degree", *_OTHER_ITEM_BATCH_KEY
    )

    def find_paths(first_hops: DataFrame, second_hops: DataFrame) -> DataFrame:
        is_lower_ranked = F.struct("other_degree", *_OTHER_ITEM_BATCH_KEY) < F.struct(
            "push_degree", *_ITEM_BATCH_KEY
        )
        joined = salted_join(first_hops, second_hops.drop("largest"), "user_id")
        return materialize(
            joined.filter(F.expr("other_item != item_id") & is_lower_ranked).select(
                "user_id", "largest", *pair_key
            )
        )

    outside_paths = find_paths(start_edges.filter("is_outside"), end_edges)
    target_key = [*_OTHER_ITEM_BATCH_KEY, "largest"]
    matched_paths = materialize(
        join_summary(outside_paths, end_edges.select(target_key).distinct(), target_key)
    )
    inside_edges = join_summary(
        start_edges.filter("NOT is_outside"),
        matched_paths.select(_ITEM_BATCH_KEY).distinct(),
        _ITEM_BATCH_KEY,
    )
    paths = outside_paths.unionByName(
        find_paths(
            inside_edges,
            join_summary(
                end_edges, matched_paths.select(target_key).distinct(), target_key
            ),
        )
    )
    pair_stats = paths.groupBy(*pair_key).agg(
        F.min("user_id").alias("right"), F.count("*").alias("users")
    )
    links = join_summary(paths, pair_stats.filter(F.col("users") > 1), pair_key).filter(
        F.col("user_id") != F.col("right")
    )
    return links.select(F.col("user_id").alias("left"), "right")


def _filter_multi_item_links(cooccurrences: DataFrame) -> DataFrame:
    user_pairs = cooccurrences.groupBy("user_id", "other_user").agg(
        (F.min("item_id") < F.max("item_id")).alias("several_items")
    )
    return user_pairs.filter("several_items").select(
        F.col("user_id").alias("left"), F.col("other_user").alias("right")
    )
