import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastewire.operators.components import connected_components
from tastewire.operators.frames import salted_join
from tastewire.operators.rings import detect_manipulation_rings
from tastewire.storage.scratch import materialize
from tests.compare import to_pandas, collect_rows


def brute_force_rings(pushes):
    pushes_by_user = defaultdict(set)
    for user, batch, item in pushes:
        pushes_by_user[user].add((batch, item))
    edges = [
        (a, b)
        for a, b in combinations(pushes_by_user, 2)
        if len({item for _, item in pushes_by_user[a] & pushes_by_user[b]}) > 1
    ]
    ring_by_user = {user: user for edge in edges for user in edge}
    while any(ring_by_user[a] != ring_by_user[b] for a, b in edges):
        for a, b in edges:
            ring_by_user[a] = ring_by_user[b] = min(ring_by_user[a], ring_by_user[b])
    ring_sizes = Counter(ring_by_user.values())
    return sorted(
        (user, ring_id, ring_sizes[ring_id]) for user, ring_id in ring_by_user.items()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_match_brute_force_regardless_of_degree_skew(spark, seed):
    rng, pushes = random.Random(seed), set()
    for id_offset in range(0, 24_000, 100):
        num_users = rng.randint(2, 9)
        num_batches = rng.randint(1, 3)
        num_items = rng.randint(1, 4)
        for _ in range(rng.randint(4, 16)):
            user, batch, item = map(rng.randrange, (num_users, num_batches, num_items))
            pushes.add((id_offset + user, batch, id_offset + item))
    pushes_df = spark.createDataFrame(
        pa.table(
            list(map(list, zip(*pushes))), names=["user_id", "batch_start", "item_id"]
        )
    )
    expected = brute_force_rings(pushes)
    assert len(expected) > 100
    assert collect_rows(detect_manipulation_rings(pushes_df)) == expected


def test_large_ring_and_two_high_volume_users_avoid_pair_explosion(spark):
    def make_pushes(user, batch, item):
        return spark.range(200_000).selectExpr(
            f"{user} AS user_id", f"{batch} AS batch_start", f"{item} AS item_id"
        )

    large_ring_df = make_pushes("id div 2", "0L", "id % 2")
    high_volume_df = make_pushes("-1 - id % 2", "1 + id div 4", "id div 2 % 2")
    rings_df = (
        detect_manipulation_rings(large_ring_df.union(high_volume_df))
        .groupBy("ring_id", "ring_size")
        .count()
    )
    assert collect_rows(rings_df) == [(-2, 2, 2), (0, 100_000, 100_000)]


def test_finds_cross_group_edges_between_non_leader_users(spark, tight_limits):
    rng, pushes = random.Random(3), set()
    for group in range(30):
        pushes |= {
            (10 * group + user, batch, 2 * group + batch % 2)
            for user in range(6)
            for batch in range(4)
        }
    for ungrouped_user in range(1000, 1150):
        for _ in range(2):
            group, batch = (ungrouped_user + rng.randrange(2)) % 30, rng.randrange(4)
            pushes.add((ungrouped_user, batch, 2 * group + batch % 2))
            pushes.add(
                (
                    10 * rng.randrange(30) + rng.randrange(20),
                    batch,
                    2 * group + batch % 2,
                )
            )
    pushes_df = spark.createDataFrame(
        sorted(pushes), "user_id BIGINT, batch_start BIGINT, item_id BIGINT"
    )
    expected = brute_force_rings(pushes)
    assert 3 < len({ring_id for _, ring_id, _ in expected}) < 30
    assert collect_rows(detect_manipulation_rings(pushes_df)) == expected


@pytest.mark.parametrize(("pushes", "missed_share"), [(200, 0), (800, 0.1)])
def test_large_ring_intermediate_tables_scale_linearly_with_edges(
    spark, monkeypatch, pushes, missed_share
):
    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    monkeypatch.setattr("tastewire.operators.rings.materialize", materialize_and_count)
    monkeypatch.setattr(
        "tastewire.operators.rings.salted_join",
        lambda *args: materialize_and_count(salted_join(*args)),
    )
    members_df = spark.range(1000 * pushes).where(
        F.pmod(F.hash("id"), F.lit(100)) >= 100 * missed_share
    )
    members_df = members_df.selectExpr(
        "id % 1000 AS user_id",
        "id div 1000 AS batch_start",
        "id div 1000 % 7 AS item_id",
    )
    # Each non-member shares one push with the ring, and one push of a different item with an adjacent non-member.
    non_members_df = spark.range(pushes).selectExpr("-1 - id", "id", "id % 7")
    other_item_df = spark.range(pushes).selectExpr("-1 - id", "id div 2", "99")
    rings_df = (
        detect_manipulation_rings(members_df.union(non_members_df).union(other_item_df))
        .groupBy("ring_id", "ring_size")
        .count()
    )
    assert collect_rows(rings_df) == [(0, 1000, 1000)]
    assert max(row_counts) <= 1002 * pushes


def test_long_chains_become_single_components(spark, tight_limits):
    edges_df = (
        spark.range(599)
        .where("id != 299")
        .select(F.col("id").alias("left"), (F.col("id") + 1).alias("right"))
    )
    components_pdf = (
        to_pandas(connected_components(edges_df))
        .groupby("component")
        .node.agg(["min", "max", "count"])
    )
    assert sorted(map(tuple, components_pdf.to_numpy())) == [
        (0, 299, 300),
        (300, 599, 300),
    ]
