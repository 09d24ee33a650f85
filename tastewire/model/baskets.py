"""Alternating least squares iterations optimised for many users and few items.

In every iteration, MLlib shuffles each user's vector to every item block they rated. This module broadcasts the item
vectors instead. Each task solves its own users and accumulates them into the items' normal equations. Only those
partial sums are shuffled, so a task's shuffle output does not depend on its number of users.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.model.kernels import (
    as_lists,
    as_matrix,
    build_item_equations,
    solve_items,
    solve_users,
)
from tastewire.session import cores
from tastewire.storage.scratch import materialize

_FACTORS_SCHEMA = "id INT, features ARRAY<FLOAT>"
_BLOCKS_PER_TASK = 16


def normal_equation_size(rank: int) -> int:
    """Return the number of values needed to store one id's normal equations and rating count."""
    return (rank + 1) * (rank + 2) // 2


class Baskets:
    """Ratings by ``user_slot`` and ``item_slot``, materialized as one row per user slot. A slot must fit in a task."""

    def __init__(self, slotted: DataFrame, blocks: int):
        self.spark = slotted.sparkSession
        by_user = slotted.repartition(blocks, "user_slot").groupBy(
            F.col("user_slot").alias("id")
        )
        items = F.collect_list("item_slot")
        ratings = F.collect_list(F.col("rating").cast("float"))
        self._rows = materialize(
            by_user.agg(items.alias("items"), ratings.alias("ratings"))
        )
        # Use a few large tasks: each holds only one batch of baskets in memory but shuffles partial sums for all items.
        self._tasks = max(cores(self.spark), math.ceil(blocks / _BLOCKS_PER_TASK))
        self._items = (
            self._rows.select(F.explode("items").alias("id"))
            .distinct()
            .toArrow()
            .sort_by("id")
        )

    def one_rating_each(self) -> DataFrame:
        """Return one rating per user slot, which is enough for MLlib to initialise the user factors."""
        return self._rows.selectExpr(
            "id AS user_slot", "items[0] AS item_slot", "ratings[0] AS rating"
        )

    def alternate(
        self,
        initial_factors: DataFrame,
        rank: int,
        iterations: int,
        regularisation: float,
    ) -> tuple[DataFrame, DataFrame]:
        """Fit user and item factors from the users' ``initial_factors`` in one or more ``iterations``, items first."""
        broadcast = self.spark.sparkContext.broadcast
        items_bc, baskets = broadcast(self._items), self._rows.join(
            initial_factors, "id"
        )
        for _ in range(iterations):
            items = self._next_items(baskets, items_bc, rank, regularisation)
            items_bc.destroy()
            items_bc, baskets = broadcast(items), self._in_few_tasks()

        def solve_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors = solve_users(batch, items_bc.value, regularisation)
                yield pa.record_batch(
                    {"id": batch["id"], "features": as_lists(vectors)}
                )

        return baskets.mapInArrow(
            solve_partition, _FACTORS_SCHEMA
        ), self.spark.createDataFrame(items, _FACTORS_SCHEMA)

    def _in_few_tasks(self) -> DataFrame:
        """Coalesce the basket partitions, unless that would give some tasks twice the work of others."""
        return (
            self._rows.coalesce(self._tasks)
            if self._rows.rdd.getNumPartitions() >= 2 * self._tasks
            else self._rows
        )

    def _next_items(
        self, baskets: DataFrame, items_bc: Broadcast, rank: int, regularisation: float
    ) -> pa.Table:
        """Solve the item factors from the users' ``features``, first solving those from ``items_bc`` if absent."""
        # Use at least as many item strips as tasks, so a strip's partial sums need no more memory than one task's.
        num_strips = max(cores(self.spark), self._rows.rdd.getNumPartitions())
        equation_size = normal_equation_size(rank)

        def accumulate_equations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            items = items_bc.value
            ids = items["id"].to_numpy()
            totals = np.zeros((len(items), equation_size))
            for batch in filter(len, batches):
                has_features = "features" in batch.column_names
                users = (
                    as_matrix(batch["features"])
                    if has_features
                    else solve_users(batch, items, regularisation)
                )
                indices, batch_sums = build_item_equations(batch, items, users)
                totals[indices] += batch_sums
            rated_indices = np.flatnonzero(totals[:, -1])
            for strip in np.unique(rated_indices % num_strips):
                indices = rated_indices[rated_indices % num_strips == strip]
                yield pa.record_batch(
                    {
                        "strip": [strip],
                        "ids": [ids[indices]],
                        "sums": [totals[indices].tobytes()],
                    }
                )

        def solve_strip(partial_sums: pa.Table) -> pa.Table:
            return solve_items(partial_sums, rank, regularisation)

        sums = baskets.mapInArrow(
            accumulate_equations, "strip BIGINT, ids ARRAY<INT>, sums BINARY"
        ).repartition(num_strips, "strip")
        return (
            sums.groupBy("strip")
            .applyInArrow(solve_strip, _FACTORS_SCHEMA)
            .toArrow()
            .sort_by("id")
        )
