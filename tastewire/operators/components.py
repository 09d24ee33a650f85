"""Connected components by iterative partition-local graph contraction."""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastewire.operators.frames import salted_join
from tastewire.session import get_rows_per_task
from tastewire.storage.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``left``, ``right``) edge list with the representative node of its ``component``.

    Each iteration repartitions the edges evenly into bounded-size partitions, regardless of node degree. Each task
    contracts its local components to one root each, chosen by a hash reseeded per iteration. Only nodes assigned
    different roots by different tasks produce edges for the next iteration, and always fewer than they had before.
    """
    observation = Observation()
    edges = materialize(
        edges.select("left", "right").observe(observation, F.count("*").alias("edges"))
    )
    mappings = []
    while edge_count := observation.get["edges"]:
        num_partitions = math.ceil(edge_count / get_rows_per_task(edges.sparkSession))
        local_roots = edges.repartition(num_partitions).mapInArrow(
            partial(_contract_local_components, seed=len(mappings)),
            "node LONG, root LONG",
        )
        roots = local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        observation = Observation()
        roots = materialize(
            roots.observe(observation, F.sum(F.size("roots") - 1).alias("edges"))
        )
        min_root = F.array_min("roots")
        mappings.append(roots.select("node", min_root.alias("target")))
        edges = roots.select(
            min_root.alias("left"),
            F.explode(F.array_remove("roots", min_root)).alias("right"),
        )
    return (
        _compose_node_mappings(mappings)
        if mappings
        else edges.toDF("node", "component")
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the smallest hash in its local connected component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoints = np.unique(
        np.concatenate(endpoints, axis=1).astype(np.int64), return_inverse=True
    )
    mask, multiplier = np.random.default_rng(seed).integers(
        1 << 64, size=2, dtype=np.uint64
    )
    hash_order = np.argsort((nodes.view(np.uint64) ^ mask) * (multiplier | 1))
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints]
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parents]})


def _compose_node_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration node mappings in reverse order, starting with the last and smallest."""
    components = mappings[-1].toDF("node", "component")
    for mapping in reversed(mappings[:-1]):
        joined = salted_join(
            mapping, components.withColumnRenamed("node", "target"), "target", "left"
        )
        components = materialize(
            joined.select("node", F.coalesce("component", "target").alias("component"))
        )
    return components
