"""Near-duplicate clustering with MinHash LSH.

LSH bands generate candidate pairs, which are ranked by b-bit signatures and verified against full shingle sets.
Exact duplicates collapse into one node, and buckets are never exploded into one row per pair.

1. Verify each node's top few candidates. This connects even a very large cluster with a few edges per node.
2. Check pairs from different components, since only those can still change a cluster. In each bucket, nodes outside
   the largest component are compared with all others in tiles of bounded size. A text is shuffled once per tile
   that needs it.

The resulting clusters are the same as if every pair in every bucket had been verified.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastewire.llm.batches import (
    split_by_weight,
    expand_ranges,
    run_starts,
    rebatch_by_key,
)
from tastewire.llm.documents import DOCUMENT_KEY, with_document_key, restore_columns
from tastewire.llm.signatures import SIGNATURE_SCHEMA, MinHash, ShingleSets
from tastewire.operators.components import connected_components
from tastewire.operators.frames import salted_join
from tastewire.storage.scratch import materialize

TILE_NODES = 256

_MAX_CANDIDATES_PER_NODE = 4
_TILE_ASSIGNMENT_COLUMNS = ["tile", "node", "component", "asks"]
_PAIRS_PER_BATCH = 1 << 15


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's cluster, and ``kept`` is true if that is the row's own id.
    Null texts and texts without words never match. Null ids sort last, so a cluster's id is null only if all of its
    ids are. Duplicate rows get identical results.
    ``tile_nodes`` sets how many nodes of a bucket are compared per tile. It does not affect the result.
    """
    signatures = _compute_signatures(with_document_key(docs), minhash)
    representatives = _find_representatives(
        with_document_key(docs), signatures, minhash, tile_nodes
    ).select("digest", "leader")
    doc_digests = signatures.select("doc_id", "n_shingles", "digest")
    component_id = F.when(F.isnull("digest"), F.col("doc_id")).otherwise(
        F.col("leader.doc_id")
    )
    return salted_join(doc_digests, representatives, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_digests.doc_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Keep the first document of each :func:`find_near_duplicates` cluster, dropping any duplicate rows of it."""
    keyed_df = with_document_key(docs)
    representatives = (
        _find_representatives(
            keyed_df, _compute_signatures(keyed_df, minhash), minhash, tile_nodes
        )
        .filter("is_leader")
        .select("leader.*")
    )
    keyed_df = keyed_df.join(
        representatives.select(*DOCUMENT_KEY, F.lit(True).alias("leads")),
        DOCUMENT_KEY,
        "left",
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(F.col("folded").cast("string"))
    )
    retained_df = keyed_df.filter(
        F.col("leads") | ~F.col("text").rlike(r"\S")
    ).withColumn("listing", row_number)
    return restore_columns(retained_df.filter("listing = 1"), docs)


def _compute_signatures(keyed_df: DataFrame, minhash: MinHash) -> DataFrame:
    texts = keyed_df.select(*DOCUMENT_KEY, "doc_id", "text")
    return materialize(
        texts.mapInArrow(
            minhash.sign, f"{texts.drop('text').schema.toDDL()}, {SIGNATURE_SCHEMA}"
        )
    )


def _find_representatives(
    keyed_df: DataFrame, signatures: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    """Map each ``digest`` to its cluster's first document (``leader``) and flag whether that document has the digest."""
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id", "signature", "buckets")).alias(
        "first"
    )
    nodes = signatures.dropna(subset="digest").groupBy("digest").agg(first_doc)
    nodes = materialize(
        nodes.select(F.monotonically_increasing_id().alias("node"), "digest", "first.*")
    )
    components = _find_connected_components(keyed_df, nodes, minhash, tile_nodes)

    node_docs = nodes.select(
        "node", "digest", F.struct(*DOCUMENT_KEY, "doc_id").alias("own")
    )
    component_representatives = (
        node_docs.join(components, "node")
        .groupBy("component")
        .agg(F.min("own").alias("leader"))
    )
    node_representatives = salted_join(
        components, component_representatives, "component"
    )
    representative = F.coalesce("leader", "own")
    is_representative = representative == F.col("own")
    return node_docs.join(node_representatives, "node", "left").select(
        "digest", representative.alias("leader"), is_representative.alias("is_leader")
    )


def _find_connected_components(
    keyed_df: DataFrame, nodes: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = materialize(salted_join(members, bucket_sizes, "bucket"))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        *DOCUMENT_KEY, "node", "signature"
    )
    candidates = (
        keyed_df.select(*DOCUMENT_KEY, "text")
        .join(candidates, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
    )
    candidates = materialize(candidates.drop(*DOCUMENT_KEY))

    top_pairs = _select_top_pairs(
        _assign_initial_tiles(members, tile_nodes), candidates, minhash
    )
    components = connected_components(_links(top_pairs, candidates, minhash))
    cross_assignments = _filter_candidate_assignments(
        _assign_cross_component_tiles(members, components, tile_nodes),
        candidates,
        minhash,
    )
    return connected_components(
        _links(cross_assignments, candidates, minhash).union(components)
    )


def _assign_initial_tiles(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Assign each node to one pseudorandom tile per bucket, as both a query and a target.

    Query rows (``asks`` is true) are compared with the target rows in the same tile.
    """
    tile = F.xxhash64("bucket", _block(_blocks("size", tile_nodes))).alias("tile")
    return members.select(
        tile,
        "node",
        F.col("node").alias("component"),
        F.explode(F.lit([True, False])).alias("asks"),
    )


def _assign_cross_component_tiles(
    members: DataFrame, components: DataFrame, tile_nodes: int
) -> DataFrame:
    """Assign tiles so that nodes outside a bucket's largest component are compared with the entire bucket."""
    members = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = materialize(members)
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    largest_component = F.max(F.struct("count", "component"))["component"].alias(
        "largest"
    )
    mixed_buckets = component_sizes.agg(
        largest_component, (F.sum("count") - F.max("count")).alias("others")
    ).filter("others > 0")
    num_rows = _blocks("others", tile_nodes)
    num_columns = _blocks("size", tile_nodes)

    def build_assignment(row: Column, column: Column, is_query: bool) -> Column:
        return F.struct(
            F.xxhash64("bucket", row, column).alias("tile"),
            F.lit(is_query).alias("asks"),
        )

    query_tiles = F.transform(
        F.sequence(F.lit(0), num_columns - 1),
        lambda column: build_assignment(_block(num_rows), column, True),
    )
    target_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: build_assignment(row, _block(num_columns), False),
    )
    assignments = F.when(
        F.col("component") == F.col("largest"), target_tiles
    ).otherwise(F.concat(query_tiles, target_tiles))
    return salted_join(members, mixed_buckets, "bucket").select(
        "node", "component", F.inline(assignments)
    )


def _blocks(count: str, tile_nodes: int) -> Column:
    return F.ceil(F.col(count) / tile_nodes)


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), blocks)


def _select_top_pairs(
    assignments: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair each node with its top ``_MAX_CANDIDATES_PER_NODE`` candidates by similarity, as one two-row tile per pair."""

    def select_top_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        node_ids = batch["node"].to_numpy()
        for left, right, estimates in _iter_candidate_pairs(batch, minhash):
            ranked = np.lexsort((-estimates, left))
            top_k = ranked[
                np.arange(len(left)) - np.searchsorted(left, left)
                < _MAX_CANDIDATES_PER_NODE
            ]
            yield pa.record_batch(
                {
                    "node": node_ids[left[top_k]],
                    "other": node_ids[right[top_k]],
                    "estimate": estimates[top_k],
                }
            )

    candidates = _map_tiles(
        assignments.join(nodes.drop("text"), "node"),
        select_top_candidates,
        "node LONG, other LONG, estimate DOUBLE",
    )
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.desc("estimate"), "other")
    )
    top_pairs = candidates.withColumn("choice", rank).filter(
        F.col("choice") <= _MAX_CANDIDATES_PER_NODE
    )
    tile = F.xxhash64(F.least("node", "other"), F.greatest("node", "other")).alias(
        "tile"
    )
    endpoints = top_pairs.select(
        tile, F.posexplode(F.sort_array(F.array("node", "other"))).alias("end", "node")
    )
    endpoints = endpoints.repartition("node").distinct()
    return endpoints.select(
        "tile",
        "node",
        F.col("node").alias("component"),
        (F.col("end") == 0).alias("asks"),
    )


def _filter_candidate_assignments(
    assignments: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep assignments whose signature is similar to another in their tile, so text is shuffled only where needed."""

    def filter_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(len(batch), bool)
        for left, right, _ in _iter_candidate_pairs(batch, minhash):
            is_candidate[left] = is_candidate[right] = True
        yield batch.select(_TILE_ASSIGNMENT_COLUMNS).filter(is_candidate)

    return _map_tiles(
        assignments.join(nodes.drop("text"), "node"),
        filter_candidates,
        assignments.select(_TILE_ASSIGNMENT_COLUMNS).schema.toNullable(),
    )


def _links(assignments: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify each tile's candidate pairs against their full shingle sets and return the edges between components."""

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tile_ids = batch["tile"].to_numpy()
        component_ids = batch["component"].to_numpy()
        shingle_sets, current_tile, edges = None, None, set()
        for left, right, _ in _iter_candidate_pairs(batch, minhash):
            starts = run_starts(left)
            for query, targets in zip(left[starts], np.split(right, starts[1:])):
                if tile_ids[query] != current_tile:
                    shingle_sets, current_tile = (
                        ShingleSets(batch["text"], minhash),
                        tile_ids[query],
                    )
                edges.update(
                    (component_ids[query], other)
                    for other in component_ids[
                        targets[shingle_sets.are_linked(query, targets)]
                    ]
                )
        yield pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["left", "right"]
        )

    return _map_tiles(
        assignments.join(nodes, "node"), verify_pairs, "left LONG, right LONG"
    )


def _map_tiles(
    assignments: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of complete tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield from func(batch)

    return (
        assignments.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield candidate pairs in chunks of (query row indices, target row indices, similarity estimates).

    A pair must share a tile, span two components and have an estimate of at least ``minhash.least_estimate``.
    """
    tile_ids, component_ids, is_query = (
        batch[name].to_numpy(False) for name in ("tile", "component", "asks")
    )
    signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
    queries = np.flatnonzero(is_query)
    targets = np.flatnonzero(~is_query)
    starts, ends = (
        np.searchsorted(tile_ids[targets], tile_ids[queries], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    for chunk in split_by_weight(counts, _PAIRS_PER_BATCH):
        left = np.repeat(queries[chunk], counts[chunk])
        right = targets[expand_ranges(starts[chunk], counts[chunk])]
        estimates = minhash.estimate(signatures[left], signatures[right])
        is_candidate = (estimates >= minhash.least_estimate) & (
            component_ids[left] != component_ids[right]
        )
        yield left[is_candidate], right[is_candidate], estimates[is_candidate]
