"""Exact top-k search between two sets of vectors.

Queries and candidates have a unique ``id`` and a ``features`` column. Matches have ``id``, ``rank_no``,
``match_id`` and ``score`` (dot product or cosine similarity). Ties are broken by lower ``match_id``.

Scores are computed inside tasks as blocks of a matrix product, and only each block's top matches become
rows. If one side's row count is small enough it is broadcast; otherwise both sides are partitioned into tiles.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastewire.functions.scores import score_sort_key
from tastewire.model.factors import estimate_vector_bytes
from tastewire.model.kernels import as_vectors, top_matches
from tastewire.operators.frames import skew_aware_join
from tastewire.operators.ranking import top_per_group
from tastewire.session import cores, fits_broadcast, get_rows_per_task
from tastewire.storage.scratch import materialize
from tastewire.storage.tables import create_literal_df

MATCH_SCHEMA = "id BIGINT, rank_no INT, match_id BIGINT, score DOUBLE"
COSINE_DECIMALS = 9

_MIN_VECTORS_PER_TASK = 2_500
_VECTORS_PER_SPLIT = 100_000
_MAX_VECTORS_PER_TILE_SIDE = 50_000
_CELL_BYTES = 48


class VectorIndex:
    """Candidate vectors that are counted and, if small enough, broadcast once for reuse across searches.

    ``cosine`` requires non-zero vectors. ``skip_self`` prevents a query from matching its own id.
    """

    def __init__(
        self,
        candidates: DataFrame,
        rank: int,
        cosine: bool = False,
        skip_self: bool = False,
    ):
        self.spark = candidates.sparkSession
        self.candidates = _cast_vector_ids(candidates)
        self.rank = rank
        self.cosine = cosine
        self.skip_self = skip_self

    @cached_property
    def size(self) -> int:
        return self.candidates.count()

    def search(
        self,
        queries: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        query_count: int | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` candidates, omitting the ``excluded`` pairs of ``id`` and ``match_id``.

        Pass ``query_count`` when there may be fewer queries than candidates, so the queries can be broadcast instead.
        """
        queries = _cast_vector_ids(queries)
        if self.size == 0:
            return create_literal_df(self.spark, [], MATCH_SCHEMA)
        if self._is_small(self.size) and (
            query_count is None or query_count >= self.size
        ):
            return self._scan_queries(
                self._with_excluded(queries, excluded, blocks=1), k
            )
        query_count = queries.count() if query_count is None else query_count
        if excluded is None and self._is_small(query_count):
            return self._scan_candidates(
                self._with_excluded(queries, None, blocks=1), k
            )
        return self._scan_tiles(queries, query_count, excluded, k)

    def release(self) -> None:
        """Unpersist the broadcast candidates from the executors."""
        if "_shared" in self.__dict__:
            self._shared.unpersist()

    def _is_small(self, count: int) -> bool:
        return fits_broadcast(self.spark, estimate_vector_bytes(count, self.rank))

    @cached_property
    def _shared(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.candidates.toArrow())

    def _scan_queries(self, queries: DataFrame, k: int) -> DataFrame:
        broadcast_candidates = self._shared
        cosine = self.cosine

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            candidates = as_vectors(broadcast_candidates.value, cosine)
            for batch in filter(len, batches):
                yield from top_matches(batch, candidates, k, cosine).to_batches()

        return queries.mapInArrow(match_partition, MATCH_SCHEMA)

    def _scan_candidates(self, queries: DataFrame, k: int) -> DataFrame:
        broadcast_queries = self.spark.sparkContext.broadcast(queries.toArrow())
        cosine = self.cosine

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Keep a running top k across batches, so a task emits at most k rows per query regardless of input size.
            top_candidates, matches = [], None
            for batch in filter(len, batches if len(broadcast_queries.value) else []):
                candidates = pa.concat_batches([*top_candidates, batch])
                matches = top_matches(
                    broadcast_queries.value, as_vectors(candidates, cosine), k, cosine
                )
                top_candidates = [
                    candidates.filter(pc.is_in(candidates["id"], matches["match_id"]))
                ]
            yield from matches.to_batches() if matches else []

        return merge_top_matches(
            repartition_for_scoring(self.candidates, self.size).mapInArrow(
                match_partition, MATCH_SCHEMA
            ),
            k,
            cosine,
        )

    def _scan_tiles(
        self, queries: DataFrame, query_count: int, excluded: DataFrame | None, k: int
    ) -> DataFrame:
        block_size = _tile_side(queries)
        blocks = math.ceil(self.size / block_size)
        query_blocks = max(1, math.ceil(query_count / block_size))
        left = self._with_excluded(queries, excluded, blocks).withColumn(
            "query_block", _hash_block_id("id", query_blocks)
        )
        right = self.candidates.withColumn(
            "block", _hash_block_id("id", blocks)
        ).withColumn("query_block", _explode_block_ids(query_blocks))
        return merge_top_matches(
            _match_tiles(left, right, [], k, self.cosine), k, self.cosine
        )

    def _with_excluded(
        self, queries: DataFrame, excluded: DataFrame | None, blocks: int
    ) -> DataFrame:
        """Replicate each query per candidate ``block``, listing only that block's ``excluded`` ids to bound row size."""
        queries = queries.withColumn("block", _explode_block_ids(blocks)).withColumn(
            "excluded", _excluded_ids(self.skip_self)
        )
        if excluded is None:
            return queries
        candidate_ids = self.candidates.select(F.col("id").alias("match_id"))
        if self._is_small(self.size):
            excluded_candidates = excluded.join(
                F.broadcast(candidate_ids), "match_id", "left_semi"
            )
        else:
            excluded_candidates = excluded.distinct().join(
                candidate_ids, "match_id", "left_semi"
            )
        per_block = excluded_candidates.groupBy(
            "id", _hash_block_id("match_id", blocks).alias("block")
        )
        exclusion_lists = per_block.agg(F.collect_set("match_id").alias("ids"))
        all_excluded = F.coalesce(F.concat("excluded", "ids"), "excluded")
        return (
            queries.join(exclusion_lists, ["id", "block"], "left")
            .withColumn("excluded", all_excluded)
            .drop("ids")
        )


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    cosine: bool = False,
    skip_self: bool = False,
    few_candidates: bool = False,
    most_queries: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates within every ``cell`` it belongs to.

    Large cells are split into tiles, giving ``k`` matches per query and tile to combine with :func:`merge_top_matches`.
    Set ``few_candidates`` if every cell has few candidates; only the queries are then split, and ranks are final.
    ``most_queries`` gives an upper bound on the query ``count`` of every ``cell``, avoiding a pass over the queries.
    """
    block_size = _tile_side(queries)

    def count_blocks(
        df: DataFrame, name: str, counts: DataFrame | None = None
    ) -> DataFrame:
        counts = df.groupBy("cell").count() if counts is None else counts
        return counts.select("cell", F.ceil(F.col("count") / block_size).alias(name))

    grid = count_blocks(queries, "query_blocks", most_queries)
    grid = (
        grid.withColumn("blocks", F.lit(1))
        if few_candidates
        else grid.join(count_blocks(candidates, "blocks"), "cell")
    )
    grid = materialize(grid)
    grid_bytes = grid.count() * _CELL_BYTES
    left = skew_aware_join(queries, grid, "cell", grid_bytes).withColumn(
        "query_block", _hash_block_id("id", F.col("query_blocks"))
    )
    left = left.withColumn("block", _explode_block_ids(F.col("blocks"))).withColumn(
        "excluded", _excluded_ids(skip_self)
    )
    right = skew_aware_join(candidates, grid, "cell", grid_bytes).withColumn(
        "block", _hash_block_id("id", F.col("blocks"))
    )
    right = right.withColumn("query_block", _explode_block_ids(F.col("query_blocks")))
    return _match_tiles(left, right, ["cell"], k, cosine)


def merge_top_matches(matches: DataFrame, k: int, cosine: bool) -> DataFrame:
    """Merge partial results into each query's overall top ``k`` matches."""
    score = (
        score_sort_key(F.col("score"), COSINE_DECIMALS) if cosine else F.col("score")
    )
    return top_per_group(matches, ["id"], [score.desc(), "match_id"], k).select(
        "id", "rank_no", "match_id", "score"
    )


def repartition_for_scoring(vectors: DataFrame, count: int) -> DataFrame:
    """Repartition vectors for scoring, given an upper bound ``count`` on their number.

    Vectors are so small that size-based partitioning would leave cores idle.
    """
    num_cores = cores(vectors.sparkSession)
    num_tasks = min(num_cores, math.ceil(count / _MIN_VECTORS_PER_TASK))
    return (
        vectors.repartition(num_tasks)
        if num_tasks > 1 and count < num_cores * _VECTORS_PER_SPLIT
        else vectors
    )


def _match_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    cell_keys: list[str],
    k: int,
    cosine: bool,
) -> DataFrame:
    tile_keys = [*cell_keys, "query_block", "block"]

    def match_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({})
        matches = top_matches(left, as_vectors(right, cosine), k, cosine)
        for name in cell_keys:
            matches = matches.append_column(
                name, pa.repeat(left[name][0], len(matches))
            )
        return matches

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
        return df.select(
            *(F.col(name).alias(name) for name in (*tile_keys, *columns))
        ).groupBy(*tile_keys)

    cogrouped = group_by_tile(queries, "id", "features", "excluded").cogroup(
        group_by_tile(candidates, "id", "features")
    )
    return cogrouped.applyInArrow(
        match_tile, ", ".join([MATCH_SCHEMA, *(f"{name} BIGINT" for name in cell_keys)])
    )


def _cast_vector_ids(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("id").cast("bigint"), "features")


def _tile_side(df: DataFrame) -> int:
    """Return the number of vectors per tile side, capped because scoring cost is quadratic in it."""
    return max(1, min(get_rows_per_task(df.sparkSession), _MAX_VECTORS_PER_TILE_SIDE))


def _hash_block_id(column: str, blocks: Column | int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(blocks))


def _explode_block_ids(blocks: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks).cast("bigint") - 1))


def _excluded_ids(skip_self: bool) -> Column:
    return (F.array("id") if skip_self else F.array()).cast("array<bigint>")
