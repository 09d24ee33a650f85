"""Approximate top-k search for recommendations and similar users.

Both searches estimate their recall on a sample and expand until it meets the target, so they make no
assumptions about the vector distribution. Every user gets results, and all returned scores are exact.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.functions.vectors import is_nonzero
from tastewire.model.factors import FactorModel, get_factor_rank
from tastewire.model.matching import (
    VectorIndex,
    merge_top_matches,
    repartition_for_scoring,
    search_cells,
)
from tastewire.model.recommend import LIST_LENGTH
from tastewire.operators.frames import repartition_small_scan, union_all
from tastewire.operators.ranking import top_per_group
from tastewire.storage.scratch import materialize

log = logging.getLogger(__name__)

QUERY_SAMPLE_SIZE = 512
CELL_SIZE = 64

_PIVOT_PROBES = 8
_PROBE_GROWTH = 4


def shortlist_recommendations(
    model: FactorModel,
    k: int = LIST_LENGTH,
    recall: float = 0.96,
    scouts: int = QUERY_SAMPLE_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` items from a shortlist built from the top items of sampled users.

    Few items ever rank in a top ``k``, so the shortlist is a small part of the catalogue, and users are never shuffled.
    The sample starts at about ``scouts`` users and grows until the expected recall reaches ``recall``.
    """
    users = model.vectors("user")
    items = model.vectors("item")
    item_index = VectorIndex(items, model.rank)
    fraction = min(1.0, scouts / max(1, model.user_count))
    while True:
        sample_matches = item_index.search(
            _sample_vectors(users, fraction, "scouts"), k
        )
        item_counts = materialize(
            sample_matches.groupBy(F.col("match_id").alias("id")).count()
        )
        num_matches, num_singletons, shortlist_size = item_counts.agg(
            F.sum("count"), F.count_if(F.col("count") == 1), F.count("*")
        ).first()
        # Leave-one-out estimate: items recommended to only one sampled user predict the miss rate for unsampled users.
        expected_recall = 1 - (1 - fraction) * (
            num_singletons / num_matches if num_matches else 1
        )
        if expected_recall >= recall or fraction == 1:
            break
        fraction = min(1.0, 4 * fraction)
    log.info(
        "shortlisted %d of %d items for an expected recall of %.3f",
        shortlist_size,
        item_index.size,
        expected_recall,
    )
    shortlist = VectorIndex(items.join(item_counts, "id", "left_semi"), model.rank)
    return shortlist.search(repartition_for_scoring(users, model.user_count), k).toDF(
        "user_id", "rank_no", "item_id", "score"
    )


def find_similar_users(
    user_factors: DataFrame,
    k: int = LIST_LENGTH,
    recall: float = 0.9,
    scouts: int = QUERY_SAMPLE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each user's ``k`` approximate nearest neighbours by cosine similarity, ignoring zero vectors.

    Users are indexed in a :class:`CellIndex` and probe only their nearest cells. The probe count is tuned to reach
    ``recall`` on a sample of ``scouts`` users. Users with too few neighbours are retried with more probes.
    """
    users = user_factors.select(F.col("user_id").alias("id"), "features").filter(
        is_nonzero("features")
    )
    # Only the k + 1 lowest ids among identical vectors can be returned. Drop the rest so duplicates cannot skew a cell.
    candidates = materialize(
        top_per_group(users, [F.xxhash64("features"), "features"], ["id"], k + 1).drop(
            "rank_no"
        )
    )
    index = CellIndex(
        VectorIndex(
            candidates, get_factor_rank(candidates), cosine=True, skip_self=True
        ),
        cell_size,
    )
    sample = materialize(users.orderBy(F.xxhash64(F.lit("scouts"), "id")).limit(scouts))
    probes = index.probes_needed(sample, k, recall)
    log.info("searching %d of %d cells per user", probes, index.cells)

    pending_users = repartition_small_scan(users)
    results = []
    while True:
        matches = materialize(index.search(pending_users, k, probes))
        pending_users = materialize(
            pending_users.join(matches.filter(F.col("rank_no") == k), "id", "left_anti")
        )
        if probes >= index.cells or pending_users.isEmpty():
            return union_all(matches, *results).toDF(
                "user_id", "rank_no", "similar_user_id", "similarity"
            )
        results.append(matches.join(pending_users, "id", "left_anti"))
        probes *= _PROBE_GROWTH


class CellIndex:
    """An inverted file (IVF) cosine index of ``exact_index``, with cells of about ``cell_size`` around sampled pivots.

    The pivots are indexed recursively until no more remain than a search would scan anyway.
    A search therefore probes a bounded number of cells on each of a logarithmic number of levels.
    """

    def __init__(self, exact_index: VectorIndex, cell_size: int):
        self.exact = exact_index
        sampled = _sample_vectors(
            exact_index.candidates, 1 / cell_size, f"pivots among {exact_index.size}"
        )
        pivots = materialize(
            sampled.union(exact_index.candidates.orderBy("id").limit(1)).dropDuplicates(
                ["id"]
            )
        )
        pivot_index = VectorIndex(pivots, exact_index.rank, cosine=True)
        self.cells = pivot_index.size
        self.pivots = (
            CellIndex(pivot_index, cell_size)
            if self.cells > _PIVOT_PROBES * cell_size
            else pivot_index
        )
        self.residents = self._filed(exact_index.candidates, 1)

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` matches from its ``probes`` nearest cells."""
        query_cells = self._filed(queries, probes or max(k, _PIVOT_PROBES))
        matches = search_cells(
            query_cells, self.residents, k, cosine=True, skip_self=self.exact.skip_self
        )
        return merge_top_matches(matches, k, cosine=True)

    def probes_needed(self, query_sample: DataFrame, k: int, recall: float) -> int:
        """Return the number of cells to probe to reach the target ``recall`` on a small ``query_sample``."""
        candidate_cells = self.residents.select(F.col("id").alias("match_id"), "cell")
        neighbours = self.exact.search(
            query_sample, k, query_count=query_sample.count()
        )
        target_cells = materialize(
            candidate_cells.join(F.broadcast(neighbours), "match_id").select(
                "id", "cell"
            )
        )
        max_probes = _PROBE_GROWTH * _PIVOT_PROBES
        while True:
            nearest = self.pivots.search(query_sample, max_probes).select(
                "id", F.col("match_id").alias("cell"), "rank_no"
            )
            cell_ranks = target_cells.join(nearest, ["id", "cell"], "left").fillna(
                {"rank_no": max_probes + 1}
            )
            probes = (
                cell_ranks.agg(F.percentile_approx("rank_no", recall)).first()[0] or 1
            )
            if probes <= max_probes:
                return probes
            max_probes *= _PROBE_GROWTH

    def _filed(self, vectors: DataFrame, num_cells: int) -> DataFrame:
        nearest = self.pivots.search(vectors, num_cells).select(
            "id", F.col("match_id").alias("cell")
        )
        return materialize(vectors.join(nearest, "id"))


def _sample_vectors(vectors: DataFrame, fraction: float, salt: str) -> DataFrame:
    """Sample about ``fraction`` of the vectors by id hash, so the result does not depend on partitioning."""
    return vectors.filter(
        F.shiftrightunsigned(F.xxhash64(F.lit(salt), "id"), 11) < fraction * 2.0**53
    )
