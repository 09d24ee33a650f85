"""Dense linear algebra kernels that run inside Spark tasks on blocks of bounded size."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batches are sized to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17
_RATINGS_PER_BATCH = 1 << 15
_SYSTEMS_PER_BATCH = 1 << 8
_BLOCK_PIVOTS = 8


class Vectors(NamedTuple):
    """Vectors sorted by id. ``copies`` indexes the duplicate rows and ``originals`` their first occurrences."""

    ids: np.ndarray
    matrix: np.ndarray
    copies: np.ndarray
    originals: np.ndarray


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def as_matrix(lists: pa.Array | pa.ChunkedArray, normalize: bool = False) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix, with unit-norm rows if ``normalize`` is set."""
    matrix = (
        flatten(lists)[1]
        .astype(np.float64)
        .reshape(len(lists), -1 if len(lists) else 0)
    )
    return (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True) if normalize else matrix
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def as_vectors(block: pa.Table | pa.RecordBatch, cosine: bool) -> Vectors:
    block = block.sort_by("id")
    matrix = as_matrix(block["features"], cosine)
    _, first_indices, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    duplicates = np.flatnonzero(first_indices[inverse] != np.arange(len(matrix)))
    return Vectors(
        block["id"].to_numpy(), matrix, duplicates, first_indices[inverse[duplicates]]
    )


def top_matches(
    queries: pa.Table | pa.RecordBatch, candidates: Vectors, k: int, cosine: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates that are not in its ``excluded`` list, breaking ties by lower id.

    Cosine similarities are rounded to nine decimal places for comparison.
    """
    vectors = as_matrix(queries["features"], cosine)
    excluded_rows, excluded_ids = flatten(queries["excluded"])
    excluded_cols = np.searchsorted(candidates.ids, excluded_ids).clip(
        max=len(candidates.ids) - 1
    )
    is_candidate = candidates.ids[excluded_cols] == excluded_ids
    excluded_rows = excluded_rows[is_candidate]
    excluded_cols = excluded_cols[is_candidate]

    top_indices = np.empty((len(vectors), min(k, len(candidates.ids))), np.int64)
    candidate_matrix = np.ascontiguousarray(
        candidates.matrix.T * (1e9 if cosine else 1)
    )
    step = max(1, _SCORES_PER_BATCH // len(candidates.ids))
    for start in range(0, len(vectors), step):
        scores = vectors[start : start + step] @ candidate_matrix
        if cosine:
            np.rint(scores, out=scores)
        # Summation order can vary between columns of a matrix product, so force duplicate vectors to tie.
        scores[:, candidates.copies] = scores[:, candidates.originals]
        excluded_slice = slice(*np.searchsorted(excluded_rows, [start, start + step]))
        scores[excluded_rows[excluded_slice] - start, excluded_cols[excluded_slice]] = (
            -np.inf
        )
        batch_rows = np.arange(len(scores))
        for rank in range(top_indices.shape[1]):
            best = scores.argmax(axis=1)
            top_indices[start : start + step, rank] = np.where(
                scores[batch_rows, best] > -np.inf, best, -1
            )
            scores[batch_rows, best] = -np.inf

    rows, ranks = np.nonzero(top_indices >= 0)
    match_indices = top_indices[rows, ranks]
    # Sum from left to right so a pair's score does not depend on the block it is computed in.
    scores = np.cumsum(vectors[rows] * candidates.matrix[match_indices], axis=1)[:, -1]
    matches = [
        queries["id"].take(rows),
        (ranks + 1).astype(np.int32),
        candidates.ids[match_indices],
        scores,
    ]
    return pa.table(matches, names=["id", "rank_no", "match_id", "score"])


def solve_non_negative(gram: pa.Array, moment: pa.Array) -> pa.Array:
    """Find each row's x >= 0 that minimises x'Gx - 2m'x, given the upper triangle of a positive definite G."""
    rhs = as_matrix(moment)
    num_systems, rank = rhs.shape
    upper = np.triu_indices(rank)
    matrix = np.empty((num_systems, rank, rank))
    matrix[:, upper[0], upper[1]] = matrix[:, upper[1], upper[0]] = as_matrix(gram)
    return as_lists(_solve_nnls(matrix, rhs))


def _solve_nnls(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a batch of non-negative least squares problems by principal pivoting.

    Early iterations exchange all infeasible variables at once, which solves nearly every system but may cycle.
    Later iterations use Murty's least-index pivoting, which reaches the exact solution in finitely many steps.
    """
    (num_systems, rank), iteration = rhs.shape, 0
    solution = np.zeros((num_systems, rank))
    free = np.ones((num_systems, rank), bool)
    pending = np.arange(num_systems)
    while len(pending):
        mask = free[pending]
        reduced = np.where(
            mask[:, :, None] & mask[:, None, :], matrix[pending], np.eye(rank)
        )
        trial = np.linalg.solve(reduced, (rhs[pending] * mask)[..., None])
        solution[pending] = trial[..., 0]
        gradient = (matrix[pending] @ trial)[..., 0] - rhs[pending]
        tolerance = 1e-11 * np.abs(rhs[pending]).max(axis=1, keepdims=True)
        infeasible = np.where(mask, solution[pending] < 0, gradient < -tolerance)
        unsolved = infeasible.any(axis=1)
        pending = pending[unsolved]
        infeasible = infeasible[unsolved]
        iteration = iteration + 1
        free[pending] ^= (
            infeasible
            if iteration <= _BLOCK_PIVOTS
            else infeasible & (infeasible.cumsum(axis=1) == 1)
        )
    return np.abs(solution)


def solve_users(
    baskets: pa.RecordBatch, items: pa.Table, regularisation: float
) -> np.ndarray:
    """Solve for the non-negative user factors of each basket of ``items`` and ``ratings``, given the item factors."""
    lengths, item_indices, ratings = _flatten_baskets(baskets, items)
    return _solve_normal_equations(
        _build_normal_equations(
            lengths, item_indices, ratings, as_matrix(items["features"])
        ),
        regularisation,
    )


def build_item_equations(
    baskets: pa.RecordBatch, items: pa.Table, user_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rated items' indices and the upper triangles of their partial normal equations for these users."""
    lengths, item_indices, ratings = _flatten_baskets(baskets, items)
    order = np.argsort(
        item_indices.astype(np.min_scalar_type(len(items))), kind="stable"
    )
    user_indices = np.repeat(np.arange(len(user_factors)), lengths)
    counts = np.bincount(item_indices)
    rated_indices = np.flatnonzero(counts)
    equations = _build_normal_equations(
        counts[rated_indices], user_indices[order], ratings[order], user_factors
    )
    upper = np.flatnonzero(np.triu(np.ones(equations.shape[1:])))
    return rated_indices, equations.reshape(len(rated_indices), -1).take(upper, axis=1)


def solve_items(partials: pa.Table, rank: int, regularisation: float) -> pa.Table:
    """Aggregate the packed ``sums`` from :func:`build_item_equations` by id and solve for each id's ``features``."""
    ids = np.unique(flatten(partials["ids"])[1])
    upper = np.triu_indices(rank + 1)
    totals = np.zeros((len(ids), len(upper[0])))
    for partial_ids, sums in zip(partials["ids"], partials["sums"]):
        totals[np.searchsorted(ids, partial_ids.values.to_numpy())] += np.frombuffer(
            sums.as_buffer()
        ).reshape(len(partial_ids), -1)
    equations = np.empty((len(ids), rank + 1, rank + 1))
    equations[:, upper[0], upper[1]] = equations[:, upper[1], upper[0]] = totals
    return pa.table(
        {
            "id": ids,
            "features": as_lists(_solve_normal_equations(equations, regularisation)),
        }
    )


def _flatten_baskets(
    baskets: pa.RecordBatch, items: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the basket lengths, each rating's index into ``items``, and the rating values."""
    item_indices = pc.index_in(baskets["items"].flatten(), items["id"].combine_chunks())
    return (
        baskets["items"].value_lengths().to_numpy(),
        item_indices.to_numpy(),
        baskets["ratings"].flatten().to_numpy(),
    )


def _build_normal_equations(
    lengths: np.ndarray, indices: np.ndarray, ratings: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Build [[X'X, X'r], [r'X, n]] per group of n ratings r, where X holds the ``factors`` rows at their ``indices``."""
    augmented = np.column_stack([factors, np.zeros(len(factors))])
    starts = np.cumsum(lengths) - lengths
    equations = np.empty((len(lengths), augmented.shape[1], augmented.shape[1]))
    # Stack groups of equal length into a batched matrix product.
    for length in np.unique(lengths):
        groups = np.flatnonzero(lengths == length)
        total = 0
        step = max(1, _RATINGS_PER_BATCH // len(groups))
        for offset in range(0, length, step):
            rating_indices = starts[groups, None] + np.arange(
                offset, min(length, offset + step)
            )
            stack = augmented.take(indices[rating_indices], axis=0)
            stack[..., -1] = ratings[rating_indices]
            total += stack.transpose(0, 2, 1) @ stack
        equations[groups] = total
    equations[:, -1, -1] = lengths
    return equations


def _solve_normal_equations(equations: np.ndarray, regularisation: float) -> np.ndarray:
    """Return non-negative float32 solutions for :func:`_build_normal_equations`, scaling the penalty by rating count."""
    penalty = regularisation * np.eye(equations.shape[1] - 1)
    batches = np.split(
        equations, range(_SYSTEMS_PER_BATCH, len(equations), _SYSTEMS_PER_BATCH)
    )
    solutions = [
        _solve_nnls(
            batch[:, :-1, :-1] + batch[:, -1:, -1:] * penalty, batch[:, -1, :-1]
        )
        for batch in batches
    ]
    return np.concatenate(solutions, dtype=np.float32)


def count_cooccurrences(baskets: pa.Table, width: int, strip_rows: int) -> pa.Table:
    """Compute one tile of A'A for a user-item matrix A, given each user's ``left`` and ``right`` item indices.

    Returns the tile, plus its transpose if it is off-diagonal, as sparse strips of ``strip_rows`` rows.
    """
    user_indices, item_indices = flatten(baskets["left"])
    right = baskets["right"].combine_chunks()
    order = np.argsort(item_indices, kind="stable")
    rated_indices, starts = np.unique(item_indices[order], return_index=True)
    tile = np.zeros((width, width), np.int32)
    for item_index, raters in zip(
        rated_indices, np.split(user_indices[order], starts[1:])
    ):
        tile[item_index] = np.bincount(
            right.take(raters).values.to_numpy(), minlength=width
        )

    left_block, right_block = (
        baskets[name][0].as_py() for name in ("left_block", "right_block")
    )
    strips = _to_sparse_strips(tile, left_block, right_block, strip_rows)
    if left_block != right_block:
        strips += _to_sparse_strips(tile.T, right_block, left_block, strip_rows)
    return pa.Table.from_pylist(strips)


def _to_sparse_strips(
    tile: np.ndarray, left_block: int, right_block: int, strip_rows: int
) -> list[dict]:
    strips = []
    for strip in np.unique(np.flatnonzero(tile.any(axis=1)) // strip_rows):
        counts = tile[strip * strip_rows : (strip + 1) * strip_rows].ravel()
        cells = np.flatnonzero(counts).astype(np.int32)
        strips.append(
            {
                "strip": int(strip),
                "cells": cells.tobytes(),
                "counts": counts[cells].tobytes(),
            }
        )
    return [
        {"left_block": left_block, "right_block": right_block} | strip
        for strip in strips
    ]


def top_jaccard_neighbours(
    batches, width: int, strip_rows: int, k: int, min_shared_users: int
) -> pa.RecordBatch:
    """Sum one strip's co-occurrence counts over ``batches`` and return each item's top ``k`` by Jaccard similarity."""
    cooccurrences = np.zeros(strip_rows * width, np.int64)
    for batch in batches:
        for cells, counts in zip(batch["cells"], batch["counts"]):
            cooccurrences[np.frombuffer(cells.as_buffer(), np.int32)] += np.frombuffer(
                counts.as_buffer(), np.int32
            )
    ids, rater_counts, other_ids, other_rater_counts = (
        batch[name][0].values.to_numpy()
        for name in ("left_ids", "left_raters", "right_ids", "right_raters")
    )
    cooccurrences = cooccurrences.reshape(strip_rows, width)[
        : len(ids), : len(other_ids)
    ]
    similarity = cooccurrences / (
        rater_counts[:, None] + other_rater_counts - cooccurrences
    )
    similarity[(cooccurrences < min_shared_users) | (ids[:, None] == other_ids)] = 0
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    rows, ranks = np.nonzero(np.take_along_axis(similarity, top_indices, axis=1))
    columns = top_indices[rows, ranks]
    neighbours = [
        ids[rows],
        other_ids[columns],
        cooccurrences[rows, columns],
        similarity[rows, columns],
    ]
    return pa.record_batch(
        neighbours, names=["item_id", "other_item_id", "shared_users", "similarity"]
    )
