"""Executor-side routines for suffix-array deduplication: anchor selection and per-bucket suffix sorting."""

from typing import NamedTuple

import numpy as np

from tastewire.llm.batches import run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_INITIAL_DEPTH = 4


class Runs(NamedTuple):
    """Runs of adjacent windows that share an anchor. ``lead`` is the anchor's byte offset from the run's ``start``."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    fingerprint: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_length: int, anchor_length: int
) -> Runs:
    """Group the ``window_length``-byte windows of the texts delimited by ``offsets`` into runs that share an anchor.

    A window's anchor is its minimizer: the leftmost ``anchor_length``-byte substring with the smallest hash.
    Identical windows therefore have the same anchor at the same offset.
    """
    data = np.concatenate([data, np.zeros(window_length, np.uint8)])
    hashes = _sliding_integer_view(data, "<u8") * _HASH_MULTIPLIER
    hashes ^= hashes >> 29
    for step in _doubling_steps(8, anchor_length):
        hashes = (
            hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(2 * step)) + hashes[step:]
        )
    minimizers = (hashes & _HIGH_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window_length - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - window_length + 1, offsets[:-1])
    ] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_full_window = bounds[:-1] + window_length <= offsets[rows + 1]
    rows = rows[is_full_window]
    starts = bounds[:-1][is_full_window]
    anchors = minimizers[starts].astype(np.uint32)
    return Runs(
        rows,
        starts - offsets[rows],
        np.diff(bounds)[is_full_window],
        anchors - starts,
        hashes[anchors],
    )


def find_earliest_suffixes(
    data: np.ndarray, classes: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted positions of the earliest suffix for each distinct class and ``depth``-byte prefix.

    Each suffix has a class below 2 ** 32 and a length measured to the end of its own text. Suffixes shorter than
    ``depth`` are excluded.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007), stopping at ``depth``. Suffixes are first sorted
    into buckets by class and leading bytes. A suffix's pointer is its bucket's first slot in the suffix array.
    Each bucket with multiple suffixes is then sorted by the pointers of the suffixes at a later offset, and split.
    Pointers are updated in place, so each round reuses all earlier results and can double the comparison depth.
    """
    suffix_array, pointers, slots = (np.arange(len(data)) for _ in range(3))
    prefixes = _sliding_integer_view(
        np.concatenate([data, np.zeros(_INITIAL_DEPTH - 1, np.uint8)]), ">u4"
    )
    slots = _split_buckets(
        suffix_array, pointers, slots, classes.astype(np.uint64) << 32 | prefixes
    )
    current_depth = _INITIAL_DEPTH
    for offset in _doubling_steps(current_depth, depth):
        current_depth += offset
        slots = slots[lengths[suffix_array[slots]] >= current_depth]
        suffixes = suffix_array[slots]
        slots = _split_buckets(
            suffix_array,
            pointers,
            slots,
            pointers[suffixes] << 32 | pointers[suffixes + offset],
        )

    candidates = np.flatnonzero(lengths >= depth)
    earliest = np.full(len(data), len(data))
    np.minimum.at(earliest, pointers[candidates], candidates)
    return candidates[earliest[pointers[candidates]] == candidates]


def _split_buckets(
    suffix_array: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes in ``slots`` by ``keys``, update their pointers, and return the slots that are still tied."""
    order = np.argsort(keys)
    suffix_array[slots] = suffixes = suffix_array[slots[order]]
    starts = run_starts(keys[order])
    sizes = np.diff(starts, append=len(keys))
    pointers[suffixes] = np.repeat(slots[starts], sizes)
    return slots[np.repeat(sizes > 1, sizes)]


def _doubling_steps(width: int, target: int) -> list[int]:
    """Return the increments that grow ``width`` to ``target``, at most doubling it at each step."""
    steps = []
    while width < target:
        steps.append(min(width, target - width))
        width += steps[-1]
    return steps


def _sliding_integer_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view of ``data`` with one ``dtype`` integer starting at each byte offset."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)
