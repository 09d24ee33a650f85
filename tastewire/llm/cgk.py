"""Locality-sensitive hashing for edit distance, using sampled coordinates of the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the current
symbol, and a random bit derived from the step and that symbol decides whether to advance. After an edit, the walks
over two strings diverge until they realign on corresponding symbols, and then stay aligned. A small edit distance
therefore gives a small Hamming distance, so the sampled coordinates are likely to match.

Symbols are 32-bit word hashes.
"""

import numpy as np

from tastewire.llm.batches import expand_ranges, run_starts

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A walk averages two steps per symbol, so this value rarely takes it past the end of a window.
_STEPS_PER_SYMBOL = 1.6
_SLOTS_PER_KEY = 32


class CgkTable:
    """An LSH table that indexes patterns by their symbols at sampled coordinates of one random walk.

    The patterns are the slices of ``symbols`` from ``starts`` to ``ends``. The shortest one sets the walk length.
    Every symbol array must extend past the last start by at least twice the length of that pattern.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        num_samples: int,
        seed: list[int],
    ):
        rng = np.random.default_rng(seed)
        num_steps = int((ends - starts).min() * _STEPS_PER_SYMBOL)
        # Use stratified sampling along the walk, since adjacent coordinates usually hold the same symbol.
        coordinates = np.unique(
            (
                (np.arange(num_samples) + rng.random(num_samples))
                * num_steps
                / num_samples
            ).astype(int)
        )
        multipliers = rng.integers(1 << 32, size=coordinates[-1], dtype=np.uint32) | 1
        self._legs = np.split(multipliers, coordinates[:-1])

        positions = starts
        keys = [np.zeros(len(starts), np.uint32)]
        for step_multipliers in self._legs:
            positions = _walk(symbols, positions, step_multipliers)
            keys.append((keys[-1] + symbols[positions]) * _HASH_MULTIPLIER)
        in_bounds = np.flatnonzero(positions < ends)
        self.patterns = in_bounds[np.argsort(keys[-1][in_bounds])].astype(np.int32)
        self._keys = np.stack(keys[1:])[:, self.patterns]
        self._reaches = (positions - starts)[self.patterns].astype(np.int32)

    def probe(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find hash collisions between the patterns and the windows at ``starts``, which must be ascending.

        Return the pattern index, the position of a shared symbol and that symbol's offset in the pattern for each
        collision. Walks that converge before the first sample are deduplicated, and a walk is pruned once its prefix
        matches no pattern.
        """
        bits = min(32, (_SLOTS_PER_KEY * len(self.patterns)).bit_length() + 1)
        positions, keys = starts, None
        for step_multipliers, prefix_keys in zip(self._legs, self._keys):
            positions = _walk(symbols, positions, step_multipliers)
            if keys is None:
                positions, keys = positions[run_starts(positions)], np.uint32(0)
            keys = (keys + symbols[positions]) * _HASH_MULTIPLIER
            prefix_filter = np.zeros(1 << bits, bool)
            prefix_filter[prefix_keys >> (32 - bits)] = True
            candidates = np.flatnonzero(prefix_filter[keys >> (32 - bits)])
            positions, keys = positions[candidates], keys[candidates]
        lower, upper = (
            np.searchsorted(self._keys[-1], keys, side) for side in ("left", "right")
        )
        entries = expand_ranges(lower, upper - lower)
        return (
            self.patterns[entries],
            np.repeat(positions, upper - lower),
            self._reaches[entries],
        )


def min_substring_edit_distance(pattern: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row of ``windows``, return the minimum edit distance between ``pattern`` and any substring."""
    columns = np.arange(windows.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(windows), len(columns)), np.int32)
    for symbol in pattern:
        substitution_costs = costs[:, :-1] + (windows != symbol)
        costs += 1
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
    return costs.min(axis=1)


def _walk(
    symbols: np.ndarray, positions: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    positions = positions.copy()
    for multiplier in multipliers:
        positions += (symbols.take(positions) * multiplier) >> 31
    return positions
