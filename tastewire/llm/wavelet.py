"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015) of one shard's symbols.

There is one bit plane per symbol bit, most significant first. Each plane stores that bit for all symbols, stably
partitioned by the preceding planes, so rank maps a position to the next plane and select maps it back.
"""

import numpy as np

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)


class BitPlane:
    """A packed bit vector that supports rank and select using cumulative popcounts per 512-bit block."""

    def __init__(self, packed: bytes, size: int):
        self.size = size
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, len(_WORD_STARTS))
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = size - int(popcounts.sum())

    @staticmethod
    def pack(bits: np.ndarray) -> bytes:
        """Pack ``bits`` in little-endian bit order, padding to whole blocks with at least one zero."""
        num_blocks = len(bits) // _BLOCK_BITS + 1
        return (
            np.packbits(bits, bitorder="little")
            .tobytes()
            .ljust(num_blocks * _BLOCK_BITS // 8, b"\0")
        )

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            self._blocks.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the bits before each position that equal the corresponding value in ``bits``."""
        block_indices, offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(offsets[:, None] - _WORD_STARTS, 0, 64).astype(np.uint64)
        masked_words = self._blocks[block_indices] & (
            (np.uint64(1) << mask_widths) - np.uint64(1)
        )
        ones = self._ones_before[block_indices] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._blocks)) - self._ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """A sequence of small unsigned integers that can be read, counted and searched without being unpacked."""

    def __init__(self, planes: list[bytes], size: int):
        self.size = size
        self._planes = [BitPlane(plane, size) for plane in planes]

    @staticmethod
    def pack(symbols: np.ndarray) -> list[bytes]:
        """Encode ``symbols`` as packed bit planes."""
        planes = []
        for shift in reversed(range(int(symbols.max(initial=0)).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            planes.append(BitPlane.pack(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return planes

    def unpack(self) -> np.ndarray:
        """Decode all symbols by undoing the partitions in reverse order."""
        symbols = np.zeros(self.size, np.min_scalar_type((1 << len(self._planes)) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.unpack()
            merged = np.empty_like(symbols)
            merged[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            merged[np.flatnonzero(bits)] = symbols[plane.zeros :] | (1 << shift)
            symbols = merged
        return symbols

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at ``positions``."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            symbols = 2 * symbols + bits
            positions = bits * plane.zeros + plane.rank(bits, positions)
        return symbols

    def count(self, symbol: int) -> int:
        """Count the occurrences of ``symbol``."""
        start, end = self._final_range(symbol)
        return int(end - start)

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return the positions of ``symbol`` in ascending order."""
        positions = np.arange(*self._final_range(symbol))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = (symbol >> shift) & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _final_range(self, symbol: int) -> np.ndarray:
        """Return the half-open range that ``symbol`` occupies after the last partition."""
        bounds = np.array([0, self.size])
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            bit = (symbol >> shift) & 1
            bounds = bit * plane.zeros + plane.rank(bit, bounds)
        return bounds
