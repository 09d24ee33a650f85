"""b-bit MinHash signatures of word shingles (Li and König, 2010)."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tastewire.llm.batches import list_array, split_text_batches

SIGNATURE_SCHEMA = (
    "digest BINARY, n_shingles LONG, signature ARRAY<LONG>, buckets ARRAY<LONG>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BATCH = 4 << 20
_SHINGLES_PER_BATCH = 256
# A pair at the threshold is underestimated by this many standard deviations about once in a million.
_MARGIN_STDDEVS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation for near-duplicate detection.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each shingle is ``shingle_words`` consecutive words;
    a shorter text forms a single shingle. Two texts are near duplicates if the Jaccard similarity of their shingle
    sets is at least ``percent``. With the defaults, a pair at exactly 80% shares no band three times in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    minima: int = 256
    band_rows: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            self.minima % 64
            or not 1 <= self.bits <= 32
            or not 1 <= self.band_rows <= self.minima
        ):
            raise ValueError(
                "minima must be a multiple of 64 and hold a band, and bits must be from 1 to 32"
            )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with the ``SIGNATURE_SCHEMA`` columns.

        Texts with the same word sequence share a digest. The digest is null for a text with no words.
        """
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.minima, dtype=np.uint32
            )
            | 1
        )
        for batch in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
            digests, shingle_counts = [], []
            min_hashes = np.full((len(batch), self.minima), 0xFFFFFFFF, np.uint32)
            for text, row_mins in zip(
                batch["text"].cast(pa.binary()).to_numpy(False), min_hashes
            ):
                words = text.lower().split()
                shingles = (self._shingle_hashes(words) >> 32).astype(np.uint32)[
                    :, None
                ] | 1
                for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                    np.minimum(
                        row_mins,
                        (
                            shingles[start : start + _SHINGLES_PER_BATCH] * multipliers
                        ).min(axis=0),
                        out=row_mins,
                    )
                digests.append(
                    hashlib.sha256(b" ".join(words)).digest() if words else None
                )
                shingle_counts.append(len(shingles))
            result = batch.drop_columns("text").append_column(
                "digest", pa.array(digests, pa.binary())
            )
            result = result.append_column(
                "n_shingles", pa.array(shingle_counts, pa.int64())
            )
            result = result.append_column(
                "signature", _to_list_array(self._packed(min_hashes))
            )
            yield result.append_column(
                "buckets", _to_list_array(self._buckets(min_hashes))
            )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from signatures, correcting for random collisions in the low bits."""
        diff_planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(len(left), self.bits, self.minima // 64)
        )
        match_rate = (
            1
            - np.bitwise_count(np.bitwise_or.reduce(diff_planes, axis=1)).sum(axis=1)
            / self.minima
        )
        return (match_rate - self._chance) / (1 - self._chance)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to qualify for exact comparison."""
        match_rate = self._chance + (1 - self._chance) * self.percent / 100
        stddev = math.sqrt(match_rate * (1 - match_rate) / self.minima) / (
            1 - self._chance
        )
        return self.percent / 100 - _MARGIN_STDDEVS * stddev

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def _shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        shingles = word_hashes = np.fromiter(
            map(xxh3_64_intdigest, words), np.uint64, len(words)
        )
        for shift in range(1, min(self.shingle_words, len(words))):
            shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
        shingles = np.sort(shingles)
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low ``bits`` of each MinHash value into bit planes.

        Values are rehashed first because the low bits of a product are poorly distributed.
        """
        hashed = _mix_hash(min_hashes.astype(np.uint64))
        planes = [
            np.packbits((hashed >> bit) & 1 != 0, axis=1) for bit in range(self.bits)
        ]
        return np.concatenate(planes, axis=1)

    def _buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        n_bands = self.minima // self.band_rows
        buckets = _mix_hash(np.arange(1, n_bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = _mix_hash(
                buckets + min_hashes[:, row * n_bands : (row + 1) * n_bands]
            )
        return buckets


class ShingleSets:
    """Exact shingle sets for a small group of similar texts in ``texts``, built lazily and cached."""

    def __init__(self, texts: pa.Array, minhash: MinHash):
        self._texts = texts
        self._minhash = minhash
        self._numbers: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def are_linked(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidate_rows`` that are near duplicates of ``row``. Every text must have a word."""
        query_set, *candidate_sets = (
            self._set(index) for index in (row, *candidate_rows.tolist())
        )
        in_query = np.zeros(len(self._numbers), bool)
        in_query[query_set] = True
        sizes = np.array([len(shingle_set) for shingle_set in candidate_sets])
        n_shared = np.add.reduceat(
            in_query[np.concatenate(candidate_sets)],
            np.cumsum(sizes) - sizes,
            dtype=np.int64,
        )
        return 100 * n_shared >= self._minhash.percent * (
            len(query_set) + sizes - n_shared
        )

    def _set(self, row: int) -> np.ndarray:
        if row not in self._sets:
            words = self._texts[row].as_buffer().to_pybytes().lower().split()
            shingles = set(
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(self._minhash.shingle_words, len(words)))
                    )
                )
            )
            self._sets[row] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.int32, len(shingles)
            )
        return self._sets[row]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    longs = matrix.view(np.int64)
    return list_array(longs.ravel(), np.arange(len(longs) + 1) * longs.shape[1])
