"""Index a block of benchmark items in as many CGK hash tables as needed to reach a target recall."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tastewire.llm.batches import (
    split_by_weight,
    expand_ranges,
    lengths_to_offsets,
    run_starts,
)
from tastewire.llm.cgk import CgkTable, min_substring_edit_distance

# Latin-1, general and CJK punctuation separates words; each kana or ideograph is tokenized as its own word.
_UNICODE_SEPARATOR_RANGES = (
    (0x80, 0xBF),
    (0x2000, 0x206F),
    (0x3000, 0x30FF),
    (0x3400, 0x9FFF),
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
)
_UNICODE_SEPARATOR_PATTERN = re.compile(
    "[{}]".format(
        "".join(
            f"{chr(first)}-{chr(last)}" for first, last in _UNICODE_SEPARATOR_RANGES
        )
    )
)
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)

_PIECE_WORDS = 96
_SIZE_RATIO = 1.5
_TRIALS = 1000
_MAX_TABLES = 500
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ContaminationRule:
    """Fuzzy matching settings that determine whether a benchmark item contaminates a text.

    A text is contaminated if it contains the item's word sequence with at most ``max_edit_share`` of the words edited.
    Case and punctuation are ignored, and an edit inserts, deletes or substitutes one word. Exact matches are always
    detected; matches with the maximum number of edits at random positions are detected with probability
    ``target_recall``. Items shorter than ``min_words`` words are skipped because they can occur in any text by chance.
    Each hash table samples ``samples`` coordinates of the CGK embedding.
    """

    max_edit_share: float = 0.1
    target_recall: float = 0.95
    min_words: int = 5
    samples: int = 4
    seed: int = 0

    def max_edits(self, word_counts: np.ndarray) -> np.ndarray:
        return np.floor(word_counts * self.max_edit_share + 1e-9).astype(int)


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return their concatenated word hashes and the offsets delimiting each text."""
    hashes = [np.zeros(0, np.uint64)]
    for text in texts:
        normalized = _UNICODE_SEPARATOR_PATTERN.sub(
            lambda match: f" {match[0]} " if match[0].isalnum() else " ",
            text.casefold(),
        )
        words = normalized.encode().translate(_ASCII_SEPARATOR_TABLE).split()
        hashes.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(hashes), np.cumsum(
        [len(text_hashes) for text_hashes in hashes]
    )


class BenchmarkIndex:
    """Approximate substring search index over one block of benchmark items.

    Items are bucketed by length, and each bucket's hash tables are probed with a sliding window of that length over
    the text. Long items are split into pieces; by the pigeonhole principle, at least one piece has no more than its
    proportional share of the edits.
    """

    def __init__(self, texts: Sequence[str], rule: ContaminationRule):
        self._rule = rule
        self._words, self._offsets = hash_words(texts)
        self._vocabulary = np.zeros(
            1 << (16 * len(np.unique(self._words))).bit_length(), bool
        )
        self._vocabulary[self._words & np.uint64(len(self._vocabulary) - 1)] = True

        lengths = np.diff(self._offsets)
        piece_counts = np.where(
            lengths >= max(rule.min_words, 1), -(-lengths // _PIECE_WORDS), 0
        )
        self._items = item_ids = np.repeat(np.arange(len(lengths)), piece_counts)
        piece_numbers = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        self._starts = (
            self._offsets[item_ids]
            + lengths[item_ids] * piece_numbers // piece_counts[item_ids]
        )
        self._ends = (
            self._offsets[item_ids]
            + lengths[item_ids] * (piece_numbers + 1) // piece_counts[item_ids]
        )
        length_buckets = (
            np.log(self._ends - self._starts) / math.log(_SIZE_RATIO)
        ).astype(int)
        pieces_by_bucket = [
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        ]
        self._classes = [
            (piece_ids, self._calibrated_tables(piece_ids))
            for piece_ids in pieces_by_bucket
        ]

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, edit distance)`` for each benchmark item found in a text."""
        word_hashes, offsets = hash_words(texts)
        symbols, oov_prefix_sums = self._prepared(word_hashes)
        hits = [np.zeros((0, 3), int)]
        for piece_ids, tables in self._classes:
            window_starts = self._possible_starts(oov_prefix_sums, piece_ids)
            for table in tables:
                pattern_ids, positions, pattern_offsets = table.probe(
                    symbols, window_starts
                )
                item_ids = self._items[piece_ids[pattern_ids]]
                match_starts = (
                    positions
                    - pattern_offsets
                    - (self._starts[piece_ids[pattern_ids]] - self._offsets[item_ids])
                )
                hits.append(
                    np.stack(
                        [
                            item_ids,
                            np.searchsorted(offsets[1:-1], positions, "right"),
                            match_starts,
                        ],
                        axis=1,
                    )
                )
        candidates = np.unique(np.concatenate(hits), axis=0)
        for item_group in np.split(candidates, run_starts(candidates[:, 0]))[1:]:
            yield from self._verified(
                item_group[0, 0],
                item_group[:, 1],
                item_group[:, 2],
                word_hashes,
                offsets,
            )

    def _verified(
        self,
        item_id: int,
        text_ids: np.ndarray,
        match_starts: np.ndarray,
        word_hashes: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        pattern = self._words[self._offsets[item_id] : self._offsets[item_id + 1]]
        max_distance = self._rule.max_edits(len(pattern))
        window_offsets = np.arange(-max_distance, len(pattern) + max_distance)
        distances = []
        for batch in split_by_weight(
            np.full(len(text_ids), len(window_offsets)), _CELLS_PER_BATCH
        ):
            positions = match_starts[batch, None] + window_offsets
            in_bounds = (positions >= offsets[text_ids[batch], None]) & (
                positions < offsets[text_ids[batch, None] + 1]
            )
            distances.append(
                min_substring_edit_distance(
                    pattern, word_hashes.take(positions, mode="clip") * in_bounds
                )
            )
        group_starts = run_starts(text_ids)
        for text_id, min_distance in zip(
            text_ids[group_starts],
            np.minimum.reduceat(np.concatenate(distances), group_starts),
        ):
            if min_distance <= max_distance:
                yield int(text_id), int(item_id), int(min_distance)

    def _prepared(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes as zero-padded 32-bit symbols, and prefix sums counting out-of-vocabulary (OOV) words."""
        symbols = np.concatenate(
            [word_hashes.astype(np.uint32), np.zeros(2 * _PIECE_WORDS, np.uint32)]
        )
        is_oov = ~self._vocabulary[symbols & (len(self._vocabulary) - 1)]
        is_oov[len(word_hashes) :] = True
        return symbols, lengths_to_offsets(is_oov)

    def _possible_starts(
        self, oov_prefix_sums: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        """Return the start positions of candidate windows.

        Each out-of-vocabulary word costs an edit, so windows with too many of them are pruned before embedding.
        """
        lengths = self._ends[piece_ids] - self._starts[piece_ids]
        num_windows = len(oov_prefix_sums) - 1 - 2 * _PIECE_WORDS
        return np.flatnonzero(
            oov_prefix_sums[lengths.min() :][:num_windows]
            - oov_prefix_sums[:num_windows]
            <= self._rule.max_edits(lengths.max())
        )

    def _calibrated_tables(self, piece_ids: np.ndarray) -> list[CgkTable]:
        """Add tables until every piece is indexed and the target recall is met on ``_TRIALS`` maximally edited copies."""
        rule = self._rule
        starts = self._starts[piece_ids]
        ends = self._ends[piece_ids]
        rng = np.random.default_rng(rule.seed)
        sampled_ids = rng.integers(len(piece_ids), size=_TRIALS)
        edited_pieces = [
            _apply_random_edits(self._words[starts[i] : ends[i]], rule, rng)
            for i in sampled_ids
        ]
        trial_ends = np.cumsum([len(piece) for piece in edited_pieces])
        trial_symbols, oov_prefix_sums = self._prepared(np.concatenate(edited_pieces))
        trial_window_starts = self._possible_starts(oov_prefix_sums, piece_ids)
        symbols, _ = self._prepared(self._words)
        # Require two standard errors above the target to account for sampling error.
        min_recall = min(
            1,
            rule.target_recall
            + 2 * math.sqrt(rule.target_recall * (1 - rule.target_recall) / _TRIALS),
        )
        tables = []
        is_indexed = np.zeros(len(piece_ids), bool)
        is_found = np.zeros(_TRIALS, bool)
        while not is_indexed.all() or is_found.mean() < min_recall:
            if len(tables) == _MAX_TABLES:
                raise ValueError(
                    f"{_MAX_TABLES} tables miss the recall; allow fewer edits or take fewer samples"
                )
            tables.append(
                CgkTable(symbols, starts, ends, rule.samples, [rule.seed, len(tables)])
            )
            is_indexed[tables[-1].patterns] = True
            pattern_ids, positions, _ = tables[-1].probe(
                trial_symbols, trial_window_starts
            )
            trial_ids = np.searchsorted(trial_ends[:-1], positions, "right")
            is_found[trial_ids[sampled_ids[trial_ids] == pattern_ids]] = True
        return tables


def _apply_random_edits(
    word_hashes: np.ndarray, rule: ContaminationRule, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with the maximum allowed random edits, padded with out-of-vocabulary words to separate trials."""
    num_edits = rule.max_edits(len(word_hashes))
    edited = word_hashes.tolist()
    oov_hashes = rng.integers(1 << 64, size=2 * num_edits + 1, dtype=np.uint64).tolist()
    for position in sorted(
        rng.choice(len(word_hashes), num_edits, replace=False), reverse=True
    ):
        edited[position : position + 1] = (
            [],
            [oov_hashes[-1]],
            [oov_hashes[-1], edited[position]],
        )[oov_hashes.pop() % 3]
    return np.array(edited + oov_hashes, np.uint64)
