"""Line deduplication using content-defined chunking and adjacent line pairs.

Chunk boundaries depend only on nearby lines, so copies of a passage produce identical chunks regardless of their
offset in a document.

A short passage may not contain a full chunk, and the ends of a long one share chunks with the surrounding text.
Adjacent line pairs are therefore compared too, since every duplicate passage is covered by duplicate pairs.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewire.functions.once import let, with_columns_evaluated_once
from tastewire.llm.documents import DOCUMENT_KEY, with_document_key, restore_columns
from tastewire.storage.scratch import materialize

# Blank lines attach to the preceding line, so they neither end a chunk nor count towards its length.
_LINE_SPLIT_PATTERN = r"\n(?=[^\S\n]*+\S)"
_BASE, _PRIME = 1_000_003, 2_147_483_647


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    A line is marked if the rolling hash of the last ``window`` lines is a multiple of ``divisor``. A chunk ends at a
    marked line that follows an unmarked one, unless that would leave a single trailing line.

    Each segment between these boundaries is split further at a fixed stride: the smallest distance from 2 to
    ``longest`` at which a rolling hash repeats in the segment, or ``longest`` if there is none. This splits periodic
    text into identical chunks. A single trailing line is merged into the previous chunk, so chunks have 2 to
    ``longest + 1`` lines, averaging four or five with the defaults.
    """

    window: int = 2
    divisor: int = 3
    longest: int = 8

    def __post_init__(self):
        if self.longest < 2:
            raise ValueError("longest must be at least 2")

    def chunks(self, text: Column) -> Column:
        """Split ``text`` into chunks. Joining them with newlines reproduces the input."""
        return let(
            _split_lines(text),
            lambda lines: let(
                self.bounds(lines), lambda bounds: _slice_chunks(lines, bounds)
            ),
        )

    def bounds(self, lines: Column) -> Column:
        """Return the start offset of each chunk in ``lines``, followed by the total line count."""
        num_lines = F.size(lines)

        def find_marked_bounds(marked: Column) -> Column:
            def is_boundary(offset: Column) -> Column:
                is_inner_boundary = (
                    offset.between(2, num_lines - 2)
                    & F.get(marked, offset - 1)
                    & ~F.get(marked, offset - 2)
                )
                return (offset == 0) | (offset == num_lines) | is_inner_boundary

            return F.filter(F.sequence(F.lit(0), num_lines), is_boundary)

        def find_all_bounds(rolling_hashes: Column) -> Column:
            segment_bounds = let(
                F.transform(rolling_hashes, lambda value: value % self.divisor == 0),
                find_marked_bounds,
            )
            return F.array_append(
                let(
                    segment_bounds, lambda bounds: self._starts(rolling_hashes, bounds)
                ),
                num_lines,
            )

        line_hashes = F.transform(
            lines, lambda line: F.pmod(F.xxhash64(line), F.lit(_PRIME))
        )
        return let(let(line_hashes, self._rolled), find_all_bounds)

    def _starts(self, rolling_hashes: Column, segment_bounds: Column) -> Column:
        def split_segment(end: Column, index: Column) -> Column:
            start = F.get(segment_bounds, index)
            stride = let(F.slice(rolling_hashes, start + 1, end - start), self._step)
            return F.when(end - start < 4, F.array(start)).otherwise(
                F.sequence(start, end - 2, stride)
            )

        return F.flatten(
            F.transform(
                F.slice(segment_bounds, 2, F.size(segment_bounds)), split_segment
            )
        )

    def _step(self, rolling_hashes: Column) -> Column:
        def repeats_at(distance: Column) -> Column:
            return F.exists(
                _numbers(rolling_hashes),
                lambda i: F.get(rolling_hashes, i)
                == F.get(rolling_hashes, i + distance),
            )

        period = F.get(
            F.filter(F.sequence(F.lit(2), F.lit(self.longest)), repeats_at), 0
        )
        return F.coalesce(
            F.when(
                F.size(F.array_distinct(rolling_hashes)) < F.size(rolling_hashes),
                period,
            ),
            F.lit(self.longest),
        )

    def _rolled(self, line_hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            window = (
                F.coalesce(F.get(line_hashes, index - lag), F.lit(0))
                for lag in reversed(range(self.window))
            )
            return reduce(
                lambda acc, line_hash: (acc * _BASE + line_hash) % _PRIME, window
            )

        return F.transform(line_hashes, hash_window)


def find_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``n_chunks``, ``removed_chunks``, ``removed_lines`` and ``kept_text`` for each row of ``docs``.

    Byte-identical passages of two or more non-blank lines are deduplicated within and across documents, keeping the
    first occurrence in the corpus. ``removed_chunks`` holds the zero-based indices of chunks that duplicate an earlier
    chunk. ``removed_lines`` holds the indices of all removed lines, inside or outside those chunks. Blank lines are
    counted and removed as part of the preceding line.

    Duplicates are detected on the original input, and the first occurrence of a line is always kept. Single-line texts
    are never modified. Null text is treated as empty. See :mod:`tastewire.llm.documents` for how rows with null or
    duplicate ids are ordered.
    """
    num_chunks = F.size("chunks").cast("long").alias("n_chunks")
    return _deduplicate_chunks(with_document_key(docs), chunking).select(
        "doc_id", num_chunks, "removed_chunks", "removed_lines", "kept_text"
    )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove the lines flagged by :func:`find_repeated_chunks` and drop documents with no lines left."""
    deduplicated_df = _deduplicate_chunks(with_document_key(docs), chunking)
    return restore_columns(
        deduplicated_df.filter(F.size("removed_lines") < F.size("lines")),
        docs,
        "kept_text",
    )


def _deduplicate_chunks(df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Add the indices of duplicate chunks and lines, and the deduplicated text.

    First occurrences are joined back on the document key rather than the passage, avoiding skew from frequent passages.
    """
    text = F.col("text")
    lines = F.col("lines")
    bounds = F.col("bounds")
    first_chunks = _find_first_occurrences(df, chunking.chunks(text), "own_chunks")
    first_pairs = _find_first_occurrences(
        df, let(_split_lines(text), _adjacent_line_pairs), "own_pairs"
    )
    df = df.join(first_chunks, DOCUMENT_KEY, "left").join(
        first_pairs, DOCUMENT_KEY, "left"
    )

    df = with_columns_evaluated_once(df, lines=_split_lines(text))
    df = with_columns_evaluated_once(
        df, bounds=chunking.bounds(lines), pairs=_adjacent_line_pairs(lines)
    )
    df = with_columns_evaluated_once(df, chunks=_slice_chunks(lines, bounds))
    df = with_columns_evaluated_once(
        df, removed_chunks=_duplicate_indices("chunks", "own_chunks")
    )

    def get_chunk_line_indices(index: Column) -> Column:
        return F.sequence(F.get(bounds, index), F.get(bounds, index + 1) - 1)

    def get_pair_line_indices(index: Column) -> Column:
        # Keep the first pair in a run of identical lines. Leading blank lines are removed with the first non-blank line.
        equals_previous = F.get("pairs", index) == F.get("pairs", index - 1)
        follows_leading_blanks = (index == 1) & ~F.get(lines, 0).rlike(r"\S")
        return F.sequence(
            F.when(equals_previous, index + 1)
            .when(follows_leading_blanks, 0)
            .otherwise(index),
            index + 1,
        )

    removed_ranges = F.concat(
        F.transform("removed_chunks", get_chunk_line_indices),
        F.transform(_duplicate_indices("pairs", "own_pairs"), get_pair_line_indices),
    )
    df = with_columns_evaluated_once(
        df, removed_lines=F.sort_array(F.array_distinct(F.flatten(removed_ranges)))
    )
    retained_lines = F.transform(
        F.array_except(_numbers("lines"), "removed_lines"), lambda i: F.get(lines, i)
    )
    return df.withColumn("kept_text", F.array_join(retained_lines, "\n"))


def _find_first_occurrences(
    df: DataFrame, passages: Column, output_col: str
) -> DataFrame:
    """Collect into ``output_col`` the indices of each document's passages that are first occurrences in the corpus."""
    exploded_df = df.select(
        *DOCUMENT_KEY, F.posexplode_outer(passages).alias("number", "passage")
    )
    # Grouping by hash first makes the sort cheap; including the passage guards against hash collisions.
    groups = exploded_df.groupBy(F.xxhash64("passage"), "passage")
    first_occurrences = groups.agg(
        F.min(F.struct(*DOCUMENT_KEY, "number")).alias("first")
    )
    return materialize(
        first_occurrences.select("first.*")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_list("number").alias(output_col))
    )


def _duplicate_indices(passages_col: str, first_indices_col: str) -> Column:
    """Return the indices of passages that have multiple non-blank lines and are not first occurrences."""
    duplicate_indices = F.array_except(
        _numbers(passages_col), F.coalesce(first_indices_col, F.array())
    )
    return F.filter(duplicate_indices, lambda i: _is_multiline(F.get(passages_col, i)))


def _split_lines(text: Column) -> Column:
    return F.split(text, _LINE_SPLIT_PATTERN)


def _slice_chunks(lines: Column, bounds: Column) -> Column:
    def build_chunk(end: Column, index: Column) -> Column:
        return F.array_join(
            F.slice(lines, F.get(bounds, index) + 1, end - F.get(bounds, index)), "\n"
        )

    return F.transform(F.slice(bounds, 2, F.size(bounds)), build_chunk)


def _adjacent_line_pairs(lines: Column) -> Column:
    """Pair each line with the next, excluding trailing blank lines, which belong to the surrounding text."""

    def build_pair(next_line: Column, index: Column) -> Column:
        return F.concat_ws(
            "\n", F.get(lines, index), F.substring_index(next_line, "\n", 1)
        )

    return F.transform(F.slice(lines, 2, F.size(lines)), build_pair)


def _numbers(items: Column | str) -> Column:
    return F.transform(items, lambda _, i: i)


def _is_multiline(passage: Column) -> Column:
    return passage.rlike(r"\S[^\S\n]*+\n\s*+\S")
