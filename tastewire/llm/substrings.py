"""Exact substring deduplication using a suffix array built one bucket at a time.

A *window* is the first ``length`` bytes of a suffix. It is removed if an identical one starts earlier in the corpus.

1. Bucket suffixes by their window's *anchor*, a q-gram minimizer. Adjacent suffixes usually share an anchor, so they
   are shuffled as one short text *segment* rather than individually.
2. Use anchor fingerprints to skip buckets with a single segment, so most of the text is never split into segments.
3. Deduplicate identical segments before the shuffle, keeping the earliest.
4. Apply bucket-pointer refinement to the remaining buckets and join each window's first occurrence back to its
   document. The document's other windows in those buckets are duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewire.functions.once import let
from tastewire.llm.batches import (
    flatten_bytes,
    split_by_weight,
    list_array,
    lengths_to_offsets,
    run_starts,
    rebatch_by_key,
)
from tastewire.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    with_document_key,
    restore_columns,
)
from tastewire.llm.suffix_buckets import (
    Runs,
    find_anchored_runs,
    find_earliest_suffixes,
)
from tastewire.operators.frames import skew_aware_join
from tastewire.storage.scratch import materialize

_RUN_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start INT, windows INT"
_SPANS_TYPE = "ARRAY<STRUCT<start INT, end INT>>"
_BYTES_PER_BATCH = 1 << 16
_BYTES_PER_BUCKET = 32


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for removing repeated substrings of ``length`` bytes. The other settings never affect the result.

    ``gram`` is the anchor length in bytes. Buckets with more than ``bucket_segments`` distinct segments are not sent
    to a single task; they are resolved to full depth in one step by shuffling on the whole window.
    """

    length: int = 100
    gram: int = 40
    bucket_segments: int = 1024

    def __post_init__(self):
        if not 8 <= self.gram <= self.length:
            raise ValueError("gram must be from 8 to length")


def find_repeated_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each row's UTF-8 size (``n_bytes``), the maximal byte ``spans`` to remove, and the ``kept_bytes``.

    A byte is removed if it is in a window that also occurs earlier, in the same document or one with a smaller id.
    Windows may overlap but never cross documents, and are matched against the original input. Null text is treated
    as empty. Rows with null or duplicate ids are ordered as described in :mod:`tastewire.llm.documents`, and a row
    that appears twice does not count as a duplicate of itself.
    """
    kept_bytes = (
        F.array_join(_text_outside_spans(), "").cast("binary").alias("kept_bytes")
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return _with_duplicate_spans(with_document_key(docs), config).select(
        "doc_id", n_bytes, "spans", kept_bytes
    )


def remove_repeated_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_substrings`, and any characters split by a span boundary."""
    fragments = F.transform(
        _text_outside_spans(),
        lambda x: F.btrim(F.make_valid_utf8(x), F.lit(chr(0xFFFD))),
    )
    kept_text = F.when(F.size("spans") > 0, F.array_join(fragments, "")).otherwise(
        F.col("text")
    )
    return restore_columns(
        _with_duplicate_spans(with_document_key(docs), config).withColumn(
            "kept_text", kept_text
        ),
        docs,
        "kept_text",
    )


def _with_duplicate_spans(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    texts = docs.select(*DOCUMENT_KEY, "text")
    candidates = materialize(_find_candidate_runs(texts, config))
    segments = materialize(
        _deduplicate_segments(texts.join(candidates, DOCUMENT_KEY), config)
    )
    first_windows = _find_first_windows(segments, config).groupBy(DOCUMENT_KEY)
    first_windows = first_windows.agg(
        F.collect_list(F.struct("start", "windows")).alias("firsts")
    )
    spans_udf = F.arrow_udf(
        lambda runs, first_runs: _compute_duplicate_spans(
            runs, first_runs, config.length
        ),
        _SPANS_TYPE,
    )
    spans = candidates.join(first_windows, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY, spans_udf("runs", "firsts").alias("spans")
    )
    return docs.join(spans, DOCUMENT_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def _find_candidate_runs(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once in the corpus."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _compute_runs(batch["text"], config)
            # An anchor that repeats within the batch is a known duplicate. Leave one occurrence unsalted so it
            # matches the rest of the corpus, and salt the others to avoid hot keys.
            _, first_indices, anchor_indices, counts = np.unique(
                runs.fingerprint, True, True, True
            )
            salts = batch["doc_order"].to_numpy()[runs.row] * 1_000_003 + runs.start + 1
            salts[first_indices] = 0
            result = _build_run_batch(batch, runs.row, runs.start, runs.windows)
            result = result.append_column("lead", pa.array(runs.lead, pa.int32()))
            result = result.append_column(
                "meeting", pa.array(runs.fingerprint.view(np.int64) + salts)
            )
            yield result.append_column(
                "is_settled", pa.array(counts[anchor_indices] > 1)
            )

    runs = texts.mapInArrow(
        extract_runs, f"{_RUN_SCHEMA}, lead INT, meeting LONG, is_settled BOOLEAN"
    )
    candidates = runs.withColumn(
        "met", F.count("*").over(Window.partitionBy("meeting"))
    ).filter("is_settled OR met > 1")
    return candidates.groupBy(DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "windows", "lead")).alias("runs")
    )


def _compute_runs(texts: pa.Array, config: SubstringDedupConfig) -> Runs:
    run_chunks = []
    for row_slice in split_by_weight(
        np.diff(flatten_bytes(texts)[1]), _BYTES_PER_BATCH
    ):
        runs = find_anchored_runs(
            *flatten_bytes(texts[row_slice]), config.length, config.gram
        )
        run_chunks.append(runs._replace(row=runs.row + row_slice.start))
    return Runs(*map(np.concatenate, zip(*run_chunks)))


def _deduplicate_segments(
    candidates: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return the distinct byte segments covered by the runs, each with its earliest position and its ``bucket``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            all_runs = batch["runs"].flatten()
            all_rows = batch["runs"].value_parent_indices().to_numpy()
            for run_slice in split_by_weight(
                np.full(len(all_runs), config.length), 16 * _BYTES_PER_BATCH
            ):
                (start, n_windows, lead), rows = (
                    all_runs[run_slice].flatten(),
                    all_rows[run_slice],
                )
                byte_starts = offsets[rows] + start.to_numpy()
                slices = map(
                    slice,
                    byte_starts.tolist(),
                    (byte_starts + n_windows.to_numpy() + config.length - 1).tolist(),
                )
                result = (
                    batch.select(DOCUMENT_KEY)
                    .take(rows)
                    .append_column("start", start)
                    .append_column("lead", lead)
                )
                yield result.append_column(
                    "segment",
                    pa.array([data[span].tobytes() for span in slices], pa.binary()),
                )

    segments = candidates.mapInArrow(
        extract_segments, f"{DOCUMENT_KEY_SCHEMA}, start INT, lead INT, segment BINARY"
    )
    bucket = F.xxhash64(F.substring("segment", F.col("lead") + 1, config.gram)).alias(
        "bucket"
    )
    earliest = F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest")
    return (
        segments.groupBy(bucket, "lead", "segment")
        .agg(earliest)
        .select("earliest.*", "bucket", "lead", "segment")
    )


def _find_first_windows(segments: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the first occurrence of each window in ``segments``, as runs of adjacent windows."""
    large_buckets = materialize(
        segments.groupBy("bucket")
        .count()
        .filter(F.col("count") > config.bucket_segments)
    )
    segments = skew_aware_join(
        segments,
        large_buckets,
        "bucket",
        large_buckets.count() * _BYTES_PER_BUCKET,
        "left",
    )

    def refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            bounds = np.append(run_starts(batch["bucket"].to_numpy()), len(batch))
            sizes = np.diff(bounds)
            is_singleton = np.repeat(sizes == 1, sizes)
            n_windows = np.diff(flatten_bytes(batch["segment"])[1]) - config.length + 1
            yield _build_run_batch(
                batch,
                np.flatnonzero(is_singleton),
                batch["start"].to_numpy()[is_singleton],
                n_windows[is_singleton],
            )
            batch = batch.filter(~is_singleton)
            bounds = lengths_to_offsets(sizes[sizes > 1])
            for bucket_slice in split_by_weight(
                np.diff(bounds) * config.length, _BYTES_PER_BATCH
            ):
                yield _find_first_windows_in_buckets(
                    batch[bounds[bucket_slice.start] : bounds[bucket_slice.stop]],
                    config.length,
                )

    sorted_segments = (
        segments.filter(F.isnull("count")).drop("count").repartition("bucket")
    )
    sorted_segments = sorted_segments.sortWithinPartitions(
        "bucket", *DOCUMENT_KEY, F.col("start") + F.col("lead")
    )

    shifts = F.explode(F.sequence(F.lit(0), F.length("segment") - config.length))
    window = F.substring("segment", F.col("shift") + 1, config.length)
    earliest = F.min(
        F.struct(*DOCUMENT_KEY, (F.col("start") + F.col("shift")).alias("start"))
    ).alias("earliest")
    by_window = (
        segments.filter(F.isnotnull("count"))
        .withColumn("shift", shifts)
        .groupBy(F.xxhash64(window), window)
    )
    return sorted_segments.mapInArrow(refine_buckets, _RUN_SCHEMA).union(
        by_window.agg(earliest).select("earliest.*", F.lit(1))
    )


def _find_first_windows_in_buckets(
    segments: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Return the first occurrence of each window. Buckets must be complete, with their segments in corpus order."""
    data, offsets = flatten_bytes(segments["segment"])
    rows = np.repeat(np.arange(len(segments)), np.diff(offsets))
    positions = np.arange(len(data)) - offsets[rows]
    # Suffixes can only be at the same position in identical windows if they have the same anchor and offset from it.
    buckets = np.unique(segments["bucket"].to_numpy(), return_inverse=True)[1]
    classes = ((2 * buckets + 1) * length - segments["lead"].to_numpy())[
        rows
    ] + positions
    earliest = find_earliest_suffixes(
        data, classes, np.diff(offsets)[rows] - positions, length
    )
    run_offsets = run_starts(earliest - np.arange(len(earliest)))
    rows = rows[earliest[run_offsets]]
    positions = positions[earliest[run_offsets]]
    return _build_run_batch(
        segments,
        rows,
        segments["start"].to_numpy()[rows] + positions,
        np.diff(run_offsets, append=len(earliest)),
    )


def _build_run_batch(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    result = (
        source.select(DOCUMENT_KEY)
        .take(rows)
        .append_column("start", pa.array(starts, pa.int32()))
    )
    return result.append_column("windows", pa.array(n_windows, pa.int32()))


def _compute_duplicate_spans(
    runs: pa.Array, first_runs: pa.Array, length: int
) -> pa.Array:
    """Return, for each row, the maximal byte ranges covered by windows in ``runs`` that are not in ``first_runs``."""
    positions, deltas = [], []
    for run_lists, sign in ((runs, 1), (first_runs, -1)):
        start, n_windows = (
            run_lists.flatten().field(name).to_numpy() for name in ("start", "windows")
        )
        start = (
            run_lists.value_parent_indices().to_numpy().astype(np.int64) << 32
        ) + start
        positions += [start, start + n_windows]
        deltas.append(np.repeat([sign, -sign], len(start)))
    positions, inverse = np.unique(np.concatenate(positions), return_inverse=True)
    duplicate_indices = np.flatnonzero(
        np.cumsum(np.bincount(inverse, np.concatenate(deltas))) > 0
    )
    starts = positions[duplicate_indices]
    ends = positions[duplicate_indices + 1] + length - 1
    is_gap = starts[1:] > ends[:-1]
    starts = np.concatenate([starts[:1], starts[1:][is_gap]])
    ends = np.concatenate([ends[:-1][is_gap], ends[-1:]])
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_array(spans, np.searchsorted(starts >> 32, np.arange(len(runs) + 1)))


def _text_outside_spans() -> Column:
    """Return the fragments of ``text`` outside its ``spans``. They may start or end with a partial UTF-8 character."""

    def extract_fragments(data: Column) -> Column:
        def get_fragment_before(span_index: Column) -> Column:
            start = F.coalesce(F.get("spans", span_index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get("spans", span_index)["start"], F.length(data))
            return F.substring(data, start + 1, end - start).cast("string")

        return F.transform(F.sequence(F.lit(0), F.size("spans")), get_fragment_before)

    return let(F.col("text").cast("binary"), extract_fragments)
