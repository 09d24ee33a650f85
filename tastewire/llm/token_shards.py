"""Store a corpus as a single stream of token ids, split into shards encoded as wavelet matrices.

Each shard is a single-row, zstd-compressed Parquet file, so Spark can commit and read it on any file system:

* ``part`` is the shard's range partition of sorted documents, and ``part_start`` is its token offset within it.
* ``doc_ids`` and ``doc_ends`` list its documents and their end offsets within its ``n_tokens`` tokens.
* ``alphabet`` lists its distinct token ids, most frequent first, and ``planes`` encode each token's index in that list.
  Only rare ids therefore use the high bit planes, which are almost all zeros and compress well.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastewire.llm.batches import (
    binary_array,
    list_array,
    flatten_lists,
    configure_arrow_batch_size,
    split_text_batches,
)
from tastewire.llm.documents import DOCUMENT_KEY, with_document_key
from tastewire.llm.tokenizer import WordCache, load_tokenizer, split_words
from tastewire.llm.wavelet import WaveletMatrix

SHARD_SCHEMA = (
    "part INT, part_start LONG, n_tokens LONG, doc_ids ARRAY<LONG>, doc_ends ARRAY<LONG>, "
    "alphabet ARRAY<INT>, planes ARRAY<BINARY>"
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = 6 << 20,
) -> "TokenShards":
    """Tokenize ``docs``, append ``eos_id`` to each, and write them in ascending id order to the new directory ``path``.

    A shard holds whole documents, with at most ``shard_bytes`` of text excluding its last document. Null or empty text
    produces only ``eos_id``. Every row is written, including duplicates; null ids sort last, and rows with the same id
    are ordered by a hash of their text. Other columns are ignored, and empty input produces no shards.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_worker_cache = WordCache.per_worker(
        docs.sparkSession, load_tokenizer(tokenizer_path)
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_start = 0
        for batch in split_text_batches(batches, shard_bytes):
            words = split_words(batch["text"])
            ids, offsets = flatten_lists(
                words.joined(get_worker_cache().encode(words.distinct))
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            yield _build_shard_row(
                batch, part_start, ids, offsets[1:] + np.arange(1, len(offsets))
            )
            part_start += len(ids)

    sorted_docs = (
        with_document_key(docs)
        .orderBy(DOCUMENT_KEY)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    sorted_docs.mapInArrow(build_shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(path, compression="zstd")
    return TokenShards(docs.sparkSession, path)


class Shard(NamedTuple):
    """A shard loaded into a task's memory. ``start`` is the total token count of all preceding shards."""

    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    def symbols(self, token_ids: Sequence[int]) -> list[int]:
        """Return the alphabet indices of the ``token_ids`` that occur in this shard."""
        return np.flatnonzero(np.isin(self.alphabet, token_ids)).tolist()


class TokenShards:
    """Query interface for a directory of shards. Positions are zero-based over the whole stream, including EOS ids."""

    def __init__(self, spark: SparkSession, path: str):
        shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
        # There is one part per write task, which bounds the size of the unpartitioned window and the broadcast.
        part_totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        part_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
        with_offsets = shards.join(
            F.broadcast(part_totals.select("part", part_offset.alias("before"))), "part"
        )
        self._shards = with_offsets.withColumn(
            "start", F.col("before") + F.col("part_start")
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position and token ``ids``.

        If ``packed`` is true, ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
        """

        def read_documents(shard: Shard) -> Iterator[list]:
            ids = shard.alphabet.astype("<i4").take(shard.matrix.unpack())
            offsets = shard.doc_offsets
            doc_tokens = (
                binary_array(ids.view(np.uint8), ids.itemsize * offsets)
                if packed
                else list_array(ids, offsets)
            )
            yield [shard.doc_ids, shard.start + offsets[:-1], doc_tokens]

        return _map_shards(
            self._shards,
            read_documents,
            f"doc_id LONG, start LONG, ids {'BINARY' if packed else 'ARRAY<INT>'}",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-range ``position``, reading bit planes only from the matching shards."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def read_tokens(shard: Shard) -> Iterator[list]:
            shard_positions = unique_positions[
                slice(
                    *np.searchsorted(
                        unique_positions, [shard.start, shard.start + shard.matrix.size]
                    )
                )
            ]
            yield [
                shard_positions,
                shard.alphabet[shard.matrix.access(shard_positions - shard.start)],
            ]

        return _map_shards(
            self._covering(unique_positions), read_tokens, "position LONG, token_id INT"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, omitting ids that never occur."""

        def count_tokens(shard: Shard) -> Iterator[list]:
            symbols = shard.symbols(token_ids)
            yield [
                shard.alphabet[symbols],
                np.array([shard.matrix.count(symbol) for symbol in symbols], np.int64),
            ]

        shard_counts = _map_shards(
            self._holding(token_ids), count_tokens, "token_id INT, occurrences LONG"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each occurrence of a ``token_id`` with its ``position``, ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: Shard) -> Iterator[list]:
            for symbol in shard.symbols(token_ids):
                positions = shard.matrix.occurrences(symbol)
                doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
                token_id = np.full(len(positions), shard.alphabet[symbol])
                yield [
                    token_id,
                    shard.start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.doc_offsets[doc_indices],
                ]

        return _map_shards(
            self._holding(token_ids),
            find_occurrences,
            "token_id INT, position LONG, doc_id LONG, offset LONG",
        )

    def _covering(self, positions: np.ndarray) -> DataFrame:
        """Select the shards containing ``positions`` (at most one each), with a filter that Parquet can push down."""
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        contains_position = F.exists(
            F.lit(positions), lambda position: (position >= start) & (position < end)
        )
        shard_keys = (
            self._shards.filter(contains_position)
            .select("part", "part_start")
            .collect()
        )
        part_filter, start_filter = (
            F.col(name).isin([key[name] for key in shard_keys])
            for name in ("part", "part_start")
        )
        return self._shards.filter(part_filter & start_filter)

    def _holding(self, token_ids: Sequence[int]) -> DataFrame:
        return self._shards.filter(
            F.arrays_overlap("alphabet", F.lit(list(token_ids)).cast("array<int>"))
        )


def _build_shard_row(
    batch: pa.RecordBatch, part_start: int, ids: np.ndarray, doc_ends: np.ndarray
) -> pa.RecordBatch:
    counts = np.bincount(ids)
    ids_by_frequency = np.argsort(-counts, kind="stable").astype(np.int32)
    id_to_symbol = np.argsort(ids_by_frequency).astype(np.min_scalar_type(len(counts)))
    array_columns = {
        "doc_ids": batch["doc_id"],
        "doc_ends": doc_ends,
        "alphabet": ids_by_frequency[: np.count_nonzero(counts)],
        "planes": pa.array(WaveletMatrix.pack(id_to_symbol[ids]), pa.binary()),
    }
    scalar_columns = {
        "part": batch["part"][:1],
        "part_start": [part_start],
        "n_tokens": [len(ids)],
    }
    return pa.record_batch(
        scalar_columns
        | {
            name: list_array(values, np.array([0, len(values)]))
            for name, values in array_columns.items()
        }
    )


def _map_shards(
    shards: DataFrame, func: Callable[[Shard], Iterator[list]], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard and return the columns it yields as a DataFrame with ``schema``."""
    column_names = [field.split()[0] for field in schema.split(",")]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            offsets = np.concatenate([[0], row["doc_ends"].values.to_numpy()])
            matrix = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())
            alphabet = row["alphabet"].values.to_numpy()
            shard = Shard(
                row["start"].as_py(), row["doc_ids"].values, offsets, alphabet, matrix
            )
            yield from (
                pa.record_batch(columns, column_names) for columns in func(shard)
            )

    return shards.select(
        "start", "n_tokens", "doc_ids", "doc_ends", "alphabet", "planes"
    ).mapInArrow(map_batches, schema)
