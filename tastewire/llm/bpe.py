"""BPE tokenization using a word lookup table: each distinct word is encoded once and joined back by position.

Word frequencies are heavily skewed, so the most frequent entries, up to a size limit, are broadcast and joined
map-side in the tasks that split the texts. Only occurrences of the remaining words are shuffled, and none of those
words can be a hot key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastewire.llm.batches import (
    split_by_weight,
    configure_arrow_batch_size,
    split_text_batches,
)
from tastewire.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, with_document_key
from tastewire.llm.tokenizer import (
    TOKEN_IDS_TYPE,
    encode_words,
    load_tokenizer,
    lookup_word_indices,
    split_words,
    token_pieces,
)
from tastewire.storage.scratch import materialize

FREQUENT_WORDS_MAX_BYTES = 24 << 20

_TEXT_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_ENTRY = 8


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    frequent_bytes: int = FREQUENT_WORDS_MAX_BYTES,
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each document, matching the tokenizer's output for the full text.

    No special tokens are added, but those already in the text are recognized. Null or empty text yields no tokens.
    Null and duplicate document ids are preserved, and other columns are ignored. ``frequent_bytes`` limits the
    broadcast portion of the word table and does not affect the result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    keyed_docs = with_document_key(docs).select(*DOCUMENT_KEY, "doc_id", "text")
    word_table = materialize(
        build_word_table(keyed_docs, load_tokenizer(tokenizer_path))
    )
    frequent_words_bc, rare_words = _split_by_frequency(word_table, frequent_bytes)

    rare_by_doc = (
        _find_rare_words(keyed_docs, frequent_words_bc)
        .join(rare_words, "word")
        .groupBy(DOCUMENT_KEY)
    )
    rare_by_doc = materialize(
        rare_by_doc.agg(F.collect_set(F.struct("position", "ids")).alias("rare"))
    )

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _decompress_texts(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": _assemble_token_ids(chunk, frequent_words_bc.value),
                }
            )

    compressed = keyed_docs.mapInArrow(
        _compress_texts, f"{DOCUMENT_KEY_SCHEMA}, doc_id LONG, text BINARY, size INT"
    )
    # Force a shuffle. Otherwise one task could both compress and assemble, doubling the Python workers per executor.
    joined = compressed.repartition(*DOCUMENT_KEY).join(
        rare_by_doc, DOCUMENT_KEY, "left"
    )
    return joined.mapInArrow(assemble_batches, "doc_id LONG, ids ARRAY<INT>")


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the texts, as bytes, with its ``occurrences`` count and token ``ids``."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
            words = split_words(chunk["text"])
            yield pa.record_batch(
                {"word": words.distinct, "occurrences": np.bincount(words.indices)}
            )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "ids", encode_words(tokenizer_bc.value, batch["word"])
            )

    counts = (
        docs.select("text")
        .dropna()
        .mapInArrow(count_words, "word BINARY, occurrences LONG")
    )
    counts = counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
    return counts.mapInArrow(
        encode_batches, "word BINARY, occurrences LONG, ids ARRAY<INT>"
    )


def build_piece_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Map every token ``id`` from 0 to the maximum to its ``piece``: the token's bytes, or null if unassigned."""
    pieces = token_pieces(tokenizer)
    ids = range(max(pieces) + 1)
    return spark.createDataFrame(
        pa.table({"id": ids, "piece": pa.array(map(pieces.get, ids), pa.binary())})
    )


def decode_ids(
    encoded: DataFrame,
    tokenizer_path: str | None = None,
    added_tokens: Sequence[str] = (),
) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    As in the tokenizers library, special tokens are kept as text, unknown ids are skipped and invalid UTF-8 becomes
    U+FFFD. A null or empty list yields an empty string. ``added_tokens`` are assigned ids after the base vocabulary.
    """
    pieces = build_piece_table(
        encoded.sparkSession, load_tokenizer(tokenizer_path, added_tokens)
    )
    return concat_token_pieces(encoded, pieces, "text").withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def concat_token_pieces(
    encoded: DataFrame, pieces: DataFrame, output_col: str
) -> DataFrame:
    """Look up ``ids`` in a :func:`build_piece_table` result and concatenate the bytes into ``output_col``.

    The table is only as large as the vocabulary, so it is sent to every task as an array sorted by id and indexed
    directly. Exploding tokens into rows would require shuffling all of them to reassemble the texts.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("id", F.col("piece").cast("string").alias("piece")))
    )["piece"]
    # The generator stops Spark from collapsing this into an earlier projection, which would copy the table to every row.
    with_lookup = encoded.withColumn(output_col, F.explode(F.lit([0]))).withColumn(
        output_col, pieces.agg(sorted_pieces).scalar()
    )
    concatenated = F.array_join(
        F.transform("ids", lambda token: F.get(output_col, token)), ""
    )
    return with_lookup.withColumn(
        output_col, F.coalesce(concatenated, F.lit("")).cast("binary")
    )


def _split_by_frequency(
    word_table: DataFrame, frequent_bytes: int
) -> tuple[Broadcast, DataFrame]:
    """Return a broadcast of the entries with the most occurrences per byte, up to ``frequent_bytes``, and the rest."""
    entry_bytes = F.length("word") + 4 * F.size("ids") + _BYTES_PER_ENTRY
    bucket = F.floor(4 * F.log2(F.col("occurrences") / entry_bytes))
    is_frequent, total_bytes = F.lit(False), 0
    for min_bucket, bucket_bytes in sorted(
        word_table.groupBy(bucket).agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        total_bytes += bucket_bytes
        if total_bytes <= frequent_bytes:
            is_frequent = bucket >= min_bucket
    collected = word_table.filter(is_frequent).select("word", "ids").toArrow()
    frequent_words = pa.record_batch(
        {
            "word": collected["word"].combine_chunks(),
            "ids": collected["ids"].combine_chunks().cast(TOKEN_IDS_TYPE),
        }
    )
    return word_table.sparkSession.sparkContext.broadcast(
        frequent_words
    ), word_table.filter(~is_frequent).select("word", "ids")


def _find_rare_words(docs: DataFrame, frequent_words_bc: Broadcast) -> DataFrame:
    """Return each document's words that are not in ``frequent_words_bc``, with the first ``position`` of each."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
            words = split_words(chunk["text"])
            is_rare = (
                lookup_word_indices(words.distinct, frequent_words_bc.value["word"]) < 0
            )
            positions = np.flatnonzero(is_rare[words.indices])
            doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
            _, first_occurrences = np.unique(
                doc_indices * len(is_rare) + words.indices[positions], return_index=True
            )
            positions = positions[first_occurrences]
            doc_indices = doc_indices[first_occurrences]
            result = chunk.select(DOCUMENT_KEY).take(doc_indices)
            result = result.append_column(
                "position", pa.array(positions - words.offsets[doc_indices], pa.int32())
            )
            yield result.append_column(
                "word", words.distinct.take(words.indices[positions])
            )

    return docs.mapInArrow(
        extract_rare_words, f"{DOCUMENT_KEY_SCHEMA}, position INT, word BINARY"
    )


def _assemble_token_ids(
    batch: pa.RecordBatch, frequent_words: pa.RecordBatch
) -> pa.Array:
    words = split_words(batch["text"])
    entries = lookup_word_indices(words.distinct, frequent_words["word"])
    frequent_indices = np.flatnonzero(entries >= 0)
    rare_words = batch["rare"].flatten()
    ids = pa.concat_arrays(
        [
            frequent_words["ids"].take(entries[frequent_indices]),
            rare_words.field("ids").cast(TOKEN_IDS_TYPE),
        ]
    )
    doc_starts = np.repeat(
        words.offsets[:-1], batch["rare"].value_lengths().fill_null(0).to_numpy()
    )
    entries[
        np.concatenate(
            [
                frequent_indices,
                words.indices[doc_starts + rare_words.field("position").to_numpy()],
            ]
        )
    ] = np.arange(len(ids))
    return words.joined(ids.take(entries))


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts with Zstandard before their only shuffle. The shuffle codec would leave them 50% larger."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for chunk in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        compressed = pa.array(
            [compress(text.as_buffer()) for text in chunk["text"]], pa.binary()
        )
        sizes = pc.binary_length(chunk["text"]).cast(pa.int32())
        yield chunk.drop_columns("text").append_column(
            "text", compressed
        ).append_column("size", sizes)


def _decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for rows in split_by_weight(batch["size"].to_numpy(), _TEXT_BYTES_PER_BATCH):
            texts = pa.array(
                [decompress(text.as_buffer()) for text in batch["text"][rows]],
                pa.binary(),
            )
            yield batch[rows].drop_columns("text").append_column("text", texts)
