"""Sizes and digests of formatted conversations, used to reconcile an export with its source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewire.llm.chat import decode_conversations
from tastewire.storage.scratch import materialize

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def compute_conversation_digests(
    formatted: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute sizes and digests per conversation from its ids and loss mask, regardless of how it was split.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each value followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` code points selected by the mask. ``formatted_chars`` includes the markers.
    """

    def hash_if_unsplit(text: Column) -> Column:
        # Digests cannot be merged, so split conversations keep their text until the parts are hashed together.
        return F.when(F.isnull("part"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join("loss_texts", "")
    summaries = decode_conversations(formatted, tokenizer_path).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        hash_if_unsplit(F.array_join(lines, "")).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        hash_if_unsplit(loss_text).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    summaries = materialize(summaries)
    parts = (
        summaries.filter("part IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    merged = parts.mapInArrow(
        _digest_parts,
        summaries.select("conv_id", *_COUNT_COLUMNS, *_DIGEST_COLUMNS).schema,
    )
    return summaries.filter("part IS NULL").drop("part").unionByName(merged)


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally sum the counts and hash the text of each conversation's sorted parts, without buffering them."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conversation_parts in groupby(parts, itemgetter("conv_id")):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _DIGEST_COLUMNS
        }
        for part in conversation_parts:
            for name in _COUNT_COLUMNS:
                counts[name] += part[name]
            for name in _DIGEST_COLUMNS:
                digests[name].update(part[name].encode())
        summary = counts | {
            name: digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.RecordBatch.from_pylist([summary]).add_column(
            0, "conv_id", pa.array([conv_id], pa.int64())
        )
