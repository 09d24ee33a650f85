"""Chat formatting with loss masks aligned by byte offset.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three markers are special tokens, so no token
crosses a text boundary. Text is escaped to prevent marker injection: every sequence of ``<``, zero or more
backslashes and ``|`` gets one extra backslash, which is removed on decoding.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewire.functions.once import with_columns_evaluated_once
from tastewire.llm.batches import (
    expand_ranges,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    split_text_batches,
)
from tastewire.llm.bpe import decode_ids
from tastewire.llm.tokenizer import WordCache, load_tokenizer, split_words, token_pieces
from tastewire.operators.frames import join_summary

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
PART_BYTES = 4 << 20

_TEXT_BYTES_PER_BATCH = 4 << 20
_FORMATTED_SCHEMA = (
    "conv_id LONG, part LONG, formatted STRING, ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>, "
    "spans ARRAY<STRUCT<start INT, end INT>>"
)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format and tokenize ``turns`` (``conv_id``, ``turn`` number, ``role``, ``text``) into one row per conversation.

    The ``formatted`` conversation is encoded once into ``ids``. ``spans`` holds the token range of each turn's text.
    ``loss_mask`` is true within the spans of ``trained_roles``, and on their end markers if ``train_on_end`` is set.

    To avoid collecting it in a single task, a conversation larger than ``part_bytes`` is split into equal ranges of
    turn numbers, one row each, with an increasing ``part``. Concatenating the parts gives the full text, ids and mask.
    ``part`` is null for all other conversations. Rows with the same turn number always go to the same part.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_path, MARKERS)
    pieces = token_pieces(tokenizer)
    piece_lengths = np.array(
        [len(pieces.get(token, b"")) for token in range(max(pieces) + 1)], np.int32
    )
    get_worker_cache = WordCache.per_worker(turns.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
            words = split_words(chunk["text"])
            ids = words.joined(get_worker_cache().encode(words.distinct))
            mask_and_spans = _build_loss_mask_and_spans(
                chunk["turns"], ids, piece_lengths, train_on_end
            )
            key_columns = {name: chunk[name] for name in ("conv_id", "part")}
            yield pa.record_batch(
                {
                    **key_columns,
                    "formatted": chunk["text"],
                    "ids": ids,
                    **mask_and_spans,
                }
            )

    return _render_conversations(
        _assign_parts(turns, part_bytes), trained_roles
    ).mapInArrow(encode_batches, _FORMATTED_SCHEMA)


def decode_conversations(
    formatted: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode the ``ids`` and ``loss_mask`` from :func:`format_conversations` to show what a trainer would receive.

    ``formatted`` is the decoded conversation, ``turns`` holds its roles and texts, and ``loss_texts`` holds the spans
    where the loss mask is true. The last two are unescaped.
    """
    separator_id = load_tokenizer(tokenizer_path, MARKERS).token_to_id(SEPARATOR)

    def with_decoded_text(df: DataFrame, output_col: str) -> DataFrame:
        return with_columns_evaluated_once(
            decode_ids(df, tokenizer_path, MARKERS), **{output_col: F.col("text")}
        )

    def split_on_marker(text: str, marker: str) -> Column:
        return F.array_remove(F.split(text, rf"\Q{marker}\E"), "")

    def apply_loss_mask(token: Column, position: Column) -> Column:
        return F.when(F.get("loss_mask", position), token).when(
            F.get("loss_mask", position - 1), separator_id
        )

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, SEPARATOR, 1)
        text = F.substring_index(turn, SEPARATOR, -1)
        return F.struct(
            unescape(F.substring_index(role, START, -1)).alias("role"),
            unescape(text).alias("text"),
        )

    decoded = with_decoded_text(
        formatted.select("conv_id", "part", "ids", "loss_mask"), "formatted"
    )
    return with_decoded_text(
        decoded.withColumn("ids", F.transform("ids", apply_loss_mask)), "loss"
    ).select(
        "conv_id",
        "part",
        "formatted",
        F.transform(split_on_marker("formatted", END), parse_turn).alias("turns"),
        F.transform(split_on_marker("loss", SEPARATOR), unescape).alias("loss_texts"),
    )


def escape_special_tokens(text: Column) -> Column:
    """Escape ``<|`` so that ``text`` cannot contain a chat marker or any other special token of that form."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign a ``part`` to each turn and replace null roles and texts with empty strings."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key")
    keyed_turns = turns.select(join_key, "turn", role, text)
    turn_number = F.col("turn").cast("double")
    total_bytes = F.sum(
        F.octet_length("role") + F.octet_length("text") + len("".join(MARKERS))
    )
    conversation_stats = keyed_turns.groupBy("key").agg(
        F.ceil(total_bytes / part_bytes).alias("parts"),
        F.min(turn_number).alias("first"),
        (F.max(turn_number) + 1).alias("end"),
    )
    part = F.coalesce(
        F.width_bucket(turn_number, "first", "end", "parts"), F.col("parts") + 1
    )
    with_stats = join_summary(
        keyed_turns, conversation_stats.filter("parts > 1"), "key", "left"
    )
    return with_stats.select("key.conv_id", part.alias("part"), "turn", "role", "text")


def _render_conversations(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    """Render each conversation or part as ``text``, with each turn's header and body byte lengths in ``turns``."""
    role, text = (F.make_valid_utf8(name).alias(name) for name in ("role", "text"))
    sortable_turn = F.struct(F.isnull("turn").alias("is_last"), "turn", role, text)

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(START), escape_special_tokens(turn["role"]), F.lit(SEPARATOR)
        )
        is_trained = turn["role"].isin(*trained_roles)
        return F.struct(
            header.alias("header"),
            escape_special_tokens(turn["text"]).alias("body"),
            is_trained.alias("is_trained"),
        )

    def get_byte_lengths(turn: Column) -> Column:
        lengths = (
            F.octet_length(turn[field]).alias(field) for field in ("header", "body")
        )
        return F.struct(*lengths, turn["is_trained"].alias("is_trained"))

    conversations = turns.groupBy("conv_id", "part")
    conversations = conversations.agg(
        F.transform(F.sort_array(F.collect_list(sortable_turn)), render_turn).alias(
            "turns"
        )
    )
    full_text = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn["header"], turn["body"], F.lit(END))
        ),
        "",
    )
    return conversations.select(
        "conv_id",
        "part",
        full_text.alias("text"),
        F.transform("turns", get_byte_lengths).alias("turns"),
    )


def _build_loss_mask_and_spans(
    turns: pa.Array, ids: pa.Array, piece_lengths: np.ndarray, train_on_end: bool
) -> dict[str, pa.Array]:
    """Compute ``loss_mask`` and ``spans`` for a batch of conversations from batch-wide byte and token offsets."""
    tokens, row_offsets = flatten_lists(ids)
    token_offsets = lengths_to_offsets(piece_lengths[tokens])
    header_lengths, body_lengths, is_trained = (
        field.to_numpy(False) for field in turns.flatten().flatten()
    )
    body_ends = np.cumsum(header_lengths + body_lengths + len(END)) - len(END)
    # A token overlaps a body if it ends after the body starts and starts before the body ends.
    starts = np.searchsorted(token_offsets[1:], body_ends - body_lengths, "right")
    ends = np.searchsorted(token_offsets[:-1], body_ends, "left")
    mask = np.zeros(len(tokens), bool)
    mask[
        expand_ranges(starts[is_trained], (ends - starts)[is_trained] + train_on_end)
    ] = True

    turn_counts = turns.value_lengths().to_numpy()
    bounds = [
        (bound - np.repeat(row_offsets[:-1], turn_counts)).astype(np.int32)
        for bound in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return {
        "loss_mask": list_array(mask, row_offsets),
        "spans": list_array(spans, lengths_to_offsets(turn_counts)),
    }
