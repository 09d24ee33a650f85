"""Byte-level BPE tokenization, with word splitting that leaves the resulting tokens unchanged."""

import json
import os
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tastewire.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Non-ASCII code points that count as whitespace in any Unicode version.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WORDS_PER_CALL = 10_000


class Words(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, each occurrence's index into them, and per-text ``offsets``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def joined(self, token_ids: pa.Array) -> pa.Array:
        """Assemble each text's token ids from the ``token_ids`` of each distinct word."""
        ordered_ids = token_ids.take(self.indices)
        return list_array(
            ordered_ids.flatten(), ordered_ids.offsets.to_numpy()[self.offsets]
        )


def load_tokenizer(
    path: str | None = None, special_tokens: Sequence[str] = ()
) -> Tokenizer:
    """Load a tokenizer from ``path``, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Truncation and padding are disabled. Raises ``ValueError`` if :func:`split_words` could change its output.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(special_tokens))
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_byte_level
        or config["normalizer"]
        or model["type"] != "BPE"
        or model["dropout"]
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, a prefix space or dropout is supported"
        )
    contents = [token["content"] for token in added_tokens]
    are_ascii_words = "".join(contents).isascii() and len(
        split_words(pa.array(contents, pa.string())).indices
    ) == len(added_tokens)
    if not are_ascii_words or any(
        token["lstrip"] or token["rstrip"] for token in added_tokens
    ):
        raise ValueError(
            "an added token must be a single ASCII word and strip no white space"
        )
    return tokenizer


def token_pieces(tokenizer: Tokenizer) -> dict[int, bytes]:
    """Map each token id to the bytes it represents."""
    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    return {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token, token_id in tokenizer.get_vocab().items()
    }


def split_words(texts: pa.Array) -> Words:
    """Split texts where ASCII whitespace begins, and between an ASCII letter and one of ``.,;:!?``.

    The byte-level regex always splits at these positions too and has no lookbehind, so words can be encoded
    independently. Finer splits, which depend on Unicode tables, are left to the tokenizer.
    """
    data, text_offsets = flatten_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_space_start = ((next_bytes == 0x20) | (next_bytes - np.uint8(0x09) < 5)) & (
        prev_bytes > 0x20
    )
    is_punctuation = np.logical_or.reduce([next_bytes == byte for byte in b".,;:!?"])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space_start | (
        is_punctuation & ((prev_bytes | 0x20) - np.uint8(0x61) < 26)
    )
    after_non_ascii = np.flatnonzero(is_space_start & (prev_bytes >= 0x80)) + 1
    for width in (2, 3):
        trailing_bytes = sum(
            data.take(after_non_ascii - 1 - i, mode="clip").astype(np.int32) << 8 * i
            for i in range(width)
        )
        is_boundary[
            after_non_ascii[
                np.isin(
                    trailing_bytes,
                    [int.from_bytes(chr(space).encode()) for space in _UNICODE_SPACES],
                )
            ]
        ] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pc.dictionary_encode(binary_array(data, word_offsets))
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word."""
    encoded = [pa.array([], TOKEN_IDS_TYPE)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = [
            word.decode(errors="replace")
            for word in words[start : start + _WORDS_PER_CALL].to_numpy(False)
        ]
        [encoding] = tokenizer.encode_batch_fast(
            [chunk], is_pretokenized=True, add_special_tokens=False
        )
        # Tokens have one character per byte, so their lengths give the word boundaries faster than the library does.
        unique_ids, inverse = np.unique(
            np.array(encoding.ids, np.int32), return_inverse=True
        )
        token_lengths = np.array(
            [len(tokenizer.id_to_token(token_id)) for token_id in unique_ids.tolist()]
        )[inverse]
        offsets = np.searchsorted(
            lengths_to_offsets(token_lengths), flatten_bytes(pa.array(chunk))[1]
        )
        encoded.append(list_array(unique_ids[inverse], offsets))
    return pa.concat_arrays(encoded)


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing.

    Both arrays must hold distinct values. The hash table is built from ``words`` only.
    """
    matches = pc.index_in(vocabulary, words).fill_null(len(words)).to_numpy()
    indices = np.full(len(words) + 1, -1)
    indices[matches] = np.arange(len(matches))
    return indices[:-1]


class WordCache:
    """Word encoder with a size-limited cache. It keeps the first words seen, which include all the frequent ones."""

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = 32 << 20):
        self._tokenizer = tokenizer
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    @classmethod
    def per_worker(
        cls, spark: SparkSession, tokenizer: Tokenizer
    ) -> Callable[[], "WordCache"]:
        """Return a getter for the worker's cache, which lives as long as its copy of the broadcast tokenizer."""
        broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer})
        return lambda: broadcast.value.setdefault(
            "cache", cls(broadcast.value["tokenizer"])
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. ``words`` must be distinct."""
        indices = lookup_word_indices(words, self._words)
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, encode_words(self._tokenizer, new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(indices)
