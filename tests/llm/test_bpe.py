import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from tastewire.llm.bpe import decode_ids, encode_documents, build_word_table
from tastewire.llm.queries import bpe_round_trip
from tastewire.llm.tokenizer import encode_words, load_tokenizer, split_words
from tests.compare import get_final_plan, collect_rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    load_documents,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,!?'aZé1\x1c\x85\xa0᠎ ​　漢😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
]


@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
        | strategies.text()
    )
)
@hypothesis_settings(max_examples=400, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert words.joined(encode_words(tokenizer, words.distinct)).to_pylist() == expected


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    table = build_word_table(
        documents(spark, [(1, "to be, to be"), (2, "to be"), (3, None)]),
        load_tokenizer(),
    )
    counts = {" be": 3, " to": 1, ",": 1, "to": 2}
    assert collect_rows(table) == [
        (word.encode(), count, tokenizer.encode(word).ids)
        for word, count in counts.items()
    ]


@pytest.mark.parametrize("frequent_bytes", [0, 2000, 1 << 24])
def test_edge_case_encoding_matches_reference_for_each_join_strategy(
    spark, tokenizer, frequent_bytes
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, TextGenerator().text(4000)]),
        (3, "one"),
        (3, "same id"),
        (None, "no id"),
        (None, None),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        encoded = encode_documents(
            add_conflicting_columns(documents(spark, rows)),
            frequent_bytes=frequent_bytes,
        )
        actual = collect_rows(decode_ids(encoded))
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer):
    rng = TextGenerator().random
    single_byte_ids = [[rng.randrange(256) for _ in range(30)] for _ in range(40)]
    id_lists = [[], [50256], [60000, 64], *single_byte_ids, [*range(50257)] * 6]
    table = pa.table(
        {
            "text": ["old"] * (len(id_lists) + 1),
            "position": range(len(id_lists) + 1),
            "ids": [*id_lists, None],
        }
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    decoded = decode_ids(spark.createDataFrame(table).coalesce(1))
    assert collect_rows(decoded.select("position", "text")) == list(
        enumerate([*expected, ""])
    )


def test_decoding_does_not_copy_vocabulary_per_row(spark):
    plan = get_final_plan(
        decode_ids(spark.range(9).selectExpr("array(int(id)) AS ids"))
    )
    assert "lambdafunction(Subquery" in plan


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(decode_ids(encode_documents(documents(spark, [])))) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_query_digests_match_reference(spark, tokenizer, tiny):
    expected = []
    for doc_id, text in load_documents(tiny):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_rows(bpe_round_trip(spark, tiny)) == expected
