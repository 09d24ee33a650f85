import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from tastewire.llm.queries import repeated_substrings
from tastewire.llm.substrings import (
    SubstringDedupConfig,
    find_repeated_substrings,
    remove_repeated_substrings,
)
from tastewire.llm.suffix_buckets import find_earliest_suffixes
from tests.compare import collect_rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    load_documents,
    add_conflicting_columns,
)


def brute_force_repeated_substrings(rows, min_length):
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@given(strategies.text("ab", min_size=1, max_size=200), strategies.integers(4, 20))
@hypothesis_settings(deadline=None, database=None)
def test_finds_earliest_suffix_for_each_prefix(text, depth):
    offsets = np.arange(len(text))
    actual = find_earliest_suffixes(
        np.frombuffer(text.encode(), np.uint8), offsets * 0, len(text) - offsets, depth
    )
    assert actual.tolist() == [
        i for i in range(len(text) - depth + 1) if text.index(text[i : i + depth]) == i
    ]


@pytest.mark.parametrize(
    "rule",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(100, 8, 2),
        SubstringDedupConfig(13, 8, 6),
        SubstringDedupConfig(16, 16),
    ],
)
def test_spans_match_brute_force(spark, rule):
    generator = TextGenerator()
    passage = generator.text(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage + passage,
        "é" * 49,
        "é" * 50,
        "é" * 50,
        "é" * 51,
    ]
    for _ in range(60):
        start = generator.random.randrange(len(passage))
        texts.append(
            generator.sentence()
            + passage[start : start + generator.random.randrange(80, 200)]
            + generator.sentence()
        )
    texts += ["".join(generator.random.choices("ab", k=300)) for _ in range(10)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        actual = collect_rows(
            find_repeated_substrings(documents(spark, enumerate(texts)), rule)
        )
    assert actual == brute_force_repeated_substrings(enumerate(texts), rule.length)


def test_repeat_requires_min_length_within_one_document(spark):
    text = "".join(TextGenerator().random.choices("abcdefghijklmnop", k=300))
    rows = [
        (1, text[:60]),
        (2, text[60:150]),
        (3, text),
        (4, text[:99]),
        (5, f"<{text[150:250]}>"),
    ]
    spans = collect_rows(
        find_repeated_substrings(documents(spark, rows).coalesce(1)).select(
            "doc_id", "spans"
        )
    )
    assert spans == [
        (1, []),
        (2, []),
        (3, []),
        (4, []),
        (5, [{"start": 1, "end": 101}]),
    ]


def test_handles_null_ids_duplicate_rows_and_split_multibyte_characters(spark):
    text = TextGenerator().text()
    rows = [
        (None, text),
        (4, text + "é"),
        (4, text + "é"),
        (5, f"before {text}è after"),
        (6, None),
    ]
    expected = [
        (None, ""),
        (4, text + "é"),
        (4, text + "é"),
        (5, "before  after"),
        (6, None),
    ]
    deduplicated_df = remove_repeated_substrings(
        add_conflicting_columns(documents(spark, rows))
    )
    assert collect_rows(deduplicated_df) == collect_rows(
        add_conflicting_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_repeated_substrings(documents(spark, []))) == []


def test_query_matches_brute_force(spark, tiny):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeated_substrings(
            load_documents(tiny), 100
        )
    ]
    assert collect_rows(repeated_substrings(spark, tiny)) == expected
