from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tastewire.llm import near_duplicates
from tastewire.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tastewire.llm.queries import near_duplicate_groups
from tastewire.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tastewire.llm.signatures import MinHash
from tastewire.session import ROWS_PER_TASK_CONF
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    add_conflicting_columns,
)


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_near_duplicates(texts, width):
    shingles, groups = [build_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            min_group, max_group = sorted((groups[i], groups[j]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for overlap in (0, 100, 180):
        spans = range(200), range(200 - overlap, 400 - overlap)
        texts = [
            " ".join(f"{pair}-{word}" for word in span)
            for pair in range(200)
            for span in spans
        ]
        [signature_batch] = minhash.sign([pa.record_batch({"text": texts})])
        signatures = np.array(signature_batch["signature"].to_pylist())
        assert signatures.shape[1] * 64 == minhash.minima * bits
        estimates = minhash.estimate(signatures[::2], signatures[1::2])
        assert estimates.mean() == pytest.approx(overlap / (400 - overlap), abs=0.015)


@pytest.mark.parametrize("width, tile_nodes", [(2, 4), (5, 256)])
def test_groups_match_brute_force_near_similarity_threshold(spark, width, tile_nodes):
    generator = TextGenerator(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é a",
        "a b c d e",
        "a b c d e f",
        "a b c d e f g",
    ]
    for original in (generator.sentence(200) for _ in range(3)):
        texts += [
            generator.edited(original, generator.random.randrange(36 // width))
            for _ in range(40)
        ]
    edit_chain = [generator.sentence(200)]
    for _ in range(30):
        edit_chain.append(generator.edited(edit_chain[-1], 16 // width))
    texts += edit_chain
    generator.random.shuffle(texts)
    groups_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(width), tile_nodes
    )
    assert collect_rows(groups_df) == brute_force_near_duplicates(texts, width)


def test_single_edge_merges_two_large_groups(spark):
    words = [f"w{i}" for i in range(200)]
    shared = words[:160]
    left_only = words[160:180]
    right_only = words[180:]
    texts = [
        " ".join([*shared, *group_words, f"{group_words[0]}-{i}"])
        for group_words in (left_only, right_only)
        for i in range(25)
    ]
    texts += [" ".join(shared + left_only), " ".join(shared + right_only)]
    assert len({row[2] for row in brute_force_near_duplicates(texts[:-1], 1)}) == 2
    groups_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(1), tile_nodes=8
    )
    assert {row[2] for row in collect_rows(groups_df)} == {0}


def test_skewed_group_needs_few_comparisons_per_document(
    spark, tight_limits, monkeypatch
):
    assignment_dfs = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda df, *args: assignment_dfs.append(df) or original_links(df, *args),
    )
    spark.conf.set(ROWS_PER_TASK_CONF, 800)
    generator = TextGenerator()
    original = generator.sentence(300)
    texts = [original] * 300 + [generator.edited(original, 1) for _ in range(600)]
    assert {
        row[2]
        for row in collect_rows(
            find_near_duplicates(documents(spark, enumerate(texts)), tile_nodes=32)
        )
    } == {0}
    assert sum(df.count() for df in assignment_dfs) < 2 * 5 * 600


def test_handles_null_ids_and_duplicate_rows(spark):
    text = TextGenerator(1).text()
    other_text = TextGenerator(2).text()
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (7, text + " more"),
        (4, "own"),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    actual = collect_rows(find_near_duplicates(docs_df).drop("n_shingles"))
    assert actual[:6] == [
        *[(4, 4, True)] * 3,
        (7, 4, False),
        (8, 8, True),
        (9, 9, True),
    ]
    assert actual[6:] == [(None, 4, False), (None, None, True)]
    expected_df = add_conflicting_columns(documents(spark, [rows[1], *rows[4:]]))
    assert collect_rows(drop_near_duplicates(docs_df)) == collect_rows(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, small):
    assert_same_rows(
        near_duplicate_groups(spark, small), run_sql(NEAR_DUPLICATE_GROUPS, small)
    )
