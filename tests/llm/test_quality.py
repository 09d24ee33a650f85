import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tastewire.llm.quality import assess_quality, clean_documents, line_rejection_reason
from tastewire.llm.queries import quality_verdicts
from tastewire.storage.tables import table_path
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    load_documents,
    add_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic lines, most deliberately low quality, mapped to their expected rejection reasons.
LINE_CASES = {
    "A plain sentence, with 5% and a <tag> in it.": None,
    'She said: "It works!" and left': None,
    "这是一个句子。": None,
    "NASA and the EU met.": None,
    " ": None,
    "Home | News | About us | Contact.": "navigation",
    "Shop » Shoes » Boots": "navigation",
    "buy### now$$$ cheap%%% pills.": "symbols",
    "THIS IS THE BEST OFFER YOU WILL EVER SEE.": "shouting",
    "© 2024 Example. All Rights Reserved.": "boilerplate",
    "shoes boots sandals example.com cheap": "unpunctuated",
}


def compute_base_metrics(doc_id, text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_line_rules_return_expected_rejection_reasons(spark):
    reasons_df = documents(spark, enumerate(LINE_CASES)).select(
        "text", line_rejection_reason(F.col("text"))
    )
    assert dict(collect_rows(reasons_df)) == LINE_CASES


def test_base_metrics_for_edge_cases_and_threshold_boundaries(spark):
    words = [f"w{i}." for i in range(100)]
    boundary_cases = [
        words[:19],
        words[:20],
        words[:85] + words[:15],
        words[:84] + words[:15],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n \n \na\r\na",
        TextGenerator().text(8000),
        *map(" ".join, boundary_cases),
    ]
    actual = collect_rows(
        assess_quality(documents(spark, enumerate(texts))).select(BASE_COLUMNS)
    )
    assert actual == [
        compute_base_metrics(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-4:]] == [True, False, False, True]


def test_filters_lines_then_drops_heavily_filtered_documents(spark):
    text = TextGenerator().text()
    menu = "Home | News | About us | Contact"
    menus = "\n".join(f"{menu} {i} | Page {i}" for i in range(12))
    rows = [
        (1, f"{menu}\n{text}\n\n{menu}"),
        (2, f"{text}\n{menus}"),
        (3, None),
        (None, text),
        (4, text),
        (4, text),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    quality_df = assess_quality(docs_df).select("doc_id", "n_navigation_lines", "kept")
    assert collect_rows(quality_df)[:3] == [(1, 2, True), (2, 12, False), (3, 0, False)]
    assert collect_rows(clean_documents(docs_df)) == collect_rows(
        add_conflicting_columns(documents(spark, [(1, text + "\n"), *rows[3:]]))
    )
    assert collect_rows(clean_documents(documents(spark, []))) == []


def test_query_matches_brute_force_and_agrees_with_labels(spark, small):
    results_by_id = collect_by_id(quality_verdicts(spark, small))
    for doc_id, text in load_documents(small):
        assert tuple(
            results_by_id[doc_id][name] for name in BASE_COLUMNS
        ) == compute_base_metrics(doc_id, text)
    labels = pq.read_table(table_path(small, "labels")).to_pylist()
    labeled_results = [
        (results_by_id[label["doc_id"]], label["quality"]) for label in labels
    ]
    label_matches = [
        row["kept"] == bool(quality)
        for row, quality in labeled_results
        if not row["base_failed"]
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)
