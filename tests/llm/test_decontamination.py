import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from tastewire.llm.benchmark_index import BenchmarkIndex, ContaminationRule
from tastewire.llm.cgk import min_substring_edit_distance
from tastewire.llm.decontamination import drop_contaminated, find_contamination
from tastewire.llm.queries import benchmark_leaks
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

SYMBOL_LISTS = strategies.lists(strategies.integers(1, 3), min_size=1, max_size=12)


def brute_force_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_symbol in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (symbol != text_symbol),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


@given(SYMBOL_LISTS, SYMBOL_LISTS)
@hypothesis_settings(deadline=None, database=None)
def test_edit_distance_matches_brute_force(pattern, text):
    assert min_substring_edit_distance(np.array(pattern), np.array([text])) == [
        brute_force_edit_distance(pattern, text)
    ]


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(max_edit_share=0.2, target_recall=0.9)],
)
def test_search_meets_target_recall_at_max_edit_distance(rule):
    generator = TextGenerator()
    items = [
        " ".join(
            generator.words(generator.random.choice([10, 14, 20, 33, 50, 90, 250]))
        )
        for _ in range(600)
    ]
    edited = [
        generator.edited(item, int(len(item.split()) * rule.max_edit_share))
        for item in items
    ]
    texts = [
        " ".join([*generator.words(15), edited_item, *generator.words(15)])
        for edited_item in edited
    ]
    index = BenchmarkIndex(items, rule)
    matches = list(index.search(texts))
    assert all(text_idx == item_idx for text_idx, item_idx, _ in matches)
    assert len(matches) >= rule.target_recall * len(items)
    assert all(
        edits == brute_force_edit_distance(items[i].split(), texts[i].split())
        for _, i, edits in matches[:100]
    )
    assert sorted(index.search(items)) == [(i, i, 0) for i in range(len(items))]


def test_search_normalizes_text_and_enforces_edit_and_length_limits():
    words = [f"word{i}" for i in range(20)]
    item = " ".join(words)
    chinese = "这是一个编造的测试句子"
    texts = [
        "“" + ",\n".join(words).upper() + "”",
        item.replace("word7 ", ""),
        item.replace("word3 ", "")
        .replace("word9", "other")
        .replace("word15", "more word15"),
        " ".join(words[:10]),
        " ".join(words[10:]),
        f"前面，{chinese}。后面",
        "too short an item",
    ]
    matches = BenchmarkIndex(
        [item, chinese, "too short an item", ""], ContaminationRule()
    ).search(texts)
    assert sorted(matches) == [(0, 0, 0), (1, 0, 1), (5, 1, 0)]


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_handles_edge_case_documents_and_items_across_block_sizes(spark, block_bytes):
    generator = TextGenerator()
    first, second, third = (generator.sentence(20) for _ in range(3))
    items_df = documents(
        spark,
        [(2, first), (1, first), (None, second), (3, third), (4, None), (5, "")],
        "item_id",
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (20, generator.text()), (None, "no id")]
    contaminated_rows = [
        (20, f"{generator.text(3000)} {first} {third}"),
        (21, second),
        (21, second),
        (None, first),
    ]
    docs_df = add_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    leaks_df = find_contamination(
        docs_df, add_conflicting_columns(items_df), block_bytes=block_bytes
    ).select("doc_id", "leaks.item_id")
    actual = collect_rows(leaks_df)
    assert len(actual) == len(clean_rows + contaminated_rows)
    assert [row for row in actual if row[1]] == [
        (20, [1, 3]),
        (21, [None]),
        (21, [None]),
        (None, [1]),
    ]
    decontaminated_df = drop_contaminated(docs_df, items_df, block_bytes=block_bytes)
    assert collect_rows(decontaminated_df) == collect_rows(
        add_conflicting_columns(documents(spark, clean_rows))
    )


def test_empty_tables(spark):
    rows = [(1, TextGenerator().text())]
    assert (
        collect_rows(
            find_contamination(documents(spark, []), documents(spark, rows, "item_id"))
        )
        == []
    )
    assert collect_rows(
        find_contamination(documents(spark, rows), documents(spark, [], "item_id"))
    ) == [(1, [])]


def test_query_finds_all_verbatim_matches_with_few_extra_matches(spark, small):
    items = [
        text.casefold()
        for text in pq.read_table(table_path(small, "benchmark"))["text"].to_pylist()
    ]
    verbatim_ids = {
        doc_id
        for doc_id, text in load_documents(small)
        if any(item in text.casefold() for item in items)
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(benchmark_leaks(spark, small)).items()
        if row["contaminated"]
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(verbatim_ids)
