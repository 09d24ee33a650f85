import pytest

import corpus_pipeline
from tastewire.storage.scratch import materialize
from tastewire.storage.tables import table_path
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    add_conflicting_columns,
)

BENCHMARK_ITEM = TextGenerator(99).sentence(30)


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(0, BENCHMARK_ITEM)], "item_id").write.parquet(
        table_path(tmp_path, "benchmark")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, tokenizer, folder):
    generator = TextGenerator()
    clean_text = generator.text(12)
    single_line = generator.sentence(300)
    body_text = generator.text()
    texts = [
        clean_text,
        single_line,
        "Home | News | About\n" + body_text,
        " | ".join(generator.words(60)),
        clean_text,
        generator.edited(single_line, 2),
        f"{generator.text()} {BENCHMARK_ITEM}",
    ]
    docs_df = documents(spark, enumerate(texts))
    docs_df.write.parquet(table_path(folder, "documents"))
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == ["doc_id", "text"]
        remaining_ids_by_stage.append([doc_id for doc_id, _ in collect_rows(docs_df)])
    assert remaining_ids_by_stage == [
        [0, 1, 2, 4, 5, 6],
        [0, 1, 2, 5, 6],
        [0, 1, 2, 6],
        [0, 1, 2],
    ]
    expected = [
        (doc_id, tokenizer.encode(text).ids, text)
        for doc_id, text in enumerate([clean_text, single_line, body_text])
    ]
    assert collect_rows(corpus_pipeline.run(spark, folder).drop("n_tokens")) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    text = TextGenerator().text()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, TextGenerator(1).text()),
        (20, text),
        (20, text),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    result_df = stage(spark, docs_df, folder)
    assert len(collect_rows(result_df)) == {
        "quality_rules": 3,
        "near_dedup": len(rows) - 1,
    }.get(name, len(rows))
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
    assert collect_rows(stage(spark, documents(spark, []), folder)) == []
