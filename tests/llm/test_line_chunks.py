from pyspark.sql import functions as F

from tastewire.llm.line_chunks import (
    ChunkingConfig,
    find_repeated_chunks,
    remove_repeated_chunks,
)
from tastewire.llm.queries import repeated_line_chunks
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    load_documents,
    add_conflicting_columns,
)


def collect_chunks(spark, texts):
    chunks_df = documents(spark, enumerate(texts)).select(
        "doc_id", ChunkingConfig().chunks(F.col("text")).alias("chunks")
    )
    return [row[1] for row in collect_rows(chunks_df)]


def collect_deduplicated_texts(spark, texts):
    return [
        row[-1]
        for row in collect_rows(
            find_repeated_chunks(documents(spark, enumerate(texts)))
        )
    ]


def count_nonblank_lines(chunk):
    return sum(bool(line.strip()) for line in chunk.encode().split(b"\n"))


def test_chunking_is_lossless_and_produces_multiline_chunks(spark):
    generator = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\n\na\n\n\nb\n",
        *(generator.text(n_lines) for n_lines in (2, 3, 4, 5, 3000)),
    ]
    chunked = collect_chunks(spark, texts)
    assert ["\n".join(chunks) for chunks in chunked] == texts
    assert (
        min(count_nonblank_lines(chunk) for chunks in chunked[-5:] for chunk in chunks)
        == 2
    )
    assert 4 < 3000 / len(chunked[-1]) < 5


def test_chunk_boundaries_are_shift_invariant(spark):
    generator = TextGenerator()
    passage = generator.text(60)
    padded_texts = [
        f"{generator.text(n_lines)}\n{passage}\n{generator.text(n_lines)}"
        for n_lines in range(1, 9)
    ]
    baseline, *shifted = collect_chunks(spark, [passage, *padded_texts])
    assert all(set(baseline[2:-2]) <= set(chunks) for chunks in shifted)


def test_removes_only_later_occurrences_of_a_passage(spark):
    generator = TextGenerator()
    passage = generator.text(60)
    shared_line = generator.sentence()
    unique_texts = [generator.text(size) for size in (3, 4, 7)]
    texts = [
        f"{unique_texts[0]}\n{passage}",
        f"{unique_texts[1]}\n{passage}\n{shared_line}",
        f"{shared_line}\n{unique_texts[2]}",
        shared_line,
        shared_line,
    ]
    deduplicated = [
        row[-1]
        for row in collect_rows(
            find_repeated_chunks(documents(spark, enumerate(texts)))
        )
    ]
    assert [deduplicated[0], *deduplicated[2:]] == [texts[0], *texts[2:]]
    assert (
        deduplicated[1].startswith(unique_texts[1])
        and deduplicated[1].endswith(shared_line)
        and count_nonblank_lines(deduplicated[1]) < 25
    )


def test_short_duplicate_passages_are_fully_removed_at_any_offset(spark):
    generator = TextGenerator()
    passages = [generator.text(n_lines) for n_lines in range(2, 9)]
    padded_passages = [
        (generator.text(offset), passage, generator.text(2))
        for passage in passages
        for offset in range(1, 9)
    ]
    deduplicated = collect_deduplicated_texts(
        spark, [*passages, *("\n".join(parts) for parts in padded_passages)]
    )
    assert deduplicated == [
        *passages,
        *(f"{prefix}\n{suffix}" for prefix, _, suffix in padded_passages),
    ]


def test_detects_duplicate_passages_surrounded_by_blank_lines(spark):
    texts = ["a\nb\n\nc", "d\na\nb\ne", "\n\na\nb\n", "a\n\nb", "\n\na", "\n\na"]
    actual = collect_rows(remove_repeated_chunks(documents(spark, enumerate(texts))))
    assert actual == [(0, texts[0]), (1, "d\ne"), *list(enumerate(texts))[3:]]


def test_chunk_size_is_bounded(spark):
    generator = TextGenerator()
    texts = [
        generator.text(3000),
        *("\n".join([generator.text(period)] * 40) for period in range(1, 13)),
    ]
    chunked = collect_chunks(spark, texts)
    assert ["\n".join(chunks) for chunks in chunked] == texts
    assert {
        count_nonblank_lines(chunk) for chunks in chunked for chunk in chunks
    } == set(range(2, 10))


def test_periodic_text_is_deduplicated_to_first_occurrence(spark):
    generator = TextGenerator()
    blocks = [generator.text(period) for period in (1, 2, 3) for _ in range(9)]
    docs_df = documents(spark, enumerate("\n".join([block] * 181) for block in blocks))
    for block, (_, n_chunks, removed, _, deduplicated) in zip(
        blocks, collect_rows(find_repeated_chunks(docs_df)), strict=True
    ):
        # Up to two chunks precede the first of the identical chunks, and the last chunk holds the remainder.
        assert n_chunks >= 90 and set(range(3, n_chunks - 1)) <= set(removed)
        assert deduplicated == (block if "\n" in block else f"{block}\n{block}")


def test_handles_edge_case_rows(spark):
    text = TextGenerator().text(30)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (20, "same id"),
        (21, None),
        (22, ""),
    ]
    docs_df = documents(
        spark,
        [*retained_rows, (None, text), *((doc_id, text) for doc_id in range(30, 400))],
    )
    deduplicated_df = remove_repeated_chunks(add_conflicting_columns(docs_df))
    assert collect_rows(deduplicated_df) == collect_rows(
        add_conflicting_columns(documents(spark, retained_rows))
    )
    assert collect_rows(find_repeated_chunks(documents(spark, []))) == []


def test_query_matches_single_pass_chunk_and_line_pair_deduplication(spark, small):
    rows = load_documents(small)
    seen_chunks = set()
    seen_pairs = {}
    expected = []
    for (doc_id, text), chunks in zip(
        rows, collect_chunks(spark, [text for _, text in rows])
    ):
        lines, removed_indices, n_duplicate_chunks, start = (
            text.split("\n"),
            set(),
            0,
            0,
        )
        for chunk in chunks:
            end = start + chunk.count("\n") + 1
            if chunk in seen_chunks and count_nonblank_lines(chunk) >= 2:
                removed_indices.update(range(start, end))
                n_duplicate_chunks += 1
            seen_chunks.add(chunk)
            start = end
        nonblank_indices = [
            i for i, line in enumerate(lines) if count_nonblank_lines(line)
        ]
        for first, second, end in zip(
            nonblank_indices, nonblank_indices[1:], [*nonblank_indices[2:], len(lines)]
        ):
            pair_indices = set(range(0 if first == nonblank_indices[0] else first, end))
            original_doc_id, original_indices = seen_pairs.setdefault(
                tuple(lines[first : second + 1]), (doc_id, pair_indices)
            )
            removed_indices |= (
                pair_indices - original_indices
                if original_doc_id == doc_id
                else pair_indices
            )
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append(
            (
                doc_id,
                len(chunks),
                n_duplicate_chunks,
                len(removed_indices & {0, *nonblank_indices}),
                deduplicated,
            )
        )
    assert any(row[2] for row in expected) and any(
        row[3] and not row[2] for row in expected
    )
    assert collect_rows(repeated_line_chunks(spark, small)) == expected
