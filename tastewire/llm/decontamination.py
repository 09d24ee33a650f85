"""Detect benchmark contamination: exact or near-exact matches of benchmark items in documents.

CGK hash tables generate candidate windows, which are verified by exact edit distance. The benchmark is split into
blocks by byte size. Each block's index is sent to every task and searched in one scan, so no document text is shuffled.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.llm.batches import split_text_batches
from tastewire.llm.benchmark_index import BenchmarkIndex, ContaminationRule
from tastewire.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    with_document_key,
    restore_columns,
)
from tastewire.operators.frames import union_all
from tastewire.storage.scratch import materialize

BLOCK_BYTES = 16 << 20

_TEXT_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_ITEM = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the benchmark items found in each row of ``docs``.

    ``leaks`` lists each match's ``item_id`` and word-level edit distance (``edits``), closest first.
    ``benchmark`` must have ``item_id`` and ``text`` columns. Items are deduplicated by text, keeping the smallest id.
    Null and empty texts never match on either side. Null or duplicate document ids do not affect matching.
    """
    keyed_df = with_document_key(docs)
    matches = _find_benchmark_matches(keyed_df, benchmark, rule, block_bytes).groupBy(
        DOCUMENT_KEY
    )
    matches = matches.agg(
        F.sort_array(F.collect_set(F.struct("edits", "item_id"))).alias("leaks")
    )
    empty_array = F.array().cast(matches.schema["leaks"].dataType)
    return keyed_df.join(matches, DOCUMENT_KEY, "left").select(
        "doc_id", F.coalesce("leaks", empty_array).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match."""
    keyed_df = with_document_key(docs)
    return restore_columns(
        keyed_df.join(
            _find_benchmark_matches(keyed_df, benchmark, rule, block_bytes),
            DOCUMENT_KEY,
            "left_anti",
        ),
        docs,
    )


def _find_benchmark_matches(
    keyed_df: DataFrame, benchmark: DataFrame, rule: ContaminationRule, block_bytes: int
) -> DataFrame:
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    items = (
        benchmark.groupBy(text)
        .agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
        .dropna(subset="text")
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1)
        / block_bytes
    )
    block_id = F.pmod(F.xxhash64("text"), F.lit(num_blocks))
    texts = keyed_df.select(*DOCUMENT_KEY, "text")
    return union_all(
        *(
            _search_benchmark_block(texts, items.filter(block_id == i).toArrow(), rule)
            for i in range(num_blocks)
        )
    )


def _search_benchmark_block(
    texts: DataFrame, items: pa.Table, rule: ContaminationRule
) -> DataFrame:
    items = items.sort_by("text")
    index = BenchmarkIndex(items["text"].to_pylist(), rule)
    item_ids = items["item_id"].combine_chunks()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
            decoded = [
                text.decode(errors="replace")
                for text in batch["text"].cast(pa.binary()).to_numpy(False)
            ]
            if matches := list(index.search(decoded)):
                row_indices, item_indices, edits = map(list, zip(*matches))
                keys = batch.select(DOCUMENT_KEY).take(row_indices)
                yield keys.append_column(
                    "item_id", item_ids.take(item_indices)
                ).append_column("edits", pa.array(edits))

    return materialize(
        texts.mapInArrow(
            search_partition, f"{DOCUMENT_KEY_SCHEMA}, item_id LONG, edits LONG"
        )
    )
