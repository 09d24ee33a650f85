import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tastewire.llm.queries import shuffled_shards
from tastewire.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.compare import get_final_plan, collect_rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_documents,
    add_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "place", permutation.forward(F.col("id"))
    )
    ids, positions, restored_ids = zip(
        *collect_rows(
            permuted_df.withColumn("back", permutation.backward(F.col("place")))
        )
    )
    assert sorted(positions) == list(ids) == list(restored_ids)
    assert size < 1000 or abs(np.corrcoef(ids, positions)[0, 1]) < 0.05


def test_permutation_supports_ten_billion_rows(spark):
    permutation = FeistelPermutation(10**10 + 1)
    permuted_df = spark.range(0, 10**10, 10**5).withColumn(
        "place", permutation.forward(F.col("id"))
    )
    assert permuted_df.filter(
        (F.col("place") > 10**10)
        | (permutation.backward(F.col("place")) != F.col("id"))
    ).isEmpty()


def test_edge_case_rows_get_same_contiguous_positions_under_any_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "tie"),
        (None, "a"),
        (None, None),
    ]
    rows += [(doc_id, "copy") for doc_id in range(10, 99)]
    docs_df = add_conflicting_columns(documents(spark, rows)).withColumns(
        {"shard": F.lit("old"), "row_number": F.lit(-1)}
    )
    sharded_df = assign_shards(docs_df, 7)
    assert collect_rows(sharded_df.select("slot", "shard")) == [
        divmod(position, 7) for position in range(len(rows))
    ]
    assert collect_rows(sharded_df.drop("shard", "slot", "row_number")) == collect_rows(
        docs_df.drop("shard", "row_number")
    )
    numbered_rows = collect_rows(
        sharded_df.select(
            "row_number",
            row_number_at(sharded_df.shard, sharded_df.slot, 7, len(rows)),
            "doc_id",
        )
    )
    assert numbered_rows == [
        (i, i, *row) for i, row in enumerate(collect_rows(docs_df.select("doc_id")))
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_rows(assign_shards(docs_df.repartition(5), 7)) == collect_rows(
            sharded_df
        )
    assert collect_rows(assign_shards(docs_df, 7, seed=1)) != collect_rows(sharded_df)
    assert collect_rows(assign_shards(documents(spark, []), 7)) == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 4),
        str(tmp_path / "out"),
        rows_per_file=10,
    )
    files = sorted((tmp_path / "out" / "shard=2").rglob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(25))


def test_query_balances_shards_without_python_udfs(spark, tiny):
    result_df = shuffled_shards(spark, tiny)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in load_documents(tiny)
    ]
    assert collect_rows(result_df.select("doc_id", "size", "text_crc32")) == expected
    assert collect_rows(result_df.select("slot", "shard")) == [
        divmod(position, 40) for position in range(len(expected))
    ]
    assert not any(
        node in get_final_plan(result_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )
