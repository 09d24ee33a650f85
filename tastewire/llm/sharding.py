"""Deterministically shuffle rows into shards using a Feistel permutation of their global row numbers.

A row's position depends only on its row number, the row count and a seed, so the mapping between rows and slots can
be computed in either direction without reading the shards. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewire.functions.once import let
from tastewire.llm.documents import quoted
from tastewire.storage.scratch import materialize

# monotonically_increasing_id() stores the per-partition row index in these low bits and the partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``[0, size)`` (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).

    A Feistel network permutes a domain whose size is the smallest perfect square covering the range. Out-of-range
    results are mapped back by cycle walking, which takes at most as many steps as there are out-of-range values.
    """

    size: int
    seed: int = 0
    passes: int = 6

    @property
    def side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def forward(self, index: Column) -> Column:
        return self._walk(index.cast("long"), self._encipher)

    def backward(self, position: Column) -> Column:
        return self._walk(position.cast("long"), self._decipher)

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(permute(value))

        steps = F.array_repeat(F.lit(True), self.side**2 - self.size)
        return let(
            permute(start),
            lambda value: F.when(value < self.size, value).otherwise(
                F.aggregate(steps, value, permute_if_out_of_range)
            ),
        )

    def _encipher(self, index: Column) -> Column:
        def apply_round(value: Column, round_index: Column) -> Column:
            left, right = _divmod(value, self.side)
            return (
                right * self.side + (left + self._noise(right, round_index)) % self.side
            )

        return F.aggregate(F.lit(list(range(self.passes))), index, apply_round)

    def _decipher(self, position: Column) -> Column:
        def invert_round(value: Column, round_index: Column) -> Column:
            left, right = _divmod(value, self.side)
            return (
                F.pmod(right - self._noise(left, round_index), F.lit(self.side))
                * self.side
                + left
            )

        return F.aggregate(
            F.lit(list(reversed(range(self.passes)))), position, invert_round
        )

    def _noise(self, half: Column, round_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_index, half),
            F.lit(self.side),
        )


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add zero-based ``row_number`` (ordered by ``order_by``), ``shard`` and ``slot`` (position in the shard) columns.

    Shard sizes differ by at most one row, and slots are contiguous. The same rows and seed give the same result
    regardless of partitioning. Nulls sort last, ties are broken by a hash of the whole row, and duplicate rows get
    distinct positions. Input columns with these three names are replaced; all others are preserved, including nulls.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, num_rows = with_row_numbers(df.drop("shard", "slot"), order_by)
    permuted_df = numbered_df.withColumn(
        "shard", FeistelPermutation(num_rows, seed).forward(F.col("row_number"))
    )
    slot, shard = _divmod(F.col("shard"), num_shards)
    return permuted_df.withColumns({"shard": shard.cast("int"), "slot": slot})


def row_number_at(
    shard: Column, slot: Column, num_shards: int, num_rows: int, seed: int = 0
) -> Column:
    """Return the row number that :func:`assign_shards` maps to ``shard`` and ``slot``, given ``num_rows`` rows."""
    return FeistelPermutation(num_rows, seed).backward(slot * num_shards + shard)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned as ``shard=S/part=P``.

    Each part is sorted by slot. Parts are written in parallel, so no single task has to process an entire shard.
    """
    partitioned_df = sharded_df.withColumn(
        "part", _divmod(F.col("slot"), rows_per_file)[0]
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def with_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a contiguous ``row_number``, and its row count. Only partition sizes are collected."""
    df = df.drop("row_number")
    void_columns = {name: F.lit(None) for name, dtype in df.dtypes if dtype == "void"}
    row_hash = F.xxhash64(
        *(F.array(F.col(quoted(name))).cast("string") for name in df.columns)
    )
    sorted_df = df.orderBy(
        *(F.asc_nulls_last(name) for name in order_by), row_hash
    ).drop(*void_columns)
    # Range partition boundaries are sampled randomly, so materialize before counting rows per partition.
    sorted_df = materialize(
        sorted_df.withColumn("row_number", F.monotonically_increasing_id())
    )
    partition_id, local_index = _divmod(F.col("row_number"), 1 << _ROW_BITS)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    offset = F.get(
        F.from_json(F.lit(str(partition_offsets)), "ARRAY<LONG>"),
        partition_id.cast("int"),
    )
    numbered_df = sorted_df.withColumns(void_columns).select(
        *map(quoted, df.columns), (offset + local_index).alias("row_number")
    )
    return numbered_df, partition_offsets[-1]


def _divmod(value: Column, divisor: int) -> tuple[Column, Column]:
    return F.call_function("div", value, F.lit(divisor)), value % divisor
