"""General DataFrame utilities for repartitioning, reshaping and skew-aware joins."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastewire.session import (
    estimate_aggregation_tasks,
    cores,
    fits_broadcast,
    get_shuffle_partitions,
)
from tastewire.storage.scratch import materialize

_SKETCH_KEYS = 4096
_MIN_HOT_KEY_ROWS = 100
_BYTES_PER_FIELD = 16
_MAX_SPLIT_SIZE_FACTOR = 2


def has_few_splits(df: DataFrame) -> bool:
    """Return whether ``df`` has so few partitions that scanning it would leave most cores idle."""
    return df.rdd.getNumPartitions() * 2 < cores(df.sparkSession)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work. Large scans are unchanged."""
    return df.repartition(cores(df.sparkSession)) if has_few_splits(df) else df


def repartition_oversized_splits(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Repartition ``df`` by ``partition_cols`` if any split has far more rows than one task should aggregate.

    A Parquet row group cannot be split across tasks, so one with millions of rows requires a shuffle. Hash
    partitioning is used because Spark would sort the whole split before a round-robin repartition.
    """
    spark = df.sparkSession
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (
        estimate_aggregation_tasks(spark, max_partition_rows or 0)
        <= _MAX_SPLIT_SIZE_FACTOR
    ):
        return df
    return df.repartition(
        estimate_aggregation_tasks(spark, total_rows), *partition_cols
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_by_entity(df: DataFrame) -> DataFrame:
    """Explode each row into user and item rows, keyed by ``side`` and ``entity_id``, to aggregate both in one pass."""
    entities = (
        F.struct(F.lit(entity).alias("side"), F.col(f"{entity}_id").alias("entity_id"))
        for entity in ("user", "item")
    )
    return df.select("*", F.inline(F.array(*entities)))


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str | list[str],
    table_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per key, without sending a hot key to a single task.

    Broadcasts the table if ``table_bytes`` is small enough, and otherwise falls back to :func:`salted_join`.
    """
    if fits_broadcast(df.sparkSession, table_bytes):
        return df.join(F.broadcast(table), join_key, how)
    return salted_join(df, table, join_key, how)


def salted_join(
    df: DataFrame, table: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``df`` to ``table``, salting each hot key in proportion to its row count in ``df``.

    Hot keys are detected in one pass over the key columns, and only their rows in ``table`` are replicated.
    ``how`` must be ``inner`` or a left join type.
    """
    join_key = [join_key] if isinstance(join_key, str) else join_key
    salt_counts = _get_hot_key_salt_counts(df, join_key)
    if not salt_counts:
        return df.join(table, join_key, how)
    hot_key_hashes = F.array(*(F.lit(value).cast("long") for value in salt_counts))
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in join_key)
    )
    num_salts = F.coalesce(
        F.try_element_at(
            F.map_from_arrays(hot_key_hashes, F.lit(list(salt_counts.values()))),
            key_hash,
        ),
        F.lit(1),
    )
    salted = df.withColumn("_salt", F.pmod(F.hash("*"), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_key, "_salt"], how).drop("_salt")


def _get_hot_key_salt_counts(df: DataFrame, join_key: list[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count, targeting half a shuffle partition of rows per salt."""
    top_keys = F.expr(f"approx_top_k(fingerprint, {_SKETCH_KEYS}, {_SKETCH_KEYS})")
    key_counts, total_rows = (
        df.select(F.xxhash64(*join_key).alias("fingerprint"))
        .agg(top_keys, F.count("*"))
        .first()
    )
    rows_per_salt = max(
        _MIN_HOT_KEY_ROWS, total_rows / (2 * get_shuffle_partitions(df.sparkSession))
    )
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in key_counts
        if count > rows_per_salt
    }


def join_summary(
    df: DataFrame, summary: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its per-group ``summary``, which is first materialized and sized for :func:`skew_aware_join`.

    A plain join would send a hot key to one task, as Spark does not split skewed partitions that feed an aggregate.
    """
    summary = materialize(summary)
    return skew_aware_join(
        df,
        summary,
        join_key,
        summary.count() * len(summary.columns) * _BYTES_PER_FIELD,
        how,
    )


def assign_block_positions(
    df: DataFrame, key_cols: list[str], num_blocks: int
) -> DataFrame:
    """Add a hash ``block`` and a zero-based ``place`` within it, in key order. Rows must be unique on ``key_cols``."""
    hashed = df.withColumn(
        "block", F.pmod(F.xxhash64(*key_cols), F.lit(num_blocks)).cast("int")
    )
    return hashed.withColumn(
        "place", F.row_number().over(Window.partitionBy("block").orderBy(*key_cols)) - 1
    )
