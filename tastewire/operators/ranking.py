"""Top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Enough bits for microsecond timestamps in years 1 to 9999.
_TIME_BITS = 59


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a one-based ``rank_no``.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        "rank_no",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col("rank_no") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("rank_no")


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the global top ``k`` rows, with a one-based ``rank_no``. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_as_of(
    df: DataFrame,
    time_col: str,
    as_of_times: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
) -> DataFrame:
    """Return each group's top ``k`` rows with ``time_col`` at or before each time in the one-column ``as_of_times``.

    Time is split into dyadic (power-of-two) blocks. The range up to any time is a union of a few blocks, and a row
    can only be in that range's top ``k`` if it is in its block's top ``k``, so no task scans the whole timeline.
    """

    def explode_time_blocks(micros: Column, bit_value: int) -> Column:
        def get_block_id(level: Column) -> Column:
            return F.struct(
                level.alias("level"),
                F.call_function("shiftright", micros, level + 1).alias("number"),
            )

        levels = F.filter(
            F.sequence(F.lit(0), F.lit(_TIME_BITS - 1)),
            lambda level: F.bit_get(micros, level) == bit_value,
        )
        return F.explode(F.transform(levels, get_block_id))

    # Of two timestamps, the earlier one has 0 in the most significant bit where they differ.
    (as_of_col,), offset = as_of_times.columns, 1 << (_TIME_BITS - 1)
    df = top_per_group(df, [*group_cols, time_col], order_by, k).withColumn(
        "block", explode_time_blocks(F.unix_micros(time_col) + offset, 0)
    )
    as_of_blocks = as_of_times.distinct().withColumn(
        "block", explode_time_blocks(F.unix_micros(as_of_col) + offset + 1, 1)
    )
    candidates = as_of_blocks.join(
        top_per_group(df, [*group_cols, "block"], order_by, k), "block"
    ).drop("block")
    return top_per_group(candidates, [as_of_col, *group_cols], order_by, k)
