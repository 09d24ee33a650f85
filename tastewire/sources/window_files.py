"""Readers for the item and user window aggregates that the analytics job writes as JSON Lines.

Malformed lines are skipped, uncommitted files (any name not ending in ``.json``) are ignored,
and a missing folder is treated as empty. Missing or non-numeric metrics become null.
"""

import math
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tastewire.functions.json_fields import (
    INTEGER,
    NUMBER,
    WHOLE_NUMBER,
    FieldType,
    parse_json_object,
)
from tastewire.functions.once import with_columns_evaluated_once, with_struct_fields
from tastewire.functions.times import MICROS_PER_SECOND, parse_instant
from tastewire.operators.frames import union_all
from tastewire.operators.windows import SlidingWindowSpec
from tastewire.sources.lines import read_lines, read_parts
from tastewire.storage.dated import (
    UNTIL_PREFIX,
    get_partition_upper_bound,
    iter_partitions_newest_first,
)
from tastewire.storage.files import Folder
from tastewire.storage.scratch import materialize

# Schema of a line. Items and users have different ID and count field names, and only items have a score.
_FIELDS = {
    "window": FieldType("STRUCT<start STRING, end STRING>"),
    "item_id": INTEGER,
    "user_id": INTEGER,
    "interaction_count": WHOLE_NUMBER,
    "interactions_count": WHOLE_NUMBER,
    "avg_rating": NUMBER,
    "trending_score": NUMBER,
}
_END_FIELD_PATTERN = r'"end"\s*+:\s*+"([^"]*+)"'
_LOOKBACK_GROWTH_FACTOR = 8


class _Partition(NamedTuple):
    """A partition path and the exclusive upper bound it implies for window ends, in microseconds (may be infinite)."""

    path: str
    before: float


def read_windows(
    spark: SparkSession,
    item_path: str | None = None,
    user_path: str | None = None,
    last: int | None = None,
) -> DataFrame:
    """Read item and/or user windows, optionally limited to each folder's ``last`` distinct window ends.

    The columns are ``side``, ``entity_id``, ``window_start``, ``window_end``, ``event_count``, ``avg_rating``,
    ``trending_score`` and the line's ``position``. With ``last``, a folder partitioned by window end is pruned
    to the partitions that could contain those ends. Any other layout requires a full scan.
    """
    paths = {
        side: path
        for side, path in (("item", item_path), ("user", user_path))
        if path is not None
    }
    if last is None:
        return _parse_windows(
            _union_with_side(
                {
                    side: read_lines(spark, path, ".json", True)
                    for side, path in paths.items()
                }
            )
        )
    root_dirs, num_partitions = {
        side: Folder(spark, path) for side, path in paths.items()
    }, last
    partitions = _get_latest_partitions(root_dirs, num_partitions + 1)
    if (windows_df := _read_last_slides(spark, partitions, last)) is not None:
        return windows_df
    while True:
        lines_df = _read_partition_lines(
            spark,
            {
                side: side_partitions[:num_partitions]
                for side, side_partitions in partitions.items()
            },
        )
        windows_df, cutoffs = _search_latest_windows(lines_df, last)
        if all(
            partition.before <= cutoffs.get(side, -math.inf)
            for side in partitions
            for partition in partitions[side][num_partitions:]
        ):
            return windows_df
        num_partitions *= _LOOKBACK_GROWTH_FACTOR
        partitions = _get_latest_partitions(root_dirs, num_partitions + 1)


def _get_latest_partitions(
    root_dirs: Mapping[str, Folder], limit: int
) -> dict[str, list[_Partition]]:
    def list_partitions(root_dir: Folder) -> list[_Partition]:
        paths = islice(iter_partitions_newest_first(root_dir, UNTIL_PREFIX), limit)
        return [
            _Partition(
                path,
                (get_partition_upper_bound(root_dir, path) + 1) * MICROS_PER_SECOND,
            )
            for path in paths
        ]

    return {side: list_partitions(root_dir) for side, root_dir in root_dirs.items()}


def _read_partition_lines(
    spark: SparkSession, partitions: Mapping[str, list[_Partition]]
) -> DataFrame:
    return _union_with_side(
        {
            side: read_parts(
                spark, [partition.path for partition in side_partitions], ".json"
            )
            for side, side_partitions in partitions.items()
        }
    )


def _union_with_side(lines_by_side: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        *(df.withColumn("side", F.lit(side)) for side, df in lines_by_side.items())
    )


def _parse_windows(lines_df: DataFrame) -> DataFrame:
    windows_df = with_columns_evaluated_once(
        with_struct_fields(lines_df, parse_json_object(F.col("line"), _FIELDS)),
        window_start=parse_instant(F.col("window.start")),
        window_end=parse_instant(F.col("window.end")),
    ).selectExpr(
        "side",
        "IF(side = 'item', item_id, user_id) AS entity_id",
        "window_start",
        "window_end",
        "IF(side = 'item', interaction_count, interactions_count) AS event_count",
        "avg_rating",
        "IF(side = 'item', trending_score, NULL) AS trending_score",
        "position",
    )
    return windows_df.dropna(subset=["entity_id", "window_start", "window_end"])


def _read_last_slides(
    spark: SparkSession, partitions: Mapping[str, list[_Partition]], last: int
) -> DataFrame | None:
    """Read the latest windows of multi-partition folders, searching only the newest partition for window ends.

    Any remaining ends are assumed to be in the preceding slide intervals, so an older partition, which may span an
    hour, is read at most once. Return None if the result is not guaranteed to be the latest, e.g. after a long gap.
    """
    if any(len(side_partitions) < 2 for side_partitions in partitions.values()):
        return None
    lookback = 2 * last
    candidate_ends_df = _get_candidate_ends(
        _read_partition_lines(
            spark,
            {side: side_partitions[:1] for side, side_partitions in partitions.items()},
        )
    )
    earliest_ends = {
        end.side: end
        for end in sorted(
            _collect_latest_ends(candidate_ends_df, lookback), key=lambda end: end.place
        )
    }
    if earliest_ends.keys() != partitions.keys():
        return None
    lower_bounds, candidate_dfs = {}, []
    for side, end in earliest_ends.items():
        estimated_bound = (
            end.micros
            - (lookback - end.place) * SlidingWindowSpec.slide * MICROS_PER_SECOND
        )
        # Older partitions were not listed, so exclude the time range that they could cover.
        lower_bounds[side] = max(
            [
                estimated_bound,
                *(partition.before for partition in partitions[side][last:]),
            ]
        )
        lines_df = _read_partition_lines(
            spark,
            {
                side: [
                    partition
                    for partition in partitions[side]
                    if partition.before > lower_bounds[side]
                ]
            },
        )
        candidate_dfs.append(
            lines_df.filter(_has_raw_end_since(lower_bounds[side]) | _has_escapes())
        )
    windows_df, cutoffs = _parse_latest_windows(union_all(*candidate_dfs), last)
    return windows_df if _is_covered(cutoffs, lower_bounds) else None


def _search_latest_windows(
    lines_df: DataFrame, last: int
) -> tuple[DataFrame, dict[str, int]]:
    """Find the latest windows, parsing only lines with a recent window end or with escapes that could hide one.

    A candidate end may appear only in invalid lines, so the lookback grows until enough valid ends are found.
    """
    candidate_ends_df, lookback = _get_candidate_ends(lines_df), 2 * last
    while True:
        latest_ends = _collect_latest_ends(candidate_ends_df, lookback)
        raw_ends = F.lit(sorted({end.text for end in latest_ends})).cast(
            "array<string>"
        )
        is_candidate = F.arrays_overlap(_extract_raw_ends(), raw_ends) | _has_escapes()
        windows_df, cutoffs = _parse_latest_windows(lines_df.filter(is_candidate), last)
        if _is_covered(
            cutoffs,
            {end.side: end.micros for end in latest_ends if end.place == lookback},
        ):
            return windows_df, cutoffs
        lookback *= _LOOKBACK_GROWTH_FACTOR


def _parse_latest_windows(
    lines_df: DataFrame, last: int
) -> tuple[DataFrame, dict[str, int]]:
    """Parse ``lines_df`` and return the windows for each side's ``last`` distinct window ends.

    Also return the cutoff (earliest retained end, in microseconds) for each side with at least ``last`` ends.
    """
    windows_df = materialize(_parse_windows(lines_df))
    latest_ends = _collect_latest_ends(
        windows_df.select("side", "window_end").distinct(), last
    )
    cutoffs = {end.side: end.micros for end in latest_ends if end.place == last}
    for side, micros in cutoffs.items():
        windows_df = windows_df.filter(
            (F.col("side") != side) | (F.unix_micros("window_end") >= micros)
        )
    return windows_df, cutoffs


def _is_covered(cutoffs: Mapping[str, int], lower_bounds: Mapping[str, float]) -> bool:
    """Return whether each side with a search lower bound has enough window ends at or after that bound."""
    return all(
        side in cutoffs and cutoffs[side] >= micros
        for side, micros in lower_bounds.items()
    )


def _extract_raw_ends() -> Column:
    return F.regexp_extract_all("line", F.lit(_END_FIELD_PATTERN))


def _has_escapes() -> Column:
    return F.col("line").contains("\\")


def _has_raw_end_since(micros: float) -> Column:
    return F.exists(
        _extract_raw_ends(),
        lambda raw_end: F.unix_micros(parse_instant(raw_end)) >= micros,
    )


def _get_candidate_ends(lines_df: DataFrame) -> DataFrame:
    """Return each side's distinct raw window ends as ``text`` and ``window_end``, including those in invalid lines."""
    raw_ends_df = lines_df.select(
        "side", F.explode(_extract_raw_ends()).alias("text")
    ).distinct()
    return with_columns_evaluated_once(
        raw_ends_df, window_end=parse_instant(F.col("text"))
    ).dropna()


def _collect_latest_ends(ends_df: DataFrame, limit: int) -> list[Row]:
    """Collect each side's latest ``limit`` ends from distinct rows, with ``micros`` and a 1-based rank in ``place``."""
    rank = F.dense_rank().over(Window.partitionBy("side").orderBy(F.desc("window_end")))
    latest_df = ends_df.withColumn("place", rank).filter(F.col("place") <= limit)
    return (
        latest_df.withColumn("micros", F.unix_micros("window_end"))
        .drop("window_end")
        .collect()
    )
