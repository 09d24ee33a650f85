"""Helpers for the ``utc_date=D/utc_hour=H/part`` layout, where the latest partitions are found without a full listing."""

import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame

from tastewire.storage.files import Folder

DATE_PARTITION_COLUMNS = ("utc_date", "utc_hour")
UNTIL_PREFIX = "until="

_PARTITION_PATH_PATTERN = re.compile(
    rf"/utc_date=(\d{{4}})-(\d\d)-(\d\d)(?:/utc_hour=(\d\d)(?:/{UNTIL_PREFIX}(\d{{8}}T\d{{6}}))?)?"
)


def with_date_and_hour(df: DataFrame, timestamp_str: Column) -> DataFrame:
    """Add the ``DATE_PARTITION_COLUMNS``, derived from a ``yyyy-MM-dd HH:mm:ss`` string."""
    return df.withColumns(
        dict(
            zip(
                DATE_PARTITION_COLUMNS,
                (timestamp_str.substr(1, 10), timestamp_str.substr(12, 2)),
            )
        )
    )


def format_until_partition(epoch_seconds: int) -> str:
    """Return the name of the partition whose upper bound is ``epoch_seconds``."""
    return f"{UNTIL_PREFIX}{datetime.fromtimestamp(epoch_seconds, UTC):%Y%m%dT%H%M%S}"


def iter_partitions_newest_first(root_dir: Folder, leaf_prefix: str) -> Iterator[str]:
    """Yield partition paths, newest first. A folder with entries outside the expected layout is a single partition."""
    return _walk_partitions(
        root_dir, [*(f"{column}=" for column in DATE_PARTITION_COLUMNS), leaf_prefix]
    )


def get_partition_upper_bound(root_dir: Folder, partition_path: str) -> float:
    """Return the inclusive upper bound implied by a partition path, in epoch seconds, or infinity if it has none."""
    match = _PARTITION_PATH_PATTERN.fullmatch(
        partition_path.removeprefix(root_dir.path)
    )
    if not match:
        return float("inf")
    year, month, day, hour, until = match.groups()
    period_end = f"{year}{month}{day}T{hour or 23}5959"
    return datetime.fromisoformat(
        f"{min(period_end, until or period_end)}Z"
    ).timestamp()


def _walk_partitions(folder: Folder, prefixes: Sequence[str]) -> Iterator[str]:
    names = [
        name for name in reversed(folder.names()) if not name.startswith(("_", "."))
    ]
    if not names or not all(name.startswith(prefixes[0]) for name in names):
        yield from [folder.path] if folder.exists() else []
    elif len(prefixes) == 1:
        yield from (f"{folder.path}/{name}" for name in names)
    else:
        for name in names:
            yield from _walk_partitions(folder / name, prefixes[1:])
