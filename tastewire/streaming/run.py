"""Run streaming jobs concurrently on a live stream or a replay of a stored table."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastewire.session import get_rows_per_trigger
from tastewire.sources.replay import Replay, read_unordered_stream
from tastewire.streaming.batching import with_shared_feed
from tastewire.streaming.job import AVAILABLE_NOW, StreamJob

log = logging.getLogger(__name__)

_REPLAY_TRIGGER = "50 milliseconds"
_POLL_SECONDS = 0.05


@contextmanager
def running(
    jobs: Sequence[StreamJob], stream: DataFrame, trigger: str | None = None
) -> Iterator[list[StreamingQuery]]:
    """Start ``jobs`` on a stream of events or topic records, yield their queries, and stop them all on exit."""
    queries = []
    with ExitStack() as stack:
        for job in jobs:
            stack.callback(job.release)
        for job in with_shared_feed(jobs):
            for query in job.start(stream, trigger):
                stack.callback(query.stop)
                queries.append(query)
        yield queries


def run_live(
    jobs: Sequence[StreamJob], stream: DataFrame, trigger: str | None = None
) -> None:
    """Run ``jobs`` until interrupted or until one fails; with ``available-now``, until they have caught up."""
    with running(jobs, stream, trigger) as queries:
        active_queries = list(queries)
        drop_monitor = _WatermarkDropMonitor()
        while active_queries:
            for query in _await_any_termination(active_queries):
                # Raises the query's exception if it failed.
                query.awaitTermination()
                active_queries.remove(query)
            drop_monitor.check(queries)


def run_replay(
    jobs: Sequence[StreamJob], table_path: str, least_slices: int = 1
) -> None:
    """Replay an entire stored table of events or topic records through ``jobs``, until every window has closed.

    To resume an interrupted replay, run the same jobs on the same table again.
    """
    spark = jobs[0].spark
    replay_folder = jobs[0].checkpoints / "replays" / type(jobs[0]).__name__
    rows_per_slice = get_rows_per_trigger(
        spark, sum(job.state_rows_per_event for job in jobs)
    )
    if (
        rows_per_slice
        or least_slices > 1
        or replay_folder.exists()
        or any(job.needs_order for job in jobs)
    ):
        _run_slices(
            jobs, Replay(table_path, replay_folder, rows_per_slice, least_slices)
        )
    else:
        run_live(jobs, read_unordered_stream(spark, table_path), AVAILABLE_NOW)
    for job in jobs:
        job.finish()


def _await_any_termination(
    queries: Sequence[StreamingQuery], timeout: float = 1.0
) -> list[StreamingQuery]:
    """Wait up to ``timeout`` seconds for any query to terminate, and return the terminated queries, if any.

    Polls in Python, because an interrupt during a JVM call breaks the Py4J connection.
    """
    deadline = time.monotonic() + timeout
    while (
        not (terminated := [query for query in queries if not query.isActive])
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    return terminated


def _run_slices(jobs: Sequence[StreamJob], replay: Replay) -> None:
    replay.deliver_next()
    with running(jobs, replay.stream, _REPLAY_TRIGGER) as queries:
        _process_all_available(queries)
        while replay.deliver_next():
            _process_all_available(queries)
    replay.discard_slices()


def _process_all_available(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()


class _WatermarkDropMonitor:
    """Logs a warning when the watermark drops rows.

    Records are read in arrival order, so dropped rows indicate a problem with the source's clock.
    """

    def __init__(self):
        self._reported: dict[str, int] = {}

    def check(self, queries: Sequence[StreamingQuery]) -> None:
        for progress in filter(None, (query.lastProgress for query in queries)):
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped_count and self._reported.get(progress.id) != progress.batchId:
                self._reported[progress.id] = progress.batchId
                log.warning(
                    "trigger %d dropped %d rows that arrived out of order",
                    progress.batchId,
                    dropped_count,
                )
