"""Idempotent table sinks for exactly-once writes from ``foreachBatch``.

After a failure Spark replays a trigger with the same ID. Each sink writes a trigger's rows to a staging folder
and renames it to a folder named after that ID, unless the target already exists.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewire.operators.ranking import first_per_group
from tastewire.storage.files import TRIGGER_PREFIX, Folder, OwnFolder
from tastewire.storage.scratch import materialize, scratch_scope
from tastewire.storage.tables import read_output


def foreach_nonempty_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with the rows and trigger ID of every non-empty micro-batch.

    The rows are materialized as a scratch table in the stream's own session. They can then be read repeatedly without
    rerunning a stateful plan, and with adaptive query execution, which Spark disables inside a stateful query.
    """

    def process_batch(rows: DataFrame, trigger_id: int) -> None:
        with scratch_scope():
            materialized = materialize(rows, stream.sparkSession)
            if not materialized.isEmpty():
                handler(materialized, trigger_id)

    return stream.writeStream.foreachBatch(process_batch)


def _format_trigger_name(trigger_id: int) -> str:
    return f"{TRIGGER_PREFIX}{trigger_id:010d}"


def show_first(rows: DataFrame) -> None:
    """Print a trigger's first rows to the console."""
    rows.show(truncate=False)


def print_json_rows(rows: DataFrame) -> None:
    """Print every row as a JSON line, fetching one partition at a time."""
    for (line,) in rows.select(
        F.to_json(F.struct("*"), {"timeZone": "UTC"})
    ).toLocalIterator():
        print(line)


class AppendTable:
    """An append-only table with one ``trigger=N`` folder per trigger and combination of ``partition_by`` values.

    ``echo`` is called with each trigger's rows once they are staged.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        echo: Callable[[DataFrame], None] | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self._partition_by = list(partition_by)
        self._format = file_format
        self._echo = echo

    def append(self, rows: DataFrame, trigger_id: int) -> None:
        self.append_as(rows, _format_trigger_name(trigger_id))

    def append_as(self, rows: DataFrame, name: str) -> None:
        """Append under a custom folder ``name``, which must be unique to one trigger and stable across its retries."""
        with self.folder.staging() as staged:
            data_dir = staged / "rows"
            rows.write.save(
                data_dir.path,
                self._format,
                partitionBy=self._partition_by,
                timeZone="UTC",
            )
            if self._echo:
                self._echo(
                    self.folder.spark.read.load(
                        data_dir.path, self._format, rows.schema
                    )
                )
            partitions = [""]
            for column in self._partition_by:
                partitions = [
                    f"{partition}{subdir}/"
                    for partition in partitions
                    for subdir in (data_dir / partition).names(f"{column}=")
                ]
            for partition in partitions:
                target = self.folder / f"{partition}{name}"
                if not target.exists():
                    (data_dir / partition).publish_as(target)

    def read(self) -> DataFrame:
        return read_output(self.folder, self.schema, file_format=self._format)

    def read_trigger(self, trigger_id: int, partitions: Sequence[str]) -> DataFrame:
        """Read one trigger's rows from ``partitions``, given as ``column=value``, without listing other folders."""
        paths = (
            f"{partition}/{_format_trigger_name(trigger_id)}"
            for partition in partitions
        )
        existing_paths = [path for path in paths if (self.folder / path).exists()]
        return read_output(self.folder, self.schema, existing_paths, self._format)


class UpsertTable:
    """A merge-on-read table with one row per ``key`` that supports upserts without a full rewrite.

    Each trigger writes only its changed rows. Reads keep the latest row per key, unless ``merge`` defines how
    to combine a key's rows. Every ``fan_in`` parts of the same level are compacted into one, so both the rewrites
    per row and the stored rows per key grow only logarithmically.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 8,
    ):
        self.folder = folder
        self.schema = schema
        self._merge = merge or (
            lambda rows: first_per_group(rows, key, [F.desc("triggers")])
        )
        self._fan_in = fan_in
        self._written: dict[tuple[int, int], OwnFolder] = {}

    def upsert(self, rows: DataFrame, trigger_id: int) -> None:
        """Write a trigger's changes, which must contain one row per key."""
        self._write(rows, (trigger_id, trigger_id))
        span_length = 1
        while (trigger_id + 1) % (span_length * self._fan_in) == 0:
            span_length *= self._fan_in
        if span_length > 1:
            self._fold(trigger_id + 1 - span_length, trigger_id)

    def read(self) -> DataFrame:
        return self._read(self._live_spans())

    def _fold(self, first_trigger: int, last_trigger: int) -> None:
        live_spans = self._live_spans()
        # Delete superseded parts one compaction later, so readers that already listed them have time to finish.
        for span in self._written.keys() - set(live_spans):
            self._written.pop(span).remove()
        spans_to_compact = [span for span in live_spans if span[0] >= first_trigger]
        if len(spans_to_compact) > 1:
            self._write(self._read(spans_to_compact), (first_trigger, last_trigger))

    def _write(self, rows: DataFrame, span: tuple[int, int]) -> None:
        with self.folder.staging() as staged:
            rows.write.parquet(staged.path)
            target = self.folder / self._name(span)
            if not target.exists():
                self._written[span] = staged.publish_as(target)

    def _read(self, spans: Sequence[tuple[int, int]]) -> DataFrame:
        rows = read_output(
            self.folder,
            f"{self.schema}, triggers STRING",
            [self._name(span) for span in spans],
        )
        return (self._merge(rows) if len(spans) > 1 else rows).select(
            *rows.columns[:-1]
        )

    def _live_spans(self) -> list[tuple[int, int]]:
        """Return the first and last trigger ID of each part not superseded by a larger, compacted part."""
        spans = (
            tuple(map(int, name.partition("=")[2].split("-")))
            for name in self.folder.names("triggers=")
        )
        live_spans = []
        for first_trigger, last_trigger in sorted(
            spans, key=lambda span: (span[0], -span[1])
        ):
            if not live_spans or first_trigger > live_spans[-1][1]:
                live_spans.append((first_trigger, last_trigger))
        return live_spans

    @staticmethod
    def _name(span: tuple[int, int]) -> str:
        return "triggers={:010d}-{:010d}".format(*span)


class StateTable:
    """State snapshots passed between triggers, for state that is updated by joins and windows rather than per key."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema
        self._written: list[OwnFolder] = []

    def next_trigger(self) -> int:
        """Return the trigger ID after that of the latest snapshot, or 0 if there is none."""
        return max(
            (
                int(name.partition("=")[2]) + 1
                for name in self.folder.names(TRIGGER_PREFIX)
            ),
            default=0,
        )

    def before(self, trigger_id: int) -> DataFrame:
        """Read the latest snapshot written before ``trigger_id``."""
        earlier_snapshots = [
            name
            for name in self.folder.names(TRIGGER_PREFIX)
            if name < _format_trigger_name(trigger_id)
        ]
        return read_output(self.folder, self.schema, earlier_snapshots[-1:])

    def hold(self, rows: DataFrame, trigger_id: int) -> None:
        target = self.folder / _format_trigger_name(trigger_id)
        if target.exists():
            return
        with self.folder.staging() as staged:
            rows.write.parquet(staged.path)
            self._written.append(staged.publish_as(target))
        # Retain the previous snapshot in case this trigger is replayed.
        if len(self._written) > 2:
            self._written.pop(0).remove()
