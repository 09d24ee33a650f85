"""Versioned datasets that are replaced atomically and stay readable throughout."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from tastewire.storage.files import Folder, OwnFolder

RUN_ID = uuid4().hex

_PREFIX = "version="
_WRITER_MARKER_PREFIX = "_written_by-"
_RETAINED_VERSIONS = 2


class VersionedDataset:
    """A dataset stored as numbered versions, the highest of which is current.

    Commits are atomic, so an interrupted writer leaves the previous version in place. Old versions are retired only
    after a commit. With ``keep_replaced``, the two previous versions are retained for readers still using them.
    """

    def __init__(self, folder: Folder, keep_replaced: bool = False):
        self.folder = folder
        self._kept = 1 + keep_replaced * _RETAINED_VERSIONS

    def number(self) -> int:
        """Return the current version number (1-based), or 0 if there is none."""
        return max(self._numbers(), default=0)

    def name(self, version: int | None = None) -> str:
        """Return the subfolder name for ``version``, which defaults to the current version."""
        return f"{_PREFIX}{version or self.number():06d}"

    def adopt(self, staging_dir: OwnFolder) -> None:
        """Commit a fully written folder as the current version and retire old versions."""
        add_writer_marker(staging_dir).publish_as(
            self.folder / self.name(self.number() + 1)
        )
        for version in self._numbers()[: -self._kept]:
            retire(self.folder, self.name(version))

    @contextmanager
    def next(self) -> Iterator[OwnFolder]:
        """Yield a staging folder that is committed as the current version if the block succeeds."""
        with self.folder.staging() as staging_dir:
            yield staging_dir
            self.adopt(staging_dir)

    def _numbers(self) -> list[int]:
        suffixes = (name.removeprefix(_PREFIX) for name in self.folder.names(_PREFIX))
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def add_writer_marker(output_dir: OwnFolder) -> OwnFolder:
    """Mark a folder with the ID of the run that wrote it, so that it can be retired later."""
    (output_dir / f"{_WRITER_MARKER_PREFIX}{RUN_ID}").create()
    return output_dir


def retire(parent_dir: Folder, name: str) -> None:
    """Remove a replaced subfolder from its dataset if it has a writer marker.

    It is deleted only if this run wrote it. A folder from an earlier run keeps its files and is renamed to
    ``_replaced-...``, which readers ignore.
    """
    replaced_dir = parent_dir / name
    markers = replaced_dir.names(_WRITER_MARKER_PREFIX)
    if markers == [f"{_WRITER_MARKER_PREFIX}{RUN_ID}"]:
        OwnFolder(parent_dir.spark, replaced_dir.path).remove()
    elif markers:
        replaced_dir.rename_to(
            parent_dir / f"_replaced-{name.removeprefix(_PREFIX)}-{uuid4().hex}"
        )
