"""Folder operations on any Hadoop-compatible file system.

Outputs are committed by renaming a fully written folder. As with Spark's streaming checkpoints,
the file system must support atomic renames.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

TRIGGER_PREFIX = "trigger="


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def is_local(self) -> bool:
        """Return whether this is a ``file:`` path."""
        return self._system.getUri().getScheme() == "file"

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._location).depth()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        statuses = self._system.listStatus(self._location) if self.exists() else []
        if not len(statuses):
            return []
        # A job's folder gains thousands of entries a day, so fetch all paths from the JVM as one string: {first,second}.
        apache = self.spark._jvm.org.apache
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        names = f",{listing[1:-1]}".split(f",{statuses[0].getPath().getParent()}/")[1:]
        return sorted(name for name in names if name.startswith(prefix))

    def rename_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not already exist."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def fresh(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder without creating it."""
        return OwnFolder(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")

    @contextmanager
    def staging(self) -> Iterator["OwnFolder"]:
        """Yield a staging folder that Spark readers ignore. Anything left in it is deleted on exit."""
        staging_dir = self.fresh("_staging")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


class OwnFolder(Folder):
    """A folder this process created via :meth:`Folder.fresh`, even if since renamed. Only these can be deleted."""

    def __truediv__(self, name: str) -> "OwnFolder":
        return OwnFolder(self.spark, f"{self.path}/{name}")

    def publish_as(self, target: Folder) -> "OwnFolder":
        """Commit this folder by renaming it to ``target``, retaining ownership."""
        self.rename_to(target)
        return OwnFolder(self.spark, target.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self.create()
        self._system.deleteOnExit(self._location)
