"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import warnings
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tastewire.session import default_settings, is_local
from tastewire.storage.files import Folder, OwnFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Shuffle files are not reused once the table is written, so clean them up without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, which is also made Spark's checkpoint folder.

    A single machine may leave the setting out and gets a temporary folder. A cluster may not.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        temp_dir = Folder(spark, Path(tempfile.gettempdir()).as_uri()).fresh(
            "tastewire"
        )
        temp_dir.remove_on_exit()
        path = temp_dir.path
    folder = Folder(spark, path)
    if folder.is_local() and not is_local(spark):
        warnings.warn(
            f"{CHECKPOINT_DIR} is the local path {path}, which every executor must mount",
            stacklevel=2,
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so that long-running jobs do not accumulate them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create an empty folder under the checkpoint root.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    folder = get_checkpoint_root(spark).fresh(prefix)
    if cleanup_stack := _scope.get():
        folder.create()
        cleanup_stack.callback(folder.remove)
    else:
        folder.remove_on_exit()
    return folder


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back in ``session``, which defaults to the DataFrame's own.

    This truncates the lineage, freezes nondeterministic results, and gives the optimizer accurate size statistics.
    """
    spark = session or df.sparkSession
    scratch_path = create_scratch_folder(spark, "table").path
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("append").parquet(scratch_path, compression="zstd")
    return spark.read.schema(df.schema).parquet(scratch_path)
