"""Helpers that load the standard tables in a data directory as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from tastewire.model.factors import FactorModel
from tastewire.operators.batches import to_tallies
from tastewire.operators.events import filter_complete_events, filter_valid_events
from tastewire.operators.frames import repartition_oversized_splits
from tastewire.operators.ratings import filter_valid_ratings
from tastewire.schemas import USER_ITEM_KEY
from tastewire.session import (
    get_aggregation_settings,
    estimate_aggregation_tasks,
    with_settings,
)
from tastewire.storage.scratch import create_scratch_folder, scratch_scope
from tastewire.storage.tables import read_table, table_path
from tastewire.streaming.job import StreamJob
from tastewire.streaming.run import run_replay


def read_interactions(
    spark: SparkSession, data_dir: str, grouped: bool = True
) -> DataFrame:
    """All rows of ``interactions``, in tasks that do not grow with the table.

    If they are to be ``grouped``, tasks do not grow with the row groups of its files either.
    """
    row_count = read_table(spark, data_dir, "interactions").count()
    df = read_table(
        with_settings(spark, get_aggregation_settings(spark, row_count)),
        data_dir,
        "interactions",
    )
    return (
        repartition_oversized_splits(df, ["arrived_at", *USER_ITEM_KEY])
        if grouped and estimate_aggregation_tasks(spark, row_count) > 1
        else df
    )


def read_stored_events(
    spark: SparkSession, data_dir: str, grouped: bool = True
) -> DataFrame:
    """The complete rows of ``interactions``."""
    return filter_complete_events(read_interactions(spark, data_dir, grouped))


def read_stored_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete rows of ``interactions``, assigned to batches."""
    return to_tallies(read_stored_events(spark, data_dir))


def read_live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete rows of ``interactions`` whose rating lies on the scale."""
    return filter_valid_events(read_table(spark, data_dir, "interactions"))


def valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``ratings``."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def model_in_service(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the serving model from the ``user_factors`` and ``item_factors`` tables."""
    return FactorModel.from_tables(
        *(
            read_table(spark, data_dir, table_name)
            for table_name in ("user_factors", "item_factors")
        )
    )


def new_output_path(spark: SparkSession) -> str:
    """Return a path under the scratch directory that does not exist yet."""
    return (create_scratch_folder(spark, "query") / "output").path


def replay_table(
    data_dir: str, table_name: str, *jobs: StreamJob, least_slices: int = 1
) -> DataFrame:
    """Stream an entire table through ``jobs`` using temporary checkpoints, and return the first job's result."""
    with scratch_scope():
        for job in jobs:
            job.checkpoints = create_scratch_folder(job.spark, "checkpoints")
        run_replay(jobs, table_path(data_dir, table_name), least_slices)
    return jobs[0].result()
