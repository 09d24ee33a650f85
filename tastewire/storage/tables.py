"""Parquet table helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastewire.storage.files import Folder


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``. It may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def with_position(df: DataFrame) -> DataFrame:
    """Add a ``position`` column from file metadata that distinguishes duplicate rows regardless of input splits."""
    return df.withColumn(
        "position", F.struct("_metadata.file_name", "_metadata.row_index")
    )


def read_output(
    folder: Folder,
    schema: str,
    partitions: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the ``schema`` columns of an output table or its given ``partitions``. Empty if nothing was written."""
    if partitions is None:
        paths = [folder.path] if folder.exists() else []
    else:
        paths = [f"{folder.path}/{partition}" for partition in partitions]
    if not paths:
        return create_literal_df(folder.spark, [], schema)
    parsed_schema = StructType.fromDDL(schema)
    return folder.spark.read.load(
        paths, file_format, parsed_schema, basePath=folder.path
    ).select(*parsed_schema.names)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals without starting Python workers."""
    values = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"STRUCT<{schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"ARRAY<STRUCT<{schema}>>"))
    )
