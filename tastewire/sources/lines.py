"""Text readers that return ``file_name``, ``position`` and ``line`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastewire.operators.frames import join_summary, repartition_small_scan
from tastewire.storage.files import Folder
from tastewire.storage.scratch import materialize
from tastewire.storage.tables import create_literal_df

_PACKED_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"


def read_lines(
    spark: SparkSession, path: str, suffix: str = "", missing_ok: bool = False
) -> DataFrame:
    """Read lines from the files under ``path`` whose names end in ``suffix``.

    ``path`` is a text file, a directory tree of text files, or a ``.parquet`` table of packed text files
    with columns ``line_id``, ``line`` and, for multiple files, ``file_name``.
    ``position`` is a unique struct that increases in file order.
    """
    source = Folder(spark, path)
    return read_parts(
        spark, [] if missing_ok and not source.exists() else [source.path], suffix
    )


def read_parts(
    spark: SparkSession, paths: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Read lines like :func:`read_lines` from zero or more partition paths."""
    if not paths:
        return _unpack(create_literal_df(spark, [], _PACKED_LINES_SCHEMA), suffix)
    if _is_packed(paths[0]):
        return repartition_small_scan(
            _unpack(spark.read.schema(_PACKED_LINES_SCHEMA).parquet(*paths), suffix)
        )
    text_df = spark.read.text(
        list(paths), recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    # Spark URI-encodes the file name. Escape literal plus signs so that they are not decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    position = _position(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return text_df.select(
        file_name.alias("file_name"), position, F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, with a ``position`` independent of the root path and input splits.

    The position holds the relative file path and the line number, which requires materializing the lines.
    """
    source = Folder(spark, path)
    lines_df = read_lines(spark, path)
    if _is_packed(source.path):
        return lines_df
    lines_df = materialize(
        lines_df.selectExpr(
            "file_name",
            "position.file",
            "position.split",
            "position.line AS id",
            "line",
        )
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("lines")
    offsets_df = splits_df.select(
        "file", "split", (preceding_lines - F.col("first_id")).alias("shift")
    )
    relative_path = F.regexp_replace(
        "file", f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{source.depth()}}}", ""
    )
    position = _position(
        relative_path, F.lit(0).cast("bigint"), F.col("id") + F.col("shift")
    )
    return join_summary(lines_df, offsets_df, ["file", "split"]).select(
        "file_name", position, "line"
    )


def _is_packed(path: str) -> bool:
    return path.endswith(".parquet")


def _unpack(packed_df: DataFrame, suffix: str) -> DataFrame:
    filtered_df = packed_df.filter(
        F.isnull("file_name") | F.col("file_name").endswith(suffix)
    )
    return filtered_df.select(
        "file_name",
        _position(F.lit(""), F.lit(0).cast("bigint"), F.col("line_id")),
        "line",
    )


def _position(file: Column, split: Column, line: Column) -> Column:
    return F.struct(file.alias("file"), split.alias("split"), line.alias("line")).alias(
        "position"
    )
