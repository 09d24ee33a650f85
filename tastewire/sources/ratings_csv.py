"""Reader for CSV rating exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.functions.csv_fields import (
    split_csv_fields,
    parse_csv_float,
    parse_csv_integer,
)
from tastewire.functions.once import with_columns_evaluated_once
from tastewire.schemas import RATING_FIELDS
from tastewire.sources.lines import read_lines, read_numbered_lines

# Header row of an export.
HEADER = "userId,movieId,rating,timestamp"


def read_ratings_csv(
    spark: SparkSession, path: str, numbered: bool = True
) -> DataFrame:
    """Read typed, unvalidated ratings from a CSV file or a folder of CSV files.

    Seeded samples and splits need ``numbered`` lines to be reproducible. Otherwise, disable it for a cheaper read.
    """
    return parse_ratings(
        read_numbered_lines(spark, path) if numbered else read_lines(spark, path)
    )


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank, non-header line into a rating. Malformed or missing fields become null.

    Header rows are dropped at any position because exports are often concatenated.
    """
    records_df = lines_df.filter(F.col("line").rlike(r"\S") & (F.col("line") != HEADER))
    user_id, item_id, rating, timestamp = (F.get("fields", index) for index in range(4))
    parsed_df = with_columns_evaluated_once(
        records_df.withColumn("fields", split_csv_fields(F.col("line"))),
        user_id=parse_csv_integer(user_id),
        item_id=parse_csv_integer(item_id),
        rating=parse_csv_float(rating),
        rated_at=parse_csv_integer(timestamp),
    )
    return parsed_df.select("file_name", "position", *RATING_FIELDS)
