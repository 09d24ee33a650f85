"""Topic health metrics: partition skew and arrival delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastewire.functions.times import interval_start
from tastewire.functions.validity import is_complete
from tastewire.operators.events import ALLOWED_LATENESS, arrival_delay
from tastewire.schemas import EVENT_FIELDS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / _ACCURACY.
_ACCURACY = 1000


def compute_partition_balance(decoded: DataFrame) -> DataFrame:
    """Return each topic partition's record share, user count, count of multi-partition users and most active user."""
    user_id = F.when(is_complete(EVENT_FIELDS), F.col("user_id")).alias("user_id")
    record_counts = decoded.groupBy("partition_no", user_id).agg(
        F.count("*").alias("records")
    )
    record_counts = record_counts.withColumn(
        "partitions", F.count("*").over(Window.partitionBy("user_id"))
    )
    has_user = F.col("user_id").isNotNull()
    partition_stats = record_counts.groupBy("partition_no").agg(
        F.sum("records").alias("record_count"),
        F.count("user_id").alias("user_count"),
        F.count_if(has_user & (F.col("partitions") > 1)).alias("split_users"),
        F.min(F.when(has_user, F.struct(-F.col("records"), "user_id")))[
            "user_id"
        ].alias("top_user_id"),
        F.max(F.when(has_user, F.col("records")).otherwise(0)).alias("top_user_events"),
    )
    # An unpartitioned window is safe here: there is only one row per topic partition.
    record_share = F.col("record_count") / F.sum("record_count").over(
        Window.partitionBy()
    )
    return partition_stats.withColumn("record_share", record_share).select(
        "partition_no",
        "record_count",
        "record_share",
        "user_count",
        "split_users",
        "top_user_id",
        "top_user_events",
    )


def compute_delay_quantiles(
    timestamped_events: DataFrame, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Return exact event counts, maximum delay and approximate delay quantiles per minute of arrival."""
    delays = timestamped_events.select(
        interval_start(F.col("arrived_at"), 60).alias("minute_start"),
        arrival_delay().alias("delay"),
    )
    quantiles = F.percentile_approx("delay", list(_QUANTILES.values()), _ACCURACY)
    return delays.groupBy("minute_start").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("delay") > allowed_lateness).alias("late_count"),
        F.max("delay").alias("max_delay"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )
