"""The bias baseline for evaluating factor models: global mean rating plus a user bias and an item bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastewire.operators.frames import skew_aware_join, union_all
from tastewire.schemas import USER_ITEM_KEY
from tastewire.session import cores, default_settings, fits_broadcast
from tastewire.storage.scratch import materialize

ITERATIONS = 10
DAMPING = 10

_BIAS_ROW_BYTES = 48
_ITERATIONS_PER_PLAN = 5
# Omit stage ids from generated class names so that all iterations reuse the same compiled classes.
_CODEGEN_CACHE_CONF = {"spark.sql.codegen.useIdInClassName": "false"}


def fit_biases(
    ratings: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the ``rating_count`` and ``baseline`` (global mean plus bias) for each ``side`` and ``entity_id``.

    Item and user biases are updated alternately. Each is the sum of residuals after subtracting the mean and the other
    side's bias, divided by the count plus ``damping``, which shrinks ids with few ratings towards the mean.

    Ratings are aggregated per user-item pair, so no user has more rows than there are items, and partitioned by user
    once. Each iteration then shuffles only partial sums per item.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    totals = ratings.groupBy(*USER_ITEM_KEY).agg(
        F.count("*").alias("times"), F.sum("rating").alias("total")
    )
    num_partitions = max(cores(ratings.sparkSession), ratings.rdd.getNumPartitions())
    pairs = (
        totals.repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    try:
        with default_settings(ratings.sparkSession, _CODEGEN_CACHE_CONF):
            return materialize(_alternate(pairs, iterations, damping))
    finally:
        pairs.unpersist()


def _alternate(pairs: DataFrame, iterations: int, damping: float) -> DataFrame:
    global_mean, item_count = pairs.agg(
        F.sum("total") / F.sum("times"), F.count_distinct("item_id")
    ).first()
    baseline = F.lit(global_mean) + F.col("offset")
    count = F.sum("times")
    residual = F.sum(F.col("total") - F.col("times") * baseline)
    bias_aggs = count.alias("rating_count"), (residual / (count + damping)).alias(
        "offset"
    )
    user_window = Window.partitionBy("user_id")
    user_bias = residual.over(user_window) / (count.over(user_window) + damping)
    item_bytes = item_count * _BIAS_ROW_BYTES
    # A non-broadcast lookup join reads its table twice, so chaining them would double the plan size every iteration.
    materialize_interval = (
        _ITERATIONS_PER_PLAN if fits_broadcast(pairs.sparkSession, item_bytes) else 1
    )

    with_user_biases = pairs.withColumn("offset", F.lit(0.0))
    for remaining in reversed(range(iterations)):
        item_biases = with_user_biases.groupBy("item_id").agg(*bias_aggs)
        if remaining % materialize_interval == 0:
            item_biases = materialize(item_biases)
        with_item_biases = skew_aware_join(
            pairs, item_biases.select("item_id", "offset"), "item_id", item_bytes
        )
        with_user_biases = with_item_biases.withColumn("offset", user_bias)
    user_biases = with_item_biases.groupBy("user_id").agg(*bias_aggs)

    def select_baselines(side: str, biases: DataFrame) -> DataFrame:
        entity_cols = F.lit(side).alias("side"), F.col(f"{side}_id").alias("entity_id")
        return biases.select(*entity_cols, "rating_count", baseline.alias("baseline"))

    return union_all(
        select_baselines("user", user_biases), select_baselines("item", item_biases)
    )
