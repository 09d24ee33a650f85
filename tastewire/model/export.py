"""Export a model in MLlib's ``ALSModel`` format, for applications that depend only on Spark."""

import json
import math
import time
from uuid import uuid4

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastewire.model.factors import SIDES, FactorModel
from tastewire.operators.frames import assign_block_positions, union_all
from tastewire.session import get_rows_per_task
from tastewire.storage.files import Folder
from tastewire.storage.tables import create_literal_df, read_output
from tastewire.storage.versions import add_writer_marker, retire

_LEAST_ID, _GREATEST_ID = -(2**31), 2**31 - 1
_ID_MAPPING_SCHEMA = "side STRING, entity_id BIGINT, stored_id INT, is_remapped BOOLEAN"
# Params of the exported model. Its input column names match the CSV exports.
_PARAMS = {
    "userCol": "userId",
    "itemCol": "movieId",
    "predictionCol": "prediction",
    "coldStartStrategy": "drop",
}


class ModelExport:
    """An export in ``folder``, loadable with ``ALSModel.load(model_path)``. Its ``ids`` table holds the id mapping.

    MLlib uses 32-bit ids. Ids in that range are stored unchanged; others are remapped to an id unused on their side.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.model_path = (self.folder / "model").path

    def write(self, model: FactorModel) -> None:
        """Export ``model``, replacing any previous export only after it passes a load-and-recommend smoke test."""
        metadata = {
            "class": "org.apache.spark.ml.recommendation.ALSModel",
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": self.spark.version,
            "uid": f"ALS_{uuid4().hex[:12]}",
            "paramMap": _PARAMS,
            "defaultParamMap": {},
            "rank": model.rank,
        }
        with self.folder.staging() as staged:
            union_all(
                *(_build_id_mapping(model, side) for side in SIDES)
            ).write.parquet((staged / "ids").path)
            id_mapping = read_output(
                staged / "ids", _ID_MAPPING_SCHEMA
            ).withColumnRenamed("entity_id", "id")
            for side in SIDES:
                mapped_vectors = model.vectors(side).join(
                    id_mapping.filter(F.col("side") == side), "id"
                )
                factors = mapped_vectors.select(
                    F.col("stored_id").alias("id"),
                    F.col("features").cast("array<float>"),
                )
                factors.write.parquet((staged / f"{side}Factors").path)
            create_literal_df(
                self.spark, [(json.dumps(metadata),)], "value STRING"
            ).write.text((staged / "metadata").path)
            if model.user_count and model.item_count:
                _smoke_test_model(ALSModel.load(staged.path))
            retire(self.folder, "model")
            add_writer_marker(staged).publish_as(self.folder / "model")

    def read(self) -> DataFrame:
        """Load the ``features`` through MLlib, with ``side``, ``entity_id``, ``stored_id`` and ``is_remapped``."""
        als_model = ALSModel.load(self.model_path)
        factors_by_side = zip(SIDES, (als_model.userFactors, als_model.itemFactors))
        stored_factors = union_all(
            *(
                factors.withColumn("side", F.lit(side))
                for side, factors in factors_by_side
            )
        )
        id_mapping = read_output(self.folder / "model" / "ids", _ID_MAPPING_SCHEMA)
        return id_mapping.join(
            stored_factors.withColumnRenamed("id", "stored_id"), ["side", "stored_id"]
        )


def _build_id_mapping(model: FactorModel, side: str) -> DataFrame:
    """Build one side's id mapping, matching out-of-range ids to unused 32-bit ids by position within each block."""
    ids = model.vectors(side).select(F.col("id").cast("bigint").alias("entity_id"))
    fits_int32 = F.col("entity_id").between(_LEAST_ID, _GREATEST_ID)
    num_blocks = max(1, math.ceil(ids.count() / get_rows_per_task(ids.sparkSession)))
    int32_ids = ids.filter(fits_int32).withColumn("stored_id", F.col("entity_id"))
    overflow_ids = assign_block_positions(
        ids.filter(~fits_int32), ["entity_id"], num_blocks
    )

    by_block = (
        overflow_ids.select("block")
        .union(int32_ids.select((F.col("stored_id") - _LEAST_ID) % num_blocks))
        .groupBy("block")
    )
    candidate_ids = by_block.count().select(
        "block", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("step")
    )
    candidate_ids = candidate_ids.withColumn(
        "stored_id", _LEAST_ID + F.col("step") * num_blocks + F.col("block")
    )
    position = F.row_number().over(Window.partitionBy("block").orderBy("step")) - 1
    unused_ids = candidate_ids.join(int32_ids, "stored_id", "left_anti").withColumn(
        "place", position
    )
    id_mapping = int32_ids.unionByName(
        overflow_ids.join(unused_ids, ["block", "place"]).select(int32_ids.columns)
    )
    return id_mapping.select(
        F.lit(side).alias("side"),
        "entity_id",
        F.col("stored_id").cast("int"),
        (~fits_int32).alias("is_remapped"),
    )


def _smoke_test_model(als_model: ALSModel) -> None:
    sample_user = als_model.userFactors.select(F.min("id").alias(_PARAMS["userCol"]))
    if als_model.recommendForUserSubset(sample_user, 1).isEmpty():
        raise RuntimeError("the exported model recommends nothing")
