"""Versioned model storage shared by training and serving."""

import math

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from tastewire.model.factors import SIDES, FactorModel
from tastewire.storage.files import Folder
from tastewire.storage.tables import create_literal_df, read_output
from tastewire.storage.versions import VersionedDataset

_METADATA_SCHEMA = "rank INT, fitted_until BIGINT"


class ModelStore:
    """A versioned model directory. Saves are atomic, so readers never see a partial model or a mix of versions.

    Set ``keep_replaced`` when a running job may still be reading the previous version.
    """

    def __init__(self, spark: SparkSession, path: str, keep_replaced: bool = False):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = VersionedDataset(self.folder, keep_replaced)

    def version(self) -> int:
        """Return the current version, which increases with every save and is 0 before the first."""
        return self._versions.number()

    def fitted_until(self) -> float:
        """Return the current model's exclusive arrival-time cutoff in seconds, or -inf if not trained on a stream."""
        cutoff = self._metadata(self.version()).fitted_until if self.version() else None
        return -math.inf if cutoff is None else cutoff

    def save(self, model: FactorModel, fitted_until: int | None = None) -> None:
        with self._versions.next() as staging_dir:
            for side in SIDES:
                factors = model.factors(side)
                typed_factors = factors.select(
                    F.col(f"{side}_id").cast("bigint"),
                    F.col("features").cast("array<float>"),
                )
                typed_factors.write.parquet((staging_dir / f"{side}_factors").path)
            create_literal_df(
                self.spark, [(model.rank, fitted_until)], _METADATA_SCHEMA
            ).write.json((staging_dir / "metadata").path)

    def load(self, version: int | None = None) -> FactorModel:
        """Load the current model or a given version. Also reads directories written by MLlib's ``ALSModel.save``."""
        version = version or self.version()
        if not version:
            return self._load_mllib()
        version_dir = self.folder / self._versions.name(version)
        if not version_dir.exists():
            raise FileNotFoundError(
                f"{self.folder.path} holds no model of version {version}"
            )
        users, items = (
            read_output(
                version_dir / f"{side}_factors",
                f"{side}_id BIGINT, features ARRAY<FLOAT>",
            )
            for side in SIDES
        )
        return FactorModel(users, items, self._metadata(version)["rank"])

    def _metadata(self, version: int) -> Row:
        return self.spark.read.json(
            (self.folder / self._versions.name(version) / "metadata").path,
            _METADATA_SCHEMA,
        ).first()

    def _load_mllib(self) -> FactorModel:
        if not (self.folder / "userFactors").exists():
            raise FileNotFoundError(f"no model has been saved in {self.folder.path}")
        model = ALSModel.load(self.folder.path)
        users, items = (
            factors.select(F.col("id").cast("bigint").alias(f"{side}_id"), "features")
            for side, factors in zip(SIDES, (model.userFactors, model.itemFactors))
        )
        return FactorModel(users, items, model.rank)
