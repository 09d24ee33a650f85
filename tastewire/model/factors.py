"""The factor model: one vector per user and per item, whose dot product predicts a rating."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.functions.vectors import dot
from tastewire.operators.frames import skew_aware_join, union_all
from tastewire.session import cores

SIDES = ("user", "item")


def estimate_vector_bytes(count: int, rank: int) -> int:
    """Estimate the executor memory used by ``count`` vectors, including ids and overhead."""
    return count * (8 * rank + 32)


def get_factor_rank(factors: DataFrame) -> int:
    """Return the vector dimension of a factor table, or 1 if it is empty."""
    first_row = factors.select(F.size("features")).first()
    return first_row[0] if first_row else 1


@dataclass(frozen=True, eq=False)
class FactorModel:
    """``users`` (``user_id``, ``features``) and ``items`` (``item_id``, ``features``) with unique 64-bit ids."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def from_tables(cls, users: DataFrame, items: DataFrame) -> "FactorModel":
        """Create a model from two factor tables, inferring the rank from their first vector."""
        return cls(
            users,
            items,
            get_factor_rank(items.select("features").union(users.select("features"))),
        )

    @cached_property
    def user_count(self) -> int:
        return self.users.count()

    @cached_property
    def item_count(self) -> int:
        return self.items.count()

    def cached(self) -> "FactorModel":
        """Return a copy of this model that is persisted on the executors until :meth:`release`.

        Users are partitioned by id, so joining them with a micro-batch never reshuffles them.
        """
        users = self.users.repartition(cores(self.users.sparkSession), "user_id")
        return FactorModel(users.persist(), self.items.persist(), self.rank)

    def release(self) -> None:
        self.users.unpersist()
        self.items.unpersist()

    def factors(self, side: str) -> DataFrame:
        return self.users if side == "user" else self.items

    def vectors(self, side: str) -> DataFrame:
        """Return one side's factors as ``id`` and ``features``."""
        return self.factors(side).select(F.col(f"{side}_id").alias("id"), "features")

    def size_bytes(self, side: str) -> int:
        """Estimate the executor memory used by one side's vectors."""
        return estimate_vector_bytes(
            self.user_count if side == "user" else self.item_count, self.rank
        )

    def with_features(self, df: DataFrame, side: str, how: str = "inner") -> DataFrame:
        """Join ``user_features`` or ``item_features`` onto ``df``."""
        lookup = self.factors(side).select(
            f"{side}_id", F.col("features").alias(f"{side}_features")
        )
        return skew_aware_join(df, lookup, f"{side}_id", self.size_bytes(side), how)

    def of_unknown_users(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose user has no vector."""
        return skew_aware_join(
            df,
            self.users.select("user_id"),
            "user_id",
            estimate_vector_bytes(self.user_count, 0),
            "left_anti",
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``is_cold_user``, ``is_cold_item`` and ``prediction`` (null for cold-start rows) to all ``pairs``."""
        joined = self.with_features(
            self.with_features(pairs, "user", "left"), "item", "left"
        )
        return joined.select(
            *pairs.columns,
            F.isnull("user_features").alias("is_cold_user"),
            F.isnull("item_features").alias("is_cold_item"),
            dot("user_features", "item_features", self.rank).alias("prediction"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` whose user and item are known, with their unclipped ``prediction``."""
        return (
            self.score(pairs)
            .filter("NOT is_cold_user AND NOT is_cold_item")
            .drop("is_cold_user", "is_cold_item")
        )

    def entities(self) -> DataFrame:
        """Return the union of user and item factors as ``side``, ``entity_id`` and ``features``."""
        tagged = (
            self.vectors(side).select(F.lit(side).alias("side"), "*") for side in SIDES
        )
        return union_all(*tagged).withColumnRenamed("id", "entity_id")

    def weights(self) -> DataFrame:
        """Return the factors in long format: one ``weight`` per ``side``, ``entity_id`` and ``dim``."""
        return explode_features(self.entities())


def explode_features(vectors: DataFrame) -> DataFrame:
    """Explode ``features`` into rows of ``dim`` (one-based) and ``weight``."""
    exploded = vectors.select("*", F.posexplode("features").alias("dim", "weight"))
    return exploded.withColumn("dim", F.col("dim") + 1).drop("features")
