"""Non-negative alternating least squares (ALS), using MLlib or, when it shuffles less, a broadcast-based solver."""

import logging
import math
import time
from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.functions.vectors import mean_vector
from tastewire.model.baskets import Baskets, normal_equation_size
from tastewire.model.factors import SIDES, FactorModel, estimate_vector_bytes
from tastewire.model.fold_in import REGULARISATION, solve_factors
from tastewire.operators.frames import (
    explode_by_entity,
    skew_aware_join,
    assign_block_positions,
)
from tastewire.operators.ratings import SEED
from tastewire.schemas import USER_ITEM_KEY
from tastewire.session import get_als_blocks, cores, fits_broadcast, get_rows_per_task
from tastewire.storage.scratch import materialize, get_checkpoint_root
from tastewire.storage.tables import create_literal_df

log = logging.getLogger(__name__)

_INT_RANGE = (-(2**31), 2**31 - 1)
_MIN_ROWS_PER_BLOCK = 25_000
_MIN_ROWS_PER_SPLIT = 250_000
_SLOT_BYTES = 64
_MAX_EQUATION_BYTES = 256 << 20


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. A vector's L2 penalty is ``regularisation`` times its rating count times its squared norm.

    MLlib initialises factors randomly per block. Set ``blocks`` to get the same model on any number of cores;
    by default the block count is derived from the number of ratings and cores.
    """

    rank: int = 10
    iterations: int = 10
    regularisation: float = REGULARISATION
    seed: int = SEED
    blocks: int | None = None


def fit_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit an ALS model on valid ratings."""
    return TrainingSet(ratings, settings.blocks).fit(settings)


class TrainingSet:
    """Valid ratings, preprocessed once for reuse across fits. ``counts`` holds the ``rating_count`` of every id.

    MLlib accepts only 32-bit ids and processes all ratings of an id in one task. If a side has out-of-range ids or
    hot keys, its ids are mapped to 32-bit surrogate keys (*slots*), and any id with too many ratings for one task is
    salted across several slots. After the fit, each salted id is re-solved as one vector over all of its ratings.

    If users far outnumber items, MLlib only initialises the factors and the iterations run on :class:`Baskets`.
    The resulting model is the same up to rounding error.
    """

    def __init__(self, ratings: DataFrame, blocks: int | None = None):
        self.spark = ratings.sparkSession
        self._ratings = ratings.select(*USER_ITEM_KEY, "rating")
        by_entity = explode_by_entity(self._ratings).groupBy("side", "entity_id")
        self.counts = materialize(by_entity.agg(F.count("*").alias("rating_count")))
        side_stats = self.counts.groupBy("side").agg(
            F.count("*").alias("ids"),
            F.sum("rating_count").alias("ratings"),
            F.max("rating_count").alias("busiest"),
            F.bool_or(~F.col("entity_id").between(*_INT_RANGE)).alias("has_wide_ids"),
        )
        self._sides = {row.side: row for row in side_stats.collect()}
        self.size = self._sides["user"].ratings if self._sides else 0

        task_rows = get_rows_per_task(self.spark)
        usable_cores = min(
            cores(self.spark), math.ceil(self.size / _MIN_ROWS_PER_BLOCK)
        )
        self._blocks = (
            blocks
            or get_als_blocks(self.spark)
            or max(1, usable_cores, math.ceil(self.size / task_rows))
        )
        self._slot_rows = min(
            task_rows, max(_MIN_ROWS_PER_SPLIT, self.size // self._blocks)
        )
        self._split_sides = [
            side
            for side in SIDES
            if self.size and self._sides[side].busiest > self._slot_rows
        ]
        remapped_sides = (
            side
            for side, row in self._sides.items()
            if row.has_wide_ids or side in self._split_sides
        )
        self._slots = {side: self._number(side) for side in remapped_sides}
        self.slotted = self._deal()
        self._baskets = (
            Baskets(self.slotted, self._blocks)
            if self.size and self._has_few_items()
            else None
        )

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Fit a model and log the training time. Return an empty model if there are no ratings."""
        if not self.size:
            empty = (
                create_literal_df(
                    self.spark, [], f"{side}_id BIGINT, features ARRAY<FLOAT>"
                )
                for side in SIDES
            )
            return FactorModel(*empty, settings.rank)
        # MLlib truncates its lineage only if a checkpoint directory is set.
        get_checkpoint_root(self.spark)
        estimator = ALS(
            userCol="user_slot",
            itemCol="item_slot",
            nonnegative=True,
            seed=settings.seed,
        )
        estimator.setParams(
            rank=settings.rank,
            maxIter=settings.iterations,
            regParam=settings.regularisation,
        )
        start_time = time.monotonic()
        slot_factors = self._alternate(
            estimator.setNumBlocks(settings.blocks or self._blocks), settings
        )
        users, items = (
            self._by_id(side, factors, settings.rank)
            for side, factors in zip(SIDES, slot_factors)
        )
        model = FactorModel(users, items, settings.rank)
        for side in self._split_sides:
            model = self._solve_hot_ids(model, side, settings.regularisation)
        log.info(
            "fitted %s on %d ratings in %.2f s",
            settings,
            self.size,
            time.monotonic() - start_time,
        )
        return model

    def _alternate(
        self, estimator: ALS, settings: AlsSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Run ALS and return the user and item factors, keyed by slot."""
        # Without regularisation the normal equations may be singular, which only MLlib's solver handles.
        if (
            self._baskets
            and self._has_few_items(settings.rank)
            and settings.regularisation
            and settings.iterations
        ):
            initial_factors = (
                estimator.setMaxIter(0).fit(self._baskets.one_rating_each()).userFactors
            )
            return self._baskets.alternate(
                initial_factors,
                settings.rank,
                settings.iterations,
                settings.regularisation,
            )
        als_model = estimator.fit(self.slotted)
        return als_model.userFactors, als_model.itemFactors

    def _has_few_items(self, rank: int = AlsSettings.rank) -> bool:
        """Return whether all item equations fit in one task and are cheaper to shuffle than MLlib's vectors."""
        max_slots = self._sides["item"].ids + self._most_splits
        equation_bytes = max_slots * normal_equation_size(rank) * 8
        vector_copies = sum(
            min(self.size, stats.ids * self._blocks) for stats in self._sides.values()
        )
        fits_in_memory = equation_bytes <= _MAX_EQUATION_BYTES and fits_broadcast(
            self.spark, estimate_vector_bytes(max_slots, rank)
        )
        return (
            fits_in_memory and equation_bytes * self._blocks < vector_copies * rank * 4
        )

    @property
    def _most_splits(self) -> int:
        """Upper bound on the number of salted ids per side, and on the extra slots they add."""
        return self.size // self._slot_rows

    def _number(self, side: str) -> DataFrame:
        """Assign a unique 32-bit ``slot`` to each combination of id and salt (``piece``)."""
        key = f"{side}_id"
        salt = F.explode(
            F.sequence(F.lit(1), F.ceil(F.col("rating_count") / self._slot_rows))
        )
        salted_ids = self.counts.filter(F.col("side") == side).select(
            F.col("entity_id").alias(key), salt.alias("piece")
        )
        num_blocks = math.ceil(
            (self._sides[side].ids + self._most_splits) / self._slot_rows
        )
        slot = (F.col("place") * num_blocks + F.col("block")).alias("slot")
        return materialize(
            assign_block_positions(salted_ids, [key, "piece"], num_blocks).select(
                key, "piece", slot
            )
        )

    def _deal(self) -> DataFrame:
        """Return the ratings keyed by ``user_slot`` and ``item_slot``, spreading salted ids across their slots."""
        slotted = self._ratings
        for side in SIDES:
            key = f"{side}_id"
            if side not in self._slots:
                slotted = slotted.withColumn(f"{side}_slot", F.col(key).cast("int"))
                continue
            id_slots = (
                self._slots[side]
                .groupBy(key)
                .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
            )
            slot_index = F.pmod(
                F.hash(F.lit(side), F.monotonically_increasing_id()), F.size("slots")
            )
            slotted = skew_aware_join(
                slotted,
                id_slots,
                key,
                (self._sides[side].ids + self._most_splits) * _SLOT_BYTES,
            )
            slotted = slotted.withColumn(
                f"{side}_slot", F.get("slots", slot_index)
            ).drop("slots")
        slotted = slotted.select("user_slot", "item_slot", "rating")
        return materialize(slotted) if self._slots else slotted

    def _by_id(self, side: str, factors: DataFrame, rank: int) -> DataFrame:
        """Map factors back to their original ids and materialize them so that executor loss does not force a refit.

        An id with several slots is initialised to the mean of their vectors.
        """
        key = f"{side}_id"
        if side not in self._slots:
            return materialize(
                factors.select(F.col("id").cast("bigint").alias(key), "features")
            )
        factors_with_ids = factors.withColumnRenamed("id", "slot").join(
            self._slots[side], "slot"
        )
        mean = mean_vector("features", rank).cast("array<float>")
        return materialize(factors_with_ids.groupBy(key).agg(mean.alias("features")))

    def _solve_hot_ids(
        self, model: FactorModel, side: str, regularisation: float
    ) -> FactorModel:
        key = f"{side}_id"
        hot_ids = self._slots[side].filter(F.col("piece") == 2).select(key)
        ratings = skew_aware_join(
            self._ratings, hot_ids, key, self._most_splits * _SLOT_BYTES
        )
        solved = solve_factors(model, ratings, side, regularisation).select(
            key, F.col("features").cast("array<float>")
        )
        factors = materialize(
            model.factors(side).join(hot_ids, key, "left_anti").unionByName(solved)
        )
        return (
            replace(model, users=factors)
            if side == "user"
            else replace(model, items=factors)
        )
