"""ALS hyperparameter tuning by holdout error."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.model.als import AlsSettings, TrainingSet, fit_als
from tastewire.model.evaluation import RMSE_THRESHOLD, rmse
from tastewire.model.factors import FactorModel
from tastewire.operators.quantiles import exact_quantile
from tastewire.operators.ratings import (
    SEED,
    TRAIN_FRACTION,
    count_split_rows,
    split_ratings,
)
from tastewire.schemas import USER_ITEM_KEY
from tastewire.storage.scratch import materialize

log = logging.getLogger(__name__)

INITIAL_ALS_SETTINGS = AlsSettings()
RETUNE_ALS_SETTINGS = AlsSettings(rank=20, iterations=15, regularisation=0.05)
PARAM_GRID = tuple(
    AlsSettings(rank=rank, regularisation=penalty)
    for rank in (10, 20)
    for penalty in (0.05, 0.1)
)


class NoScorableRatingsError(ValueError):
    """Raised when no test rating has both its user and its item in the training set."""


@dataclass(frozen=True)
class Trial:
    """A fitted model and its metrics. ``test_rmse`` covers the ``scored_rows`` test ratings, excluding cold starts."""

    settings: AlsSettings
    model: FactorModel
    scored_rows: int
    train_rmse: float | None
    test_rmse: float | None


class HoldoutSplit:
    """A random train/test split of valid ratings, materialized so it is stable across trials and task retries."""

    def __init__(
        self,
        ratings: DataFrame,
        train_fraction: float = TRAIN_FRACTION,
        seed: int = SEED,
    ):
        self._split = materialize(
            split_ratings(ratings, train_fraction, seed).select(
                *USER_ITEM_KEY, "rating", "side"
            )
        )
        self.counts = count_split_rows(self._split).first()
        log.info(
            "split %d valid ratings into %d for training and %d for testing",
            *self.counts,
        )
        self.train = self._split.filter(F.col("side") == "train")
        self._training_set = TrainingSet(self.train)
        self._trials: dict[AlsSettings, Trial] = {}

    def trial(self, settings: AlsSettings) -> Trial:
        """Fit on the training set and compute train and test RMSE in one pass. Results are cached by ``settings``."""
        if settings not in self._trials:
            model = self._training_set.fit(settings)
            is_test = F.col("side") == "test"
            metrics = (
                model.predict(self._split)
                .agg(F.count_if(is_test), rmse(~is_test), rmse(is_test))
                .first()
            )
            log.info(
                "%s: %d test ratings scored, RMSE %s in training and %s in testing",
                settings,
                *metrics,
            )
            self._trials[settings] = Trial(settings, model, *metrics)
        return self._trials[settings]

    def gated_fit(self, rmse_threshold: float = RMSE_THRESHOLD) -> list[Trial]:
        """Fit a model, then retrain once with a larger one if the test RMSE exceeds ``rmse_threshold``.

        Callers should use the last trial, even if its RMSE is worse.
        """
        initial_trial = self.trial(INITIAL_ALS_SETTINGS)
        if initial_trial.test_rmse is None:
            raise NoScorableRatingsError(
                f"cannot judge the model: none of the {self.counts.test_rows} test ratings has a user and an item "
                f"that occur in the {self.counts.train_rows} training ratings"
            )
        return (
            [initial_trial, self.trial(RETUNE_ALS_SETTINGS)]
            if initial_trial.test_rmse > rmse_threshold
            else [initial_trial]
        )

    def search(
        self, grid: Sequence[AlsSettings] = PARAM_GRID, parallelism: int = 4
    ) -> list[Trial]:
        """Run a grid search and sort the trials by lowest test RMSE, then lower rank, then stronger regularisation."""
        with ThreadPoolExecutor(parallelism) as pool:
            wrap_target = inheritable_thread_target(self._split.sparkSession)
            futures = [
                pool.submit(copy_context().run, wrap_target(self.trial), settings)
                for settings in grid
            ]
        trials = (future.result() for future in futures)
        return sorted(
            trials,
            key=lambda t: (
                t.test_rmse or 0,
                t.settings.rank,
                -t.settings.regularisation,
            ),
        )


def backtest(
    ratings: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    settings: AlsSettings = INITIAL_ALS_SETTINGS,
) -> DataFrame:
    """Fit on the oldest ``train_fraction`` of valid ratings, including ties, and predict the rest except cold starts."""
    is_train = F.col("rated_at") <= F.lit(
        exact_quantile(ratings, "rated_at", train_fraction)
    )
    return fit_als(ratings.filter(is_train), settings).predict(
        ratings.filter(~is_train)
    )
