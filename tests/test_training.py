"""Tests for ALS training, validated against the training objective and held-out error."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tastewire.jobs import training as jobs
from tastewire.model.als import AlsSettings, TrainingSet, fit_als
from tastewire.model.evaluation import evaluate_rmse
from tastewire.model.factors import FactorModel
from tastewire.model.kernels import solve_non_negative
from tastewire.model.store import ModelStore
from tastewire.model.tuning import NoScorableRatingsError, backtest
from tastewire.operators.ratings import filter_valid_ratings
from tastewire.plans import inputs_sql, recommendations, training
from tastewire.plans.inputs import (
    read_live_ratings,
    model_in_service,
    read_stored_tallies,
    valid_history,
)
from tastewire.schemas import RATING_SCHEMA
from tastewire.session import ROWS_PER_TASK_CONF
from tastewire.sources.ratings_csv import read_ratings_csv
from tastewire.storage.tables import read_table, table_path
from tests.compare import assert_same_rows, to_pandas, collect_rows, run_sql, settings
from tests.tables import to_arrow_table, make_event, write_tables


@pytest.fixture(params=["tiny", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pivot_weights(weights, id_col):
    return weights.pivot(index=id_col, columns="dim", values="weight").astype(
        np.float64
    )


def loss(vector, fixed_factors, ratings):
    return ((fixed_factors @ vector - ratings) ** 2).sum() + 0.1 * len(ratings) * (
        vector**2
    ).sum()


def solve_optimal_vectors(entity_ids, fixed_factors, ratings):
    """Solve for each entity's optimal non-negative vector by coordinate descent, given ``fixed_factors``."""
    unique_ids, inverse_indices = np.unique(entity_ids, return_inverse=True)
    gram = np.zeros((len(unique_ids), 10, 10))
    rhs = np.zeros((len(unique_ids), 10))
    np.add.at(
        gram,
        inverse_indices,
        fixed_factors[:, :, None] * fixed_factors[:, None, :] + 0.1 * np.eye(10),
    )
    np.add.at(rhs, inverse_indices, fixed_factors * ratings[:, None])
    solution = np.zeros_like(rhs)
    for _, dim in product(range(1500), range(10)):
        step = (rhs[:, dim] - (gram[:, dim] * solution).sum(axis=1)) / gram[:, dim, dim]
        solution[:, dim] = np.maximum(0, solution[:, dim] + step)
    return pd.DataFrame(solution, unique_ids)


def assert_nearly_optimal(weights, ratings):
    """Assert that re-solving only the user or only the item factors lowers the objective by at most 5%."""
    assert np.isfinite(weights.weight).all() and (weights.weight >= 0).all()
    targets = ratings.rating.to_numpy(np.float64)
    user_factors, item_factors = (
        pivot_weights(weights[weights.side == side], "entity_id")
        .loc[ratings[f"{side}_id"]]
        .to_numpy()
        for side in ("user", "item")
    )

    def objective(left, right):
        return (((left * right).sum(axis=1) - targets) ** 2).sum() + 0.1 * (
            (left**2).sum() + (right**2).sum()
        )

    assert np.sqrt(
        (((user_factors * item_factors).sum(axis=1) - targets) ** 2).mean()
    ) < max(0.3, targets.std())
    for entity_ids, fixed_factors in (
        (ratings.user_id, item_factors),
        (ratings.item_id, user_factors),
    ):
        optimal_factors = (
            solve_optimal_vectors(entity_ids, fixed_factors, targets)
            .loc[entity_ids]
            .to_numpy()
        )
        assert objective(optimal_factors, fixed_factors) >= 0.95 * objective(
            user_factors, item_factors
        )


def test_fit_covers_all_ids_and_is_nearly_optimal(spark, data_dir):
    weights = to_pandas(training.als_fit(spark, data_dir))
    ratings = to_pandas(valid_history(spark, data_dir))
    assert_nearly_optimal(weights, ratings)
    for side in ("user", "item"):
        counts = (
            weights[(weights.side == side) & (weights.dim == 10)]
            .set_index("entity_id")
            .rating_count
        )
        assert counts.to_dict() == ratings[f"{side}_id"].value_counts().to_dict()


def test_skewed_ids_are_split_for_training_and_merged_afterwards(spark, awkward):
    ratings_df = valid_history(spark, awkward).union(valid_history(spark, awkward))
    with settings(spark, {ROWS_PER_TASK_CONF: 150}):
        training_set = TrainingSet(ratings_df)
        weights = to_pandas(training_set.fit().weights())
    original = to_pandas(ratings_df)
    slotted = to_pandas(training_set.slotted)
    assert len(slotted) == len(original)
    for side in ("user", "item"):
        assert (
            slotted[f"{side}_slot"].value_counts().max()
            < 180
            < 300
            < original[f"{side}_id"].value_counts().max()
        )
    assert_nearly_optimal(weights, original)


@pytest.mark.parametrize(
    "query",
    [
        training.als_fit,
        training.als_temporal_backtest,
        training.als_refresh,
        training.als_fold_in,
        recommendations.recommend_newcomers,
    ],
)
def test_empty_ratings_return_no_rows(spark, empty, query):
    assert collect_rows(query(spark, empty)) == []


def test_training_counts_all_valid_rows_and_beats_mean_baseline(spark, data_dir):
    summary = training.train_recommender(spark, data_dir).first()
    valid_ratings = to_pandas(
        filter_valid_ratings(
            read_ratings_csv(spark, table_path(data_dir, "rating_lines"))
        )
    )
    assert (
        summary.valid_rows
        == summary.train_rows + summary.test_rows
        == len(valid_ratings)
    )
    assert 0 < summary.scored_rows <= summary.test_rows
    assert summary.refitted == (summary.first_rmse > 1.5)
    assert summary.refitted or (summary.model_rank, summary.final_rmse) == (
        10,
        summary.first_rmse,
    )
    assert summary.train_rmse < valid_ratings.rating.std()


def test_training_from_csv_refits_above_rmse_threshold_and_replaces_model(
    spark, small, tmp_path
):
    (tmp_path / "csv").mkdir()
    for name, lines in (
        to_pandas(read_table(spark, small, "rating_lines")).groupby("file_name").line
    ):
        (tmp_path / "csv" / name).write_text("\n".join(lines))
    paths = str(tmp_path / "csv"), str(tmp_path / "model")

    full_summary = jobs.train_recommender(spark, *paths).summary.first()
    assert not full_summary.refitted and full_summary.final_rmse < 1.5
    report = jobs.train_recommender(spark, *paths, sample_fraction=0.5, gate=0)
    sampled_summary = report.summary.first()
    assert sampled_summary.valid_rows == pytest.approx(
        full_summary.valid_rows / 2, rel=0.05
    )
    assert (
        sampled_summary.refitted
        and sampled_summary.final_rmse != sampled_summary.first_rmse
    )
    assert sampled_summary.model_rank == ModelStore(spark, paths[1]).load().rank == 20
    assert [row.rank_no for row in report.preview.collect()] == [1, 2, 3, 4, 5] * 5


@pytest.mark.parametrize("count", [0, 30])
def test_training_raises_when_all_test_ratings_are_cold_start(spark, tmp_path, count):
    lines = [(i, "a.csv", f"{i},{i},4,0") for i in range(count)]
    with pytest.raises(NoScorableRatingsError, match="cannot judge the model"):
        training.train_recommender(spark, write_tables(tmp_path, rating_lines=lines))


def test_retune_shares_first_attempt_across_rmse_thresholds(spark, tiny):
    forced_first, forced_second, default_first = collect_rows(
        training.als_retune(spark, tiny)
    )
    assert (
        default_first[:5] == (1.5, 1, 10, 10, 0.1)
        and default_first[6] <= 1.5
        and default_first[7]
    )
    assert forced_first == (0.0, *default_first[1:7], False)
    assert (
        forced_second[:6] == (0.0, 2, 20, 15, 0.05, default_first[5])
        and forced_second[7]
    )


def test_grid_search_saves_best_model(spark, awkward, tmp_path):
    grid = to_pandas(
        jobs.search_settings(read_table(spark, awkward, "ratings"), str(tmp_path))
    )
    assert sorted(zip(grid.model_rank, grid.regularisation)) == [
        (10, 0.05),
        (10, 0.1),
        (20, 0.05),
        (20, 0.1),
    ]
    assert list(grid.is_best) == list(grid.test_rmse == grid.test_rmse.min())
    assert grid.scored_rows.nunique() == 1
    best = grid[grid.is_best].iloc[0]
    saved_model = ModelStore(spark, str(tmp_path)).load()
    metrics = evaluate_rmse(saved_model, valid_history(spark, awkward)).first()
    expected_sse = best.test_rmse**2 * best.scored_rows + best.train_rmse**2 * (
        metrics.scored_rows - best.scored_rows
    )
    assert saved_model.rank == best.model_rank
    assert metrics.rmse**2 * metrics.scored_rows == pytest.approx(expected_sse)


def test_backtest_scores_only_post_cutoff_ratings_with_known_ids(spark, data_dir):
    expected_sql = f"""
        WITH {inputs_sql.HISTORY_CTE},
        cutoff AS (SELECT min(rated_at) AS t FROM (FROM history QUALIFY cume_dist() OVER (ORDER BY rated_at) >= 0.8)),
        old AS (FROM history WHERE rated_at <= (FROM cutoff))
        FROM history SEMI JOIN old a USING (user_id) SEMI JOIN old b USING (item_id) WHERE rated_at > (FROM cutoff)"""
    predictions_df = training.als_temporal_backtest(spark, data_dir)
    assert_same_rows(predictions_df.drop("prediction"), run_sql(expected_sql, data_dir))
    assert (to_pandas(predictions_df).prediction >= 0).all()


def test_backtest_does_not_leak_future_ratings_into_training(spark, small):
    ratings_df = valid_history(spark, small)
    predictions = to_pandas(backtest(ratings_df))
    assert np.sqrt(((predictions.prediction - predictions.rating) ** 2).mean()) <= 1.5
    perturbed_expr = (
        f"IF(rated_at >= {predictions.rated_at.min()}, 0.5F, rating) AS rating"
    )
    perturbed_predictions = to_pandas(
        backtest(
            ratings_df.selectExpr("user_id", "item_id", perturbed_expr, "rated_at")
        )
    )
    np.testing.assert_allclose(
        np.sort(perturbed_predictions.prediction),
        np.sort(predictions.prediction),
        atol=1e-3,
    )


def test_refresh_deduplicates_user_item_pairs_preferring_live_ratings(spark, data_dir):
    expected_sql = f"""
        WITH {inputs_sql.HISTORY_CTE}, {inputs_sql.VALID_EVENTS_CTE},
        kept AS (
            FROM (SELECT user_id, item_id, rating, 0 AS is_live, rated_at AS t FROM history
                  UNION ALL SELECT user_id, item_id, rating, 1, epoch_us(arrived_at) FROM live)
            QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY is_live DESC, t DESC, rating DESC) = 1)
        SELECT 'user' AS side, user_id AS entity_id, count(*) AS rating_count, avg(rating) AS avg_rating,
               user_id NOT IN (SELECT user_id FROM user_factors) AS is_new FROM kept GROUP BY user_id
        UNION ALL
        SELECT 'item', item_id, count(*), avg(rating), item_id NOT IN (SELECT item_id FROM item_factors)
        FROM kept GROUP BY item_id"""
    report_df = training.als_refresh(spark, data_dir)
    assert_same_rows(report_df.drop("fit_rmse"), run_sql(expected_sql, data_dir))
    errors_by_side = (
        to_pandas(report_df)
        .assign(squares=lambda pdf: pdf.fit_rmse**2 * pdf.rating_count)
        .groupby("side")
    )
    item_rmse, user_rmse = np.sqrt(
        errors_by_side.squares.sum() / errors_by_side.rating_count.sum()
    )
    assert item_rmse == pytest.approx(user_rmse) and item_rmse < 0.8


def test_fold_in_vectors_minimise_loss(spark, data_dir):
    new_user_ratings_sql = f"""
        WITH {inputs_sql.VALID_EVENTS_CTE}
        FROM live ANTI JOIN user_factors USING (user_id) NATURAL JOIN item_factors"""
    ratings = run_sql(new_user_ratings_sql, data_dir).to_pandas()
    features = np.stack(ratings.features).astype(float)
    expected = solve_optimal_vectors(
        ratings.user_id, features, ratings.rating.to_numpy(float)
    )
    actual = to_pandas(training.als_fold_in(spark, data_dir))
    assert list(pivot_weights(actual, "user_id").index) == list(expected.index)
    np.testing.assert_allclose(pivot_weights(actual, "user_id"), expected, atol=1e-6)
    for row in actual[actual.dim == 1].itertuples():
        user_ratings = ratings[ratings.user_id == row.user_id]
        assert row.rating_count == len(user_ratings)
        assert row.loss == pytest.approx(
            loss(
                expected.loc[row.user_id].to_numpy(),
                np.stack(user_ratings.features),
                user_ratings.rating,
            )
        )


def test_new_users_get_top_unrated_items_for_fold_in_vectors(spark, data_dir):
    user_factors = pivot_weights(
        to_pandas(training.als_fold_in(spark, data_dir)), "user_id"
    )
    item_factors = (
        to_pandas(read_table(spark, data_dir, "item_factors"))
        .set_index("item_id")
        .features
    )
    rated_items = (
        to_pandas(read_live_ratings(spark, data_dir))
        .groupby("user_id")
        .item_id.unique()
    )
    recs = to_pandas(recommendations.recommend_newcomers(spark, data_dir)).sort_values(
        "rank_no"
    )
    assert sorted(recs.user_id.unique()) == list(user_factors.index) != []
    for user_id, user_recs in recs.groupby("user_id"):
        scores = pd.Series(
            np.stack(item_factors) @ user_factors.loc[user_id].to_numpy(),
            item_factors.index,
        )
        unrated_scores = scores.drop(rated_items[user_id], errors="ignore")
        np.testing.assert_allclose(
            user_recs.score, unrated_scores.nlargest(5), atol=1e-5
        )
        np.testing.assert_allclose(
            user_recs.score, unrated_scores[user_recs.item_id], atol=1e-5
        )


def test_adding_new_users_preserves_existing_factors(spark, awkward, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    events_df = read_table(spark, awkward, "interactions")
    model = model_in_service(spark, awkward)
    store.save(model)
    added_count = jobs.admit_newcomers(events_df, store)
    assert added_count == store.load().user_count - model.user_count > 0
    assert model.weights().exceptAll(store.load().weights()).isEmpty()
    assert (jobs.admit_newcomers(events_df, store), store.version()) == (0, 2)


@pytest.mark.parametrize("scale", [1e-3, 1, 1e3])
def test_solver_satisfies_kkt_conditions_on_degenerate_systems(scale):
    rng = np.random.default_rng(5)
    fixed_factors = (
        rng.integers(0, 3, (3000, 6, 10)) * rng.integers(0, 2, (3000, 1, 10)) * scale
    )
    gram = fixed_factors.transpose(0, 2, 1) @ fixed_factors + 0.6 * np.eye(10)
    rhs = (fixed_factors * rng.choice([0.5, 5.0], (3000, 6, 1))).sum(axis=1)
    upper_indices = np.triu_indices(10)
    arrow_solution = solve_non_negative(
        pa.array(list(gram[:, upper_indices[0], upper_indices[1]])), pa.array(list(rhs))
    )
    solution = np.array(arrow_solution.to_pylist())
    gradient = ((gram @ solution[..., None])[..., 0] - rhs) / scale
    assert (
        (solution >= 0).all()
        and (gradient > -1e-6).all()
        and (abs(gradient[solution > 0]) < 1e-6).all()
    )


def test_trained_model_serves_recommendations_for_all_known_active_users(
    spark, data_dir
):
    recs = to_pandas(training.train_then_serve(spark, data_dir)).sort_values(
        ["user_id", "rank_no"]
    )
    valid_ratings = to_pandas(
        filter_valid_ratings(
            read_ratings_csv(spark, table_path(data_dir, "rating_lines"))
        )
    )
    batch_counts = (
        to_pandas(read_stored_tallies(spark, data_dir))
        .groupby("user_id")
        .batch_start.nunique()
    )
    expected = batch_counts[batch_counts.index.isin(valid_ratings.user_id)]
    assert list(zip(recs.user_id, recs.batch_count)) == [
        entry for entry in expected.items() for _ in range(5)
    ]
    assert (
        recs.item_id.isin(valid_ratings.item_id).all()
        and not recs.duplicated(["user_id", "item_id"]).any()
    )
    assert (np.diff(recs.score.to_numpy().reshape(-1, 5)) <= 0).all() and (
        recs.score >= 0
    ).all()


def test_served_recommendations_have_highest_scores(spark, awkward, monkeypatch):
    model_paths = []
    original_train = jobs.train_if_missing
    monkeypatch.setattr(
        jobs,
        "train_if_missing",
        lambda *args: model_paths.append(args[-1]) or original_train(*args),
    )
    recs = to_pandas(training.train_then_serve(spark, awkward)).sort_values("rank_no")
    model = ModelStore(spark, model_paths[0]).load()
    user_factors = to_pandas(model.users).set_index("user_id").features
    item_factors = np.stack(to_pandas(model.items).features)
    for user_id, user_recs in recs.groupby("user_id"):
        np.testing.assert_allclose(
            user_recs.score,
            np.sort(item_factors.astype(float) @ user_factors[user_id])[:-6:-1],
            atol=1e-9,
        )


def test_fit_with_fixed_blocks_is_independent_of_core_count(spark, small, monkeypatch):
    factors_per_run = []
    for num_cores in (1, 8):
        monkeypatch.setattr(
            "tastewire.model.als.cores", lambda _, count=num_cores: count
        )
        model = fit_als(
            valid_history(spark, small), AlsSettings(iterations=2, blocks=3)
        )
        factors_per_run.append(
            np.stack(to_pandas(model.items).sort_values("item_id").features)
        )
    np.testing.assert_allclose(*factors_per_run, atol=1e-4)


def test_candidate_is_promoted_only_if_better_and_within_rmse_threshold(
    spark, tmp_path
):
    def make_events_df(*ratings):
        return spark.createDataFrame(
            to_arrow_table(
                "interactions", [make_event(*rating, 0) for rating in ratings]
            )
        )

    history_df = spark.createDataFrame(
        [(user, item, 4.0, 1) for user in (1, 2) for item in (10, 11, 12)],
        RATING_SCHEMA,
    )
    user_factors_df = spark.createDataFrame(
        [(1, [1.0]), (3, [1.0])], "user_id BIGINT, features ARRAY<FLOAT>"
    )
    item_factors_df = spark.createDataFrame(
        [(10, [2.0])], "item_id BIGINT, features ARRAY<FLOAT>"
    )
    store = ModelStore(spark, str(tmp_path))
    store.save(FactorModel(user_factors_df, item_factors_df, 1))
    for live_df, max_rmse in (
        (make_events_df((3, 10, 4.0)), 1.5),
        (make_events_df((1, 10, 2.5)), 1.5),
        (make_events_df((1, 10, 5.0)), 0.5),
    ):
        assert (
            collect_rows(
                jobs.promote_if_better(history_df, live_df, store, max_rmse).where(
                    "in_service"
                )
            )[0][0]
            == "current"
        )
    assert store.version() == 1
    live_df = make_events_df(
        (1, 10, 4.0),
        (1, 10, 4.0),
        (2, 11, 1.0),
        (2, 12, 1.0),
        (3, 10, 2.0),
        (1, 10, 9.0),
    )
    assert collect_rows(jobs.promote_if_better(history_df, live_df, store)) == [
        ("candidate", 2, 3, 4, 2, pytest.approx(0.1, abs=0.1), True),
        ("current", 2, 1, 3, 2, 2.0, False),
    ]
    assert (
        store.load().rank == 10
        and spark.read.json(str(tmp_path / "promotions")).count() == 8
    )


@pytest.mark.parametrize("tables", ["small", "empty"])
def test_promotion_leaves_exactly_one_model_in_service(spark, request, tables):
    candidate, current = collect_rows(
        training.model_promotion(spark, request.getfixturevalue(tables))
    )
    assert candidate[-1] != current[-1] and (tables == "empty" or candidate[-2] <= 1.5)


def test_serving_resumes_without_refitting(spark, awkward, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save(model_in_service(spark, awkward))
    jobs.train_if_missing(spark, table_path(awkward, "rating_lines"), str(tmp_path))
    assert store.version() == 1
