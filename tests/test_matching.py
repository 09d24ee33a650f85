"""Test exact and approximate vector search against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from tastewire.jobs.training import precompute_recommendations
from tastewire.model.approximate import shortlist_recommendations, find_similar_users
from tastewire.model.corating import find_corated_items
from tastewire.model.factors import FactorModel, estimate_vector_bytes
from tastewire.model.matching import VectorIndex
from tastewire.model.recommend import recommend_users_for_items
from tastewire.plans import recommendations, recommendations_sql
from tastewire.plans.inputs import model_in_service, valid_history
from tastewire.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tastewire.storage.tables import create_literal_df, read_table
from tests.compare import (
    assert_same_rows,
    get_final_plan,
    to_pandas,
    collect_rows,
    run_sql,
    settings,
)

STRATEGIES = {
    "candidates broadcast": {},
    "queries broadcast": {
        BROADCAST_BYTES_CONF: estimate_vector_bytes(60, 4),
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    },
    "tiles": {BROADCAST_BYTES_CONF: 0, ROWS_PER_TASK_CONF: 25},
}


def vectors(spark, matrix, id_col="id"):
    features = pa.array(list(matrix.astype(np.float32)), pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table(
            {id_col: pa.array(range(len(matrix)), pa.int64()), "features": features}
        )
    )


def to_factor_matrix(factors_df):
    factors_pdf = to_pandas(factors_df).sort_values(factors_df.columns[0])
    return factors_pdf.iloc[:, 0].to_numpy(), np.stack(factors_pdf.features).astype(
        np.float64
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(matches_df, query_ids, candidate_ids, exact_scores):
    """Assert that each query has five distinct matches with correct scores in descending order, and return recall@5."""
    matches_pdf = to_pandas(
        matches_df.toDF("id", "rank_no", "match_id", "score")
    ).sort_values(["id", "rank_no"])
    assert list(matches_pdf.id) == list(np.repeat(query_ids, 5))
    assert list(matches_pdf.rank_no) == [1, 2, 3, 4, 5] * len(query_ids)
    assert not matches_pdf.duplicated(["id", "match_id"]).any()
    match_scores = matches_pdf.score.to_numpy().reshape(-1, 5)
    candidate_indices = np.searchsorted(candidate_ids, matches_pdf.match_id).reshape(
        -1, 5
    )
    np.testing.assert_allclose(
        match_scores,
        np.take_along_axis(exact_scores, candidate_indices, axis=1),
        atol=1e-12,
    )
    assert (np.diff(match_scores) <= 1e-9).all()
    return (match_scores >= np.sort(exact_scores)[:, [-5]] - 1e-6).mean()


def compute_neighbour_recall(factors_df, matches_df):
    ids, matrix = to_factor_matrix(factors_df)
    ids = ids[matrix.any(axis=1)]
    matrix = normalize_rows(matrix[matrix.any(axis=1)])
    return compute_recall(
        matches_df, ids, ids, matrix @ matrix.T - 9 * np.eye(len(ids))
    )


def compute_recommendation_recall(model, matches_df):
    (user_ids, user_factors), (item_ids, item_factors) = to_factor_matrix(
        model.users
    ), to_factor_matrix(model.items)
    return compute_recall(matches_df, user_ids, item_ids, user_factors @ item_factors.T)


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize("cosine", [False, True])
def test_search_returns_exact_top_k_and_breaks_ties_by_lowest_id(
    spark, strategy, cosine
):
    candidates = (
        np.random.default_rng(1).random((150, 4), np.float32).astype(np.float64)
    )
    candidates[::3] = 1.5 * candidates[0].astype(np.float32)
    reference = normalize_rows(candidates) if cosine else candidates
    expected = []
    for query_id in range(60):
        ranked = sorted(
            (-round(sum(reference[query_id] * vector), 9), match_id)
            for match_id, vector in enumerate(reference)
            if match_id != query_id
        )
        expected += [
            (query_id, rank, match_id)
            for rank, (_, match_id) in enumerate(ranked[:5], 1)
        ]
    with settings(spark, STRATEGIES[strategy]):
        index = VectorIndex(vectors(spark, candidates), 4, cosine, skip_self=True)
        matches_df = index.search(vectors(spark, candidates[:60]), 5)
        assert ("FlatMapCoGroupsInArrow" in get_final_plan(matches_df)) == (
            strategy == "tiles"
        )
        assert collect_rows(matches_df.drop("score")) == expected


@pytest.mark.parametrize("strategy", ["candidates broadcast", "tiles"])
def test_search_returns_fewer_than_k_only_when_too_few_candidates_remain(
    spark, strategy
):
    candidates_df = vectors(spark, np.arange(80.0).reshape(-1, 1))
    excluded_df = (
        spark.range(400)
        .selectExpr("id % 2 AS id", "id div 4 AS match_id")
        .where("id = 0 OR match_id >= 2")
    )
    with settings(spark, STRATEGIES[strategy]):
        matches_df = VectorIndex(candidates_df, 1).search(
            vectors(spark, np.array([[1], [1], [0]])), 3, excluded_df
        )
        assert collect_rows(matches_df) == [
            (1, 1, 1, 1.0),
            (1, 2, 0, 0.0),
            (2, 1, 0, 0.0),
            (2, 2, 1, 0.0),
            (2, 3, 2, 0.0),
        ]


def test_recommend_users_for_items_broadcasts_only_item_factors(spark, monkeypatch):
    rng = np.random.default_rng(8)
    broadcast_sizes = []
    user_factors = rng.random((6000, 10))
    item_factors = rng.random((40, 10))
    model = FactorModel(
        vectors(spark, user_factors, "user_id"),
        vectors(spark, item_factors, "item_id"),
        10,
    )
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda table: broadcast_sizes.append(len(table)) or original_broadcast(table),
    )
    (user_ids, user_factors), (item_ids, item_factors) = to_factor_matrix(
        model.users
    ), to_factor_matrix(model.items)
    assert (
        compute_recall(
            recommend_users_for_items(model),
            item_ids,
            user_ids,
            item_factors @ user_factors.T,
        )
        == 1
    )
    assert broadcast_sizes == [40]


def test_precomputes_recommendations_only_for_known_requested_users(
    spark, awkward, tmp_path
):
    requested_df = create_literal_df(
        spark, [(1,), (1,), (123456,), (None,)], "user_id BIGINT"
    )
    precompute_recommendations(
        model_in_service(spark, awkward), str(tmp_path / "lists"), requested_df
    )
    expected = run_sql(
        f"SELECT * FROM ({recommendations_sql.TOP_ITEMS_PER_USER}) WHERE user_id = 1",
        awkward,
    )
    assert len(expected) == 5
    assert_same_rows(spark.read.parquet(str(tmp_path / "lists")), expected)


def test_corated_items_match_sql_across_multiple_blocks(spark, awkward, tight_limits):
    corated_df = find_corated_items(valid_history(spark, awkward), block_items=9)
    assert_same_rows(corated_df, run_sql(recommendations_sql.CORATED_ITEMS, awkward))


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_approximate_queries_meet_recall_targets(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert (
        compute_recommendation_recall(
            model_in_service(spark, data_dir),
            recommendations.approx_recommend(spark, data_dir),
        )
        >= 0.9
    )
    users_df = read_table(spark, data_dir, "user_factors")
    assert (
        compute_neighbour_recall(
            users_df, recommendations.approx_similar_users(spark, data_dir)
        )
        >= 0.8
    )


def test_shortlist_expands_to_meet_recall_when_top_items_vary_widely(spark):
    rng = np.random.default_rng(2)
    user_factors = rng.random((6000, 10)) ** 4
    item_factors = normalize_rows(rng.random((3000, 10)) ** 4)
    model = FactorModel(
        vectors(spark, user_factors, "user_id"),
        vectors(spark, item_factors, "item_id"),
        10,
    )
    assert compute_recommendation_recall(model, shortlist_recommendations(model)) >= 0.9


def test_similar_users_meet_recall_with_duplicates_dense_clusters_and_outliers(spark):
    rng = np.random.default_rng(3)
    matrix = rng.random((3000, 10))
    matrix[:1000], matrix[1000:1500], matrix[1500:1510] = (
        matrix[0],
        1 + matrix[1000:1500] / 20,
        np.eye(10),
    )
    matrix[1510] = 0
    users_df = vectors(spark, rng.permutation(matrix), "user_id")
    with settings(spark, {ROWS_PER_TASK_CONF: 200}):
        assert compute_neighbour_recall(users_df, find_similar_users(users_df)) >= 0.8


def test_similar_users_meet_recall_with_hierarchical_pivot_index(spark):
    users_df = vectors(
        spark, np.random.default_rng(5).random((4000, 10)) ** 3, "user_id"
    )
    assert (
        compute_neighbour_recall(
            users_df, find_similar_users(users_df, scouts=100, cell_size=12)
        )
        >= 0.8
    )


def test_users_in_sparse_cells_get_k_neighbours(spark):
    users_df = vectors(spark, np.random.default_rng(4).random((700, 10)), "user_id")
    neighbours_pdf = to_pandas(find_similar_users(users_df, k=20, recall=0.01))
    assert (
        neighbours_pdf.groupby("user_id").similar_user_id.nunique() == 20
    ).sum() == 700


@pytest.mark.parametrize(
    "query", [recommendations.approx_recommend, recommendations.approx_similar_users]
)
def test_empty_input_returns_no_matches(spark, empty, query):
    assert collect_rows(query(spark, empty)) == []
