import numpy as np
import pytest

from tastewire.plans.recommendations import taste_segments
from tastewire.storage.tables import read_table
from tests.compare import to_pandas, collect_rows
from tests.tables import write_tables

SYNTHETIC_FACTORS = {
    "three distinct": [[float(user % 3)] * 10 for user in range(30)],
    "one user": [[1.0] * 10],
    "nearly all equal": [[1.0] * 10] * 2000
    + [[1000.0] * 10]
    + [[1 + step / 2**20] * 10 for step in range(1, 9)],
}


@pytest.mark.parametrize("tables", ["small", "awkward", *SYNTHETIC_FACTORS])
def test_segments_are_complete_sequentially_numbered_and_converged(
    spark, request, tmp_path, tables
):
    if tables in SYNTHETIC_FACTORS:
        data_dir = write_tables(
            tmp_path, user_factors=list(enumerate(SYNTHETIC_FACTORS[tables]))
        )
    else:
        data_dir = request.getfixturevalue(tables)
    factors_pdf = to_pandas(read_table(spark, data_dir, "user_factors")).sort_values(
        "user_id"
    )
    actual = to_pandas(taste_segments(spark, data_dir)).sort_values("user_id")
    features = np.stack(factors_pdf.features).astype(np.float64)
    labels = actual.segment.to_numpy()

    assert list(actual.user_id) == list(factors_pdf.user_id)
    num_segments = min(8, len(np.unique(features, axis=0)))
    assert list(actual.segment.unique()) == list(range(num_segments))
    assert (actual.segment_size == np.bincount(labels)[labels]).all()
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(num_segments)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(features)), labels], atol=1e-9
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95


def test_empty_input_returns_no_segments(spark, empty):
    assert collect_rows(taste_segments(spark, empty)) == []
