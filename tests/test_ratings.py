import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tastewire.jobs.history import RatingTable, clean_ratings
from tastewire.operators.quantiles import exact_quantile
from tastewire.operators.ratings import sample_ratings, split_ratings
from tastewire.plans import history
from tastewire.plans.inputs import valid_history
from tastewire.storage.files import Folder
from tastewire.storage.tables import (
    create_literal_df,
    read_table,
    table_path,
    with_position,
)
from tests.compare import assert_same_rows, to_pandas, collect_rows
from tests.tables import write_tables


@pytest.fixture(params=["small", "awkward", "copies"])
def data_dir(request, tmp_path):
    if request.param == "copies":
        return write_tables(tmp_path, ratings=[(1, 1, 4.0, 0)] * 5000)
    return request.getfixturevalue(request.param)


def test_sample_is_unbiased_deterministic_subset_of_valid_rows(spark, data_dir):
    valid_df = valid_history(spark, data_dir)
    sample_df = history.ratings_sample(spark, data_dir)
    assert sample_df.exceptAll(valid_df).isEmpty()
    assert_same_rows(sample_df, history.ratings_sample(spark, data_dir))
    valid_counts, sample_counts = (
        to_pandas(df).rating.value_counts() for df in (valid_df, sample_df)
    )
    for size, count in [
        (valid_counts.sum(), sample_counts.sum()),
        *(
            (size, sample_counts.get(rating, 0))
            for rating, size in valid_counts.items()
        ),
    ]:
        assert abs(count - 0.08 * size) <= 1 + 1.4 * math.sqrt(size)


def test_split_is_complete_deterministic_and_80_20(spark, data_dir):
    split_df = history.train_test_split(spark, data_dir)
    assert_same_rows(split_df.drop("side"), valid_history(spark, data_dir))
    assert_same_rows(split_df, history.train_test_split(spark, data_dir))
    counts = to_pandas(split_df).side.value_counts()
    assert abs(counts["train"] - 0.8 * counts.sum()) <= 1 + 2 * math.sqrt(counts.sum())
    assert collect_rows(history.split_sizes(spark, data_dir)) == [
        (counts.sum(), counts["train"], counts["test"])
    ]


def test_sample_users_returns_lowest_ids_in_training_set(spark, data_dir):
    split_pdf = to_pandas(history.train_test_split(spark, data_dir))
    expected = sorted(set(split_pdf[split_pdf.side == "train"].user_id))[:5]
    assert collect_rows(history.sample_users(spark, data_dir)) == [
        (user,) for user in expected
    ]


def test_sampling_depends_on_seed_not_partitioning(spark, small):
    ratings_df = with_position(read_table(spark, small, "ratings"))
    split_df = split_ratings(sample_ratings(ratings_df)).drop("position")
    assert_same_rows(
        split_df,
        split_ratings(sample_ratings(ratings_df.repartition(7))).drop("position"),
    )
    assert 0.75 < (to_pandas(split_df).side == "train").mean() < 0.85
    assert (
        not sample_ratings(ratings_df, seed=1)
        .exceptAll(sample_ratings(ratings_df))
        .isEmpty()
    )


def test_sample_rejects_invalid_fraction(spark, tiny):
    with pytest.raises(ValueError, match="fraction"):
        sample_ratings(valid_history(spark, tiny), 8)


def test_valid_partition_matches_training_table(spark, awkward, tmp_path):
    clean_ratings(read_table(spark, awkward, "ratings"), str(tmp_path / "clean"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clean" / "verdict=valid")),
        valid_history(spark, awkward),
    )


def test_merge_is_atomic_and_idempotent(spark, awkward, tmp_path, monkeypatch):
    def run_merge():
        table = RatingTable(spark, str(tmp_path))
        table.start_from(read_table(spark, awkward, "ratings"))
        table.merge_csv(table_path(awkward, "rating_lines"))
        return table.read().toArrow()

    def raise_interrupted(*_):
        raise InterruptedError

    table = RatingTable(spark, str(tmp_path))
    table.start_from(read_table(spark, awkward, "ratings"))
    before = table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename_to", raise_interrupted)
        run_merge()
    assert_same_rows(table.read(), before)

    merged = run_merge()
    assert_same_rows(merged, history.ratings_upsert(spark, awkward))
    assert_same_rows(
        run_merge().drop_columns("outcome"), merged.drop_columns("outcome")
    )


@pytest.mark.parametrize("share", [0.05, 0.35, 0.55, 0.8, 1.0])
def test_exact_quantile_handles_sparse_and_duplicate_values(spark, share):
    values = [
        -(2**63),
        0,
        0,
        0,
        0,
        0,
        0,
        *range(10**9, 10**9 + 10),
        10**12,
        2**53 + 1,
        2**63 - 1,
    ]
    df = create_literal_df(
        spark, [(value,) for value in [*values, None]], "value BIGINT"
    )
    expected = min(
        v
        for v in values
        if Fraction(sum(w <= v for w in values), len(values)) >= Fraction(str(share))
    )
    assert exact_quantile(df, "value", share) == expected
    assert exact_quantile(df.where(F.col("value").isNull()), "value", share) is None
