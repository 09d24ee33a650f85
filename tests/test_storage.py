"""Tests for the model store, streaming sink tables and scratch directory."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import functions as F

from tastewire.jobs.history import RatingTable
from tastewire.model.export import ModelExport
from tastewire.model.factors import FactorModel
from tastewire.model.recommend import Recommender
from tastewire.model.store import ModelStore
from tastewire.plans import training
from tastewire.plans.inputs import model_in_service, valid_history
from tastewire.storage import scratch, versions
from tastewire.storage.files import Folder
from tastewire.storage.tables import create_literal_df, table_path
from tastewire.streaming.sinks import AppendTable, StateTable, UpsertTable
from tests.compare import assert_same_rows, collect_rows

ENTRY_SCHEMA = "key INT, value BIGINT"


def entries(spark, *pairs):
    return create_literal_df(spark, pairs, ENTRY_SCHEMA)


def test_saved_model_replaces_previous_version_and_round_trips(
    spark, awkward, tiny, tmp_path
):
    model = model_in_service(spark, awkward)
    ModelStore(spark, str(tmp_path)).save(model_in_service(spark, tiny))
    ModelStore(spark, str(tmp_path)).save(model)
    loaded = ModelStore(spark, str(tmp_path)).load()
    assert loaded.rank == 10
    assert_same_rows(loaded.weights(), model.weights())
    assert [path.name for path in tmp_path.iterdir()] == ["version=000002"]


def test_failed_save_preserves_previous_model(spark, awkward, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    model = model_in_service(spark, awkward)
    store.save(model)
    failing_items_df = model.items.filter(F.assert_true(F.col("item_id") != 1).isNull())
    with pytest.raises(PySparkException):
        store.save(FactorModel(model.users.limit(1), failing_items_df, 10))
    assert_same_rows(store.load().weights(), model.weights())


def test_save_archives_model_from_previous_run_and_preserves_unrelated_files(
    spark, awkward, tmp_path, monkeypatch
):
    (tmp_path / "version=000001").mkdir()
    unrelated_files = [
        tmp_path / "notes.txt",
        tmp_path / "version=000001" / "notes.txt",
    ]
    for path in unrelated_files:
        path.write_text("keep")
    for run_id in ("earlier", "later"):
        monkeypatch.setattr(versions, "RUN_ID", run_id)
        ModelStore(spark, str(tmp_path)).save(model_in_service(spark, awkward))
    with pytest.raises(FileNotFoundError, match="no model of version 2"):
        ModelStore(spark, str(tmp_path)).load(2)
    assert all(path.exists() for path in unrelated_files) and any(
        tmp_path.glob("_replaced-000002-*/user_factors/*.parquet")
    )


def test_direct_parquet_read_of_merged_history_has_no_duplicate_keys(
    spark, awkward, tmp_path, monkeypatch
):
    RatingTable(spark, str(tmp_path)).start_from(valid_history(spark, awkward))
    for run_id in (versions.RUN_ID, "later"):
        monkeypatch.setattr(versions, "RUN_ID", run_id)
        RatingTable(spark, str(tmp_path)).merge_csv(table_path(awkward, "rating_lines"))
        keys_df = spark.read.parquet(str(tmp_path)).select("user_id", "item_id")
        assert keys_df.count() == keys_df.distinct().count() > 0


def test_export_overwrites_previous_model_and_is_mllib_compatible(
    spark, awkward, tight_limits, tmp_path
):
    int32_ids = [-(2**31) + step for step in range(0, 90, 3)] + [2**31 - 1]
    int64_ids = [2**31 + step for step in range(60)]
    vectors = [
        (user, [float(index), 0.5])
        for index, user in enumerate(int32_ids + int64_ids + [-(2**63)])
    ]
    users_df = spark.createDataFrame(vectors, "user_id BIGINT, features ARRAY<FLOAT>")
    items_df = spark.createDataFrame(
        [(7, [1.0, 2.0])], "item_id BIGINT, features ARRAY<FLOAT>"
    )
    for model in (model_in_service(spark, awkward), FactorModel(users_df, items_df, 2)):
        export = ModelExport(spark, str(tmp_path))
        export.write(model)
    assert [path.name for path in tmp_path.iterdir()] == ["model"]
    stored = collect_rows(
        export.read()
        .filter("side = 'user'")
        .select("entity_id", "features", "stored_id", "is_remapped")
    )
    assert [row[:2] for row in stored] == sorted(vectors) and len(
        {row[2] for row in stored}
    ) == len(vectors)
    assert all(
        is_remapped == (user not in int32_ids) == (user != stored_id)
        for user, _, stored_id, is_remapped in stored
    )
    pairs_df = spark.createDataFrame(
        [(int32_ids[2], 7), (int32_ids[2], 8)], "userId INT, movieId INT"
    )
    assert collect_rows(ALSModel.load(export.model_path).transform(pairs_df)) == [
        (int32_ids[2], 7, 3.0)
    ]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_exported_weights_match_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exported_df = training.model_export(spark, data_dir).drop(
        "stored_id", "is_remapped"
    )
    assert_same_rows(exported_df, model_in_service(spark, data_dir).weights())


def test_keep_replaced_retains_two_previous_versions(spark, awkward, tmp_path):
    store = ModelStore(spark, str(tmp_path), keep_replaced=True)
    for _ in range(4):
        store.save(model_in_service(spark, awkward))
    assert store.folder.names() == [
        "version=000002",
        "version=000003",
        "version=000004",
    ]


def test_load_from_empty_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model"):
        ModelStore(spark, str(tmp_path)).load()


def test_loaded_mllib_model_matches_mllib_recommendations(spark, tiny, tmp_path):
    als_model = ALS(
        userCol="user_id", itemCol="item_id", rank=3, maxIter=2, seed=1
    ).fit(valid_history(spark, tiny))
    als_model.save(str(tmp_path / "model"))
    actual = collect_rows(
        Recommender(ModelStore(spark, str(tmp_path / "model")).load())
        .lists()
        .select("user_id", "score")
    )
    expected = collect_rows(
        als_model.recommendForAllUsers(5).select(
            "user_id", F.explode("recommendations.rating")
        )
    )
    assert [user for user, _ in actual] == [user for user, _ in expected]
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected], abs=1e-4
    )


@pytest.mark.parametrize("partition_by", [[], ["key"], ["key", "tens"]])
def test_append_is_idempotent_per_trigger(spark, tmp_path, partition_by):
    table = AppendTable(
        Folder(spark, str(tmp_path / "table")), ENTRY_SCHEMA, partition_by
    )
    assert collect_rows(table.read()) == []
    for trigger in (0, 1, 1):
        table.append(
            entries(spark, (1, trigger), (2, trigger)).withColumn("tens", F.lit(0)),
            trigger,
        )
    assert collect_rows(table.read()) == [(1, 0), (1, 1), (2, 0), (2, 1)]


@pytest.mark.parametrize("restarts", [False, True])
def test_upsert_compaction_preserves_results_and_bounds_part_count(
    spark, tmp_path, restarts
):
    def open_tables():
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("value").alias("value"))

        folder = Folder(spark, str(tmp_path))
        latest = UpsertTable(folder / "last", ENTRY_SCHEMA, ["key"], fan_in=2)
        return latest, UpsertTable(
            folder / "sum", ENTRY_SCHEMA, merge=sum_by_key, fan_in=2
        )

    latest, totals = open_tables()
    triggers = [0, 1, 1, 2, 4, 5, 6, 7, 7, 8]
    for trigger in triggers:
        if restarts:
            latest, totals = open_tables()
        for table in (latest, totals):
            table.upsert(entries(spark, (trigger % 3, trigger)), trigger)
    assert collect_rows(latest.read()) == [(0, 6), (1, 7), (2, 8)]
    assert collect_rows(totals.read()) == [(0, 6), (1, 12), (2, 15)]
    assert len({path.rpartition("/")[0] for path in totals.read().inputFiles()}) <= 2


def test_retried_trigger_reads_previous_state(spark, tmp_path):
    state_table = StateTable(Folder(spark, str(tmp_path)), ENTRY_SCHEMA)
    assert collect_rows(state_table.before(0)) == []
    for trigger in (1, 4, 5, 9):
        state_table.hold(entries(spark, (0, trigger)), trigger)
    assert collect_rows(state_table.before(9)) == [(0, 5)]
    assert collect_rows(state_table.before(state_table.next_trigger())) == [(0, 9)]
    assert len(list(tmp_path.iterdir())) == 2


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_DIR) in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    outer_df = scratch.materialize(spark.range(3))
    before = scratch.get_checkpoint_root(spark).names()
    with pytest.raises(InterruptedError), scratch.scratch_scope():
        assert scratch.materialize(outer_df).count() == 3
        raise InterruptedError
    assert scratch.get_checkpoint_root(spark).names() == before
    assert outer_df.count() == 3


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b"
    names = ["%41", "a b", "one,two", "{x}", "ルミカ"]
    assert (
        Folder(spark, str(folder)).names() == Folder(spark, str(tmp_path)).names() == []
    )
    for name in names:
        (folder / name).mkdir(parents=True)
    assert Folder(spark, str(folder)).names() == names
    assert Folder(spark, str(folder)).names("one") == ["one,two"]


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.left.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_root(spark)
