"""Tests for atomic table writes and for storing intermediate results in the shared folder."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from panelcast.columns import KEY
from panelcast.plans import linear, runs, series, updates, updates_sql
from panelcast.sources.folders import (
    ScratchFolder,
    find_latest_edition,
    new_edition,
    publish_text,
    get_shared_folder,
)
from panelcast.sources.stored_table import MicroBatchId, StoredTable
from panelcast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, read_rows, run_sql, write_rows


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(
        spark, records, "id bigint, amount double"
    )


def content(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=str)


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"], compact_after=3)
    snapshot_df = table.replace(rows((1, 0.0), (2, 0.0)))
    for amount in (1.0, 2.0, None, 4.0):
        table.write(rows((2, amount), (3, amount)))
        assert content(table) == [(1, 0.0), (2, amount), (3, amount)]
    assert sorted(snapshot_df.collect()) == [(1, 0.0), (2, 0.0)]


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(rows((1, 1.0)))
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id < 7, 2D, raise_error('stopped on purpose')) AS amount"
    )
    for write_fn in (table.write, table.replace):
        with pytest.raises(
            (PySparkException, Py4JJavaError), match="stopped on purpose"
        ):
            write_fn(failing_df)
        assert content(table) == [(1, 1.0)]
    table.write(rows((2, 2.0)))
    assert content(table) == [(1, 1.0), (2, 2.0)]


def test_micro_batch_is_committed_exactly_once_per_stream(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for row_id, batch_id in enumerate(
        [
            MicroBatchId("a", 0),
            MicroBatchId("a", 0),
            MicroBatchId("b", 0),
            MicroBatchId("a", 1),
        ]
    ):
        table.write(rows((row_id, 0.0)), batch_id)
    assert [row[0] for row in content(table)] == [0, 2, 3]


def test_write_new_deduplicates_with_null_safe_equality(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.write_new(rows((1, None), (1, None)), ["id", "amount"])
    table.write_new(rows((1, None), (1, 5.0)), ["id", "amount"])
    assert content(table) == [(1, 5.0), (1, None)]


def test_superseded_folders_are_not_referenced_by_retained_versions(
    spark, rows, tmp_path
):
    table = StoredTable(spark, str(tmp_path), ["id"])
    for amount in (1.0, 2.0):
        table.replace(rows((1, amount)))
        table.write(rows((2, amount)))
    assert table.superseded_folders(keep_versions=3) == []
    assert len(table.superseded_folders()) == 2
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert content(table) == [(1, 2.0), (2, 2.0)]


def test_find_latest_edition_ignores_incomplete_writes(spark, tmp_path):
    assert find_latest_edition(spark, str(tmp_path)) is None
    with new_edition(spark, str(tmp_path)) as committed_path:
        publish_text(spark, f"{committed_path}/note", "whole")
    with pytest.raises(RuntimeError), new_edition(spark, str(tmp_path)) as aborted_path:
        publish_text(spark, f"{aborted_path}/note", "half")
        raise RuntimeError("stopped on purpose")
    assert find_latest_edition(spark, str(tmp_path)).endswith(committed_path)


@pytest.mark.parametrize(
    "job",
    [
        series.export_sorted_panel,
        linear.standardize_inputs,
        linear.score_with_saved_model,
    ],
)
def test_jobs_writing_plain_files_can_be_rerun(spark, awkward_dir, tmp_path, job):
    first_df, second_df = (job(spark, awkward_dir, str(tmp_path)) for _ in range(2))
    assert_same_rows(second_df, first_df.toArrow())


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    publish_text(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        publish_text(spark, f"{tmp_path}/note", "second")
    assert (tmp_path / "note").read_text() == "first"


def test_removing_scratch_folder_leaves_others_intact(spark):
    retained_folder = ScratchFolder(spark)
    removed_folder = ScratchFolder(spark)
    removed_folder.remove()
    exists = [
        Path(scratch.table_path.removeprefix("file:")).parent.exists()
        for scratch in (retained_folder, removed_folder)
    ]
    assert exists == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_upsert_sales_updates_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        updates.upsert_sales_updates(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df.toArrow())
    feed = read_rows(awkward_dir, "sales_updates").to_pandas()
    quarantined = StoredTable(spark, f"{tmp_path}/quarantine").read().collect()
    assert sorted(row.update_id for row in quarantined) == sorted(
        set(feed.update_id[feed[KEY].isna().any(axis=1)])
    )
    assert {row.reason for row in quarantined} == {
        "missing_store",
        "missing_dept",
        "missing_week_date",
    }


def test_feature_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        updates.refresh_series_features(spark, awkward_dir, str(tmp_path))
        stored_df = StoredTable(spark, f"{tmp_path}/history_features").read()
        assert_same_rows(stored_df, run_sql(awkward_dir, updates_sql.REBUILT_FEATURES))


@pytest.fixture
def feeds(awkward_dir, tmp_path) -> list[str]:
    """Split the sales updates across two data folders with many overlapping keys."""
    folders = [tmp_path / "first", tmp_path / "second"]
    for offset, folder in enumerate(folders):
        shutil.copytree(
            awkward_dir, folder, ignore=shutil.ignore_patterns("sales_updates.parquet")
        )
        write_rows(
            folder, "sales_updates", read_rows(awkward_dir, "sales_updates")[offset::2]
        )
    return list(map(str, folders))


@pytest.mark.parametrize("step", [1, -1])
def test_two_feeds_in_either_order_match_combined_feed(
    spark, awkward_dir, feeds, tmp_path, step
):
    for feed_dir in feeds[::step]:
        history_df = updates.upsert_sales_updates(spark, feed_dir, f"{tmp_path}/out")
        updates.refresh_series_features(spark, feed_dir, f"{tmp_path}/out")
    assert_same_rows(history_df, run_sql(awkward_dir, updates_sql.MERGED_HISTORY))
    features_df = StoredTable(spark, f"{tmp_path}/out/history_features").read()
    assert_same_rows(features_df, run_sql(awkward_dir, updates_sql.REBUILT_FEATURES))


@pytest.mark.parametrize(
    "job, name",
    [(runs.run_results_table, "run_results"), (runs.register_best_runs, "registry")],
)
def test_loading_run_log_is_idempotent(spark, awkward_dir, tmp_path, job, name):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_result)
    assert (
        StoredTable(spark, f"{tmp_path}/{name}").read().count() == first_result.num_rows
    )
