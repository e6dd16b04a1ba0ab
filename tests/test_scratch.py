"""Test that intermediate results use shared storage and cleanup leaves unrelated paths intact."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fareledger.sources import files, scratch


def make_session_stub(master, checkpoint_dir):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    conf = {scratch.CHECKPOINT_SETTING: checkpoint_dir} if checkpoint_dir else {}
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        scratch.get_shared_folder(make_session_stub("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(make_session_stub("yarn", None))


def test_local_session_creates_shared_folder_once():
    session = make_session_stub("local[2]", None)
    assert scratch.get_shared_folder(session) == scratch.get_shared_folder(session)


def test_materialized_files_are_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        assert df.count() == 3
        file_path = df.inputFiles()[0]
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file_path
    assert not files.glob(spark, file_path)


def test_temporary_folder_cleanup_preserves_parent_contents(spark, tmp_path):
    (tmp_path / "keep").touch()
    with files.temporary_folder(spark, str(tmp_path)) as temp_dir:
        files.touch(spark, f"{temp_dir}/gone")
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_workspace_replaces_previous_iteration_and_collects_metrics_on_write(spark):
    workspace = scratch.IterativeWorkspace(spark)
    first_df = workspace.store(spark.range(3))
    first_path = first_df.inputFiles()[0]
    second_df, metrics = workspace.store_measured(
        first_df.filter("id > 0"), total=F.sum("id")
    )
    assert (second_df.count(), metrics) == (2, {"total": 3})
    assert not files.glob(spark, first_path)
