from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyframe.sources import workspace
from tests.helpers import values


def unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_staged_data_is_written_to_shared_folder(spark):
    staged_df = workspace.staged(spark.range(3))
    shared_path = urlparse(workspace.get_shared_folder(spark)).path
    assert sorted(values(staged_df)) == [0, 1, 2]
    assert all(
        urlparse(file).path.startswith(shared_path) for file in staged_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(unconfigured_session(master))


def test_local_session_gets_default_checkpoint_dir():
    session = unconfigured_session("local[2]")
    folder = workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_scratch_folder_cleanup_preserves_other_folders(spark):
    other_scratch = workspace.create_scratch_folder(spark)
    with workspace.create_scratch_folder(spark) as scratch:
        scratch.create_text("note", "é")
        assert scratch.read_text("note") == "é"
    assert not Path(urlparse(scratch.path).path).exists()
    assert Path(urlparse(other_scratch.path).path).exists()


def test_concurrent_steps_all_finish_before_an_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, {"bad": lambda: 1 / 0, "good": lambda: finished.append(1)}
        )
    assert finished == [1]


def test_staging_context_cleans_up_files_staged_by_worker_threads(spark):
    def create_staged_file():
        return Path(urlparse(workspace.staged(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_staged_file()
    with workspace.staging():
        scoped_file = workspace.run_concurrently(spark, {"step": create_staged_file})[
            "step"
        ]
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
