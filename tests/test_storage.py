"""Tests for checkpoint directory resolution and scratch directory cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from halfpast.storage import CHECKPOINT_DIR_KEY, FileSystem, get_checkpoint_root


def make_stub_session(master, **settings):
    """Return a minimal SparkSession stub for resolving the checkpoint directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_checkpoint_root_uses_configured_directory():
    session = make_stub_session("yarn", **{CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert get_checkpoint_root(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() is None


def test_only_local_mode_falls_back_to_local_directory():
    local_session = make_stub_session("local[2]")
    assert get_checkpoint_root(local_session) == get_checkpoint_root(local_session)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(make_stub_session("yarn"))


def test_scratch_cleanup_runs_only_on_success_and_preserves_siblings(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    sibling_file = tmp_path / "neighbour"
    sibling_file.touch()
    with fs.scratch(str(tmp_path)) as completed_dir:
        fs.touch(f"{completed_dir}/data")
    with pytest.raises(InterruptedError), fs.scratch(str(tmp_path)) as interrupted_dir:
        raise InterruptedError
    assert set(tmp_path.iterdir()) == {sibling_file, Path(interrupted_dir)}
