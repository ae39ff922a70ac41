"""Tests for package distribution, the shared directory, temporary settings and concurrent actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hirescope.session import (
    run_concurrently,
    settings,
    distribute_package,
    get_shared_dir,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.mark.parametrize(
    "master, files, additions",
    [("local[4]", [], 1), ("local[4]", ["file:/src/hirescope/"], 0), ("yarn", [], 0)],
)
def test_package_is_distributed_once_and_only_in_local_mode(master, files, additions):
    session = make_mock_session(master, None)
    session.sparkContext.listFiles = files
    distribute_package(session)
    assert session.sparkContext.addFile.call_count == additions


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_optional_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_dir(make_mock_session("local[2]", None))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))


def test_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.hirescope.rowsPerSalt": "5",
    }
    with settings(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
