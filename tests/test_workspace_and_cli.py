"""Tests for intermediate result storage and the CLI."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from reelpulse import cli
from reelpulse.errors import ConfigurationError
from reelpulse.sources import workspace
from tests.support import append_input_tables, make_snapshot, collect_sorted_tuples


def make_mock_session(master, **settings):
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_session(master))
    assert (
        workspace.get_shared_folder(
            make_mock_session(master, **{"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = make_mock_session("local[2]")
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        workspace.get_shared_folder(session)
    )


def test_staging_cleanup_removes_only_staged_data_on_error(spark):
    shared_dir = Path(workspace.get_shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    with pytest.raises(KeyError), workspace.staged(spark.range(3)) as staged_df:
        assert (
            staged_df.count() == 3
            and len(set(shared_dir.iterdir()) - initial_paths) == 1
        )
        raise KeyError
    assert set(shared_dir.iterdir()) == initial_paths


def test_cli_passes_settings_and_saves_result(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "in",
        video_snapshots=[make_snapshot("a", title="robot robot the drone")],
    )
    settings_args = ["--top-keywords", "1", "--stop-words", "robot,gear"]
    assert (
        cli.main(
            [
                "trending_keywords",
                "--data",
                data_dir,
                "--save",
                f"{tmp_path}/out",
                *settings_args,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "word") == [
        ("the",)
    ]


def test_cli_reports_missing_input_table(spark, tmp_path, caplog):
    assert (
        cli.main(
            [
                "daily_report_run",
                "--data",
                str(tmp_path),
                "--dates",
                "2025-06-01",
                "--redo",
            ]
        )
        == 1
    )
    assert "search_responses was not found" in caplog.text
