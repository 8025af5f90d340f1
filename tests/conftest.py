"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from reelpulse.operators import insights
from reelpulse.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with a large, fractional-hour UTC offset, to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root folder of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """A folder with all input tables, large enough to include every kind of dirty row."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """A folder with all input tables, large enough for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """A folder with small input tables in which almost every row is an edge case."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def document_shuffles(monkeypatch, capsys) -> list[int]:
    """The shuffle count across all sections of each insights document plan built during the test."""
    shuffle_counts = []
    original_side_by_side = insights.side_by_side

    def record_shuffles(keys, *sections):
        for section in sections:
            section.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
        return original_side_by_side(keys, *sections)

    monkeypatch.setattr(insights, "side_by_side", record_shuffles)
    return shuffle_counts
