"""Tests that journal compaction bounds the file count without losing data."""

import pytest
from reelpulse.sources import files, keyed
from reelpulse.sources.journal import Journal
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.by_day import DailyRefresh, SnapshotJournal
from reelpulse.streaming.jobs import compact_snapshot_journal
from tests.support import (
    day,
    make_df,
    instant,
    append_input_tables,
    make_snapshot,
    list_data_files,
    collect_sorted_tuples,
)

SCHEMA = "report_date DATE, video_id STRING, age DOUBLE"


def make_day_rows(day_number: int, video_ids: str) -> list[tuple]:
    return [(day(day_number), video_id, -0.0) for video_id in video_ids]


@pytest.fixture
def journal(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), SCHEMA, ["video_id"])
    for rows in (
        make_day_rows(1, "abca") + make_day_rows(2, "a"),
        make_day_rows(1, "cde"),
    ):
        journal.table.append(make_df(spark, SCHEMA, rows))
    return journal


def test_compaction_rewrites_only_partitions_with_new_rows(spark, journal, tmp_path):
    assert journal.compact() == [(day(1), 2, 1, 7, 5), (day(2), 1, 1, 1, 1)]
    compacted_files = list_data_files(tmp_path)
    assert journal.compact() == []

    journal.table.append(
        make_df(spark, SCHEMA, make_day_rows(1, "ab") + make_day_rows(2, "ab"))
    )
    assert journal.compact() == [(day(1), 2, 1, 7, 5), (day(2), 2, 1, 3, 2)]
    assert [path.parts[-3] for path in compacted_files & list_data_files(tmp_path)] == [
        "report_date=2025-06-01"
    ]
    assert repr(collect_sorted_tuples(journal.rows())) == repr(
        make_day_rows(1, "abcde") + make_day_rows(2, "ab")
    )


@pytest.mark.parametrize(
    "owner, step", [(files, "create_whole"), (files.OwnedPaths, "remove_all_but")]
)
def test_interrupted_compaction_loses_no_data(
    spark, journal, tmp_path, monkeypatch, owner, step
):
    def simulate_failure(*args):
        raise OSError("stopped")

    original_files = list_data_files(tmp_path)
    expected = make_day_rows(1, "abcde") + make_day_rows(2, "a")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(owner, step, simulate_failure)
        journal.compact()
    reopened_journal = Journal(spark, str(tmp_path), SCHEMA, ["video_id"])
    assert (
        original_files < list_data_files(tmp_path)
        and collect_sorted_tuples(reopened_journal.rows()) == expected
    )
    reopened_journal.compact()
    assert (
        collect_sorted_tuples(reopened_journal.table.read()) == expected
        and len(reopened_journal.table.current().loads) == 2
    )


def test_file_counts_stay_bounded_over_fifty_batches(spark, tmp_path):
    job = SnapshotJournal(spark, tmp_path)
    max_file_count = 0
    job.compact_every = DailyRefresh.compact_every
    for batch_id in range(50):
        job.store(
            make_df(
                spark,
                "video_snapshots",
                [make_snapshot(f"v{batch_id}"), make_snapshot("again")],
            ),
            batch_id,
        )
        max_file_count = max(
            max_file_count, len(list_data_files(tmp_path / job.name / "journal"))
        )
    assert max_file_count == job.compact_every and job.result().count() == 51
    assert (
        len(list((tmp_path / job.name / "journal" / "_versions").glob("*.json"))) <= 8
    )


def test_large_partition_is_split_by_rows_per_file(spark, tmp_path):
    rows = [
        make_snapshot(f"v{index % 250}", landed_at=instant(1 + index // 100))
        for index in range(400)
    ]
    input_dir = append_input_tables(
        tmp_path / "in", video_snapshots=[*rows, *[make_snapshot("hot", 2)] * 200]
    )
    compacted_df = compact_snapshot_journal(
        spark, input_dir, tmp_path, rows_per_file=100
    )
    assert collect_sorted_tuples(
        compacted_df.groupBy("report_date", "day_files").count()
    ) == [(day(1), 3, 250), (day(2), 1, 1)]
    assert len(list_data_files(tmp_path / "snapshot_journal" / "journal")) == 4
    assert compact_snapshot_journal(
        spark, append_input_tables(tmp_path / "none", video_snapshots=[])
    ).isEmpty()


def test_keyed_table_deletes_only_its_own_superseded_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FULL_LOAD_EVERY", 2)
    keyed.KeyedTable(spark, str(tmp_path), ("id",)).upsert(spark.range(1), 0)
    table = keyed.KeyedTable(spark, str(tmp_path), ("id",))
    for load_id in (1, 2, 3, 4, 4, 5):
        table.upsert(spark.range(load_id, load_id + 1), load_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "load=0",
        "load=4",
        "load=5",
    ]
    assert table.read().count() == 6


def test_compacted_batch_write_shuffles_once(spark, tmp_path, monkeypatch, capsys):
    original_write_loads = VersionedTable.write_loads

    def explain_and_write(table, df, *args):
        df.explain()
        return original_write_loads(table, df, *args)

    monkeypatch.setattr(VersionedTable, "write_loads", explain_and_write)
    job = SnapshotJournal(spark, tmp_path)
    job.store(
        make_df(
            spark,
            "video_snapshots",
            [
                make_snapshot("a"),
                make_snapshot("b"),
                make_snapshot("a"),
                make_snapshot("a", 2),
            ],
        ),
        0,
    )
    assert capsys.readouterr().out.count("Exchange") == 1
    stored_rows = collect_sorted_tuples(
        job.result(), "report_date", "video_id", "day_files"
    )
    assert stored_rows == [(day(1), "a", 1), (day(1), "b", 1), (day(2), "a", 1)]
