"""Versioned tables expose only complete date partitions, even with failed or concurrent writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelpulse.errors import ConflictError, MissingInputError
from reelpulse.sources import files, outputs
from reelpulse.sources.dated import CSV, DatePartitionedTable
from reelpulse.sources.versioned import VersionedTable
from tests.support import (
    read_csv_records,
    day,
    make_df,
    list_data_files,
    collect_sorted_tuples,
)

SCHEMA = "report_date DATE, niche STRING, views INT"
INITIAL_ROWS = [(day(1), "a", 1), (day(1), "b", 2), (day(2), "a", 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def stop(*arguments, **options):
    raise OSError("stopped")


@pytest.mark.parametrize("step", ["write_bytes", "rename"])
def test_failed_commit_leaves_existing_partitions_intact(
    spark, table, monkeypatch, step
):
    new_rows = [(day(1), "a", 10), (day(2), "a", 30)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, step, stop)
        table.replace_rows(make_df(spark, SCHEMA, new_rows), ["niche"])
    reopened_table = VersionedTable.open(spark, table.path)
    assert (
        collect_sorted_tuples(reopened_table.read()) == INITIAL_ROWS
        and len(reopened_table.unused()) == 2
    )
    reopened_table.replace_rows(make_df(spark, SCHEMA, new_rows), ["niche"])
    assert collect_sorted_tuples(reopened_table.read()) == [
        new_rows[0],
        INITIAL_ROWS[1],
        new_rows[1],
    ]


def test_overwrite_preserves_reader_snapshot_and_clears_target_partitions(spark, table):
    snapshot_df = table.read()
    assert table.replace_days(
        make_df(spark, SCHEMA, [(day(1), "c", 4)]), [day(1), day(2)], source=7
    ) == [day(1)]
    assert collect_sorted_tuples(snapshot_df) == INITIAL_ROWS and collect_sorted_tuples(
        table.read()
    ) == [(day(1), "c", 4)]
    assert table.days() == [day(1)] and table.current().notes == {"source": 7}


def test_concurrent_writers_do_not_lose_updates(spark, table):
    base_version = table.current()
    rewritten_loads = table.write_loads(table.read([day(1)]))
    VersionedTable.open(spark, table.path).append(
        make_df(spark, SCHEMA, [(day(1), "late", 5)])
    )
    with pytest.raises(ConflictError, match="2025-06-01"):
        table.switch(rewritten_loads, base_version.of([day(1)]), whole_days=[day(1)])
    table.switch(rewritten_loads, base_version.of([day(1)]))
    assert collect_sorted_tuples(table.read()) == sorted(
        [*INITIAL_ROWS, (day(1), "late", 5)]
    )
    with pytest.raises(ConflictError):
        table.switch([], base_version.of([day(1)]))


def test_cleanup_deletes_only_unreferenced_files_from_same_run(spark, table, tmp_path):
    initial_files = list_data_files(tmp_path)
    reopened_table = VersionedTable.open(spark, table.path)
    for views in (8, 9):
        reopened_table.replace_days(make_df(spark, SCHEMA, [(day(1), "a", views)]))
    reopened_table.sweep()
    assert (
        initial_files < list_data_files(tmp_path)
        and len(list_data_files(tmp_path) - initial_files) == 1
    )
    assert collect_sorted_tuples(reopened_table.read(), "views") == [(3,), (9,)]
    assert [
        list_data_files(Path(location)) <= initial_files
        for location in reopened_table.unused()
    ] == [True]


def test_any_date_partitioned_output_can_be_versioned(spark, tmp_path):
    with pytest.raises(MissingInputError):
        VersionedTable.open(spark, str(tmp_path))
    session = spark.newSession()
    session.conf.set(outputs.VERSIONED_OUTPUTS, True)
    outputs.publish_days(
        make_df(spark, SCHEMA, INITIAL_ROWS), str(tmp_path), file_format=CSV
    )
    unsorted_rows = [(day(1), "x", index * 37 % 101) for index in range(101)]
    outputs.publish_days(
        make_df(session, SCHEMA, unsorted_rows),
        str(tmp_path),
        (),
        CSV,
        [F.desc("views")],
    )

    table = VersionedTable.open(spark, str(tmp_path))
    assert collect_sorted_tuples(table.read()) == sorted(
        [*unsorted_rows, INITIAL_ROWS[2]]
    )
    (load,) = table.current().of([day(1)])
    assert [
        int(row["views"]) for row in read_csv_records(Path(table.location(load)))
    ] == list(range(100, -1, -1))


def test_upsert_retry_restores_unchanged_rows_after_partition_loss(
    spark, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*arguments):
        for path in list_data_files(tmp_path / "report_date=2025-06-01"):
            path.unlink()
        stop()

    published_table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    updates_df = make_df(spark, SCHEMA, [(day(1), "a", 10)])
    published_table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DatePartitionedTable, "replace_days", delete_partition_and_fail)
        outputs.upsert_rows(updates_df, str(tmp_path), ["niche"])
    outputs.upsert_rows(updates_df, str(tmp_path), ["niche"])
    assert collect_sorted_tuples(published_table.read()) == [
        (day(1), "a", 10),
        *INITIAL_ROWS[1:],
    ]
