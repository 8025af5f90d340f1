"""Archive and catalog loads are idempotent and order-independent."""

from reelpulse.plans.archive import jobs
from reelpulse.plans.archive.store import SnapshotArchive, VideoCatalog
from reelpulse.sources import keyed
from reelpulse.sources.schemas import RAW_COLUMNS
from reelpulse.sources.tables import read_snapshots
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    make_df,
    instant,
    append_input_tables,
    response,
    search,
    make_snapshot,
    list_data_files,
    collect_sorted_tuples,
    video,
)


def test_each_partition_uses_only_its_highest_priority_source(spark, tmp_path):
    header = ",".join(RAW_COLUMNS)
    backfill_csv = f"{header}\nfiled,,,,,,5\nfiled,,,,,,9\n,,,,,,70"
    data_dir = append_input_tables(
        tmp_path / "in",
        video_snapshots=[
            make_snapshot("archived", day_number) for day_number in (1, 2, 3, 3)
        ],
        raw_csv_files=[
            (day_number, day(day_number), instant(day_number), content)
            for day_number, content in enumerate(
                [backfill_csv, backfill_csv, f"{header}\n,no id"], 1
            )
        ],
        search_responses=[
            search(day_number, 1, ["fetched"], day_number) for day_number in (1, 2)
        ],
        video_responses=[response(1, [video("fetched")])],
        channel_responses=[],
    )
    expected = [
        (day(1), "fetched", "responses", 100),
        (day(2), "filed", "csv", 9),
        (day(3), "archived", "archive", None),
    ]
    assert (
        collect_sorted_tuples(jobs.snapshot_archive_merge(spark, data_dir, tmp_path))
        == expected
    )
    assert (
        collect_sorted_tuples(jobs.snapshot_archive_merge(spark, data_dir, tmp_path))
        == expected
    )

    files_before = list_data_files(tmp_path / "snapshot_archive")
    archive = SnapshotArchive(spark, str(tmp_path))
    archive.merge(
        {
            "csv": make_df(
                spark,
                "video_snapshots",
                [make_snapshot("late", 1), make_snapshot("late", 3)],
            )
        }
    )
    assert collect_sorted_tuples(archive.table.read(), "report_date", "video_id") == [
        (day(1), "fetched"),
        (day(2), "filed"),
        (day(3), "late"),
    ]
    assert {path.parent.name for path in files_before - list_data_files(tmp_path)} == {
        "report_date=2025-06-03"
    }


def test_merge_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    def merge_and_get_rewritten_days(*snapshots):
        files_before = list_data_files(tmp_path / "snapshot_archive")
        jobs.snapshot_archive_merge(
            spark,
            append_input_tables(tmp_path / "in", video_snapshots=snapshots),
            tmp_path,
        )
        return {
            int(path.parent.name[-2:])
            for path in files_before ^ list_data_files(tmp_path / "snapshot_archive")
        }

    response_tables = {
        "search_responses": [search(1, 1, ["a"])],
        "video_responses": [response(1, [video("a")])],
    }
    append_input_tables(
        tmp_path / "in", raw_csv_files=[], channel_responses=[], **response_tables
    )
    assert merge_and_get_rewritten_days(
        make_snapshot("a", 2), make_snapshot("a", 3)
    ) == {1, 2, 3}
    assert merge_and_get_rewritten_days() == set()
    assert merge_and_get_rewritten_days(
        make_snapshot("outranked", 1),
        make_snapshot("a", 2),
        make_snapshot("late", 3),
        make_snapshot("new", 4),
    ) == {3, 4}


def test_catalog_upserts_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    catalog = VideoCatalog(spark, str(tmp_path))
    for batch in (2, 0, 1, 2):
        catalog.apply(
            read_snapshots(spark, odd_dir).filter(
                f"pmod(hash(report_date, video_id), 3) = {batch}"
            )
        )
    assert_same_rows(catalog.read(), run_reference_sql("video_catalog_upsert", odd_dir))
    assert spark.read.parquet(f"{tmp_path}/video_catalog/load=3").isEmpty()


def test_keyed_table_compacts_and_ignores_uncommitted_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FULL_LOAD_EVERY", 2)
    table = keyed.KeyedTable(spark, str(tmp_path), ("id",))
    for load_id, rows in enumerate(
        [[("a", 0), ("b", 0)], [("b", 1), ("c", 1)], [("c", 2)], [("d", 3)], [("a", 4)]]
    ):
        table.upsert(make_df(spark, "id STRING, value INT", rows), load_id)
    (tmp_path / "load=4" / "_SUCCESS").unlink()

    assert table.next_load() == 4
    assert collect_sorted_tuples(table.read()) == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "load=2",
        "load=3",
    }
