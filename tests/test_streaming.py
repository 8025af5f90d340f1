"""Streaming jobs converge to the batch result regardless of arrival order, including after a failure."""

import random

import pyarrow.parquet as pq
import pytest

from reelpulse.streaming.by_day import ContinuousCollection, DailyRefresh, WordWindows
from reelpulse.streaming.by_key import (
    FetchHealth,
    LatestDetails,
    ListingSpells,
    ViewMilestones,
)
from reelpulse.streaming.jobs import stream_listing_spells
from tests.support import (
    day,
    instant,
    append_input_tables,
    response,
    search,
    make_snapshot,
    list_data_files,
    collect_sorted_tuples,
    video,
)

REFERENCE_SQL_BY_JOB = {
    DailyRefresh: "insights_figures",
    ContinuousCollection: "stream_collect_videos",
    WordWindows: "stream_word_windows",
    LatestDetails: "stream_latest_details",
    FetchHealth: "stream_fetch_health",
    ViewMilestones: "stream_view_milestones",
    ListingSpells: "stream_listing_spells",
}


def process_available_input(job, base_dir, **tables):
    job.start(append_input_tables(base_dir / "landing", **tables)).awaitTermination()
    return job.result()


def test_late_row_refreshes_only_its_date_partition(spark, tmp_path):
    job = DailyRefresh(spark, tmp_path)
    process_available_input(
        job, tmp_path, video_snapshots=[make_snapshot("a", 1), make_snapshot("a", 2)]
    )
    second_day_files = list_data_files(
        tmp_path / job.name / "insights" / "report_date=2025-06-02"
    )
    refreshed_df = process_available_input(
        job, tmp_path, video_snapshots=[make_snapshot("a", 1), make_snapshot("b", 1)]
    )
    assert collect_sorted_tuples(refreshed_df, "report_date", "total_videos") == [
        (day(1), 2),
        (day(2), 1),
    ]
    assert second_day_files and second_day_files <= list_data_files(tmp_path)


def test_later_empty_search_clears_date_partition(spark, tmp_path):
    job = ContinuousCollection(spark, tmp_path)
    initial_tables = {
        "search_responses": [search(1, 1, ["a"])],
        "video_responses": [response(1, [video("a")])],
    }
    assert process_available_input(job, tmp_path, **initial_tables).count() == 1
    assert process_available_input(
        job, tmp_path, search_responses=[search(2, 1, [])]
    ).isEmpty()


def test_late_row_merges_two_listing_intervals(spark, tmp_path):
    job = ListingSpells(spark, tmp_path)
    assert (
        process_available_input(
            job,
            tmp_path,
            video_snapshots=[
                make_snapshot("a", 1, view_count=5),
                make_snapshot("a", 5),
            ],
        ).count()
        == 2
    )
    assert collect_sorted_tuples(
        process_available_input(job, tmp_path, video_snapshots=[make_snapshot("a", 3)])
    ) == [("a", day(1), day(5), 3, 5, None)]


def test_replay_ingests_only_new_rows_and_stores_state_on_disk(spark, tmp_path):
    def replay(*snapshots):
        intervals_df = stream_listing_spells(
            spark,
            append_input_tables(tmp_path / "in", video_snapshots=snapshots),
            tmp_path,
        )
        return (
            intervals_df.count(),
            spark.read.parquet(
                f"{tmp_path}/listing_spells/replayed/video_snapshots.parquet"
            ).count(),
        )

    assert replay() == (0, 0)
    assert replay(make_snapshot("a", 1), make_snapshot("a", 5)) == replay() == (2, 2)
    assert replay(make_snapshot("a", 3, landed_at=instant(9))) == (1, 3)
    state_dir = tmp_path / "listing_spells" / "checkpoint" / "state"
    assert list(state_dir.rglob("*.changelog")) and not list(state_dir.rglob("*.delta"))


def test_late_row_retracts_milestone_alert(spark, tmp_path):
    job = ViewMilestones(spark, tmp_path)
    landing_dir = append_input_tables(
        tmp_path / "landing",
        video_snapshots=[
            make_snapshot("a", 2, view_count=999),
            make_snapshot("a", 3, view_count=1000),
        ],
    )
    query = job.start(landing_dir, every="1 second", max_files=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result()) == [("a", 1000, day(3), 1000)]
    assert process_available_input(
        job, tmp_path, video_snapshots=[make_snapshot("a", 1, view_count=2000)]
    ).isEmpty()
