"""Collection job tests: response precedence, output files and quarantining."""

import pytest

from reelpulse.errors import MissingInputError
from reelpulse.plans.collection import jobs
from reelpulse.settings import Settings
from reelpulse.sources.schemas import RAW_COLUMNS
from tests.support import (
    channel,
    read_csv_records,
    day,
    instant,
    append_input_tables,
    response,
    search,
    list_data_files,
    collect_sorted_tuples,
    video,
)


@pytest.fixture
def landed(spark, tmp_path):
    video_details = [
        video(
            "a",
            "10",
            channelId="c1",
            publishedAt="2025-05-31T00:00:00Z",
            title=' "quoted",\nsecond line ',
        ),
        video("b", "30", channelId="unanswered", publishedAt="junk"),
        video("c", "20", publishedAt="2026-01-01T00:00:00Z"),
        video("old", "99", publishedAt="2025-03-03T11:00:00Z"),
        video("not found"),
    ]
    return append_input_tables(
        tmp_path / "in",
        search_responses=[
            search(1, 5, ["a", "b", "old", "no details"]),
            search(2, 3, ["c", None, "a"]),
            search(3, 3, ["b"], http_status=500),
            search(4, 3, ["a"], on=2),
        ],
        # The truncated JSON body is synthetic test data.
        video_responses=[
            response(1, video_details),
            response(2, [video("a")], on=2),
            response(3, body='{"items": ['),
        ],
        channel_responses=[
            response(1, [channel("c1", "900"), channel("c1", "800")]),
            response(2, http_status=None),
        ],
    )


def test_builds_raw_table_and_writes_output_files(spark, landed, tmp_path):
    raw_df = jobs.collect_raw_videos(spark, landed, tmp_path)
    assert collect_sorted_tuples(
        raw_df,
        "report_date",
        "video_id",
        "days_since_published",
        "subscriber_count",
        "search_keyword",
    ) == [
        (day(1), "a", 1.5, 800, "keyword 3"),
        (day(1), "b", 0.0, 0, "keyword 5"),
        (day(1), "c", 0.1, 0, "keyword 3"),
        (day(2), "a", 0.0, 0, "keyword 3"),
    ]
    csv_rows = read_csv_records(tmp_path / "raw_videos" / "report_date=2025-06-01")
    assert tuple(csv_rows[0]) == RAW_COLUMNS
    assert [(row["video_id"], row["title"]) for row in csv_rows] == [
        ("b", ""),
        ("c", ""),
        ("a", ' "quoted",\nsecond line '),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/skipped_responses"),
        "source",
        "response_id",
        "verdict",
    ) == [
        ("channel", 2, "no_answer"),
        ("search", 3, "failed"),
        ("video", 3, "malformed"),
    ]


def test_hit_limit_and_lookback_are_configurable(spark, landed):
    raw_df = jobs.collect_raw_videos(
        spark, landed, settings=Settings(hits_per_keyword=1, lookback_days=1)
    )
    assert collect_sorted_tuples(raw_df, "report_date", "video_id") == [
        (day(1), "c"),
        (day(2), "a"),
    ]


def test_empty_rerun_clears_only_its_partition(spark, landed, tmp_path):
    jobs.collect_raw_videos(spark, landed, tmp_path)
    first_day_files = list_data_files(
        tmp_path / "raw_videos" / "report_date=2025-06-01"
    )
    rerun_dir = append_input_tables(
        tmp_path / "rerun",
        search_responses=[search(9, 3, [], on=2)],
        video_responses=[],
        channel_responses=[],
    )

    assert jobs.collect_raw_videos(spark, rerun_dir, tmp_path).isEmpty()
    assert (
        list_data_files(tmp_path / "raw_videos" / "report_date=2025-06-01")
        == first_day_files
    )
    assert read_csv_records(tmp_path / "raw_videos" / "report_date=2025-06-02") == []


def test_quarantine_keeps_bodies_unchanged(spark, landed, tmp_path):
    jobs.response_audit(spark, landed, tmp_path)
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/response_quarantine"), "verdict", "body"
    )
    assert [verdict for verdict, _ in quarantined] == [
        "failed",
        "malformed",
        "no_answer",
    ]
    assert quarantined[1][1] == '{"items": ['


def test_pending_ids_are_batched_into_fewest_api_calls(spark, tmp_path):
    video_ids = [f"v{i:03}" for i in range(121)]
    data_dir = append_input_tables(
        tmp_path,
        search_responses=[search(i, i, video_ids[i * 40 :]) for i in range(4)],
        video_responses=[response(1, [video(video_ids[0], channelId="c1")])],
        channel_responses=[],
    )
    batches = collect_sorted_tuples(
        jobs.lookup_batches(spark, data_dir), "source", "batch", "ids"
    )
    batch_sizes = [(source, batch, len(ids)) for source, batch, ids in batches]
    assert batch_sizes == [
        ("channel", 1, 1),
        ("video", 1, 50),
        ("video", 2, 50),
        ("video", 3, 20),
    ]
    assert sorted(lookup_id for *_, ids in batches for lookup_id in ids) == [
        "c1",
        *video_ids[1:],
    ]


def test_quota_is_exceeded_only_above_limit_and_resets_at_pacific_midnight(
    spark, tmp_path
):
    data_dir = append_input_tables(
        tmp_path,
        search_responses=[search(response_id, 1, []) for response_id in range(100)] * 2,
        video_responses=[
            response(1, fetched_at=instant(2, 6.5), http_status=403),
            response(2, fetched_at=instant(2, 7)),
        ],
        channel_responses=[],
    )
    assert collect_sorted_tuples(jobs.quota_usage(spark, data_dir)) == [
        (day(1), 100, 1, 0, 10_001, 1, instant(2, 6.5)),
        (day(2), 0, 1, 0, 1, 0, None),
    ]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="search_responses"):
        jobs.collect_raw_videos(spark, str(tmp_path))
