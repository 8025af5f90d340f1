"""Insights document tests, with hand-computed results for ten videos covering thresholds, ties and rounding."""

import json

import pyarrow.parquet as pq
import pytest

from reelpulse.operators import metrics, trends
from reelpulse.plans.analysis import jobs
from reelpulse.sources.schemas import INSIGHTS_FIELDS
from reelpulse.sources.tables import read_snapshots
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    append_input_tables,
    make_snapshot,
    list_data_files,
    collect_sorted_tuples,
)

COLUMNS = (
    "title",
    "channel_id",
    "channel_title",
    "days_since_published",
    "view_count",
    "like_count",
    "comment_count",
)
TEN_VIDEOS = {
    "v01": ("How to Build AI Agents", "c1", "Alpha", 7.0, 1_250_000, 50_000, 2500),
    "v02": (
        "Chatbot vs Bot-4: agents, agents",
        "c2",
        "Beta",
        30.0,
        999_999,
        9000,
        1000,
    ),
    "v03": ("b2b Automation Tutorial", "c3", "Alpha", 30.1, 4000, 100, 7),
    "v04": ("Dubstep café automation", "c2", "Beta", 90.0, 4000, 200, 0),
    "v05": ("Complete Guide: automation", "c4", "Gamma", 90.1, 2500, 100, 25),
    "v06": ("Step by step agents", "c4", "Gamma", 6.9, 1000, 70, 10),
    "v07": ("bot4 foo_bar news", "c5", "Delta", 2.0, 999, 90, 10),
    "v08": ("Robots news", "c6", "", 0.1, 800, 1, 0),
    "v09": ("", "c5", "Delta", 2.0, 5, 0, 0),
    "v10": ("The best new AI", "c5", "Delta", None, None, 3, 0),
}


@pytest.fixture
def ten_videos(spark, tmp_path):
    rows = [
        make_snapshot(video_id, **dict(zip(COLUMNS, values)))
        for video_id, values in TEN_VIDEOS.items()
    ]
    return append_input_tables(
        tmp_path / "in",
        video_snapshots=[
            row | {"subscriber_count": int(row["channel_id"][1])} for row in rows * 2
        ],
    )


def test_video_ranks(spark, ten_videos):
    assert collect_sorted_tuples(
        jobs.video_ranks(spark, ten_videos).drop("report_date", "view_count")
    ) == [
        ("v01", 4.2, 178571, 1, 5, 1),
        ("v02", 1.0, 33333, 2, 7, 2),
        ("v03", 2.67, 133, 3, 6, 6),
        ("v04", 5.0, 44, 3, 3, 7),
        ("v05", 5.0, 28, 5, 3, 8),
        ("v06", 8.0, 145, 6, 2, 5),
        ("v07", 10.01, 500, 7, 1, 4),
        ("v08", 0.12, 8000, 8, 8, 3),
        ("v09", 0.0, 2, 9, 9, 9),
        ("v10", 0.0, 0, 10, 9, 10),
    ]


def test_writes_expected_insights_documents(spark, ten_videos, tmp_path):
    def read_document(day_number):
        (path,) = list_data_files(
            tmp_path / "insights" / f"report_date={day(day_number)}"
        )
        return json.loads(path.read_bytes())

    jobs.build_insights_document(spark, ten_videos, tmp_path)
    jobs.build_insights_document(
        spark,
        append_input_tables(
            tmp_path / "next", video_snapshots=[make_snapshot("bare", 2)]
        ),
        tmp_path,
    )

    document = read_document(1)
    assert list(document) == list(INSIGHTS_FIELDS)
    assert list(document["recency_segments"].values()) == [6, 7, 9]
    assert list(document["summary_stats"].values()) == [
        226_330,
        1750,
        3.6,
        1_250_000,
        4,
    ]
    assert [video["video_id"] for video in document["top_videos_by_views"]] == list(
        TEN_VIDEOS
    )
    assert [
        video["video_id"][-1] for video in document["top_videos_by_engagement"]
    ] == list("645132")
    assert " ".join(entry["word"] for entry in document["trending_keywords"]) == (
        "agents automation step news build chatbot bot tutorial dubstep robots"
    )
    assert [tuple(entry.values()) for entry in document["channel_leaderboard"]] == [
        ("Alpha", 1_254_000, 2, 3.44, 1),
        ("Beta", 1_003_999, 2, 3.0, 2),
        ("Gamma", 3500, 2, 6.5, 4),
        ("Delta", 1004, 3, 3.34, 5),
    ]
    weekly_uploads = {
        entry["label"]: entry["upload_count"] for entry in document["upload_trend"]
    }
    assert list(weekly_uploads.items()) == [
        ("This week", 5),
        ("1w ago", 1),
        ("4w ago", 2),
        ("12w ago", 1),
    ]
    assert document["content_recommendations"] == [
        "Tutorial/how-to videos get 2.2× higher engagement — prioritize step-by-step format",
        "Top title keywords: agents, automation, step, news, build — use these in your titles",
        "Most-viewed channel: Alpha (1,250,000 views on top video) — analyze their format",
        "Videos from last 30 days average 321,829 views — publishing frequently keeps you relevant",
        'Highest engagement video: "bot4 foo_bar news..." (10.01% engagement rate) — study this format',
    ]

    minimal_document = read_document(2)
    assert minimal_document["top_videos_by_views"][0]["title"] is None
    assert (
        minimal_document["top_videos_by_engagement"]
        == minimal_document["trending_keywords"]
        == minimal_document["channel_leaderboard"]
        == []
    )


def test_leaderboard_by_id_separates_channels_with_same_title(spark, ten_videos):
    videos_df = metrics.with_metrics(
        metrics.get_raw_videos(read_snapshots(spark, ten_videos))
    )
    leaderboard = collect_sorted_tuples(
        trends.channel_leaderboard(videos_df, channel="channel_id"),
        "position",
        "channel_id",
    )
    assert [channel_id for _, channel_id in leaderboard] == [
        "c1",
        "c2",
        "c3",
        "c4",
        "c5",
        "c6",
    ]


def test_recommendation_rules_apply_only_when_conditions_are_met(spark, tmp_path):
    videos_by_day = {
        1: [("guide", 50)] * 4 + [("", 1)],
        2: [("guide", 50)] * 5,
        3: [("guide", 50)] * 5 + [("", 0)],
        4: [("guide", 11)] * 5 + [("", 10)],
        5: [("", 1)] * 10 + [("", 2)],
        6: [("", 1)] * 9 + [("", 2)] * 2,
    }
    rows = [
        make_snapshot(
            f"v{i}",
            day_number,
            title=title,
            like_count=likes,
            view_count=1000,
            days_since_published=31.0,
        )
        for day_number, videos in videos_by_day.items()
        for i, (title, likes) in enumerate(videos)
    ]
    recommendations_df = jobs.content_recommendations(
        spark, append_input_tables(tmp_path, video_snapshots=rows)
    ).filter("rule != 'top_channel'")
    assert [
        (report_date, position, message[:36])
        for report_date, position, _, message in collect_sorted_tuples(
            recommendations_df
        )
    ] == [
        (day(3), 1, "Tutorial/how-to videos get 500.0× hi"),
        (day(5), 2, 'Highest engagement video: "..." (0.2'),
    ]


def test_niche_document_uses_only_rows_from_its_niche(spark, odd_dir, tmp_path):
    niche_by_key = {
        (row["report_date"], row["video_id"]): row["niche"]
        for row in run_reference_sql("niche_videos", odd_dir)
    }
    rows = pq.read_table(f"{odd_dir}/video_snapshots.parquet").to_pylist()
    expected = []
    for i, niche in enumerate(set(niche_by_key.values())):
        niche_rows = [
            row
            for row in rows
            if niche_by_key.get((row["report_date"], row["video_id"])) == niche
        ]
        documents = run_reference_sql(
            "insights_figures",
            append_input_tables(tmp_path / str(i), video_snapshots=niche_rows),
        )
        expected += [{"niche": niche, **document} for document in documents]
    assert_same_rows(
        jobs.niche_insights_documents(spark, odd_dir).drop("generated_at"), expected
    )


def test_niche_documents_are_built_without_reshuffling_videos(
    spark, tmp_path, document_shuffles
):
    rows = [
        make_snapshot(f"v{i}", search_keyword="robot" if i % 3 else "chess")
        for i in range(9)
    ]
    data_dir = append_input_tables(
        tmp_path,
        video_snapshots=rows * 2,
        search_keywords=[(1, "robot", "robots"), (2, "chess", "games")],
    )
    assert collect_sorted_tuples(
        jobs.niche_insights_documents(spark, data_dir), "niche", "total_videos"
    ) == [("games", 3), ("robots", 6)]
    assert document_shuffles == [0]
