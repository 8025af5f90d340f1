"""Hand-calculated test cases covering each job's thresholds, tie-breaking and null handling. All data is synthetic."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from reelpulse.registry import discover_jobs
from tests.support import (
    channel,
    day,
    instant,
    append_input_tables,
    response,
    search,
    make_snapshot,
    collect_sorted_tuples,
    video,
)

MAX_18_DIGIT_INT = 10**18 - 1
MAX_BIGINT = 2**63 - 1


@dataclass(frozen=True)
class Example:
    """A job's input tables and its expected output rows after applying the ``where`` filter."""

    tables: dict[str, list]
    expected: list[tuple]
    where: str = "true"


def archive(*snapshots: dict, **tables: list) -> dict[str, list]:
    """Build input tables with the first snapshot duplicated to exercise deduplication."""
    return {"video_snapshots": [*snapshots, snapshots[0]], **tables}


def make_snapshot_series(
    video_id: str, column: str, values_by_day: dict[int, object], **common_fields
) -> list[dict]:
    return [
        make_snapshot(video_id, day_num, **{column: value}, **common_fields)
        for day_num, value in values_by_day.items()
    ]


def document(document_id: int, written: int = 1, **fields) -> tuple:
    return document_id, "bots", day(1), instant(written), json.dumps(fields)


def keywords(*words: str | None) -> list[dict]:
    return [{"word": word} for word in words]


def make_engagement_snapshot(
    video_id: str, likes: int, views: int = 1000, **fields
) -> dict:
    return make_snapshot(video_id, view_count=views, like_count=likes, **fields)


BOT_KEYWORDS = [
    (1, "bot", "bots"),
    (2, "bot", "shadowed"),
    (3, "arm", "arms"),
    (4, "loose", None),
]
DOCUMENT_LISTS = {
    "top_videos_by_views": [
        {"title": "x" * 44 + " yz", "view_count": 999_999},
        {"title": "x" * 40, "view_count": 999},
    ],
    "top_videos_by_engagement": [{"engagement_rate": 4.25}],
    "channel_leaderboard": [{"channel_title": "c" * 31, "total_views": 1_250_000}],
}

PUBLISH_TIMES = {
    "edge": "2025-03-03T14:00:00+02:00",
    "future": "2025-06-02T12:00:00Z",
    "old": "2025-03-03T11:00:00",
    "tie": "2025-06-01T06:00:00Z",
    "wrong": "2025-02-30T00:00:00Z",
}
WATCH_URL_PREFIX = "https://video.example/watch?v="

EXAMPLES = {
    "first_keyword_credit": Example(
        {
            "search_responses": [
                search(1, 2, ["a", "b", "B"]),
                search(2, 1, ["superseded"]),
                *[search(3, 1, [*["b"] * 49, "a", "beyond fifty"])] * 2,
            ],
            "video_responses": [
                response(1, [video("a")]),
                response(2, [video("b")], on=2),
            ],
        },
        [
            (day(1), "B", 2, "keyword 2", 3, 1, False),
            (day(1), "a", 1, "keyword 1", 50, 2, True),
            (day(1), "b", 1, "keyword 1", 1, 2, False),
        ],
    ),
    "channel_lookup_list": Example(
        {
            "video_responses": [
                *[
                    response(
                        1,
                        [
                            video("a", channelId="old"),
                            video("b", channelId="c"),
                            video("d", channelId=""),
                        ],
                    )
                ]
                * 2,
                response(2, [video("a", channelId="c"), video("e", channelId="C")]),
            ],
            "channel_responses": [
                response(1, [channel("c", "0"), channel("idle", "5")]),
                response(2, [channel("C", "7")], on=2),
            ],
        },
        [(day(1), "C", 1, False), (day(1), "c", 2, True)],
    ),
    "video_age_lookback": Example(
        {
            "video_responses": [
                response(
                    0,
                    [
                        video(video_id, publishedAt=ts)
                        for video_id, ts in PUBLISH_TIMES.items()
                    ],
                )
            ]
        },
        [
            (day(1), "edge", instant(-89), 90.0, True),
            (day(1), "future", instant(2), 0.1, True),
            (day(1), "old", instant(-89, 11), 90.0, False),
            (day(1), "tie", instant(1, 6), 0.2, True),
            (day(1), "wrong", None, 0.0, True),
        ],
    ),
    "video_display_columns": Example(
        archive(
            make_engagement_snapshot(
                "a", 25, 2500, title="x" * 44 + " yz", days_since_published=1.9
            ),
            make_engagement_snapshot(
                "b", 53_125, 1_250_000, title="x" * 40, days_since_published=30.0
            ),
            make_engagement_snapshot("c", 0, 999_999, days_since_published=0.9),
            make_snapshot("d", days_since_published=29.9),
        ),
        [
            (
                day(1),
                "a",
                "2K",
                "1.0%",
                "1.0%",
                "x" * 40 + "…",
                "x" * 44 + "…",
                "yesterday",
                f"{WATCH_URL_PREFIX}a",
            ),
            (
                day(1),
                "b",
                "1.2M",
                "4.2%",
                "4.25%",
                "x" * 40,
                "x" * 40,
                "4w ago",
                f"{WATCH_URL_PREFIX}b",
            ),
            (
                day(1),
                "c",
                "1000K",
                "0.0%",
                "0.0%",
                "",
                "",
                "today",
                f"{WATCH_URL_PREFIX}c",
            ),
            (
                day(1),
                "d",
                "0",
                "0.0%",
                "0.0%",
                "",
                "",
                "29d ago",
                f"{WATCH_URL_PREFIX}d",
            ),
        ],
    ),
    "chart_series": Example(
        {
            "insight_documents": [
                document(
                    1,
                    **DOCUMENT_LISTS,
                    trending_keywords=[{"word": "arm", "count": 1200}] * 16,
                )
            ]
            * 2
        },
        [
            (1, "channels", 1, "c" * 30 + "…", 1_250_000.0, "1.2M (0 videos)"),
            (1, "engagement", 1, "", 4.25, "4.2%"),
            *[
                (1, "keywords", position, "arm", 1200.0, "1200")
                for position in range(1, 16)
            ],
            (1, "views", 1, "x" * 44 + "…", 999_999.0, "1000K"),
            (1, "views", 2, "x" * 40, 999.0, "999"),
        ],
    ),
    "deck_tables": Example(
        {
            "insight_documents": [
                document(1, 2),
                document(2, 2, **DOCUMENT_LISTS),
                document(3, 1, upload_trend=[]),
            ]
        },
        [
            ("bots", day(1), "channels", 1, "c" * 31, "1.2M"),
            ("bots", day(1), "engagement", 1, "", "4.25%"),
            ("bots", day(1), "views", 1, "x" * 40 + "…", "1000K"),
            ("bots", day(1), "views", 2, "x" * 40, "999"),
        ],
    ),
    "deck_recommendations": Example(
        {
            "insight_documents": [
                document(1, content_recommendations=[None, *"abcde"]),
                (2, "z", day(1), instant(1), "{}"),
            ]
        },
        [
            *[
                ("bots", day(1), position, text)
                for position, text in enumerate(["", *"abcd"], 1)
            ],
            ("z", day(1), 1, "This report has no recommendations."),
        ],
    ),
    "report_feed": Example(
        archive(
            make_engagement_snapshot("b", 50, title="Arm"),
            make_engagement_snapshot("a", 50),
            make_engagement_snapshot("c", 900, 999),
        ),
        [
            (day(1), "briefing", "engagement", 1, "a", "", 5.0, "5.0%"),
            (day(1), "briefing", "engagement", 2, "b", "Arm", 5.0, "5.0%"),
            (day(1), "briefing", "keywords", 1, "arm", "arm", 1.0, "1"),
            (day(1), "briefing", "views", 1, "a", "", 1000.0, "1,000"),
            (day(1), "briefing", "views", 2, "b", "Arm", 1000.0, "1,000"),
            (day(1), "briefing", "views", 3, "c", "", 999.0, "999"),
        ],
        "profile = 'briefing'",
    ),
    "briefing_keyword_coverage": Example(
        {
            "insight_documents": [
                document(
                    1, trending_keywords=keywords("gear", "arm", *[None] * 8, "leg")
                )
            ],
            "briefings": [
                (7, 1, instant(1), "• **GEAR** arm, gear\n• Gears, a leg"),
                (8, None, instant(1), "• arm"),
            ],
        },
        [(7, 1, 1, ["arm", "gear"], True), (7, 2, 1, [], False)],
    ),
    "collection_funnel": Example(
        {
            "search_responses": [
                search(1, 1, "abcd"),
                search(2, 2, "a"),
                search(3, 3, "e", http_status=403),
            ],
            "video_responses": [
                response(
                    1,
                    [
                        video("a", channelId="x"),
                        video("b"),
                        video("c", publishedAt="2020-01-01T00:00:00Z"),
                    ],
                )
            ],
            "channel_responses": [
                response(1, [channel("x", None)]),
                response(2, [], on=2),
            ],
        },
        [(day(1), 3, 2, 5, 4, 3, 2, 1, 1), (day(2), 0, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "channel_leaderboard": Example(
        archive(
            *(
                make_engagement_snapshot(
                    f"v{n}",
                    0,
                    MAX_18_DIGIT_INT,
                    channel_title="big",
                    subscriber_count=9 - n,
                )
                for n in range(10)
            )
        ),
        [(day(1), 1, "big", MAX_BIGINT, 10, 0.0, 9)],
    ),
    "niche_comparison": Example(
        archive(
            *(
                make_engagement_snapshot(
                    name, 0, 30, search_keyword="bot", channel_title=name
                )
                for name in "aB"
            ),
            make_engagement_snapshot("c", 0, 60, search_keyword="arm"),
            make_engagement_snapshot("d", 0, 500, search_keyword="loose"),
            search_keywords=BOT_KEYWORDS,
        ),
        [
            (day(1), "arms", 1, 60, 0.5, 1, 0, None, None),
            (day(1), "bots", 2, 60, 0.5, 1, 2, "B", 0.5),
        ],
    ),
    "breakout_videos": Example(
        archive(
            *(
                make_engagement_snapshot(f"a{views}", 0, views, channel_id="a")
                for views in (0, 100, 200, 999, 1000)
            ),
            *(
                make_engagement_snapshot(f"b{views}", 0, views, channel_id="b")
                for views in (1, 2, 3, 9000)
            ),
            make_engagement_snapshot(
                "undated", 0, 9000, channel_id="b", days_since_published=0.0
            ),
        ),
        [(day(1), "a1000", "a", 1000, 5, 200.0, 5.0)],
    ),
    "performance_cube": Example(
        archive(
            *(
                make_engagement_snapshot(
                    f"v{n}", 0, MAX_18_DIGIT_INT, days_since_published=7.0
                )
                for n in range(10)
            ),
            make_engagement_snapshot(
                "w", 15, days_since_published=7.1, channel_title="x"
            ),
        ),
        [
            (day(1), 1, None, "month", None, 1, 1, 1000, 1.5),
            (day(1), 1, None, "week", None, 10, 0, MAX_BIGINT, 0.0),
        ],
        "level = 1",
    ),
    "publish_time_performance": Example(
        archive(
            make_engagement_snapshot("a", 10, published_at="2025-06-01T23:59:59"),
            make_engagement_snapshot(
                "b", 0, 1001, published_at="2025-06-02T01:00:00+02:00"
            ),
            make_engagement_snapshot(
                "c", 0, published_at="2025-06-02T00:00:00Z", days_since_published=0.0
            ),
            make_engagement_snapshot("d", 0, published_at="2025-02-30T00:00:00Z"),
        ),
        [(1, 0, 1, None, 0.0), (7, 23, 2, 1000.5, 0.5)],
    ),
    "channel_title_history": Example(
        archive(
            *make_snapshot_series(
                "a",
                "channel_title",
                {1: "Old", 2: "", 3: "Old", 4: "old", 6: "Old"},
                channel_id="x",
            ),
            make_snapshot(
                "b", 4, channel_id="x", channel_title="Loses the tie", view_count=0
            ),
        ),
        [
            ("x", 1, "Old", day(1), day(4), False),
            ("x", 2, "old", day(4), day(6), False),
            ("x", 3, "Old", day(6), None, True),
        ],
    ),
    "snapshot_quality_report": Example(
        archive(
            make_engagement_snapshot(
                "a",
                1000,
                title=" ",
                comment_count=1,
                subscriber_count=0,
                days_since_published=90.1,
            ),
            make_engagement_snapshot(
                "b",
                1000,
                comment_count=0,
                days_since_published=90.0,
                landed_at=instant(1, 24),
            ),
            make_snapshot(
                "c", 3, channel_id="x", channel_title="X", days_since_published=math.nan
            ),
        ),
        [
            (day(1), 2, 1, 1, 1, 2, 1, 0, 1, 1),
            (day(2), *[0] * 9),
            (day(3), 1, 0, 0, 1, 0, 1, 1, 0, 0),
        ],
    ),
    "video_catalog_upsert": Example(
        archive(
            make_snapshot("a", 2, title="", search_keyword="second"),
            make_snapshot(
                "a",
                1,
                title="Old",
                search_keyword="first",
                view_count=9,
                landed_at=instant(8),
            ),
        ),
        [("a", "", None, None, None, None, None, "first", day(1), day(2), 2, 9)],
    ),
    "top_list_streaks": Example(
        archive(
            *make_snapshot_series(
                "z", "view_count", {1: None, 3: 5, 4: 5, 5: 6}, search_keyword="bot"
            ),
            *(
                make_snapshot(f"v{n}", 4, view_count=5, search_keyword="bot")
                for n in range(10)
            ),
            search_keywords=BOT_KEYWORDS,
        ),
        [
            ("bots", "z", day(1), day(3), 2, 1, False),
            ("bots", "z", day(5), day(5), 1, 1, True),
        ],
        "video_id = 'z'",
    ),
    "channel_upload_cadence": Example(
        archive(
            *(
                make_engagement_snapshot(
                    video_id, 0, 1, channel_id="x", published_at="2025-06-01T12:00:00Z"
                )
                for video_id in "ab"
            ),
            make_snapshot("c", channel_id="x", published_at="2025-06-01T13:30:00"),
            make_engagement_snapshot(
                "d", 0, channel_id="y", published_at="2025-06-01T12:00:00Z"
            ),
            make_snapshot("e", channel_id="y", published_at="soon"),
        ),
        [
            ("x", 3, instant(1), instant(1, 13.5), 0.75, 1.5, 0),
            ("y", 1, instant(1), instant(1), None, None, 1000),
        ],
    ),
    "rising_keywords": Example(
        archive(
            make_snapshot(
                "a", title="leg arm gear gear once", days_since_published=7.0
            ),
            make_snapshot("b", title="leg arm gear"),
            *(
                make_snapshot(f"v{age}", title="arm once", days_since_published=age)
                for age in (0.0, 90.0, 90.1)
            ),
        ),
        [
            (day(1), 1, "gear", 2, 0, 2.0),
            (day(1), 2, "leg", 2, 0, 2.0),
            (day(1), 3, "arm", 2, 1, 1.0),
        ],
    ),
    "word_engagement_lift": Example(
        archive(
            *(
                make_engagement_snapshot(
                    f"v{n}", 20, title="arm arm" + " leg" * (n < 4)
                )
                for n in range(5)
            ),
            make_engagement_snapshot("unwatched", 20, 999, title="leg"),
            make_engagement_snapshot("wordless", 0),
        ),
        [("arm", 5, 2.0, 0.0, 200.0, 1000.0)],
    ),
    "keyword_advice_backtest": Example(
        archive(
            make_engagement_snapshot(
                "a",
                30,
                title="An ARM",
                search_keyword="bot",
                published_at="2025-06-02T00:00:00Z",
            ),
            make_engagement_snapshot(
                "a", 99, on=2, title="Renamed", search_keyword="arm"
            ),
            make_engagement_snapshot(
                "b",
                10,
                title="Sixth",
                search_keyword="bot",
                published_at="2025-06-08T23:59:59Z",
            ),
            make_engagement_snapshot(
                "c", 0, 1001, search_keyword="bot", published_at="2025-06-05T00:00:00Z"
            ),
            make_engagement_snapshot(
                "early",
                0,
                search_keyword="bot",
                published_at="2025-06-02T01:00:00+02:00",
            ),
            make_engagement_snapshot(
                "late", 0, search_keyword="bot", published_at="2025-06-09T00:00:00Z"
            ),
            search_keywords=BOT_KEYWORDS,
            insight_documents=[
                document(1, trending_keywords=keywords(*[None] * 4, "arm", "sixth"))
            ],
        ),
        [("bots", day(1), 1, 2, 1000.0, 1000.5, 3.0, 0.5)],
    ),
    "search_keyword_yield": Example(
        {
            "search_keywords": BOT_KEYWORDS[:3],
            "search_responses": [
                search(1, 1, "ab"),
                search(2, 2, "bc"),
                search(3, 9, "a"),
                search(4, 2, "c", on=2),
            ],
        },
        [
            (1, "bot", 1, 2, 2, 0, 2),
            (2, "bot", 2, 3, 2, 2, 2),
            (3, "arm", 0, 0, 0, 0, 0),
        ],
    ),
    "channel_identity_groups": Example(
        archive(
            *make_snapshot_series(
                "v", "channel_title", {1: "One", 2: "Two"}, channel_id="a"
            ),
            make_snapshot("w", channel_id="B", channel_title="Two"),
            *make_snapshot_series(
                "x", "channel_title", {1: "two", 2: ""}, channel_id="c"
            ),
        ),
        [("B", "B", 2, 2, True), ("a", "B", 2, 2, True), ("c", "c", 1, 1, False)],
    ),
    "view_curve_fit": Example(
        archive(
            *(
                make_snapshot(
                    "a",
                    day_num,
                    view_count=10 * day_num**2,
                    days_since_published=float(day_num),
                )
                for day_num in range(1, 6)
            ),
            make_snapshot("a", 6, view_count=1, days_since_published=0.9),
            *(
                make_snapshot(
                    "b",
                    day_num,
                    view_count=day_num,
                    days_since_published=float(min(day_num, 4)),
                )
                for day_num in range(1, 7)
            ),
        ),
        [("a", 5, pytest.approx(4), pytest.approx(81_000))],
    ),
    "subscriber_backfill": Example(
        archive(
            *make_snapshot_series(
                "a",
                "subscriber_count",
                {1: 0, 2: 10, 3: None},
                channel_id="x",
                view_count=100,
            ),
            make_snapshot("b", 2, channel_id="x", subscriber_count=20),
        ),
        [
            (day(1), "a", "x", 0, None, None),
            (day(2), "a", "x", 10, day(2), 10.0),
            (day(3), "a", "x", 20, day(2), 5.0),
        ],
        "video_id = 'a'",
    ),
    "video_daily_gains": Example(
        archive(
            *make_snapshot_series(
                "a", "view_count", {1: 10, 2: None, 5: 4}, like_count=3
            ),
            make_snapshot("b", view_count=1),
        ),
        [(day(5), "a", day(1), -6, 0, None, -1.5)],
    ),
    "rank_movers": Example(
        archive(
            *make_snapshot_series("a", "view_count", {1: 9, 3: 1}),
            *(
                row
                for video_id in "cb"
                for row in make_snapshot_series(video_id, "view_count", {1: 5, 3: 7})
            ),
            *make_snapshot_series("unknown", "view_count", {1: None, 3: 2}),
        ),
        [
            (day(3), "down", 1, "a", 1, 4, -3),
            (day(3), "up", 1, "b", 2, 1, 1),
            (day(3), "up", 2, "c", 2, 1, 1),
        ],
    ),
    "snapshot_churn": Example(
        archive(
            *(
                make_snapshot(video_id, day_num)
                for day_num, video_ids in {1: "ab", 2: "bA", 5: "ab"}.items()
                for video_id in video_ids
            )
        ),
        [
            (day(1), None, 2, 2, 0, 0, 0),
            (day(2), day(1), 2, 1, 1, 0, 1),
            (day(5), day(2), 2, 0, 1, 1, 1),
        ],
    ),
    "title_changes": Example(
        archive(
            *make_snapshot_series("a", "view_count", {1: 10, 3: 15}, title="Arm"),
            make_snapshot("a", 4, title="", view_count=99),
            *make_snapshot_series("a", "view_count", {5: 20, 6: None}, title="Arm "),
        ),
        [("a", day(5), "Arm", "Arm ", 2.5, None)],
    ),
    "channel_growth": Example(
        archive(
            *make_snapshot_series(
                "a",
                "subscriber_count",
                {1: 200, 9: 900, 14: 150, 15: 0},
                channel_id="x",
            )
        ),
        [("x", day(-5), 1, 200, None, None), ("x", day(9), 1, 150, -50, -0.25)],
    ),
    "stream_word_windows": Example(
        archive(
            make_snapshot("a", 1, title="leg leg", landed_at=instant(9)),
            make_snapshot("a", 7, title="arm arm"),
            make_snapshot("b"),
        ),
        [(day(7), 1, "arm", 2), (day(7), 2, "leg", 2), (day(8), 1, "arm", 2)],
        "day(window_end) IN (7, 8, 14)",
    ),
    "stream_latest_details": Example(
        {
            "video_responses": [
                response(1, [video("a", title="Late and old")], landed_at=instant(9)),
                *[response(2, [video("a", title="First"), video("a", "n/a")])] * 2,
                response(3, [video("a", title="Failed")], http_status=500),
            ]
        },
        [
            (
                "a",
                "",
                "",
                0,
                0,
                0,
                instant(1, 12 + 1 / 3600),
                instant(1, 12 + 2 / 3600),
                2,
            )
        ],
    ),
    "stream_fetch_health": Example(
        {
            "search_responses": [],
            "channel_responses": [],
            "video_responses": [
                *[
                    response(
                        1,
                        http_status=403,
                        fetched_at=instant(1),
                        landed_at=instant(1, 13),
                    )
                ]
                * 2,
                response(2, http_status=None, landed_at=instant(3)),
                response(3600),
            ],
        },
        [("video", instant(1), 2, 2, 1, 1), ("video", instant(1, 13), 1, 0, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on inputs this small."""

    def run_job(name: str, data_dir: str) -> list[tuple]:
        return collect_sorted_tuples(
            discover_jobs()[name](spark, data_dir).filter(EXAMPLES[name].where)
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            run_job,
            name,
            append_input_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name].tables),
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].expected
