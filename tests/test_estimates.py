"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from reelpulse.operators.estimates import find_frequent_words, estimate_reach_between
from reelpulse.plans.estimates import jobs
from tests.support import (
    run_reference_sql,
    day,
    append_input_tables,
    records,
    make_snapshot,
    collect_sorted_tuples,
)


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_by_day(query_name, data_dir):
    rows_by_date = defaultdict(list)
    for row in run_reference_sql(query_name, data_dir):
        rows_by_date[row["report_date"]].append(row)
    return rows_by_date


def about(rows, column):
    return pytest.approx(len({row[column] for row in rows} - {None}), rel=0.05, abs=2)


def test_summary_stats_are_within_error_bounds(spark, data_dir):
    rows_by_date = query_by_day("video_metrics", data_dir)
    estimates = records(jobs.approx_summary_stats(spark, data_dir))
    assert {row["report_date"]: row["total_videos"] for row in estimates} == {
        report_date: len(rows) for report_date, rows in rows_by_date.items()
    }
    quantiles = [
        ("median_views", "view_count", 0.5),
        ("p99_views", "view_count", 0.99),
        ("p90_rate", "engagement_rate", 0.9),
    ]
    for estimate in estimates:
        rows = rows_by_date[estimate["report_date"]]
        assert estimate["unique_channels"] == about(rows, "channel_title")
        for name, column, fraction in quantiles:
            values = [row[column] for row in rows]
            assert estimate[name] in values
            assert (
                sum(value < estimate[name] for value in values)
                <= (fraction + 0.005) * len(rows) + 1
            )
            assert (
                sum(value <= estimate[name] for value in values)
                >= (fraction - 0.005) * len(rows) - 1
            )


def test_frequent_words_are_within_error_bounds(spark, data_dir):
    estimates = records(jobs.approx_frequent_words(spark, data_dir))
    for report_date, word_rows in query_by_day("title_words", data_dir).items():
        counts, total = Counter(row["word"] for row in word_rows), len(word_rows)
        estimates_by_word = {
            row["word"]: row for row in estimates if row["report_date"] == report_date
        }
        assert {
            word for word in counts if counts[word] >= 0.005 * total
        } <= estimates_by_word.keys()
        for word, row in estimates_by_word.items():
            assert counts[word] >= 0.004 * total and row["total_words"] == total
            assert abs(row["estimated_count"] - counts[word]) <= 0.001 * total


def test_finds_frequent_words_when_cardinality_exceeds_sketch_size(spark):
    word_expr = "CASE WHEN id % 1000 < 5 THEN 'frequent' WHEN id % 1000 < 8 THEN 'too rare' ELSE string(id) END AS word"
    words_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "DATE '2025-06-01' AS report_date", word_expr
    )
    assert collect_sorted_tuples(find_frequent_words(words_df)) == [
        (day(1), "frequent", pytest.approx(5000, abs=1000), 1_000_000)
    ]


def test_rolling_reach_is_within_error_bounds(spark, data_dir):
    rows_by_date = query_by_day("video_metrics", data_dir)
    estimates = records(jobs.approx_rolling_reach(spark, data_dir))
    assert sorted(row["report_date"] for row in estimates) == sorted(rows_by_date)
    for estimate in estimates:
        cumulative_dates = [
            report_date
            for report_date in rows_by_date
            if report_date <= estimate["report_date"]
        ]
        week_dates = [
            report_date
            for report_date in cumulative_dates
            if report_date > estimate["report_date"] - timedelta(7)
        ]
        assert estimate["days_in_week"] == len(week_dates)
        for suffix, window_dates in (
            ("week", week_dates),
            ("to_date", cumulative_dates),
        ):
            rows = [
                row for report_date in window_dates for row in rows_by_date[report_date]
            ]
            assert estimate[f"videos_{suffix}"] == about(rows, "video_id")
            assert estimate[f"channels_{suffix}"] == about(rows, "channel_id")


def test_reach_is_computed_incrementally_from_stored_sketches(spark, tmp_path):
    jobs.approx_rolling_reach(
        spark,
        append_input_tables(
            tmp_path / "1",
            video_snapshots=[make_snapshot("a", 1), make_snapshot("b", 1)],
        ),
        tmp_path,
    )
    reach_df = jobs.approx_rolling_reach(
        spark,
        append_input_tables(tmp_path / "8", video_snapshots=[make_snapshot("c", 8)]),
        tmp_path,
    )
    assert collect_sorted_tuples(reach_df) == [
        (day(1), 1, 2, 0, 2, 0),
        (day(8), 1, 1, 0, 3, 0),
    ]
    assert collect_sorted_tuples(
        estimate_reach_between(
            spark.read.parquet(f"{tmp_path}/reach_sketches"), day(1), day(7)
        )
    ) == [(2, 0)]
