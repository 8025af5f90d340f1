"""Tests that the models outperform their baselines on held-out videos without target leakage."""

import math
from collections import Counter, defaultdict
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest

from reelpulse.learning import engagement
from reelpulse.plans.models import jobs
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    append_input_tables,
    records,
    make_snapshot,
    collect_sorted_tuples,
)


def write_modified_snapshots(data_dir, output_dir, predicate, **overrides):
    rows = pq.read_table(f"{data_dir}/video_snapshots.parquet").to_pylist()
    return append_input_tables(
        output_dir,
        video_snapshots=[row | overrides if predicate(row) else row for row in rows],
    )


def test_engagement_model_beats_median_baseline(spark, large_dir, tmp_path):
    eligible_rows = [
        row
        for row in run_reference_sql("latest_videos", large_dir)
        if row["view_count"] >= 1000
    ]
    median_rate = median(
        row["engagement_rate"]
        for row in eligible_rows
        if row["days_since_published"] > 30
    )
    holdout_rows = [
        (row["video_id"], row["engagement_rate"], median_rate)
        for row in eligible_rows
        if row["days_since_published"] <= 30
    ]

    predictions = collect_sorted_tuples(
        jobs.engagement_model(spark, large_dir, tmp_path)
    )
    assert [row[:3] for row in predictions] == sorted(holdout_rows)
    model_mae = fmean(
        abs(predicted - actual) for _, actual, _, predicted in predictions
    )
    baseline_mae = fmean(
        abs(baseline - actual) for _, actual, baseline, _ in predictions
    )
    assert model_mae <= 0.8 * baseline_mae
    (reported_metrics,) = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/engagement_errors")
    )
    assert reported_metrics == pytest.approx(
        (len(predictions), model_mae, baseline_mae)
    )


def test_engagement_model_has_no_target_leakage(spark, odd_dir, tmp_path):
    predictions = records(jobs.engagement_model(spark, odd_dir).drop("actual_rate"))
    assert predictions and all(
        0 <= row["predicted_rate"] < math.inf for row in predictions
    )
    scored_ids = {row["video_id"] for row in predictions}
    modified_dir = write_modified_snapshots(
        odd_dir,
        tmp_path,
        lambda row: row["video_id"] in scored_ids,
        view_count=7777,
        like_count=777,
    )
    assert_same_rows(
        jobs.engagement_model(spark, modified_dir).drop("actual_rate"),
        predictions,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("older_likes, expected", [([], None), ([30], 3.0)])
def test_engagement_model_with_zero_or_one_training_row(
    spark, tmp_path, older_likes, expected
):
    training_rows = [
        make_snapshot(
            "old", view_count=1000, like_count=likes, days_since_published=31.0
        )
        for likes in older_likes
    ]
    input_dir = append_input_tables(
        tmp_path,
        video_snapshots=[*training_rows, make_snapshot("new", view_count=1000)],
    )
    assert collect_sorted_tuples(jobs.engagement_model(spark, input_dir)) == [
        ("new", 0.0, expected, pytest.approx(expected))
    ]


def test_rare_channel_affects_prediction_with_high_cardinality_features(spark):
    training_df = spark.range(28_001).selectExpr(
        "string(id) AS video_id",
        "IF(id < 28000, transform(sequence(0, 9), n -> concat(id div 2, '-', n)), array('channel:rare')) AS traits",
        "IF(id < 28000, 2D, 5D) AS actual_rate",
    )
    model = engagement.fit(training_df)
    assert model.weights.count() == 140_001 > 2**17
    videos_df = spark.createDataFrame(
        [("rare", ["channel:rare"]), ("unseen", ["channel:new"])],
        ["video_id", "traits"],
    )
    assert collect_sorted_tuples(
        model.predict(videos_df), "video_id", "predicted_rate"
    ) == [
        ("rare", pytest.approx(3 * 2 ** (1 / (1 + engagement.PRIOR_VIDEOS)) - 1)),
        ("unseen", pytest.approx(2)),
    ]


def test_forecast_does_not_depend_on_partitioning(spark, large_dir):
    def run_forecast(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        return collect_sorted_tuples(jobs.view_forecast(session, large_dir))

    assert run_forecast(2) == run_forecast(13)


def test_forecast_beats_last_value_baseline(spark, large_dir):
    views_by_video = defaultdict(dict)
    for row in pq.read_table(
        f"{large_dir}/video_snapshots.parquet", filters=[("view_count", ">=", 0)]
    ).to_pylist():
        views_by_video[row["video_id"]][row["report_date"]] = row["view_count"]
    target_date = max(map(max, views_by_video.values()))
    expected = [
        (video_id, history[sorted(history)[-2]], history[target_date])
        for video_id, history in views_by_video.items()
        if target_date in history and len(history) > 2
    ]

    forecast = collect_sorted_tuples(jobs.view_forecast(spark, large_dir))
    assert [row[:3] for row in forecast] == sorted(expected)
    baseline_error, model_error = (
        fmean(abs(math.log1p(row[index]) - math.log1p(row[2])) for row in forecast)
        for index in (1, 3)
    )
    assert model_error <= 0.5 * baseline_error


def test_forecast_has_no_target_leakage(spark, sample_dir, tmp_path):
    target_date = max(
        row["report_date"] for row in run_reference_sql("run_calendar", sample_dir)
    )

    def is_target_row(row):
        return row["report_date"] == target_date and row["view_count"] is not None

    modified_dir = write_modified_snapshots(
        sample_dir, tmp_path, is_target_row, view_count=1, days_since_published=500.0
    )
    forecasts = (
        jobs.view_forecast(spark, input_dir).drop("actual_views")
        for input_dir in (sample_dir, modified_dir)
    )
    assert_same_rows(*forecasts)


def compute_cohesion(word_sets):
    vector_sum = Counter()
    for words in word_sets:
        vector_sum.update(dict.fromkeys(words, len(words) ** -0.5))
    return math.hypot(*vector_sum.values())


def test_themes_are_cohesive_and_labeled_with_top_words(spark, sample_dir):
    words_by_video = defaultdict(frozenset)
    for row in run_reference_sql("latest_words", sample_dir):
        words_by_video[row["video_id"]] |= {row["word"]}
    assignments = collect_sorted_tuples(jobs.title_themes(spark, sample_dir))
    assert [row[0] for row in assignments] == sorted(words_by_video)

    themes = {
        theme_id: [words_by_video[row[0]] for row in assignments if row[1] == theme_id]
        for theme_id in range(1, 8)
    }
    assert all(themes.values())
    assert sum(len(set(members)) for members in themes.values()) == len(
        set(words_by_video.values())
    )
    assert sum(map(compute_cohesion, themes.values())) >= 1.6 * compute_cohesion(
        words_by_video.values()
    )
    for _, theme_id, size, top_words in assignments:
        counts = Counter(word for member in themes[theme_id] for word in member)
        assert (size, top_words) == (
            len(themes[theme_id]),
            sorted(counts, key=lambda word: (-counts[word], word))[:5],
        )


def test_small_input_gets_one_theme_per_distinct_word_set(spark, tmp_path):
    titles = {
        "a": "robot drone",
        "b": "Drone, ROBOT!",
        "c": "chess",
        "d": "ai",
        "e": None,
    }
    input_dir = append_input_tables(
        tmp_path,
        video_snapshots=[
            make_snapshot(video_id, title=title) for video_id, title in titles.items()
        ],
    )
    themes = dict(
        collect_sorted_tuples(
            jobs.title_themes(spark, input_dir), "video_id", "theme_id"
        )
    )
    assert themes in ({"a": 1, "b": 1, "c": 2}, {"a": 2, "b": 2, "c": 1})
