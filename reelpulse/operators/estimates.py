"""Approximate aggregations using fixed-size sketches, for days with too much data to count exactly."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.settings import DAY_KEYS

# 2^14 registers give distinct counts a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# Quantile rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000
# This many counters keep each word's count error well under 0.1% of the total word count.
WORD_COUNTERS = 10_000

WEEK_DAYS = 7


def approx_summary(videos: DataFrame) -> DataFrame:
    """Compute each day's exact video count with approximate quantiles and channel count, in one aggregation."""
    view_quantiles = (
        f"percentile_approx(view_count, array(0.5, 0.99), {QUANTILE_ACCURACY})"
    )
    return videos.groupBy(*DAY_KEYS).agg(
        *exprs(
            "count(*) AS total_videos",
            f"{view_quantiles}[0] AS median_views",
            f"{view_quantiles}[1] AS p99_views",
            f"percentile_approx(engagement_rate, 0.9, {QUANTILE_ACCURACY}) AS p90_rate",
            f"hll_sketch_estimate(hll_sketch_agg(channel_title, {SKETCH_BITS})) AS unique_channels",
        )
    )


def find_frequent_words(
    words: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find each day's words with at least ``min_share`` of all mentions. May include words up to ``tolerance`` below it."""
    top_k = int(1 / (min_share - tolerance))
    daily_counts = words.groupBy(*DAY_KEYS).agg(
        *exprs(
            f"approx_top_k(word, {top_k}, {WORD_COUNTERS}) AS counted",
            "count(*) AS total_words",
        )
    )
    return daily_counts.selectExpr(
        "report_date", "inline(counted) AS (word, estimated_count)", "total_words"
    ).filter(f"estimated_count >= {min_share - tolerance / 2} * total_words")


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of each day's videos and channels. Duplicates do not affect a sketch."""
    return snapshots.groupBy(*DAY_KEYS).agg(
        *exprs(
            f"hll_sketch_agg(xxhash64(video_id), {SKETCH_BITS}) AS videos",
            f"hll_sketch_agg(xxhash64(channel_id), {SKETCH_BITS}) FILTER (WHERE channel_id != '') AS channels",
        )
    )


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each day's trailing-week and cumulative distinct videos and channels. Windows run on one row per day."""
    week_window = f"OVER (ORDER BY report_date RANGE {WEEK_DAYS - 1} PRECEDING)"
    windows = {"week": week_window, "to_date": "OVER (ORDER BY report_date)"}
    return sketches.selectExpr(
        "report_date",
        f"int(count(*) {week_window}) AS days_in_week",
        *(
            f"hll_sketch_estimate(hll_union_agg({column}) {window}) AS {column}_{period}"
            for period, window in windows.items()
            for column in ("videos", "channels")
        ),
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct videos and channels from ``start_date`` to ``end_date`` inclusive, as a single row."""
    return sketches.filter(F.col("report_date").between(start_date, end_date)).agg(
        *exprs(
            *(
                f"hll_sketch_estimate(hll_union_agg({column})) AS {column}"
                for column in ("videos", "channels")
            )
        )
    )
