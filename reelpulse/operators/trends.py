"""Compute the sections of the trend report for all groups of videos at once.

Each function takes one row of metrics per video and the grouping columns ``by`` that identify
a report: the day, or the niche and the day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.numbers import (
    clamp_to_bigint_sql,
    exact_sum_sql,
    rounded_mean_rate,
    truncated_mean,
)
from reelpulse.functions.text import (
    is_content_word,
    extract_word_candidates,
    extract_words,
)
from reelpulse.operators.joins import (
    BUCKET_KEY,
    broadcast_if_bounded,
    lookup_join,
    side_by_side,
)
from reelpulse.operators.ordering import quantile, top_per_group
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings
from reelpulse.sources.schemas import get_recency_fields

# Columns that follow the video ID in the two top-video lists.
VIEWS_LIST_COLUMNS = (
    "title",
    "channel_title",
    "view_count",
    "like_count",
    "comment_count",
    "engagement_rate",
    "days_since_published",
    "thumbnail_url",
)
ENGAGEMENT_LIST_COLUMNS = (
    "title",
    "channel_title",
    "view_count",
    "engagement_rate",
    "days_since_published",
)

SUMMARY_COLUMNS = (
    "avg_views",
    "median_views",
    "avg_engagement_rate",
    "max_views",
    "total_unique_channels",
)

# Ties between videos are broken by most views, then lowest ID. The second form expresses that order as
# ascending struct fields; bitwise NOT reverses the sort order without the overflow risk of negation.
MOST_VIEWED_ORDER = "view_count DESC, video_id NULLS LAST"
MOST_VIEWED_SORT_FIELDS = "~view_count, video_id IS NULL, video_id"

# Upper bound on word positions per title, since a position is an INT.
_POSITIONS_PER_TITLE = 2**31


def top_by_views(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the most viewed videos in each group."""
    top = top_per_group(videos, by, MOST_VIEWED_ORDER, settings.top_videos)
    return top.selectExpr(*by, "position", "video_id", *VIEWS_LIST_COLUMNS)


def top_by_engagement(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the most engaging videos in each group, among those with enough views for a meaningful rate."""
    eligible = videos.filter(f"view_count >= {settings.view_floor}")
    top = top_per_group(
        eligible, by, f"engagement_rate DESC, {MOST_VIEWED_ORDER}", settings.top_videos
    )
    return top.selectExpr(*by, "position", "video_id", *ENGAGEMENT_LIST_COLUMNS)


def title_words(videos: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Explode each ``title`` into one row per content ``word``, with its ``position`` among those words."""
    words = videos.select(
        "*",
        F.posexplode(extract_words("title", settings.stop_words)).alias(
            "place", "word"
        ),
    )
    return words.selectExpr(
        "* EXCEPT (title, place, word)", "place + 1 AS position", "word"
    )


def explode_word_mentions(
    videos: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode titles for word counting. Faster than :func:`title_words`; ``place`` keeps word order but may have gaps."""
    tokens = videos.select(
        "*", F.posexplode(extract_word_candidates("title")).alias("place", "word")
    )
    return tokens.filter(is_content_word(F.col("word"), settings.stop_words))


def trending_keywords(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the most frequent title words, breaking ties by first occurrence in the most viewed title.

    Carrying the video ID through the count would force a sort aggregation over every mention instead of a hash
    aggregation. Words are therefore counted with only their maximum views, and remaining ties are broken by
    rescanning just the titles whose view count matches that of a top word. Groups colocated in one bucket
    need no second scan: their videos are ranked locally, and the rank supports hash aggregation.
    """
    count_words = (
        _count_words_colocated if BUCKET_KEY in by else _count_words_distributed
    )
    word_counts = count_words(videos, by, settings)
    top = top_per_group(
        word_counts,
        by,
        "count DESC, views DESC, first_met, word",
        settings.top_keywords,
    )
    return top.selectExpr(*by, "position", "word", "count")


def _count_words_colocated(
    videos: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Return each word's ``count``, maximum ``views`` and first occurrence (``first_met``) in most-viewed order."""
    video_rank = F.expr(
        f"rank() OVER (PARTITION BY {', '.join(by)} ORDER BY {MOST_VIEWED_ORDER})"
    )
    words = explode_word_mentions(videos.withColumn("video_rank", video_rank), settings)
    first_occurrence = f"min(video_rank * {_POSITIONS_PER_TITLE}L + place) AS first_met"
    return words.groupBy(*by, "word").agg(
        *exprs("count(*) AS count", "max(view_count) AS views", first_occurrence)
    )


def _count_words_distributed(
    videos: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Count words in groups of any size, computing ``first_met`` only where it can break a tie for a top position."""
    words = explode_word_mentions(videos, settings)
    counts = words.groupBy(*by, "word").agg(
        *exprs("count(*) AS count", "max(view_count) AS views")
    )
    top_words = top_per_group(
        counts, by, "count DESC, views DESC", settings.top_keywords
    )
    top_word_views = broadcast_if_bounded(
        top_words.selectExpr(*by, "views AS view_count"), by
    )
    tiebreak_videos = lookup_join(videos, top_word_views, [*by, "view_count"], "semi")
    first_occurrences = (
        explode_word_mentions(tiebreak_videos, settings)
        .groupBy(*by, "word")
        .agg(F.expr(f"min(struct({MOST_VIEWED_SORT_FIELDS}, place)) AS first_met"))
    )
    return counts.join(first_occurrences, [*by, "word"], "left")


def channel_leaderboard(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
    channel: str = "channel_title",
) -> DataFrame:
    """Return the most viewed channels. Channels with the same title are merged; pass ``channel_id`` to separate them.

    The subscriber count comes from a channel's most viewed video. That video is looked up only for the top
    channels, so all others need only a hash aggregation.
    """
    videos_with_channel = videos.filter(f"{channel} IS NOT NULL")
    channels = videos_with_channel.groupBy(channel, *by).agg(
        F.expr(f"{exact_sum_sql('view_count')} AS views"),
        *exprs("count(video_id) AS video_count", "max(view_count) AS view_count"),
        rounded_mean_rate("engagement_rate").alias("avg_engagement"),
    )
    top = top_per_group(channels, by, f"views DESC, {channel}", settings.top_channels)
    candidates = videos_with_channel.select(
        *by, channel, "view_count", "video_id", "subscriber_count"
    )
    return (
        lookup_join(
            candidates, broadcast_if_bounded(top, by), [*by, channel, "view_count"]
        )
        .withColumn("total_views", F.expr(clamp_to_bigint_sql("views")))
        .groupBy(
            *by, "position", channel, "total_views", "video_count", "avg_engagement"
        )
        .agg(
            F.expr(
                f"min(struct({MOST_VIEWED_SORT_FIELDS}, subscriber_count)).subscriber_count AS subscriber_count"
            )
        )
    )


def age_bucket_sql(settings: Settings) -> str:
    """Return SQL for the index of a video's age bucket in the upload trend."""
    return (
        f"try_cast(floor(days_since_published / {settings.trend_bucket_days}) AS INT)"
    )


def bucket_label_sql(settings: Settings) -> str:
    """Return SQL for the label of the ``weeks_ago`` bucket."""
    width = settings.trend_bucket_days
    if width == 7:
        return "IF(weeks_ago = 0, 'This week', concat(weeks_ago, 'w ago'))"
    return f"concat(weeks_ago * {width}L, '-', weeks_ago * {width}L + {width - 1}, 'd ago')"


def upload_trend(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count videos per age bucket (weekly by default). Empty buckets are omitted."""
    return (
        videos.filter(f"days_since_published <= {settings.trend_days}")
        .groupBy(*by, F.expr(f"{age_bucket_sql(settings)} AS weeks_ago"))
        .agg(
            *exprs(f"{bucket_label_sql(settings)} AS label", "count(*) AS upload_count")
        )
    )


def compute_totals(
    videos: DataFrame, by: Sequence[str], settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Compute the basic summary counts and means, plus any ``extra_aggs`` in the same pass."""
    segments = get_recency_fields(settings.recency_days)
    return videos.groupBy(*by).agg(
        *exprs("count(*) AS total_videos", "max(view_count) AS max_views"),
        *exprs(
            *(
                f"count_if(days_since_published <= {days}) AS {name}"
                for name, days in segments.items()
            )
        ),
        truncated_mean("view_count").alias("avg_views"),
        rounded_mean_rate("engagement_rate").alias("avg_engagement_rate"),
        *extra_aggs,
    )


def compute_summary_parts(
    videos: DataFrame, by: Sequence[str], settings: Settings, *extra_aggs: Column
) -> list[DataFrame]:
    """Return the :func:`compute_totals` result, median views and distinct channel count, each with one row per group."""
    median = quantile(videos, by, "view_count", 0.5)
    return [
        compute_totals(videos, by, settings, *extra_aggs),
        median.selectExpr(
            *by, "(CAST(lower AS DECIMAL(20, 0)) + upper) div 2 AS median_views"
        ),
        videos.groupBy(*by).agg(
            F.expr("count(DISTINCT channel_title) AS total_unique_channels")
        ),
    ]


def summary_stats(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the headline metrics and recency segments. Means, the median and the distinct count are exact."""
    metrics = side_by_side(by, *compute_summary_parts(videos, by, settings))
    return metrics.selectExpr(
        *by,
        "total_videos",
        *SUMMARY_COLUMNS,
        *get_recency_fields(settings.recency_days),
    )


def collect_ordered_list(
    section: DataFrame,
    by: Sequence[str],
    output_column: str,
    order_column: str = "position",
) -> DataFrame:
    """Collect a section's rows into the sorted array ``output_column``. Assumes only a few rows per group."""
    fields = ", ".join(
        column for column in section.columns if column not in (*by, order_column)
    )
    return section.groupBy(*by).agg(
        F.expr(
            f"sort_array(collect_list(struct({order_column}, struct({fields}) AS entry))).entry AS {output_column}"
        )
    )
