"""Daily analysis jobs that process all days of the snapshot archive in one batch."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import (
    breakdowns,
    channels,
    metrics,
    niches,
    recommendations,
    trends,
)
from reelpulse.operators.insights import (
    DOCUMENT_INPUT_COLUMNS,
    insights_documents,
    build_niche_documents,
)
from reelpulse.operators.ordering import filter_top_values
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings
from reelpulse.sources.dated import JSON
from reelpulse.sources.outputs import publish_days
from reelpulse.sources.tables import Dates, read_snapshots, read_table
from reelpulse.sources.workspace import resolve_output_folder, staged


def build_insights_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
) -> DataFrame:
    """Build each day's nested insights document and write it to ``insights`` as JSON."""
    path = f"{resolve_output_folder(spark, output_dir)}/insights"
    with staged(
        metrics.get_daily_videos(
            read_snapshots(spark, data_dir, dates), *DOCUMENT_INPUT_COLUMNS
        )
    ) as videos:
        return publish_days(
            insights_documents(videos, DAY_KEYS, settings), path, file_format=JSON
        )


def niche_insights_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
) -> DataFrame:
    """Build one insights document per niche and day, and write them to ``niche_insights`` as JSON.

    To use the documents in the report jobs, pass this job's output directory as their ``data_dir``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/niche_insights"
    snapshots = read_snapshots(spark, data_dir, dates)
    keywords = read_table(spark, data_dir, "search_keywords")
    with build_niche_documents(snapshots, keywords, settings) as documents:
        return publish_days(documents, path, snapshots, JSON)


def video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived rows and add the engagement rate, views per day and the tutorial flag."""
    return metrics.with_metrics(metrics.get_raw_videos(read_snapshots(spark, data_dir)))


def video_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's videos by views, by engagement and by growth."""
    return metrics.with_video_ranks(
        _videos(spark, data_dir, "view_count", "engagement_rate", "views_per_day")
    )


def title_words(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tokenize each day's titles and remove stop words."""
    return trends.title_words(_videos(spark, data_dir, "title"), settings)


def trending_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each day's most frequent title words."""
    return trends.trending_keywords(
        _videos(spark, data_dir, "title", "view_count"), DAY_KEYS, settings
    )


def channel_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each day's top channels by views, with their video count, engagement and subscribers."""
    videos = _videos(
        spark,
        data_dir,
        "channel_title",
        "view_count",
        "engagement_rate",
        "subscriber_count",
    )
    return trends.channel_leaderboard(videos, DAY_KEYS, settings)


def upload_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each day's videos by their age in weeks."""
    return trends.upload_trend(
        _videos(spark, data_dir, "days_since_published"), DAY_KEYS, settings
    )


def summary_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each day's summary statistics and recency segments."""
    videos = _videos(
        spark,
        data_dir,
        "channel_title",
        "view_count",
        "engagement_rate",
        "days_since_published",
    )
    return trends.summary_stats(videos, DAY_KEYS, settings)


def top_videos_by_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each day's most viewed videos."""
    snapshots = metrics.with_metrics(read_snapshots(spark, data_dir))
    candidates = filter_top_values(
        snapshots, DAY_KEYS, "view_count", settings.top_videos
    )
    return trends.top_by_views(
        metrics.deduplicate_snapshots(candidates, *trends.VIEWS_LIST_COLUMNS),
        DAY_KEYS,
        settings,
    )


def top_videos_by_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each day's top videos by engagement rate among those that meet the minimum view count."""
    snapshots = metrics.with_metrics(read_snapshots(spark, data_dir)).filter(
        f"view_count >= {settings.view_floor}"
    )
    candidates = filter_top_values(
        snapshots, DAY_KEYS, "engagement_rate", settings.top_videos
    )
    return trends.top_by_engagement(
        metrics.deduplicate_snapshots(candidates, *trends.ENGAGEMENT_LIST_COLUMNS),
        DAY_KEYS,
        settings,
    )


def tutorial_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the engagement lift for days on which tutorials clearly outperform other videos."""
    return recommendations.tutorial_lift(
        _videos(spark, data_dir, "is_tutorial", "engagement_rate"), DAY_KEYS, settings
    )


def engagement_outlier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each day's top outlier video above the 90th percentile of engagement."""
    videos = _videos(spark, data_dir, "title", "view_count", "engagement_rate")
    return recommendations.engagement_outlier(videos, DAY_KEYS, settings)


def content_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the recommendation rules for each day and return the messages of the triggered rules."""
    videos = _videos(spark, data_dir, *recommendations.RULE_INPUT_COLUMNS)
    return recommendations.content_recommendations(videos, DAY_KEYS, settings)


def niche_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's niches by size, share of views and channel concentration."""
    snapshots = read_snapshots(spark, data_dir)
    keywords = read_table(spark, data_dir, "search_keywords")
    return niches.compare_niches(
        niches.niche_videos(snapshots, keywords, "channel_title", "view_count")
    )


def breakout_videos(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find videos that grow much faster than their channel's baseline."""
    return channels.find_breakout_videos(
        _videos(spark, data_dir, "channel_id", "view_count", "views_per_day"), settings
    )


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each day's performance by search keyword, recency and format, including all subtotals."""
    dimensions = ("search_keyword", "days_since_published", "is_tutorial")
    return breakdowns.performance_cube(
        _videos(
            spark,
            data_dir,
            *dimensions,
            "channel_title",
            "view_count",
            "engagement_rate",
        )
    )


def publish_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare growth and engagement by the weekday and hour at which videos were published."""
    return breakdowns.aggregate_by_publish_time(
        metrics.latest_videos(read_snapshots(spark, data_dir))
    )


def _videos(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return metrics.get_daily_videos(read_snapshots(spark, data_dir), *columns)
