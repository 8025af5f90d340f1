"""Entry points that replay archived tables through the streaming jobs in arrival order.

To stream from a live landing folder instead, instantiate the job's class and call ``start``.
"""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.journal import ROWS_PER_FILE
from reelpulse.streaming.by_day import (
    ContinuousCollection,
    DailyRefresh,
    SnapshotJournal,
    WordWindows,
)
from reelpulse.streaming.by_key import (
    FetchHealth,
    LatestDetails,
    ListingSpells,
    ViewMilestones,
)


def stream_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute the insights for every day that receives new snapshot rows."""
    return DailyRefresh(spark, output_dir, settings).replay(data_dir)


def compact_snapshot_journal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Append snapshot rows to a journal, compacting and deduplicating it after every batch.

    Returns the deduplicated rows, each with the number of data files remaining in its date partition.
    """
    job = SnapshotJournal(spark, output_dir)
    job.rows_per_file = rows_per_file
    return job.replay(data_dir)


def stream_collect_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the raw video table as search, video and channel responses arrive."""
    return ContinuousCollection(spark, output_dir, settings).replay(data_dir)


def stream_word_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the top title words for each trailing seven-day window as snapshots arrive."""
    return WordWindows(spark, output_dir, settings).replay(data_dir)


def stream_latest_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each video's latest details as video responses arrive."""
    return LatestDetails(spark, output_dir).replay(data_dir)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly counts of API calls, failures, quota rejections and late responses."""
    return FetchHealth(spark, output_dir).replay(data_dir)


def stream_view_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert when a video reaches 1,000, 10,000, 100,000 or 1,000,000 views."""
    return ViewMilestones(spark, output_dir).replay(data_dir)


def stream_listing_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the periods during which each video stays in the search results."""
    return ListingSpells(spark, output_dir).replay(data_dir)
