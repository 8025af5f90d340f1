"""Jobs that measure video and channel changes between daily runs."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import channels, history, metrics, niches
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.tables import read_snapshots, read_table


def video_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the views, likes and comments that each video gained since its previous snapshot."""
    return history.compute_daily_gains(read_snapshots(spark, data_dir))


def rank_movers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each day's videos with the largest gains and drops in view rank."""
    return history.rank_movers(read_snapshots(spark, data_dir), settings)


def top_list_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each video's streaks in its niche's daily top list by views."""
    snapshots = read_snapshots(spark, data_dir)
    videos = niches.niche_videos(
        snapshots, read_table(spark, data_dir, "search_keywords"), "view_count"
    )
    return history.top_list_streaks(videos, history.run_calendar(snapshots), settings)


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn in the set of collected videos between consecutive runs."""
    return history.compute_churn(read_snapshots(spark, data_dir))


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retitled videos and compare their daily views before and after the change."""
    return history.title_changes(read_snapshots(spark, data_dir))


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's weekly subscriber growth."""
    return channels.compute_weekly_growth(read_snapshots(spark, data_dir))


def channel_upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each channel's upload frequency and regularity, along with its views."""
    return channels.compute_upload_cadence(
        metrics.latest_videos(read_snapshots(spark, data_dir))
    )
