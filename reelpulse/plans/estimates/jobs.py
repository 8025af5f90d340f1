"""Low-cost approximations of the daily metrics."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import estimates
from reelpulse.operators.metrics import get_daily_videos
from reelpulse.operators.trends import explode_word_mentions
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.dated import DatePartitionedTable
from reelpulse.sources.tables import read_snapshots
from reelpulse.sources.workspace import resolve_output_folder


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median, upper percentiles and distinct channel count."""
    videos = get_daily_videos(
        read_snapshots(spark, data_dir),
        "view_count",
        "engagement_rate",
        "channel_title",
    )
    return estimates.approx_summary(videos)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each day's most frequent title words without tracking counts for the whole vocabulary."""
    videos = get_daily_videos(read_snapshots(spark, data_dir), "title")
    return estimates.find_frequent_words(explode_word_mentions(videos, settings))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate trailing-week and cumulative distinct counts of videos and channels.

    Daily sketches are stored in ``reach_sketches``, and the estimates are computed from that table alone,
    so an incremental run needs only the new day's snapshots.
    """
    sketches = estimates.build_daily_sketches(read_snapshots(spark, data_dir))
    table = DatePartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/reach_sketches",
        sketches.schema,
    )
    table.replace_days(sketches)
    return estimates.estimate_rolling_reach(table.read())
