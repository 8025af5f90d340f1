"""Search and channel analysis: keyword yield, quota planning, result overlap and channel relationships."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import channels, searches
from reelpulse.operators.calls import DAILY_QUOTA
from reelpulse.plans.collection.jobs import search_hits
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.tables import read_snapshots, read_table


def search_keyword_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the yield of each configured search, so that low-yield searches can be dropped to save quota."""
    keywords, responses = (
        read_table(spark, data_dir, name)
        for name in ("search_keywords", "search_responses")
    )
    return searches.compute_keyword_yield(
        keywords, responses, search_hits(spark, data_dir, settings)
    )


def quota_search_plan(
    spark: SparkSession,
    data_dir: str,
    budget: int = DAILY_QUOTA,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Greedily select the searches that add the most videos within a daily quota budget."""
    keywords = read_table(spark, data_dir, "search_keywords")
    return searches.plan_searches(
        keywords, search_hits(spark, data_dir, settings), budget
    )


def search_keyword_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the overlap between the videos returned by each pair of searches."""
    return searches.compute_search_overlap(search_hits(spark, data_dir, settings))


def search_keyword_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster searches by result overlap to identify the underlying niches in the keyword list."""
    return searches.cluster_searches(search_hits(spark, data_dir, settings))


def channel_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's five closest competitors, based on the searches they both appear in."""
    return channels.find_competitors(read_snapshots(spark, data_dir))


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the channels that would be merged or split in a leaderboard keyed by name."""
    return channels.resolve_channel_identities(read_snapshots(spark, data_dir))
