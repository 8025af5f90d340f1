"""Title word analysis: trends, engagement lift, co-occurrence and centrality."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import advice, words
from reelpulse.operators.metrics import (
    get_daily_videos,
    get_earliest_videos,
    latest_videos,
)
from reelpulse.operators.niches import with_niche
from reelpulse.operators.reports import get_current_documents
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.documents import parse_readable_documents
from reelpulse.sources.tables import read_snapshots, read_table


def rising_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the words that are far more common in the last week's uploads than in older ones."""
    videos = get_daily_videos(
        read_snapshots(spark, data_dir), "title", "days_since_published"
    )
    return words.rising_keywords(videos, settings)


def word_engagement_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each word's engagement lift by comparing videos with and without it in the title."""
    return words.compute_engagement_lift(
        latest_videos(read_snapshots(spark, data_dir)), settings
    )


def keyword_advice_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest whether the following week's uploads performed better when they used a report's top five keywords."""
    documents = get_current_documents(
        parse_readable_documents(read_table(spark, data_dir, "insight_documents"))
    )
    keywords = read_table(spark, data_dir, "search_keywords")
    videos = with_niche(get_earliest_videos(read_snapshots(spark, data_dir)), keywords)
    return advice.backtest_keywords(documents, videos, settings)


def word_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find word pairs that co-occur in titles and compare their frequency with that expected by chance."""
    return words.find_word_pairs(
        latest_videos(read_snapshots(spark, data_dir)), settings
    )


def word_centrality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank words by their centrality in the co-occurrence graph."""
    return words.compute_word_centrality(
        latest_videos(read_snapshots(spark, data_dir)), settings
    )
