"""Collection jobs that build the raw video table from landed search, video and channel responses."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import calls, collection
from reelpulse.plans.collection.store import CollectionStore
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.outputs import publish_days
from reelpulse.sources.raw_csv import publish_csv
from reelpulse.sources.responses import (
    union_responses,
    parse_responses,
    read_parsed_responses,
    read_responses,
    staged_responses,
    get_unusable_responses,
)
from reelpulse.sources.tables import Dates
from reelpulse.sources.workspace import checkpoint, resolve_output_folder, staged


def collect_raw_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
) -> DataFrame:
    """Build the raw video table from each day's responses and write it as CSV, sorted by views descending.

    ``settings`` controls the hits per keyword and the lookback in days. Writes ``raw_videos``, and
    records unusable responses in ``skipped_responses``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    responses = read_responses(spark, data_dir, dates=dates)
    with staged_responses(responses, output_root) as parsed:
        published = publish_csv(
            collection.raw_videos(parsed, settings),
            f"{output_root}/raw_videos",
            union_responses(responses),
        )
    # The raw table has no nulls, so an empty CSV field represents an empty string.
    return published.fillna("")


def collect_into_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store the parsed responses in ``collected``, bucketed by video, and write the raw video table to ``raw``.

    :class:`~reelpulse.plans.collection.store.CollectionStore` can then rebuild that table for any lookback window or
    hit limit without reparsing the responses.
    """
    output_root = resolve_output_folder(spark, output_dir)
    store = CollectionStore(spark, output_root)
    with staged_responses(
        read_responses(store.spark, data_dir, dates=dates), output_root
    ) as parsed:
        days = store.add(parsed, buckets)
    return publish_days(store.raw_videos(settings, days), f"{output_root}/raw", days)


def search_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the videos returned by each day's searches, with their result positions."""
    return collection.search_hits(
        read_parsed_responses(spark, data_dir, "search"), settings
    )


def video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the video responses into one typed row per video and day."""
    return collection.video_details(read_parsed_responses(spark, data_dir, "video"))


def channel_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the channel responses into one subscriber count per channel and day."""
    return collection.get_channel_subscribers(
        read_parsed_responses(spark, data_dir, "channel")
    )


def first_keyword_credit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each video to the first search that returned it, and flag those still missing details."""
    return collection.get_video_lookup_status(
        read_parsed_responses(spark, data_dir, "search", "video"), settings
    )


def channel_lookup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channels that need a subscriber lookup each day, and flag those still pending."""
    return collection.get_channel_lookup_status(
        read_parsed_responses(spark, data_dir, "video", "channel")
    )


def lookup_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
) -> DataFrame:
    """Write each day's pending video and channel requests to ``lookup_batches``, in batches of up to 50 IDs."""
    path = f"{resolve_output_folder(spark, output_dir)}/lookup_batches"
    with (
        staged(
            parse_responses(read_responses(spark, data_dir, dates=dates)).drop("body")
        ) as parsed,
        staged(collection.get_pending_ids(parsed, settings)) as pending_ids,
    ):
        return publish_days(collection.build_request_batches(pending_ids), path, parsed)


def video_age_lookback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each video's publish time, its age at fetch time and whether it is within the lookback window."""
    videos = collection.with_age(video_details(spark, data_dir), settings)
    return videos.select(
        "report_date", "video_id", "published_ts", "days_since_published", "in_lookback"
    )


def response_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Validate every landed response, and set the unusable ones aside, unchanged, in ``response_quarantine``."""
    responses = read_responses(spark, data_dir, dates=dates)
    audited = checkpoint(collection.audit_responses(parse_responses(responses)))
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/response_quarantine"
    publish_days(
        get_unusable_responses(audited, "http_status", "body"),
        quarantine_path,
        union_responses(responses),
    )
    return audited.drop("http_status", "body")


def collection_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the hits, videos and channels remaining after each collection step, per day."""
    responses = read_responses(spark, data_dir)
    return collection.build_funnel(
        union_responses(responses), parse_responses(responses), settings
    )


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute API usage per quota day, and find when the free quota was exhausted."""
    return calls.quota_usage(union_responses(read_responses(spark, data_dir)))
