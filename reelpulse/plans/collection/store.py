"""Storage for parsed responses, used to rebuild the raw video table with no JSON parsing and minimal shuffling."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import collection
from reelpulse.session import run_concurrently, clone_session
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.bucketed import BucketedTable
from reelpulse.sources.dated import DatePartitionedTable, get_distinct_days

# Allow tables bucketed by video to be joined on video and date without a shuffle.
_BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_UNLIMITED_HITS_SETTINGS = Settings(hits_per_keyword=2**31 - 1)


class CollectionStore:
    """Search hits and video details bucketed by video, plus channel subscriber counts.

    Details include typed publish time and age columns and are sorted by publish time, so lookback filters can
    skip whole Parquet row groups. Input DataFrames should be read with this store's ``spark`` session.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = clone_session(spark, _BUCKET_JOIN_CONF)
        self.folder = f"{folder}/collected"
        schema = "report_date DATE, channel_id STRING, subscriber_count BIGINT"
        self.subscribers = DatePartitionedTable(
            self.spark, f"{self.folder}/subscribers", schema
        )

    def add(self, parsed: DataFrame, buckets: int | None = None) -> list[date]:
        """Overwrite and return the days in ``parsed``. Rows are unfiltered, so any settings can be applied later."""
        days = get_distinct_days(parsed)
        hits = collection.search_hits(parsed, _UNLIMITED_HITS_SETTINGS)
        details = collection.with_publish_time(collection.video_details(parsed))
        hit_table = BucketedTable.shaped_like(hits, f"{self.folder}/hits", buckets)
        detail_table = BucketedTable.shaped_like(
            details, f"{self.folder}/details", hit_table.buckets, ["published_ts"]
        )
        run_concurrently(
            self.spark,
            partial(hit_table.replace_days, hits, days),
            partial(detail_table.replace_days, details, days),
            partial(
                self.subscribers.replace_days,
                collection.get_channel_subscribers(parsed),
                days,
            ),
        )
        return days

    def found_videos(
        self,
        settings: Settings = DEFAULT_SETTINGS,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return found videos within the lookback window with their details and first keyword, without a shuffle."""
        hit_table, detail_table = (
            BucketedTable.open(self.spark, f"{self.folder}/{name}")
            for name in ("hits", "details")
        )
        top_hits = hit_table.read(days).filter(
            f"hit_pos <= {settings.hits_per_keyword}"
        )
        return collection.found_videos(top_hits, detail_table.read(days), settings)

    def raw_videos(
        self,
        settings: Settings = DEFAULT_SETTINGS,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return the raw video table for the given days, or for all days by default."""
        return collection.with_subscribers(
            self.found_videos(settings, days), self.subscribers.read(days)
        )
