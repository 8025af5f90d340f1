"""Operators for niches, the topics that search keywords are grouped into."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.numbers import clamp_to_bigint_sql, exact_sum_sql
from reelpulse.operators.groups import BUCKET_COLUMNS, GroupBuckets
from reelpulse.operators.joins import broadcast_if_bounded, lookup_join
from reelpulse.operators.metrics import get_daily_videos
from reelpulse.operators.ordering import with_ranks
from reelpulse.settings import DAY_KEYS
from reelpulse.sources.workspace import checkpoint

NICHE_DAY_KEYS = ("niche", "report_date")


def with_niche(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the ``niche`` of each row's search keyword, dropping unmatched rows.

    A duplicate keyword maps to the niche of its first entry.
    """
    niche_lookup = (
        keywords.filter("keyword != ''")
        .groupBy(F.expr("keyword AS search_keyword"))
        .agg(F.expr("min_by(niche, keyword_ord) AS niche"))
        .filter("niche IS NOT NULL")
    )
    return lookup_join(df, niche_lookup, ["search_keyword"])


def count_rows_per_search(snapshots: DataFrame) -> DataFrame:
    """Return the ``row_count`` per day and search keyword, including duplicates.

    The result also identifies which days and niches have data.
    """
    return snapshots.groupBy(*DAY_KEYS, "search_keyword").agg(
        F.expr("count(*) AS row_count")
    )


def niche_videos(
    snapshots: DataFrame,
    keywords: DataFrame,
    *columns: str,
    buckets: GroupBuckets | None = None,
) -> DataFrame:
    """Return each day's deduplicated videos that have a ``niche``, with the selected metrics.

    Rows are assigned to ``buckets`` if provided.
    """
    df = with_niche(snapshots, keywords)
    if buckets:
        df = buckets.deal(df, "video_id")
        columns = (*columns, *BUCKET_COLUMNS)
    return get_daily_videos(df, "niche", *columns)


def compare_niches(videos: DataFrame) -> DataFrame:
    """Compute each niche's daily size, view share and rank, along with its top channel's share of its views."""
    channel_totals = videos.groupBy(*NICHE_DAY_KEYS, "channel_title").agg(
        *exprs("count(*) AS videos", f"{exact_sum_sql('view_count')} AS views")
    )
    niche_totals = checkpoint(
        channel_totals.groupBy(*NICHE_DAY_KEYS).agg(
            *exprs(
                "sum(videos) AS video_count",
                "sum(views) AS total_views",
                "count(channel_title) AS channel_count",
                "min(struct(-views, channel_title, views)) FILTER (WHERE channel_title IS NOT NULL) AS leader",
            )
        )
    )
    daily_totals = niche_totals.groupBy(*DAY_KEYS).agg(
        F.expr("sum(total_views) AS day_views")
    )
    return lookup_join(
        with_ranks(niche_totals, DAY_KEYS, niche_rank="total_views"),
        broadcast_if_bounded(daily_totals, DAY_KEYS),
        DAY_KEYS,
    ).selectExpr(
        "report_date",
        "niche",
        "video_count",
        f"{clamp_to_bigint_sql('total_views')} AS total_views",
        "try_divide(double(total_views), day_views) AS view_share",
        "niche_rank",
        "channel_count",
        "leader.channel_title AS top_channel",
        "try_divide(double(leader.views), total_views) AS top_channel_share",
    )
