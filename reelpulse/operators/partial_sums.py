"""Compute a report's metrics, upload trend and leaderboard in two shared passes instead of one or two per section.

The first pass computes each group's cutoffs: the view-count bands containing its median, its maximum engagement rate
and its top channels. The second compares every video with those cutoffs to build partial aggregates. These are sums,
maxima and minima, so they can be merged in any order, and all sections are derived from the merged result. Both passes
use hash aggregation before the shuffle, and no single task ever has to process a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.numbers import (
    clamp_to_bigint_sql,
    exact_sum_sql,
    rounded_mean_rate,
)
from reelpulse.operators.joins import broadcast_if_bounded, lookup_join
from reelpulse.operators.ordering import band_sql, top_per_group
from reelpulse.operators.trends import age_bucket_sql, bucket_label_sql
from reelpulse.settings import Settings
from reelpulse.sources.schemas import get_recency_fields

_RATE_HUNDREDTHS_SUM_SQL = "sum(rint(engagement_rate * 100))"


def compute_report_metrics(
    videos: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Return one row per group with its summary, recency segments, rule inputs, ``upload_trend`` and leaderboard."""
    agg_specs = _build_aggregate_specs(settings)
    partition_clause = f"PARTITION BY {', '.join(by)}"
    merged = (
        _compute_partial_sums(
            lookup_join(
                videos,
                broadcast_if_bounded(_compute_group_cutoffs(videos, by, settings), by),
                by,
            ),
            by,
            settings,
        )
        .groupBy(
            *by,
            "in_trend",
            "weeks_ago",
            "middle_views",
            F.expr("top_video.channel AS channel"),
        )
        .agg(
            *exprs(
                *(f"sum({name}) AS {name}" for name in (*agg_specs, "middle_videos"))
            ),
            *exprs(
                "max(max_views) AS max_views",
                "count(other_channel) AS channels",
                "min(top_video) AS top_video",
            ),
        )
        .selectExpr(
            "*",
            f"sum(videos) OVER ({partition_clause}) AS total",
            f"sum(below_middle) OVER ({partition_clause}) + sum(middle_videos) OVER ({partition_clause} ORDER BY middle_views) AS running",
        )
    )
    lower_median, upper_median = (
        f"min(middle_views) FILTER (WHERE running > {count_sql} div 2)"
        for count_sql in ("(total - 1)", "total")
    )
    trend_entry = f"struct(weeks_ago, struct({bucket_label_sql(settings)} AS label, videos AS upload_count) AS entry)"
    leaderboard_entry = f"""struct(channel.position, struct(
        channel.channel_title AS channel_title, {clamp_to_bigint_sql("channel.views")} AS total_views,
        channel.video_count AS video_count, channel.avg_engagement AS avg_engagement,
        top_video.subscriber_count AS subscriber_count) AS entry)"""
    count_columns = (
        *get_recency_fields(settings.recency_days),
        "tutorial_count",
        "lower_rated",
    )
    return merged.groupBy(*by).agg(
        *exprs(
            "sum(videos) AS total_videos",
            *(f"sum({name}) AS {name}" for name in count_columns),
            "sum(views) div sum(videos) AS avg_views",
            f"(CAST({lower_median} AS DECIMAL(20, 0)) + {upper_median}) div 2 AS median_views",
            "rint(sum(hundredths) / sum(videos)) / 100 AS avg_engagement_rate",
            "max(max_views) AS max_views",
            "sum(channels) + count(channel) AS total_unique_channels",
            "try_divide(sum(tutorial_hundredths), sum(tutorial_count)) / 100 AS tutorial_mean",
            "try_divide(sum(other_hundredths), sum(videos - tutorial_count)) / 100 AS other_mean",
            "sum(recent_total) div greatest(sum(recent_videos), 1) AS recent_views",
            f"sort_array(collect_list({trend_entry}) FILTER (WHERE in_trend)).entry AS upload_trend",
            f"sort_array(collect_list({leaderboard_entry}) FILTER (WHERE channel IS NOT NULL)).entry AS channel_leaderboard",
        )
    )


def _compute_group_cutoffs(
    videos: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Return each group's ``best_rate``, ``leaders``, and the ``low_band`` and ``high_band`` of its two median videos."""
    # Grouping sets would give the same result, but Spark would lose track of the input partitioning.
    band_key = f"IF(of_band, {band_sql('view_count')}, NULL)"
    channel_key = "IF(of_band, NULL, channel_title)"
    aggregated = (
        videos.withColumn("of_band", F.expr("explode(array(true, false))"))
        .groupBy(*exprs(*by, f"{band_key} AS band", f"{channel_key} AS channel_title"))
        .agg(
            *exprs(
                "count(*) AS videos",
                "count(video_id) AS video_count",
                f"{exact_sum_sql('view_count')} AS views",
            ),
            *exprs("max(view_count) AS top_views", "max(engagement_rate) AS best_rate"),
            rounded_mean_rate("engagement_rate").alias("avg_engagement"),
        )
        .filter("band IS NOT NULL OR channel_title IS NOT NULL")
    )
    # Each band has a single row, which is always kept. All channel rows share the null band, so only they are limited.
    ranked = top_per_group(
        aggregated,
        [*by, "band"],
        "views DESC, channel_title",
        max(settings.top_channels, 1),
    )
    channel_struct = (
        "struct(position, channel_title, views, video_count, avg_engagement, top_views)"
    )
    is_top_channel = f"band IS NULL AND position <= {settings.top_channels}"
    group_stats = ranked.groupBy(*by).agg(
        *exprs(
            "sort_array(collect_list(struct(band, videos)) FILTER (WHERE band IS NOT NULL)) AS bands",
            "sum(videos) FILTER (WHERE band IS NOT NULL) AS total",
            f"sort_array(collect_list({channel_struct}) FILTER (WHERE {is_top_channel})) AS leaders",
            "max(best_rate) AS best_rate",
        )
    )

    def band_at_index_sql(index: str) -> str:
        next_acc = "struct(next.band AS band, seen.videos + next.videos AS videos)"
        initial_acc = "struct(0L AS band, 0L AS videos)"
        return f"aggregate(bands, {initial_acc}, (seen, next) -> IF(seen.videos > {index}, seen, {next_acc})).band"

    return group_stats.selectExpr(
        *by,
        f"{band_at_index_sql('(total - 1) div 2')} AS low_band",
        f"{band_at_index_sql('total div 2')} AS high_band",
        "best_rate",
        "leaders",
        "leaders.channel_title AS leader_names",
    )


def _build_aggregate_specs(settings: Settings) -> dict[str, tuple[str, str]]:
    """Map each additive metric's name to its SQL aggregate and filter condition."""
    is_recent = f"days_since_published <= {settings.recent_days}"
    recency_windows = get_recency_fields(settings.recency_days)
    return {
        "videos": ("count(*)", "true"),
        "views": (exact_sum_sql("view_count"), "true"),
        "hundredths": (_RATE_HUNDREDTHS_SUM_SQL, "true"),
        **{
            name: ("count(*)", f"days_since_published <= {days}")
            for name, days in recency_windows.items()
        },
        "tutorial_count": ("count(*)", "is_tutorial"),
        "tutorial_hundredths": (_RATE_HUNDREDTHS_SUM_SQL, "is_tutorial"),
        "other_hundredths": (_RATE_HUNDREDTHS_SUM_SQL, "NOT is_tutorial"),
        "recent_videos": ("count(*)", is_recent),
        "recent_total": (exact_sum_sql("view_count"), is_recent),
        "lower_rated": ("count(*)", "engagement_rate < best_rate"),
        "below_middle": ("count(*)", "band < low_band"),
    }


def _compute_partial_sums(
    videos_with_cutoffs: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Aggregate videos at three grains: by week, by channel and, within the median bands, by view count."""
    enriched = videos_with_cutoffs.selectExpr(
        "*",
        f"{band_sql('view_count')} AS band",
        "get(leaders, int(array_position(leader_names, channel_title)) - 1) AS channel",
    )
    exploded = enriched.withColumn(
        "part", F.expr("explode(array('week', 'channel', 'middle'))")
    )
    in_trend = f"part = 'week' AND days_since_published <= {settings.trend_days}"
    top_video = "struct(channel, video_id IS NULL, video_id, subscriber_count)"
    agg_exprs = (
        f"{agg_sql} FILTER (WHERE part = 'week' AND {condition}) AS {name}"
        for name, (agg_sql, condition) in _build_aggregate_specs(settings).items()
    )
    return (
        exploded.filter("part != 'middle' OR band BETWEEN low_band AND high_band")
        .groupBy(
            *exprs(
                *by,
                f"{in_trend} AS in_trend",
                f"IF({in_trend}, {age_bucket_sql(settings)}, NULL) AS weeks_ago",
                "IF(part = 'middle', view_count, NULL) AS middle_views",
                "IF(part = 'channel' AND channel IS NULL, channel_title, NULL) AS other_channel",
                f"IF(part = 'channel' AND view_count = channel.top_views, {top_video}, NULL) AS top_video",
            )
        )
        .agg(
            *exprs(
                *agg_exprs,
                "count_if(part = 'middle') AS middle_videos",
                "max(view_count) AS max_views",
            )
        )
    )
