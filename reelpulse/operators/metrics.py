"""Cleaned video rows with the engagement, growth and rank metrics that all analysis builds on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.numbers import round_exact
from reelpulse.functions.text import is_tutorial
from reelpulse.operators.joins import lookup_join
from reelpulse.operators.ordering import first_per_group, with_ranks
from reelpulse.settings import DAY_KEYS
from reelpulse.sources.schemas import RAW_COLUMNS, RAW_VIDEO_FIELDS

# Defaults by data type: an empty string becomes null, a null count 0, and a null or NaN age one day.
_DEFAULT_SQL_BY_TYPE = {
    "STRING": "IF({0} = '', NULL, {0})",
    "BIGINT": "coalesce({0}, 0)",
    "DOUBLE": "nanvl(coalesce({0}, 1D), 1D)",
}


def fill_defaults(raw: DataFrame) -> DataFrame:
    """Apply defaults to the raw columns, leaving ``video_id`` and any extra columns unchanged."""
    fill_exprs = {
        name: _DEFAULT_SQL_BY_TYPE[dtype].format(name)
        for name, dtype in RAW_VIDEO_FIELDS.items()
        if name != "video_id"
    }
    return raw.selectExpr(
        *(
            f"{fill_exprs[name]} AS {name}" if name in fill_exprs else name
            for name in raw.columns
        )
    )


def with_tutorial_flag(videos: DataFrame) -> DataFrame:
    """Add an ``is_tutorial`` flag derived from the title."""
    return videos.withColumn("is_tutorial", is_tutorial(F.col("title")))


def with_metrics(raw: DataFrame) -> DataFrame:
    """Fill defaults and add ``engagement_rate``, ``views_per_day`` and ``is_tutorial``.

    The rate is likes plus comments per 100 views, rounded to two decimals, or 0.0 if there are no views.
    ``views_per_day`` is null for a video without a publish date (age 0).
    """
    engagement_rate = F.expr(
        "IF(view_count > 0, (double(like_count) + comment_count) / view_count * 100, 0D)"
    )
    return (
        fill_defaults(raw)
        .withColumn("engagement_rate", engagement_rate)
        .withColumns(
            {
                "engagement_rate": round_exact(F.col("engagement_rate"), 2),
                "views_per_day": F.expr(
                    "try_cast(rint(try_divide(view_count, days_since_published)) AS BIGINT)"
                ),
            }
        )
        .transform(with_tutorial_flag)
    )


def deduplicate_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate each day's videos, selecting ``columns`` (names or SQL expressions) first to minimize the shuffle."""
    return snapshots.selectExpr("report_date", "video_id", *columns).distinct()


def get_daily_videos(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return each day's deduplicated videos with the selected columns from :func:`with_metrics`."""
    return deduplicate_snapshots(with_metrics(snapshots), *columns)


def get_raw_videos(snapshots: DataFrame) -> DataFrame:
    """Return each day's deduplicated videos with all raw columns and no defaults applied."""
    return snapshots.selectExpr("report_date", *RAW_COLUMNS).distinct()


def latest_videos(snapshots: DataFrame) -> DataFrame:
    """Return the latest row for each video, with its metrics."""
    return with_metrics(first_per_group(snapshots, ["video_id"], "report_date DESC"))


def get_earliest_videos(snapshots: DataFrame) -> DataFrame:
    """Return the earliest row for each video, with its metrics."""
    return with_metrics(first_per_group(snapshots, ["video_id"], "report_date"))


def with_video_ranks(videos: DataFrame) -> DataFrame:
    """Add each video's rank within its day by views, by engagement and by growth."""
    return _with_metric_ranks(videos)


def build_analyzed_table(videos: DataFrame) -> DataFrame:
    """Return the report date and the seventeen analyzed columns. ``videos`` must already include metrics.

    Only distinct combinations of the three metrics are ranked, so the text columns pass through a single join.
    """
    join_keys = [*DAY_KEYS, "view_count", "engagement_rate", "views_per_day"]
    combinations = videos.groupBy(*join_keys).agg(F.expr("count(*) AS videos"))
    ranks = _with_metric_ranks(combinations, "videos").drop("videos")
    video_details = videos.select(
        "report_date", *RAW_COLUMNS, "engagement_rate", "views_per_day"
    )
    return lookup_join(video_details, ranks, join_keys, "left")


def _with_metric_ranks(df: DataFrame, weight: str = "1") -> DataFrame:
    rank_columns = {
        "rank_by_views": "view_count",
        "rank_by_growth": "views_per_day",
        "rank_by_engagement": "engagement_rate",
    }
    ranked = with_ranks(df, DAY_KEYS, weight, **rank_columns)
    return ranked.select(
        *df.columns, "rank_by_views", "rank_by_engagement", "rank_by_growth"
    )
