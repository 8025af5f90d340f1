"""Channel analytics over time: subscribers, title history, upload cadence and breakout videos.

The data can be heavily skewed toward one channel, so every window partitioned by channel runs on
data pre-aggregated to one row per hour, day or week.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.numbers import truncated_mean
from reelpulse.functions.times import parse_timestamp
from reelpulse.operators.graphs import connected_components
from reelpulse.operators.joins import lookup_join, side_by_side, union_by_name
from reelpulse.operators.metrics import deduplicate_snapshots
from reelpulse.operators.ordering import first_per_group, compute_median, quantile
from reelpulse.operators.overlap import find_most_similar
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.workspace import checkpoint

_CHANNEL_DAY_KEYS = ("channel_id", "report_date")
_CHANNEL_WINDOW = "OVER (PARTITION BY channel_id ORDER BY report_date)"
_HAS_ID_AND_TITLE = "channel_id != '' AND channel_title != ''"
_MICROS_PER_HOUR = 3_600_000_000


def compute_weekly_growth(snapshots: DataFrame) -> DataFrame:
    """Compare each channel's end-of-week subscriber count with its previous week's. A count of 0 means unknown."""
    weekly_counts = (
        snapshots.filter("channel_id != '' AND subscriber_count > 0")
        .groupBy(
            "channel_id",
            F.expr("date_sub(report_date, weekday(report_date)) AS week_start"),
        )
        .agg(
            *exprs(
                "count(DISTINCT video_id) AS video_count",
                "max(struct(report_date, subscriber_count)).subscriber_count AS subscribers",
            )
        )
    )
    previous_count = (
        "lag(subscribers) OVER (PARTITION BY channel_id ORDER BY week_start)"
    )
    return weekly_counts.selectExpr(
        "*",
        f"subscribers - {previous_count} AS subscribers_gained",
        f"(subscribers - {previous_count}) / {previous_count} AS growth_rate",
    )


def forward_fill_subscribers(snapshots: DataFrame) -> DataFrame:
    """Forward-fill missing subscriber counts with the channel's last known value, never one from a later day."""
    daily_counts = (
        snapshots.filter("channel_id != ''")
        .groupBy(*_CHANNEL_DAY_KEYS)
        .agg(
            F.expr("max(subscriber_count) FILTER (WHERE subscriber_count > 0) AS known")
        )
    )
    last_known = daily_counts.selectExpr(
        *_CHANNEL_DAY_KEYS,
        f"last(known, true) {_CHANNEL_WINDOW} AS subscriber_count",
        f"max(IF(known IS NULL, NULL, report_date)) {_CHANNEL_WINDOW} AS source_date",
    )
    videos = deduplicate_snapshots(
        snapshots, "channel_id", "subscriber_count", "view_count"
    )
    with_count = videos.filter("subscriber_count > 0").withColumn(
        "source_date", F.col("report_date")
    )
    missing_count = videos.filter("coalesce(subscriber_count, 0) <= 0").drop(
        "subscriber_count"
    )
    return union_by_name(
        with_count, lookup_join(missing_count, last_known, _CHANNEL_DAY_KEYS, "left")
    ).selectExpr(
        "report_date",
        "video_id",
        "channel_id",
        "coalesce(subscriber_count, 0) AS subscriber_count",
        "source_date",
        "coalesce(view_count, 0) / subscriber_count AS views_per_subscriber",
    )


def build_title_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of channel titles, taking each day's title from the channel's most viewed video."""
    daily_titles = first_per_group(
        snapshots.filter(_HAS_ID_AND_TITLE),
        _CHANNEL_DAY_KEYS,
        "coalesce(view_count, 0) DESC, video_id",
    )
    return (
        daily_titles.withColumn(
            "former", F.expr(f"lag(channel_title) {_CHANNEL_WINDOW}")
        )
        .filter("former IS DISTINCT FROM channel_title")
        .selectExpr(
            "channel_id",
            f"row_number() {_CHANNEL_WINDOW} AS version",
            "channel_title",
            "report_date AS valid_from",
            f"lead(report_date) {_CHANNEL_WINDOW} AS valid_to",
        )
        .withColumn("is_current", F.expr("valid_to IS NULL"))
    )


def resolve_channel_identities(snapshots: DataFrame) -> DataFrame:
    """Group channel ids that are connected by shared titles, directly or transitively.

    Each id is linked only to the minimum id for each of its titles, which produces the same connected
    components as linking every pair of ids that share a title.
    """
    titles = checkpoint(
        snapshots.filter(_HAS_ID_AND_TITLE)
        .select("channel_id", "channel_title")
        .distinct()
    )
    min_ids = titles.groupBy("channel_title").agg(F.expr("min(channel_id) AS first_id"))
    edges = lookup_join(titles, min_ids, ["channel_title"])
    components = connected_components(
        edges.selectExpr("channel_id AS node", "first_id AS other")
    )
    channels = (
        edges.groupBy(F.expr("channel_id AS node"))
        .agg(F.expr("count_if(channel_id = first_id) AS titles"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS channel_id", "coalesce(component, node) AS group_id", "titles"
        )
    )
    channels = checkpoint(channels)
    groups = channels.groupBy("group_id").agg(
        *exprs("count(*) AS group_channels", "sum(titles) AS group_titles")
    )
    return lookup_join(channels.drop("titles"), groups, ["group_id"]).withColumn(
        "ambiguous", F.expr("group_channels > 1 OR group_titles > 1")
    )


def find_competitors(snapshots: DataFrame, limit: int = 5) -> DataFrame:
    """Find each channel's most similar channels by Jaccard similarity of the search keywords that returned them."""
    hits = snapshots.filter("channel_id != '' AND search_keyword != ''")
    return find_most_similar(
        hits.selectExpr("channel_id AS owner", "search_keyword AS item"), limit
    ).selectExpr(
        "owner AS channel_id",
        "position",
        "other AS competitor_id",
        "shared AS shared_keywords",
        "similarity",
    )


def compute_upload_cadence(videos: DataFrame) -> DataFrame:
    """Compute each channel's upload frequency and regularity. Expects one row per video.

    Gaps are computed within each clock hour, then between each hour's first upload and the preceding upload.
    """
    parsed = videos.select(
        "channel_id",
        parse_timestamp(F.col("published_at")).alias("published"),
        "view_count",
    )
    uploads = checkpoint(
        parsed.filter("channel_id IS NOT NULL AND published IS NOT NULL")
    )
    timestamp_counts = (
        uploads.groupBy("channel_id", F.expr("unix_micros(published) AS instant"))
        .count()
        .withColumn("hour", F.expr(f"instant div {_MICROS_PER_HOUR}"))
    )
    hourly_bounds = timestamp_counts.groupBy("channel_id", "hour").agg(
        *exprs("min(instant) AS earliest", "max(instant) AS latest")
    )
    gaps = union_by_name(
        timestamp_counts.filter("count > 1").selectExpr(
            "channel_id", "0L AS gap", "count - 1 AS times"
        ),
        timestamp_counts.selectExpr(
            "channel_id",
            "instant - lag(instant) OVER (PARTITION BY channel_id, hour ORDER BY instant) AS gap",
        ),
        hourly_bounds.selectExpr(
            "channel_id",
            "earliest - lag(latest) OVER (PARTITION BY channel_id ORDER BY hour) AS gap",
        ),
    )
    gaps = checkpoint(
        gaps.filter("gap IS NOT NULL").withColumn(
            "gap", F.expr(f"gap / {_MICROS_PER_HOUR}")
        )
    )
    metrics = side_by_side(
        ["channel_id"],
        uploads.groupBy("channel_id").agg(
            *exprs(
                "count(*) AS uploads",
                "min(published) AS first_upload",
                "max(published) AS last_upload",
            ),
            truncated_mean("view_count").alias("avg_views"),
        ),
        compute_median(
            gaps, ["channel_id"], "gap", "median_gap_hours", weight="coalesce(times, 1)"
        ),
        gaps.groupBy("channel_id").agg(F.expr("max(gap) AS longest_gap_hours")),
    )
    return metrics.selectExpr("* EXCEPT (avg_views)", "avg_views")


def find_breakout_videos(
    videos: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    min_videos: int = 5,
    factor: float = 5,
) -> DataFrame:
    """Find videos whose views per day are at least ``factor`` times their channel's median on that day."""
    with_velocity = videos.filter(
        "channel_id IS NOT NULL AND views_per_day IS NOT NULL"
    )
    channel_medians = (
        quantile(with_velocity, _CHANNEL_DAY_KEYS, "views_per_day", 0.5)
        .selectExpr(
            *_CHANNEL_DAY_KEYS, "total AS channel_videos", "quantile AS channel_median"
        )
        .filter(f"channel_videos >= {min_videos} AND channel_median > 0")
    )
    return (
        lookup_join(with_velocity, channel_medians, _CHANNEL_DAY_KEYS)
        .filter(
            f"view_count >= {settings.view_floor} AND views_per_day >= {factor} * channel_median"
        )
        .selectExpr(
            "report_date",
            "video_id",
            "channel_id",
            "views_per_day",
            "channel_videos",
            "channel_median",
            "views_per_day / channel_median AS multiple",
        )
    )
