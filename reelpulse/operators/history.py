"""How videos change from one daily snapshot to the next.

After deduplication a video has at most one row per day, so every window partitioned by video
is bounded by the number of report dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators.joins import lookup_join
from reelpulse.operators.metrics import deduplicate_snapshots
from reelpulse.operators.niches import NICHE_DAY_KEYS
from reelpulse.operators.ordering import top_per_group, with_ranks
from reelpulse.operators.trends import MOST_VIEWED_ORDER
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings

VIDEO_WINDOW = "OVER (PARTITION BY video_id ORDER BY report_date)"


def build_timelines(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return each video's deduplicated daily rows with ``columns``, partitioned by video.

    ``collect_set`` removes duplicates both before and after the shuffle, and downstream windows or
    aggregations by video reuse the partitioning.
    """
    days = F.expr(
        f"collect_set(struct({', '.join(('report_date', *columns))})) AS days"
    )
    return (
        snapshots.groupBy("video_id").agg(days).selectExpr("video_id", "inline(days)")
    )


def run_calendar(snapshots: DataFrame) -> DataFrame:
    """Return the distinct report dates with a zero-based ``run`` index, ``previous_date`` and ``next_date``.

    The result has one row per day, so it is always small enough to broadcast.
    """
    days = (
        snapshots.select("report_date")
        .distinct()
        .agg(F.expr("sort_array(collect_list(report_date)) AS days"))
    )
    return days.selectExpr("days", "posexplode(days) AS (run, report_date)").selectExpr(
        "report_date",
        "run",
        "get(days, run - 1) AS previous_date",
        "get(days, run + 1) AS next_date",
    )


def compute_daily_gains(snapshots: DataFrame) -> DataFrame:
    """Compute each video's gains since its previous snapshot, ignoring rows with a null view count."""
    timelines = build_timelines(
        snapshots.filter("view_count IS NOT NULL"),
        "view_count",
        "like_count",
        "comment_count",
    )
    gains = timelines.selectExpr(
        "report_date",
        "video_id",
        f"lag(report_date) {VIDEO_WINDOW} AS previous_date",
        *(
            f"{metric}_count - lag({metric}_count) {VIDEO_WINDOW} AS {metric}s_gained"
            for metric in ("view", "like", "comment")
        ),
    )
    return gains.filter("previous_date IS NOT NULL").selectExpr(
        "*", "views_gained / datediff(report_date, previous_date) AS daily_views"
    )


def title_changes(snapshots: DataFrame) -> DataFrame:
    """Return each title change with the video's views per day immediately before and after it."""

    def daily_views_sql(offset: int) -> str:
        views = f"lead(view_count, {offset + 1}) {VIDEO_WINDOW} - lead(view_count, {offset}) {VIDEO_WINDOW}"
        days = f"datediff(lead(report_date, {offset + 1}) {VIDEO_WINDOW}, lead(report_date, {offset}) {VIDEO_WINDOW})"
        return f"({views}) / {days}"

    return (
        build_timelines(snapshots.filter("title != ''"), "title", "view_count")
        .selectExpr(
            "video_id",
            "report_date",
            f"lag(title) {VIDEO_WINDOW} AS old_title",
            "title AS new_title",
            f"{daily_views_sql(-2)} AS pace_before",
            f"{daily_views_sql(0)} AS pace_after",
        )
        .filter("old_title != new_title")
    )


def compute_churn(snapshots: DataFrame) -> DataFrame:
    """Count each day's new, retained, returning and dropped videos relative to the previous run."""
    last_seen_counts = (
        build_timelines(snapshots)
        .selectExpr("report_date", f"lag(report_date) {VIDEO_WINDOW} AS last_seen")
        .groupBy("report_date", "last_seen")
        .count()
    )
    daily_counts = (
        lookup_join(last_seen_counts, F.broadcast(run_calendar(snapshots)), DAY_KEYS)
        .groupBy("report_date", "previous_date")
        .agg(
            *exprs(
                "sum(count) AS video_count",
                "sum(IF(last_seen IS NULL, count, 0)) AS new_videos",
                "sum(IF(last_seen = previous_date, count, 0)) AS kept_videos",
                "sum(IF(last_seen < previous_date, count, 0)) AS returned_videos",
            )
        )
    )
    previous_counts = last_seen_counts.groupBy(
        F.expr("report_date AS previous_date")
    ).agg(F.expr("sum(count) AS previous_count"))
    return lookup_join(
        daily_counts, F.broadcast(previous_counts), ["previous_date"], "left"
    ).selectExpr(
        *daily_counts.columns,
        "coalesce(previous_count, 0) - kept_videos AS dropped_videos",
    )


def rank_movers(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each day's videos whose rank by views rose or fell the most since the previous run.

    A video with a null view count is ranked as having zero views, but is excluded from the result.
    """
    videos = deduplicate_snapshots(
        snapshots,
        "coalesce(view_count, 0) AS views",
        "view_count IS NOT NULL AS counted",
    )
    rank_history = with_ranks(videos, DAY_KEYS, current_rank="views").selectExpr(
        "report_date",
        "video_id",
        f"lag(report_date) {VIDEO_WINDOW} AS previous_date",
        f"IF(counted AND lag(counted) {VIDEO_WINDOW}, lag(current_rank) {VIDEO_WINDOW}, NULL) AS previous_rank",
        "current_rank",
    )
    rank_changes = (
        lookup_join(
            rank_history,
            F.broadcast(run_calendar(snapshots)),
            ["report_date", "previous_date"],
            "semi",
        )
        .filter("previous_rank != current_rank")
        .withColumn("places", F.expr("previous_rank - current_rank"))
        .withColumn("direction", F.expr("IF(places > 0, 'up', 'down')"))
    )
    top = top_per_group(
        rank_changes,
        [*DAY_KEYS, "direction"],
        "abs(places) DESC, current_rank, video_id",
        settings.top_videos,
    )
    return top.selectExpr(
        "report_date",
        "direction",
        "position",
        "video_id",
        "previous_rank",
        "current_rank",
        "places",
    )


def top_list_streaks(
    videos: DataFrame, calendar: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each video's streaks in its niche's top list by views. Days without a run do not end a streak."""
    top_videos = top_per_group(
        videos, NICHE_DAY_KEYS, MOST_VIEWED_ORDER, settings.top_videos
    )
    streak_id = F.expr(
        "run - row_number() OVER (PARTITION BY niche, video_id ORDER BY run)"
    )
    return (
        top_videos.join(F.broadcast(calendar), "report_date")
        .withColumn("streak", streak_id)
        .groupBy("niche", "video_id", "streak")
        .agg(
            *exprs(
                "min(report_date) AS first_date",
                "max(report_date) AS last_date",
                "count(*) AS report_days",
                "min(position) AS best_position",
                "bool_or(next_date IS NULL) AS ongoing",
            )
        )
        .drop("streak")
    )


def fit_view_curves(
    snapshots: DataFrame, horizon_days: int = 90, min_distinct_ages: int = 5
) -> DataFrame:
    """Fit views = c * age^b to each video by log-log least squares, and predict its views at ``horizon_days``."""
    points = snapshots.filter(
        "view_count > 0 AND days_since_published >= 1 AND days_since_published < double('inf')"
    )
    regr_args = "(ln(view_count), ln(days_since_published))"
    return (
        build_timelines(points, "view_count", "days_since_published")
        .groupBy("video_id")
        .agg(
            *exprs(
                "count(*) AS point_count",
                "count(DISTINCT days_since_published) AS ages",
                f"pow(2, regr_slope{regr_args}) AS doubling_factor",
                f"exp(regr_intercept{regr_args} + regr_slope{regr_args} * ln({horizon_days})) AS views_at_{horizon_days}_days",
            )
        )
        .filter(f"ages >= {min_distinct_ages}")
        .drop("ages")
    )
