"""Five rules that turn report metrics into recommendations for creators.

Each rule is an expression over one row of metrics per group. It returns a message, or null if it does not fire.
"""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.display import format_count_with_commas, rate_text
from reelpulse.functions.expressions import exprs
from reelpulse.functions.numbers import format_fixed_point, mean_rate, truncated_mean
from reelpulse.functions.text import concat_text
from reelpulse.operators import trends
from reelpulse.operators.joins import side_by_side
from reelpulse.operators.ordering import first_per_group, quantile, top_per_group
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings

# Message template for each rule, in output order.
MESSAGE_TEMPLATES = {
    "tutorial_lift": "Tutorial/how-to videos get {lift}× higher engagement — prioritize step-by-step format",
    "top_words": "Top title keywords: {words} — use these in your titles",
    "top_channel": "Most-viewed channel: {channel} ({views} views on top video) — analyze their format",
    "recent_average": "Videos from last {days} days average {views} views — publishing frequently keeps you relevant",
    "engagement_outlier": 'Highest engagement video: "{title}..." ({rate} engagement rate) — study this format',
}
QUOTED_WORDS = 5
QUOTED_TITLE_WIDTH = 60
MIN_BASE_RATE = 0.01

# Video columns that the rules depend on, in addition to the report date and video ID.
RULE_INPUT_COLUMNS = (
    "title",
    "channel_title",
    "view_count",
    "engagement_rate",
    "days_since_published",
    "is_tutorial",
)

_LIFT_SQL = f"tutorial_mean / greatest(other_mean, {MIN_BASE_RATE}D)"


def tutorial_lift(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the groups whose tutorials meet the minimum count and exceed the engagement lift threshold."""
    cohorts = (
        videos.groupBy(*by)
        .agg(*_cohort_aggregates())
        .filter(_has_tutorial_lift(settings))
    )
    return cohorts.withColumns(
        {"lift": F.expr(_LIFT_SQL), "message": _tutorial_message()}
    )


def find_most_engaging(
    videos: DataFrame, by: Sequence[str] = DAY_KEYS
) -> list[DataFrame]:
    """Return two DataFrames with one row per group: the most engaging video (``best``) and the ``lower_rated`` count."""
    most_engaging = first_per_group(
        videos, by, f"engagement_rate DESC, {trends.MOST_VIEWED_ORDER}, title"
    )
    rate_counts = videos.groupBy("engagement_rate", *by).agg(
        F.expr("count(*) AS videos")
    )
    return [
        most_engaging.selectExpr(
            *by, "struct(engagement_rate, video_id, title) AS best"
        ),
        rate_counts.groupBy(*by).agg(
            F.expr("sum(videos) - max_by(videos, engagement_rate) AS lower_rated")
        ),
    ]


def engagement_outlier(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the outlier count and top outlier for each group with engagement rates above its outlier quantile."""
    threshold = quantile(videos, by, "engagement_rate", settings.outlier_quantile)
    return (
        side_by_side(by, threshold, *find_most_engaging(videos, by))
        .filter("above > 0")
        .withColumn("message", _outlier_message())
        .selectExpr(
            *by,
            "quantile AS p90_rate",
            "above AS outlier_count",
            "best.video_id",
            "best.engagement_rate",
            "message",
        )
    )


def rule_aggregates(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    """Return the aggregates that the rules need in addition to the video count."""
    recent_views = truncated_mean(
        "view_count", f"days_since_published <= {settings.recent_days}"
    )
    return [*_cohort_aggregates(), recent_views.alias("recent_views")]


def evaluate_rules(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return an ordered array with the ``rule`` and ``message`` of every rule that fires on a row of metrics."""
    # The maximum rate exceeds the quantile if and only if the quantile's index falls among the lower rates.
    has_outlier = F.expr(
        f"floor({settings.outlier_quantile} * (total_videos - 1)) < lower_rated"
    )
    messages = {
        "tutorial_lift": F.when(_has_tutorial_lift(settings), _tutorial_message()),
        "top_words": _format_message(
            "top_words",
            words=F.expr(
                f"array_join(slice(trending_keywords.word, 1, {QUOTED_WORDS}), ', ')"
            ),
        ),
        "top_channel": _format_message(
            "top_channel",
            channel=F.expr("coalesce(top_videos_by_views[0].channel_title, '')"),
            views=format_count_with_commas(F.expr("top_videos_by_views[0].view_count")),
        ),
        "recent_average": _format_message(
            "recent_average",
            days=str(settings.recent_days),
            views=format_count_with_commas("recent_views"),
        ),
        "engagement_outlier": F.when(has_outlier, _outlier_message()),
    }
    rules = [
        F.named_struct(F.lit("rule"), F.lit(rule), F.lit("message"), messages[rule])
        for rule in MESSAGE_TEMPLATES
    ]
    return F.filter(F.array(*rules), lambda rule: rule["message"].isNotNull())


def content_recommendations(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per rule that fires, numbered consecutively from 1 within each group."""
    top_video = top_per_group(videos, by, trends.MOST_VIEWED_ORDER, 1).select(
        *by, "position", "channel_title", "view_count"
    )
    metrics = side_by_side(
        by,
        trends.compute_totals(videos, by, settings, *rule_aggregates(settings)),
        trends.collect_ordered_list(top_video, by, "top_videos_by_views"),
        trends.collect_ordered_list(
            trends.trending_keywords(videos, by, settings), by, "trending_keywords"
        ),
        *find_most_engaging(videos, by),
    )
    fired_rules = metrics.select(
        *by, F.posexplode(evaluate_rules(settings)).alias("place", "advice")
    )
    return fired_rules.selectExpr(*by, "place + 1 AS position", "advice.*")


def _format_message(rule: str, **values: Column | str) -> Column:
    parts = []
    for text, name, _, _ in Formatter().parse(MESSAGE_TEMPLATES[rule]):
        parts += [text, values[name]] if name else [text]
    return concat_text(*parts)


def _cohort_aggregates() -> list[Column]:
    return [
        *exprs(
            "count_if(is_tutorial) AS tutorial_count",
            "count_if(NOT is_tutorial) AS other_count",
        ),
        mean_rate("engagement_rate", "is_tutorial").alias("tutorial_mean"),
        mean_rate("engagement_rate", "NOT is_tutorial").alias("other_mean"),
    ]


def _has_tutorial_lift(settings: Settings) -> Column:
    return F.expr(
        f"tutorial_count >= {settings.min_tutorials} AND tutorial_mean > other_mean * {settings.lift_factor}D"
    )


def _tutorial_message() -> Column:
    return _format_message(
        "tutorial_lift", lift=format_fixed_point(F.expr(_LIFT_SQL), 1)
    )


def _outlier_message() -> Column:
    title = F.expr(f"left(coalesce(best.title, ''), {QUOTED_TITLE_WIDTH})")
    return _format_message(
        "engagement_outlier", title=title, rate=rate_text(F.col("best.engagement_rate"))
    )
