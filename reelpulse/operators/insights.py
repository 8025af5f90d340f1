"""The insights document: all sections of one report nested in one row."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators import recommendations, trends
from reelpulse.operators.groups import GroupBuckets
from reelpulse.operators.joins import side_by_side
from reelpulse.operators.niches import NICHE_DAY_KEYS, niche_videos, with_niche
from reelpulse.operators.ordering import top_per_group
from reelpulse.operators.partial_sums import compute_report_metrics
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings
from reelpulse.sources.schemas import get_recency_fields

# Video columns needed to build a document, in addition to the report date and video ID.
DOCUMENT_INPUT_COLUMNS = (*trends.VIEWS_LIST_COLUMNS, "subscriber_count", "is_tutorial")

_LIST_COLUMNS = (
    "top_videos_by_views",
    "top_videos_by_engagement",
    "trending_keywords",
    "channel_leaderboard",
    "upload_trend",
)


def build_top_lists(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build only the five lists used by the charts and tables, per group. An empty list may be null."""
    return _compute_group_metrics(videos, by, settings).select(*by, *_LIST_COLUMNS)


def insights_documents(
    videos: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Build one document per group, timestamped with ``generated_at`` (default: now).

    ``videos`` is scanned six times, so materialize it first.
    """
    group_metrics = _compute_group_metrics(videos, by, settings)
    return group_metrics.select(
        *by,
        F.lit((generated_at or datetime.now(timezone.utc)).isoformat()).alias(
            "generated_at"
        ),
        *exprs(
            "total_videos",
            f"struct({', '.join(get_recency_fields(settings.recency_days))}) AS recency_segments",
            f"struct({', '.join(trends.SUMMARY_COLUMNS)}) AS summary_stats",
            *(f"coalesce({name}, array()) AS {name}" for name in _LIST_COLUMNS),
        ),
        recommendations.evaluate_rules(settings)["message"].alias(
            "content_recommendations"
        ),
    )


def build_niche_documents(
    snapshots: DataFrame,
    keywords: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    row_counts: DataFrame | None = None,
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that holds the :func:`insights_documents` for every niche and day until exit.

    Pass a precomputed ``count_rows_per_search(snapshots)`` as ``row_counts`` to save a scan.
    """
    sizing_df, weight = (
        (snapshots, "1") if row_counts is None else (row_counts, "row_count")
    )
    buckets = GroupBuckets(with_niche(sizing_df, keywords), NICHE_DAY_KEYS, weight)
    build_documents = partial(
        insights_documents, settings=settings, generated_at=datetime.now(timezone.utc)
    )
    return buckets.summarized(
        niche_videos(snapshots, keywords, *DOCUMENT_INPUT_COLUMNS, buckets=buckets),
        build_documents,
    )


def _compute_group_metrics(
    videos: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    keywords = trends.collect_ordered_list(
        trends.trending_keywords(videos, by, settings), by, "trending_keywords"
    )
    return side_by_side(
        by,
        compute_report_metrics(videos, by, settings),
        _get_top_videos(videos, by, settings),
        keywords,
    )


def _get_top_videos(
    videos: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute both top lists and ``best``, the video with the highest engagement rate, in one pass.

    ``best`` may have too few views to qualify for the engagement list.
    """
    rankings = f"explode(array('views', IF(view_count >= {settings.view_floor}, 'engagement', 'little watched')))"
    candidates = videos.selectExpr(
        *by, "video_id", *trends.VIEWS_LIST_COLUMNS, f"{rankings} AS ranking"
    )
    order_by = f"IF(ranking = 'views', 0, engagement_rate) DESC, {trends.MOST_VIEWED_ORDER}, title"
    top_videos = top_per_group(
        candidates, [*by, "ranking"], order_by, max(settings.top_videos, 1)
    )

    def top_list_sql(ranking: str, columns: Sequence[str]) -> str:
        entries = f"collect_list(struct(position, struct(video_id, {', '.join(columns)}) AS entry))"
        condition = f"ranking = '{ranking}' AND position <= {settings.top_videos}"
        return f"sort_array({entries} FILTER (WHERE {condition})).entry AS top_videos_by_{ranking}"

    sort_key = f"struct(-engagement_rate, {trends.MOST_VIEWED_SORT_FIELDS}, struct(engagement_rate, video_id, title) AS best)"
    return top_videos.groupBy(*by).agg(
        *exprs(
            top_list_sql("views", trends.VIEWS_LIST_COLUMNS),
            top_list_sql("engagement", trends.ENGAGEMENT_LIST_COLUMNS),
            f"min({sort_key}).best AS best",
        )
    )
