"""Explicit schemas for all job inputs. Schema inference is never used."""

from collections.abc import Mapping, Sequence


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Fields of the raw video table, in CSV column order.
RAW_VIDEO_FIELDS = {
    "video_id": "STRING",
    "title": "STRING",
    "channel_id": "STRING",
    "channel_title": "STRING",
    "published_at": "STRING",
    "days_since_published": "DOUBLE",
    "view_count": "BIGINT",
    "like_count": "BIGINT",
    "comment_count": "BIGINT",
    "thumbnail_url": "STRING",
    "subscriber_count": "BIGINT",
    "search_keyword": "STRING",
}
RAW_COLUMNS = tuple(RAW_VIDEO_FIELDS)
COUNT_COLUMNS = tuple(
    name for name, data_type in RAW_VIDEO_FIELDS.items() if data_type == "BIGINT"
)

RAW_SCHEMA = f"report_date DATE, {to_ddl(RAW_VIDEO_FIELDS)}"
ANALYZED_SCHEMA = f"""{RAW_SCHEMA}, engagement_rate DOUBLE, views_per_day BIGINT,
    rank_by_views BIGINT, rank_by_engagement BIGINT, rank_by_growth BIGINT"""

# Fields of the insights document, in serialization order.
INSIGHTS_FIELDS = {
    "generated_at": "STRING",
    "total_videos": "BIGINT",
    "recency_segments": "STRUCT<last_7_days BIGINT, last_30_days BIGINT, last_90_days BIGINT>",
    "summary_stats": """STRUCT<avg_views BIGINT, median_views BIGINT, avg_engagement_rate DOUBLE,
        max_views BIGINT, total_unique_channels BIGINT>""",
    "top_videos_by_views": """ARRAY<STRUCT<video_id STRING, title STRING, channel_title STRING,
        view_count BIGINT, like_count BIGINT, comment_count BIGINT, engagement_rate DOUBLE,
        days_since_published DOUBLE, thumbnail_url STRING>>""",
    "top_videos_by_engagement": """ARRAY<STRUCT<video_id STRING, title STRING, channel_title STRING,
        view_count BIGINT, engagement_rate DOUBLE, days_since_published DOUBLE>>""",
    "trending_keywords": "ARRAY<STRUCT<word STRING, count BIGINT>>",
    "channel_leaderboard": """ARRAY<STRUCT<channel_title STRING, total_views BIGINT, video_count BIGINT,
        avg_engagement DOUBLE, subscriber_count BIGINT>>""",
    "upload_trend": "ARRAY<STRUCT<label STRING, upload_count BIGINT>>",
    "content_recommendations": "ARRAY<STRING>",
}
INSIGHTS_ARRAY_FIELDS = tuple(
    name for name, data_type in INSIGHTS_FIELDS.items() if data_type.startswith("ARRAY")
)
# Stored documents may have been built with arbitrary recency windows.
STORED_INSIGHTS_FIELDS = INSIGHTS_FIELDS | {"recency_segments": "MAP<STRING, BIGINT>"}


def get_recency_fields(windows: Sequence[int]) -> dict[str, int]:
    """Map each recency window's count field name to the window length in days."""
    return {f"last_{days}_days": days for days in windows}


def build_insights_schema(windows: Sequence[int]) -> str:
    """Build the daily insights table schema for the given recency windows."""
    segments_ddl = to_ddl(dict.fromkeys(get_recency_fields(windows), "BIGINT"))
    return f"report_date DATE, {to_ddl(INSIGHTS_FIELDS | {'recency_segments': f'STRUCT<{segments_ddl}>'})}"


SERIES_SCHEMA = "report_date DATE, section STRING, position INT, label STRING, value DOUBLE, value_text STRING"

# Element schema of the ``items`` array for each response type. The API returns counts as strings.
RESPONSE_ITEM_SCHEMAS = {
    "search": "STRUCT<id STRUCT<videoId STRING>>",
    "video": """STRUCT<
        id STRING,
        snippet STRUCT<title STRING, channelId STRING, channelTitle STRING, publishedAt STRING,
                       thumbnails STRUCT<high STRUCT<url STRING>>>,
        statistics STRUCT<viewCount STRING, likeCount STRING, commentCount STRING>>""",
    "channel": "STRUCT<id STRING, statistics STRUCT<subscriberCount STRING>>",
}

_CALL_DDL = "response_id BIGINT, report_date DATE, fetched_at TIMESTAMP_LTZ, landed_at TIMESTAMP_LTZ"
_RESPONSE_DDL = "http_status INT, body STRING"

INPUT_SCHEMAS = {
    "search_keywords": "keyword_ord BIGINT, keyword STRING, niche STRING",
    "search_responses": f"{_CALL_DDL}, keyword_ord BIGINT, keyword STRING, {_RESPONSE_DDL}",
    "video_responses": f"{_CALL_DDL}, {_RESPONSE_DDL}",
    "channel_responses": f"{_CALL_DDL}, {_RESPONSE_DDL}",
    "raw_csv_files": "file_id BIGINT, report_date DATE, landed_at TIMESTAMP_LTZ, content STRING",
    "video_snapshots": f"{to_ddl(RAW_VIDEO_FIELDS)}, report_date DATE, landed_at TIMESTAMP_LTZ",
    "insight_documents": "document_id BIGINT, niche STRING, report_date DATE, written_at TIMESTAMP_LTZ, body STRING",
    "briefings": "briefing_id BIGINT, document_id BIGINT, written_at TIMESTAMP_LTZ, text STRING",
    "digest_recipients": "list_id BIGINT, niche STRING, addresses STRING",
}
