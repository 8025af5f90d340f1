"""Build the raw video table from parsed responses, along with lookup status and audit tables.

Every function here takes the output of :func:`reelpulse.sources.responses.parse_responses`. Each
step deduplicates by key, so duplicate responses and arrival order do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.numbers import digits_to_count, round_exact
from reelpulse.functions.times import days_between, parse_timestamp
from reelpulse.operators.joins import lookup_join, side_by_side, union_by_name
from reelpulse.operators.ordering import first_per_group, with_row_numbers
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings
from reelpulse.sources.responses import UNUSABLE_CONDITION
from reelpulse.sources.schemas import RAW_COLUMNS

MIN_AGE_DAYS = 0.1
# Maximum number of ids the API accepts in one video or channel call.
IDS_PER_CALL = 50

_VIDEO_KEYS = ["report_date", "video_id"]
_CHANNEL_KEYS = ["report_date", "channel_id"]
_LATEST_CALL_ORDER = "fetched_at DESC, response_id DESC"
_LATEST_ITEM_ORDER = f"{_LATEST_CALL_ORDER}, place DESC"


def get_latest_searches(
    parsed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest usable response per day and search, with the ``video_ids`` of its top results."""
    usable = parsed.filter(f"source = 'search' AND NOT {UNUSABLE_CONDITION}")
    top_results = usable.withColumn(
        "video_ids",
        F.expr(f"slice(search_items.id.videoId, 1, {settings.hits_per_keyword})"),
    )
    latest = first_per_group(
        top_results, ["report_date", "keyword_ord"], _LATEST_CALL_ORDER
    )
    return latest.select("report_date", "keyword_ord", "keyword", "video_ids")


def search_hits(parsed: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Explode each day's searches into one row per hit. Items without an id are dropped without shifting positions."""
    return (
        get_latest_searches(parsed, settings)
        .selectExpr(
            "report_date",
            "keyword_ord",
            "keyword",
            "posexplode(video_ids) AS (place, video_id)",
        )
        .filter("video_id != ''")
        .selectExpr(
            "report_date", "keyword_ord", "place + 1 AS hit_pos", "keyword", "video_id"
        )
    )


def attribute_to_first_keyword(hits: DataFrame) -> DataFrame:
    """Attribute each day's distinct videos to the first keyword in the search list that returned them."""
    return (
        hits.groupBy(*_VIDEO_KEYS)
        .agg(
            *exprs(
                "min(struct(keyword_ord, keyword AS search_keyword, hit_pos)) AS credit",
                "count(DISTINCT keyword_ord) AS keyword_count",
            )
        )
        .select(*_VIDEO_KEYS, "credit.*", "keyword_count")
    )


def video_items(parsed: DataFrame, *columns: str) -> DataFrame:
    """Flatten video response items that have an id into typed rows. Missing text is empty and invalid counts are 0."""
    items = parsed.filter("source = 'video'").selectExpr(
        "*", "posexplode(video_items) AS (place, item)"
    )
    return items.filter("item.id != ''").select(
        *exprs(
            "report_date",
            "item.id AS video_id",
            "coalesce(item.snippet.title, '') AS title",
            "coalesce(item.snippet.channelId, '') AS channel_id",
            "coalesce(item.snippet.channelTitle, '') AS channel_title",
            "coalesce(item.snippet.publishedAt, '') AS published_at",
            "coalesce(item.snippet.thumbnails.high.url, '') AS thumbnail_url",
        ),
        digits_to_count(F.col("item.statistics.viewCount")).alias("view_count"),
        digits_to_count(F.col("item.statistics.likeCount")).alias("like_count"),
        digits_to_count(F.col("item.statistics.commentCount")).alias("comment_count"),
        *exprs("fetched_at", "response_id", "place", *columns),
    )


def video_details(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched item per day and video, without merging fields across items."""
    return first_per_group(video_items(parsed), _VIDEO_KEYS, _LATEST_ITEM_ORDER).drop(
        "response_id", "place"
    )


def get_channel_subscribers(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched subscriber count per day and channel, or 0 if it is hidden."""
    items = parsed.filter("source = 'channel'").selectExpr(
        "*", "posexplode(channel_items) AS (place, item)"
    )
    counts = items.filter("item.id != ''").withColumns(
        {
            "channel_id": F.col("item.id"),
            "subscriber_count": digits_to_count(
                F.col("item.statistics.subscriberCount")
            ),
        }
    )
    return first_per_group(counts, _CHANNEL_KEYS, _LATEST_ITEM_ORDER).select(
        *_CHANNEL_KEYS, "subscriber_count"
    )


def with_publish_time(details: DataFrame) -> DataFrame:
    """Add ``published_ts`` and the exact ``age`` in days at fetch time. Both are null without a valid publish time."""
    parsed = details.withColumn("published_ts", parse_timestamp(F.col("published_at")))
    return parsed.withColumn("age", days_between("published_ts", "fetched_at"))


def with_age(details: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``published_ts``, the age at fetch time and ``in_lookback``.

    Videos with no publish time get age 0.0 and stay in the lookback window. All other ages are at least 0.1 days.
    """
    enriched = with_publish_time(details).withColumns(
        {"days_since_published": _stored_age(), "in_lookback": _in_lookback(settings)}
    )
    return enriched.drop("age")


def found_videos(
    hits: DataFrame, details: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter :func:`with_publish_time` details to search hits in the lookback window and add the attributed keyword."""
    attributions = attribute_to_first_keyword(hits).select(
        *_VIDEO_KEYS, "search_keyword"
    )
    return (
        details.filter(_in_lookback(settings))
        .withColumn("days_since_published", _stored_age())
        .join(attributions, _VIDEO_KEYS)
    )


def with_subscribers(videos: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Join subscriber counts to :func:`found_videos` to produce raw video rows. Unknown channels default to 0."""
    joined = lookup_join(videos, subscribers, _CHANNEL_KEYS, "left")
    return joined.fillna(0, "subscriber_count").selectExpr("report_date", *RAW_COLUMNS)


def raw_videos(parsed: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the raw video table from each day's search hits that have details and fall in the lookback window."""
    videos = found_videos(
        search_hits(parsed, settings),
        with_publish_time(video_details(parsed)),
        settings,
    )
    return with_subscribers(videos, get_channel_subscribers(parsed))


def get_video_lookup_status(
    parsed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each day's videos from search, with their keyword attribution and whether their details have landed."""
    landed = (
        video_items(parsed).selectExpr(*_VIDEO_KEYS, "true AS has_details").distinct()
    )
    return (
        attribute_to_first_keyword(search_hits(parsed, settings))
        .join(landed, _VIDEO_KEYS, "left")
        .fillna(False)
    )


def get_channel_lookup_status(parsed: DataFrame) -> DataFrame:
    """Return the channels of each day's videos and whether their subscriber count has landed."""
    return _join_channel_responses(video_details(parsed), parsed).filter(
        "channel_id != ''"
    )


def get_pending_ids(
    parsed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each day's video and channel ids that have no response yet, labelled by ``source``."""
    videos = get_video_lookup_status(parsed, settings).filter("NOT has_details")
    channels = get_channel_lookup_status(parsed).filter("NOT answered")
    return union_by_name(
        videos.selectExpr("report_date", "'video' AS source", "video_id AS id"),
        channels.selectExpr("report_date", "'channel' AS source", "channel_id AS id"),
    )


def build_request_batches(ids: DataFrame, batch_size: int = IDS_PER_CALL) -> DataFrame:
    """Batch ids by day and source into as few calls as possible, since every call consumes quota."""
    numbered = with_row_numbers(ids, [*DAY_KEYS, "source"], "id")
    return numbered.groupBy(
        *DAY_KEYS, "source", F.expr(f"(number - 1) div {batch_size} + 1 AS batch")
    ).agg(F.expr("sort_array(collect_list(id)) AS ids"))


def build_funnel(
    calls: DataFrame, parsed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the searches, hits, videos and channels remaining after each collection step, per day.

    Searches are counted from the unparsed ``calls`` to avoid reading the response bodies.
    """
    searches = calls.groupBy(*DAY_KEYS).agg(
        F.expr("count(DISTINCT keyword_ord) AS searches")
    )
    hits = search_hits(parsed, settings)
    hit_counts = hits.groupBy(*DAY_KEYS).agg(
        *exprs("count(DISTINCT keyword_ord) AS searches_with_hits", "count(*) AS hits")
    )
    videos = (
        hits.select(*_VIDEO_KEYS)
        .distinct()
        .join(with_age(video_details(parsed), settings), _VIDEO_KEYS, "left")
    )
    channels = _join_channel_responses(
        videos,
        parsed,
        "count(in_lookback) AS detailed",
        "count_if(in_lookback) AS kept",
    )
    video_counts = channels.groupBy(*DAY_KEYS).agg(
        *exprs(
            "sum(video_count) AS unique_videos",
            "sum(detailed) AS with_details",
            "sum(kept) AS kept_videos",
            "count_if(kept > 0 AND channel_id != '') AS channels",
            "count_if(kept > 0 AND answered) AS channels_answered",
        )
    )
    return side_by_side(DAY_KEYS, searches, hit_counts, video_counts).fillna(0)


def audit_responses(parsed: DataFrame) -> DataFrame:
    """Return one row per response with its verdict and counts of items, items without an id, and copies.

    Unusable responses keep their ``body`` so they can be quarantined without parsing everything again.
    """
    ids = "coalesce(search_items.id.videoId, video_items.id, channel_items.id, array())"
    response_stats = parsed.selectExpr(
        "source",
        "response_id",
        "report_date",
        "verdict",
        f"size({ids}) AS item_count",
        f"size(filter({ids}, id -> id IS NULL OR id = '')) AS items_without_id",
        "http_status",
        f"IF({UNUSABLE_CONDITION}, body, NULL) AS body",
    )
    return response_stats.groupBy(*response_stats.columns).agg(
        F.expr("count(*) AS copies")
    )


def _stored_age() -> Column:
    return F.when(F.isnull("age"), 0.0).otherwise(
        round_exact(F.greatest("age", F.lit(MIN_AGE_DAYS)), 1)
    )


def _in_lookback(settings: Settings) -> Column:
    return F.expr(f"age <= {settings.lookback_days} OR age IS NULL")


def _join_channel_responses(
    videos: DataFrame, parsed: DataFrame, *agg_exprs: str
) -> DataFrame:
    channels = videos.groupBy(*_CHANNEL_KEYS).agg(
        *exprs("count(*) AS video_count", *agg_exprs)
    )
    responses = get_channel_subscribers(parsed).selectExpr(
        *_CHANNEL_KEYS, "true AS answered"
    )
    return channels.join(responses, _CHANNEL_KEYS, "left").fillna(False)
