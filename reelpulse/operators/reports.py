"""Build the tables behind the charts, slides, digest and dashboard from insights documents.

The functions take documents with one column per field, either newly built or parsed from storage.
Any field of a stored document may be missing: text defaults to an empty string and numbers to 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import display
from reelpulse.functions.expressions import exprs
from reelpulse.functions.text import concat_text, truncate_text
from reelpulse.operators.briefings import get_latest_briefings, parse_news_items
from reelpulse.operators.joins import lookup_join, union_by_name
from reelpulse.operators.niches import NICHE_DAY_KEYS
from reelpulse.operators.ordering import first_per_group
from reelpulse.settings import DEFAULT_SETTINGS, WATCH_URL_PREFIX, Settings
from reelpulse.sources.schemas import get_recency_fields

NO_LIMIT = 2**31 - 1

# Maximum number of entries per section for each report type.
PROFILES = {
    "chart": {
        "views": 10,
        "engagement": 10,
        "keywords": 15,
        "channels": 10,
        "uploads": NO_LIMIT,
    },
    "table": {"views": 8, "engagement": 8, "channels": 8},
    "digest": {"views": 5, "engagement": 5, "keywords": 12, "channels": 5},
    "briefing": {"views": 10, "engagement": 10, "keywords": 10},
}

PLAIN_TEXT_KEYWORDS = 10
ADVICE_CARDS = 5
NO_ADVICE_MESSAGE = "This report has no recommendations."

# Section headings of a digest message, in display order.
DIGEST_HEADINGS = {
    "news": "News",
    "views": "Most viewed",
    "engagement": "Most engaging",
    "keywords": "Title keywords",
    "channels": "Leading channels",
    "advice": "Recommendations",
}

LATEST_WRITE_ORDER = "written_at DESC, document_id DESC"

# Entry schema shared by all sections, with the default for each field that a section or entry lacks.
_ENTRY_DEFAULTS = {
    "item_key": "''",
    "name": "''",
    "channel": "''",
    "amount": "0L",
    "videos": "0L",
    "rate": "0D",
    "age": "0D",
    "thumbnail": "''",
}
_VIDEO_ENTRY_FIELDS = {
    "item_key": "entry.video_id",
    "name": "entry.title",
    "channel": "entry.channel_title",
    "amount": "entry.view_count",
    "rate": "entry.engagement_rate",
    "age": "entry.days_since_published",
}
_CHANNEL_ENTRY_FIELDS = {
    "item_key": "entry.channel_title",
    "name": "entry.channel_title",
    "amount": "entry.total_views",
    "videos": "entry.video_count",
    "rate": "entry.avg_engagement",
}
_SECTIONS = {
    "views": (
        "top_videos_by_views",
        {**_VIDEO_ENTRY_FIELDS, "thumbnail": "entry.thumbnail_url"},
    ),
    "engagement": ("top_videos_by_engagement", _VIDEO_ENTRY_FIELDS),
    "keywords": (
        "trending_keywords",
        {"item_key": "entry.word", "name": "entry.word", "amount": "entry.count"},
    ),
    "channels": ("channel_leaderboard", _CHANNEL_ENTRY_FIELDS),
    "uploads": (
        "upload_trend",
        {
            "item_key": "entry.label",
            "name": "entry.label",
            "amount": "entry.upload_count",
        },
    ),
    "advice": ("content_recommendations", {"name": "entry"}),
}
_VALUE_SQL = "IF(section = 'engagement', rate, double(amount)) AS value"


def get_current_documents(documents: DataFrame) -> DataFrame:
    """Return the most recently written document per niche and day, so a rerun supersedes earlier runs."""
    return first_per_group(documents, NICHE_DAY_KEYS, LATEST_WRITE_ORDER)


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the current document for each niche's latest report date, even if an earlier date was rerun after it."""
    return first_per_group(
        documents, ["niche"], f"report_date DESC, {LATEST_WRITE_ORDER}"
    )


def explode_section_entries(
    documents: DataFrame, keys: Sequence[str], limits: Mapping[str, int]
) -> DataFrame:
    """Explode the top entries of each section in ``limits`` into a common schema with ``section`` and ``position``."""
    section_arrays = []
    for section, limit in limits.items():
        source_column, fields = _SECTIONS[section]
        fields_sql = ", ".join(
            f"coalesce({fields.get(name, 'NULL')}, {default}) AS {name}"
            for name, default in _ENTRY_DEFAULTS.items()
        )
        normalize_sql = f"(entry, place) -> struct('{section}' AS section, place + 1 AS position, {fields_sql})"
        section_arrays.append(
            f"transform(slice(coalesce({source_column}, array()), 1, {limit}), {normalize_sql})"
        )
    return documents.selectExpr(*keys, f"inline(concat({', '.join(section_arrays)}))")


def chart_series(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the labelled data points for the five charts. An empty section produces no rows."""
    return explode_section_entries(documents, keys, PROFILES["chart"]).select(
        *exprs(*keys, "section", "position"),
        _chart_label().alias("label"),
        F.expr(_VALUE_SQL),
        _chart_value().alias("value_text"),
    )


def deck_tables(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of the three tables shown next to the slide charts."""
    return explode_section_entries(documents, keys, PROFILES["table"]).select(
        *exprs(*keys, "section", "position"),
        _table_label().alias("label"),
        _table_value().alias("value_text"),
    )


def format_headline_metrics() -> list[Column]:
    """Format the four metrics shown at the top of the deck and the digest."""
    return [
        display.format_count_with_commas(F.expr("coalesce(total_videos, 0)")).alias(
            "videos_text"
        ),
        display.format_count_with_commas(
            F.expr("coalesce(summary_stats.total_unique_channels, 0)")
        ).alias("channels_text"),
        display.format_compact_count(
            F.expr("coalesce(summary_stats.avg_views, 0)")
        ).alias("avg_views_text"),
        display.rate_text(
            F.expr("coalesce(summary_stats.avg_engagement_rate, 0)")
        ).alias("engagement_text"),
    ]


def deck_summary(
    documents: DataFrame, keys: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the title, summary and methodology slide metrics, with a column per recency window in ``settings``.

    The three top-video columns are null if the document has no top video.
    """

    def get_top_video_field(name: str, default: str) -> Column:
        return F.expr(
            f"IF(size(top_videos_by_views) > 0, coalesce(top_videos_by_views[0].{name}, {default}), NULL)"
        )

    segments = get_recency_fields(settings.recency_days)
    return documents.select(
        *exprs(
            *keys,
            "date_format(report_date, 'MMMM yyyy') AS month_label",
            "left(coalesce(generated_at, ''), 10) AS date_collected",
        ),
        *format_headline_metrics(),
        truncate_text(
            get_top_video_field("title", "''"), display.HIGHLIGHT_TITLE_WIDTH
        ).alias("top_title"),
        get_top_video_field("channel_title", "''").alias("top_channel"),
        display.format_compact_count(get_top_video_field("view_count", "0")).alias(
            "top_views_text"
        ),
        *exprs(
            *(f"coalesce(recency_segments['{name}'], 0) AS {name}" for name in segments)
        ),
    )


def deck_methodology(
    documents: DataFrame, keywords: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the methodology slide per niche and day: collection date, lookback window and ordered search keywords."""
    niche_keywords = keywords.groupBy("niche").agg(
        F.expr(
            "sort_array(collect_list(struct(keyword_ord, keyword))).keyword AS keywords_used"
        )
    )
    summary = deck_summary(documents, NICHE_DAY_KEYS, settings)
    return lookup_join(
        summary, niche_keywords.filter("niche IS NOT NULL"), ["niche"], "left"
    ).selectExpr(
        *NICHE_DAY_KEYS,
        "date_collected",
        f"'Last {settings.lookback_days} days' AS time_window",
        "videos_text",
        "coalesce(keywords_used, array()) AS keywords_used",
    )


def deck_recommendations(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cards for the recommendations slide, or one placeholder card if a report has no recommendations."""
    recommendations = F.col("content_recommendations")
    with_placeholder = documents.withColumn(
        "content_recommendations",
        F.when(F.size(recommendations) > 0, recommendations).otherwise(
            F.lit([NO_ADVICE_MESSAGE])
        ),
    )
    return explode_section_entries(
        with_placeholder, keys, {"advice": ADVICE_CARDS}
    ).selectExpr(*keys, "position", "name AS message")


def get_latest_briefing_texts(documents: DataFrame, briefings: DataFrame) -> DataFrame:
    """Return the ``text`` of each document's latest briefing, keyed by the document's niche and day."""
    latest_briefings = get_latest_briefings(briefings)
    return (
        documents.select(*NICHE_DAY_KEYS, "document_id")
        .join(latest_briefings, "document_id")
        .select(*NICHE_DAY_KEYS, "text")
    )


def with_metric_changes(metrics: DataFrame) -> DataFrame:
    """Add the ``previous_date`` on which the niche reported the same ``figure``, and the ``change`` in value since then."""
    over_clause = "OVER (PARTITION BY niche, figure ORDER BY report_date)"
    return metrics.withColumns(
        {
            "previous_date": F.expr(f"lag(report_date) {over_clause}"),
            "change": F.expr(f"value - lag(value) {over_clause}"),
        }
    )


def digest(
    documents: DataFrame,
    briefing_texts: DataFrame,
    url_prefix: str = WATCH_URL_PREFIX,
    *passthrough_columns: str,
) -> DataFrame:
    """Return each document's digest entries, including the news from ``briefing_texts`` for its niche and day.

    Every row includes the document's headline metrics and ``passthrough_columns``. A document with no entries yields
    one row with a null section. ``plain_detail`` is the plain-text version of ``detail``, with all ages in days.
    """
    channel, rate = F.col("channel"), F.col("rate")
    amount = display.format_compact_count(F.col("amount"))

    def format_detail(age: Column) -> Column:
        return _case_by_section(
            views=concat_text(channel, " · ", amount, " views · ", age),
            engagement=concat_text(
                channel,
                " · ",
                display.rate_text(rate),
                " engagement · ",
                amount,
                " views · ",
                age,
            ),
            channels=concat_text(
                amount, " · ", F.col("videos"), " videos · ", display.rate_label(rate)
            ),
        )

    url = display.watch_url(F.col("item_key"), url_prefix)
    entries = explode_section_entries(
        documents, NICHE_DAY_KEYS, {**PROFILES["digest"], "advice": NO_LIMIT}
    ).select(
        *exprs(*NICHE_DAY_KEYS, "section", "position", "name AS headline"),
        format_detail(display.age_label(F.col("age"))).alias("detail"),
        format_detail(display.format_age_in_days(F.col("age"))).alias("plain_detail"),
        _case_by_section(views=url, engagement=url).alias("link"),
        F.expr("nullif(thumbnail, '') AS thumbnail_url"),
    )
    news = parse_news_items(briefing_texts, *NICHE_DAY_KEYS).selectExpr(
        "* EXCEPT (body)", "'news' AS section", "body AS detail"
    )
    headers = documents.select(
        *NICHE_DAY_KEYS, *passthrough_columns, *format_headline_metrics()
    )
    return headers.join(union_by_name(entries, news), list(NICHE_DAY_KEYS), "left")


def digest_messages(digests: DataFrame) -> DataFrame:
    """Render the rows of :func:`digest` as one ``subject`` and plain-text ``body`` per niche and day."""
    metrics_template = (
        "%s videos · %s channels · %s average views · %s average engagement"
    )
    detail = "nullif(coalesce(plain_detail, detail), '')"
    sections = (
        digests.filter(
            f"NOT (section <=> 'keywords' AND position > {PLAIN_TEXT_KEYWORDS})"
        )
        .withColumn(
            "figures",
            F.format_string(
                metrics_template,
                "videos_text",
                "channels_text",
                "avg_views_text",
                "engagement_text",
            ),
        )
        .withColumn(
            "text",
            F.expr(
                rf"concat_ws('\n   ', concat(position, '. ', headline), {detail}, link)"
            ),
        )
        .groupBy(*NICHE_DAY_KEYS, "figures")
        .pivot("section", list(DIGEST_HEADINGS))
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(position, text))).text, '\n')"
            )
        )
    )
    blocks = [
        F.when(F.col(section) != "", concat_text(f"{heading}\n", F.col(section)))
        for section, heading in DIGEST_HEADINGS.items()
    ]
    subject = concat_text(
        "Video trends in ",
        F.col("niche"),
        ", ",
        F.date_format("report_date", "MMMM dd, yyyy"),
    )
    return sections.select(
        *NICHE_DAY_KEYS,
        subject.alias("subject"),
        F.concat_ws("\n\n", "figures", *blocks).alias("body"),
    )


def build_report_feed(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a long-format table of every profile's entries, each formatted for its profile."""
    max_limits = {
        section: max(limits.get(section, 0) for limits in PROFILES.values())
        for section in PROFILES["chart"]
    }
    within_profile_limit = " OR ".join(
        f"(profile = '{profile}' AND section = '{section}' AND position <= {limit})"
        for profile, limits in PROFILES.items()
        for section, limit in limits.items()
    )
    profile = F.col("profile")
    label = (
        F.when(profile == "chart", _chart_label())
        .when(profile == "table", _table_label())
        .otherwise(F.col("name"))
    )
    value_text = (
        F.when(profile == "chart", _chart_value())
        .when(
            F.expr("profile = 'briefing' AND section = 'views'"),
            display.format_count_with_commas("amount"),
        )
        .otherwise(_table_value())
    )
    return (
        explode_section_entries(documents, keys, max_limits)
        .withColumn("profile", F.explode(F.lit(list(PROFILES))))
        .filter(within_profile_limit)
        .select(
            *exprs(*keys, "profile", "section", "position", "item_key"),
            label.alias("label"),
            F.expr(_VALUE_SQL),
            value_text.alias("value_text"),
        )
    )


def display_columns(videos: DataFrame, url_prefix: str = WATCH_URL_PREFIX) -> DataFrame:
    """Return all the formatted strings that the reports show for each video."""
    title = F.expr("coalesce(title, '')")
    rate = F.col("engagement_rate")
    return videos.select(
        "report_date",
        "video_id",
        display.format_compact_count(F.col("view_count")).alias("views_text"),
        display.rate_label(rate).alias("rate_label"),
        display.rate_text(rate).alias("rate_text"),
        display.table_title(title).alias("table_title"),
        display.chart_title(title).alias("chart_title"),
        display.age_label(F.col("days_since_published")).alias("age_label"),
        display.watch_url(F.col("video_id"), url_prefix).alias("watch_url"),
    )


def _case_by_section(default: Column | None = None, **cases: Column) -> Column:
    case_expr = F.lit(None) if default is None else default
    for section, value in cases.items():
        case_expr = F.when(F.expr(f"section = '{section}'"), value).otherwise(case_expr)
    return case_expr


def _chart_label() -> Column:
    name = F.col("name")
    title = display.chart_title(name)
    return _case_by_section(
        name, views=title, engagement=title, channels=display.format_chart_channel(name)
    )


def _table_label() -> Column:
    name = F.col("name")
    title = display.table_title(name)
    return _case_by_section(
        name, views=title, engagement=title, channels=display.format_table_channel(name)
    )


def _chart_value() -> Column:
    amount = display.format_compact_count(F.col("amount"))
    return _case_by_section(
        F.expr("string(amount)"),
        views=amount,
        engagement=display.rate_label(F.col("rate")),
        channels=concat_text(amount, " (", F.col("videos"), " videos)"),
    )


def _table_value() -> Column:
    amount = display.format_compact_count(F.col("amount"))
    rate = display.rate_text(F.col("rate"))
    return _case_by_section(
        F.expr("string(amount)"), views=amount, engagement=rate, channels=amount
    )
