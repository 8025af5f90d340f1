"""Daily data quality reporting and video catalog maintenance for the snapshot archive."""

from pyspark.sql import DataFrame

from reelpulse.functions.expressions import exprs
from reelpulse.functions.times import to_local_timestamp
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings
from reelpulse.sources.schemas import COUNT_COLUMNS

_CURRENT_STATE_COLUMNS = (
    "title",
    "channel_id",
    "channel_title",
    "view_count",
    "like_count",
    "comment_count",
)


def build_quality_report(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count videos, duplicate rows and videos failing each quality check per day, including days without a run."""
    quality_checks = {
        "late_rows": "landed_on > report_date",
        "missing_titles": "coalesce(title, '') = ''",
        "missing_channels": "coalesce(channel_id, '') = '' OR coalesce(channel_title, '') = ''",
        "null_counts": " OR ".join(f"{name} IS NULL" for name in COUNT_COLUMNS),
        "unknown_ages": "nanvl(coalesce(days_since_published, 0), 0) = 0",
        "beyond_lookback": f"nanvl(days_since_published, 0) > {settings.lookback_days}",
        "excess_reactions": "CAST(like_count AS DECIMAL(20, 0)) + comment_count > view_count",
    }
    videos = (
        snapshots.withColumn("landed_on", to_local_timestamp("landed_at").cast("date"))
        .groupBy(
            "report_date",
            "video_id",
            *exprs(
                *(
                    f"{condition} AS {check}"
                    for check, condition in quality_checks.items()
                )
            ),
        )
        .count()
    )
    daily_counts = videos.groupBy(*DAY_KEYS).agg(
        *exprs(
            "count(*) AS video_count",
            "sum(count - 1) AS repeated_rows",
            *(f"count_if({check}) AS {check}" for check in quality_checks),
        )
    )
    date_spine = snapshots.selectExpr(
        "explode(sequence(min(report_date), max(report_date))) AS report_date"
    )
    return date_spine.join(daily_counts, "report_date", "left").fillna(0)


def build_catalog_entries(snapshots: DataFrame) -> DataFrame:
    """Aggregate a batch of snapshots into one entry per video, using the catalog schema."""
    return snapshots.groupBy("video_id").agg(
        *exprs(
            f"max(struct(report_date, {', '.join(_CURRENT_STATE_COLUMNS)})) AS newest",
            "min(struct(report_date, search_keyword)) AS oldest",
            "sort_array(collect_set(report_date)) AS days",
            "max(view_count) AS peak_views",
        )
    )


def get_catalog_upserts(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the catalog entries to insert or update for an incoming batch.

    Entries are merged with ``greatest``, ``least`` and set union, so the merge is order-independent and idempotent:
    replaying a batch produces no upserts.
    """
    existing = catalog.selectExpr(
        "video_id", "struct(newest, oldest, days, peak_views) AS stored"
    )
    merged = incoming.join(existing, "video_id", "left").selectExpr(
        "video_id",
        "greatest(newest, stored.newest) AS newest",
        "least(oldest, stored.oldest) AS oldest",
        "sort_array(array_union(days, coalesce(stored.days, array()))) AS days",
        "greatest(peak_views, stored.peak_views) AS peak_views",
        "stored",
    )
    return merged.filter(
        "struct(newest, oldest, days, peak_views) IS DISTINCT FROM stored"
    ).drop("stored")


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Flatten the catalog into each video's current state and lifetime statistics."""
    return catalog.selectExpr(
        "video_id",
        *(f"newest.{name}" for name in _CURRENT_STATE_COLUMNS),
        "oldest.search_keyword AS first_keyword",
        "oldest.report_date AS first_seen",
        "newest.report_date AS last_seen",
        "bigint(size(days)) AS days_seen",
        "peak_views",
    )


def build_view_histories(snapshots: DataFrame) -> DataFrame:
    """Return each video's ``first_date``, ``last_date`` and date-ordered view count history (``sightings``)."""
    return snapshots.groupBy("video_id").agg(
        *exprs(
            "min(report_date) AS first_date",
            "max(report_date) AS last_date",
            "sort_array(collect_set(struct(report_date, view_count))) AS sightings",
        )
    )
