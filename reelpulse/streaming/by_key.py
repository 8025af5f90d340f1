"""Stateful streaming aggregations keyed by video or hour.

Where possible, state consists of minimums, maximums and sets, which are unaffected by duplicate
rows and arrival order. Only call counts need to track previously seen IDs for deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators import calls, collection
from reelpulse.sources.responses import (
    SOURCES,
    union_responses,
    parse_responses,
    get_response_table_name,
)
from reelpulse.streaming.base import Streams, UpsertJob

MILESTONES = (1_000, 10_000, 100_000, 1_000_000)
# Snapshots at most this many days apart belong to the same spell (session), so one missed day does not end it.
MAX_SPELL_GAP = 2

_DAILY_VIEW_COLUMNS = {"video_snapshots": ("report_date", "video_id", "view_count")}


class LatestDetails(UpsertJob):
    """Maintains each video's latest details, first and last fetch times, and fetch count."""

    name = "latest_details"
    inputs = {"video_responses": ("*",)}
    key = ("video_id",)

    def transform(self, streams: Streams) -> DataFrame:
        parsed_df = (
            parse_responses({"video": streams["video_responses"]})
            .drop("body")
            .filter("verdict = 'ok'")
        )
        responses_df = parsed_df.dropDuplicates(["response_id"]).withColumn(
            "ids", F.expr("video_items.id")
        )
        items_df = collection.video_items(
            responses_df, "array_position(ids, item.id) = place + 1 AS first_mention"
        )
        details_expr = "struct(title, channel_id, view_count, like_count, comment_count) AS details"
        return (
            items_df.groupBy("video_id")
            .agg(
                *exprs(
                    f"max(struct(fetched_at, response_id, place, {details_expr})) AS newest",
                    "min(fetched_at) AS first_fetched_at",
                    "count_if(first_mention) AS fetch_count",
                )
            )
            .selectExpr(
                "video_id",
                "newest.details.*",
                "first_fetched_at",
                "newest.fetched_at AS last_fetched_at",
                "fetch_count",
            )
        )


class FetchHealth(UpsertJob):
    """Maintains hourly counts of calls, failures, quota rejections and late responses per request type."""

    name = "fetch_health"
    inputs = {
        get_response_table_name(source): (
            "response_id",
            "fetched_at",
            "landed_at",
            "http_status",
        )
        for source in SOURCES
    }
    key = ("source", "hour_start")

    def transform(self, streams: Streams) -> DataFrame:
        return calls.compute_hourly_health(
            union_responses(
                {source: streams[get_response_table_name(source)] for source in SOURCES}
            )
        )


class ViewMilestones(UpsertJob):
    """Maintains one alert per video and observed milestone crossing. Late rows can add, update or retract alerts."""

    name = "view_milestones"
    inputs = _DAILY_VIEW_COLUMNS
    key = ("video_id",)

    def transform(self, streams: Streams) -> DataFrame:
        first_reached_exprs = ", ".join(
            f"min(struct({milestone}L AS milestone, report_date AS reached_on, view_count))"
            f" FILTER (WHERE view_count >= {milestone})"
            for milestone in MILESTONES
        )
        return (
            streams["video_snapshots"]
            .filter("view_count IS NOT NULL")
            .groupBy("video_id")
            .agg(
                *exprs(
                    "min(report_date) AS first_seen",
                    f"array({first_reached_exprs}) AS reached",
                )
            )
            .selectExpr(
                "video_id",
                "filter(reached, step -> step.reached_on > first_seen) AS alerts",
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("video_id", "inline(alerts)")


class ListingSpells(UpsertJob):
    """Sessionizes each video's snapshots into spells: periods during which it stayed in the search results.

    State holds one entry per observed day. A video's spells are stored and replaced together,
    so a late row that merges two of them leaves no stale records.
    """

    name = "listing_spells"
    inputs = _DAILY_VIEW_COLUMNS
    key = ("video_id",)

    def transform(self, streams: Streams) -> DataFrame:
        def build_boundaries_expr(neighbour_index: str) -> str:
            gap = f"abs(datediff(days[place].report_date, get(days, {neighbour_index}).report_date))"
            return f"filter(sequence(0, size(days) - 1), place -> coalesce({gap} > {MAX_SPELL_GAP}, true))"

        start_indices = build_boundaries_expr("place - 1")
        end_indices = build_boundaries_expr("place + 1")
        spell_expr = """(opening, closing) -> struct(
            days[opening].report_date AS first_date, days[closing].report_date AS last_date,
            bigint(closing - opening + 1) AS days_seen,
            days[opening].view_count AS first_views, days[closing].view_count AS last_views)"""
        return (
            streams["video_snapshots"]
            .groupBy("video_id")
            .agg(
                F.expr(
                    "sort_array(collect_set(struct(report_date, view_count))) AS days"
                )
            )
            .selectExpr(
                "video_id",
                f"zip_with({start_indices}, {end_indices}, {spell_expr}) AS spells",
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("video_id", "inline(spells)")
