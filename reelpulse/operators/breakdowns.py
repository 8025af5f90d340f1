"""Performance metrics by search keyword, recency, format and publish time."""

from collections import Counter
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.numbers import clamp_to_bigint_sql, exact_sum_sql, mean_rate
from reelpulse.functions.times import parse_timestamp, to_local_timestamp
from reelpulse.operators.joins import side_by_side, union_by_name
from reelpulse.operators.ordering import compute_median
from reelpulse.settings import DAY_KEYS, RECENCY_DAYS
from reelpulse.sources.workspace import checkpoint

RECENCY_NAMES = ("week", "month", "quarter")

_SEARCH_KEYS = (*DAY_KEYS, "all_keywords", "search_keyword")
# Assign one bit to each (recency, format) pair. Both values are SQL literals.
_RECENCY_LITERALS = tuple(f"'{name}'" for name in (*RECENCY_NAMES, "older"))
_CELL_BITMASKS = {
    cell: 1 << index
    for index, cell in enumerate(product(_RECENCY_LITERALS, ("false", "true", "NULL")))
}
_TIME_SLOT_KEYS = ("weekday", "hour")


def performance_cube(videos: DataFrame) -> DataFrame:
    """Compute daily metrics for every grouping set of keyword, recency and format.

    ``level`` is a grouping id with one bit per rolled-up dimension (4, 2 and 1), which distinguishes a subtotal from
    a null keyword. Each (recency, format) pair is one bit of the ``cells`` bitmask. A channel's mask is the bitwise OR
    of its videos' masks, and the channel counts in every subtotal that overlaps it. Subtotals are computed from
    per-mask aggregates after the last shuffle, which avoids an eightfold expansion of the video and channel rows.
    """
    recency_cases = " ".join(
        f"WHEN days_since_published <= {days} THEN '{name}'"
        for days, name in zip(RECENCY_DAYS, RECENCY_NAMES)
    )
    bitmask_cases = " ".join(
        f"WHEN recency = {recency} AND is_tutorial <=> {tutorial} THEN {bit}"
        for (recency, tutorial), bit in _CELL_BITMASKS.items()
    )
    video_cells = (
        videos.withColumn("recency", F.expr(f"CASE {recency_cases} ELSE 'older' END"))
        .selectExpr(
            "*",
            f"CASE {bitmask_cases} ELSE 0 END AS cells",
            "explode(array(false, true)) AS all_keywords",
        )
        .withColumn("search_keyword", F.expr("IF(all_keywords, NULL, search_keyword)"))
    )
    channels = video_cells.groupBy(*_SEARCH_KEYS, "channel_title").agg(
        F.expr("bit_or(cells) AS cells")
    )
    totals_by_mask = (
        union_by_name(
            video_cells.selectExpr(
                *_SEARCH_KEYS,
                "cells",
                "true AS is_video",
                "view_count",
                "engagement_rate",
            ),
            channels,
        )
        .groupBy(*_SEARCH_KEYS, "cells")
        .agg(
            *exprs(
                "count(is_video) AS videos",
                "count(channel_title) AS channels",
                f"{exact_sum_sql('view_count')} AS views",
                "sum(rint(engagement_rate * 100)) AS hundredths",
            )
        )
    )
    cube = (
        totals_by_mask.repartition(*_SEARCH_KEYS)
        .selectExpr("*", f"inline({_subtotals_sql()})")
        .filter("(cells & covered) != 0")
        .groupBy(*_SEARCH_KEYS, "level", "recency", "is_tutorial")
        .agg(
            *exprs(
                "sum(videos) AS video_count",
                "coalesce(sum(channels), 0) AS channel_count",
                f"{clamp_to_bigint_sql('sum(views)')} AS total_views",
                "sum(hundredths) / sum(videos) / 100 AS mean_engagement",
            )
        )
    )
    level_sql = "level + IF(all_keywords, 4, 0) AS level"
    return cube.selectExpr(
        "report_date", level_sql, "* EXCEPT (report_date, level, all_keywords)"
    )


def _subtotals_sql() -> str:
    """Build a SQL array of all recency and format groupings, each with its ``level`` and ``covered`` cell bitmask."""
    subtotal_masks = Counter()
    for (recency, tutorial), bit in _CELL_BITMASKS.items():
        for level, group_values in enumerate(
            product((recency, "NULL"), (tutorial, "NULL"))
        ):
            subtotal_masks[level, *group_values] += bit
    template = "struct({} AS level, string({}) AS recency, boolean({}) AS is_tutorial, {} AS covered)"
    return f"array({', '.join(template.format(*subtotal, mask) for subtotal, mask in subtotal_masks.items())})"


def aggregate_by_publish_time(videos: DataFrame) -> DataFrame:
    """Aggregate growth and engagement by UTC publish weekday (Monday is 1) and hour. Expects one row per video."""
    time_slots = videos.withColumn(
        "clock", to_local_timestamp(parse_timestamp(F.col("published_at")))
    ).selectExpr(
        "weekday(clock) + 1 AS weekday",
        "hour(clock) AS hour",
        "views_per_day",
        "engagement_rate",
    )
    time_slots = checkpoint(time_slots).filter("hour IS NOT NULL")
    metrics = side_by_side(
        _TIME_SLOT_KEYS,
        time_slots.groupBy(*_TIME_SLOT_KEYS).agg(
            F.expr("count(*) AS video_count"),
            mean_rate("engagement_rate").alias("mean_engagement"),
        ),
        compute_median(
            time_slots, _TIME_SLOT_KEYS, "views_per_day", "median_views_per_day"
        ),
    )
    return metrics.selectExpr(
        *_TIME_SLOT_KEYS, "video_count", "median_views_per_day", "mean_engagement"
    )
