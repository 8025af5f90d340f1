"""Backtest a report's recommended title keywords against the performance of subsequent uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.numbers import mean_rate
from reelpulse.functions.text import extract_words
from reelpulse.functions.times import parse_timestamp, to_local_timestamp
from reelpulse.operators.joins import lookup_join, side_by_side
from reelpulse.operators.niches import NICHE_DAY_KEYS
from reelpulse.operators.ordering import compute_median
from reelpulse.operators.recommendations import QUOTED_WORDS
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.workspace import checkpoint

_COHORT_CONDITIONS = {"advised": "advised", "other": "NOT advised"}


def backtest_keywords(
    reports: DataFrame,
    videos: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    horizon_days: int = 7,
) -> DataFrame:
    """Compare uploads with and without a recommended keyword in each report's niche over the next ``horizon_days``.

    ``videos`` has one row per video, with its metrics and niche. Returns the video count, median views per day and
    mean engagement rate for each cohort.
    """
    top_words_sql = f"slice(trending_keywords.word, 1, {QUOTED_WORDS}) AS advice"
    recommendations = checkpoint(reports.selectExpr(*NICHE_DAY_KEYS, top_words_sql))
    published = videos.select(
        "niche",
        "views_per_day",
        "engagement_rate",
        extract_words("title", settings.stop_words).alias("words"),
        to_local_timestamp(parse_timestamp(F.col("published_at")))
        .cast("date")
        .alias("day"),
    )
    videos_by_report_date = published.withColumn(
        "report_date", F.expr(f"explode(sequence(day - {horizon_days}, day - 1))")
    )
    uploads = checkpoint(
        lookup_join(videos_by_report_date, recommendations, NICHE_DAY_KEYS).selectExpr(
            *NICHE_DAY_KEYS,
            "coalesce(arrays_overlap(words, advice), false) AS advised",
            "views_per_day",
            "engagement_rate",
        )
    )

    totals = uploads.groupBy(*NICHE_DAY_KEYS).agg(
        *(
            F.expr(f"count_if({condition}) AS {cohort}_videos")
            for cohort, condition in _COHORT_CONDITIONS.items()
        ),
        *(
            mean_rate("engagement_rate", condition).alias(f"{cohort}_engagement")
            for cohort, condition in _COHORT_CONDITIONS.items()
        ),
    )
    medians = compute_median(
        uploads.filter("views_per_day IS NOT NULL"),
        [*NICHE_DAY_KEYS, "advised"],
        "views_per_day",
        "growth",
    )
    cohort_growth = medians.groupBy(*NICHE_DAY_KEYS).agg(
        *(
            F.expr(f"max(growth) FILTER (WHERE {condition}) AS {cohort}_growth")
            for cohort, condition in _COHORT_CONDITIONS.items()
        )
    )
    return side_by_side(
        NICHE_DAY_KEYS, recommendations.drop("advice"), totals, cohort_growth
    ).selectExpr(
        *NICHE_DAY_KEYS,
        *(
            f"coalesce({cohort}_videos, 0) AS {cohort}_videos"
            for cohort in _COHORT_CONDITIONS
        ),
        *(
            f"{cohort}_{metric}"
            for metric in ("growth", "engagement")
            for cohort in _COHORT_CONDITIONS
        ),
    )
