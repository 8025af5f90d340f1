"""Forecast view growth between snapshots with a model trained across videos.

The model is a lookup table of median daily growth in log views, with one cell per combination of latest
growth rate (``pace``) bucket and age bucket. Medians are robust to occasional spikes and counter resets.
Cells with too few samples fall back to the growth rate bucket alone, then to the global median.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.history import VIDEO_WINDOW, build_timelines
from reelpulse.operators.ordering import quantile
from reelpulse.sources.workspace import checkpoint

MIN_STEPS_PER_CELL = 10

# Buckets are 0.5 wide on a log2 scale and bounded at both ends, so the model has fewer than 2,000 cells.
_GROWTH_RATE_BUCKET_SQL = """CASE WHEN pace > 0 THEN greatest(floor(2 * log2(pace)), -40)
                     WHEN pace = 0 THEN -41 WHEN pace < 0 THEN -42 ELSE -43 END"""
_AGE_BUCKET_SQL = "IF(nanvl(age, 0) > 0, floor(2 * log2(least(age, 1000) + 1)), -1)"


def build_growth_steps(snapshots_df: DataFrame) -> DataFrame:
    """Build lag features for each snapshot after a video's first: previous views, elapsed days and model ``cells``."""
    log_views_sql = "log1p(view_count)"
    steps_df = build_timelines(
        snapshots_df, "view_count", "days_since_published"
    ).selectExpr(
        "video_id",
        "report_date",
        f"lag(view_count) {VIDEO_WINDOW} AS previous_views",
        "view_count AS actual_views",
        f"datediff(report_date, lag(report_date) {VIDEO_WINDOW}) AS days",
        f"lag(days_since_published) {VIDEO_WINDOW} AS age",
        f"""(lag({log_views_sql}) {VIDEO_WINDOW} - lag({log_views_sql}, 2) {VIDEO_WINDOW})
            / datediff(lag(report_date) {VIDEO_WINDOW}, lag(report_date, 2) {VIDEO_WINDOW}) AS pace""",
    )
    cells_sql = f"array(concat({_GROWTH_RATE_BUCKET_SQL}, '/', {_AGE_BUCKET_SQL}), string({_GROWTH_RATE_BUCKET_SQL}), 'any')"
    return steps_df.filter("previous_views IS NOT NULL").withColumn(
        "cells", F.expr(cells_sql)
    )


def fit(steps_df: DataFrame) -> DataFrame:
    """Compute the exact median daily ``growth`` globally and for each ``cell`` with enough samples."""
    growth_sql = "(log1p(actual_views) - log1p(previous_views)) / days AS growth"
    growth_df = steps_df.selectExpr("explode(cells) AS cell", growth_sql)
    medians_df = quantile(growth_df, ["cell"], "growth", 0.5).filter(
        f"total >= {MIN_STEPS_PER_CELL} OR cell = 'any'"
    )
    return medians_df.selectExpr("cell", "quantile AS growth")


def predict(steps_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_views`` using the most specific model cell that matches each row."""
    growth_by_cell = model_df.agg(
        F.expr("map_from_entries(collect_list(struct(cell, growth)))")
    ).scalar()
    growth_sql = "coalesce(table[cells[0]], table[cells[1]], table[cells[2]], 0)"
    prediction_sql = f"greatest(expm1(least(log1p(previous_views) + days * {growth_sql}, ln(1e19))), 0)"
    return (
        steps_df.withColumn("table", growth_by_cell)
        .withColumn("predicted_views", F.expr(prediction_sql))
        .drop("table")
    )


def backtest(snapshots_df: DataFrame) -> DataFrame:
    """Train on earlier dates and forecast the latest date for videos with at least two prior snapshots."""
    valid_df = snapshots_df.filter("view_count >= 0")
    holdout_date = F.lit(valid_df.agg(F.max("report_date")).first()[0])
    steps_df = checkpoint(build_growth_steps(valid_df))
    model_df = fit(steps_df.filter(F.col("report_date") < holdout_date))
    holdout_df = steps_df.filter(F.col("report_date") == holdout_date).filter(
        "pace IS NOT NULL"
    )
    return predict(holdout_df, model_df).select(
        "video_id", "previous_views", "actual_views", "predicted_views"
    )


def forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecast and of a naive previous-value baseline."""
    return forecast_df.selectExpr(
        "count(*) AS videos",
        "avg(abs(log1p(predicted_views) - log1p(actual_views))) AS model_error",
        "avg(abs(log1p(previous_views) - log1p(actual_views))) AS baseline_error",
    )
