"""Jobs for growth curve fitting, view forecasting, engagement prediction and title clustering."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelpulse.learning import engagement, forecast, themes
from reelpulse.operators import history
from reelpulse.operators.metrics import latest_videos
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.outputs import overwrite_table
from reelpulse.sources.tables import read_snapshots
from reelpulse.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def view_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth curve to each video's snapshots and project its views at 90 days of age."""
    return history.fit_view_curves(read_snapshots(spark, data_dir))


def engagement_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train an engagement model on the title and channel features of older videos, and score recent videos.

    Writes predictions to ``engagement_predictions``, and model and baseline errors to ``engagement_errors``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    scored = engagement.score_recent_videos(
        latest_videos(read_snapshots(spark, data_dir)), settings
    )
    predictions = overwrite_table(scored, f"{output_root}/engagement_predictions")
    _report_error_metrics(
        engagement.compute_prediction_errors(predictions),
        f"{output_root}/engagement_errors",
    )
    return predictions


def view_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of view growth between snapshots, and backtest it on the latest day.

    Writes predictions to ``view_forecast``, and model and carry-forward baseline errors to ``forecast_errors``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    predictions = overwrite_table(
        forecast.backtest(read_snapshots(spark, data_dir)),
        f"{output_root}/view_forecast",
    )
    _report_error_metrics(
        forecast.forecast_errors(predictions), f"{output_root}/forecast_errors"
    )
    return predictions


def title_themes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster all titles into up to seven themes, and assign every video to one."""
    return themes.cluster_titles(
        latest_videos(read_snapshots(spark, data_dir)), settings
    )


def _report_error_metrics(errors: DataFrame, path: str) -> None:
    error_metrics = overwrite_table(errors, path).first()
    log.info(
        "%s: on %d videos the model is off by %s and the baseline by %s",
        path,
        *error_metrics,
    )
