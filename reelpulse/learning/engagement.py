"""Predict a video's engagement rate from its title and channel, before it has any views.

The model is a ridge regression on the log rate: each title word, the channel, its subscriber count
bucket and the tutorial flag multiply the expected rate by a learned factor. Every feature seen in
training gets a weight. Weights are stored in a DataFrame, so the number of features is unbounded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.text import extract_word_set
from reelpulse.operators.joins import lookup_join
from reelpulse.operators.linear import solve_conjugate_gradient
from reelpulse.operators.ordering import compute_median
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.workspace import checkpoint_with_metrics

# L2 regularization strength: shrinks each factor toward 1 as if this many extra videos had shown no effect.
PRIOR_VIDEOS = 3.0
# Training labels are clipped to this distance from the median on the log scale.
MAX_LOG_DEVIATION = 1.0
# Training converges when refitting any single weight (log factor) would change it by less than this.
TOLERANCE = 0.002


@dataclass(frozen=True)
class EngagementModel:
    """A fitted model: the median training rate and a log-scale ``weight`` for each feature (``trait``)."""

    median_rate: float
    weights: DataFrame

    def predict(self, videos_df: DataFrame) -> DataFrame:
        """Replace ``traits`` with ``baseline_rate`` and ``predicted_rate``. Expects one row per video."""
        group_cols = videos_df.drop("traits").columns
        weighted_df = lookup_join(
            videos_df.selectExpr(*group_cols, "explode_outer(traits) AS trait"),
            self.weights,
            ["trait"],
            "left",
        )
        intercept_sql = _log_rate_sql(f"{self.median_rate}D")
        rate_sql = f"greatest(expm1({intercept_sql} + least(coalesce(sum(weight), 0), {2 * MAX_LOG_DEVIATION})), 0)"
        return weighted_df.groupBy(*group_cols).agg(
            *exprs(
                f"{self.median_rate}D AS baseline_rate", f"{rate_sql} AS predicted_rate"
            )
        )


def with_features(
    videos_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the model's feature array, ``traits``. No feature depends on views or reactions, avoiding target leakage."""
    metadata_features = F.expr("""array_compact(array(
            concat('channel:', channel_id),
            concat('size:', floor(2 * log10(greatest(subscriber_count, 0) + 1D))),
            concat('tutorial:', is_tutorial)))""")
    return videos_df.withColumn(
        "traits",
        F.concat(
            extract_word_set(F.expr("coalesce(title, '')"), settings.stop_words),
            metadata_features,
        ),
    )


def fit(train_df: DataFrame) -> EngagementModel:
    """Fit the model on rows with ``video_id``, ``traits`` and ``actual_rate`` columns."""
    single_group_df = train_df.withColumn("cohort", F.lit("training"))
    median_rate = compute_median(
        single_group_df, ["cohort"], "actual_rate", "rate"
    ).first()["rate"]
    deviation_sql = (
        _log_rate_sql("actual_rate") + " - " + _log_rate_sql(f"{median_rate}D")
    )
    label_sql = (
        f"greatest(least({deviation_sql}, {MAX_LOG_DEVIATION}D), -{MAX_LOG_DEVIATION}D)"
    )
    design_matrix_df = train_df.selectExpr(
        "explode(traits) AS node",
        "video_id AS item",
        "1D AS weight",
        f"{label_sql} AS label",
    )
    normal_equations_df = design_matrix_df.groupBy("node").agg(
        *exprs(
            "count(*) AS items",
            f"{PRIOR_VIDEOS}D AS diagonal",
            "sum(label) AS target",
            f"count(*) + {PRIOR_VIDEOS}D AS scale",
            f"(count(*) + {PRIOR_VIDEOS}D) * {TOLERANCE}D AS slack",
        )
    )
    return EngagementModel(
        median_rate,
        solve_conjugate_gradient(design_matrix_df, normal_equations_df).toDF(
            "trait", "weight"
        ),
    )


def score_recent_videos(
    videos_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on older videos with enough views and score recent ones. Predictions are null without training data."""
    eligible_df = with_features(
        videos_df.filter(f"view_count >= {settings.view_floor}"), settings
    ).selectExpr(
        "video_id",
        "engagement_rate AS actual_rate",
        "traits",
        f"days_since_published > {settings.recent_days} AS older",
    )
    eligible_df, metrics = checkpoint_with_metrics(
        eligible_df, "count_if(older) AS older"
    )
    recent_df = eligible_df.filter("NOT older")
    if metrics["older"]:
        scored_df = fit(eligible_df.filter("older")).predict(recent_df)
    else:
        scored_df = recent_df.selectExpr(
            "*", "double(NULL) AS baseline_rate", "double(NULL) AS predicted_rate"
        )
    return scored_df.drop("traits", "older")


def compute_prediction_errors(scored_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the median baseline."""
    return scored_df.selectExpr(
        "count(*) AS videos",
        "avg(abs(predicted_rate - actual_rate)) AS model_error",
        "avg(abs(baseline_rate - actual_rate)) AS baseline_error",
    )


def _log_rate_sql(rate_sql: str) -> str:
    return f"log1p(greatest({rate_sql}, 0))"
