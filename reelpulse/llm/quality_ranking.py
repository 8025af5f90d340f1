"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's *strength* is a linear function of its text features, and the probability that one document is preferred
to another is the logistic function of the difference in their strengths. Preferences only determine a ranking, so the
threshold for keeping a document is set at a quantile of the strengths across the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.llm.frames import bounded_sample, text_bytes
from reelpulse.llm.quality_features import FEATURE_COUNT, extract_text_features
from reelpulse.llm.workers import apply_arrow_udf
from reelpulse.operators.ordering import quantile

_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 50
_PAIRS_PER_BATCH = 4096
# The search for the best quantile bins strengths into at most 4,001 buckets of this width.
_BUCKET_WIDTH = 0.05
_MAX_BUCKET = 2000


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per text feature."""

    weights: tuple[float, ...] = (0.0,) * FEATURE_COUNT


def fit_to_preferences(preferences: DataFrame, max_pairs: int = 20_000) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``better`` and ``worse`` texts. Null text is treated as empty."""
    pairs = preferences.select(
        F.xxhash64("better", "worse").alias("pair"), "better", "worse"
    )
    sample = _spread(bounded_sample(pairs, "pair", max_pairs))
    table = sample.select(
        *(
            _extract_packed_features(sample, column).alias(column)
            for column in ("better", "worse")
        )
    ).toArrow()
    indices = np.arange(len(table))
    return _fit_pairwise_ranker(
        np.vstack(
            [
                _unpack_feature_matrix(table["better"]),
                _unpack_feature_matrix(table["worse"]),
            ]
        ),
        indices,
        indices + len(table),
    )


def fit_to_grades(
    documents: DataFrame,
    grades: DataFrame,
    max_documents: int = 20_000,
    pairs_per_doc: int = 2,
) -> Ranker:
    """Fit a ranker on a numeric ``grade`` per ``doc_id``, using at most ``max_documents`` documents.

    Each document is paired with ``pairs_per_doc`` random documents of a different grade, and the higher grade is
    preferred. Null grades and grades with no matching document are skipped. With fewer than two distinct grades,
    every strength is 0.
    """
    sample = bounded_sample(
        grades.select("doc_id", F.col("grade").cast("double")).dropna(),
        "doc_id",
        max_documents,
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features_df = texts.select(
        "doc_id", "grade", _extract_packed_features(texts, "text").alias("features")
    )
    deduplicated_df = features_df.groupBy("doc_id", "grade").agg(
        F.expr("min(features) AS features")
    )
    table = deduplicated_df.toArrow().sort_by(
        [("grade", "ascending"), ("doc_id", "ascending")]
    )

    labels = table["grade"].to_numpy()
    indices = np.repeat(np.arange(len(labels)), pairs_per_doc)
    grade_starts = np.searchsorted(labels, labels[indices], "left")
    grade_ends = np.searchsorted(labels, labels[indices], "right")
    candidate_counts = len(labels) - (grade_ends - grade_starts)
    if not candidate_counts.any():
        return Ranker()
    offsets = np.random.default_rng(0).integers(candidate_counts)
    paired_indices = np.where(
        offsets < grade_starts, offsets, offsets + grade_ends - grade_starts
    )
    return _fit_pairwise_ranker(
        _unpack_feature_matrix(table["features"]),
        np.maximum(indices, paired_indices),
        np.minimum(indices, paired_indices),
    )


def with_strength(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """Add or replace ``strength``, computed solely from the full ``text``. Null text is treated as empty."""
    weights = np.array(ranker.weights)

    def compute_strengths(texts: pa.Array) -> pa.Array:
        return pa.array((extract_text_features(texts) * weights).sum(axis=1))

    return documents.withColumn(
        "strength",
        apply_arrow_udf(documents, compute_strengths, "DOUBLE", text_bytes("text")),
    )


def find_best_reject_quantile(ranked_df: DataFrame, is_good: Column) -> float:
    """Return the quantile of ``strength`` over all rows that minimizes classification errors against ``is_good``.

    Rows with a null label count only towards the quantile. Ties are resolved by taking the middle threshold. Returns
    0 if no rows are labelled.
    """
    bucket = F.expr(
        f"greatest(least(floor(strength / {_BUCKET_WIDTH}), {_MAX_BUCKET}), -{_MAX_BUCKET})"
    )
    grouped = ranked_df.select(bucket.alias("band"), is_good.alias("good")).groupBy(
        "band"
    )
    histogram = sorted(
        grouped.agg(
            *exprs("count(*)", "count_if(good)", "count_if(NOT good)")
        ).collect()
    )
    cum_total, cum_good, cum_bad = np.cumsum(
        [(0, 0, 0), *(row[1:] for row in histogram)], axis=0
    ).T
    if not cum_bad[-1]:
        return 0.0
    errors = cum_good + cum_bad[-1] - cum_bad
    best_indices = np.flatnonzero(errors == errors.min())
    return float(
        np.clip(
            (cum_total[best_indices[len(best_indices) // 2]] - 0.5)
            / max(cum_total[-1] - 1, 1),
            0,
            1,
        )
    )


def with_quality_decision(
    ranked_df: DataFrame, reject_quantile: float, score_at_cut: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``kept``, thresholding at the exact ``reject_quantile`` of ``strength`` over all rows.

    The score, between 0 and 1, is the probability of being preferred to a fixed reference, chosen so that a document
    at the threshold scores ``score_at_cut``. Documents at the threshold are kept. The input is scanned three times, so
    persist it first. Existing columns with the output names are replaced; all others are preserved.
    """
    threshold_row = quantile(
        ranked_df.selectExpr("0 AS corpus", "strength"),
        ["corpus"],
        "strength",
        reject_quantile,
    ).first()
    margin = F.col("strength") - (threshold_row["quantile"] if threshold_row else 0.0)
    score = 1 / (1 + F.exp(math.log(1 / score_at_cut - 1) - margin))
    accepted_score = F.when(margin >= 0, F.greatest(score, F.lit(score_at_cut)))
    rejected_score = F.least(score, F.lit(math.nextafter(score_at_cut, 0)))
    return ranked_df.withColumns(
        {"score": accepted_score.otherwise(rejected_score), "kept": margin >= 0}
    )


def _spread(sample: DataFrame) -> DataFrame:
    return sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)


def _extract_packed_features(df: DataFrame, column: str) -> Column:
    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts).astype(np.float32)],
            pa.binary(),
        )

    return apply_arrow_udf(df, pack_features, "BINARY", text_bytes(column))


def _unpack_feature_matrix(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float32).reshape(
        -1, FEATURE_COUNT
    )


def _fit_pairwise_ranker(
    features: np.ndarray, better_indices: np.ndarray, worse_indices: np.ndarray
) -> Ranker:
    """Minimize the mean logistic loss on pairwise feature differences, with a ridge penalty, using Newton's method."""
    weights = np.zeros(FEATURE_COUNT)
    for _ in range(_NEWTON_STEPS):
        gradient = _RIDGE_PENALTY * weights
        hessian = _RIDGE_PENALTY * np.eye(FEATURE_COUNT)
        for start in range(0, len(better_indices), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            differences = (
                features[better_indices[batch]] - features[worse_indices[batch]]
            )
            error_probs = np.exp(-np.logaddexp(0, differences @ weights))
            gradient -= error_probs @ differences / len(better_indices)
            scaled = (
                differences
                * np.sqrt(error_probs * (1 - error_probs)).astype(np.float32)[:, None]
            )
            hessian += scaled.T @ scaled / len(better_indices)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if gradient @ step < 1e-8:
            break
    return Ranker(tuple(weights.tolist()))
