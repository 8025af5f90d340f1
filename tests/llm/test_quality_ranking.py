"""Tests for the quality ranker: held-out accuracy, no label leakage, and an exact quantile threshold."""

import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelpulse.llm import jobs, quality_ranking
from reelpulse.llm.quality_features import extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, records, collect_sorted_tuples


def test_accuracy_on_held_out_labels(spark, large_dir):
    labels = dict(
        collect_sorted_tuples(
            jobs.read(spark, large_dir, "labels", "doc_id", "quality")
        )
    )
    scored = records(jobs.quality_scores(spark, large_dir))
    assert len(scored) == jobs.read(spark, large_dir, "documents").count()
    for row in scored:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        held_out = [
            row
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert fmean(row["predicted"] == label for row in held_out) >= 0.97


def test_scores_ignore_held_out_labels_and_other_columns(spark, sample_dir, tmp_path):
    flipped = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    jobs.read(spark, sample_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents = with_conflicting_columns(
        jobs.read(spark, sample_dir, "documents"), "lang", "source", "score", "grade"
    )
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        jobs.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(jobs.quality_scores(spark, sample_dir))


def test_preference_model_ranks_unseen_texts(spark):
    def make_noisy_text(seed: int, noise_level: int) -> str:
        return " ".join(
            word + "$$$" * (pos % 4 < noise_level)
            for pos, word in enumerate(generate_words(seed, 60))
        )

    pairs = [
        (make_noisy_text(seed, seed % 4), make_noisy_text(-seed, seed % 4 + 1))
        for seed in range(200)
    ] + [(None, None)]
    ranker = quality_ranking.fit_to_preferences(
        make_df(spark, "better STRING, worse STRING", pairs), max_pairs=150
    )
    ranked_df = quality_ranking.with_strength(
        make_documents_df(
            spark, [make_noisy_text(999 + level, level) for level in range(5)]
        ),
        ranker,
    )
    assert [
        doc_id for _, doc_id in collect_sorted_tuples(ranked_df, "strength", "doc_id")
    ] == [4, 3, 2, 1, 0]


def test_fit_matches_gradient_descent_on_pairwise_logistic_loss(spark):
    texts = [
        " ".join(generate_words(seed, 20 + seed) + ["$$$"] * (seed % 7))
        for seed in range(12)
    ] + [""]
    pairs = [
        (i, j) for i in range(13) for j in range(13) if i % 7 < j % 7 or i == j + 5
    ]
    features = extract_text_features(pa.array(texts, pa.binary())).astype(float)
    differences = np.array(
        [features[better] - features[worse] for better, worse in pairs]
    )
    learning_rate = 4 * len(pairs) / np.linalg.norm(differences, 2) ** 2
    weights = np.zeros(features.shape[1])
    velocity = np.zeros_like(weights)
    for _ in range(20_000):
        misrank_probs = 1 / (1 + np.exp(differences @ weights))
        velocity = 0.99 * velocity + learning_rate * (
            misrank_probs @ differences / len(pairs) - 1e-4 * weights
        )
        weights += velocity

    preferences_df = make_df(
        spark, "better STRING, worse STRING", [(texts[i], texts[j]) for i, j in pairs]
    )
    ranked_df = quality_ranking.with_strength(
        make_documents_df(spark, texts),
        quality_ranking.fit_to_preferences(preferences_df),
    )
    assert [
        strength
        for _, strength in collect_sorted_tuples(ranked_df, "doc_id", "strength")
    ] == pytest.approx(features @ weights, abs=1e-3)


def test_threshold_is_exact_quantile_and_keeps_ties(spark):
    ranked_df = make_df(
        spark,
        "strength DOUBLE",
        [(value,) for value in (-900.0, -1.0, 2.0, 2.0, 900.0)],
    )
    result_df = quality_ranking.with_quality_decision(
        with_conflicting_columns(ranked_df, "score", "kept", "corpus"),
        0.5,
        score_at_cut=0.3,
    )
    assert collect_sorted_tuples(result_df, "score", "kept") == [
        (0.0, False),
        (pytest.approx(0.0209, abs=1e-4), False),
        *[(pytest.approx(0.3), True)] * 2,
        (1.0, True),
    ]


@pytest.mark.parametrize(
    "grades", [[], [(0, 1), (1, 1), (2, None), (None, 0), (99, 0)]]
)
def test_keeps_all_documents_with_fewer_than_two_distinct_grades(spark, grades):
    documents = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "long " * 300_000] if grades else []
    )
    ranker = quality_ranking.fit_to_grades(
        documents.union(documents), make_df(spark, "doc_id BIGINT, grade INT", grades)
    )
    ranked_df = quality_ranking.with_strength(documents, ranker)
    result_df = quality_ranking.with_quality_decision(
        ranked_df, quality_ranking.find_best_reject_quantile(ranked_df, F.lit(True))
    )
    assert (
        collect_sorted_tuples(result_df, "score", "kept")
        == [(0.5, True)] * documents.count()
    )
