"""Topic clustering recovers the true topics in every language, regardless of partitioning. All texts are synthetic."""

import random

import numpy as np
import pytest

from reelpulse.llm import mixing
from reelpulse.llm.topics import ClusteringConfig, fit_topics, with_topics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, records, collect_sorted_tuples

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, planted BIGINT"
TEXTS_PER_TOPIC = (400, 200, 100, 50)


def generate_topic_rows(seed: int) -> list[tuple]:
    """Generate labeled texts with 25% topic words. The rest are common words of the language or cross-topic noise."""
    rng, rows = random.Random(seed), []
    for lang_index, language in enumerate(["en", "de", None]):
        common_words, topic_vocabs = generate_words(lang_index, 500), [
            generate_words(10 * lang_index + topic + 10, 100) for topic in range(4)
        ]
        noise_words = [word for vocab in topic_vocabs for word in vocab]
        for topic, count in enumerate(TEXTS_PER_TOPIC):
            for _ in range(count):
                mixture = (
                    (common_words, 56),
                    (noise_words, 4),
                    (topic_vocabs[topic], 20),
                )
                text = " ".join(
                    word
                    for words, size in mixture
                    for word in rng.choices(words, k=size)
                )
                rows.append(
                    (
                        len(rows),
                        text,
                        language,
                        rng.choice(["web", "web", "books"]),
                        topic,
                    )
                )
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    return make_df(spark, SCHEMA, generate_topic_rows(0))


@pytest.fixture(scope="module")
def model(corpus):
    return fit_topics(corpus, ClusteringConfig(topics=4))


def compute_accuracy(documents_df, model) -> float:
    return np.mean(
        [
            predicted == expected
            for predicted, expected in collect_sorted_tuples(
                with_topics(documents_df, model), "topic", "planted"
            )
        ]
    )


def test_recovers_true_topics_ordered_by_size(spark, corpus, model):
    assert compute_accuracy(corpus, model) >= 0.99
    assert (
        compute_accuracy(make_df(spark, SCHEMA, generate_topic_rows(1)), model) >= 0.99
    )


def test_fit_is_independent_of_partitioning(corpus, model):
    refitted_model = fit_topics(corpus.repartition(13), ClusteringConfig(topics=4))
    assert refitted_model.languages == model.languages and np.array_equal(
        refitted_model.weights, model.weights
    )


def test_full_data_iterations_recover_from_poor_initialization(corpus):
    small_sample_config = ClusteringConfig(topics=4, seed_rows=30, min_gain=0.001)
    assert compute_accuracy(corpus, fit_topics(corpus, small_sample_config)) >= 0.99


def test_mixing_downweights_dominant_topic(corpus):
    rows = records(
        mixing.compute_sampling_plan(
            mixing.with_mixing_features(corpus, topics=4), budget=0.3
        )
    )
    sampled_tokens = np.bincount(
        [row["planted"] for row in rows],
        [row["rate"] * row["n_tokens"] for row in rows],
    )
    tempered_weights = np.array(TEXTS_PER_TOPIC) ** 0.7
    assert sampled_tokens / sampled_tokens.sum() == pytest.approx(
        tempered_weights / tempered_weights.sum(), abs=0.01
    )
    assert rows[0]["margin_gap"] <= 1e-9


def test_handles_edge_case_texts_duplicates_and_excess_languages(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["the very same words"] * 20,
        " ".join(generate_words(1, 100_000)),
    ]
    rows = [
        (i or None, text, f"language {i % 4}", None, 0) for i, text in enumerate(texts)
    ] * 2
    documents_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "language", "terms", "chance", "count", "topic"
    )
    fitted_model = fit_topics(documents_df, ClusteringConfig(languages=2))
    labeled_rows = records(with_topics(documents_df, fitted_model))
    assert fitted_model.weights.shape[:2] == (8, 3) and len(labeled_rows) == len(rows)
    assert len({(row["doc_id"], row["topic"]) for row in labeled_rows}) == len(texts)
    for row in labeled_rows:
        words = split_words(row["text"])
        assert (row["n_tokens"], row["terms"]) == (len(words), "mine")
        assert (row["topic"] is None) == all(len(word.encode()) < 4 for word in words)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_terms(spark, texts):
    assert collect_sorted_tuples(
        mixing.with_mixing_features(make_documents_df(spark, texts)),
        "n_tokens",
        "topic",
    ) == [(0, None)] * len(texts)
