"""Test that calibrated sampling rates meet all marginal targets and that resampled documents follow those rates."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelpulse.llm import mixing, raking
from reelpulse.llm.mixing import TargetWeights, TemperatureWeights
from reelpulse.llm.topics import ClusteringConfig, fit_topics, with_topics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, records, collect_sorted_tuples

TARGETS = {
    "source": TargetWeights({"web": 2, "books": 1}, rest=1),
    "lang": TargetWeights({"en": 0.5, "de": 0.3, None: 0.2}),
    "topic": TargetWeights({"0": 1, "1": 1, "2": 2}),
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward one source, with language correlated with source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "array('web', 'web', 'web', 'web', 'books', 'news', NULL)[int(id % 7)] AS source",
        "array('en', 'de', NULL, 'en', 'en')[int(pmod(hash(id), IF(source = 'web', 5, 3)))] AS lang",
        "pmod(hash(id, 1), 3) AS topic",
        "1 + pmod(hash(id, 2), 200) AS n_tokens",
    )


def count_tokens_by(rows: list[dict], group_column: str, weight_column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row["n_tokens"] * row[weight_column]
    return totals


@pytest.mark.parametrize("budget, max_rate", [(0.4, 1.0), (2.0, 10.0)])
def test_sampling_plan_meets_all_marginal_targets(corpus, budget, max_rate):
    rows = records(
        mixing.compute_sampling_plan(
            with_conflicting_columns(corpus, "rate", "copies"),
            TARGETS,
            budget,
            max_rate,
        )
    )
    token_budget = budget * sum(row["n_tokens"] for row in rows)
    for weight_column, tolerance in (("rate", 1e-6), ("copies", 0.05)):
        source_tokens, lang_tokens, topic_tokens = (
            count_tokens_by(rows, column, weight_column) for column in TARGETS
        )
        other_source_tokens = source_tokens["news"] + source_tokens[None]
        actual = [
            source_tokens["web"],
            source_tokens["books"],
            other_source_tokens,
            lang_tokens["de"],
            lang_tokens[None],
            topic_tokens[2],
        ]
        assert np.array(actual) / token_budget == pytest.approx(
            [0.5, 0.25, 0.25, 0.3, 0.2, 0.5], rel=tolerance
        )
    assert max(row["rate"] for row in rows) <= max_rate

    sampled_df = mixing.resample_documents(
        corpus.repartition(5), targets=TARGETS, budget=budget, max_rate=max_rate
    )
    assert collect_sorted_tuples(sampled_df, "doc_id") == sorted(
        (row["doc_id"],) for row in rows for _ in range(row["copies"])
    )


def test_raking_preserves_odds_ratio():
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    rates = raking.rake(
        np.array([900, 100, 50, 150]), levels, [np.ones(2), np.array([3.0, 1])], 100, 10
    ).rates
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_raking_handles_capped_zero_weight_and_missing_levels():
    rates = raking.rake(
        np.array([10, 1000, 1000, 500]),
        [np.arange(4)],
        [np.array([1.0, 1, 2, 0, 5])],
        610,
        1,
    ).rates
    assert rates == pytest.approx([1, 0.2, 0.4, 0])


def test_infeasible_targets_log_warning(caplog):
    rates, margin_gap = raking.rake(
        np.array([100, 100]),
        [np.arange(2)] * 2,
        [np.array([9.0, 1]), np.array([1.0, 9])],
        100,
        1,
    )
    assert "cannot all be met" in caplog.text and 100 * rates.sum() == pytest.approx(
        100
    )
    assert margin_gap == pytest.approx(1.6)


def test_rates_match_row_level_raking(corpus):
    rows = [
        {**row, "plain": 1.0}
        for row in records(
            mixing.compute_sampling_plan(corpus.filter("doc_id < 2000"), budget=0.2)
        )
    ]
    token_budget = 0.2 * sum(row["n_tokens"] for row in rows)
    weights = {
        column: {
            value: tokens**0.7
            for value, tokens in count_tokens_by(rows, column, "plain").items()
        }
        for column in mixing.MARGIN_COLUMNS
    }
    for column in mixing.MARGIN_COLUMNS * 50:
        current_tokens = count_tokens_by(rows, column, "plain")
        total_weight = sum(weights[column].values())
        for row in rows:
            row["plain"] *= (
                token_budget
                * weights[column][row[column]]
                / total_weight
                / current_tokens[row[column]]
            )
    assert [row["rate"] for row in rows] == pytest.approx(
        [row["plain"] for row in rows], rel=1e-7
    )
    assert max(row["margin_gap"] for row in rows) <= 1e-9


def test_meets_targets_with_high_cardinality_source(corpus):
    hosts_df = corpus.withColumn(
        "source", F.expr("IF(doc_id % 3 = 0, NULL, 'host ' || int(sqrt(doc_id * 10)))")
    )
    rows = records(
        mixing.compute_sampling_plan(
            with_conflicting_columns(hosts_df, "level_0", "weight"), budget=0.1
        ).withColumn("once", F.lit(1))
    )
    token_budget = 0.1 * sum(row["n_tokens"] for row in rows)
    assert len(count_tokens_by(rows, "source", "once")) > 500
    for column in mixing.MARGIN_COLUMNS:
        weights = {
            value: tokens**0.7
            for value, tokens in count_tokens_by(rows, column, "once").items()
        }
        target_tokens = {
            value: token_budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert dict(count_tokens_by(rows, column, "rate")) == pytest.approx(
            target_tokens, rel=1e-6
        )


def test_distributed_raking_matches_in_memory_raking(corpus, monkeypatch):
    """Both implementations agree after the same number of sweeps. Books hit the rate cap, news has zero weight, and poems have no rows."""
    targets = {
        "source": TargetWeights({"books": 9, "news": 0, "poems": 1}, rest=4),
        "topic": TemperatureWeights(0.0),
    }
    in_memory_rows = collect_sorted_tuples(
        mixing.compute_sampling_plan(corpus, targets, max_sweeps=3),
        "doc_id",
        "rate",
        "margin_gap",
    )
    monkeypatch.setattr(raking, "CELLS_IN_MEMORY", 0)
    distributed_rows = collect_sorted_tuples(
        mixing.compute_sampling_plan(corpus, targets, max_sweeps=3),
        "doc_id",
        "rate",
        "margin_gap",
    )
    assert {0.0, 1.0} < {rate for _, rate, _ in distributed_rows} and distributed_rows[
        0
    ][2] > 1e-9
    assert np.allclose(distributed_rows, in_memory_rows, rtol=0, atol=1e-12)


def test_with_topics_counts_tokens_and_assigns_topics(spark):
    texts = [
        "Turbine blades and turbine towers",
        "a turbine",
        "filler " * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts), "topic")
    model = fit_topics(documents_df.filter("doc_id < 7"), ClusteringConfig(topics=2))
    rows = collect_sorted_tuples(
        with_topics(documents_df, model), "doc_id", "n_tokens", "topic"
    )
    assert [n_tokens for _, n_tokens, _ in rows] == [
        len(split_words(text)) for text in texts
    ]
    topics = [topic for *_, topic in rows]
    assert topics[0] == topics[1] != topics[2] and topics[3:7] == [None] * 4


@pytest.mark.parametrize("cells_in_memory", [raking.CELLS_IN_MEMORY, 0])
def test_handles_nulls_duplicate_rows_and_empty_input(
    spark, monkeypatch, cells_in_memory
):
    monkeypatch.setattr(raking, "CELLS_IN_MEMORY", cells_in_memory)
    schema = "doc_id BIGINT, source STRING, lang STRING, topic INT, n_tokens INT"
    documents_df = make_df(spark, schema, [(None,) * 5, *[(1, "web", "en", 0, 10)] * 2])
    null_row, first, second = collect_sorted_tuples(
        mixing.compute_sampling_plan(documents_df), "doc_id", "rate", "copies"
    )
    assert (
        null_row == (None, 0.0, 0)
        and first == second
        and first[1] == pytest.approx(0.5)
    )
    assert (
        collect_sorted_tuples(mixing.compute_sampling_plan(documents_df.limit(0))) == []
    )
