"""Test that the LSH forest finds the same connected components as all-pairs comparison, even with skewed buckets."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelpulse.llm import jobs, near_duplicates, shingles
from reelpulse.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_sorted_tuples


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    sequences = [split_words((text or "").translate(lowercase_table)) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in sequences
    ]
    groups = [{doc_id} for doc_id in range(len(texts))]
    for i, j in combinations(range(len(texts)), 2):
        if (
            shingle_sets[i]
            and j not in groups[i]
            and 100 * len(shingle_sets[i] & shingle_sets[j])
            >= 80 * len(shingle_sets[i] | shingle_sets[j])
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in enumerate(groups)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate a cluster near the similarity threshold, short templated pages, a transitive chain, exact duplicates and edge cases."""
    rng = random.Random(4)
    unused_words = iter(generate_words(9, 20_000))

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            next(unused_words) if i in positions else word
            for i, word in enumerate(words)
        ]

    sequences = [
        replace_random_words(generate_words(1, 120), rng.randint(0, 5))
        for _ in range(250)
    ]
    sequences += [
        generate_words(2, 20) + [next(unused_words) for _ in range(rng.randint(2, 7))]
        for _ in range(150)
    ]
    sequences += [
        generate_words(3, 500)[start : start + 100] for start in range(0, 400, 8)
    ]
    sequences += [generate_words(5, 60)] * 100 + [
        generate_words(6, 44),
        generate_words(6, 54),
        generate_words(7, 43),
        generate_words(7, 53),
    ]
    sequences += [
        generate_words(8, 30_000),
        replace_random_words(generate_words(8, 30_000), 100),
    ]
    result = [*map(" ".join, sequences), *EDGE_CASE_TEXTS * 2, "two\tWORDS", "É", "é"]
    rng.shuffle(result)
    return result


@pytest.mark.parametrize(
    "forest",
    [LSHForestConfig(), LSHForestConfig(leaf_size=3, block_size=12)],
    ids=["leaves", "tiles"],
)
def test_components_match_brute_force(spark, texts, forest):
    assert collect_sorted_tuples(
        find_duplicate_groups(make_documents_df(spark, texts), forest)
    ) == brute_force_duplicate_groups(texts, forest.shingle_words)


def test_job_matches_brute_force_with_four_word_shingles(spark, texts, tmp_path):
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        jobs.near_duplicate_groups(spark, str(tmp_path))
    ) == brute_force_duplicate_groups(texts, 4)


def test_comparison_cost_is_linear_for_two_large_similar_groups(spark, monkeypatch):
    def links_spy(candidates_df, config):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, config)

    candidate_counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = [
        " ".join(
            [
                *generate_words(1, 75),
                *generate_words(2 + doc_id % 2, 25),
                f"own{doc_id}",
            ]
        )
        for doc_id in range(4000)
    ]
    groups_df = find_duplicate_groups(
        make_documents_df(spark, texts), LSHForestConfig(block_size=100)
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 2) for doc_id in range(4000)
    ]
    n_leaf_candidates, n_tile_candidates = candidate_counts
    assert n_leaf_candidates <= 5 * len(texts) and n_tile_candidates == 0


def test_minhash_collision_rate_matches_jaccard_similarity():
    paired_texts = [
        " ".join(generate_words(seed, size)).encode()
        for seed in range(400)
        for size in (80, 100)
    ]
    signatures = shingles.compute_minhash_signatures(
        shingles.compute_shingle_sets(pa.array(paired_texts), 1), 128
    )
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    matching_bands = matches.reshape(-1, 32, 4).all(axis=2).sum(axis=1)
    assert matching_bands.mean() == pytest.approx(32 * 0.8**4, rel=0.12)
    assert np.std(matching_bands) == pytest.approx(
        (32 * 0.8**4 * (1 - 0.8**4)) ** 0.5, rel=0.12
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    documents_df = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(None, "a b"), (2, "a b"), (2, "a b"), (3, "A b"), (3, "A b")],
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents_df, "kept", "node", "fingerprint")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(find_duplicate_groups(make_documents_df(spark, []))) == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("near_duplicate_groups", sample_dir, "documents")
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_dir), expected)
