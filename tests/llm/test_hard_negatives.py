"""Test that GNAT search prunes subtrees and returns exactly the same hard negatives as brute-force search."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelpulse.llm import gnat
from reelpulse.llm.hard_negatives import (
    MiningConfig,
    build_index,
    mine,
    quantise_embeddings,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id BIGINT, label STRING, vector ARRAY<BIGINT>"


def clamped_dot_product(left, right) -> int:
    return max(
        gnat.LOWEST,
        min(gnat.HIGHEST, sum(int(x) * int(y) for x, y in zip(left, right))),
    )


def brute_force_triplets(
    anchors: list[tuple], rows: list[tuple], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    triplets = []
    for anchor_id, label, vector in anchors:
        ranked = sorted(
            (-clamped_dot_product(vector, row[2]), *row[:2])
            for row in rows
            if row[0] != anchor_id
        )
        for positive_sort_key, positive_id, _ in [
            row for row in ranked if row[2] == label
        ][: config.positives]:
            low, high = (
                -positive_sort_key * config.low,
                -positive_sort_key * config.high,
            )
            candidates = [
                row for row in ranked if row[2] != label and low <= -row[0] <= high
            ]
            for rank, (negative_sort_key, negative_id, _) in enumerate(
                candidates[: config.negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        -positive_sort_key,
                        -negative_sort_key,
                    )
                )
    return sorted(triplets)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.integers(0, 10**6),
    st.sampled_from([2, 50, 2**40, 2**62]),
    st.integers(1, 5),
    st.booleans(),
)
def test_tree_search_returns_top_k_in_any_score_window(
    seed, max_magnitude, n_dims, same_label
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(120)
    labels = rng.integers(3, size=120)
    vectors = rng.integers(-max_magnitude, max_magnitude, (120, n_dims))
    tree = gnat.Tree.from_bytes(
        gnat.build_tree(ids, labels, vectors, leaf_size=4, degree=3).to_bytes()
    )
    scores = [
        [clamped_dot_product(vectors[query_idx], vector) for vector in vectors]
        for query_idx in range(6)
    ]
    bounds = np.array(
        [
            sorted(rng.choice([*query_scores, gnat.LOWEST, gnat.HIGHEST], 2))
            for query_scores in scores
        ]
    )
    queries = gnat.Queries(ids[:6], labels[:6], vectors[:6])
    windows = gnat.ScoreWindows(np.arange(6), *bounds.T)

    expected = []
    for query_idx, (low, high) in enumerate(bounds):
        candidates = [
            row
            for row in range(120)
            if row != query_idx and (labels[row] == labels[query_idx]) == same_label
        ]
        ranked = sorted(
            (-scores[query_idx][row], ids[row])
            for row in candidates
            if low <= scores[query_idx][row] <= high
        )
        expected += [
            (query_idx, vec_id, -negated_score) for negated_score, vec_id in ranked[:3]
        ]
    assert (
        list(zip(*gnat.TopKSearch(tree, queries, windows, 3, same_label).run()))
        == expected
    )


def test_prunes_subtrees_above_and_below_score_window():
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(20_000, 3))
    vectors = (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    ids = np.arange(20_000)
    labels = rng.integers(10, size=20_000)
    # Half of all rows score above this window, and nearly half below it.
    windows = gnat.ScoreWindows(
        np.arange(50), np.full(50, -100_000), np.zeros(50, np.int64)
    )
    queries = gnat.Queries(ids[:50], labels[:50], vectors[:50])
    search = gnat.TopKSearch(
        gnat.build_tree(ids, labels, vectors, leaf_size=32),
        queries,
        windows,
        10,
        same_label=False,
    )
    assert len(search.run()[0]) == 500 and search.scored < 0.15 * 50 * 20_000


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 3, Fraction(-1, 3), Fraction(1))]
)
def test_tiled_mining_matches_brute_force_with_skewed_vectors_and_labels(
    spark, tmp_path, mining
):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, str(rng.integers(6)), rng.integers(-9, 9, 6).tolist())
        for vec_id in range(600)
    ]
    rows += [(vec_id, "0", [3] * 6) for vec_id in range(600, 900)]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    build_index(vectors_df, leaf_size=16, tree_size=10_000).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    assert index_df.count() == 4
    triplets_df = mine(
        vectors_df.filter("vec_id % 30 = 0"), index_df, mining, group_size=400
    )
    assert collect_sorted_tuples(triplets_df) == brute_force_triplets(
        rows[::30], rows, mining
    )


def test_mining_handles_edge_case_rows_and_window_bounds(spark):
    valid_rows = [
        (0, "a", [10]),
        (1, "a", [10, 5]),
        (2, "a", []),
        (3, "a", [-4]),
        (4, "alone", [1]),
        (5, "b", [0, 0, 7]),
    ]
    valid_rows += [(10 + x, "b", [x]) for x in (2, 3, 9, 10)] + [
        (30, "c", [2**62]),
        (31, "c", [2**62, -(2**63)]),
    ]
    invalid_rows = [
        (None, "b", [5]),
        (40, None, [5]),
        (41, "b", None),
        (42, "b", [5, None]),
        (13, "z", [5]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, valid_rows * 2 + invalid_rows),
        "tree",
        "part",
        "windows",
        "position",
    )
    triplets = collect_sorted_tuples(mine(vectors_df, build_index(vectors_df)))
    assert triplets == brute_force_triplets(valid_rows, valid_rows)
    assert [row[1:4] for row in triplets if row[0] == 0] == [
        (1, 1, 19),
        (1, 2, 13),
        (2, 1, 5),
    ]


def test_quantisation_and_empty_input(spark):
    rows = [(1, 0, [0.999, -0.001]), (2, 0, [float("nan"), float("-inf")])]
    embeddings_df = make_df(
        spark, "vec_id INT, label INT, embedding ARRAY<FLOAT>", rows
    )
    vectors_df = quantise_embeddings(embeddings_df)
    assert collect_sorted_tuples(vectors_df, "vec_id", "vector") == [
        (1, [255, -1]),
        (2, [None, None]),
    ]
    assert mine(vectors_df, build_index(vectors_df.limit(0))).isEmpty()
    assert mine(vectors_df.limit(0), build_index(vectors_df)).isEmpty()
    with pytest.raises(TypeError, match="whole numbers"):
        build_index(embeddings_df.withColumnRenamed("embedding", "vector"))
