"""Search over the quantized index returns exactly the same results as brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from reelpulse.llm import jobs, vector_search
from reelpulse.llm.vector_search import (
    INNER_PRODUCT,
    SQUARED_DISTANCE,
    build_index,
    top_k,
)
from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_tuples


def brute_force(
    vectors: dict[int, list], query_ids: list[int], k: int, sign: int
) -> list[tuple]:
    def score(left: list, right: list) -> float:
        return sum(a * b if sign < 0 else (a - b) ** 2 for a, b in zip(left, right))

    neighbors = []
    for query_id in query_ids:
        scores = sorted(
            (sign * score(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, sign * distance)
            for rank, (distance, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize(
    "metric, kind, bits",
    [
        (INNER_PRODUCT, "BIGINT", 5),
        (INNER_PRODUCT, "DOUBLE", 0),
        (SQUARED_DISTANCE, "BIGINT", 3),
    ],
)
def test_matches_brute_force_across_tiles_with_ties_and_skew(spark, metric, kind, bits):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-4, 5, (600, 6)).tolist())
    )
    vectors |= dict.fromkeys(range(0, 600, 3), [4] * 6)
    vectors_df = make_df(
        spark,
        f"vec_id BIGINT, vector ARRAY<{kind}>",
        [*vectors.items(), *[(3, [4] * 6)] * 40],
    )
    vectors_df = with_conflicting_columns(vectors_df, "score", "rank", "part", "shard")
    index_df = build_index(vectors_df, bits, block_size=50)
    neighbors_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        index_df,
        7,
        metric,
        queries_per_tile=8,
        blocks_per_tile=2,
    )
    assert collect_sorted_tuples(neighbors_df) == brute_force(
        vectors, list(range(0, 600, 20)), 7, metric.sign
    )


def test_reads_few_full_precision_vectors(spark):
    read_counts = []
    metric = replace(
        INNER_PRODUCT,
        distances=lambda candidates, query: read_counts.append(len(candidates))
        or -(candidates @ query),
    )
    vectors = enumerate(np.random.default_rng(2).normal(size=(4000, 32)).tolist())
    vectors_df = make_df(
        spark, "vec_id BIGINT, vector ARRAY<DOUBLE>", vectors
    ).coalesce(1)
    vector_search._TileSearch(5, metric, True, np.float64).run(
        vectors_df.limit(10).toArrow(), build_index(vectors_df).toArrow()
    )
    assert 10 * 5 <= sum(read_counts) <= 10 * 4000 * 0.02


def test_handles_edge_case_vectors(spark, tmp_path):
    embeddings = {
        0: [1.0, -0.001],
        1: None,
        2: [None, 1.0],
        3: [math.nan, 1.0],
        4: [-math.inf, 1.0],
        50: [math.inf],
    }
    embeddings |= {
        5: [],
        6: [0.5],
        7: [0.0, 1.0, 9.0],
        8: [1e30, 0.0],
        None: [1.0, 1.0],
    }
    embeddings_df = make_df(
        spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", embeddings.items()
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    neighbors_df = jobs.nearest_vectors(spark, str(tmp_path))
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(neighbors_df) == [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 6, 256 * 128),
        (0, 3, 5, 0),
        (0, 4, 7, -256),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, "vec_id BIGINT, vector ARRAY<DOUBLE>", [(1, [1.0])])
    assert (
        collect_sorted_tuples(top_k(vectors_df, build_index(vectors_df.limit(0))))
        == collect_sorted_tuples(top_k(vectors_df.limit(0), build_index(vectors_df)))
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.nearest_vectors(spark, sample_dir),
        run_reference_sql("nearest_vectors", sample_dir, "embeddings"),
    )
