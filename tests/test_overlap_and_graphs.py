"""Set overlaps, connected components and centrality match brute-force results, including on skewed data."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from reelpulse.operators import coverage, graphs, linear, overlap, searches
from reelpulse.plans.searches.jobs import quota_search_plan
from reelpulse.plans.words.jobs import word_centrality, word_pairs
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    make_df,
    append_input_tables,
    make_snapshot,
    collect_sorted_tuples,
)


def generate_skewed_sets(seed: int) -> dict[int, set[int]]:
    """Generate sets with a few hot items and many rare ones, including duplicate and very large sets."""
    rng = random.Random(seed)
    sets = {
        owner: {
            int(rng.paretovariate(0.45)) for _ in range(rng.choice([1, 2, 3, 6, 60]))
        }
        for owner in range(300)
    }
    return (
        sets
        | {owner: set(range(30)) for owner in range(300, 310)}
        | {310: set().union(*sets.values())}
    )


def make_memberships_df(spark, sets):
    return make_df(
        spark,
        "owner BIGINT, item BIGINT",
        [(owner, item) for owner, items in sets.items() for item in items],
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for node, other in edges:
        merged = components[node] | components[other]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_most_similar_sets(sets: dict[int, set], limit: int) -> list[tuple]:
    expected = []
    for owner, items in sets.items():
        scores = [
            (
                -len(items & other_items) / len(items | other_items),
                -len(items & other_items),
                other,
            )
            for other, other_items in sets.items()
        ]
        closest = [
            (other, -shared)
            for _, shared, other in sorted(scores)
            if shared and other != owner
        ]
        expected += [
            (owner, position, *pair) for position, pair in enumerate(closest[:limit], 1)
        ]
    return expected


def test_overlaps_are_exact_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(overlap, "TILE_SIZE", 16)
    sets = generate_skewed_sets(1)
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if sets[a] & sets[b]
    ]
    overlaps_df = overlap.compute_overlaps(
        overlap.with_set_sizes(make_memberships_df(spark, sets))
    )
    assert collect_sorted_tuples(overlaps_df, "owner", "other", "shared") == expected


@pytest.mark.parametrize(
    "limit, crowd, depth", [(1, 1, 1000), (5, 1, 12), (5, overlap.CROWD_SIZE, 1000)]
)
def test_most_similar_matches_brute_force(spark, monkeypatch, limit, crowd, depth):
    monkeypatch.setattr(overlap, "STAND_IN_DEPTH", depth)
    monkeypatch.setattr(overlap, "CROWD_SIZE", crowd)
    sets = generate_skewed_sets(limit)
    similar_df = overlap.find_most_similar(make_memberships_df(spark, sets), limit)
    assert collect_sorted_tuples(
        similar_df, "owner", "position", "other", "shared"
    ) == find_most_similar_sets(sets, limit)


def test_dense_sets_are_pruned_to_top_k_before_shuffle(spark, capsys):
    rng = random.Random(4)
    sets = {
        owner: set(rng.sample(range(60), 10 + owner % 2 * 10)) for owner in range(1000)
    }
    similar_df = overlap.find_most_similar(make_memberships_df(spark, sets), 5).select(
        "owner", "position", "other", "shared"
    )
    assert sorted(map(tuple, similar_df.collect())) == find_most_similar_sets(sets, 5)
    similar_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    # About 90% of the one million pairs share an item.
    assert 0 < sum(map(float, shuffle_row_counts)) < 300 * len(sets)


def test_each_task_emits_only_a_spanning_forest(spark):
    edges_df = spark.range(0, 90_000, numPartitions=2).selectExpr(
        "id div 300 AS node", "id % 300 AS other"
    )
    spanning_df = graphs.compute_spanning_edges(edges_df.filter("node % 2 = other % 2"))
    assert collect_sorted_tuples(spanning_df) == sorted(
        [(node, node % 2) for node in range(300)] * 2
    )


def test_hot_item_does_not_generate_all_candidate_pairs(spark):
    num_owners = 20_000
    memberships_df = spark.range(num_owners).selectExpr(
        "id AS owner", "explode(array(-1, -2 - id % 2, id div 2)) AS item"
    )
    assert overlap.find_candidate_pairs(
        overlap.with_set_sizes(memberships_df), keep=6
    ).count() <= num_owners * (6 + 6 + 1)


def test_random_combinations_of_common_items_scale_linearly(spark):
    num_owners = 8000
    memberships_df = spark.range(num_owners * 6).selectExpr(
        "id div 6 AS owner", "pmod(xxhash64(id), 60) AS item"
    )
    num_overlapping_pairs = 0.45 * num_owners**2
    assert (
        overlap.find_candidate_pairs(
            overlap.with_set_sizes(memberships_df), keep=6
        ).count()
        <= num_overlapping_pairs / 15
    )


def test_duplicate_large_sets_pair_only_with_their_representative(spark):
    memberships_df = spark.range(3000).selectExpr(
        "id AS owner", "explode(sequence(1, 50)) AS item"
    )
    pairs_df = overlap.find_candidate_pairs(
        overlap.with_set_sizes(memberships_df), keep=1
    )
    assert collect_sorted_tuples(pairs_df, "owner", "other", "similarity") == [
        (owner, 0, 1.0) for owner in range(1, 3000)
    ]


@pytest.mark.parametrize("tenths, crowd", [(1, 1), (4, 1), (6, overlap.CROWD_SIZE)])
def test_clusters_from_representatives_match_all_pairs_clusters(
    spark, monkeypatch, tenths, crowd
):
    monkeypatch.setattr(overlap, "CROWD_SIZE", crowd)
    sets = generate_skewed_sets(tenths)
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 10 * len(sets[a] & sets[b]) >= tenths * len(sets[a] | sets[b])
    ]
    clusters_df = searches.cluster_searches(
        make_memberships_df(spark, sets).toDF("keyword_ord", "video_id"), tenths / 10
    )
    assert dict(
        collect_sorted_tuples(clusters_df, "keyword_ord", "cluster_id")
    ) == find_connected_components(sets, edges)


@pytest.mark.parametrize("residue", [0, 100, graphs.RESIDUE_EDGES])
def test_components_converge_on_a_long_chain_and_a_star(spark, monkeypatch, residue):
    monkeypatch.setattr(graphs, "RESIDUE_EDGES", residue)
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(5000, node) for node in range(1000, 1500)]
        + [(900, 901)] * 2
    )
    components_df = graphs.connected_components(
        make_df(spark, "node BIGINT, other BIGINT", [*edges, (7777, 7777)])
    )
    assert dict(collect_sorted_tuples(components_df)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def compute_reference_centrality(data_dir: str) -> list[dict]:
    words_by_video = defaultdict(list)
    for row in run_reference_sql("latest_words", data_dir):
        words_by_video[row["video_id"]].append(row["word"])
    cooccurrences = Counter(
        pair for words in words_by_video.values() for pair in permutations(words, 2)
    )
    words = sorted({word for word, _ in cooccurrences})
    weights = np.array(
        [[cooccurrences[word, other] for other in words] for word in words]
    )
    scores = np.linalg.solve(
        np.eye(len(words)) - 0.85 * weights / weights.sum(0),
        np.full(len(words), 0.15 / len(words)),
    )
    return [
        {
            "word": word,
            "neighbours": int((row > 0).sum()),
            "strength": int(row.sum()),
            "score": float(score),
        }
        for word, row, score in zip(words, weights, scores)
    ]


def test_centrality_converges_to_fixed_point(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(linear, "SHARD_SIZE", 10)
    assert_same_rows(
        word_centrality(spark, sample_dir),
        compute_reference_centrality(sample_dir),
        tolerance=1e-8,
    )


def test_very_long_title_is_not_truncated(spark, tmp_path):
    rare_words = ["zz" + "".join(letters) for letters in permutations("abcdefgh")]
    titles = [
        " ".join([*rare_words, "robot", "drone"]),
        *["robot drone"] * 4,
        "island pair",
        "lonely",
        None,
    ]
    data_dir = append_input_tables(
        tmp_path,
        video_snapshots=[
            make_snapshot(f"v{index}", title=title)
            for index, title in enumerate(titles)
        ],
    )

    assert collect_sorted_tuples(word_pairs(spark, data_dir)) == [
        ("drone", "robot", 5, 5, 5, 7 / 5)
    ]
    stats_by_word = {
        word: stats
        for word, *stats in collect_sorted_tuples(word_centrality(spark, data_dir))
    }
    assert stats_by_word.keys() == {*rare_words, "robot", "drone", "island", "pair"}
    assert stats_by_word["robot"][:2] == [len(rare_words) + 1, len(rare_words) + 5]
    assert stats_by_word[rare_words[-1]][:2] == [
        len(rare_words) + 1,
        len(rare_words) + 1,
    ]
    assert stats_by_word["island"] == [1, 1, pytest.approx(1 / len(stats_by_word))]
    assert sum(score for *_, score in stats_by_word.values()) == pytest.approx(1)


def test_near_duplicate_long_titles_scale_linearly(spark, tmp_path):
    shared_words = ["zz" + "".join(letters) for letters in permutations("abcdefgh")]
    snapshots = [
        make_snapshot(unique_word, title=" ".join([*shared_words, unique_word]))
        for unique_word in ("one", "two", "three")
    ]
    stats_by_word = {
        word: stats
        for word, *stats in collect_sorted_tuples(
            word_centrality(
                spark, append_input_tables(tmp_path, video_snapshots=snapshots)
            )
        )
    }
    assert stats_by_word["two"][:2] == [len(shared_words), len(shared_words)]
    assert stats_by_word[shared_words[0]][:2] == [
        len(shared_words) + 2,
        3 * len(shared_words),
    ]
    assert sum(score for *_, score in stats_by_word.values()) == pytest.approx(1)


def select_sets_greedily(sets: dict[int, set], limit: int) -> list[tuple[int, int]]:
    covered, selected = set(), []
    while len(selected) < limit:
        best = min(sets, key=lambda key: (-len(sets[key] - covered), key))
        if not (new_items := sets[best] - covered):
            break
        selected.append((best, len(new_items)))
        covered |= new_items
    return selected


def test_greedy_cover_is_exact_beyond_shortlist_size(spark, monkeypatch):
    monkeypatch.setattr(coverage, "SHORTLIST_SIZE", 8)
    rng = random.Random(5)
    sets = {owner: set(rng.sample(range(40), 6)) for owner in range(60)}
    assert coverage.greedy_set_cover(
        make_memberships_df(spark, sets), 100
    ) == select_sets_greedily(sets, 100)


def test_greedy_cover_fetches_a_bounded_number_of_overlaps(spark, monkeypatch):
    def choose_spy(shortlist, competitors, overlaps, limit):
        overlap_counts.append(len(overlaps))
        return original_choose(shortlist, competitors, overlaps, limit)

    overlap_counts = []
    original_choose = coverage._choose
    monkeypatch.setattr(coverage, "_choose", choose_spy)
    monkeypatch.setattr(coverage, "MAX_OVERLAPS", 20)
    rng = random.Random(6)
    sets = {owner: set(rng.sample(range(400), 120)) for owner in range(30)}
    assert coverage.greedy_set_cover(
        make_memberships_df(spark, sets), 5
    ) == select_sets_greedily(sets, 5)
    assert 0 < max(overlap_counts) <= 20


def test_search_plan_fits_the_budget(spark, sample_dir):
    hits_by_keyword = defaultdict(set)
    for hit in run_reference_sql("search_hits", sample_dir):
        hits_by_keyword[hit["keyword_ord"]].add((hit["report_date"], hit["video_id"]))
    plan = collect_sorted_tuples(
        quota_search_plan(spark, sample_dir, budget=2100).drop("keyword")
    )
    assert [row[1:3] for row in plan] == select_sets_greedily(hits_by_keyword, 20)
    covered_count = sum(row[2] for row in plan)
    assert plan[-1][3:] == (
        covered_count,
        covered_count / len(set().union(*hits_by_keyword.values())),
        2060,
    )


def test_search_plan_excludes_unlisted_and_redundant_searches(spark):
    keywords_df = make_df(
        spark,
        "search_keywords",
        [(1, "same", None), (2, "same", "b"), (3, "idle", "b")],
    )
    hit_rows = [(2, day(1), "a"), (1, day(1), "a"), (9, day(1), "b")]
    hits_df = make_df(
        spark, "keyword_ord BIGINT, report_date DATE, video_id STRING", hit_rows * 2
    )
    assert collect_sorted_tuples(searches.plan_searches(keywords_df, hits_df)) == [
        (1, 1, "same", 1, 1, 1.0, 103)
    ]
    assert (
        collect_sorted_tuples(searches.plan_searches(keywords_df, hits_df, budget=102))
        == []
    )


def test_many_contraction_steps_do_not_compound_the_size_estimate(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(graphs, "RESIDUE_EDGES", 0)
    components_df = graphs.connected_components(
        spark.range(100).selectExpr("id AS node", "id + 1 AS other")
    )
    assert collect_sorted_tuples(components_df) == [(node, 0) for node in range(101)]
    components_df.explain("cost")
    size_exponents = re.findall(
        r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out
    )
    assert max(int(exponent or 0) for exponent in size_exponents) < 200
