"""Measure the yield of each search and the overlap between search results."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators.calls import DAILY_QUOTA
from reelpulse.operators.coverage import greedy_set_cover
from reelpulse.operators.graphs import connected_components, compute_spanning_edges
from reelpulse.operators.joins import lookup_join, side_by_side
from reelpulse.operators.overlap import (
    find_candidate_pairs,
    compute_overlaps,
    with_jaccard,
    with_set_sizes,
)
from reelpulse.sources.workspace import checkpoint

# Quota cost of one search, including the lookups for its results.
QUOTA_UNITS_PER_SEARCH = 103


def compute_keyword_yield(
    keywords: DataFrame, responses: DataFrame, hits: DataFrame
) -> DataFrame:
    """Count each configured search's API calls, its hits, and the hits that it returned first or exclusively."""
    call_counts = responses.groupBy("keyword_ord").agg(
        F.expr("count(DISTINCT response_id) AS calls")
    )
    distinct_hits = hits.select("report_date", "video_id", "keyword_ord").distinct()
    hit_counts = distinct_hits.groupBy("keyword_ord").agg(
        *exprs("count(*) AS finds", "count(DISTINCT video_id) AS distinct_videos")
    )
    attributed_counts = (
        distinct_hits.groupBy("report_date", "video_id")
        .agg(*exprs("min(keyword_ord) AS keyword_ord", "count(*) AS finders"))
        .groupBy("keyword_ord")
        .agg(
            *exprs(
                "count(*) AS credited_finds", "count_if(finders = 1) AS exclusive_finds"
            )
        )
    )
    counts = side_by_side(["keyword_ord"], call_counts, hit_counts, attributed_counts)
    return (
        lookup_join(keywords, counts, ["keyword_ord"], "left")
        .selectExpr(
            "keyword_ord",
            "keyword",
            "calls",
            "finds",
            "credited_finds",
            "exclusive_finds",
            "distinct_videos",
        )
        .fillna(0)
    )


def plan_searches(
    keywords: DataFrame, hits: DataFrame, budget: int = DAILY_QUOTA
) -> DataFrame:
    """Greedily select searches within ``budget`` quota units, each adding the most hits not yet covered."""
    memberships = hits.selectExpr(
        "keyword_ord AS owner", "struct(report_date, video_id) AS item"
    )
    configured_memberships = checkpoint(
        lookup_join(
            memberships, keywords.selectExpr("keyword_ord AS owner"), ["owner"], "semi"
        ).distinct()
    )
    choices = greedy_set_cover(configured_memberships, budget // QUOTA_UNITS_PER_SEARCH)
    gains = [choice.gain for choice in choices]
    columns = {
        "position": range(1, len(choices) + 1),
        "keyword_ord": [choice.owner for choice in choices],
        "new_finds": gains,
        "covered_finds": accumulate(gains),
    }
    plan_table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return keywords.join(
        keywords.sparkSession.createDataFrame(plan_table), "keyword_ord"
    ).selectExpr(
        "int(position) AS position",
        "keyword_ord",
        "keyword",
        "new_finds",
        "covered_finds",
        f"try_divide(covered_finds, {configured_memberships.select('item').distinct().count()}) AS coverage",
        f"position * {QUOTA_UNITS_PER_SEARCH} AS units",
    )


def compute_search_overlap(hits: DataFrame) -> DataFrame:
    """Compute the overlap size and Jaccard similarity for every pair of searches that ever returned the same video."""
    return with_jaccard(compute_overlaps(_build_search_memberships(hits))).selectExpr(
        "owner AS keyword_ord_a",
        "other AS keyword_ord_b",
        "shared AS shared_videos",
        "size AS videos_a",
        "other_size AS videos_b",
        "similarity AS jaccard",
    )


def cluster_searches(hits: DataFrame, min_similarity: float = 0.1) -> DataFrame:
    """Cluster searches into connected components by the Jaccard similarity of their results.

    Not every similar pair needs an edge. If two searches are similar, each is at least as similar to the other's
    representative, as are the representatives to each other, so edges to representatives yield the same components.
    """
    memberships = _build_search_memberships(hits)
    pairs = find_candidate_pairs(memberships, 1, min_similarity)
    edges = pairs.filter(f"shared >= {min_similarity} * (size + other_size - shared)")
    components = connected_components(
        compute_spanning_edges(edges.selectExpr("owner AS node", "other"))
    )
    members = checkpoint(
        lookup_join(
            memberships,
            components.withColumnRenamed("node", "owner"),
            ["owner"],
            "left",
        ).selectExpr(
            "owner AS keyword_ord", "coalesce(component, owner) AS cluster_id", "item"
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        *exprs(
            "count(DISTINCT keyword_ord) AS cluster_size",
            "count(DISTINCT item) AS cluster_videos",
        )
    )
    return lookup_join(members.drop("item").distinct(), clusters, ["cluster_id"])


def _build_search_memberships(hits: DataFrame) -> DataFrame:
    return with_set_sizes(hits.selectExpr("keyword_ord AS owner", "video_id AS item"))
