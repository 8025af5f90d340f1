"""Title word analysis: rising keywords, engagement lift, co-occurrence and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.text import extract_word_set
from reelpulse.operators.joins import (
    broadcast_if_bounded,
    lookup_join,
    side_by_side,
    union_by_name,
)
from reelpulse.operators.linear import solve_conjugate_gradient
from reelpulse.operators.ordering import compute_median, top_per_group
from reelpulse.operators.overlap import compute_overlaps
from reelpulse.operators.recommendations import MIN_BASE_RATE
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings
from reelpulse.sources.workspace import checkpoint, checkpoint_with_metrics


def build_word_sets(
    videos: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per distinct non-empty set of title ``words``, with its ``videos`` count and a ``set_id``.

    Deduplicating here keeps downstream cost independent of how often a title is repeated.
    """
    grouped = videos.withColumn(
        "words", extract_word_set("title", settings.stop_words)
    ).groupBy("words")
    return grouped.agg(
        *exprs("min(video_id) AS set_id", "count_if(size(words) > 0) AS videos")
    ).filter("videos > 0")


def rising_keywords(
    videos: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    recent_days: int = 7,
    min_videos: int = 2,
) -> DataFrame:
    """Return each day's top words by share of recent uploads relative to older ones, excluding undated videos."""
    dated_videos = videos.filter(
        f"days_since_published > 0 AND days_since_published <= {settings.trend_days}"
    )
    recent_count, older_count = (
        f"count_if(days_since_published {op} {recent_days})" for op in ("<=", ">")
    )
    daily_totals = dated_videos.groupBy(*DAY_KEYS).agg(
        *exprs(f"{recent_count} AS all_recent", f"{older_count} AS all_older")
    )
    word_counts = (
        dated_videos.withColumn(
            "word", F.explode(extract_word_set("title", settings.stop_words))
        )
        .groupBy(*DAY_KEYS, "word")
        .agg(
            *exprs(f"{recent_count} AS recent_videos", f"{older_count} AS older_videos")
        )
        .filter(f"recent_videos >= {min_videos}")
    )
    # 26 decimal places distinguish any two of these ratios; doubles cannot once counts reach the tens of millions.
    ratio = "CAST(recent_videos AS DECIMAL(25, 13)) / CAST(older_videos + 1 AS DECIMAL(12, 0))"
    top_words = top_per_group(
        word_counts,
        DAY_KEYS,
        f"{ratio} DESC, recent_videos DESC, word",
        settings.top_keywords,
    )
    return lookup_join(
        top_words, broadcast_if_bounded(daily_totals, DAY_KEYS), DAY_KEYS
    ).selectExpr(
        "report_date",
        "position",
        "word",
        "recent_videos",
        "older_videos",
        "(recent_videos / all_recent) / ((older_videos + 1) / (all_older + 1)) AS lift",
    )


def compute_engagement_lift(
    videos: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_videos: int = 5
) -> DataFrame:
    """Compare the mean engagement of videos with and without each title word."""
    eligible_videos = videos.filter(f"view_count >= {settings.view_floor}").select(
        extract_word_set("title", settings.stop_words).alias("words"),
        *exprs("view_count", "rint(engagement_rate * 100) AS hundredths"),
    )
    eligible_videos, totals = checkpoint_with_metrics(
        eligible_videos,
        "count(*) AS videos",
        "coalesce(sum(hundredths), 0) AS hundredths",
    )
    mentions = eligible_videos.withColumn("word", F.explode("words"))
    word_totals = mentions.groupBy("word").agg(
        *exprs("count(*) AS video_count", "sum(hundredths) AS hundredths")
    )
    other_mean = f"try_divide({totals['hundredths']}D - hundredths, {totals['videos']} - video_count) / 100"
    return (
        side_by_side(
            ["word"],
            word_totals,
            compute_median(mentions, ["word"], "view_count", "median_views"),
        )
        .filter(f"video_count >= {min_videos}")
        .selectExpr(
            "*",
            "hundredths / video_count / 100 AS word_mean",
            f"{other_mean} AS other_mean",
        )
        .selectExpr(
            "word",
            "video_count",
            "word_mean",
            "other_mean",
            f"IF(other_mean IS NULL, NULL, word_mean / greatest(other_mean, {MIN_BASE_RATE}D)) AS lift",
            "median_views",
        )
    )


def find_word_pairs(
    videos: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_videos: int = 5
) -> DataFrame:
    """Return word pairs that co-occur in at least ``min_videos`` titles, with their lift.

    Words in fewer titles cannot reach the threshold, so they are pruned before pairs are generated.
    """
    word_sets, totals = checkpoint_with_metrics(
        build_word_sets(videos, settings), "coalesce(sum(videos), 0) AS videos"
    )
    mentions = _build_word_memberships(word_sets)
    frequent_words = (
        mentions.groupBy("owner")
        .agg(F.expr("sum(videos) AS size"))
        .filter(f"size >= {min_videos}")
    )
    return (
        compute_overlaps(
            lookup_join(mentions, frequent_words, ["owner"]), weight="videos"
        )
        .filter(f"shared >= {min_videos}")
        .selectExpr(
            "owner AS word_a",
            "other AS word_b",
            "shared AS pair_videos",
            "size AS videos_a",
            "other_size AS videos_b",
            f"double(shared) * {totals['videos']} / (double(size) * other_size) AS lift",
        )
    )


def compute_word_centrality(
    videos: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute each word's PageRank in the co-occurrence graph, weighted by the number of shared titles.

    Because the weights are symmetric, score divided by strength (weighted degree) satisfies a positive definite
    system, which is solved on the word mentions without materializing edges. Its inverse is non-negative, so once
    every residual is within ``tolerance`` relative to the teleport term, every score is within the same relative
    tolerance of the fixed point.
    """
    mentions = _build_word_memberships(
        checkpoint(build_word_sets(videos, settings))
    ).filter("holders > 1")
    word_stats, totals = checkpoint_with_metrics(
        mentions.groupBy(F.expr("owner AS node")).agg(
            *exprs(
                "count(*) AS items",
                "sum(videos) AS videos",
                "sum(videos * (holders - 1)) AS strength",
                "array(bit_xor(xxhash64(1, item)), bit_xor(xxhash64(2, item))) AS titles",
            )
        ),
        "greatest(count(*), 1) AS words",
    )
    teleport = (1 - damping) / totals["words"]
    scores = solve_conjugate_gradient(
        mentions.selectExpr("owner AS node", "item", f"-{damping}D * videos AS weight"),
        word_stats.selectExpr(
            "node",
            "items",
            f"strength + {damping}D * videos AS diagonal",
            "strength AS scale",
            f"{teleport}D AS target",
            f"{teleport * tolerance}D AS slack",
        ),
    )
    return lookup_join(
        word_stats.join(scores, "node"),
        _count_neighbours(mentions, word_stats),
        ["titles"],
    ).selectExpr(
        "node AS word", "neighbours", "strength", "solution * strength AS score"
    )


def _count_neighbours(mentions: DataFrame, word_stats: DataFrame) -> DataFrame:
    """Count ``neighbours`` per ``titles`` value, a 128-bit fingerprint of the titles containing a word.

    Words with the same fingerprint have the same neighbours and are grouped before pairing, which keeps the cost
    of long, near-duplicate titles linear in their length.
    """
    group_sizes = word_stats.groupBy("titles").agg(F.expr("count(*) AS size"))
    word_groups = lookup_join(
        word_stats.selectExpr("node AS owner", "titles"), group_sizes, ["titles"]
    )
    memberships = (
        lookup_join(mentions, word_groups, ["owner"])
        .selectExpr("titles AS owner", "item", "holders", "size")
        .distinct()
    )
    cross_group_counts = compute_overlaps(checkpoint(memberships)).selectExpr(
        "stack(2, owner, other_size, other, size) AS (titles, neighbours)"
    )
    partial_counts = union_by_name(
        cross_group_counts, group_sizes.selectExpr("titles", "size - 1 AS neighbours")
    )
    return partial_counts.groupBy("titles").agg(F.expr("sum(neighbours) AS neighbours"))


def _build_word_memberships(word_sets: DataFrame) -> DataFrame:
    """Explode word sets into one row per word (``owner``) and set (``item``)."""
    return word_sets.selectExpr(
        "explode(words) AS owner", "set_id AS item", "size(words) AS holders", "videos"
    )
