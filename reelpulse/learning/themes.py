"""Cluster titles into themes using spherical k-means on their word sets.

Centroids are stored in a DataFrame with one row per word and joined to the titles, so the vocabulary
can be any size without feature hashing or truncation. Seeds are selected by a hash of their words for
reproducibility, and each seed is pinned to its cluster so that no cluster ends up empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.text import extract_word_set
from reelpulse.operators.joins import lookup_join, side_by_side
from reelpulse.operators.ordering import top_per_group
from reelpulse.operators.trends import collect_ordered_list
from reelpulse.operators.words import build_word_sets
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources.workspace import checkpoint, checkpoint_with_metrics

NUM_THEMES = 7
WORDS_PER_THEME = 5
# Training stops when an iteration improves total cluster cohesion by less than this fraction.
MIN_GAIN = 0.03


def assign_themes(word_sets_df: DataFrame, num_themes: int = NUM_THEMES) -> DataFrame:
    """Add a 1-based ``theme_id`` to each row from :func:`reelpulse.operators.words.build_word_sets`."""
    seed_ids = [
        row["set_id"]
        for row in word_sets_df.orderBy(F.xxhash64("words"), "set_id")
        .select("set_id")
        .take(num_themes)
    ]
    seeded_df = word_sets_df.withColumn(
        "seed",
        F.array_position(F.lit(seed_ids).cast("array<string>"), F.col("set_id")).cast(
            "int"
        ),
    )
    if len(seed_ids) < num_themes:
        return seeded_df.withColumnRenamed("seed", "theme_id")

    assignments_df = seeded_df.filter("seed > 0").withColumn("theme_id", F.col("seed"))
    prev_cohesion = 0.0
    while True:
        centroids_df, norms = _compute_centroids(assignments_df, num_themes)
        assignments_df = _assign_nearest_centroid(seeded_df, centroids_df, norms)
        if sum(norms) <= prev_cohesion * (1 + MIN_GAIN):
            return assignments_df.drop("seed")
        prev_cohesion = sum(norms)


def cluster_titles(
    videos_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    num_themes: int = NUM_THEMES,
) -> DataFrame:
    """Return each video's theme, with its size and most frequent words. Videos with no title words are dropped."""
    titles_df = checkpoint(videos_df.select("video_id", "title"))
    assignments_df = checkpoint(
        assign_themes(checkpoint(build_word_sets(titles_df, settings)), num_themes)
    )
    theme_sizes_df = assignments_df.groupBy("theme_id").agg(
        F.expr("sum(videos) AS theme_size")
    )
    exploded_df = assignments_df.withColumn("word", F.explode("words"))
    word_counts_df = exploded_df.groupBy("theme_id", "word").agg(
        F.expr("sum(videos) AS videos")
    )
    top_words_df = top_per_group(
        word_counts_df, ["theme_id"], "videos DESC, word", WORDS_PER_THEME
    )
    summaries_df = side_by_side(
        ["theme_id"],
        theme_sizes_df,
        collect_ordered_list(top_words_df, ["theme_id"], "commonest"),
    )
    tokenized_df = titles_df.select(
        "video_id", extract_word_set("title", settings.stop_words).alias("words")
    )
    # The summaries have only one row per theme, so they are safe to broadcast.
    return (
        lookup_join(tokenized_df, assignments_df.select("words", "theme_id"), ["words"])
        .join(F.broadcast(summaries_df), "theme_id")
        .selectExpr(
            "video_id", "theme_id", "theme_size", "commonest.word AS theme_words"
        )
    )


def _compute_centroids(
    assignments_df: DataFrame, num_themes: int
) -> tuple[DataFrame, list[float]]:
    """Return each theme's sum of unit-length title vectors (one column per theme) and the L2 norms of those sums."""
    theme_ids = range(1, num_themes + 1)
    weights_df = assignments_df.selectExpr(
        "theme_id", "explode(words) AS word", "videos / sqrt(size(words)) AS weight"
    )
    sums_df = weights_df.groupBy("word").agg(
        *exprs(*(f"sum(IF(theme_id = {n}, weight, 0)) AS theme_{n}" for n in theme_ids))
    )
    centroids_df, norms = checkpoint_with_metrics(
        sums_df, *(f"sqrt(sum(theme_{n} * theme_{n})) AS theme_{n}" for n in theme_ids)
    )
    return centroids_df, [norms[f"theme_{n}"] for n in theme_ids]


def _assign_nearest_centroid(
    seeded_df: DataFrame, centroids_df: DataFrame, norms: list[float]
) -> DataFrame:
    """Assign each non-seed word set by highest cosine similarity, or by hash if it shares no word with any centroid."""
    cosines_sql = ", ".join(
        f"float(sum(theme_{n}) / {norm}D)" for n, norm in enumerate(norms, 1)
    )
    similarities_df = (
        lookup_join(
            seeded_df.selectExpr("set_id", "explode(words) AS word"),
            centroids_df,
            ["word"],
        )
        .groupBy("set_id")
        .agg(F.expr(f"array({cosines_sql}) AS cosines"))
    )
    theme_id_sql = f"""CASE WHEN seed > 0 THEN seed
                     WHEN cosines IS NULL THEN pmod(xxhash64(words), {len(norms)}) + 1
                     ELSE array_position(cosines, array_max(cosines)) END"""
    return seeded_df.join(similarities_df, "set_id", "left").selectExpr(
        *seeded_df.columns, f"int({theme_id_sql}) AS theme_id"
    )
