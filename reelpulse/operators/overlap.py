"""Exact overlaps between sets, such as the videos of two searches or the searches of two channels.

Sets are represented as memberships: one row per ``owner`` and ``item`` in its set. Large sets are never
collected into one row, and owners are joined only on items they share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators.joins import lookup_join, union_by_name
from reelpulse.operators.ordering import top_per_group
from reelpulse.sources.workspace import checkpoint

# An item's owners are hashed into tiles of about this size, each joined in a separate task.
TILE_SIZE = 256

# Items with more owners than this are frequent; the rest are rare. All owners of a rare item are paired directly,
# which is cheaper than selecting representatives among so few.
CROWD_SIZE = 64

# An owner with at most this many frequent items is narrow and is matched on subsets of them; any other is broad.
MAX_NARROW_ITEMS = 8

# An owner with at most this many frequent items inlines them as an array, so shared items are counted during the join.
MAX_INLINE_ITEMS = 64

# Number of an owner's most frequent items that are compared when selecting representatives.
# On any further item the owner represents itself, so this bounds work per owner without changing the result.
STAND_IN_DEPTH = 1000

_PAIR_COLUMNS = ("owner", "other", "size", "other_size")
_JACCARD_SQL = "shared / (size + other_size - shared)"
# A 128-bit prefix hash of an owner's items, from the most frequent through the current one.
_PREFIX_HASH_SQL = """array(
    bit_xor(xxhash64(1, item)) OVER (PARTITION BY owner ORDER BY position),
    bit_xor(xxhash64(2, item)) OVER (PARTITION BY owner ORDER BY position))"""


def with_set_sizes(memberships: DataFrame) -> DataFrame:
    """Deduplicate memberships and add the owner's set ``size`` and the item's owner count, ``holders``."""
    deduplicated = memberships.select("owner", "item").distinct()
    set_sizes = deduplicated.groupBy("owner").agg(F.expr("count(*) AS size"))
    item_frequencies = deduplicated.groupBy("item").agg(F.expr("count(*) AS holders"))
    return checkpoint(
        lookup_join(
            lookup_join(deduplicated, set_sizes, ["owner"]), item_frequencies, ["item"]
        )
    )


def compute_overlaps(sized_memberships: DataFrame, weight: str = "1") -> DataFrame:
    """Return every pair (``owner < other``) with items in common, and the total ``shared`` weight of those items.

    Use this only when all pairs are needed: an item with n owners produces n(n-1)/2 of them.
    Pairs are aggregated map-side, so only distinct pairs are shuffled.
    """
    shared = sized_memberships.filter("holders > 1")
    return (
        _tiled_join_on_item(shared, shared)
        .filter("owner < other")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr(f"sum({weight}) AS shared"))
    )


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add the Jaccard ``similarity``: intersection size divided by union size."""
    return pairs.withColumn("similarity", F.expr(_JACCARD_SQL))


def find_candidate_pairs(
    sized_memberships: DataFrame, keep: int, min_similarity: float = 0.0
) -> DataFrame:
    """Find all candidates for each owner's ``keep`` nearest neighbors, where ``keep`` includes the owner itself.

    All owners of a rare item are paired. For a frequent item that is too costly and also unnecessary: among owners with
    the same frequent items, a smaller set is more similar, so the first ``keep`` by size and ID represent the rest.
    Narrow owners are joined to the representatives of each subset of their frequent items, which is linear work however
    those items combine. Pairs with a broad owner are joined on single items, after pruning with exact bounds.
    Pairs below ``min_similarity`` may be omitted.

    Every pair appears with its exact count, and may appear again with a lower one. Pairs counted within tiles are
    not shuffled here, so the caller can reduce them map-side to a top list or a spanning forest.
    """
    frequent = sized_memberships.filter(f"holders > {CROWD_SIZE}")
    top_items = checkpoint(
        top_per_group(frequent, ["owner"], "holders DESC, item", STAND_IN_DEPTH)
    )
    profiles = (
        top_items.filter(f"position <= {MAX_NARROW_ITEMS + 1}")
        .groupBy("owner", "size")
        .agg(
            *exprs(
                f"count(*) > {MAX_NARROW_ITEMS} AS broad",
                "sort_array(collect_list(item)) AS common",
            )
        )
    )
    shared = checkpoint(
        lookup_join(
            sized_memberships.filter("holders > 1"),
            profiles.drop("size"),
            ["owner"],
            "left",
        ).fillna(False)
    )
    narrow_pairs = _find_narrow_pairs(
        shared.filter(f"NOT broad AND holders <= {CROWD_SIZE}"),
        profiles.filter("NOT broad"),
        keep,
    )
    return with_jaccard(
        union_by_name(
            narrow_pairs, _find_broad_pairs(shared, top_items, keep, min_similarity)
        )
    )


def find_most_similar(memberships: DataFrame, limit: int) -> DataFrame:
    """Return each owner's ``limit`` nearest neighbors by Jaccard similarity, then shared item count, then lowest ID."""
    pairs = find_candidate_pairs(with_set_sizes(memberships), limit + 1)
    order_by = "similarity DESC, shared DESC, other"
    # A pair appears at most twice, so the top 2 * limit rows include the exact count of every pair that can qualify.
    deduplicated = (
        top_per_group(pairs, ["owner"], order_by, 2 * limit)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("max(shared) AS shared"))
    )
    return top_per_group(with_jaccard(deduplicated), ["owner"], order_by, limit)


def _find_narrow_pairs(rare: DataFrame, profiles: DataFrame, keep: int) -> DataFrame:
    """Find pairs of narrow owners. Their few frequent items are inlined in ``common``, so counting needs no lookup."""
    subsets = profiles.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(common)) - 1)) AS mask"
    ).selectExpr(
        "owner",
        "size",
        "common",
        "filter(common, (item, place) -> bit_get(mask, place) = 1) AS subset",
    )
    representatives = top_per_group(subsets, ["subset"], "size, owner", keep)
    overlap_size = "coalesce(array_size(array_intersect(common, other_common)), 0)"
    subset_matches = lookup_join(
        subsets, _alias_as_other(representatives, "common", keys=["subset"]), ["subset"]
    )
    matches = union_by_name(
        subset_matches.filter(f"size(subset) = {overlap_size}").selectExpr(
            *_PAIR_COLUMNS, "size(subset) AS crowded", "0 AS rare"
        ),
        _tiled_join_on_item(rare, rare, "common").selectExpr(
            *_PAIR_COLUMNS, f"{overlap_size} AS crowded", "1 AS rare"
        ),
    )
    return (
        matches.filter("owner != other")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("max(crowded) + sum(rare) AS shared"))
    )


def _find_broad_pairs(
    shared: DataFrame, top_items: DataFrame, keep: int, min_similarity: float
) -> DataFrame:
    """Find pairs with a broad owner. Rare items are matched first to set each owner's similarity threshold, ``bar``.

    Two owners with no rare item in common are matched on their least frequent shared item, and can share only that and
    more frequent ones. An owner can therefore skip an item whose ``position`` in its frequency order is too early to reach
    the threshold, and owners of an item that agree on every more frequent item can represent one another.
    """
    either_broad = "owner != other AND (broad OR other_broad)"
    rare = shared.filter(f"holders <= {CROWD_SIZE}")
    rare_matches = _tiled_join_on_item(rare, rare, "broad").filter(either_broad)
    rare_pairs = checkpoint(
        rare_matches.groupBy(*_PAIR_COLUMNS).agg(F.expr("count(*) AS shared"))
    )
    thresholds = top_per_group(
        with_jaccard(rare_pairs), ["owner"], "similarity DESC", keep
    ).filter(f"position = {keep - 1}")

    prefix_hashes = top_items.withColumn("kind", F.expr(_PREFIX_HASH_SQL))
    smallest_per_prefix = top_per_group(
        prefix_hashes, ["item", "kind"], "size, owner", keep
    )
    representatives = smallest_per_prefix.selectExpr("owner", "item", "true AS stands")
    frequent = shared.filter(f"holders > {CROWD_SIZE}").drop("common")
    inline_items = (
        top_items.groupBy("owner")
        .agg(F.expr("sort_array(collect_list(struct(position, item))).item AS common"))
        .filter(f"size(common) <= {min(MAX_INLINE_ITEMS, STAND_IN_DEPTH - 1)}")
    )
    enriched = checkpoint(
        frequent.join(
            top_items.select("owner", "item", "position"), ["owner", "item"], "left"
        )
        .join(representatives, ["owner", "item"], "left")
        .selectExpr(
            *frequent.columns,
            "coalesce(position, size) AS reach",
            "stands OR position IS NULL AS stands",
        )
        .transform(lookup_join, inline_items, ["owner"], "left")
    )
    probes = (
        lookup_join(
            enriched, thresholds.select("owner", "similarity"), ["owner"], "left"
        )
        .withColumn("bar", F.expr(f"greatest(similarity, {min_similarity}D)"))
        .filter("reach / size >= bar")
    )
    candidates = enriched.filter("stands")
    max_overlap = "least(reach, other_reach)"

    def join_where_either(condition: str, prefilter: str, *columns: str) -> DataFrame:
        """Return pairs where both owners satisfy ``prefilter`` and at least one satisfies ``condition``."""
        left = probes.filter(prefilter)
        right = candidates.filter(prefilter)
        return union_by_name(
            _tiled_join_on_item(left.filter(condition), right, "reach", *columns),
            _tiled_join_on_item(
                left.filter(f"NOT ({condition})"),
                right.filter(condition),
                "reach",
                *columns,
            ),
        ).filter(
            f"owner != other AND {max_overlap} / (size + other_size - {max_overlap}) >= bar"
        )

    inline_pairs = (
        join_where_either("broad", "common IS NOT NULL", "common")
        .selectExpr(
            *_PAIR_COLUMNS,
            "item",
            "bar",
            "explode(array(array_intersect(common, other_common))) AS both",
        )
        .withColumn("shared", F.expr("bigint(size(both))"))
        .filter(f"element_at(both, -1) = item AND {_JACCARD_SQL} >= bar")
    )
    lookup_pairs = union_by_name(
        rare_pairs, join_where_either("common IS NULL", "true").select(*_PAIR_COLUMNS)
    )
    partial_counts = lookup_pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.expr("coalesce(max(shared), 0) AS shared")
    )
    return union_by_name(
        _add_shared_item_counts(partial_counts, frequent),
        inline_pairs.select(*_PAIR_COLUMNS, "shared"),
    )


def _add_shared_item_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Increment ``shared`` by each pair's overlap in ``memberships``, looking up the smaller set's items in the larger."""
    oriented_pairs = pairs.selectExpr(
        "*",
        "IF(size <= other_size, owner, other) AS smaller",
        "IF(size <= other_size, other, owner) AS larger",
    )
    smaller_items = lookup_join(
        oriented_pairs,
        memberships.selectExpr("owner AS smaller", "item"),
        ["smaller"],
        "left",
    )
    larger_items = memberships.selectExpr("owner AS larger", "item", "true AS held")
    joined = lookup_join(smaller_items, larger_items, ["larger", "item"], "left")
    return joined.groupBy(*_PAIR_COLUMNS).agg(
        F.expr("max(shared) + count(held) AS shared")
    )


def _alias_as_other(df: DataFrame, *columns: str, keys: list[str]) -> DataFrame:
    return df.selectExpr(
        *keys,
        "owner AS other",
        *(f"{name} AS other_{name}" for name in ("size", *columns)),
    )


def _tiled_join_on_item(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
    """Join memberships on ``item``, salted by tile so that a frequent item's output is spread across tasks."""
    num_tiles = f"ceil(holders / {TILE_SIZE})"
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = left.withColumn(
        "tile", F.expr(f"pmod(xxhash64(owner), {num_tiles})")
    ).repartition(num_partitions, "item", "tile")
    replicated = _alias_as_other(
        right, *columns, keys=["item", f"explode(sequence(0, {num_tiles} - 1)) AS tile"]
    )
    return salted.join(replicated, ["item", "tile"])
