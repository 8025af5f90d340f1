"""Greedy maximum coverage: repeatedly select the set that adds the most uncovered items."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.joins import lookup_join
from reelpulse.sources.workspace import checkpoint

# Number of highest-gain owners evaluated in each pass over the memberships.
SHORTLIST_SIZE = 128
# Maximum owner combinations collected to the driver. Sixteen owners cannot exceed this, regardless of item count.
MAX_OVERLAPS = 1 << 16


class CoverSelection(NamedTuple):
    """A selected owner and its marginal gain: the number of newly covered items."""

    owner: int
    gain: int


def greedy_set_cover(memberships: DataFrame, limit: int) -> list[CoverSelection]:
    """Greedily select up to ``limit`` owners from distinct (``owner``, ``item``) rows; ties go to the smallest owner.

    Marginal gains never increase (Minoux, 1978), so one pass can make many selections: it continues while the best
    shortlisted owner beats the initial gain of the best excluded owner. Only the shortlist's overlap counts are collected
    to the driver. If there are too many, the shortlist is halved, which adds passes but does not change the result.
    """
    selections: list[CoverSelection] = []
    shortlist_size = SHORTLIST_SIZE
    while len(selections) < limit:
        gains = (
            memberships.groupBy("owner")
            .count()
            .orderBy(F.desc("count"), "owner")
            .take(shortlist_size + 1)
        )
        if not gains:
            break
        while (
            len(overlaps := _count_overlaps(memberships, dict(gains[:shortlist_size])))
            > MAX_OVERLAPS
        ):
            shortlist_size //= 2
        new_selections = _choose(
            dict(gains[:shortlist_size]),
            dict(gains[shortlist_size:]),
            overlaps,
            limit - len(selections),
        )
        selections += new_selections
        if len(selections) < limit:
            covered = memberships.filter(
                F.col("owner").isin([selection.owner for selection in new_selections])
            ).select("item")
            memberships = checkpoint(
                lookup_join(memberships, covered, ["item"], "anti")
            )
    return selections


def _count_overlaps(memberships: DataFrame, shortlist: dict[int, int]) -> list:
    """Count items per exact combination of shortlisted owners. One row beyond ``MAX_OVERLAPS`` signals overflow."""
    grouped_by_item = memberships.filter(F.col("owner").isin(list(shortlist))).groupBy(
        "item"
    )
    overlaps = (
        grouped_by_item.agg(F.expr("sort_array(collect_list(owner)) AS owners"))
        .groupBy("owners")
        .count()
    )
    return overlaps.take(MAX_OVERLAPS + 1)


def _choose(
    shortlist: dict[int, int], rivals: dict[int, int], overlaps: list, limit: int
) -> list[CoverSelection]:
    uncovered = {tuple(owners): item_count for owners, item_count in overlaps}
    overlaps_by_owner = defaultdict(list)
    for owners in uncovered:
        for owner in owners:
            overlaps_by_owner[owner].append(owners)

    gains, selections = shortlist | rivals, []
    while len(selections) < limit:
        best_owner = min(gains, key=lambda owner: (-gains[owner], owner))
        if best_owner in rivals or not gains[best_owner]:
            break
        selections.append(CoverSelection(best_owner, gains[best_owner]))
        for owners in overlaps_by_owner[best_owner]:
            item_count = uncovered.pop(owners, 0)
            for owner in owners:
                gains[owner] -= item_count
    return selections
