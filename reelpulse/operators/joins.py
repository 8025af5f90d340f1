"""Join and union helpers that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.settings import DAY_KEYS

# Bucketing column for groups. It is never null, and a bucketed join requires plain (not null-safe) equality.
BUCKET_KEY = "bucket_key"


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    Spark broadcasts the table if its measured size is small enough, and otherwise splits the skewed
    partitions of ``rows`` across tasks. That optimization requires both sides to come directly from a
    shuffle, which is not the case when the table was just grouped by the same keys. Null-safe keys
    are rehashed on both sides, so it always applies. They also avoid inferred not-null filters
    upstream, which would prevent exchange reuse between two branches of a plan.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    predicates = (
        f"{key} {'=' if key == BUCKET_KEY else '<=>'} {alias}"
        for key, alias in key_aliases.items()
    )
    condition = F.expr(" AND ".join(predicates))
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_bounded(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a broadcast hint to a table with few rows per group if it is grouped by day alone, which bounds its size."""
    return F.broadcast(table) if tuple(by) == DAY_KEYS else table


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def side_by_side(by: Sequence[str], *parts: DataFrame) -> DataFrame:
    """Full outer join any number of tables in a single shuffle. Each must have at most one row per group."""
    unioned = union_by_name(*parts)
    aggregations = [
        f"any_value({name}, true) AS {name}"
        for name in unioned.columns
        if name not in by
    ]
    return unioned.groupBy(*by).agg(*exprs(*aggregations))
