"""Solver for large linear systems whose unknowns are coupled by shared items, such as words sharing a title.

The solver is matrix-free. A matrix-vector product sums the unknowns of each item and scatters the sum back to them, so
an iteration is linear in the number of memberships, however many pairs they imply. The unknowns stay in a DataFrame,
each iteration is checkpointed to the shared directory, and only a few aggregates are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators.joins import lookup_join, union_by_name
from reelpulse.sources.workspace import cached, checkpoint, checkpoint_with_metrics

# Target number of memberships per node shard. Sharding spreads a high-degree node across tasks.
SHARD_SIZE = 100_000


def solve_conjugate_gradient(memberships: DataFrame, unknowns: DataFrame) -> DataFrame:
    """Solve a positive definite system by conjugate gradients, returning each ``node`` with its ``solution``.

    ``memberships`` has one row per ``node`` and ``item``, with the item's ``weight``; an item's nodes must fit in one
    row. Each node's equation is ``diagonal * value + sum(weight * item_total) = target``, summed over its items, where
    ``item_total`` is the sum of an item's node values. ``unknowns`` provides ``diagonal``, ``target``, the node's number
    of ``items``, its positive preconditioner ``scale``, and its absolute residual tolerance ``slack``.
    """
    state = checkpoint(
        unknowns.selectExpr(
            "node",
            f"ceil(items / {SHARD_SIZE}) AS shards",
            *(f"double({name}) AS {name}" for name in ("diagonal", "scale", "slack")),
            "0D AS solution",
            "double(target) AS residual",
            "double(target) / scale AS direction",
        )
    )
    num_partitions = int(unknowns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded_memberships = (
        lookup_join(memberships, state.select("node", "shards"), ["node"])
        .selectExpr("node", "pmod(xxhash64(item), shards) AS shard", "item", "weight")
        .repartition(num_partitions, "node", "shard")
    )
    with cached(sharded_memberships):
        while True:
            state, sums = checkpoint_with_metrics(
                _with_matrix_vector_product(state, sharded_memberships),
                "count_if(abs(residual) > slack) AS unsettled",
                "sum(residual * residual / scale) AS norm",
                "sum(residual * image / scale) AS mixed",
                "sum(image * image / scale) AS image_norm",
                "sum(direction * image) AS curvature",
            )
            if not sums["unsettled"]:
                return state.select("node", "solution")
            state = _apply_gradient_step(state, sums)


def _with_matrix_vector_product(state: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``image``, the product of the system matrix and the search direction."""
    shard_directions = state.selectExpr(
        "node", "explode(sequence(0, shards - 1)) AS shard", "direction"
    )
    item_contributions = (
        memberships.join(shard_directions.hint("shuffle_hash"), ["node", "shard"])
        .groupBy("item")
        .agg(*exprs("collect_list(node) AS nodes", "sum(weight * direction) AS image"))
        .selectExpr("explode(nodes) AS node", "image")
    )
    terms = union_by_name(
        state.withColumn("image", F.expr("diagonal * direction")), item_contributions
    )
    return terms.groupBy("node").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in terms.columns if name != "node"))
    )


def _apply_gradient_step(state: DataFrame, sums: dict) -> DataFrame:
    alpha = sums["norm"] / sums["curvature"]
    beta = (
        sums["norm"] - 2 * alpha * sums["mixed"] + alpha**2 * sums["image_norm"]
    ) / sums["norm"]
    return state.selectExpr(
        "* EXCEPT (solution, residual, direction, image)",
        f"solution + {alpha}D * direction AS solution",
        f"residual - {alpha}D * image AS residual",
        f"(residual - {alpha}D * image) / scale + {beta}D * direction AS direction",
    )
