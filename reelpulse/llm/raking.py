"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling rates to the weights of several margins.

A *cell* has one level in each margin. Cell rates are iteratively rescaled, one margin at a time, until the expected
token counts match the targets of all levels. Small inputs are raked as arrays on the driver. Larger inputs stay in
a DataFrame, where each step is an aggregation by level and a join. Both implementations converge to the same rates.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators.joins import lookup_join
from reelpulse.sources.workspace import checkpoint, checkpoint_with_metrics, staged

# Maximum number of cells to rake on the driver and broadcast. Each cell takes 8 bytes per margin and 8 for its rate.
CELLS_IN_MEMORY = 500_000
MAX_ITERATIONS = 500

_TOLERANCE = 1e-9

log = logging.getLogger(__name__)


class RakingResult(NamedTuple):
    """Per-cell sampling ``rates`` and the ``gap``: the largest margin error as a fraction of the budget."""

    rates: np.ndarray
    gap: float


def calibrate(
    cells: DataFrame,
    weights: Mapping[str, DataFrame],
    budget: float,
    max_rate: float,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit sampling rates for a sample of ``budget`` times the total token count.

    ``cells`` is a materialized DataFrame with ``n_tokens`` and one integer column per margin. ``weights`` maps each
    margin to a DataFrame with that column and the ``weight`` of each level.

    Returns each cell's levels and ``rate``, along with the ``margin_gap`` of the fit.
    """
    n_cells, tokens = cells.agg(
        *exprs("count(*)", "coalesce(sum(n_tokens), 0)")
    ).first()
    rake_fn = _rake_on_driver if n_cells <= CELLS_IN_MEMORY else _rake_distributed
    return rake_fn(cells, weights, budget, tokens, max_rate, max_sweeps)


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    budget: float,
    max_rate: float,
    max_sweeps: int = MAX_ITERATIONS,
) -> RakingResult:
    """Fit cell rates for ``budget`` tokens. For each margin, ``levels`` holds each cell's index into ``weights``."""
    eligible = np.logical_and.reduce(
        [weight[level] > 0 for level, weight in zip(levels, weights)]
    )
    supply = tokens * eligible * max_rate
    budget = min(budget, supply.sum())
    targets = [
        _allocate_budget(budget, weight, np.bincount(level, supply, len(weight)))
        for level, weight in zip(levels, weights)
    ]

    def compute_expected_tokens(level: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(level, tokens * np.minimum(rates, max_rate), len(target))

    def compute_gap() -> float:
        return max(
            np.abs(compute_expected_tokens(level, target) - target).sum()
            for level, target in zip(levels, targets)
        ) / max(budget, 1)

    rates = eligible * (budget / max(tokens.sum(), 1))
    for _ in range(max_sweeps):
        for level, target in zip(levels, targets):
            expected = compute_expected_tokens(level, target)
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            rates = np.minimum(rates * factors[level], max_rate / _TOLERANCE)
        if compute_gap() <= _TOLERANCE:
            break
    return RakingResult(np.minimum(rates, max_rate), _report_gap(compute_gap()))


def _allocate_budget(
    budget: float, weights: np.ndarray, supply: np.ndarray
) -> np.ndarray:
    """Allocate the budget in proportion to the weights, capping each level at its available supply."""
    exhausted = weights <= 0
    while not exhausted.all():
        allocations = (
            weights * (budget - supply[exhausted].sum()) / weights[~exhausted].sum()
        )
        exceeds_supply = ~exhausted & (allocations > supply)
        if not exceeds_supply.any():
            return np.where(exhausted, supply, allocations)
        exhausted |= exceeds_supply
    return supply


def _rake_on_driver(
    cells: DataFrame,
    weights: Mapping[str, DataFrame],
    budget: float,
    tokens: int,
    max_rate: float,
    max_sweeps: int,
) -> DataFrame:
    cell_table = cells.toArrow().sort_by([(margin, "ascending") for margin in weights])
    weight_tables = {
        margin: levels.toArrow().sort_by(margin) for margin, levels in weights.items()
    }
    level_indices = [
        np.searchsorted(levels[margin], cell_table[margin])
        for margin, levels in weight_tables.items()
    ]
    level_weights = [levels["weight"].to_numpy() for levels in weight_tables.values()]
    rates, gap = rake(
        cell_table["n_tokens"].to_numpy(),
        level_indices,
        level_weights,
        budget * tokens,
        max_rate,
        max_sweeps,
    )
    rate_table = cell_table.select(list(weights)).append_column("rate", pa.array(rates))
    return F.broadcast(
        cells.sparkSession.createDataFrame(rate_table).withColumn(
            "margin_gap", F.lit(gap)
        )
    )


def _rake_distributed(
    cells: DataFrame,
    weights: Mapping[str, DataFrame],
    budget: float,
    tokens: int,
    max_rate: float,
    max_sweeps: int,
) -> DataFrame:
    cells = cells.withColumn("wanted", F.lit(True))
    for margin, levels in weights.items():
        cells = (
            lookup_join(cells, levels, [margin])
            .withColumn("wanted", F.expr("wanted AND weight > 0"))
            .drop("weight")
        )
    supply_sql = f"sum(n_tokens * int(wanted) * {max_rate}D) AS supply"
    cells, metrics = checkpoint_with_metrics(cells, supply_sql)
    token_budget = min(budget * tokens, metrics["supply"])

    rates = cells.withColumn(
        "rate", F.col("wanted").cast("int") * (token_budget / max(tokens, 1))
    ).drop("wanted")
    for margin, levels in weights.items():
        targets = _compute_margin_targets(
            checkpoint(
                cells.groupBy(margin).agg(F.expr(supply_sql)).join(levels, margin)
            ),
            token_budget,
        )
        rates = lookup_join(
            rates, targets.selectExpr(margin, f"goal AS {margin}_goal"), [margin]
        )
    rates = checkpoint(rates)
    for _ in range(max_sweeps):
        gap = 0.0
        for margin in weights:
            rates, margin_error = _scale_to_targets(rates, margin, max_rate)
            gap = max(gap, margin_error / max(token_budget, 1))
        if gap <= _TOLERANCE:
            break
    rates = rates.withColumn("rate", F.expr(f"least(rate, {max_rate}D)"))
    gap = max(_compute_margin_error(rates, margin) for margin in weights) / max(
        token_budget, 1
    )
    return rates.select(*weights, "rate", F.lit(_report_gap(gap)).alias("margin_gap"))


def _compute_margin_targets(levels: DataFrame, budget: float) -> DataFrame:
    """Compute each level's target like :func:`_allocate_budget`, from a DataFrame of ``weight`` and ``supply``.

    The number of tokens per unit of weight is increased until the budget is fully allocated.
    """
    tokens_per_weight = 0.0
    while True:
        uncapped_sql = f"weight > 0 AND weight * {tokens_per_weight}D <= supply"
        allocated, uncapped_weight = levels.agg(
            *exprs(
                f"sum(IF({uncapped_sql}, 0, supply))",
                f"sum(IF({uncapped_sql}, weight, 0))",
            )
        ).first()
        if (
            not uncapped_weight
            or (budget - allocated) / uncapped_weight <= tokens_per_weight
        ):
            return levels.withColumn(
                "goal",
                F.expr(f"IF({uncapped_sql}, weight * {tokens_per_weight}D, supply)"),
            )
        tokens_per_weight = (budget - allocated) / uncapped_weight


def _scale_to_targets(
    cells: DataFrame, margin: str, max_rate: float
) -> tuple[DataFrame, float]:
    """Scale rates to one margin's targets. Return the scaled cells and the margin's error in tokens before scaling."""
    expected_sql = f"n_tokens * least(rate, {max_rate}D)"
    factor_sql = (
        f"coalesce(try_divide(max({margin}_goal), sum({expected_sql})), 1) AS factor"
    )
    with staged(cells.groupBy(margin).agg(F.expr(factor_sql))) as factors:
        scaled = lookup_join(cells, factors, [margin]).selectExpr(
            *cells.drop("rate").columns,
            f"least(rate * factor, {max_rate / _TOLERANCE}D) AS rate",
            f"{expected_sql} * abs(factor - 1) AS missed",
        )
        scaled, metrics = checkpoint_with_metrics(scaled, "sum(missed) AS missed")
    return scaled.drop("missed"), metrics["missed"]


def _compute_margin_error(cells: DataFrame, margin: str) -> float:
    level_errors = cells.groupBy(margin).agg(
        F.expr(f"abs(sum(n_tokens * rate) - max({margin}_goal)) AS missed")
    )
    return level_errors.agg(F.expr("coalesce(sum(missed), 0D)")).first()[0]


def _report_gap(gap: float) -> float:
    if gap > _TOLERANCE:
        log.warning(
            "The targets cannot all be met: the worst margin is off by %.2g of the budget.",
            gap,
        )
    return float(gap)
