"""Resample a corpus to target mixture weights using iterative proportional fitting (raking).

Documents are grouped into *strata*, one per combination of source, language and topic. The sampling rates of the
strata are adjusted until the expected token counts match the targets for all sources, languages and topics
simultaneously, regardless of their cardinality. Each document is then sampled at its stratum's rate.

Token counts are partially aggregated before the shuffle, so a dominant source causes no skew. The documents themselves
are shuffled only if the strata table is too large to broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.frames import join_lookup, deterministic_uniform, temp_column_name
from reelpulse.llm.raking import MAX_ITERATIONS, calibrate
from reelpulse.llm.topics import ClusteringConfig, fit_topics, with_topics
from reelpulse.sources.workspace import checkpoint

MARGIN_COLUMNS = ("source", "lang", "topic")


@dataclass(frozen=True)
class TargetWeights:
    """Relative weights for a column's values, keyed by string or None. Unlisted values share the weight ``rest``."""

    weights: Mapping[str | None, float]
    rest: float = 0.0

    def level(self, value: Column) -> Column:
        """Return the 1-based index of the value in ``weights``, or 0 if it is not listed."""
        keys = F.array(
            *(F.array(F.lit(key).cast("string")) for key in self.weights)
        ).cast("array<array<string>>")
        return F.array_position(keys, F.array(value))

    def weight(self, level: Column, token_count: Column) -> Column:
        """Return the configured weight of a level, ignoring its token count."""
        return F.lit([float(weight) for weight in (self.rest, *self.weights.values())])[
            level
        ]


@dataclass(frozen=True)
class TemperatureWeights:
    """Temperature sampling: weight each value by its token count raised to ``exponent`` to downweight dominant ones."""

    exponent: float = 0.7

    def level(self, value: Column) -> Column:
        """Return a 64-bit hash of the value, so that stratum keys have a fixed width."""
        return F.xxhash64(value)

    def weight(self, level: Column, token_count: Column) -> Column:
        """Return the level's token count raised to ``exponent``."""
        return F.pow(token_count, self.exponent)


def with_mixing_features(documents: DataFrame, topics: int = 8) -> DataFrame:
    """Add or replace the ``n_tokens`` and ``topic`` columns required for mixing, when no better ones are available.

    ``n_tokens`` is the word count of the full ``text``. Each language is split into ``topics`` clusters, numbered by
    descending size; see :mod:`reelpulse.llm.topics`. The topic is null if the text has no word of at least four bytes.
    """
    return with_topics(documents, fit_topics(documents, ClusteringConfig(topics)))


def compute_sampling_plan(
    documents: DataFrame,
    targets: Mapping[str, TargetWeights | TemperatureWeights] | None = None,
    budget: float = 0.5,
    max_rate: float = 1.0,
    seed: int = 0,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each row's calibrated ``rate`` and sampled ``copies``, targeting ``budget`` times the corpus token count.

    ``targets`` maps columns to their weights and defaults to :class:`TemperatureWeights` for source, language and
    topic. Sampling rates are capped at ``max_rate``; rates above 1 repeat documents. A value with too few tokens to
    reach its target contributes as many as it can, and the shortfall is redistributed proportionally. Conflicting
    targets produce a warning and the approximation reached within ``max_sweeps`` iterations. ``margin_gap`` is the
    largest remaining error of any margin, as a fraction of the budget, and is the same in every row.

    Null is treated as a regular category, and a null or negative ``n_tokens`` counts as 0. The random draw depends only
    on ``doc_id`` and the seed, so it is consistent across duplicate rows and task retries. Empty input yields empty
    output. Existing columns with the output names are replaced; all others are preserved.
    """
    targets = targets or dict.fromkeys(MARGIN_COLUMNS, TemperatureWeights())
    levels = {
        f"level_{index}": target.level(F.col(column).cast("string"))
        for index, (column, target) in enumerate(targets.items())
    }
    levels_df = documents.select(
        *(level.alias(margin) for margin, level in levels.items()), "n_tokens"
    )
    strata = checkpoint(
        levels_df.groupBy(*levels).agg(
            F.expr("sum(greatest(bigint(n_tokens), 0)) AS n_tokens")
        )
    )
    weights = {
        margin: strata.groupBy(margin).agg(
            target.weight(F.col(margin), F.sum("n_tokens")).alias("weight")
        )
        for margin, target in zip(levels, targets.values())
    }
    rates_df = join_lookup(
        documents, calibrate(strata, weights, budget, max_rate, max_sweeps), **levels
    )
    return rates_df.withColumn(
        "copies", F.ceil(F.col("rate") - deterministic_uniform(seed, "doc_id"))
    )


def resample_documents(documents: DataFrame, **options) -> DataFrame:
    """Return one row per copy sampled by :func:`compute_sampling_plan`, with ``rate`` and ``margin_gap`` added."""
    copy_col = temp_column_name()
    exploded_copies = F.explode(F.expr("array_repeat(0, int(copies))")).alias(copy_col)
    return (
        compute_sampling_plan(documents, **options)
        .select("*", exploded_copies)
        .drop(copy_col, "copies")
    )
