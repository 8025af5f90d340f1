"""Top-N lists, ranks, running totals and exact quantiles that never sort a whole group in one task.

A window partitioned by day would send all of a day's rows to one task. Instead, values are binned into narrow
bands. Only the band totals, at most a few thousand per group, are accumulated in one partition. Within
a band, rows are aggregated per distinct value before sorting, so a skewed value becomes a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators.joins import broadcast_if_bounded, lookup_join, union_by_name

_HASH_BANDS = 4096


def band_sql(value: str) -> str:
    """Return SQL for a value's log-scale band. Bands grow by 1/64 each, so 2,800 cover all positive BIGINT values."""
    return f"coalesce(floor(signum({value}) * log1p(abs(double({value}))) * 64), 0)"


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows by the SQL ``order_by`` clause, with a one-based ``position``.

    For limits up to 1,000, Spark applies the limit to each input partition before the shuffle, so
    group size does not matter.
    """
    position = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order_by})"
    )
    return df.withColumn("position", position).filter(f"position <= {limit}")


def first_per_group(df: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Return each group's first row by the SQL ``order_by`` clause."""
    return top_per_group(df, by, order_by, 1).drop("position")


def filter_top_values(
    df: DataFrame, by: Sequence[str], column: str, limit: int
) -> DataFrame:
    """Keep rows whose ``column`` is among their group's ``limit`` largest distinct values.

    No other row can appear in a top list of that length. Duplicates do not affect the cutoff, so
    filtering first avoids shuffling the whole table just to deduplicate it.
    """
    top_values = top_per_group(
        df.select(*by, column).distinct(), by, f"{column} DESC", limit
    )
    cutoffs = top_values.groupBy(*by).agg(F.expr(f"min({column}) AS cut"))
    return (
        lookup_join(df, broadcast_if_bounded(cutoffs, by), by)
        .filter(f"{column} >= cut")
        .drop("cut")
    )


def with_running_total(
    amounts: DataFrame,
    by: Sequence[str],
    band: str = band_sql("value"),
    direction: str = "ASC",
) -> DataFrame:
    """Add ``running``, the group's cumulative sum of ``amount`` up to and including the current ``value``.

    ``amounts`` has one row per group and value. Rows are ordered by the SQL expression ``band`` first, so
    it must be non-decreasing in ``value`` unless the order is irrelevant. Each band is summed independently,
    starting from an extra offset row that holds the total of the preceding bands.
    """
    banded = amounts.withColumn("band", F.expr(band))
    band_window = f"PARTITION BY {', '.join(by)}, band ORDER BY band_start NULLS LAST, value {direction}"
    running_total = F.expr(
        f"sum(coalesce(band_start, amount)) OVER ({band_window} ROWS UNBOUNDED PRECEDING)"
    )
    totals = union_by_name(
        banded, _compute_band_offsets(banded, by, direction)
    ).withColumn("running", running_total)
    return totals.filter("band_start IS NULL").selectExpr(*amounts.columns, "running")


def with_row_numbers(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Assign each group's distinct ``key`` values a consecutive ``number`` from 1, in a deterministic but arbitrary order."""
    keyed = df.selectExpr(*by, f"{key} AS value", "1 AS amount")
    numbered = with_running_total(
        keyed, by, band=f"pmod(xxhash64(value), {_HASH_BANDS})"
    )
    return numbered.selectExpr(*by, f"value AS {key}", "running AS number")


def build_rank_table(
    df: DataFrame, by: Sequence[str], column: str, output_col: str, weight: str = "1"
) -> DataFrame:
    """Rank each group's distinct values of ``column`` as ``output_col``: 1 plus the number of rows with a greater value."""
    counts = (
        _select_weighted_values(df, by, column, weight)
        .groupBy(*by, "value")
        .agg(F.expr("sum(amount) AS amount"))
    )
    totals = with_running_total(counts, by, direction="DESC")
    return totals.selectExpr(
        *by,
        f"value AS {column}",
        f"IF(value IS NULL, NULL, running - amount + 1) AS {output_col}",
    )


def with_ranks(
    df: DataFrame, by: Sequence[str], weight: str = "1", **rank_columns: str
) -> DataFrame:
    """Add descending ranks, given as ``output_col="column"``. Ties share a rank and leave a gap; nulls are unranked.

    Each row counts as ``weight`` identical rows. Each rank adds a join, so keep ``df`` narrow, and pass
    the lowest-cardinality column last: by then Spark knows the size of its rank table and can broadcast it.
    """
    ranked = df
    for output_col, column in rank_columns.items():
        # Null values need no match, so salt them to avoid skew.
        salted = ranked.withColumn(
            "salt", F.when(F.isnull(column), F.hash(*df.columns)).otherwise(0)
        )
        rank_table = build_rank_table(df, by, column, output_col, weight).withColumn(
            "salt", F.isnull(output_col).cast("int")
        )
        ranked = lookup_join(salted, rank_table, [*by, column, "salt"], "left").drop(
            "salt"
        )
    return ranked


def quantile(
    df: DataFrame, by: Sequence[str], column: str, fraction: float, weight: str = "1"
) -> DataFrame:
    """Compute each group's exact quantile of ``column`` with linear interpolation, ignoring nulls.

    Each row counts as ``weight`` identical rows. The result has ``quantile``, its bounding values
    ``lower`` and ``upper``, the ``total`` row count and the count ``above`` it. The first pass counts
    rows per band, and the second examines only the one or two bands that contain the bounds.
    """
    partition_by = ", ".join(by)
    banded = _select_weighted_values(df, by, column, weight).withColumn(
        "band", F.expr(band_sql("value"))
    )
    target_bands = (
        _compute_band_offsets(banded, by, "ASC")
        .withColumn(
            "total", F.expr(f"sum(band_amount) OVER (PARTITION BY {partition_by})")
        )
        .withColumn("place", F.expr(f"{fraction} * (total - 1)"))
        .filter("band_start <= ceil(place) AND band_start + band_amount > floor(place)")
    )
    window = f"(PARTITION BY {partition_by} ORDER BY band_start, value ROWS UNBOUNDED PRECEDING)"
    bounds = (
        lookup_join(banded, broadcast_if_bounded(target_bands, by), [*by, "band"])
        .groupBy(*by, "total", "place", "band_start", "value")
        .agg(F.expr("sum(amount) AS amount"))
        .withColumn(
            "running",
            F.expr(f"min(band_start) OVER {window} + sum(amount) OVER {window}"),
        )
        .groupBy(*by, "total", "place")
        .agg(
            *exprs(
                "min(value) FILTER (WHERE running > floor(place)) AS lower",
                "min(value) FILTER (WHERE running > ceil(place)) AS upper",
                "max(total - running) FILTER (WHERE running > floor(place)) AS above",
            )
        )
    )
    interpolated = F.expr("lower + (double(upper) - lower) * (place - floor(place))")
    return bounds.withColumn("quantile", interpolated).drop("place")


def compute_median(
    df: DataFrame, by: Sequence[str], column: str, output_col: str, weight: str = "1"
) -> DataFrame:
    """Compute each group's exact median as the double ``output_col``, averaging the middle two values for an even count."""
    return quantile(df, by, column, 0.5, weight).selectExpr(
        *by, f"(double(lower) + upper) / 2 AS {output_col}"
    )


def _select_weighted_values(
    df: DataFrame, by: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    return df.selectExpr(
        *by, f"{column} AS value", f"IF({column} IS NULL, 0, {weight}) AS amount"
    )


def _compute_band_offsets(
    banded: DataFrame, by: Sequence[str], direction: str
) -> DataFrame:
    window = f"(PARTITION BY {', '.join(by)} ORDER BY band {direction} ROWS UNBOUNDED PRECEDING)"
    totals = banded.groupBy(*by, "band").agg(F.expr("sum(amount) AS band_amount"))
    return totals.withColumn(
        "band_start", F.expr(f"sum(band_amount) OVER {window} - band_amount")
    )
