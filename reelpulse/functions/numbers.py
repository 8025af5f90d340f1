"""Rounding, means and numeric parsing that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]{1,18}\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_NUMBER_LIMIT = 1e18


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format a double with exactly ``scale`` decimal places, rounding its exact value half to even."""
    return F.call_function("format_number", value, F.lit(f"{0:.{scale}f}"))


def round_exact(value: Column, scale: int) -> Column:
    """Round a double's exact value half to even: 2.675 is stored as 2.67499..., so it rounds to 2.67.

    Scaling is accurate unless it produces a tie or loses all fractional precision. Only those
    rare values fall back to the slower string formatting path.
    """
    scaled = value * 10**scale
    rounded = F.rint(scaled)
    needs_fallback = (F.abs(scaled - rounded) == 0.5) | (F.abs(scaled) >= 2.0**52)
    return F.when(
        needs_fallback, format_fixed_point(value, scale).cast("double")
    ).otherwise(rounded / 10**scale)


def mean_rate(rate_sql: str, condition: str = "true") -> Column:
    """Aggregate two-decimal rates to an unrounded mean. Summing integer hundredths is exact in any row order."""
    return F.expr(f"avg(rint({rate_sql} * 100)) FILTER (WHERE {condition}) / 100")


def rounded_mean_rate(rate_sql: str) -> Column:
    """Aggregate two-decimal rates to their exact mean, rounded half to even to two decimal places."""
    return F.expr(f"rint(avg(rint({rate_sql} * 100))) / 100")


def exact_sum_sql(count_sql: str) -> str:
    """Build SQL that sums counts as decimals to avoid overflow."""
    return f"sum(CAST({count_sql} AS DECIMAL(20, 0)))"


def clamp_to_bigint_sql(total_sql: str) -> str:
    """Build SQL that casts a decimal total to BIGINT, clamping out-of-range values."""
    return f"bigint(greatest(least({total_sql}, {2**63 - 1}), {-(2**63)}))"


def truncated_mean(count_sql: str, condition: str = "true") -> Column:
    """Aggregate counts to their exact mean, truncated toward zero. The sum cannot overflow."""
    total_sql = f"{exact_sum_sql(count_sql)} FILTER (WHERE {condition})"
    return F.expr(
        f"{total_sql} div greatest(count({count_sql}) FILTER (WHERE {condition}), 1)"
    )


def digits_to_count(text: Column) -> Column:
    """Parse a count in the video service's format (1 to 18 ASCII digits), returning 0 for anything else."""
    return F.when(text.rlike(_DIGITS), text.cast("bigint")).otherwise(0)


def text_to_count(text: Column) -> Column:
    """Parse a decimal string exactly and truncate toward zero. Return null unless it is a number below 1e18."""
    magnitude = F.abs(text.try_cast("double"))
    exact_count = text.try_cast("decimal(38, 20)").cast("bigint")
    return F.when(text.rlike(_DIGITS), text.cast("bigint")).when(
        text.rlike(_DECIMAL),
        F.when(magnitude < 1, 0).when(magnitude <= _NUMBER_LIMIT, exact_count),
    )


def text_to_double(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for invalid input, ``NaN`` or a magnitude of 1e18 or more."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < _NUMBER_LIMIT), number)
