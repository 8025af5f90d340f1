"""Display formatting of counts, rates, ages and names for charts, slides and the digest."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelpulse.functions.numbers import format_fixed_point
from reelpulse.functions.text import concat_text, truncate_text
from reelpulse.settings import WATCH_URL_PREFIX

# Truncation width of each report element, in code points.
CHART_TITLE_WIDTH = 45
CHART_CHANNEL_WIDTH = 30
TABLE_TITLE_WIDTH = 40
TABLE_CHANNEL_WIDTH = 35
HIGHLIGHT_TITLE_WIDTH = 80

_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def format_compact_count(count: Column) -> Column:
    """Format a count as ``999``, ``2K`` or ``1.2M``. The unit is chosen before rounding, so 999,999 is ``1000K``."""
    return (
        F.when(
            count >= 1_000_000,
            concat_text(format_fixed_point(count / 1_000_000, 1), "M"),
        )
        .when(count >= 1_000, concat_text(format_fixed_point(count / 1_000, 0), "K"))
        .otherwise(count.cast("string"))
    )


def format_count_with_commas(count: Column | str) -> Column:
    """Format an integer with commas as thousands separators."""
    return F.format_number(count, 0)


def rate_label(rate: Column) -> Column:
    """Format a percentage to one decimal place: ``2.7%``."""
    return concat_text(format_fixed_point(rate, 1), "%")


def rate_text(rate: Column) -> Column:
    """Format a percentage at full precision, with at least one decimal and no exponent: ``5.0%``, ``2.67%``."""
    return concat_text(
        F.call_function("format_number", rate, F.lit(_FULL_PRECISION_FORMAT)), "%"
    )


def age_label(age: Column) -> Column:
    """Format an age as ``today``, ``yesterday``, days ago (under 30 days) or weeks ago."""
    days = F.floor(age)
    return (
        F.when(days < 1, "today")
        .when(days == 1, "yesterday")
        .when(days < 30, concat_text(days, "d ago"))
        .otherwise(concat_text(F.floor(days / 7), "w ago"))
    )


def format_age_in_days(age: Column) -> Column:
    """Format an age in whole days for plain-text output, including ``0d ago``."""
    return concat_text(F.when(age < 0, F.ceil(age)).otherwise(F.floor(age)), "d ago")


def watch_url(video_id: Column, prefix: str = WATCH_URL_PREFIX) -> Column:
    """Build a video's watch URL."""
    return concat_text(prefix, video_id)


def chart_title(title: Column) -> Column:
    """Truncate a video title for a chart axis label."""
    return truncate_text(title, CHART_TITLE_WIDTH, tidy=True)


def format_chart_channel(name: Column) -> Column:
    """Truncate a channel name for a chart axis label."""
    return truncate_text(name, CHART_CHANNEL_WIDTH, tidy=True)


def table_title(title: Column) -> Column:
    """Truncate a video title for a slide table."""
    return truncate_text(title, TABLE_TITLE_WIDTH)


def format_table_channel(name: Column) -> Column:
    """Truncate a channel name for a slide table."""
    return truncate_text(name, TABLE_CHANNEL_WIDTH)
