"""Collection and analysis settings and their defaults."""

from dataclasses import dataclass

# Grouping keys for most results: one group per daily run.
DAY_KEYS = ("report_date",)

# Title words with no topical meaning. Words under three letters are always dropped, so they are not listed.
STOP_WORDS = tuple("""
    the and but for with from are was this that you your our how what why when get use using
    make making best new top most more full free easy simple complete guide
    """.split())

# A video is classified as a tutorial if its title contains any of these substrings, even inside a longer word.
TUTORIAL_MARKERS = ("tutorial", "how to", "guide", "step")

# Maximum video age, in days, for each recency segment.
RECENCY_DAYS = (7, 30, 90)

WATCH_URL_PREFIX = "https://video.example/watch?v="


@dataclass(frozen=True)
class Settings:
    """Limits and thresholds for the daily report."""

    hits_per_keyword: int = 50
    lookback_days: int = 90
    top_videos: int = 10
    top_keywords: int = 20
    top_channels: int = 10
    view_floor: int = 1000
    recency_days: tuple[int, ...] = RECENCY_DAYS
    trend_days: int = 90
    trend_bucket_days: int = 7
    recent_days: int = 30
    min_tutorials: int = 5
    lift_factor: float = 1.1
    outlier_quantile: float = 0.9
    stop_words: tuple[str, ...] = STOP_WORDS


DEFAULT_SETTINGS = Settings()
