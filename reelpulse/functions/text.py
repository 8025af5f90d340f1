"""Title tokenization, whitespace trimming and truncation."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelpulse.settings import STOP_WORDS, TUTORIAL_MARKERS

# Unicode whitespace, as a regex pattern and as literal characters.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches each token (a maximal run of letters, numbers and underscores) but captures only valid words.
_WORD_CANDIDATE_PATTERN = r"([a-z]{3,}+)(?![\p{L}\p{N}_])|[\p{L}\p{N}_]++"


def extract_word_candidates(text: Column | str) -> Column:
    """Tokenize text into runs of letters, numbers and underscores, replacing non-words with empty strings.

    A word is a whole token of three or more letters a-z, after lowercasing. ``Bot-4`` yields ``bot``;
    ``bot4`` and ``café`` yield no words.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_CANDIDATE_PATTERN), 1)


def is_content_word(
    candidate: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Check whether a token from :func:`extract_word_candidates` is neither empty nor a stop word."""
    return ~candidate.isin("", *stop_words)


def extract_words(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Extract words other than stop words, preserving order and duplicates."""
    return F.filter(
        extract_word_candidates(text),
        lambda candidate: is_content_word(candidate, stop_words),
    )


def extract_word_set(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Extract distinct content words in ascending order, so that equal sets compare as equal arrays."""
    return F.sort_array(F.array_distinct(extract_words(text, stop_words)))


def is_tutorial(title: Column, markers: Sequence[str] = TUTORIAL_MARKERS) -> Column:
    """Check whether the title contains a tutorial marker (case-insensitive). Return false for a null title."""
    return F.coalesce(
        title.rlike("(?i)" + "|".join(map(re.escape, markers))), F.lit(False)
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def truncate_text(text: Column, width: int, *, tidy: bool = False) -> Column:
    """Truncate text longer than ``width`` code points and append an ellipsis; ``tidy`` trims whitespace before it."""
    prefix = F.substring(text, 1, width)
    if tidy:
        prefix = F.rtrim(prefix, F.lit(_WHITESPACE_CHARS))
    return F.when(F.length(text) > width, F.concat(prefix, F.lit("…"))).otherwise(text)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Return null if any column is null."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))
