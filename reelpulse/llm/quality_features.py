"""Document-level features for quality scoring. They are language-agnostic, so one model covers all languages."""

import numpy as np
import pyarrow as pa

from reelpulse.llm.words import Words
from reelpulse.llm.workers import sum_segments

# Byte classes; unlisted bytes count as symbols. Bytes >= 0x80 encode letters in most scripts.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
)
_NUM_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES, 1):
    _BYTE_TO_CLASS[list(_members)] = _number

_MAX_WORD_LENGTH = 16
_MAX_NGRAM_SIZE = 3
_WORD_BUCKETS = 256

FEATURE_COUNT = (
    _NUM_CLASSES**2 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 2 * _MAX_NGRAM_SIZE + 2
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURE_COUNT` features per text, all zero for an empty text.

    The features are square roots of the relative frequencies of byte-class bigrams, word lengths, word hash buckets,
    repeated word n-grams (n = 1 to 3, both in total and for the most frequent n-gram) and consecutive duplicate
    words. The last feature is the log-scaled word count.
    """
    words = Words(texts)
    classes = _BYTE_TO_CLASS[words.data]
    prev_classes = np.roll(classes, 1)
    prev_classes[words.bounds[:-1][np.diff(words.bounds) > 0]] = _BYTE_TO_CLASS[
        ord("\n")
    ]
    bigram_counts = _compute_histograms(
        prev_classes * np.uint8(_NUM_CLASSES) + classes, words.bounds, _NUM_CLASSES**2
    )

    repeats_previous = np.zeros(len(words.codes), bool)
    repeats_previous[1:] = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    word_features = np.column_stack(
        [
            _compute_histograms(
                np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
                words.firsts,
                _MAX_WORD_LENGTH,
            ),
            _compute_histograms(
                (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
                words.firsts,
                _WORD_BUCKETS,
            ),
            *(
                count
                for n in range(1, _MAX_NGRAM_SIZE + 1)
                for count in _count_repeated_ngrams(words, n)
            ),
            sum_segments(repeats_previous, words.firsts),
        ]
    )
    frequencies = np.hstack(
        [
            bigram_counts / np.diff(words.bounds).clip(1)[:, None],
            word_features / words.counts.clip(1)[:, None],
        ]
    )
    return np.column_stack([np.sqrt(frequencies), np.log1p(words.counts) / 10])


def _compute_histograms(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.array(
        [
            np.bincount(segment, minlength=num_bins)
            for segment in np.split(values, offsets[1:-1])
        ]
    )


def _count_repeated_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and maximum n-gram repeat counts per text, excluding each n-gram's first occurrence."""
    count = max(len(words.codes) - n + 1, 0)
    ngram_hashes = sum(
        words.hashes[offset : offset + count] * np.uint64(2 * offset + 1)
        for offset in range(n)
    )
    text_indices = words.owners[:count]
    keys = np.sort(
        (text_indices << 40 | (ngram_hashes >> np.uint64(24)).astype(np.int64))[
            text_indices == words.owners[n - 1 :]
        ]
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    text_indices = keys[run_starts] >> 40
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    return np.bincount(text_indices, repeats, len(words.counts)), max_repeats
