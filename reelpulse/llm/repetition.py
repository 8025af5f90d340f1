"""Quality rules that reject highly repetitive documents.

A suffix array over a document's words finds its maximal repeats: sequences that occur at least twice and cannot be
extended in either direction. Their spans are merged, and thresholds apply to their coverage and to the longest repeat.
Unlike fixed-size n-gram counts, this detects repeats of any length and period.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.frames import text_bytes, with_struct_fields
from reelpulse.llm.suffix_array import find_longest_repeats
from reelpulse.llm.words import WORD_PATTERN, Words
from reelpulse.llm.workers import apply_arrow_udf, sum_segments, build_struct_array

SYMBOL_PATTERN = r"[#*$%&|<>]"

_METRICS_SCHEMA = """n_words LONG, word_chars LONG, n_repeat_words LONG, covered_words LONG, longest_repeat LONG,
    repeated_spans ARRAY<STRUCT<start: LONG, end: LONG>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. All lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeats of
    ``window_words`` or more. In addition, repeats of ``passage_words`` or more may cover at most
    ``max_covered_percent`` of the words, and no repeat may be longer than ``max_longest_repeat``.
    """

    min_words: int = 50
    window_words: int = 3
    max_repeat_percent: int = 50
    passage_words: int = 20
    max_covered_percent: int = 40
    max_longest_repeat: int = 250


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics for each ``text``, plus the ``base_failed`` and ``kept`` flags. Requires no shuffle.

    - ``n_words`` and ``word_chars``: the number of words and the number of code points in them.
    - ``n_symbols``: the number of characters typical of markup.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` and ``covered_words``: the number of words in repeats of at least window length and passage
      length respectively, including first occurrences.
    - ``longest_repeat``: the length of the longest repeat.
    - ``repeated_spans``: the merged passages as zero-based code point offsets, end exclusive.

    Words are compared exactly, and repeats may overlap. Null text is treated as empty and fails the base rules. Each
    row is evaluated independently on its full text, so duplicate rows get the same result. Existing columns with these
    names are replaced; all others are preserved.
    """
    metrics = apply_arrow_udf(
        documents,
        partial(_compute_metrics, rules=rules),
        _METRICS_SCHEMA,
        text_bytes("text"),
    )
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    base_failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    within_limits_sql = f"100 * covered_words <= {rules.max_covered_percent} * n_words AND longest_repeat <= {rules.max_longest_repeat}"
    return with_struct_fields(documents, metrics).withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "long"
            ),
            "base_failed": F.expr(base_failed_sql),
            "kept": F.expr(f"NOT ({base_failed_sql}) AND {within_limits_sql}"),
        }
    )


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    words = Words(texts)
    lengths = find_longest_repeats(words.codes, words.firsts)
    # A repeat shorter than the one at the previous position is a suffix of it, so it is not maximal.
    maximal_starts = np.flatnonzero((lengths > 0) & (lengths >= np.r_[0, lengths[:-1]]))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[maximal_starts], lengths[maximal_starts])

    def merge_repeats(min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        selected = maximal_starts[lengths[maximal_starts] >= min_length]
        starts, ends = _merge_spans(
            selected, selected + lengths[selected], words.owners[selected]
        )
        return starts, ends, np.searchsorted(starts, words.firsts)

    window_starts, window_ends, window_offsets = merge_repeats(rules.window_words)
    starts, ends, offsets = merge_repeats(rules.passage_words)
    doc_offsets = words.code_points(words.bounds)
    spans = build_struct_array(
        start=words.code_points(words.starts[starts])
        - doc_offsets[words.owners[starts]],
        end=words.code_points(words.ends[ends - 1]) - doc_offsets[words.owners[starts]],
    )
    whitespace_counts = np.diff(words.bounds) - sum_segments(
        words.ends - words.starts, words.firsts
    )
    return build_struct_array(
        n_words=words.counts,
        word_chars=np.diff(doc_offsets) - whitespace_counts,
        n_repeat_words=sum_segments(window_ends - window_starts, window_offsets),
        covered_words=sum_segments(ends - starts, offsets),
        longest_repeat=longest_repeat,
        repeated_spans=pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document.

    Assumes that both starts and ends are ascending, which holds for maximal repeats.
    """
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
