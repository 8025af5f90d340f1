"""Tests that the suffix array and repetition rules match brute-force n-gram counting."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelpulse.llm.repetition import RepetitionRules, evaluate_repetition
from reelpulse.llm.suffix_array import find_longest_repeats, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import records, collect_sorted_tuples

SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


def count_words_in_repeated_ngrams(words: list[str], n: int) -> int:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
    )


@settings(deadline=None, database=None)
@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(sequence):
    terminated = [symbol + 1 for symbol in sequence] + [0]
    suffix_array, lcp = build_suffix_array(
        np.array(terminated), np.zeros(len(terminated), np.int64)
    )
    suffixes = [terminated[start:] for start in suffix_array]
    assert suffixes == sorted(terminated[start:] for start in range(len(terminated)))
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


@settings(deadline=None, database=None)
@given(st.lists(SEQUENCES, min_size=1, max_size=4))
def test_repeats_do_not_cross_sequence_boundaries(sequences):
    expected = [
        max(
            (
                len(commonprefix([seq[start:], seq[other:]]))
                for other in range(len(seq))
                if other != start
            ),
            default=0,
        )
        for seq in sequences
        for start in range(len(seq))
    ]
    symbols = np.array([symbol for seq in sequences for symbol in seq], np.int64)
    assert (
        list(find_longest_repeats(symbols, np.cumsum([0, *map(len, sequences)])))
        == expected
    )


def test_metrics_on_edge_case_long_and_sample_texts(spark, sample_dir):
    sample = [
        row["text"]
        for row in records(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "x <b>\n\n \n \nx <b>\nx <b>\r",
        "ha " * 400_000,
        " ".join(generate_words(0, 60_000)),
        *sample,
    ]
    for row in records(evaluate_repetition(make_documents_df(spark, texts))):
        text, words = row["text"] or "", split_words(row["text"])
        lines = [line for line in text.split("\n") if split_words(line)]
        n_repeated = count_words_in_repeated_ngrams(words, 3)
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_symbols"] == sum(map(text.count, "#*$%&|<>"))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == n_repeated
        passages = [text[span["start"] : span["end"]] for span in row["repeated_spans"]]
        assert row["covered_words"] == len(split_words(" ".join(passages)))
        assert len(words) > 100_000 or row[
            "covered_words"
        ] == count_words_in_repeated_ngrams(words, 20)
        assert row["base_failed"] == (len(words) < 50 or 2 * n_repeated > len(words))
        assert not (row["kept"] and row["base_failed"])


def test_coverage_and_longest_repeat_thresholds(spark):
    def make_text(n_repeated: int, n_filler: int) -> str:
        return " ".join(
            generate_words(1, n_repeated)
            + generate_words(2, n_filler)
            + generate_words(1, n_repeated)
        )

    texts = [
        make_text(20, 60),
        make_text(20, 59),
        make_text(250, 2000),
        make_text(251, 2000),
        make_text(0, 50),
    ]
    result_df = evaluate_repetition(make_documents_df(spark, texts), RepetitionRules())
    assert collect_sorted_tuples(
        result_df, "doc_id", "longest_repeat", "base_failed", "kept"
    ) == [
        (0, 20, False, True),
        (1, 20, False, False),
        (2, 250, False, True),
        (3, 251, False, False),
        (4, 0, False, True),
    ]


def test_handles_conflicting_columns_and_empty_table(spark):
    (row,) = records(
        evaluate_repetition(
            with_conflicting_columns(
                make_documents_df(spark, ["a b"]), "kept", "N_WORDS", "start"
            )
        )
    )
    assert (row["kept"], row["n_words"], row["start"], row["odd.`name"]) == (
        False,
        2,
        "mine",
        "mine",
    )
    assert (
        collect_sorted_tuples(evaluate_repetition(make_documents_df(spark, []))) == []
    )
