"""Tests that alignments match a brute-force pairwise comparison of full-text tokens. All texts are synthetic."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelpulse.llm import jobs
from reelpulse.llm.encoders import load_encoder
from reelpulse.llm.shared_cuts import find_shared_boundaries
from reelpulse.llm.token_alignment import (
    DEFAULT_TOKENIZERS,
    align,
    count_token_pairs,
    with_link_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x1c\x85\xa0\u2003\u3000'.1é漢🙂\0",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def paths() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in DEFAULT_TOKENIZERS
    ]


@pytest.fixture(scope="module")
def libraries(paths):
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=paths[1])


def generate_mixed_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)
    ]


def brute_force_alignment(libraries, texts: list[str | None]) -> list[tuple]:
    """Return the alignment counts and group digest for each text. Byte-level tokens have one character per byte."""
    tokenizer_a, tokenizer_b = libraries

    def add_offsets(ids: list[int], sizes: list[int]) -> list[tuple[int, int, int]]:
        return [
            (token, end - size, end)
            for token, size, end in zip(ids, sizes, itertools.accumulate(sizes))
        ]

    def tokenize_with_both(text: str | None) -> list[list[tuple]]:
        if not text or "▁" in text:
            return [[], []]
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        sizes = [
            (
                1
                if tokenizer_b.is_byte(token)
                else len(tokenizer_b.id_to_piece(token).replace("▁", " ").encode())
            )
            for token in b_ids
        ]
        return [
            add_offsets(a_encoding.ids, list(map(len, a_encoding.tokens))),
            add_offsets(b_ids, sizes),
        ]

    tokens = list(map(tokenize_with_both, texts))
    links = [
        [(x[0], y[0]) for x in xs for y in ys if x[1] < y[2] and y[1] < x[2]]
        for xs, ys in tokens
    ]
    counts = Counter(itertools.chain(*links))
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    rows = []
    for doc_id, (encodings, doc_links) in enumerate(zip(tokens, links)):
        boundaries = sorted(
            {end for *_, end in encodings[0]} & {end for *_, end in encodings[1]}
        )
        serialized_groups = ";".join(
            "|".join(
                ",".join(str(token) for token, _, end in spans if start < end <= stop)
                for spans in encodings
            )
            for start, stop in zip([0, *boundaries], boundaries)
        )
        link_stats = sum(
            counts[pair] == max_counts[pair[1]] for pair in doc_links
        ), sum(counts[pair] for pair in doc_links)
        digest = (
            serialized_groups and hashlib.sha256(serialized_groups.encode()).hexdigest()
        )
        rows.append(
            (
                doc_id,
                *map(len, encodings),
                len(boundaries),
                len(doc_links),
                *link_stats,
                digest,
            )
        )
    return rows


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "ab"]), max_size=40), max_size=5))
def test_divide_and_conquer_finds_each_shared_boundary_once(texts):
    markers = [marker for text in texts for marker in (text and [*text[:-1], "ab"])]
    a_ends, b_ends = (
        np.flatnonzero([side in marker for marker in markers]) + 1 for side in "ab"
    )
    text_offsets = np.searchsorted(a_ends, np.cumsum([0, *map(len, texts)]), "right")
    assert sorted(find_shared_boundaries(a_ends, b_ends, text_offsets)) == sorted(
        set(a_ends) & set(b_ends)
    )


def test_long_span_without_shared_boundary_forms_one_group():
    a_ends, b_ends = (
        np.r_[1, np.arange(start, 2_000_000, 2), 2_000_001] for start in (2, 3)
    )
    assert sorted(
        find_shared_boundaries(a_ends, b_ends, np.array([0, len(a_ends)]))
    ) == [1, 2_000_001]


def test_per_word_encoding_matches_full_text_encoding(paths, libraries):
    tokenizer_a, tokenizer_b = libraries
    for path, reference_encode in zip(
        paths,
        [
            lambda text: tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
            tokenizer_b.encode,
        ],
    ):
        with open(path, "rb") as file:
            encoder = load_encoder(file.read())
        assert encoder.word_by_word
        for texts in (generate_mixed_texts(3000), [], generate_mixed_texts(2000)):
            prefixed_texts = pa.array(
                [f" {text}".encode() for text in texts], pa.binary()
            )
            assert encoder.encode(prefixed_texts).to_pylist() == list(
                map(reference_encode, texts)
            )


def test_job_matches_brute_force(spark, tmp_path, libraries):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁mark",
        " ".join(generate_words(1, 150)),
        "x" * 700,
        *generate_mixed_texts(200),
        *["the same"] * 50,
    ]
    with_conflicting_columns(
        make_documents_df(spark, texts), "groups", "path"
    ).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        jobs.tokenizer_alignments(spark, str(tmp_path))
    ) == brute_force_alignment(libraries, texts)


@pytest.mark.parametrize("broadcast_pairs", [1, 40])
def test_pairs_over_broadcast_limit_fall_back_to_join(
    spark, libraries, broadcast_pairs
):
    texts = [None, *generate_mixed_texts(60), *generate_mixed_texts(60)]
    aligned_df = align(
        with_conflicting_columns(
            make_documents_df(spark, texts), "n_a", "pair", "links", "best", "n_best"
        )
    )
    result_df = with_link_counts(
        aligned_df, count_token_pairs(aligned_df), broadcast_pairs
    )
    expected = [
        (row[0], *row[5:7], "mine") for row in brute_force_alignment(libraries, texts)
    ]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_best", "count_sum", "pair")
        == expected
    )
    assert set(result_df.columns) == {*aligned_df.columns, "count_sum"}


def test_self_alignment_handles_long_texts_and_invalid_utf8(spark, paths, libraries):
    long_text = " ".join(generate_words(2, 200_000))
    documents = make_df(
        spark,
        "doc_id INT, text BINARY",
        [(None, long_text.encode()), (1, b"cut \xc3"), (1, b"cut \xc3")],
    )
    actual = collect_sorted_tuples(
        align(documents, paths[1], paths[1]), "doc_id", "n_groups", "n_links", "b_ids"
    )
    ids = libraries[1].encode(long_text)
    assert actual == [
        (None, len(ids), len(ids), np.array(ids, "<u4").tobytes()),
        *[(1, 0, 0, b"")] * 2,
    ]
