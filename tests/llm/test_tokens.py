"""Tests that prefix-based BPE encoding matches tiktoken's token IDs and decodes back to the original bytes."""

import base64
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelpulse.llm import tokens
from reelpulse.llm.byte_bpe import PrefixTable, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, records, collect_sorted_tuples

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\xa0 　\x85\x1c'stredlmva1²é漢🙂.-", max_size=40
)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def make_reference_encoder(vocabulary: Vocabulary):
    options = {
        "pat_str": tokens.SPLIT_PATTERN.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY).read_bytes()
    )


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_reference_encoder(vocabulary)


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> tokens.Tokenizer:
    return tokens.Tokenizer(vocabulary)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_matches_tiktoken_on_whitespace_and_contractions(tokenizer, expected, texts):
    encoded = tokenizer.encode(pa.array([text.encode() for text in texts]))
    assert list(map(unpack_token_ids, encoded.to_pylist())) == list(
        map(expected, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(merged_tokens)
    entries = enumerate([bytes([byte]) for byte in range(256)] + merged_tokens)
    vocabulary = Vocabulary(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank) for rank, token in entries
        )
    )
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(200)]
    encoded = tokens.Tokenizer(vocabulary).encode(
        pa.array([text.encode() for text in texts])
    )
    assert list(map(unpack_token_ids, encoded.to_pylist())) == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_prefix_table_updates_on_append_and_change(vocabulary, expected):
    table = PrefixTable(vocabulary)
    for part in ("un", "believ", "ablenes", "ses"):
        table.append(part.encode())
        assert table.ids() == expected(table.data.decode())
    table.change_to(b"unbelieving")
    assert table.ids() == expected("unbelieving")


@settings(deadline=None, database=None, max_examples=500)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_full_reencoding(
    tokenizer, expected, prefix, old, new, suffix
):
    start = len(prefix.encode())
    packed = tokenizer.encode(pa.array([(prefix + old + suffix).encode()]))
    edited = tokenizer.edit(
        packed,
        *(
            pa.array([value])
            for value in (start, start + len(old.encode()), new.encode())
        ),
    )
    assert unpack_token_ids(edited[0].as_py()) == expected(prefix + new + suffix)


def test_whole_texts_round_trip(spark, sample_dir, expected):
    sample = [
        row["text"]
        for row in records(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<|endoftext|>",
        "a" * 20_000,
        " " * 5000,
        "word, " * 300_000,
        *sample,
    ]
    for row in records(
        tokens.round_trip(
            with_conflicting_columns(
                make_documents_df(spark, texts), "token_ids", "decoded"
            )
        )
    ):
        text = row["text"] or ""
        assert unpack_token_ids(row["token_ids"]) == expected(text)
        assert (row["n_tokens"], row["decoded"], row["n_unknown"]) == (
            len(row["token_ids"]) // 4,
            text.encode(),
            0,
        )


def test_applies_edits_to_dataframe_rows(spark, expected):
    edits = [(0, "the cat sat", 4, 7, "dog"), (1, "the cat", None, None, "s")]
    edits += [(2, "a b", -5, 2, None), (3, None, 9, 1, "x")]
    encoded_df = tokens.encode(
        make_df(spark, "doc_id INT, text STRING, start INT, end INT, new STRING", edits)
    )
    edited = collect_sorted_tuples(
        tokens.edit(encoded_df, F.col("start"), F.col("end"), F.col("new")),
        "doc_id",
        "token_ids",
    )
    assert [unpack_token_ids(packed) for _, packed in edited] == list(
        map(expected, ["the dog sat", "the cats", "b", "x"])
    )


def test_handles_malformed_input_and_empty_table(spark, vocabulary):
    # The invalid UTF-8 and unknown token IDs are synthetic.
    malformed_df = spark.sql("SELECT string(X'61FF20C3') AS text")
    assert collect_sorted_tuples(
        tokens.decode(tokens.encode(malformed_df)), "decoded"
    ) == [(b"a\xff \xc3",)]
    packed = np.array([vocabulary.ranks[b"a"], 2**32 - 1], "<u4").tobytes() + b"\1"
    decoded_df = tokens.decode(make_df(spark, "token_ids BINARY", [(packed,), (None,)]))
    assert collect_sorted_tuples(decoded_df, "decoded", "n_unknown") == [
        (b"", 0),
        (b"a", 1),
    ]
    assert (
        collect_sorted_tuples(
            tokens.decode(tokens.encode(make_documents_df(spark, [])))
        )
        == []
    )
