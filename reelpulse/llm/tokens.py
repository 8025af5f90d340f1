"""Byte-level BPE encoding, decoding, and incremental editing of encoded text.

No operation requires a shuffle. The vocabulary is broadcast to the executors, so only the driver needs access to
the file.
"""

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.errors import ConfigurationError
from reelpulse.llm.byte_bpe import PrefixTable, Vocabulary
from reelpulse.llm.frames import text_bytes, with_struct_fields
from reelpulse.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    apply_arrow_udf,
    sum_segments,
    build_struct_array,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The vocabulary's pre-tokenizer: contractions, letters, digits, other symbols and whitespace are encoded separately.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 40
_TOKEN_ID_DTYPE = np.dtype("<u4")
_DECODED_SCHEMA = "decoded BINARY, n_unknown LONG"


def encode(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode the full ``text`` without special tokens, adding ``token_ids`` and the token count ``n_tokens``.

    The ids are packed as little-endian uint32, the format that training data loaders memory-map.
    ``vocabulary`` is the path to a ``.tiktoken`` file and defaults to the multilingual one in ``$TOKENIZER_DIR``.
    Null text is treated as empty and yields no ids; invalid UTF-8 is encoded as raw bytes. Rows are processed
    independently, so duplicates get identical results. Existing columns with these names are overwritten; all others
    are preserved.
    """
    ids = _apply_tokenizer_udf(
        documents, vocabulary, Tokenizer.encode, "BINARY", text_bytes("text")
    )
    return _with_token_id_columns(documents, ids)


def decode(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode ``token_ids``, adding the ``decoded`` bytes and ``n_unknown``, the number of out-of-vocabulary ids.

    Null decodes as empty, and a trailing partial id is ignored. Existing columns with these names are overwritten.
    """
    return with_struct_fields(
        df,
        _apply_tokenizer_udf(
            df, vocabulary, Tokenizer.decode, _DECODED_SCHEMA, _complete_token_ids()
        ),
    )


def round_trip(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""

    def encode_and_decode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        decoded, unknown_counts = tokenizer.decode(ids).flatten()
        return build_struct_array(
            token_ids=ids, decoded=decoded, n_unknown=unknown_counts
        )

    result = _apply_tokenizer_udf(
        documents,
        vocabulary,
        encode_and_decode,
        f"token_ids BINARY, {_DECODED_SCHEMA}",
        text_bytes("text"),
    )
    return _with_token_id_columns(
        with_struct_fields(documents, result), F.col("token_ids")
    )


def edit(
    df: DataFrame,
    start: Column,
    end: Column,
    replacement: Column,
    vocabulary: str | None = None,
) -> DataFrame:
    """Update ``token_ids`` and ``n_tokens`` to reflect replacing the text's bytes from ``start`` to ``end``.

    Only the words around the edit are re-encoded, and the result matches encoding the full edited text. Offsets are
    zero-based and clamped to the text. A null offset means the end of the text, so two null offsets append. A null
    replacement deletes the range.
    """
    udf_args = (
        _complete_token_ids(),
        start.cast("long"),
        end.cast("long"),
        replacement.cast("string").cast("binary"),
    )
    return _with_token_id_columns(
        df, _apply_tokenizer_udf(df, vocabulary, Tokenizer.edit, "BINARY", *udf_args)
    )


class Tokenizer:
    """Encodes and decodes Arrow arrays, with a bounded cache of encodings for short words."""

    def __init__(self, vocabulary: Vocabulary):
        self._table = PrefixTable(vocabulary)
        self._known: dict[bytes, bytes] = {}
        self._tokens = pa.array(
            [
                vocabulary.tokens.get(rank, b"")
                for rank in range(max(vocabulary.tokens) + 2)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, encoding each distinct word only once."""
        data, bounds = flatten_binary_array(texts)
        split_offsets = _find_split_offsets(data, bounds)
        words = build_binary_array(data, split_offsets).dictionary_encode()
        encodings = pa.array(
            self._encode_words(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        packed, offsets = flatten_binary_array(encodings.take(words.indices))
        return build_binary_array(
            packed, offsets[np.searchsorted(split_offsets, bounds)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Return the decoded bytes and the number of unknown ids for each row of packed ids."""
        packed, bounds = flatten_binary_array(packed_ids)
        data, offsets = self._spell(packed.view(_TOKEN_ID_DTYPE))
        token_bounds = bounds // _TOKEN_ID_DTYPE.itemsize
        return build_struct_array(
            decoded=build_binary_array(data, offsets[token_bounds]),
            n_unknown=sum_segments(np.diff(offsets) == 0, token_bounds),
        )

    def edit(self, *columns: pa.Array) -> pa.Array:
        """Apply one edit per row and return the new packed ids. Expects packed ids, start, end and replacement."""
        return pa.array(
            map(self._edit, *(column.to_pylist() for column in columns)), pa.binary()
        )

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        encodings = list(map(self._known.get, words))
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries first, since the words cached earliest tend to be the most frequent.
            for _ in range(len(self._known) - _MAX_CACHED_WORDS * 3 // 4):
                self._known.popitem()
        # Encode cache misses in sorted order so each word reuses most of the previous word's prefix table.
        for index in sorted(
            (index for index, ids in enumerate(encodings) if ids is None),
            key=words.__getitem__,
        ):
            word, ids = words[index], array("I")
            for piece in SPLIT_PATTERN.findall(word.decode(errors="surrogateescape")):
                ids.extend(self._encode_piece(piece.encode(errors="surrogateescape")))
            encodings[index] = ids.tobytes()
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word] = encodings[index]
        return encodings

    def _encode_piece(self, piece: bytes) -> list[int]:
        """Encode one piece. An exact vocabulary match is used directly, even if no merge sequence produces it."""
        if (token_id := self._table.vocabulary.ranks.get(piece)) is not None:
            return [token_id]
        self._table.change_to(piece)
        return self._table.ids()

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return flatten_binary_array(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )

    def _edit(
        self,
        packed: bytes,
        start: int | None,
        end: int | None,
        replacement: bytes | None,
    ) -> bytes:
        data, offsets = self._spell(np.frombuffer(packed, _TOKEN_ID_DTYPE))
        start = len(data) if start is None else min(max(start, 0), len(data))
        end = len(data) if end is None else min(max(end, start), len(data))
        split_offsets = np.intersect1d(
            _find_split_offsets(data, np.array([0, len(data)])), offsets
        )
        left = split_offsets[split_offsets + 2 <= start].max(initial=0)
        right = split_offsets[split_offsets > end].min(initial=len(data))
        edited_bytes = (
            data[left:start].tobytes()
            + (replacement or b"")
            + data[end:right].tobytes()
        )
        prefix_end, suffix_start = (
            np.searchsorted(offsets, [left, right]) * _TOKEN_ID_DTYPE.itemsize
        )
        return (
            packed[:prefix_end]
            + self.encode(pa.array([edited_bytes]))[0].as_py()
            + packed[suffix_start:]
        )


def _find_split_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return offsets where a piece starts regardless of wider context, so each side can be pre-tokenized separately.

    These are text boundaries, spaces followed by non-whitespace, and the ends of ASCII letter runs.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_offsets = np.flatnonzero(data[:-1] == 0x20)
    is_split[space_offsets[~_MAY_BEGIN_SPACE[data[space_offsets + 1]]]] = True
    is_split[bounds] = True
    return np.flatnonzero(is_split)


def _with_token_id_columns(df: DataFrame, ids: Column) -> DataFrame:
    token_count = F.expr(f"octet_length(token_ids) DIV {_TOKEN_ID_DTYPE.itemsize}")
    return df.withColumn("token_ids", ids).withColumn("n_tokens", token_count)


def _complete_token_ids() -> Column:
    return F.expr(
        f"coalesce(substring(token_ids, 1, octet_length(token_ids) & -{_TOKEN_ID_DTYPE.itemsize}), X'')"
    )


def _apply_tokenizer_udf(
    df: DataFrame,
    vocabulary: str | None,
    method: Callable,
    result_type: str,
    *columns: Column,
) -> Column:
    vocabulary_broadcast = df.sparkSession.sparkContext.broadcast(
        _resolve_vocabulary_path(vocabulary).read_bytes()
    )
    return apply_arrow_udf(
        df,
        lambda *arrays: method(_tokenizer(vocabulary_broadcast.value), *arrays),
        result_type,
        *columns,
    )


@lru_cache(maxsize=1)
def _tokenizer(rank_file: bytes) -> Tokenizer:
    return Tokenizer(Vocabulary(rank_file))


def _resolve_vocabulary_path(path: str | None) -> Path:
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            f"Name a vocabulary, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}."
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
