"""A common interface for ``tokenizers`` and SentencePiece models: encode text to token ids and map ids to bytes.

Most words in a corpus are repeats. When no token can span a word boundary, each distinct word is therefore encoded
once and frequent words are cached.
"""

import itertools
import json
import os
import re
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelpulse.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
)

_SPACE = 0x20
_SPACE_MARK = "▁"
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_CACHE_BYTES = 2 << 20
_WORDS_PER_BATCH = 4096


class Encoder(ABC):
    """Base class for tokenizers that emit no special tokens. ``spellings`` maps each token id to its bytes."""

    def __init__(self, token_bytes: list[bytes], word_by_word: bool):
        self.spellings = pa.array(token_bytes, pa.binary())
        self.word_by_word = word_by_word
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Each text must start with a space followed by at least one byte."""
        if not self.word_by_word:
            return self._encode_each(texts)
        data, text_offsets = flatten_binary_array(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-2] = (
            (data[:-2] != _SPACE) & (data[1:-1] == _SPACE) & ~_MAY_BEGIN_SPACE[data[2:]]
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    @abstractmethod
    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        """Encode texts with the underlying tokenizer library."""

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        indices[is_miss] = len(self._known_words) + np.arange(is_miss.sum())
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(words.filter(is_miss))]
        )
        if (
            all_words := pa.concat_arrays([self._known_words, words.filter(is_miss)])
        ).nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = all_words, ids
        return ids.take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_lists = []
        for start in range(0, len(texts), _WORDS_PER_BATCH):
            batch = texts[start : start + _WORDS_PER_BATCH].to_numpy(
                zero_copy_only=False
            )
            id_lists += self._ids_of([text.decode(errors="replace") for text in batch])
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.fromiter(map(len, id_lists), int)).astype(np.int32), ids
        )


class ByteLevelEncoder(Encoder):
    """A byte-level BPE encoder loaded from the JSON format of the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        # Each Spark task gets one core, so prevent the library from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # In vocabulary tokens, printable bytes map to themselves and the rest map to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 256)
        )
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        token_bytes = [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

        config = json.loads(content)
        splits_words = (config["pre_tokenizer"] or {}).items() >= {
            "type": "ByteLevel",
            "use_regex": True,
        }.items()
        no_preprocessing = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        super().__init__(token_bytes, splits_words and no_preprocessing)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class SentencePieceEncoder(Encoder):
    """An encoder backed by a SentencePiece model, which adds the leading space itself."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        pieces = model.id_to_piece(list(range(len(model))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        super().__init__(
            token_bytes,
            not any(
                re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces
            ),
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)


def load_encoder(content: bytes) -> Encoder:
    """Detect the format of a tokenizer file from its contents and return the matching encoder."""
    return (
        ByteLevelEncoder(content)
        if content.startswith(b"{")
        else SentencePieceEncoder(content)
    )
