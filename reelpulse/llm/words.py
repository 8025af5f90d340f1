"""Vectorized tokenization of text batches into flat arrays. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from reelpulse.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words:
    """The words of a binary array of UTF-8 texts, in order.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[bounds[t]:bounds[t + 1]]`` and contains
    ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        """Tokenize ``texts``, lowercasing ASCII letters if ``fold_case`` is set."""
        self.data, self.bounds = flatten_binary_array(texts)
        if fold_case:
            self.data = self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32)
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def codes(self) -> np.ndarray:
        """The dictionary-encoded id of each word. Ids are only comparable within this batch of texts."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across processes."""
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return build_binary_array(
            self.data[self._in_word], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
