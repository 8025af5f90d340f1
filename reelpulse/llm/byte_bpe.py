"""Incremental byte-pair encoding (BPE) of a single piece of text, using dynamic programming over its prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding their
concatenated bytes yields the same two tokens (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
Each prefix therefore has exactly one valid last token, the one compatible with the last token of the preceding prefix.
Table entries never depend on later bytes, so the table can be extended on append and reused up to an edit position.
"""

import base64
import math
from functools import cache, lru_cache

_PAIR_CACHE_SIZE = 1 << 18
_PART_OF_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary parsed from the contents of a ``.tiktoken`` file. Token ids are merge ranks."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        suffixes = (
            token[start:] for token in self.ranks for start in range(1, len(token))
        )
        self.endings = dict.fromkeys(suffixes, _PART_OF_TOKEN) | self.ranks
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)
        self._merges = cache(self._merge_steps)

    def _compatible(self, left: int | None, right: int) -> bool:
        """Return whether ``right`` can follow ``left``, or can start a piece if ``left`` is None.

        Replays both tokens' merges in rank order. The pair is compatible unless, at some step, a merge across the
        token boundary would take priority.
        """
        right_steps = self._merges(right)
        if right_steps[-1][0] != self.tokens[right]:
            return False
        if left is None:
            return True
        left_steps = self._merges(left)
        left_idx = right_idx = 0
        while True:
            (_, tail, left_rank), (head, _, right_rank) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_rank = self.ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_idx += 1
            else:
                right_idx += 1

    def _merge_steps(self, token_id: int) -> list[tuple[bytes, bytes, float]]:
        """Run BPE on a single token's bytes and return (first part, last part, next merge rank) for each step."""
        parts = [bytes([byte]) for byte in self.tokens[token_id]]
        steps = []
        while True:
            pairs = (
                (self.ranks.get(parts[idx] + parts[idx + 1], math.inf), idx)
                for idx in range(len(parts) - 1)
            )
            rank, idx = min(pairs, default=(math.inf, 0))
            steps.append((parts[0], parts[-1], rank))
            if rank == math.inf:
                return steps
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


class PrefixTable:
    """Tracks the last token in the encoding of each prefix of ``data``. Updates are linear in the changed bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int | None] = [None]

    def append(self, chunk: bytes) -> None:
        """Append bytes and compute the unique valid last token of each new prefix."""
        suffixes = self.vocabulary.endings
        compatible = self.vocabulary.compatible
        last_tokens = self.last
        self.data = data = self.data + chunk
        for end in range(len(last_tokens), len(data) + 1):
            start = end - 1
            while (
                token := suffixes[data[start:end]]
            ) == _PART_OF_TOKEN or not compatible(last_tokens[start], token):
                start -= 1
            last_tokens.append(token)

    def change_to(self, data: bytes) -> None:
        """Replace the data, reusing the table entries for the common prefix."""
        prefix_len = 0
        for old, new in zip(self.data, data):
            if old != new:
                break
            prefix_len += 1
        self.data = data[:prefix_len]
        del self.last[prefix_len + 1 :]
        self.append(data[prefix_len:])

    def ids(self) -> list[int]:
        """Return the token ids for the data by backtracking from the end of the table."""
        ids = []
        end = len(self.data)
        tokens = self.vocabulary.tokens
        while end:
            ids.append(token := self.last[end])
            end -= len(tokens[token])
        return ids[::-1]
