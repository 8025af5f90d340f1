"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A text is split into segments: entities of bounded length, each of one kind, and single tokens outside any entity.
Entities are scored on span-level features, adjacent entities add a transition score based on their kinds, and outside
tokens score 0. Decoding finds the highest-scoring segmentation, so boundaries and kinds are predicted jointly.
"""

import warnings
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

from reelpulse.llm.span_features import FEATURE_BITS, MAX_TOKENS, TokenLattice

_BATCH_SIZE = 32
_LEARNING_RATE = 0.7
_NEGLIGIBLE_THRESHOLD = 1e-4
_IMPOSSIBLE_SCORE = -1e4
_ROUNDING_TOLERANCE = 1e-3
# Every span gets a negative prior so that shapes unseen in training are not predicted as entities.
_PRIOR_SCORE = -6.0


class Span(NamedTuple):
    """An entity span with zero-based code point offsets. The end is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanModel:
    """Feature ``weights`` for each entity kind, and transition scores (``touching``) between adjacent entities."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    touching: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each candidate span for each kind."""
        return self._sum(features) + _PRIOR_SCORE

    def decode(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in the highest-scoring segmentation of each full text.

        Every span first gets an upper bound from each feature's maximum weight across kinds. Only spans that this
        bound cannot prune are scored per kind, so the result is exact. Ties are broken in favour of the segmentation
        whose last entity ends latest, then the shorter entity, then the later kind.
        """
        lattice = TokenLattice(texts)
        # Dropping a segment that scores below this gains more than the transitions to its neighbours can contribute.
        prune_threshold = -2 * self.touching.max(initial=0)
        start_scores = self.scores(lattice.start_features())
        end_scores = self._sum(lattice.end_features())
        max_start_scores, max_end_scores = (
            reduce(np.maximum, scores.T) for scores in (start_scores, end_scores)
        )
        candidates = [[] for _ in texts]
        for length, is_valid, features in lattice.spans():
            upper_bound = (
                max_start_scores[: len(is_valid)]
                + max_end_scores[length - 1 :][: len(is_valid)]
            )
            for ids in features:
                upper_bound += self._best_weights.take(ids)
            starts = np.flatnonzero(
                is_valid & (upper_bound > prune_threshold - _ROUNDING_TOLERANCE)
            )
            scores = (
                start_scores[starts]
                + end_scores[starts + length - 1]
                + self._sum(ids[starts] for ids in features)
            )
            rows, kinds = np.nonzero(scores > prune_threshold)
            for start, kind, score in zip(
                starts[rows].tolist(), kinds.tolist(), scores[rows, kinds].tolist()
            ):
                candidates[lattice.owners[start]].append(
                    (start + length, start, kind, score)
                )
        return [
            [
                Span(
                    self.kinds[kind],
                    int(lattice.starts[start]),
                    int(lattice.ends[stop - 1]),
                )
                for stop, start, kind, _ in viterbi_decode(segments, self.touching)
            ]
            for segments in candidates
        ]

    @cached_property
    def _best_weights(self) -> np.ndarray:
        return self.weights.max(axis=1)

    def _sum(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(ids, axis=0) for ids in features)


def viterbi_decode(
    segments: list[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple]:
    """Return the highest-scoring non-overlapping subset of ``(stop, start, kind, score)`` segments, using Viterbi."""
    segments = sorted(segments)
    stops = [segment[0] for segment in segments]
    # (score, backpointer) of the best path ending in each segment, and of the best path within the first n segments.
    best_ending_at, best_in_prefix = [], [(0.0, -1)]
    for index, (_, start, kind, score) in enumerate(segments):
        adjacent = range(bisect_left(stops, start), bisect_right(stops, start))
        adjacent_paths = (
            (best_ending_at[prev][0] + transitions[segments[prev][2], kind], prev)
            for prev in adjacent
        )
        path_score, backpointer = max([best_in_prefix[adjacent.start], *adjacent_paths])
        best_ending_at.append((path_score + score, backpointer))
        best_in_prefix.append(max(best_in_prefix[-1], (path_score + score, index)))
    path, index = [], best_in_prefix[-1][1]
    while index >= 0:
        path.append(segments[index])
        index = best_ending_at[index][1]
    return path[::-1]


def train(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    epochs: int = 3,
) -> SpanModel:
    """Train a model by maximising the likelihood of the labelled segmentations with AdaGrad.

    Labelled spans that are too long, cross a line break or split a token cannot be represented as segments. They are
    treated as outside tokens and trigger a warning.
    """
    batch_starts = range(0, len(examples), _BATCH_SIZE)
    batches = [
        _Batch(examples[start : start + _BATCH_SIZE], tuple(kinds))
        for start in batch_starts
    ]
    if n_skipped := sum(batch.missed for batch in batches):
        warnings.warn(
            f"{n_skipped} labelled spans are not 1 to {MAX_TOKENS} whole tokens on one line.",
            stacklevel=2,
        )
    shapes = (1 << FEATURE_BITS, len(kinds)), (len(kinds), len(kinds))
    model = SpanModel(tuple(kinds), *(np.zeros(shape, np.float32) for shape in shapes))
    weight_sq_grads, transition_sq_grads = (
        np.full(shape, 0.1, np.float32) for shape in shapes
    )
    for batch in [batch for batch in batches if len(batch.lines)] * epochs:
        marginals, expected_transitions = batch.expectations(model)
        residuals = marginals - batch.truth
        rows = np.flatnonzero(np.abs(residuals).max(axis=1) > _NEGLIGIBLE_THRESHOLD)
        ids, inverse_indices = np.unique(
            batch.features[:, rows].ravel(), return_inverse=True
        )
        gradient = np.zeros((len(ids), len(kinds)))
        np.add.at(
            gradient,
            inverse_indices,
            np.tile(residuals[rows], (len(batch.features), 1)),
        )
        weight_sq_grads[ids] += gradient**2
        model.weights[ids] -= _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[ids])

        gradient = expected_transitions - batch.true_touches
        transition_sq_grads += gradient**2
        model.touching[:] -= _LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)
    return model


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over ``scores[line, start, length - 1, kind]``.

    Returns each segment's marginal probability in the same layout, and the expected transition count per pair of kinds.
    """
    n_lines, n_tokens, max_length, n_kinds = scores.shape
    padded_transitions = np.vstack([transitions, np.zeros(n_kinds)])
    forward = np.full(
        (n_lines, n_tokens + max_length + 1, n_kinds + 1), _IMPOSSIBLE_SCORE
    )
    forward[:, 0, n_kinds] = 0
    incoming = np.empty((n_lines, n_tokens, n_kinds))
    for pos in range(n_tokens):
        incoming[:, pos] = _logsumexp(
            forward[:, pos, :, None] + padded_transitions, axis=1
        )
        forward[:, pos + 1, n_kinds] = _logsumexp(forward[:, pos], axis=1)
        offsets = np.arange(min(pos + 1, max_length))
        forward[:, pos + 1, :n_kinds] = _logsumexp(
            incoming[:, pos - offsets] + scores[:, pos - offsets, offsets], axis=1
        )
    log_partition = _logsumexp(forward[:, n_tokens], axis=1)[:, None, None]

    backward = np.zeros_like(forward)
    marginals = np.empty_like(scores)
    expected_transitions = np.zeros((n_kinds, n_kinds))
    for pos in reversed(range(n_tokens)):
        suffix_scores = (
            scores[:, pos] + backward[:, pos + 1 : pos + max_length + 1, :n_kinds]
        )
        marginals[:, pos] = _clipped_exp(
            incoming[:, pos, None] + suffix_scores - log_partition
        )
        outgoing = padded_transitions + _logsumexp(suffix_scores, axis=1)[:, None]
        expected_transitions += _clipped_exp(
            forward[:, pos, :, None] + outgoing - log_partition
        )[:, :n_kinds].sum(axis=0)
        backward[:, pos] = np.logaddexp(
            backward[:, pos + 1, n_kinds:], _logsumexp(outgoing, axis=2)
        )
    return marginals, expected_transitions


class _Batch:
    """Candidate spans for a batch of training examples, indexed by line and by start token within the line."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], kinds: tuple[str, ...]
    ):
        lattice = TokenLattice([text for text, _ in examples])
        lengths, start_tokens, features = zip(*lattice.candidates())
        self.lengths = np.repeat(lengths, [len(group) for group in start_tokens])
        self.features, start_tokens = np.hstack(features), np.concatenate(start_tokens)
        line_starts = (
            np.maximum.accumulate(np.arange(len(lattice.breaks)) * lattice.breaks)[
                start_tokens
            ]
            + 1
        )
        self.lines = np.unique(line_starts, return_inverse=True)[1]
        self.places = start_tokens - line_starts

        doc_indices = lattice.owners[start_tokens]
        starts = lattice.starts[start_tokens]
        ends = lattice.ends[start_tokens + self.lengths - 1]
        self.truth = np.zeros((len(start_tokens), len(kinds)), bool)
        self.missed = 0
        for doc_index, (_, spans) in enumerate(examples):
            for span in spans:
                is_match = (
                    (doc_indices == doc_index)
                    & (starts == span.start)
                    & (ends == span.end)
                )
                self.truth[is_match, kinds.index(span.kind)] = True
                self.missed += not is_match.any()
        rows, true_kinds = np.nonzero(self.truth)
        prev_indices, next_indices = np.nonzero(
            (start_tokens + self.lengths)[rows, None] == start_tokens[rows]
        )
        self.true_touches = np.zeros((len(kinds), len(kinds)))
        np.add.at(
            self.true_touches, (true_kinds[prev_indices], true_kinds[next_indices]), 1
        )

    def expectations(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability for each kind, and the expected transition counts."""
        shape = (
            self.lines.max() + 1,
            (self.places + self.lengths).max(),
            MAX_TOKENS,
            len(model.kinds),
        )
        scores = np.full(shape, _IMPOSSIBLE_SCORE)
        scores[self.lines, self.places, self.lengths - 1] = model.scores(self.features)
        marginals, expected_transitions = compute_marginals(scores, model.touching)
        return (
            marginals[self.lines, self.places, self.lengths - 1],
            expected_transitions,
        )


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    """Compute ``exp`` with inputs clipped from below to avoid slow floating-point underflow."""
    return np.exp(np.maximum(values, -60), dtype=np.float32)


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        _clipped_exp(values - max_values).sum(axis=axis)
    ) + max_values.squeeze(axis)
