"""Candidate span generation and span-level features for PII detection.

Every sequence of up to :data:`MAX_TOKENS` tokens on one line is a candidate. Features that depend only on a span's
start or end are computed once per token. The rest are updated incrementally as spans grow, vectorized over all starts.
"""

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import xxhash

MAX_TOKENS = 16
FEATURE_BITS = 18

MONTHS = "January February March April May June July August September October November December".split()
STREETS = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Place Way".split()
)
TITLES = "Mr Mrs Ms Dr Prof Frau Herr Mme Monsieur Madame Señor Señora".split()

# Keywords with a dedicated word shape, keyed by shape name.
_WORDS_BY_SHAPE = {
    "month": MONTHS,
    "street": STREETS,
    "title": TITLES,
    "credential": ["password", "passwd", "pwd", "token", "secret", "key", "bearer"],
    "birth": ["born", "birth", "birthday", "dob"],
    "call": ["call", "fax", "mobile", "phone", "tel"],
    "domain": ["com", "org", "net", "edu", "gov", "io"],
    "at": ["at"],
    "dot": ["dot"],
}
_SHAPE_BY_WORD = {
    word.lower(): shape for shape, words in _WORDS_BY_SHAPE.items() for word in words
}

_LOOKBACK_TOKENS = 4
_TEXT_SEPARATOR = "\n" * _LOOKBACK_TOKENS
_ACCESS_KEY_LENGTH = 20
# Bit flags for character classes and for the token types a span can contain.
_IN_WORD, _VISIBLE, _DIGIT, _UPPER, _LOWER = (np.uint8(1 << bit) for bit in range(5))
_TOKEN_FLAGS = [
    "space",
    "word",
    "capital",
    "number",
    "over 255",
    "mixed",
    "sign",
    "street",
    "month",
    "no year",
]
_TOKEN_FLAGS += "@.-+():/,"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenLattice:
    """A batch of texts tokenized into alphanumeric runs and single symbols.

    Each token has a text index in ``owners`` and start and end offsets. Line breaks are tokens that no span may
    contain, and they also separate consecutive texts.
    """

    def __init__(self, texts: Sequence[str]):
        joined_text = "".join(_TEXT_SEPARATOR + text for text in texts) + "\n" * (
            MAX_TOKENS + 1
        )
        starts, ends, self._words, classes = _tokenize(joined_text)
        offsets = np.cumsum(
            [
                len(_TEXT_SEPARATOR),
                *(len(text) + len(_TEXT_SEPARATOR) for text in texts),
            ]
        )
        first_token_indices = np.searchsorted(starts, offsets)
        self.owners = np.repeat(
            np.arange(-1, len(offsets)), np.diff([0, *first_token_indices, len(starts)])
        )
        self.starts, self.ends = (
            starts - offsets[self.owners],
            ends - offsets[self.owners],
        )

        # Features of ordinary words depend only on casing, so extract them once per casing pattern.
        is_special = (
            (classes & _DIGIT > 0)
            | (ends - starts == _ACCESS_KEY_LENGTH)
            | (classes & _IN_WORD == 0)
        )
        is_special |= _build_shape_word_mask()[_to_feature_ids(self._words)]
        _, unique_indices, inverse = np.unique(
            self._words * is_special + classes, return_index=True, return_inverse=True
        )
        features = np.array(
            [
                _extract_token_features(joined_text[starts[i] : ends[i]])
                for i in unique_indices
            ],
            np.uint64,
        )
        breaks, self._is_word, self._fine, self._coarse, self._digits, self._traits = (
            features.T.take(inverse, axis=1)
        )
        self.breaks = breaks > 0
        self._spaced = np.r_[
            True, (starts[1:] != ends[:-1]) | self.breaks[1:] | self.breaks[:-1]
        ].astype(np.uint64)
        self._before = self._word_before()

    def start_features(self) -> np.ndarray:
        """Return the feature ids shared by all spans starting at each token, one row per feature."""
        coarse = self._coarse
        space_before = self._spaced
        prev_word = self._words[self._before]
        features = [
            _combine_hashes(1, np.zeros_like(coarse)),
            _combine_hashes(2, np.roll(coarse, 1), space_before, coarse),
            _combine_hashes(
                3, space_before, np.roll(space_before, 1), np.roll(self._is_word, 2)
            ),
            _combine_hashes(4, prev_word, coarse),
            _combine_hashes(5, prev_word[self._before], prev_word),
        ]
        return _to_feature_ids(np.array(features))

    def end_features(self) -> np.ndarray:
        """Return the feature ids shared by all spans ending at each token, one row per feature."""
        space_after = np.roll(self._spaced, -1)
        features = [
            _combine_hashes(6, self._coarse, space_after, np.roll(self._coarse, -1)),
            _combine_hashes(
                7, space_after, np.roll(space_after, -1), np.roll(self._is_word, -2)
            ),
        ]
        return _to_feature_ids(np.array(features))

    def spans(self) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """Yield each span length in tokens, a mask of valid start tokens, and the span-level feature ids."""
        num_starts = len(self.breaks) - MAX_TOKENS
        fine, coarse, digit_counts, flags = np.zeros((4, num_starts), np.uint64)
        context_hash = _combine_hashes(8, self._coarse[self._before[:num_starts]])
        is_valid = np.ones(num_starts, bool)
        initial = self._fine, self._coarse, self._traits
        continuation = tuple(values ^ self._spaced for values in initial)
        for length in range(1, MAX_TOKENS + 1):
            end_slice = slice(length - 1, length - 1 + num_starts)
            next_fine, next_coarse, next_flags = (
                values[end_slice]
                for values in (continuation if length > 1 else initial)
            )
            for state, value in (
                (fine, next_fine),
                (coarse, next_coarse),
                (context_hash, next_coarse),
            ):
                state ^= value
                state *= _HASH_MULTIPLIER
            digit_counts += self._digits[end_slice]
            flags |= next_flags
            is_valid = is_valid & ~self.breaks[end_slice]
            flags_hash = flags * _HASH_MULTIPLIER
            digits_hash = (flags_hash + np.minimum(digit_counts, 20)) * _HASH_MULTIPLIER
            size_bucket = np.frexp(
                (self.ends[end_slice] - self.starts[:num_starts]).astype(np.float32)
            )[1]
            size_ids = _to_feature_ids(
                _combine_hashes(8 + length, np.arange(64, dtype=np.uint64))
            )
            yield length, is_valid, [
                *map(
                    _to_feature_ids,
                    (fine, coarse, context_hash, flags_hash, digits_hash),
                ),
                size_ids[size_bucket],
            ]

    def candidates(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each span length in tokens, the candidates' start token indices, and one row of ids per feature."""
        start_features = self.start_features()
        end_features = self.end_features()
        for length, is_valid, features in self.spans():
            starts = np.flatnonzero(is_valid)
            span_features = (ids[starts] for ids in features)
            yield length, starts, np.vstack(
                [
                    start_features[:, starts],
                    end_features[:, starts + length - 1],
                    *span_features,
                ]
            )

    def _word_before(self) -> np.ndarray:
        """Return the index of the previous word or line break in each token's lookback window, or 0 (a line break)."""
        indices = np.arange(len(self.owners))
        nearest = np.maximum.accumulate(
            np.r_[0, np.where((self._is_word > 0) | self.breaks, indices, 0)[:-1]]
        )
        return np.where(indices - nearest <= _LOOKBACK_TOKENS, nearest, 0)


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's start, end, case-insensitive hash, and character class flags with a capitalization bit."""
    code_points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(
        np.intp
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    hash_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    class_lookup[alphabet], hash_lookup[alphabet] = zip(
        *map(_classify_character, alphabet.tolist())
    )

    classes = class_lookup[code_points]
    continues_word = np.r_[False, classes[1:] & classes[:-1] & _IN_WORD > 0, False]
    is_visible = classes & _VISIBLE > 0
    starts = np.flatnonzero(is_visible & ~continues_word[:-1])
    ends = np.flatnonzero(is_visible & ~continues_word[1:]) + 1
    # Spaces hash to 0, so summing from one start to the next covers only the token. The position-weighted sum
    # makes the token hash sensitive to character order.
    char_hashes = hash_lookup[code_points]
    hash_sums = np.add.reduceat(char_hashes, starts)
    weighted_sums = np.add.reduceat(
        char_hashes * np.arange(len(char_hashes), dtype=np.uint64), starts
    )
    hashes = _combine_hashes(
        0, hash_sums, weighted_sums - hash_sums * starts.astype(np.uint64)
    )
    return (
        starts,
        ends,
        hashes,
        np.bitwise_or.reduceat(classes, starts) | (classes[starts] & _UPPER) << 2,
    )


@cache
def _classify_character(point: int) -> tuple[int, int]:
    """Return the character class flags and case-insensitive hash of a code point."""
    character = chr(point)
    if character.isspace() and character != "\n":
        return 0, 0
    case = (
        _UPPER
        if character.isupper()
        else _LOWER * (character.islower() or character.istitle())
    )
    classes = (
        _VISIBLE
        | _IN_WORD * character.isalnum()
        | _DIGIT * character.isdecimal()
        | case
    )
    return classes, _hash(character.lower())


@cache
def _build_shape_word_mask() -> np.ndarray:
    """Build a mask over hashed word ids marking keywords with a dedicated shape. False positives are possible."""
    return (
        np.bincount(
            _to_feature_ids(_tokenize(" ".join(_SHAPE_BY_WORD))[2]),
            minlength=1 << FEATURE_BITS,
        )
        > 0
    )


@lru_cache(maxsize=1 << 15)
def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's line break and word indicators, fine and coarse shape hashes, digit count and flag bitmask."""
    num_digits = sum(map(str.isdecimal, token))
    size_bucket = len(token).bit_length()
    if num_digits == len(token):
        coarse = "number"
        fine = f"number {min(num_digits, 20)}"
        is_year = num_digits == 4 and token[:2] in ("19", "20")
        flags = {
            coarse,
            "over 255" if num_digits > 3 or int(token) > 255 else "",
            "" if is_year else "no year",
        }
    elif num_digits or (
        token.upper().startswith("AKIA") and len(token) == _ACCESS_KEY_LENGTH
    ):
        coarse, fine, flags = (
            "mixed",
            f"mixed {size_bucket} {token.isupper()} {token[0].isalpha()}",
            {"mixed"},
        )
    elif token.isalnum():
        case = "capital" if token[0].isupper() else "word"
        coarse = _SHAPE_BY_WORD.get(token.lower(), case)
        fine, flags = f"{coarse} {case} {token.isupper()}", {coarse, case}
    else:
        coarse = fine = token.lower()
        flags = {token if token in _TOKEN_FLAGS else "sign"}
    bitmask = sum(1 << bit for bit, flag in enumerate(_TOKEN_FLAGS) if flag in flags)
    return (
        token == "\n",
        token.isalnum(),
        _hash(f"fine {fine}"),
        _hash(coarse),
        num_digits,
        bitmask,
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"))


def _combine_hashes(seed: int, *parts: np.ndarray) -> np.ndarray:
    state = np.uint64(_hash(str(seed)))
    for part in parts:
        state = ((state ^ state >> np.uint64(29)) + part) * _HASH_MULTIPLIER
    return state


def _to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
