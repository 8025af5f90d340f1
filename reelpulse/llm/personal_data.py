"""Detect and redact personally identifiable information (PII).

Strict regexes match well-formed email addresses, IP addresses, card numbers and international phone numbers. A
semi-Markov conditional random field detects what they miss: other formats of those, credentials, national ids, dates
of birth, street addresses and names that follow a title or similar cue. Texts are processed without a shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm import planted_entities, semi_markov
from reelpulse.llm.frames import bounded_sample, text_bytes
from reelpulse.llm.semi_markov import Span, SpanModel
from reelpulse.llm.workers import apply_arrow_udf

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, by_pattern: BOOLEAN>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_CONTEXT_WORDS = 24


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = _digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_digits(match)) <= 15


# Regex and validator for each entity kind. The lookbehinds do not affect the matches: they only prevent the
# search from retrying at every position in a long run of characters.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def fit_to_labels(labelled_df: DataFrame, max_examples: int = 3000) -> SpanModel:
    """Train on at most ``max_examples`` rows of short ``text`` and ``spans`` with ``kind``, ``start`` and ``end``.

    Rows with null text and spans with a null field are skipped. A null ``spans`` array is treated as empty.
    """
    rows = bounded_sample(
        labelled_df.select("text", "spans").dropna(subset="text"), "text", max_examples
    ).collect()
    examples = [
        (
            text,
            [
                Span(span.kind, span.start, span.end)
                for span in spans or []
                if span and None not in span
            ],
        )
        for text, spans in rows
    ]
    labelled_kinds = {span.kind for _, spans in examples for span in spans}
    return semi_markov.train(
        examples, [*PATTERNS, *sorted(labelled_kinds - set(PATTERNS))]
    )


def fit_to_corpus(documents: DataFrame, examples: int = 3000) -> SpanModel:
    """Train without labels by inserting synthetic entities into short passages from at most ``examples`` documents."""
    words_sql = "split(coalesce(text, ''), ' ')"
    passage_sql = f"array_join(slice({words_sql}, 1 + pmod(hash(doc_id), size({words_sql})), {_CONTEXT_WORDS}), ' ') AS passage"
    sample = bounded_sample(
        documents.selectExpr("doc_id", passage_sql), "doc_id", examples
    )
    training_data = planted_entities.generate_synthetic_examples(
        [row.passage for row in sample.collect()], examples
    )
    return semi_markov.train(training_data, list(planted_entities.TEMPLATES))


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans`` with the PII found in the full ``text``, ordered by ``model.kinds`` and then by start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern`` flag for regex
    matches. Matches of the same pattern never overlap, and those that fail validation are dropped without a retry.
    Predicted spans are added unless regex matches already cover them. Null text has no spans. Rows are processed
    independently, and empty input yields empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    spans = apply_arrow_udf(
        documents,
        lambda texts: _detect_spans(texts, broadcast_model.value),
        _SPANS_TYPE,
        text_bytes("text"),
    )
    return documents.withColumn("spans", spans)


def redact(documents: DataFrame) -> DataFrame:
    """Replace ``spans`` in ``text`` with their kind, e.g. ``[email]``, merging overlaps. Null text stays null."""

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    redacted = apply_arrow_udf(
        documents, redact_batch, "BINARY", F.col("text").cast("binary"), F.col("spans")
    )
    return documents.withColumn("text", redacted.cast("string"))


def _detect_spans(texts: pa.Array, model: SpanModel) -> pa.Array:
    strings = [text.decode(errors="replace") for text in texts.to_pylist()]
    # Every regex match contains a digit or "@", so other texts skip the regexes. The model runs on all texts.
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    results = [[] for _ in strings]
    for index, (text, model_spans) in enumerate(zip(strings, model.decode(strings))):
        regex_spans, covered = (
            list(_iter_pattern_matches(text)) if may_match[index] else []
        ), np.zeros(len(text), bool)
        for span in regex_spans:
            covered[span.start : span.end] = True
        extra_spans = [
            span for span in model_spans if not covered[span.start : span.end].all()
        ]
        spans = [(*span, True) for span in regex_spans] + [
            (*span, False) for span in extra_spans
        ]
        results[index] = sorted(
            spans, key=lambda span: (model.kinds.index(span[0]), span[1:])
        )
    return pa.array(results, _ARROW_SPANS_TYPE)


def _iter_pattern_matches(text: str) -> Iterator[Span]:
    for kind, (pattern, is_valid) in PATTERNS.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _redact_text(content: bytes | None, spans: list[dict] | None) -> bytes | None:
    if not (content and spans):
        return content
    text = content.decode(errors="replace")
    parts = []
    offset = 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind']}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]]).encode()
