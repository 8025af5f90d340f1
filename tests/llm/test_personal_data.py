"""Tests for PII regex matching and model accuracy. All addresses, numbers, names and credentials are synthetic."""

import math
import random
import re

import numpy as np
import pytest

from reelpulse.llm import personal_data, planted_entities
from reelpulse.llm.semi_markov import Span, viterbi_decode, compute_marginals, train
from reelpulse.llm.span_features import TokenLattice
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, records, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn = sum(
        int(part)
        for i, digit in enumerate(reversed(digits))
        for part in str(digit * (1 + i % 2))
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def enumerate_segmentations(
    start: int, stop: int, max_len: int, n_kinds: int
) -> list[list[tuple]]:
    if start == stop:
        return [[]]
    heads = [
        (end, start, kind)
        for end in range(start + 1, min(start + max_len, stop) + 1)
        for kind in range(n_kinds)
    ]
    paths = [
        [head, *tail]
        for head in heads
        for tail in enumerate_segmentations(head[0], stop, max_len, n_kinds)
    ]
    return paths + enumerate_segmentations(start + 1, stop, max_len, n_kinds)


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return personal_data.fit_to_corpus(documents)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 2))
    transitions = rng.normal(size=(2, 2))
    scores[np.add.outer(range(6), range(3)) >= 6] = -1e4
    paths = enumerate_segmentations(0, 6, 3, 2)
    path_scores = [
        sum(scores[start, stop - start - 1, kind] for stop, start, kind in path)
        + sum(
            transitions[prev[2], curr[2]]
            for prev, curr in zip(path, path[1:])
            if prev[0] == curr[1]
        )
        for path in paths
    ]
    segments = {
        (stop, pos, kind, scores[pos, stop - pos - 1, kind])
        for path in paths
        for stop, pos, kind in path
    }
    assert [
        segment[:3] for segment in viterbi_decode(list(segments), transitions)
    ] == paths[np.argmax(path_scores)]

    expected = np.zeros_like(scores)
    normalizer = np.exp(path_scores).sum()
    for path, path_score in zip(paths, path_scores):
        for stop, start, kind in path:
            expected[start, stop - start - 1, kind] += math.exp(path_score) / normalizer
    assert compute_marginals(scores[None], transitions)[0][0] == pytest.approx(
        expected, abs=1e-5
    )


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        "1",
        "25",
        "256",
        "007",
        "4111 ",
        "4242",
        *"..- +(@a",
        "b.c",
        *"_é🙂\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0001.2.3.4",
        "🙂 4242-4242-4242-4242",
    ]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(6, 19)], k=40)) for _ in range(1000)
    ]
    for row in records(
        personal_data.find_personal_data(make_documents_df(spark, texts), model)
    ):
        expected = [
            (kind, *match.span(), True)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, row["text"] or "")
            if is_valid_match(kind, match[0])
        ]
        assert [
            tuple(span.values()) for span in row["spans"] if span["by_pattern"]
        ] == expected


def test_accuracy_on_held_out_examples(model):
    examples = planted_entities.generate_synthetic_examples(
        [" ".join(generate_words(seed, 20)) for seed in range(200)], 1000, seed=1
    )
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    decoded = model.decode([text for text, _ in examples])
    predicted = {(i, span) for i, spans in enumerate(decoded) for span in spans}
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_pruned_decoding_matches_unpruned_decoding(model):
    texts = [
        text
        for text, _ in planted_entities.generate_synthetic_examples(
            [" ".join(generate_words(3, 30))], 60, seed=2
        )
    ] + EDGE_CASE_TEXTS[1:]
    lattice = TokenLattice(texts)
    segments = [[] for _ in texts]
    for length, starts, features in lattice.candidates():
        for start, scores in zip(starts.tolist(), model.scores(features).tolist()):
            segments[lattice.owners[start]] += [
                (start + length, start, *scored) for scored in enumerate(scores)
            ]
    best_paths = (
        viterbi_decode(text_segments, model.touching) for text_segments in segments
    )
    assert model.decode(texts) == [
        [
            (model.kinds[kind], lattice.starts[start], lattice.ends[stop - 1])
            for stop, start, kind, _ in path
        ]
        for path in best_paths
    ]
    assert model.decode(texts) == [model.decode([text])[0] for text in texts]


def test_breaks_ties_by_later_end_then_shorter_span_then_higher_kind_index():
    tied = [(2, 0, 1, 1.0), (3, 0, 1, 1.0), (3, 1, 0, 1.0), (3, 1, 1, 1.0)]
    assert viterbi_decode(tied, np.zeros((2, 2))) == [tied[-1]]


def test_accuracy_on_handwritten_sentences(model):
    sentences = [
        "The parcel went to «48 Alder Lane» by mistake.",
        "If the line is busy, try «555-010-0142» after lunch.",
        "Our thanks go to Frau «Imara Quell», who kept the minutes.",
        "Signed, «Tobin Harrow»",
        "The gateway answers on «2001:db8::1» only.",
        "She was born on «14 March 1971» in a small town.",
        "His form lists «078-05-1120» twice.",
        "They charged «4111 1111 1111 1112» and it bounced.",
        "Set pwd=«9c41be07aa3f» before the first start.",
        "Reach me as «tobin (at) example (dot) net» any time.",
        "Sales rose in 2019 2020 2021 2022 alike.",
        "Chapter 12 covers the Northern Alps in 48 pages.",
        "The train leaves at 07:45 from platform 3.",
        "Add 2.5 kg of flour and 300 ml of milk.",
        "Blue Harbour won 3-1 on 14 March 2021.",
    ]
    texts = [re.sub("[«»]", "", sentence) for sentence in sentences]
    predicted = [
        [text[span.start : span.end] for span in spans]
        for text, spans in zip(texts, model.decode(texts))
    ]
    errors = [
        pair
        for pair in zip(sentences, predicted)
        if re.findall("«(.*)»", pair[0]) != pair[1]
    ]
    assert len(errors) <= 3, errors


def test_redacts_handwritten_sentences_and_very_long_texts(spark, model):
    non_pii_text = "Released under the Example License, Version 2.0 on 2021-03-04 for $1,250.50 at 10:30."
    long_text = "x" * 500_000 + " " + "9" * 50_000 + " and " + "12, " * 20_000
    cases = {
        "Ask Dr. Imara Quell at 12 Larch Road or call (555) 010-0199.": "Ask Dr. [name] at [address] or call [phone].",
        "Write to quell [at] example [dot] org, or quell@example.org": "Write to [email], or [email]",
        "The log has password=3fa9c1d27be04 from 192.0.2.7": "The log has password=[secret] from [ip]",
        non_pii_text: non_pii_text,
        f"{long_text} end@example.org": f"{long_text} [email]",
        None: None,
    }
    detected_df = personal_data.find_personal_data(
        with_conflicting_columns(make_documents_df(spark, [*cases] * 2), "spans"), model
    )
    assert collect_sorted_tuples(
        personal_data.redact(detected_df), "doc_id", "text"
    ) == list(enumerate([*cases.values()] * 2))


def test_does_not_flag_prose_or_licence_lines(documents, model):
    flagged_df = personal_data.find_personal_data(documents, model).selectExpr(
        "size(spans) > 0 AS flagged",
        r"text RLIKE r'@|[0-9]{3}|[0-9]\.[0-9]+\.[0-9]|(?i)token =' AS planted",
    )
    assert set(collect_sorted_tuples(flagged_df)) == {(False, False), (True, True)}


def test_learns_new_entity_kind_from_labels(spark):
    def make_example(i: int) -> tuple:
        label, offset = ("badge", 0) if i % 2 else ("shelf", 1)
        return (
            f"the {label} B-{1000 + i} was seen",
            [{"kind": "badge", "start": 10, "end": 16}][offset:],
        )

    schema = "text STRING, spans ARRAY<STRUCT<kind STRING, start INT, end INT>>"
    model = personal_data.fit_to_labels(
        make_df(
            spark, schema, [*map(make_example, range(300)), (None, None), ("7", None)]
        )
    )
    assert model.decode(["my badge B-7777 is lost", "my shelf B-7777 is full"]) == [
        [("badge", 9, 15)],
        [],
    ]


def test_cues_are_case_insensitive(spark, model):
    # The email address and name are synthetic.
    texts = ["write to jane AT example DOT com", "ask dr. Imara Quell for it"]
    redacted_df = personal_data.redact(
        personal_data.find_personal_data(make_documents_df(spark, texts), model)
    )
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (0, "write to [email]"),
        (1, "ask dr. [name] for it"),
    ]


def test_long_tokens_adjacent_to_cue_are_not_truncated():
    text = f"{'a' * 300}={'b' * 300}:\n\n{'c' * 300}"
    lattice = TokenLattice([text])
    assert (lattice.ends - lattice.starts)[~lattice.breaks].tolist() == [
        300,
        1,
        300,
        1,
        300,
    ]


def test_learns_and_detects_labelled_spans_without_cues(spark):
    # The names are synthetic.
    rows = [
        (f"we met {word.title()} today", [("name", 7, 7 + len(word))])
        for word in generate_words(0, 200)
    ]
    rows += [(f"we left {word} today", []) for word in generate_words(1, 100)]
    schema = "text STRING, spans ARRAY<STRUCT<kind STRING, start INT, end INT>>"
    model = personal_data.fit_to_labels(make_df(spark, schema, rows))
    detected_df = personal_data.find_personal_data(
        make_documents_df(spark, ["we met Imara there", "we left early", None]), model
    )
    redacted = collect_sorted_tuples(
        personal_data.redact(detected_df), "doc_id", "text"
    )
    assert redacted == [(0, "we met [name] there"), (1, "we left early"), (2, None)]


def test_warns_when_labelled_span_is_not_a_valid_segment():
    with pytest.warns(UserWarning, match="1 labelled spans"):
        train([("two\nlines", [Span("name", 0, 9)])], ["name"])


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_sorted_tuples(
            personal_data.find_personal_data(
                empty_df, personal_data.fit_to_corpus(empty_df, examples=50)
            )
        )
        == []
    )
