"""Generate training examples for an unlabelled corpus by inserting synthetic entities and hard negatives into its text.

All values are randomly generated from templates, so none belongs to a real person or system.
"""

import random
import re
import string
from collections.abc import Sequence

from reelpulse.llm.semi_markov import Span
from reelpulse.llm.span_features import MONTHS, STREETS, TITLES

# Template syntax: «» delimit the entity, {a|b} picks an alternative, and {d3} or {d1-4} generate that many
# characters from an alphabet below. {word} and {Word} are sampled from the surrounding passage, and {octet}, {year},
# {month}, {street} and {title} generate a random value of that type.
_ALPHABETS = {
    "d": string.digits,
    "x": string.digits + "abcdef",
    "l": string.ascii_lowercase,
    "L": string.ascii_uppercase,
    "U": string.digits + string.ascii_uppercase,
    "b": string.digits + string.ascii_letters,
}
TEMPLATES = {
    "email": [
        "«{word}{|.|_|-|+}{d1-4}@{l3-8}{d0-1}.{word}.{com|org|net}»",
        "{|mailto:|<}«{l2-9}{|.|_}{word}@{l3-9}.{com|org|edu|io|de|co.uk}»",
        "«{word} {at|AT|[at]|(at)} {l3-9} {dot|DOT|[dot]|(dot)} {com|org|net}»",
    ],
    "ip": [
        "«{octet}.{octet}.{octet}.{octet}»",
        "«{octet}.{octet}.{octet}.{octet}»{|:8080|/24}",
        "«{x4}:{x3-4}:{x4}:{x1-4}:{x1-4}:{x4}:{x3-4}:{x4}»",
        "«{2001|fe80|fd{x2}}{|:{x3-4}|:{x3-4}:{x1-4}}::{x1-4}»",
    ],
    "card": [
        "«{d16}»",
        "«{d15-16}»",
        "«{d4} {d4} {d4} {d4}»",
        "«{d4}-{d4}-{d4}-{d4}»",
        "«{d4} {d6} {d5}»",
    ],
    "phone": [
        "«{+1 |+1 |}({d3}) {d3}-{d4}»",
        "«+{d1-2} {d2-3} {d3-4} {d4}»",
        "«+{d11-12}»",
        "«{d3}-{d3}-{d4}»",
        "«{d3}.{d3}.{d4}»",
        "{call|Tel:|Tel.|phone:|Fax:|mobile} «0{d2-4}{ |-|/|}{d6-8}»",
    ],
    "secret": [
        '{token|secret|api_key|TOKEN}{ = |=|: }"«{x32-40}»"',
        "{token|SECRET|TOKEN|KEY}{ = |=|: }{\"|'|}«{U24-40}»",
        "{password|passwd|pwd|Password|secret}{=|=| = |: }«{x8-24}»",
        "{password|api_key|token}{=| = |: }«{b8-40}»",
        "Bearer «{b24-48}»",
        "«AKIA{U16}»",
    ],
    "national_id": ["{|SSN |SSN: }«{d3}-{d2}-{d4}»"],
    "birth_date": [
        "{born|born on|DOB:|date of birth:|birthday} «{year}-{d2}-{d2}»",
        "{born|born on|DOB:|date of birth:|birthday} «{d2}/{d2}/{year}»",
        "{born|born on|Born} «{d1-2} {month} {year}»",
        "{born|born on|Born} «{month} {d1-2}, {year}»",
    ],
    "address": [
        "«{d1-4} {Word} {street}»",
        "«{d1-4} {Word} {Word} {street}»",
        "«{d1-4} {Word} {street}, {Word}, {L2} {d5}»",
    ],
    "name": [
        "{title}{.|} «{Word} {Word}»",
        "{title}{.|} «{Word}» {word}",
        "{my name is|My name is|Name:|Dear|Signed,|Sincerely,} «{Word} {Word}»",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    "{d1-7}",
    "{d1-4} {Word} {Word}",
    "{Word} {Word}{,|} {version|Version|release|chapter} {d1}{|.0|.1.2}",
    "{L2-4} {L2}{-| }{L2} {d1}.{d1}",
    "{v|}{d1-2}.{d1-2}.{d1-2}",
    "{d1-2}.{d1}.{d5}.{d1-4}",
    "{in|since|Copyright|(c)} {year}{|, {Word} {Word}}",
    "{year}-{year}",
    "{year} {year} {year} {year}",
    "{|on |updated }{year}-{d2}-{d2}",
    "{|on }{d2}/{d2}/{year}",
    "{|on }{d1-2} {month} {year}",
    "{|on }{month} {d1-2}, {year}",
    "{|at }{d2}:{d2}{|:00|:45}",
    "{$|€|}{d1-3},{d3}{|,000|.50}",
    "{+|-|}{d1-3}.{d1-6}{%||| km}",
    "{d1-3}, {d1-3}, {d1-3} {d1-4} {d1-3}",
    "ISBN 978-{d1}-{d3}-{d5}-{d1}",
    "{order|invoice|no.|page|id} {|#}{d4-10}",
    "{commit|checksum|sha} {x7-40}",
    "{word}{=| = }{d1-3}",
    '{word} = "{word}"',
    "{Word}: {Word} {Word}",
    "{L1-3}{d1-4}",
    "https://{word}.{com|org}/{word}/{d1-5}",
    "@{word}",
    "the {name|dot|key|token} {word} {Word}",
]

_POSSIBLE_PII_PATTERN = re.compile(
    rf"[0-9@=:]|\b(?:(?i:{'|'.join(TITLES)}|Dear|name|dot)\b|AKIA)"
)
_FILLER_WORDS = "Please write to us at the office, or ask for more on this and other matters. It was sent by them".split()
_PLACEHOLDER_PATTERN = re.compile(r"\{([^{}]*)\}")
_CHAR_SPEC_PATTERN = re.compile(r"([a-zA-Z])(\d+)(?:-(\d+))?")
_CONTEXT_WORDS = 8


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` short texts with labelled spans, skipping passages that may contain real PII."""
    rng = random.Random(seed)
    contexts = [
        words
        for text in passages
        if not _POSSIBLE_PII_PATTERN.search(text) and (words := text.split())
    ]
    sampled_contexts = (
        rng.choice(contexts) if contexts and index % 4 else _FILLER_WORDS
        for index in range(count)
    )
    return [_generate_example(context, rng) for context in sampled_contexts]


def _generate_example(context: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    start = rng.randrange(len(context))
    parts = [
        (word, None)
        for word in (context * 2)[start : start + rng.randint(0, _CONTEXT_WORDS)]
    ]
    vocabulary = [
        letters
        for word in context
        if (letters := "".join(filter(str.isalpha, word)).lower())
    ] or ["word"]
    for _ in range(2):
        kind = rng.choice(list(TEMPLATES)) if rng.random() < 0.6 else None
        value = _fill_template(
            rng.choice(TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), vocabulary, rng
        )
        context_word = rng.choice(context)
        suffix = rng.choice(
            [
                "",
                "",
                ".",
                ",",
                context_word[len(context_word.rstrip(string.punctuation)) :],
            ]
        )
        parts.insert(rng.randint(0, len(parts)), (value + suffix, kind))

    text, spans = "", []
    for part, kind in parts:
        if kind:
            spans.append(
                Span(kind, len(text) + part.index("«"), len(text) + part.index("»") - 1)
            )
            part = part.replace("«", "").replace("»", "")
        text += part + " "
    return text.rstrip(), spans


def _fill_template(template: str, vocabulary: list[str], rng: random.Random) -> str:
    choices = {"word": vocabulary, "month": MONTHS, "street": STREETS, "title": TITLES}
    choices |= {"octet": range(256), "year": range(1930, 2030)}

    def expand_placeholder(match: re.Match) -> str:
        if "|" in match[1]:
            return rng.choice(match[1].split("|"))
        if spec := _CHAR_SPEC_PATTERN.fullmatch(match[1]):
            return "".join(
                rng.choices(
                    _ALPHABETS[spec[1]],
                    k=rng.randint(int(spec[2]), int(spec[3] or spec[2])),
                )
            )
        value = str(rng.choice(choices[match[1].lower()]))
        return value.capitalize() if match[1].istitle() else value

    while _PLACEHOLDER_PATTERN.search(template):
        template = _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
    return template
