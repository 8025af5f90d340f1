"""Main-text extraction as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, and a linear scan finds the contiguous span with the highest total.
Weights are learned from labelled pages: a word's score is the fraction of words of its kind inside the content region,
and a tag's penalty is proportional to the fraction of tags of its kind outside it. Tokens are classified by block type,
by whether they are links or boilerplate such as menus and adverts, and by their position relative to the page's title
and article markup. A class or id is only a boilerplate hint; its reliability is learned from ground-truth text.
"""

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.frames import bounded_sample, text_bytes
from reelpulse.llm.html_tokens import BLOCK_TAGS, HEADING_TAGS, Token, tokenize
from reelpulse.llm.workers import apply_arrow_udf, ship_package

# Block types that typically contain prose.
_PROSE_TAGS = HEADING_TAGS.union(
    "blockquote br dd dl dt figcaption figure inline li ol p pre table tbody td th tr ul".split()
)
# Smoothing pseudocount: the prior is weighted as this many observed tokens of each kind.
_PRIOR_TOKENS = 20
_COUNTS_SCHEMA = "is_word BOOLEAN, zone STRING, titled BOOLEAN, role STRING, block STRING, inside LONG, total LONG"


class TokenKind(NamedTuple):
    """Features that determine a token's weight. ``zone`` is inside or outside the article markup, or unmarked."""

    is_word: bool
    zone: str
    titled: bool
    role: str
    block: str


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from (content, total) counts per token kind. ``tag_cost`` is the maximum tag penalty."""

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = 3.25

    def of(self, kind: TokenKind) -> float:
        """Return the score of a single word or tag."""
        content_share = self._share(kind, _prior_content_share(kind))
        return content_share if kind.is_word else self.tag_cost * (content_share - 1)

    def content_share(self, hint: str, prior: float) -> float:
        """Estimate the fraction of words that are content in elements with this boilerplate hint."""
        return self._share(_kind_for_hint(hint), prior)

    def _share(self, kind: TokenKind, prior: float) -> float:
        content_count, total_count = self.counts.get(kind, (0, 0))
        return (content_count + _PRIOR_TOKENS * prior) / (total_count + _PRIOR_TOKENS)


def fit_weights(
    pages: DataFrame, label: str | None = None, max_pages: int = 5000
) -> TokenWeights:
    """Fit weights on at most ``max_pages`` rows of ``html``, sampled by content hash.

    ``label`` names a column of ground-truth main text. If it is omitted or null, pages are labelled from their article
    markup, and pages without such markup are skipped. Every page is also counted as unmarked, to train the weights for
    pages without article markup. If no page is labelled, the weights fall back to the priors.
    """
    label_col = F.col(label).cast("string") if label else F.lit(None).cast("string")
    sample = bounded_sample(
        pages.select(text_bytes("html").alias("html"), label_col.alias("known")),
        "html",
        max_pages,
    )
    ship_package(pages.sparkSession)
    counts = (
        sample.repartition(pages.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(_count_kinds, _COUNTS_SCHEMA)
        .groupBy(*TokenKind._fields)
        .sum("inside", "total")
    )
    return TokenWeights({TokenKind(*row[:-2]): row[-2:] for row in counts.collect()})


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add ``text``, the main text of the full ``html``, and ``n_chars``, its length in code points, without a shuffle.

    The text consists of the blocks overlapping the highest-scoring region, excluding boilerplate. HTML entities are
    decoded, whitespace is collapsed within each block, and blocks are joined by ``\\n``. Null and boilerplate-only pages
    produce empty text. Ties go to the first region. Empty input produces empty output. Existing ``text`` and
    ``n_chars`` columns are replaced; all others are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(page.decode(errors="replace"), weights)
            for page in html_batch.to_pylist()
        )
        return pa.array(texts, pa.string())

    with_text = pages.withColumn(
        "text", apply_arrow_udf(pages, extract_batch, "STRING", text_bytes("html"))
    )
    return with_text.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(page: str, weights: TokenWeights = TokenWeights()) -> str:
    """Extract the main text from a single HTML page."""
    tokens = tokenize(page, weights.content_share)
    kinds = _classify_tokens(tokens, _has_marked_article(tokens))
    weight_by_kind = {kind: weights.of(kind) for kind in set(kinds)}
    region = find_best_region(
        weight_by_kind[kind] * _token_size(token) for kind, token in zip(kinds, tokens)
    )
    blocks = (
        text
        for indices, text in _iter_text_blocks(tokens)
        if indices[0] < region.stop and indices[-1] >= region.start
    )
    return "\n".join(blocks)


def find_best_region(scores: Iterable[float]) -> range:
    """Find the first maximum-sum subarray with Kadane's algorithm. The range is empty if no score is positive."""
    best_region, best_sum = range(0), 0.0
    start, running_sum = 0, 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, i + 1)
            best_sum = running_sum
    return best_region


def _kind_for_hint(hint: str) -> TokenKind:
    return TokenKind(True, "unmarked", False, "hint", hint)


def _token_size(token: Token) -> int:
    """Return the token's weight multiplier: 1 for a tag, or the word count for text.

    Within the article or title container, boilerplate counts only its outer tags and tags wrapping the title count as
    zero, so neither splits the content region.
    """
    element = token.element
    parent = token.element.parent
    if (
        parent
        and (parent.titled or parent.article)
        and (parent.furniture or element.has_title and token.text is None)
    ):
        return 0
    return 1 if token.text is None else token.words


def _has_marked_article(tokens: list[Token]) -> bool:
    """Check whether article markup contains the title or over a third of the text, which rules out teasers."""
    article_tokens = [
        token for token in tokens if token.element.article and token.plain_words
    ]
    if any(token.element.block == "h1" for token in article_tokens):
        return True
    return 3 * sum(token.words for token in article_tokens) > sum(
        token.plain_words for token in tokens
    )


def _classify_tokens(tokens: list[Token], has_article: bool) -> list[TokenKind]:
    kinds = []
    for token in tokens:
        element = token.element
        is_word = token.text is not None
        zone = (
            "unmarked"
            if not has_article
            else "inside" if element.article else "outside"
        )
        role = "furniture" if element.furniture else "link" if element.link else "plain"
        is_inline = not (
            is_word
            or element.link
            or element.name in BLOCK_TAGS
            or element.block in ("html", "body")
        )
        kinds.append(
            TokenKind(
                is_word,
                zone,
                element.titled,
                role,
                "inline" if is_inline else element.block,
            )
        )
    return kinds


def _prior_content_share(kind: TokenKind) -> float:
    if kind.role == "furniture":
        return 0.001 if kind.is_word else 0.9 if kind.zone == "inside" else 0.3
    if kind.zone == "outside":
        return 0.05
    if kind.zone == "inside" and kind.titled:
        return 0.95
    if kind.role == "link" or (kind.is_word and not kind.titled):
        return 0.1 if kind.is_word else 0.5
    return 0.95 if kind.block in _PROSE_TAGS else 0.8 if kind.is_word else 0.3


def _iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[list[int], str]]:
    """Yield the text token indices and joined text of each block that contains non-boilerplate words."""
    candidate_indices = (
        i
        for i, token in enumerate(tokens)
        if _is_block_boundary(token) or _is_content(token)
    )
    for is_boundary, group in itertools.groupby(
        candidate_indices, lambda i: tokens[i].text is None
    ):
        indices = list(group)
        if not is_boundary and (
            words := "".join(tokens[i].text for i in indices).split()
        ):
            yield indices, " ".join(words)


def _is_block_boundary(token: Token) -> bool:
    return token.text is None and token.element.name in BLOCK_TAGS


def _is_content(token: Token) -> bool:
    return token.text is not None and not token.element.furniture


def _find_labelled_region(tokens: list[Token], label_text: str | None) -> range:
    """Return the token range spanning the labelled main text, including the tags of its first and last paragraphs."""

    def is_prose_markup(i: int) -> bool:
        token = tokens[i]
        return (
            not (token.words or token.element.furniture)
            and token.element.block in _PROSE_TAGS
        )

    if label_text is None and _has_marked_article(tokens):
        text_indices = (
            i for i, token in enumerate(tokens) if token.words and _is_content(token)
        )
        indices = [
            i
            for i in text_indices
            if tokens[i].element.article and tokens[i].element.titled
        ]
    else:
        label_lines = {
            " ".join(line.split()) for line in (label_text or "").split("\n")
        }
        indices = [
            i
            for block_indices, text in _iter_text_blocks(tokens)
            if text in label_lines
            for i in block_indices
        ]
    if not indices:
        return range(0)
    first = min(
        itertools.takewhile(is_prose_markup, range(indices[0] - 1, -1, -1)),
        default=indices[0],
    )
    last = max(
        itertools.takewhile(is_prose_markup, range(indices[-1] + 1, len(tokens))),
        default=indices[-1],
    )
    return range(first, last + 1)


def _iter_hinted_texts(tokens: list[Token]) -> Iterator[tuple[str, Token]]:
    """Yield ``(hint, token)`` for each text token under a boilerplate hint, using the innermost hint."""
    hint_by_element = {}
    for token in tokens:
        hint = hint_by_element.setdefault(
            token.element,
            token.element.hint or hint_by_element.get(token.element.parent),
        )
        if hint and token.words:
            yield hint, token


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for page, label in zip(batch["html"], batch["known"]):
            tokens = tokenize(page.as_py().decode(errors="replace"))
            if not (region := _find_labelled_region(tokens, label.as_py())):
                continue
            if label_text := " ".join((label.as_py() or "").split()):
                for hint, token in _iter_hinted_texts(tokens):
                    total_counts[_kind_for_hint(hint)] += token.words
                    content_counts[_kind_for_hint(hint)] += token.words * (
                        " ".join(token.text.split()) in label_text
                    )
            for has_article in {False, _has_marked_article(tokens)}:
                for i, (kind, token) in enumerate(
                    zip(_classify_tokens(tokens, has_article), tokens)
                ):
                    total_counts[kind] += _token_size(token)
                    if i in region and (token.text is None or _is_content(token)):
                        content_counts[kind] += _token_size(token)
    if total_counts:
        yield pa.RecordBatch.from_pylist(
            [
                kind._asdict() | {"inside": content_counts[kind], "total": count}
                for kind, count in total_counts.items()
            ]
        )
