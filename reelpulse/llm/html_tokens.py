"""Tokenize HTML into tags and text nodes, each linked to its element. Malformed markup never raises an error."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

# Standard HTML elements, grouped by layout or parsing behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "p": BLOCK_TAGS - {"br"},
}
_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Boilerplate indicators: tag names, and keywords in a class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus foot footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended
    related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    trending""".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_ARTICLE_WORDS = frozenset(
    "article articles blog content entry news post posts stories story".split()
)
# Words that only describe an element's position or container type. Any other word next to a boilerplate keyword may
# indicate a topic, as in "side-effects".
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    """area bar block body bottom box button buttons col column container form icons inline inner item items left link
    links list main media page panel reader right section site slot text thread top unit user widget wrap
    wrapper""".split()
)
# Prior probability that text under a boilerplate keyword is content, without and with supporting evidence.
_UNLIKELY, _LIKELY = 0.05, 0.9
# Classes with these prefixes describe the layout or topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset(["category", "has", "no", "tag", "with", "without"])
# The title container is the smallest element holding the title and either a long text or a third of the page's text.
_SHORT_TEXT_WORDS = 20
_LONG_TEXT_WORDS = 80

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
_HIDING_STYLE = re.compile(r"display:\s*+none|visibility:\s*+hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{1,8})\d*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. After parsing, descendants inherit ``furniture``, ``article``, ``link`` and ``titled``.

    ``furniture`` flags boilerplate. ``marked`` means the tag itself identifies the element as boilerplate, and ``hint``
    is a class, id or role that suggests it may be.
    """

    name: str
    parent: "Element | None" = None
    block: str = "body"
    marked: bool = False
    hint: str = ""
    header: bool = False
    article: bool = False
    furniture: bool = False
    link: bool = False
    words: int = 0
    link_words: int = 0
    has_title: bool = False
    titled: bool = False


@dataclass(slots=True)
class Token:
    """An opening or closing tag of ``element`` or, if ``text`` is set, a text node directly inside it."""

    element: Element
    text: str | None = None
    words: int = 0

    @property
    def plain_words(self) -> int:
        """The word count, or zero for links and boilerplate."""
        return 0 if self.element.link or self.element.furniture else self.words


def tokenize(
    page: str, content_share: Callable[[str, float], float] = lambda hint, prior: prior
) -> list[Token]:
    """Return the page's tags and decoded text in order, skipping comments, scripts and styles. Runs in linear time.

    An element with a hint is classified as boilerplate if ``content_share(hint, prior)`` is below 0.5, where the prior
    is estimated from the page itself.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        builder.add_text(page[position : match.start()])
        position = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            builder.close(name)
        elif name not in _RAW_TEXT_TAGS:
            builder.open(name, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[name].search(page, position).end()
    builder.add_text(page[position:])
    builder.settle(content_share)
    return builder.tokens


class _TreeBuilder:
    def __init__(self):
        self.current = Element("html")
        self.elements = [self.current]
        self.tokens: list[Token] = []
        self.open_names = Counter()

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.tokens.append(token := Token(self.current, text, len(text.split())))
            self.current.words += token.words

    def open(self, name: str, attributes: str) -> None:
        while name in _CLOSED_BY.get(self.current.block, ()):
            self._leave(self.current.block)
        if name in _CLOSED_BY.get(self.current.name, ()):
            self._leave(self.current.name)
        element = Element(
            name,
            self.current,
            name if name in BLOCK_TAGS else self.current.block,
            *_classify_tag(name, attributes),
        )
        self.elements.append(element)
        self.tokens.append(Token(element))
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self.current = element
            self.open_names[name] += 1

    def close(self, name: str) -> None:
        if self.open_names[name]:
            self.tokens.append(Token(self._leave(name)))
        elif name in BLOCK_TAGS:
            self.open("br", "")

    def settle(self, content_share: Callable[[str, float], float]) -> None:
        """Aggregate word counts up the tree and propagate element flags to descendants.

        Every hint counts as boilerplate while locating the title container; each is then re-evaluated individually.
        """
        descendants = self.elements[1:]
        for element in reversed(descendants):
            element.link_words = (
                element.words if element.name == "a" else element.link_words
            )
            element.parent.words += element.words
            element.parent.link_words += element.link_words
            element.parent.has_title |= element.has_title or element.name in (
                "h1",
                "main",
            )
        for element in descendants:
            element.furniture = self._is_furniture(element, bool(element.hint))
            element.article = element.parent.article or (
                element.article and not element.furniture
            )
            element.link = element.parent.link or element.name == "a"
        self._titled_part().titled = True
        for element in descendants:
            element.titled |= element.parent.titled
            if element.furniture:
                flagged_by_hint = (
                    bool(element.hint)
                    and content_share(element.hint, _prior_content_share(element)) < 0.5
                )
                element.furniture = self._is_furniture(element, flagged_by_hint)

    def _is_furniture(self, element: Element, flagged_by_hint: bool) -> bool:
        """Check whether an element is boilerplate.

        The article containing the title, its wrappers and code listings are exempt unless their parent is boilerplate.
        """
        is_main = element.name == "article" or (
            2 * element.words > self.elements[0].words and element.name != "header"
        )
        is_exempt = (element.has_title and is_main) or (
            element.name == "span" and element.block == "pre"
        )
        is_flagged = (
            element.marked
            or flagged_by_hint
            or (element.header and not element.parent.article)
        )
        return element.parent.furniture or (is_flagged and not is_exempt)

    def _titled_part(self) -> Element:
        """Return the article or other container of the longest title, or the root if the page has no title."""
        word_counts = Counter()
        for token in self.tokens:
            word_counts[token.element] += token.plain_words
        for element in reversed(self.elements):
            word_counts[element.parent] += word_counts[element]
        root = self.elements[0]
        titles = (
            element
            for element in self.elements
            if element.name == "h1" and word_counts[element]
        )
        container = title = max(titles, key=word_counts.get, default=root)
        min_words = word_counts[title] + min(
            max(word_counts[root] / 3, _SHORT_TEXT_WORDS), _LONG_TEXT_WORDS
        )
        while container.parent and (
            container.parent.article
            if container.article
            else container.header or word_counts[container] < min_words
        ):
            container = container.parent
        return container

    def _leave(self, name: str) -> Element:
        while True:
            closed, self.current = self.current, self.current.parent
            self.open_names[closed.name] -= 1
            if closed.name == name:
                return closed


def _prior_content_share(element: Element) -> float:
    """Return the content prior: high if the hint may be a topic and labels prose in the title container or article."""
    topic_words = set(element.hint.split()).difference(
        _BOILERPLATE_WORDS, _HEADER_WORDS, _LAYOUT_WORDS
    )
    is_prose = element.name not in BLOCK_TAGS or 2 * element.link_words < element.words
    return (
        _LIKELY
        if topic_words and is_prose and (element.titled or element.article)
        else _UNLIKELY
    )


def _classify_tag(name: str, attributes: str) -> tuple[bool, str, bool, bool]:
    """Return ``(is_boilerplate, boilerplate_hint, is_page_header, is_article)`` for a tag."""
    if name in ("html", "body"):
        return False, "", False, False
    attrs = (
        {key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)}
        if attributes
        else {}
    )
    # Ignore heading ids, which are usually generated from the heading text.
    hint_keys = ("class", "role") if name in HEADING_TAGS else ("class", "id", "role")
    hint, is_page_header = _classify_names(
        " ".join(attrs[key] for key in hint_keys if key in attrs)
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    is_boilerplate = bool(is_hidden) or name in _BOILERPLATE_TAGS
    return (
        is_boilerplate,
        hint,
        name == "header" or is_page_header,
        "article" in (name, attrs.get("role")),
    )


@lru_cache(maxsize=1024)
def _classify_names(names: str) -> tuple[str, bool]:
    """Return the strongest boilerplate hint among class, id and role names, and whether any denotes a page header."""
    split_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    candidates = [
        words for words in split_names if _MODIFIER_WORDS.isdisjoint(words[:1])
    ]
    hints = (words for words in candidates if not _BOILERPLATE_WORDS.isdisjoint(words))
    hint = min(
        hints,
        key=lambda words: len(set(words) - _BOILERPLATE_WORDS - _LAYOUT_WORDS),
        default=[],
    )
    is_page_header = any(
        _HEADER_WORDS.intersection(words) and _ARTICLE_WORDS.isdisjoint(words)
        for words in candidates
    )
    return " ".join(hint), is_page_header
