"""Test that the highest-scoring region is the article text, across synthetic page layouts and malformed HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelpulse.llm import jobs
from reelpulse.llm.main_text import (
    TokenWeights,
    find_best_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

FIRST, SECOND, CHATTER = (" ".join(generate_words(seed, 40)) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/a?x>y'>Some link</a>" * 8 + "</ul>"
ARTICLE_HTML = f"""<h1>Fish &amp; chips</h1>
    <p>{FIRST}<div class='ad-slot'><a>Buy now</a></div><p><a>See</a>  <i>al</i>so
    {SECOND}<p>End."""
ARTICLE_TEXT = f"Fish & chips\n{FIRST}\nSee also {SECOND}\nEnd."
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<footer>Share this</footer></article>
        <section id=comments><article><p>{CHATTER}</p></article></section></main><aside><p>{CHATTER}</aside>""",
    "classes": f"""<body class="nav-open"><div class=cookieNotice><p>{CHATTER}</div><div class="page has-sidebar">
        <div class=post>{ARTICLE_HTML}</div><div class=sidebar><p>{CHATTER}</div></div><form><p>{CHATTER}</form>""",
    "nameless": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}<div>All rights reserved</div></div>",
    "remarks": f"<main><div>{ARTICLE_HTML}</div><div><h3>Readers say</h3>{f'<div><b>Reader</b><p>{CHATTER}</div>' * 9}</div>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div>{'<article><h3><a>Next story</a></h3>Read on</article>' * 5}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table><script>document.write('<p>{CHATTER}')</script>",
    "wrapped": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><!-- <p>{CHATTER} --><p hidden>{CHATTER}</form>",
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir) -> TokenWeights:
    return fit_weights(jobs.read(spark, sample_dir, "pages"), max_pages=100)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_region_is_maximum_subarray(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[i] for i in find_best_region(scores)) == max_sum


def test_learned_weights_are_positive_for_words_and_negative_for_tags(learned):
    assert learned.counts
    assert all(
        learned.of(token_type) > 0 if token_type.is_word else learned.of(token_type) < 0
        for token_type in learned.counts
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learned, layout):
    for weights in (learned, TokenWeights()):
        assert extract_page_text(LAYOUTS[layout], weights) == ARTICLE_TEXT


def test_extracts_article_text_outside_title_container(learned):
    page_html = f"<div><h1>Title</h1><p>{FIRST}</div><div>{f'<p>{SECOND}' * 3}</div><div>{MENU_HTML}</div>"
    assert extract_page_text(page_html, learned) == "\n".join(
        ["Title", FIRST, *[SECOND] * 3]
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "markup, text",
    [
        (
            f"<section id=side-effects><h2>Effects</h2><p>{SECOND}</section>",
            f"Effects\n{SECOND}",
        ),
        (f"<div id=related-work><p>{SECOND}</div>", SECOND),
        (
            "<p>It closed at <span class=share-price>ten euros</span> today.",
            "It closed at ten euros today.",
        ),
        (
            f"<aside><ul>{'<li><a>Another story</a>' * 25}</ul></aside><p>{SECOND[:210]}.",
            f"{SECOND[:210]}.",
        ),
        (
            f"<div class=related-topics>{MENU_HTML}</div><p>{SECOND}<div class=user-comments><p>{CHATTER}</div>",
            SECOND,
        ),
    ],
    ids=["section", "id", "inline", "aside", "furniture"],
)
def test_keeps_article_text_with_misleading_attributes_or_after_boilerplate(
    learned, wrapper, markup, text
):
    article_html = f"<div class=post-header><h1>Title</h1></div><p>{FIRST}</p>{markup}"
    page_html = f"<div class=site-header>{MENU_HTML}</div><{wrapper}>{article_html}</{wrapper}><div class=side-story><p>{CHATTER}</div>"
    assert extract_page_text(page_html, learned) == f"Title\n{FIRST}\n{text}"


def test_labels_override_class_name_heuristics(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        content = " ".join(generate_words(seed, 15))
        inner_html = f"<div class=discussion>{content}</div><div class=promo-spring>Buy this today</div>"
        return (
            f"<article><p>{FIRST}</p>{inner_html}<p>{SECOND}</article>",
            f"{FIRST}\n{content}\n{SECOND}",
        )

    weights = fit_weights(
        make_df(
            spark, "html STRING, answer STRING", map(make_labeled_page, range(10, 60))
        ),
        label="answer",
    )
    page_html, expected = make_labeled_page(99)
    assert (
        extract_page_text(page_html, weights) == expected
        and extract_page_text(page_html) == f"{FIRST}\nBuy this today\n{SECOND}"
    )


def test_ties_resolve_to_first_region():
    assert find_best_region([2, -5, 1, 1]) == range(1)


def test_weights_fitted_on_mixed_layouts_extract_every_article(spark):
    pages = [
        f"{page_html}<!-- {i} -->" for page_html in LAYOUTS.values() for i in range(50)
    ]
    weights = fit_weights(make_df(spark, "html STRING", zip(pages)))
    assert {extract_page_text(page_html, weights) for page_html in pages} == {
        ARTICLE_TEXT
    }


def test_labels_change_extracted_content(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        content = " ".join(generate_words(seed, 15))
        return f"<div>{content}</div><blockquote><p>{CHATTER}</p></blockquote>", content

    weights = fit_weights(
        make_df(spark, "html STRING, answer STRING", map(make_labeled_page, range(50))),
        label="answer",
    )
    page_html, expected = make_labeled_page(99)
    assert (
        extract_page_text(page_html, weights)
        == expected
        != extract_page_text(page_html)
    )


def test_job_extracts_every_sample_article(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_sorted_tuples(jobs.read(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page_html), len(extract_article(page_html)))
        for page_id, url, page_html in pages
    ]
    assert collect_sorted_tuples(jobs.main_texts(spark, sample_dir)) == expected


def test_extraction_handles_edge_case_pages(spark):
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>{CHATTER}</footer>": "",
        "1 < 2 &#x1F642; &#" + "9" * 5000 + ";": "1 < 2 🙂 �",
        "<h2 id=side-effects>Effects</h2><pre>x = 1  <span class=comment># one</span></pre>": "Effects\nx = 1 # one",
        "<p>kept<script>never closed <p>lost": "kept",
        "</div></p><P>cut off<a href='": "cut off",
        "<div>" * 50_000 + "deep": "deep",
        "<p>word " * 100_000: "\n".join(["word"] * 100_000),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id INT, html STRING", enumerate([*text_by_html] * 2)),
        "text",
        "n_chars",
    )
    expected = [
        (page_id, text, len(text))
        for page_id, text in enumerate([*text_by_html.values()] * 2)
    ]
    assert (
        collect_sorted_tuples(
            extract_main_text(pages_df, fit_weights(pages_df)),
            "page_id",
            "text",
            "n_chars",
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            extract_main_text(pages_df.limit(0), fit_weights(pages_df.limit(0)))
        )
        == []
    )
