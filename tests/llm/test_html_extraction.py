"""Tests for the min-cut solver (against brute force) and text extraction from synthetic page layouts."""

import re
from html import unescape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from deskline.llm import jobs
from deskline.llm.html_extraction import (
    BlockWeights,
    extract_main_text,
    sample_by_lowest_hash,
    extract_page_text,
    train_block_weights,
)
from deskline.llm.min_cut import solve_min_cut
from deskline.sources.tables import create_local_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import count_shuffled_text_rows, add_conflicting_columns

FIRST_PARAGRAPH = "The council met on Tuesday to weigh the harbour plan, which has divided the town for the better part of a year."
SECOND_PARAGRAPH = "Fishermen spoke for an hour, and the vote was put off until the engineers have measured the seabed once more."
BOILERPLATE_TEXT = "This sentence is long and well formed, but it belongs to the furniture of the page and not to the article."
ARTICLE_HTML = (
    f"<h1>Harbour plan</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Harbour plan {FIRST_PARAGRAPH} No. {SECOND_PARAGRAPH}"
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in ("Home", "News", "Sport", "About")
    )
    + "</ul>"
)
HTML_FRAGMENTS = [
    *"<>/\"'= x&",
    "<p>",
    "</p>",
    "<a>",
    "<article>",
    "</div>",
    "<svg>",
    "<!--",
    "&#" + "9" * 5000,
]

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</p></aside></main><div>{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}",
    "classes": f'<div id="masthead">Gazette</div><div class="cookie-bar">{BOILERPLATE_TEXT}</div>'
    f'<div class="postBody">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><div class="content"><p>{BOILERPLATE_TEXT * 5}</p></div></div>',
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><div>&copy; 2024 Gazette</div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "inserts": f'<article><h1>Harbour plan</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">{BOILERPLATE_TEXT}</div><p>No.</p><form><p>{BOILERPLATE_TEXT}</p>'
    f"<button>Go</button></form><p hidden>{BOILERPLATE_TEXT}</p><p>{SECOND_PARAGRAPH}</p></article>",
    "comments": f'<article>{ARTICLE_HTML}</article><section id="comments"><article><p>{BOILERPLATE_TEXT * 9}</p></article></section>',
    "wrapped": f'<form><div class="page has-sidebar"><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></div></form>',
    "own header": "<article><header><h1>Harbour plan</h1></header>"
    f"<div class='entry-content'><p>{FIRST_PARAGRAPH}<p>No.<p>{SECOND_PARAGRAPH}</div>"
    "<footer>Filed under news</footer></article>",
    "headline outside": f"<nav>{MENU_HTML}</nav><h1>Harbour plan</h1><div id=content><p>{FIRST_PARAGRAPH}<p>No.<p>{SECOND_PARAGRAPH}</div>"
    f"<div>{BOILERPLATE_TEXT}</div>",
    "scripts": f'<head><title>{BOILERPLATE_TEXT}</title><style>p{{}}</style><script>x = "</p><p>{BOILERPLATE_TEXT}"</script></head>'
    f"<!-- <p>{BOILERPLATE_TEXT}</p> --><ARTICLE data-x='a>b'>{ARTICLE_HTML}<noscript>{BOILERPLATE_TEXT}</noscript></ARTICLE><script>{BOILERPLATE_TEXT}",
}


@settings(max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 8)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labeling(node_scores, edges):
    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            capacity for src, dst, capacity in edges if labels[src] != labels[dst]
        ), sum(labels)

    assert cost(solve_min_cut(node_scores, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


def test_short_block_is_dropped_without_neighbor_weights():
    assert "No." not in extract_page_text(
        LAYOUTS["bare"], BlockWeights(adjacency=0, same_parent=0)
    )


def test_training_with_weak_prior_generalizes_to_pages_without_semantic_tags(session):
    def build_page(open_tag: str, close_tag: str, item_id: int) -> str:
        return f"<div><div>{BOILERPLATE_TEXT}</div></div>{open_tag}<p>Item {item_id}</p><p>In stock</p>{close_tag}"

    pages_df = create_local_df(
        session,
        [(build_page("<main>", "</main>", n),) for n in range(20)] + [(None,)],
        "html string",
    )
    non_semantic_html = build_page("<div>", "</div>", 99)
    weights = train_block_weights(pages_df, prior_strength=0.01)
    assert (
        extract_page_text(non_semantic_html)
        != extract_page_text(non_semantic_html, weights)
        == "Item 99 In stock"
    )
    assert train_block_weights(pages_df.filter("html IS NULL")) == BlockWeights()


def test_training_on_one_layout_does_not_degrade_other_layouts(session, sample_dir):
    weights = train_block_weights(jobs.read_corpus_table(session, sample_dir, "pages"))
    assert weights != BlockWeights()
    assert {
        layout: extract_page_text(html, weights) for layout, html in LAYOUTS.items()
    } == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_training_sample_is_filtered_before_shuffle(shuffling):
    texts_df = shuffling.range(0, 30_000, numPartitions=30).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS text"
    )
    sample_df = sample_by_lowest_hash(texts_df, 50)
    assert count_shuffled_text_rows(sample_df) < 300
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        texts_df.distinct().orderBy(shiftrightunsigned(xxhash64("text"), 32)).limit(50)
    )


def test_keeps_text_of_very_short_page():
    assert extract_page_text(f"{MENU_HTML}<p>Closed today") == "Closed today"


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<article><p> a&amp;b &lt;i&gt;\n c<b>d</b><br>e 1 < 2 &#x1F600;&amp;amp;"
    html += "<p><b>open<p>see <a href=x>this</a>.</article>"
    assert extract_page_text(html) == "a&b <i> cd e 1 < 2 😀&amp; open see this."


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_duplicate_long_and_deeply_nested_pages(session):
    long_page = "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, MENU_HTML),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, long_page),
    ]
    pages_df = add_conflicting_columns(
        create_local_df(session, rows, "page_id long, html string"), "text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (3, ARTICLE_TEXT),
        (3, ARTICLE_TEXT),
        (4, " ".join([FIRST_PARAGRAPH] * 5000)),
    ]
    assert_rows_equal(
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text"), expected
    )
    assert extract_main_text(pages_df.filter("false")).isEmpty()


def test_sample_page_text_matches_article_element(session, large_dir):
    def extract_article_text(html: str) -> str:
        inner_html = re.search(r"<article>(.*?)(</article>|\Z)", html, re.DOTALL)[1]
        return " ".join(
            unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner_html))).split()
        )

    pages = collect_sorted_rows(
        jobs.read_corpus_table(session, large_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, text := extract_article_text(html), len(text))
        for page_id, url, html in pages
    ]
    assert collect_sorted_rows(jobs.page_texts(session, large_dir)) == expected
