"""Tests for main-text extraction from synthetic HTML pages in several layouts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    upper_cluster_mask,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, with_extra_columns
from tests.rows import frame

BLOCKS = [
    "A title",
    generate_text(1),
    "Short.",
    generate_text(2, 90),
    "Next part",
    generate_text(3),
    "The end.",
]
ARTICLE = (
    "<h1>{}</h1><p>{}</p><p>{}<p><b>{}</b><h2>{}</h2><ul><li>{}<li>{}</ul>".format(
        *BLOCKS
    )
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
NOTICE = generate_text(4, 25)
COMMENTS = "".join(
    f'<div class="c"><a href="/u">name</a><p>{generate_text(n, 30)}</p></div>'
    for n in range(5, 10)
)

LAYOUTS = {
    "semantic": f"<header>{NOTICE}</header><nav>{MENU}</nav><main><article>{ARTICLE}</article><aside>{generate_text(5, 400)}"
    f"</aside><section id=comments><article>{generate_text(6, 400)}</article></section></main><footer>{NOTICE}</footer>",
    "named": f'<div class="cookieBanner">{NOTICE}</div><div class="page has-sidebar"><div class=post>{ARTICLE}</div>'
    f'<div class="sidebar"><div>{generate_text(5, 400)}</div></div><div class="comment-list">{COMMENTS}</div></div>',
    "nameless": f"<div>{NOTICE}</div><div>{MENU}</div><div>{ARTICLE}</div><div>{COMMENTS}</div><div>{MENU}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{NOTICE}</tr><tr><td>{generate_text(7, 6)}</td></tr></table>",
    "inside a form": f"<form><div>{MENU}</div><div>{ARTICLE}</div><input><button>Send</button></form>",
    "interrupted": "<article>"
    + ARTICLE.replace(
        "<h2>",
        f'<div class="ad">{NOTICE}</div><script>if (a < b) x = "</p>"</script><form><p>{NOTICE}</form>'
        f'<p hidden>{NOTICE}</p><!-- {NOTICE} --><p style="display: none">{NOTICE}</p>{MENU}<h2>',
    )
    + "</article>",
    "title in a header": "<article><header><h1>{}</h1><span>By someone</span></header><div><p>{}<p>{}</div>"
    "<div>{}</div><section><h2>{}</h2>{}<br>{}</section></article>".format(*BLOCKS),
    "sections": f"<div>{NOTICE}</div>"
    + "<div><div class=t><h1>{}</h1></div><div class=s>{}</div><div class=s>{}</div><div class=s>{}</div>"
    "<div class=s><h2>{}</h2>{}</div><div class=s>{}</div></div>".format(*BLOCKS),
    "paragraphs as divs": f"<div>{NOTICE}</div><div>{MENU}</div><div><div>{'</div><div>'.join(BLOCKS)}</div></div>"
    f"<div>{COMMENTS}</div><div>{generate_text(7, 6)}</div>",
    "line breaks in a cell": f"<table><tr><td>{MENU}<td>{'<br><br>'.join(BLOCKS)}<td>{NOTICE}</table>",
    "flat": f"<body><div>{NOTICE}</div>{ARTICLE}<div>{MENU}</div><div>{generate_text(7, 6)}</div></body>",
    "a comment longer than the article": f"<div><h1><a href=/>Site</a></h1><p>Motto</p></div><div>{ARTICLE}</div>"
    f"<div><div><b>name</b><p>{generate_text(8, 500)}</p></div></div>",
    "misleading names": f'<div class="sidebar-layout"><article class="post comments-open">{ARTICLE}</article>'
    f'<div class="sidebar">{generate_text(8, 500)}</div></div>',
    "cut off": f"<head><title>{NOTICE}</title><div class=ad>{NOTICE}</div><article>{ARTICLE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(f"<!DOCTYPE html><html>{LAYOUTS[layout]}") == " ".join(
        BLOCKS
    )


SPLIT_LAYOUTS = {
    "sections": "<section>{}</section><section>{}</section>",
    "intro and body": "<div class=intro>{}</div><div class=body>{}</div>",
    "wrapped body": "<div class=intro>{}</div><div class=body><div>{}</div></div>",
    "nameless": "<div>{}</div><div>{}</div>",
}


@pytest.mark.parametrize("around", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize("paragraphs", [1, 2, 5, 20])
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_article_split_across_sibling_containers(layout, paragraphs, around):
    intro = generate_text("lead", 50)
    body_paragraphs = [generate_text(n) for n in range(paragraphs)]
    article = SPLIT_LAYOUTS[layout].format(
        f"<h1>A title</h1><p>{intro}</p>",
        "".join(f"<p>{p}</p>" for p in body_paragraphs),
    )
    content = around.format(
        f"{article}<div class=related><p>{NOTICE}<p>{NOTICE}</div><div>{COMMENTS}</div>"
    )
    page = f"<body><div>{NOTICE}</div><div>{MENU}</div>{content}<footer>{NOTICE}</footer></body>"
    assert extract_page_text(page) == " ".join(["A title", intro, *body_paragraphs])


def test_keeps_sections_of_any_size_after_title_and_drops_link_lists():
    page = (
        "<main><section><h1>{}</h1><p>{}</p></section><section><h2>{}</h2><p>{}</p></section>"
        "<div><h2>{}</h2><p>{}</p></div><section><h2>Last</h2><p>{}</p></section>".format(
            *BLOCKS
        )
        + f"<section><h2>More</h2>{MENU}</section></main>"
    )
    assert extract_page_text(page) == " ".join([*BLOCKS[:-1], "Last", BLOCKS[-1]])


def test_decodes_html_entities_and_preserves_words_across_inline_tags():
    page = "<p> a&amp;b\n\t&lt;i&gt; caf&eacute; &#x1F680; un<b>believ</b>able <a href=x>link</a>, end<br>next</p>"
    assert (
        extract_page_text(page) == "a&b <i> café \U0001f680 unbelievable link, end next"
    )


def test_prefers_short_article_over_long_boilerplate():
    page = f"<div class=ad>{generate_text(1, 900)}</div><article><p>Yes.</article><footer>{NOTICE}</footer>"
    assert extract_page_text(page) == "Yes."


def test_smoothing_assigns_short_line_between_long_lines_to_upper_cluster():
    ratios = np.array([1, 2, 0, 1, 1, 0, 1, 300, 2, 400, 0, 1, 0, 2, 1, 1], float)
    is_dense = upper_cluster_mask(gaussian_smooth(ratios, 1.0))
    assert is_dense[7:10].all() and not is_dense[:5].any() and not is_dense[-4:].any()
    assert (
        not upper_cluster_mask(ratios)[8]
        and upper_cluster_mask(gaussian_smooth(np.full(3, 5.0), 1.0)).all()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<![|<!--|<?|&|&#|;|'|=|x| |<p>|</p>|<div|<a>|<td>|<main>|class=ad".split(
                "|"
            )
        )
    )
)
def test_handles_malformed_html(parts):
    text = extract_page_text("".join(parts))
    assert text == " ".join(text.split())


def test_extracts_long_and_deeply_nested_pages_without_truncation():
    assert extract_page_text("<article>" + "<p><b>some words" * 30_000) == " ".join(
        ["some words"] * 30_000
    )
    assert extract_page_text("<div>" * 30_000 + "deep" + "</span>" * 30_000) == "deep"
    assert extract_page_text("<p>a&#" + "9" * 5_000 + ";b") == "a\ufffdb"


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    rows = [
        (1, "<p>same"),
        (1, "<p>same"),
        (None, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
    ]
    pages_df = with_extra_columns(
        frame(spark, "page_id long, html string", rows), "TEXT", "a.b"
    )
    expected = [
        (1, "a.b", "same"),
        (1, "a.b", "same"),
        (None, "a.b", ""),
        (2, "a.b", ""),
        (3, "a.b", ""),
    ]
    assert_same_rows(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
