"""Tests for HTML main-text extraction and boilerplate removal. All pages are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.html_text import composite_density, extract_main_text, with_main_text
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import generate_text

PARAGRAPHS = [
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in enumerate([60, 2, 80, 40])
]
ARTICLE = "\n".join(PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{index}">Section {index}</a></li>' for index in range(9)
)


def wrap_in_tags(tag: str, texts=PARAGRAPHS) -> str:
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


def test_composite_density_matches_formula():
    base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    expected = 200 / 4 * math.log(200 / 40 * 4 / 2) / math.log(base)
    assert composite_density(200, 4, 40, 2, 0.25) == pytest.approx(expected)
    assert composite_density(200, 4, 200, 4, 0.25) == 0


@pytest.mark.parametrize("tag", ["p", "div"])
def test_finds_article_by_density_without_semantic_markup(tag):
    page = (
        f"<div><ul>{LINKS}</ul></div><div>We use cookies to count our visitors.</div>"
        f"<div><div>{wrap_in_tags(tag)}</div><div><p>Buy now and save</p><ul>{LINKS}</ul></div></div>"
        '<div><div><a href="/u">ann</a><p>Nice read, thanks!</p></div></div><div>© Someone</div>'
    )
    assert extract_main_text(page) == ARTICLE


def test_removes_boilerplate_regardless_of_position_or_length():
    long_text = wrap_in_tags("p", [generate_text(9, 900)])
    page = (
        f"<head><title>Tab</title><style>p{{}}</style></head><header>{long_text}</header>"
        f'<article><header><h1>Title</h1></header><div class="ad">{long_text}</div>'
        f"<div>{wrap_in_tags('p')}</div><script>let end = '</p>';</script><!-- note -->"
        f"<form><label>Mail</label><input></form><ul>{LINKS}</ul><p hidden>Unseen</p></article>"
        f'<aside>{long_text}</aside><div id="readerComments">{long_text}</div><footer>End</footer>'
    )
    assert extract_main_text(page) == f"Title\n{ARTICLE}"


POST_TEMPLATES = {
    "linked name": '<div><a href="/u">ann</a><p>{}</p></div>',
    "dated": "<li><div>bo, <time>3 May</time></div><div><p>{}</p></div></li>",
    "article": "<article><p><cite>cy</cite> wrote:</p><p>{}</p></article>",
}


@pytest.mark.parametrize("post", POST_TEMPLATES.values(), ids=POST_TEMPLATES)
def test_removes_unlabelled_comments_longer_than_article(post):
    thread = "".join(post.format(generate_text(seed, 300)) for seed in range(5))
    page = f"<ul>{LINKS}</ul><div>{wrap_in_tags('p')}</div><div><h3>Your say</h3>{thread}</div>"
    assert extract_main_text(page) == ARTICLE
    assert (
        extract_main_text(f"<div>{wrap_in_tags('p')}<h3>Your say</h3>{thread}</div>")
        == ARTICLE
    )


def test_keeps_posts_when_no_article_precedes_them():
    thread = "".join(map(POST_TEMPLATES["linked name"].format, PARAGRAPHS))
    lines = extract_main_text(
        f"<ul>{LINKS}</ul><article><h1>Title</h1>{thread}</article>"
    ).split("\n")
    assert [line for line in lines if line != "ann"] == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "title", ['<h2><a href="#s">Part</a></h2>', '<a href="/s">Part</a>']
)
def test_sections_with_linked_titles_are_not_treated_as_comments(title):
    lead, *rest = PARAGRAPHS
    sections = "".join(f"<div>{title}<p>{text}</p></div>" for text in rest)
    assert extract_main_text(
        f"<article><p>{lead}</p>{sections}</article>"
    ) == "\nPart\n".join(PARAGRAPHS)


def test_concatenates_split_article_in_document_order():
    first = wrap_in_tags("p", PARAGRAPHS[:2])
    second = wrap_in_tags("p", PARAGRAPHS[2:])
    page = (
        f'<ul>{LINKS}</ul><div class="story">{first}</div><div><ul>{LINKS}</ul></div>'
        f'<div class="story">{second}</div>'
    )
    assert extract_main_text(page) == ARTICLE


def test_keeps_sibling_text_of_long_list_or_body():
    for body in (f"<ul>{wrap_in_tags('li')}</ul>", f"<div>{wrap_in_tags('p')}</div>"):
        page = (
            f"<ul>{LINKS}</ul><div><h1>Title</h1><p>Lead.</p>{body}</div><p>Imprint</p>"
        )
        assert extract_main_text(page) == f"Title\nLead.\n{ARTICLE}"


def test_extracts_article_from_table_cell_with_line_breaks():
    cells = [f"<ul>{LINKS}</ul>", "<br><br>".join(PARAGRAPHS), "Our offer of the week"]
    assert (
        extract_main_text(f"<table><tr>{wrap_in_tags('td', cells)}</tr></table>")
        == ARTICLE
    )


def test_keeps_content_inside_page_level_form_or_layout_wrapper():
    page = f'<form><div class="sidebar-left"><h1>Title</h1>{wrap_in_tags("p")}</div></form>'
    assert extract_main_text(page) == f"Title\n{ARTICLE}"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;  b\n&lt;c&gt; &#233;&#x41;&amp;lt;</p>", "a & b <c> éA&lt;"),
        (
            '<p>in<b>li</b>ne <a href="/">link</a>.<p>next<br>line',
            "inline link.\nnext\nline",
        ),
        ("<ul><li>one<li>two</ul>", "one\ntwo"),
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<![unknown]><p>kept</p></div></span>", "kept"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
        (f"<nav><ul>{LINKS}</ul></nav>", ""),
    ],
    ids=["references", "inline", "list", "plain", "stray", "overlong", "only menu"],
)
def test_handles_block_elements_and_character_references(page, expected):
    assert extract_main_text(page) == expected


def test_handles_deeply_nested_html():
    assert extract_main_text("<div>" * 20_000 + wrap_in_tags("p")) == ARTICLE


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href=x> </a> <div> <li> <nav> <!-- < > & x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_with_main_text_adds_text_and_length_columns(spark):
    pages_df = create_df(
        spark, "page_id bigint, html string", [(1, "<p>é🙂</p>"), (2, None), (3, "")]
    )
    assert_rows(
        with_main_text(pages_df).drop("html"), [(1, "é🙂", 2), (2, "", 0), (3, "", 0)]
    )
