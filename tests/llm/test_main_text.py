"""Test article extraction on synthetic pages with various layouts and on the sample pages."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.tables import read_rows
from wardlens.literals import create_arrow_df
from wardlens.llm import queries
from wardlens.llm.html_page import Page
from wardlens.llm.main_text import (
    extract_article_text,
    candidate_containers,
    extract_main_text,
    find_template_paths,
)

FIRST_PARAGRAPH = "The first paragraph tells most of the story at some length."
SECOND_PARAGRAPH = "The second paragraph brings it to an end."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">News</a><li><a href="/b">About us</a></ul>'
READER_COMMENT = (
    "<p>A reader has a great deal to say about all this, and goes on and on about it.</p>"
    * 5
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header>{BODY}"
    f"<footer>Filed under news</footer></article><section id=comments><article>{READER_COMMENT}</article></section></main>"
    f"<aside>{READER_COMMENT}</aside><footer>Imprint</footer>",
    "classes": f'<div class="cookie-notice">We use cookies</div><div class="page has-sidebar"><div id="siteHeader">Site'
    f'</div><div class="post post-17"><h1>Title</h1><div class="entry-content">{BODY}</div></div>'
    f'<div class="sidebar">{READER_COMMENT}</div></div>',
    "table": f"<table><tr><td colspan=2>Site<tr><td>{MENU}<td><h2>Title</h2>{BODY}<tr><td>Imprint</table>",
    "breaks": f"<div>{MENU}</div><div><b>Title</b><br><br>{FIRST_PARAGRAPH.replace(' ', '<br>', 1)}<br> <br/>{SECOND_PARAGRAPH}</div>",
    "form around all": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "furniture within": f"<article><h1><a href=/>Title</a></h1><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy</div><script>"
    f"'</p>'</script><form><label>Mail</label><input></form><div hidden>x</div><p>{SECOND_PARAGRAPH}{MENU}"
    f"<div class=comments>{READER_COMMENT}</div></article>",
    "sections": f"<article><h1>Title</h1><section class=a><p>{FIRST_PARAGRAPH}</section><div><p>{SECOND_PARAGRAPH}</div></article>",
    "no article tag": f"<div>Site</div><main><h1>Title</h1><div class=a><p>{FIRST_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}</main>",
    "parts": f"<div class=text><h1>Title</h1><p>{FIRST_PARAGRAPH}</div><div class=promo>Buy</div><div class=text>{SECOND_PARAGRAPH}</div>",
    "misleading wrapper": f"<div class='sticky-header sidebar-left'><div class=leftsidebar>{READER_COMMENT}</div>"
    f"<div class=story><h2>Title</h2>{BODY}</div></div><div id=sitefooter>Imprint</div>",
    "bare": f"<html><head><title>Site</title><style>p{{}}</style></head><body><h1>Title</h1>{BODY}",
}


def pages(spark, rows):
    return create_arrow_df(spark, rows, "url string, html string")


def test_query_extracts_article_blocks(spark, corpus_dir):
    expected = []
    for row in read_rows(corpus_dir, "pages"):
        article = re.search(r"(?s)<article>(.*)</article>", row["html"])[1]
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in article.split("<p>")
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, corpus_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_single_page(layout):
    assert (
        extract_article_text(Page(LAYOUTS[layout]))
        == f"Title\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_empty_container_at_template_path_returns_empty_text():
    page = Page("<div class=left></div><div class=lower>Me too.</div>")
    template_path = next(
        iter(candidate_containers(Page("<div class=left>Article</div>")))
    )
    assert (extract_article_text(page, template_path), extract_article_text(page)) == (
        "",
        "Me too.",
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<a name=top><div><p>After an unclosed anchor.</div>",
            "After an unclosed anchor.",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
    ],
    ids=["anchor", "highlighted code", "overlong reference"],
)
def test_misleading_markup(page, expected):
    assert extract_article_text(Page(page)) == expected


def test_preserves_all_article_content():
    page = """<ARTICLE><p title="a > b">1 < 2 &amp;amp; caf&eacute;&nbsp;&#x1F642;\n un<i>brok</i>en<!-- <p>no --></p>
        <p><a href=x>Only a link</a></p><ul><li>One<li>Two</ul><pre> a\n  b </pre><table><tr><td>x<td>y</table>End"""
    expected = [
        "1 < 2 &amp; café 🙂 unbroken",
        "Only a link",
        "One",
        "Two",
        "a b",
        "x",
        "y",
        "End",
    ]
    assert extract_article_text(Page(page)).split("\n\n") == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <a> </b> <b> <li> <td> <nav> <h1> <!-- <a=" < > x &'.split()
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_article_text(Page("".join(fragments)))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.usefixtures("large_scale_joins")
def test_host_template_selects_article_over_longer_comments(spark):
    rng = random.Random(1)
    articles = [" ".join(words(rng, 40)) for _ in range(8)]

    def build_page(index, num_comments):
        comments_html = f'<div class="lower"><p>{"Me too. " * num_comments}</div>'
        return f'<div class="left n-{index}"><p>{articles[index]}</div>{comments_html}'

    rows = [
        (f"http://One.example/{i}", build_page(i, 3 if i else 300)) for i in range(5)
    ]
    rows += [
        (f"http://one.example/{i}", f"<div class=wide>{articles[i]}</div>")
        for i in (5, 6)
    ]
    rows += [
        ("http://one.example/7", f"<main>{articles[7]}</main>"),
        ("http://other.example/", rows[0][1]),
    ]
    expected_templates = [
        ("one.example", "body>div.wide", 2, 2),
        ("one.example", "body>div.left.n", 4, 5),
    ]
    assert_same_rows(find_template_paths(pages(spark, rows)), expected_templates)
    expected = zip([url for url, _ in rows], [*articles, ("Me too. " * 300).strip()])
    assert_same_rows(extract_main_text(pages(spark, rows)).drop("html"), expected)


def test_handles_edge_cases(spark):
    cases = [
        ("x://a/", None, ""),
        ("x://a/", "", ""),
        ("x://a/", f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
        (None, "plain  text", "plain text"),
        (
            "no host",
            "<div class=a>tie one</div><div class=b>tie two</div><nav>x</nav>",
            "tie one\n\ntie two",
        ),
        ("x://b/", "<div>" * 20_000 + "deep", "deep"),
        ("x://c/", "<p>long " * 100_000, "\n\n".join(["long"] * 100_000)),
    ] * 2
    extracted = extract_main_text(
        with_conflicting_columns(pages(spark, [case[:2] for case in cases]))
    )
    assert_same_rows(extracted.select("url", "html", "text"), cases)
    assert_conflicting_columns_preserved(extracted)
    assert extract_main_text(pages(spark, [])).collect() == []
