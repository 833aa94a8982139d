"""Tests for article extraction from synthetic HTML pages."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventloom.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from eventloom.llm.html_tree import Node
from tests.llm.texts import generate_text

HEADLINE = generate_text(0, 6)
PARAGRAPHS = [generate_text(1, 70), "Yes.", generate_text(2, 90), generate_text(3, 40)]
ARTICLE = "\n\n".join([HEADLINE, *PARAGRAPHS])
TITLE = f"<h1>{HEADLINE}</h1>"
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(12))
NOTICE = generate_text(7, 15)
REMARK = f"<p>{generate_text(8, 200)}</p>"


def render_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


BODY = render_paragraphs(PARAGRAPHS)
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>
        <header>{TITLE}</header>{BODY}<footer>{NOTICE}</footer></article>
        <section id="comments"><article>{REMARK * 4}</article></section></main>
        <aside>{REMARK}</aside><form><label>{NOTICE}</label></form>""",
    "classes": f"""<div class="cookieBanner">{NOTICE}</div><div class="page has-sidebar">{TITLE}
        <div class="entry">{render_paragraphs(PARAGRAPHS[:2])}<div class="ad-slot">{NOTICE}</div>
        {render_paragraphs(PARAGRAPHS[2:])}<p style="display: none">{NOTICE}</p></div>
        <div class="reader-comments">{REMARK * 3}</div></div>""",
    "no labels": f"""<div><ul>{LINKS}</ul></div><div>{NOTICE}</div><div><div>{TITLE}{BODY}
        <ul>{LINKS}</ul></div><div><h3>More</h3><ul>{LINKS}</ul></div></div><div>{NOTICE}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{TITLE}{"<br><br>".join(PARAGRAPHS)}
        <tr><td>{NOTICE}</table>""",
    "sections": f"""<ul>{LINKS * 2}</ul><div>{TITLE}<div class="part">{render_paragraphs(PARAGRAPHS[:2])}
        </div><div class="part">{render_paragraphs(PARAGRAPHS[2:])}</div></div><div>{NOTICE}</div>""",
    "no wrapper": f"<ul>{LINKS}</ul><div>{NOTICE}</div>{TITLE}{BODY}<div>{NOTICE}</div>",
    "outweighed": f"<ul>{LINKS}</ul><div>{TITLE}{BODY}</div><div>"
    + f"<div>{REMARK}</div>" * 5,
    "one form": f"<form><nav>{LINKS}</nav><div>{TITLE}{BODY}</div></form>",
    "unclosed": f"<nav>{LINKS}</nav><article>{TITLE}<p><b>"
    + "<br><p><b>".join(PARAGRAPHS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>t="</p>x"</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body><!-- x -->{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text", "plain text"),
        ("<p> a&amp;b\n\t&lt;i&gt; &#x1F600; <b>c</b>d<br>e </p>", "a&b <i> 😀 cd e"),
        ('<p>see <a href="x">this</a></p><p>then</p>', "see this\n\nthen"),
        (f"<div>{NOTICE}</div><article><h1>A</h1><p>B</p></article>", "A\n\nB"),
        (f"<nav>{LINKS}</nav><article></article><footer>{NOTICE}</footer>", ""),
        ('<p>kept<![odd]></p><a href="cut', "kept"),
        ("<p>kept</p><!-- never closed <p>x</p>", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_minimal_and_malformed_pages(html, text):
    assert main_text(html) == text


def test_composite_density_matches_formula():
    node = Node("div", None, chars=200, link_chars=50, tags=8, link_tags=2)
    base = math.log(200 / 150 * 50 + 0.3 * 200 + math.e)
    assert composite_density(node, 0.3) == pytest.approx(25 * math.log(16, base))


HTML_FRAGMENTS = (
    '< > </ <! <![ <!-- --> &# ; p a h1 div article nav script li br x " = href'.split()
)


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "<p>", "</p>", "<a href>", "<b>"]),
        max_size=40,
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_null_empty_duplicate_and_large_pages(frame):
    long_text = generate_text(4, 100_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "v", f"<p>😀 {long_text}"),
    ]
    pages_df = frame("page_id bigint, url string, html string", rows).selectExpr(
        "*", "1 as text"
    )
    assert extract_main_text(pages_df).collect() == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (2, "u", "", 0),
        (None, "v", f"😀 {long_text}", len(long_text) + 2),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
