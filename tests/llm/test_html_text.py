import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftledger.llm import queries
from shiftledger.llm.html_text import extract_text, render_html
from tests.llm.support import with_conflicting_columns
from tests.support.frames import make_df, sort_rows, collect_sorted

WHITESPACE_CASES = {
    "<h1>Title</h1><p>one  <b>two</b>\n three<p>four": "Title\n\none two three\n\nfour",
    "a<div>b</div><div><div>c</div></div>d": "a\nb\nc\nd",
    "un<i>broken</i> <b> word </b> !": "unbroken word !",
    "a <br> b<br><br>c<br><p>d": "a\nb\n\nc\n\nd",
    "a<pre>\n x  y\n\n  <b>z</b>\n</pre>b": "a\n\n x  y\n\n  z\n\nb",
    "<blockquote><p>a<p>b</blockquote>c": "  a\n\n  b\n\nc",
    "<span style='display:block'>a</span>b<div style='display: inline'>c</div>": "a\nbc",
    "&lt;p&gt; &amp;amp; a&nbsp;&nbsp;b &#x1F600; &copy 1 < 2": "<p> &amp; a\xa0\xa0b 😀 © 1 < 2",
}
LIST_CASES = {
    "<ul><li>a<li>b<ul><li>c<li>d</ul><li>e</ul>f": "* a\n* b\n  * c\n  * d\n* e\n\nf",
    "<ol start=9><li>a<br>b<li hidden>x<li>c<li value=20>d<li>e</ol>": "9. a\n   b\n10. c\n20. d\n21. e",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>Qty<tr><td>Fig<td>12<tr><td>Banana<td>3</table>": "Name    Qty\nFig     12\nBanana  3",
    "<table><td>a<br>bb<td>c<tr><td><td>d</table>": "a   c\nbb\n    d",
    "<table><td colspan=2>wide one<td>x<tr><td rowspan=2>a<td>b<td>y<tr><td>c<td>z": (
        "wide one  x\na  b      y\n   c      z"
    ),
    "<table><td>日本<td>x<tr><td>e\u0301<td>y": "日本  x\ne\u0301     y",
    "<table><caption>Cap<tfoot><td>f<tbody><td>b<thead><td>h</table>": "Cap\nh\nb\nf",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
    "<table>stray<tr><div>too</div><td>cell</table>after": "stray\ntoo\n\ncell\n\nafter",
}
VISIBILITY_CASES = {
    "<title>t</title><script>var a='</p><b>';</script><style>p{}</style><!-- <p>c -->a": "a",
    "a<template><p>t</template><noscript><p>n</noscript><dialog>d</dialog><input value=v>b": "ab",
    "<div hidden><p>x</div><p style='color:red; DISPLAY : none'>y<p aria-hidden=true>z": "z",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>y</b></div>": "y",
    "<details>x<summary>s</summary><p>y</details><details open><summary>t</summary>z</details>": "s\nt\nz",
    "<p class='a ad'>x<p id=n>y<p class=p>z<style>/*}*/.ad, p#n{display:none} @media print{.p{display:none}}": "z",
    "<svg><title>icon</title><desc/><text>shown</text></svg>": "shown",
}
MALFORMED_HTML_CASES = {
    "<p><b>a<br><p>b</p></b>c": "a\n\nb\n\nc",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "a</p>b</div></span>c<td>d</body></html>e": "a\n\nbcde",
    "<h1>a</h2>b<a href='x>y' title=it's>c</a>": "a\n\nbc",
    "<head><meta charset=x>text in the head": "text in the head",
    "a<!-- never closed <p>b": "a",
    "a<b class='never closed": "a",
    "a &#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;": "a � A",
}
CASES = (
    WHITESPACE_CASES
    | LIST_CASES
    | TABLE_CASES
    | VISIBILITY_CASES
    | MALFORMED_HTML_CASES
)


@pytest.mark.parametrize("page", CASES, ids=lambda page: page[:60])
def test_rendered_text_matches_browser_layout(page):
    assert render_html(page)[1] == CASES[page]


TAGS = "p div b a li ul ol dd table tr td th tbody caption h1 pre br select option button body".split()


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{tag}>" for tag in TAGS),
                *(f"</{tag}>" for tag in TAGS),
                *["word"] * 9,
            ]
        )
    )
)
def test_nested_visible_tags_never_drop_or_duplicate_words(parts):
    page = "".join(
        f" w{i} " if part == "word" else part for i, part in enumerate(parts)
    )
    assert sorted(re.findall(r"w\d+", render_html(page)[1])) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<table><b>",
        "<td>",
        "<tr><td rowspan=9999>",
    ],
)
def test_deeply_nested_and_wide_pages_preserve_all_words(opening):
    assert (
        render_html("<table><td>" + f"{opening}word " * 3000)[1].count("word") == 3000
    )


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> A\nB </title>x"),
        (3, "<title> A\nB </title>x"),
        (None, "<p>y" * 300_000),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, page_id="BIGINT", html="STRING"), "text", "title"
    )
    expected = [
        (1, None, 0),
        (2, None, 0),
        (3, "A B", 1),
        (3, "A B", 1),
        (None, None, 3 * 300_000 - 2),
    ]
    assert collect_sorted(
        extract_text(pages_df), "page_id", "title", "length(text)"
    ) == sort_rows(expected)
    assert collect_sorted(extract_text(pages_df.limit(0))) == []


def test_query_preserves_visible_words_in_order_on_sample_data(spark, tables_root):
    def split_words(text):
        return [word for word in text.split() if word != "*"]

    pages = dict(
        collect_sorted(
            queries.read_corpus_table(spark, f"{tables_root}/sf0.01", "pages"),
            "page_id",
            "html",
        )
    )
    texts = dict(
        collect_sorted(
            queries.page_texts(spark, f"{tables_root}/sf0.01"), "page_id", "text"
        )
    )
    markup_pattern = re.compile(r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>")
    stripped = {
        i: html.unescape(markup_pattern.sub(" ", page)) for i, page in pages.items()
    }
    assert {i: split_words(text) for i, text in texts.items()} == {
        i: split_words(text) for i, text in stripped.items()
    }
