import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import queries
from tableferry.llm.__main__ import main
from tableferry.llm.html_text import extract_text, render
from tests.llm.support import (
    conflicting_columns_preserved,
    make_df,
    add_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb

LAYOUT_CASES = {
    "<h1>Top</h1><p>One <b>bo</b>ld\n  line<p>Two<br>lines": "Top\n\nOne bold line\n\nTwo\nlines",
    "<div>a</div> <div><div>b</div></div>c": "a\nb\nc",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<ul><li>a<ul><li>b<br>c</ul><li>d</ul>after": "* a\n  * b\n    c\n* d\n\nafter",
    "<ol start=9><li>a<li hidden>x<li>b<li value=20>c<li>d</ol>": "9. a\n10. b\n20. c\n21. d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "x<blockquote><p>a<p>b</blockquote>": "x\n\n  a\n\n  b",
    "<pre>\n if a:\n\n   <b>b</b>  c</pre>d": " if a:\n\n   b  c\n\nd",
    "<span style='display: block'>a</span><div style=display:inline>b</div>c": "a\nbc",
    "<table><tr><th>name<th>n<tr><td>ab<td align=right>1<tr><td>日本語<td>100</table>": (
        "name    n\nab        1\n日本語  100"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide<tr><td>d<br>e<td><td>f</table>": (
        "a  b  c\n   wide\nd     f\ne"
    ),
    "<table>stray<caption>cap<tfoot><td>f<thead><td>h<tbody><td>b</table>": "stray\ncap\nh\nb\nf",
    "<table><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e</table>": "a   b  e\ncc  d",
    "<b><p>a</b>b</p>": "ab",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "1 < 2 &amp;&nbsp;&#x41;&copy <a title='x>y'>z</a><i cut": "1 < 2 & A© z",
    "<textarea><b>&lt;</textarea>": "<b><",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><meta charset=x><style>p{}</style>yes",
    "<script>'</p><!--'</SCRIPT >yes<!-- <p>no --><noscript>no</noscript><!-- no",
    "<p hidden>no<b>no<p>yes",
    "<div style='COLOR:red; Display : None !important'><div>no</div>no</div>yes",
    "<div style=visibility:hidden>no<b style=visibility:visible>yes</b><i>no</i></div>",
    "<details>no<summary>yes</summary><p>no</details><dialog>no</dialog>",
    "<template><table><td>no</template><svg><title/><desc>no</desc></svg>yes",
    "<table><tr hidden><td>no<tr><td>yes</table>",
    "<html><body></body></html>yes",
    "<p class='a b'>no<p id=c>no<p class=B>yes<style>.b, P#c { display: none }</style>",
    "<style>#a{display:block} .b{display:none}</style><p class=b>no<p class=b id=a>yes",
    "<style>.a{display:block}</style><style>.b{display:none</style><p class='b a'>no</p>yes",
    "<style>p{display:none} i{display:none!important}</style><p style=display:block>yes<i "
    "style=display:inline>no",
    "<style>@import 'a;{'; /* b{display:none} */ p{visibility:hidden} b{visibility:visible}</style>"
    "<p>no<b>yes",
    "<style>@media print{p{display:none}} div p, p:hover, p.a.b{display:none}</style>"
    "<p class=a>yes",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template>"
    "<!-- <style>p{display:none}</style> --><p>yes",
    "<style>.tab{display:none} .open > .tab{display:flex}</style><div class=open><p class=tab>yes",
    r"<style>.off{display:none} @media (width>9px){.md\:on{display:flex}}</style><p class='off "
    "md:on'>yes",
    "<style>body{display:none}</style><body>yes",
]
VISIBLE_TAGS = "p div b li ul ol table tr td th tbody caption br pre h1 dd blockquote select".split()


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_only_visible_text_is_kept(html):
    assert render(html) == "yes"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(VISIBLE_TAGS))
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(tags):
    html = "".join(f"{prefix}{tag}>w{n}w" for n, (prefix, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "</i>&#" + "9" * 20]
)
def test_deeply_nested_html_is_fully_rendered(opening):
    text = render(f"{opening}x" * 3000 + "<p hidden>x</p>&#" + "1" * 5000)
    assert text.count("x") == 3000


@given(
    st.lists(st.sampled_from([*"{};,:'\"@.#*> p", "/*", "*/", "display:", "none", "!"]))
)
def test_arbitrary_css_does_not_raise_and_can_only_hide_text(css_tokens):
    assert render(f"a<style>{''.join(css_tokens)}</style><p>b") in ("a", "a\n\nb")


def test_long_cell_is_preserved_without_widening_its_column():
    text = render(f"<table><td>{'x' * 10_000}<td>y" + "<tr><td>a<td>b" * 1000)
    assert text.startswith("x" * 10_000 + "  y\n")
    assert len(text) < 100_000


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<div>long" * 50_000),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, rows, "page_id long, html string"), "text", "row"
    )
    result = extract_text(pages_df).collect()
    long_text = "\n".join(["long"] * 50_000)
    expected = [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b"), (4, long_text)]
    assert to_multiset((row.page_id, row.text) for row in result) == to_multiset(
        expected
    )
    assert conflicting_columns_preserved(result)
    assert extract_text(pages_df.limit(0)).collect() == []


def test_query_preserves_visible_characters_in_order(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, sf_dir).collect()
    }
    for page_id, html in (
        connect_duckdb(sf_dir).sql("SELECT page_id, html FROM pages").fetchall()
    ):
        body = unescape(re.sub("<[^>]*>", "", (html or "").partition("<body>")[2]))
        assert re.sub(r"[\s*]", "", texts[page_id]) == re.sub(r"[\s*]", "", body)


def test_cli_writes_parquet_output(spark, data_root, tmp_path):
    main(["html", f"{data_root}/sf0.001", str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).columns == [
        "page_id",
        "url",
        "text",
    ]
