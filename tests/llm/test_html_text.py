"""Page rendering on small pages."""

import pytest

from kpirecon.llm.html_text import page_text, visible_text

PAGES = {
    "<p>One<p>two  <b>three</b>": "One\n\ntwo three",
    "<head><title>t</title></head><body>a<script>x()</script><div hidden>b</div><div style='display: none'>c</div>d": "ad",
    "<head><title>t</title><p>Hello": "Hello",
    "<head><meta charset=utf-8><noscript><img></noscript><link rel=x>\n<style>s</style> Hello <b>you</b>": "Hello you",
    "<ul><li>a<li>b</ul><ol><li>c</li><li>d</ol>": "- a\n- b\n\n1. c\n2. d",
    "<table><tr><th>name<th>n<tr><td>long name<td>1</table>after": "name       n\nlong name  1\n\nafter",
    "<table><td>a<td>b<tr><td>c</table>": "a  b\nc",
    "<table><tbody><td>a</table>": "a",
    "<table><form><tr><td>a</form><tr><td>b</table>": "a\nb",
    "<form><table><tr><form><td>a</td></form><td>b</table></form>": "a  b",
    "<div><table><div>x<tr><td>a</td></tr></div><tr><td>b</table></div>": "x\n\na\nb",
    "<table><tbody>x<p>y</p><tr>z<td>a</td><b>w</b></table>": "x\n\ny\n\nzw\n\na",
    "<table><colgroup>x<tr><td>a</table>": "x\n\na",
    "<table><table><tr><td>a</table>b": "a\n\nb",
    "<table><tr><td>a<table><tr><td>b</table><td>c</table>": "a b  c",
    "<table><caption>c</caption><template><tr><td>no</template><tr><td>a</table>": "c\na",
    "<div><table><tr><td>a</td></tr><p>b</p><h2>c</h2></div><p>d": "b\n\nc\n\nd\n\na",
    "a &amp; b<br>c</i></div>": "a & b\nc",
    "": "",
    "plain": "plain",
    "<div>" * 5000 + "deep": "deep",
    "<p>x</p><p>a<br>b</p>": "x\n\na\nb",
    "<p>x</p><pre>\n a\n  b</pre>y": "x\n\n a\n  b\n\ny",
    "a<br><br>b<br>": "a\n\nb",
    "<ul><li><p>a</p><p>b</p><li><div>c</div><li></ul>": "- a\n\nb\n\n- c\n-",
    "<svg><title>no</title><circle r=1 /><text>yes</text></svg> on": "yes on",
    "<div style='visibility:hidden'>a<b style='visibility: visible'>b</b></div>": "b",
    "<div style='display:none'>a<b style='visibility: visible'>b</b></div>c": "c",
    "a<![foo]>b<![CDATA[x]]>c<!doctype html>d": "ab" + "c" + "d",
    "<table><tr><td>a<td>b<tr><td>" + "x" * 60 + "<td>c</table>": "a  b\n" + "x" * 60 + "  c",
    "<table>" * 3000: "",
    "a<!-- b <i>c": "a",
    "a<b title": "a",
    "<table><tr><td>a" * 3000: " ".join("a" * 3000),
}


@pytest.mark.parametrize("html", PAGES, ids=range(len(PAGES)))
def test_pages(html):
    assert page_text(html) == PAGES[html]


@pytest.mark.parametrize("html", [
    "<i>" * 200_000 + "</b>" * 200_000, "<b><table><tr><td>" + "<i>" * 100_000 + "</b>" * 100_000, "<b>a</b>" * 200_000,
    "<table><tr><td>" + "x" * 50_000 + "<tr><td>a<td>b" * 20_000, "<p>" * 200_000, "<li>a" * 100_000, "<table><tr>x" * 50_000,
    "<!--" * 50_000, "<a x='" * 50_000, "</b" * 50_000, "<?" * 50_000,
], ids=range(11))
def test_long_pages_take_time_and_room_in_proportion(html):
    assert len(page_text(html)) <= 3 * len(html)


def test_column(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id long, html string")
    assert [r[0] for r in pages.orderBy("page_id").select(visible_text("html")).collect()] == [None, "x"]
