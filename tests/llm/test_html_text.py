"""Visible text of small pages, written for the test."""

from __future__ import annotations

import time

import pytest

from wagerlens.llm import html_text

CASES = [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>One<p>Two <b>bold<br>line</b> end", "One\n\nTwo bold\nline end"),
    ("<html><head><title>T</title><style>p{}</style></head><body>a<script>'</p>'; x<y</script>b</body>", "ab"),
    ("<title>T</title><meta charset=x><div>a</div><div>b</div>", "a\nb"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>z", "- a\n- b\n  3. c\n  4. d\n\nz"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td colspan=2>x</table>", "Name       N\nlong name  1\nx"),
    ("<table><td>a<td>b</table>after", "a  b\n\nafter"),
    ("a<span hidden>b</span><div style='color:red; display : none'>c<p>d</div>e", "ae"),
    ("<pre>a\n  b</pre>c", "a\n  b\n\nc"), ("a <!-- b > <p> --> c", "a c"), ("1 < 2 <3", "1 < 2 <3"),
    ('<a title="x > y">t</a> <a href=\'">\'>u</a>', "t u"), ("a</p>b</div></li>c", "a\n\nbc"), ("x<a", "x"),
    ("<p>a <i>b</i> <i> c</i></p>  <p> d </p>", "a b c\n\nd"), ("<div>é&nbsp;&#8364;</div>", "é €"),
    ('<div title="a hidden gem">a</div><nav class="menu hidden md:block">b</nav>', "a\nb"),
    ("<b data-x=' style=\"display:none\"'>a</b><b HIDDEN=''>b</b><b style=display:none>c</b><b style='--display:none'>d</b>", "ad"),
    ("a <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>TeX</annotation></math> b", "a x=2 b"),
    ("<p>a<svg><defs/><style/><title>t</title><path d='M0'/><text>one</text><text>two</text></svg><svg/><p>b", "a\none\ntwo\n\nb"),
]


@pytest.mark.parametrize("page,text", CASES)
def test_layout(page, text):
    assert html_text.visible_text(page) == text


def test_large_and_odd_pages_take_little_time():
    began = time.perf_counter()
    assert html_text.visible_text("<div>" * 30_000 + "x") == "x"
    assert html_text.visible_text("<b>" * 3_000 + "</i>" * 3_000 + "x") == "x"
    html_text.visible_text("<a '" * 50_000)
    html_text.visible_text("<ul><li>" * 400 + "x")
    assert len(html_text.visible_text("<p>word " * 100_000)) == 600_000 - 2
    assert time.perf_counter() - began < 30


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(k, p, "clash") for k, (p, _) in enumerate(CASES)], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {k: t for k, (_, t) in enumerate(CASES)}
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_cells_over_several_rows_and_visible_parts():
    text = html_text.visible_text
    assert text("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>") == "a  b\n   c\nd  e"
    assert text("<table><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e</table>") == "a  b    c\nd       e"
    assert text("<table><tbody><tr><td rowspan=9>a<td>b<tbody><tr><td>c</table>") == "a  b\nc"
    assert text('<div style="visibility:hidden">a<b style="visibility: visible">b</b>c</div>d') == "b\nd"
    assert text('<div style="display:none">a<b style="visibility:visible">b</b></div>d') == "d"
    assert text("<table><tr><td>long cell<td>x<tr><td>a<td>y</table>", 4) == "long cell  x\na  y"
