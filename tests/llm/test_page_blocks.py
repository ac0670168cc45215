"""Pages that leave out optional end tags; all of them are invented for the tests."""

import pytest

from sharesync.llm import html


@pytest.mark.parametrize("row, menu", [("<tr><td>a", "nav><table"), ("<li><p>a", "nav><ul"), ("<li><div>a", "nav><ul"), ("<div>a", "nav")])
def test_long_menus_end_before_the_article(row, menu):
    page = f"<{menu}>{row * 200}</nav><article><p>text</article>"
    found = html.blocks(page)
    assert len(found) == 201 and not any(html.is_article(p) for p, _, _ in found[:-1]) and html.is_article(found[-1][0])


def test_inner_lists_stay_in_their_item():
    found = html.blocks("<ul><li class=menu>a<ul><li>b<li>c</ul>d<li>e</ul>")
    assert [bool(p & html._bit("menu")) for p, _, _ in found] == [True, True, True, True, False]


def test_inline_elements_do_not_split_a_paragraph():
    page = "<p>one <strike>two</strike> <big>three</big> <ruby>four<rt>five</rt></ruby>\n six</p>"
    assert [t for _, t, _ in html.blocks(page)] == ["one two three fourfive six"]


def test_pages_without_a_marked_article(spark):
    text = "The old mill stood by the river for many years, and people from all the towns brought their corn to it."
    page = f"<div class=menu><li><a href=/>Home</a></li><li><a href=/a>About</a></li></div><div class=content><p>{text}</p><p>{text}</p></div>"
    long = "<div class=content>" + f"<p>{text}</p>" * 50_000 + "</div>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", long), (4, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.text.count(text), "Home" in r.text) for r in html.extract_text(pages, html.train(pages)).collect())
    assert got == [(1, 2, False), (2, 0, False), (3, 0, False), (4, 2, False), (4, 50_000, False)]
    assert html.extract_text(pages.limit(0), html.BlockLabeller()).collect() == []
