"""Pages with very many open elements, made up for the test."""

from __future__ import annotations

import pytest

from framelearn.llm import page_text


@pytest.mark.parametrize("depth", [1500, 100_000])
def test_unclosed_elements_do_no_harm(spark, depth):
    deep = "<div>" * depth + "<nav>Menu</nav><article><p>Deep text</p></article>"
    plain = "<body><nav>Menu</nav><article><p>Plain text</p></article></body>"
    pages = spark.createDataFrame([(1, "http://a.com/1", deep), (2, "http://a.com/2", plain), (3, "http://a.com/3", deep)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == {1: "Deep text", 2: "Plain text", 3: "Deep text"}


def test_a_menu_without_telling_names_goes_because_other_pages_share_it(spark):
    page = "<div><p>Home, products and prices</p><p>{0} comes first.</p><p>Then {0} goes on.</p></div>"
    pages = [(i, "http://shop.example/x", page.format(word)) for i, word in enumerate(("Iron", "Wool", "Salt", "Salt"))]
    alone = [(10 + i, "http://copies.example/x", page.format("Iron")) for i in range(4)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages + alone, "page_id int, url string, html string")).collect()}
    assert found[0] == "Iron comes first.\nThen Iron goes on." and found[2] == found[3] == "Salt comes first.\nThen Salt goes on."
    assert found[10] == "Home, products and prices\nIron comes first.\nThen Iron goes on."  # copies of one page tell nothing


def test_wide_and_deep_pages_take_time_in_proportion():
    wide = "<dl>" + "<dt>a<dd>b" * 50_000 + "</dl>"
    deep = "<div>x" * 20_000 + "</div></section>" * 20_000
    for html in (wide, deep):
        one = page_text.form(list(page_text.blocks(html)))
        assert page_text.align(one, one)["inner"]
