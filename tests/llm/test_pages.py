"""Main text of made-up web pages: markup, and what repeats across a host."""

import pytest

from wagerlens.llm.boilerplate import extract_articles
from wagerlens.llm.pages import ARTICLE, FURNITURE, OPEN, blocks

PAGES = "page_id long, url string, html string, text string"
MENU = "home about contact imprint privacy terms help search sitemap"


def body(i):
    return " ".join(f"w{i}x{j}" for j in range(40))


def texts(spark, rows, **how):
    found = extract_articles(spark.createDataFrame([(*r, "replaced") for r in rows], PAGES), **how).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_blocks_follow_the_markup():
    html = """<!DOCTYPE html><head><title>t</title></head><body class="nav-open"><header>Top</header><script>"</p>"</script>
<div>Plain &amp; <b>bold</b>x<br>y<div class="cookie-notice">We use</div></div><p>one<p>two<!-- <p>no -->
<article><header><h1>T</h1></header>a<aside>no</aside><section id="comments"><p>c</section>b&nbsp;&lt;</article>
end <a href="x>y">l</a><div style="display: none">hidden</div><img alt='"""
    assert blocks(html) == [
        (FURNITURE, "Top"), (OPEN, "Plain & boldx y"), (FURNITURE, "We use"), (OPEN, "one"), (OPEN, "two"), (ARTICLE, "T"),
        (ARTICLE, "a"), (FURNITURE, "no"), (FURNITURE, "c"), (ARTICLE, "b <"), (OPEN, "end l"), (FURNITURE, "hidden")]
    assert blocks(None) == blocks("") == blocks("<p></p>") == []
    assert blocks("a < b and 1<2") == [(OPEN, "a < b and 1<2")]


@pytest.mark.parametrize("full", [50_000, 0])
def test_unmarked_boilerplate_goes_where_a_host_repeats_it(spark, full):
    rows = [(i, f"http://A.org/{i}", f"<div>{MENU}</div><div>{body(i)}</div><p>{MENU} own{i}</p>") for i in range(5)]
    rows += [(9, "http://b.org/1", f"<div>{MENU}</div>z")]
    assert texts(spark, rows, full=full) == {i: f"{body(i)}\nown{i}" for i in range(5)} | {9: f"{MENU}\nz"}


def test_copies_keep_their_text(spark):
    marked = f"<nav>{MENU}</nav><article><h1>Title</h1><p>{body(1)}</article>"
    rows = [(1, "http://a.org/1", marked), (2, "http://a.org/2", marked), (3, "http://a.org/3", marked + "<p>"),
            (4, "http://a.org/4", f"<p>{body(7)}"), (5, "http://a.org/5", f"<p>{body(7)}"), (6, "http://a.org/6", f"<p>{body(7)} x")]
    assert texts(spark, rows) == {i: f"Title\n{body(1)}" for i in (1, 2, 3)} | {4: body(7), 5: body(7), 6: f"{body(7)} x"}


def test_odd_pages(spark):
    long = " ".join(["long", *(f"l{i}" for i in range(200_000))])
    rows = [(1, None, None), (2, "no host", ""), (3, None, "<script>x</script>"), (4, "", f"<main>{long}"), (4, "", f"<main>{long}")]
    assert texts(spark, rows) == {1: "", 2: "", 3: "", 4: long}
    assert texts(spark, []) == {}
