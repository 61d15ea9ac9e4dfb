import os
import random
import re
from html import unescape

import pytest

from marquee.llm import page_text


def test_articles_of_the_pages_table(spark):
    pages = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    right = 0
    for row in page_text.extract(pages).collect():
        body = re.search(r"(?s)<article>(.*)</article>", html[row.page_id])[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " " if "<br" in b else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", body)]
        right += row.text == "\n".join(b for b in blocks if b)
    assert right == len(html)


@pytest.fixture(scope="module")
def trees():
    return page_text.fit()


LONG = " ".join(["These words stand for an article and are made up for the test."] * 6)
# Pages made up for the test, with the blocks of their articles.
PAGES = {
    "short article beside a menu": ("<nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><article><p>Brief.</p></article>", ["Brief."]),
    "comments inside the article": (f"<html><head><title>Site</title></head><body><nav><a>Home</a></nav><article><h1>Name</h1><p>{LONG}</p>"
                                    "<div class='comments'><p>I was first here</p></div></article><footer>Imprint</footer></body></html>", ["Name", LONG]),
    "figure, no html element": (f"<body><article><h1>Name</h1><figure><img src=x><figcaption>A boat</figcaption></figure><p>{LONG}</p></article>"
                                "<footer>Imprint</footer></body>", ["Name", "A boat", LONG]),
    "advert in a line": (f"<body><article><p>{LONG}<span class='ad'>Buy now</span></p></article></body>", [LONG]),
    "plain elements only": (f"<html><body><div><a href=x>Home</a> <a>News</a> <a>Shop</a></div><div><h1>Name</h1><p>{LONG}</p></div>"
                            "<div id='footer'>Imprint</div></body></html>", ["Name", LONG]),
    "table and form": (f"<html><body><main><h2>Name</h2><table><tr><th>Year<th>Sum<tr><td>1950<td>7</table><form><label>Mail</label><input>"
                       f"<button>Send</button></form><p>{LONG}</main></body></html>", ["Name", "Year", "Sum", "1950", "7", LONG]),
    "aside after an open paragraph": (f"<html><body class='home'><header><h1>Site</h1></header><div class='entry-content'><p>{LONG}<aside><p>By the way"
                                      "</aside><p>See <a href=y>there</a></p></div><section id='comments'><article class='comment'><p>Nice</p></article>"
                                      "</section></body></html>", [LONG, "See there"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts_not_used_in_fitting(trees, name):
    page, blocks = PAGES[name]
    assert page_text.main_text(page, trees) == "\n".join(blocks)


def test_most_new_random_layouts_are_read_exactly(trees):
    rng, right = random.Random(2024), 0
    for _ in range(300):
        page = page_text.sample_page(rng)
        words = page_text.main_text(page, trees).split()
        right += "not" not in words and len(words) == page.count("yes")
    print("exact", right / 300)
    assert right >= 0.9 * 300


def test_held_out_layouts_and_odd_rows(spark, trees):
    page = '<body><div class="menu"><a>no</a></div><div id="content"><p>yes &amp; yes<p>more</div><div class="comments"><p>no no</p></div>'
    assert page_text.main_text(page, trees) == "yes & yes\nmore"
    df = spark.createDataFrame([(1, None, None, 1), (2, "u", "", 2)], "page_id long, url string, html string, text int")
    assert [r.text for r in page_text.extract(df).collect()] == ["", ""]
    assert page_text.extract(df.limit(0)).count() == 0
    assert page_text.main_text(f"<article>{'<p>long text</p>' * 50_000}</article>", trees).count("long text") == 50_000
