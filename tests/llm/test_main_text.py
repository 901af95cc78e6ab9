"""Main text of web pages: made-up pages of several layouts, and the given ones against their article element."""

import html
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from trendsmith.llm import main_text

LONG = "The river rises in the hills to the north of the town, and it is fed by the snow that falls there in winter."
OTHER = "Most of the boats were built by families who had lived on the shore for as long as anyone could say."
OFFER = "We use cookies to give you the best of the web and to show you the offers that are right for you and for us."

# Made-up pages. Each holds what a reader would call the article and much that surrounds it.
ARTICLE = f"""<!DOCTYPE html><html><head><title>T</title><style>p > a {{}}</style><script>if (a < b) document.write("<p>x</p>")</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>About</a></ul></nav>
<div class="cookie-notice">{OFFER}</div><article><header><h1>The river</h1></header><p>{LONG}<p>Short&nbsp;one &amp; <b>two</b><i>!</i>
<div class="ad-slot"><p>{OFFER}</p></div><aside>{OTHER}</aside><!-- <p>hidden</p> --><p>{OTHER}</p><form>Your <input> name</form>
<section id="comments"><article><p>{OFFER}</p></article></section></article><footer>&copy; 2020 <p>{OFFER}</footer></body></html>"""
PLAIN = f"""<div><a href="/">Home</a> | <a href='/x?a>b'>News</a></div><div>Buy now</div><h2>The river</h2><div>{LONG}</div>
<div>Short one.</div><div>{OTHER}</div><table><tr><td><a href=/1>More</a><td><a href=/2>Even more</a></table><div>Company, © 2020</div>"""


@pytest.mark.parametrize("page, expected", [
    (ARTICLE, ["The river", LONG, "Short one & two!", OTHER]),
    (PLAIN, ["The river", LONG, "Short one.", OTHER]),
    (PLAIN.replace("<h2>", "<main><h2>"), ["The river", LONG, "Short one.", OTHER, "Company, © 2020"]),
    ("<article><h1>Only</h1><p>short</p><p>text &lt;b&gt; &#233;&eacute", ["Only", "short", "text <b> éé"]),
    (f"<p>{LONG}</p><div hidden>{LONG}</div><p style='display: none'>{LONG}</p><script>never closed <p>{LONG}</p>", [LONG]),
    ("<p>" + "河は北の丘に源を発し、冬に降る雪によって水を得ている。" * 4 + "</p>", ["河は北の丘に源を発し、冬に降る雪によって水を得ている。" * 4]),
    (f"<svg/><p>{LONG}</p><canvas><p>{OTHER}</p>", [LONG, OTHER]),
    (f"a < b and <1 </p></div><p>{LONG}<br>{OTHER}\n\n x</p>", [f"{LONG} {OTHER} x"]),
    ("", []), (None, []), ("<", []), ("<!--", []), ("<a href='", []), ("</article></p>", []),
])
def test_pages(page, expected):
    assert main_text.extract(page) == "\n\n".join(expected)


def test_short_blocks_follow_the_nearest_decided_one():
    label = main_text.second_pass
    none = [False] * 6
    assert label([None, True, None, None, False, None], none, False) == [False, True, True, False, False, False]
    assert label([None, True, None, False], none, True) == [True, True, True, False]
    assert label([False, None, None, True], [False, True, False, False], False) == [False, True, True, True]
    assert label([], [], True) == []


def test_cost_grows_with_the_length_only():
    # Made-up markup that never ends or nests without end.
    for part in ("<div>", "</div>", "<a href='", "<!--", "<svg>", "<p", "&amp", "<b>x", "<article><li>y", "<script>", "< ", "=\""):
        start = time.time()
        main_text.extract(part * 100_000)
        assert time.time() - start < 20, part


def test_given_pages_yield_their_article(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    for row in pages.select("html", main_text.main_text(F.col("html")).alias("text")).collect():
        article = row.html.split("<article>")[1].split("</article>")[0]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n\n".join(filter(None, blocks))


def test_nulls_and_no_rows(spark):
    pages = spark.createDataFrame([(None, "x"), ("", "y")], "html string, text string")
    assert [r.t for r in pages.select(main_text.main_text(F.col("html")).alias("t")).collect()] == ["", ""]
    assert pages.filter("false").select(main_text.main_text(F.col("html"))).collect() == []
