"""Page text, URL rules and vector search, against small made-up tables."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from claustro.llm import html, nearest, urls

PAGE = """<html><head><title>T</title><style>p {}</style></head><body class="with-sidebar"><nav><a href="/">Home</a></nav>
<div class="cookie-notice"><p>We use cookies on this site, as everyone does.</p></div>
<div class="story"><h1>A&nbsp;title</h1><p>First <b>bold</b>
 part &amp; more.</p><div class="ad">Buy!</div><p>Second<br>part.</p><form><p>Sign up</p></form></div>
<div id="comments"><p>I disagree with every single word of this long article, and so should you.</p></div>
<script>var x = "<p>no</p>";</script><footer>All rights</footer></body></html>"""


def test_main_text_leaves_out_what_stands_beside_the_article(spark):
    pages = [PAGE, PAGE.replace("story", "teaser"), None, "", "plain", "<![if x]><p>odd", "<nav>only a menu</nav>", "<div>" * 3000 + "deep"]
    rows = [(i, f"https://news.example/{i}" if i % 2 else None, page, "x", "x") for i, page in enumerate(pages)]
    found = html.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, path string"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    article = "A title\n\nFirst bold part & more.\n\nSecond part."
    assert texts == {0: article, 1: article, 2: "", 3: "", 4: "plain", 5: "odd", 6: "", 7: "deep"}
    assert all(r["n_chars"] == len(r["text"]) for r in found.collect())


def test_the_path_that_most_pages_of_a_host_vote_for_wins(spark):
    usual = "<body><div class=post><p>Short.</p></div><div class=quotes><p>{}</p></div></body>"
    rows = [(i, "http://h.example/", usual.format("x" * (3 if i else 90))) for i in range(5)]
    found = html.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r["text"] for r in found.collect()} == {"Short."}


@pytest.mark.parametrize("page", [
    "<body><article><section>{}</section><section>{}</section></article><div>Site</div></body>",
    "<body><article><div class=lead><p>{}</p></div><div class=rest><p>{}</p></div></article><div>Site</div></body>",
    "<body><div class=story><div class=lead><p>{}</p></div><div class=rest><p>{}</p></div></div><div>Site</div></body>",
    "<body><div class=story><div class=lead><p>{}</p></div><p>{}</p></div><div>Site</div></body>",
    "<body><div class=page><div class=row><div><p>{}</p></div></div><div class=row><div><p>{}</p></div></div></div><div>Site</div></body>",
    "<body><section class=lead>{}</section><section class=rest>{}</section></body>",
])
def test_all_parts_of_an_article_are_kept(spark, page):
    parts = [("a" * 1000, "b" * 200), ("a" * 150, "b" * 900), ("a" * 500, "b" * 20)]
    rows = [(i, "http://h.example/", page.format(*both)) for i, both in enumerate(parts)]
    found = html.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: "\n\n".join(both) for i, both in enumerate(parts)}


ARTICLE = "<h1>Title</h1><p>The story itself, told in a few words.</p><p>And its end.</p>"
TEXT = "Title\n\nThe story itself, told in a few words.\n\nAnd its end."


@pytest.mark.parametrize("page", [
    f'<article class="post hentry category-social tag-share">{ARTICLE}</article>',
    f'<div class="left-sidebar"><article>{ARTICLE}</article></div>',
    f'<div class="post comments-open">{ARTICLE}</div>',
    f'<a name="top"><article>{ARTICLE}</article>',
    f"<article><header>{ARTICLE.split('<p>')[0]}</header><p>{ARTICLE.split('<p>', 1)[1]}</article>",
    f'<article>{ARTICLE}</article><div class="left-sidebar"><article class="card">Read this as well</article></div>',
    f'<article>{ARTICLE}</article><ol class="comment-list"><li class="comment"><article class="comment-body">{"I disagree. " * 50}</article></ol>',
])
def test_class_words_do_not_cut_an_article(page):
    read = html.Page(f'<body><nav><a href="/">Home</a></nav>{page}<div class="widget">Site</div></body>')
    assert read.text(read.best()) == TEXT


def test_articles_of_links_and_formulas():
    links = "".join(f'<p><a href="/{i}">Entry {i}</a></p>' for i in range(3))
    read = html.Page(f"<body><nav>Menu</nav><article>{links}</article></body>")
    assert read.text(read.best()) == "Entry 0\n\nEntry 1\n\nEntry 2"
    read = html.Page("<article><p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then stop.</p></article>")
    assert read.text(read.best()) == "If x=2 then stop."


def test_deep_pages_take_little_memory():
    read = html.Page("<font class=a>word " * 8000)
    assert len(read.text(read.best()).split()) == 8000
    assert sum(map(len, read.paths)) < 1 << 20


def test_pages_are_read_where_the_library_is_not_installed(tmp_path):
    read = "import pickle, sys; page = pickle.load(sys.stdin.buffer)('<p>text</p>'); print(page.text(page.best()))"
    paths = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", read], input=cloudpickle.dumps(html.Page), capture_output=True, cwd=tmp_path, env=paths)
    assert done.stdout.strip() == b"text", done.stderr.decode()


def test_pages_with_more_parts_than_their_host_usually_has_keep_them(spark):
    part = "<div class=part><p>{}</p></div>"
    rows = [(i, "http://h.example/", "<body>" + part.format("a" * 90) + (part.format("b" * 30) if i == 4 else "")) for i in range(5)]
    found = html.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: "a" * 90 + ("\n\n" + "b" * 30 if i == 4 else "") for i in range(5)}


def test_pages_read_again_keep_repeated_and_null_keys(spark):
    usual = "<body><div class=post><p>Short.</p></div><div class=quotes><p>{}</p></div></body>"
    rows = [(key, "http://h.example/", usual.format("x" * n)) for key, n in [(1, 3), (1, 90), (None, 3), (None, 90), (2, 3), (2, 3)]]
    found = html.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((r["page_id"] or 0, r["text"]) for r in found) == [(k, "Short.") for k in (0, 0, 1, 1, 2, 2)]


@pytest.mark.parametrize("at_once", [1_000_000, 1])
def test_longest_fitting_rule_decides(spark, monkeypatch, at_once):
    monkeypatch.setattr(urls, "RULES_AT_ONCE", at_once)
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("block", "a.example.net", "/en/x")]
    cases = {"http://NET/": "net/", "http://x.net/a?b": "net/", "http://xnet/": None, "http://example.net/en/1": "example.net/en/",
             "http://b.example.net/en/": "example.net/en/", "http://a.example.net/en/xy": "a.example.net/en/x",
             "http://notexample.net/en/": "net/", "http://x.net": None, "x.net/": None, "": None, None: None, "http://x.net?/": None}
    rows = [(i, url, "x") for i, url in enumerate(cases)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, host string"), rules).collect()
    assert {rows[r["page_id"]][1]: r["rule"] for r in found} == cases
    assert all(r["verdict"] == ("allow" if r["rule"] in (None, "example.net/en/") else "block") for r in found)


@pytest.mark.parametrize("copies", [1, 300])
def test_best_products_equal_brute_force(spark, copies):
    drawn = np.random.default_rng(3).integers(-9, 9, (400, 6))
    drawn[:copies] = drawn[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(drawn)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (None, [99.0] * 6), (1003, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>")
    found = {}
    for r in nearest.best_products(vectors, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    every = {**dict(enumerate(drawn)), 1003: np.zeros(6)}
    assert found == {q: sorted((-float(drawn[q] @ v), i) for i, v in every.items() if i != q)[:5] for q in range(0, 400, 20)}


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, vector array<double>")
    assert [tuple(r) for r in nearest.best_products(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2.0)]
    assert nearest.best_products(vectors.limit(0), F.col("vec_id") == 0).count() == 0
