"""Top-k search against brute force, and main text of made-up pages."""

import numpy as np
import pytest

from eventlake.llm import pages, topk


@pytest.mark.parametrize("spread", [1, 30])
def test_top_inner_products_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 150)  # so that several blocks meet
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 10)
    vectors = np.random.default_rng(5).normal(size=(600, 8)) * spread
    vectors[300:320] = vectors[7]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [None] * 8, 0), (1002, [float("nan")] * 8, 0), (1003, [float("inf")] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = topk.top_inner_products(table, table.where("vec_id % 20 = 0"), k=20)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    whole = np.floor(64 * vectors).astype(np.int64)
    expected = {}
    for q in range(0, 600, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        expected |= {(q, n + 1): (i, scores[i]) for n, i in enumerate(best)}
    assert got == expected


def test_score_bounds_need_only_what_was_read():
    random = np.random.default_rng(7)
    rows, queries = random.integers(-50, 50, (200, 6)), random.integers(-9, 9, (10, 6))
    lists, scores = np.sort(rows, axis=0), queries @ rows.T
    more, less = np.maximum(queries, 0), np.minimum(queries, 0)
    for unread in (150, 40, 0):
        lower, upper = topk.score_bounds(rows, lists, unread, more, less)
        assert (lower <= scores).all() and (scores <= upper).all()
        hidden = (rows < lists[unread]) & (rows > lists[-1 - unread])  # read from neither end
        changed = np.where(hidden, (lists[unread] + lists[-1 - unread]) // 2, rows)
        again = topk.score_bounds(changed, lists, unread, more, less)
        assert (again[0] == lower).all() and (again[1] == upper).all()
    assert (lower == scores).all() and (upper == scores).all()


@pytest.mark.parametrize("block_rows", [100, 10_000])
def test_repeated_ids_leave_k_different_results(spark, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    vectors = np.random.default_rng(6).normal(size=(400, 8))
    rows = list(enumerate(vectors[:300].tolist()))
    rows += rows[:40] * 3  # equal rows
    rows += [(i % 60, v) for i, v in enumerate(vectors[300:].tolist())]  # other vectors of the same ids
    rows += [(0, (9 * v).tolist()) for v in vectors[:50]]  # many that beat all others
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_inner_products(table, table.where("vec_id % 20 = 0"), k=20)
    ids, whole = np.array([i for i, _ in rows]), np.floor(64 * np.array([v for _, v in rows])).astype(np.int64)
    expected = []
    for q in range(0, 300, 20):
        scores = (whole @ whole[ids == q].T).max(axis=1)
        best = sorted((-int(scores[ids == i].max()), i) for i in range(300) if i != q)[:20]
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (20, [2.0]), (3, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = topk.top_inner_products(table, table.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 20, 8192), (20, 1, 0, 8192)]
    assert topk.top_inner_products(table.where("false"), table.where("false")).count() == 0


# A made-up page with everything around and inside an article that isn't its text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="page">
<header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use<p>cookies</p></div>
<article class="post"><h1>Fish &amp; chips</h1><p>One  <b>two</b>
three<br>four<p>five</p><form>Mail <input name=a></form><div class="ad">Buy</div>
<section id="comments"><p>Nice!</p></section><ul><li>six<li>seven</ul></article><aside>More</aside>
<footer>&copy; 2025</footer></body></html>"""


def test_article_text_without_what_surrounds_it(spark):
    rows = [(1, "http://a/x", PAGE, "t"), (2, None, None, "t"), (3, "", "", "t"), (4, "http://a/y", "<article><p>cut &amp", "t")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "Fish & chips\nOne two three four\nfive\nsix\nseven", 2: "", 3: "", 4: "cut &"}


@pytest.mark.parametrize("html, text", [  # made-up pages
    ('<div class="content has-sidebar"><article><p>one</article></div>', "one"),
    ('<article class="post category-advertising"><p>one</article>', "one"),
    ('<main class="widget"><h1>T</h1><div class="page-sidebar-left"><article><p>one</article></div></main>', "T\none"),
    ('<div class="menu"><article><p>one<div class="ad">Buy</div></article></div>', "one"),
    ('<main>T<div class="widget"><article><p>one</article></div><p>end</main>', "T\none\nend"),
    ('<article>one <span class="ad"><p>Buy</p></span><div class="with-comments">two</div></article>', "one\ntwo"),
    ('<div class="form"><main><article>one</article><ol id="comments"><li><article>Nice!</article></ol></main></div>', "one"),
    ('<article>one</article><nav><article>More</article></nav>', "one"),
    ('<form id="aspnetForm"><div><article>one<form>Mail</form></article></div>Send</form>', "one"),
])
def test_names_never_cost_a_page_its_article(html, text):
    assert pages.page_lines(f"<body>{html}<p>around</body>") == (text.split("\n"), [])


def test_a_head_without_an_end_tag_holds_no_article():
    html = "<head><title>T</title><meta charset=utf-8><noscript><p>x</noscript>"
    for body in ("<body><article>one</article>", "<div><article>one</article></div>", "</head><article>one"):
        assert pages.page_lines(html + body) == (["one"], [])


def test_pages_without_an_article_lose_what_their_neighbour_shares(spark):
    def page(host, n):
        return f"<body><div>Top {host}</div><p>own {host} {n}</p><p>more {n}</p><div>Bottom</div></body>"

    rows = [(10 * h + n, f"http://h{h}/part/{n}?q=1", page(h, n)) for h in range(3) for n in range(4)]
    rows += [(90, "http://solo/", "<p>alone"), (91, "http://twin/1", "<p>same"), (92, "http://twin/2", "<p>same")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        **{10 * h + n: f"own {h} {n}\nmore {n}" for h in range(3) for n in range(4)},
        90: "alone", 91: "same", 92: "same"}


def test_articles_are_differenced_too(spark):
    # Made-up pages: a teaser in an article of its own stands on both, and so does a line of the texts.
    def page(n):
        return f"<article><h1>Title {n}</h1><p>quoted</p></article><article>Read this</article><p>around {n}</p>"

    rows = [(n, f"http://a/{n}", page(n)) for n in (1, 2)] + [(3, "http://b/1", page(3))]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "Title 1\nquoted", 2: "Title 2\nquoted", 3: "Title 3\nquoted\nRead this"}


def test_common_lines_form_a_longest_common_subsequence():
    a, b = list("xabcbdab"), list("bdcabay")
    assert len(pages.common_lines(a, b)) == 4
    assert pages.common_lines(a, []) == set() == pages.common_lines([], b)
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (rng.choice(list("abc"), rng.integers(0, 9)).tolist() for _ in range(2))
        kept = [a[i] for i in sorted(pages.common_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in kept)  # a subsequence of b
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert len(kept) == table[-1][-1]


def test_long_pages_with_equal_lines():
    a = ["menu"] * 100_000
    assert len(pages.common_lines([*a, "one"], [*a, "two", "menu"])) == 100_000
