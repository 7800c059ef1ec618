"""Page and vector operators on small made-up pages, URLs and vectors."""

import time

import numpy as np
from pyspark.sql import functions as F

from parcelcast.llm import html_text, url_filter, vector_search


def test_article_text_without_furniture_and_templates(spark):
    page = ('<html><head><title>t</title></head><body><header>Top</header><nav><a>Menu</a></nav><article><h1>A &amp; B</h1>'
            '<p>One <b>two</b><br>three<p>Four<script>var x = "</p>";</script><div class="share">Share</div></article>'
            '<div class="comments">Bad</div><footer>End</footer>')
    plain = "<body><div>Our site since 1999</div><p>Own text {}</p></body>"
    rows = [(0, "http://a.example/x", page), (1, None, None), (2, "no host", "")]
    rows += [(10 + i, "http://b.example/", plain.format("abcdefgh"[i])) for i in range(8)]
    # The bar for sharing is on other pages of the host too, which is what tells it from the article.
    rows += [(20 + i, "http://a.example/y", f'<article><p>Other {"abcde"[i]}</p><div class="share">Share</div></article>') for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert texts[0] == "A & B\nOne two three\nFour"
    assert texts[1] == texts[2] == "" and texts[12] == "Own text c"
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_names_of_articles_parts_decide_nothing(spark):
    page = ('<article><h2 id="related-work">Related</h2><p>One</p><section id="search" class="comments menu">Searching <i>trees</i></section>'
            '<p class="notice">Two</p></article>')
    pages = spark.createDataFrame([("http://a.example/", page, 1, 2, "old")], "url string, html string, _host int, _row int, text string")
    row = html_text.extract_text(pages).first()
    assert row["text"] == "Related\nOne\nSearching trees\nTwo"
    assert row.asDict().keys() == {"url", "html", "_host", "_row", "text"} and (row["_host"], row["_row"]) == (1, 2)


def test_menus_and_adverts_with_other_words_on_each_page(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    rows = []
    for i, word in enumerate(words):
        links = "".join(f"<li><a href=/{w}>{w} {word}</a></li>" for w in words[: 3 + i % 4])
        body = "".join(f"<p>Paragraph {w} about {word}, which goes on for quite a while.</p>" for w in words[: 4 + i % 3])
        rows.append((i, f"http://a.example/{i}", f'<body><div class=x1><ul class=x2>{links}</ul></div><div class=x3>Buy {word}!</div>'
                                                f'<div class=x4><h1 class=x5>All about {word}</h1>{body}</div></body>'))
    for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        lines = r["text"].split("\n")
        assert lines[0] == f"All about {words[r['page_id']]}" and len(lines) == 5 + r["page_id"] % 3


def test_counts_of_recurring_subtrees_equal_plain_counting(spark):
    pages = [(f"http://h{i % 2}.example/{i % 3}/x", f"<div class=a>Same</div><div id=b><a href=#>{i}</a></div><div>Own {chr(97 + i)}</div>" * (1 + i % 2))
             for i in range(24)] + [("http://h0.example/0/x", "<div class=a>Same</div>")] * 30
    found = html_text.site_templates(spark.createDataFrame(pages, "url string, html string"), "url", "html", 4, 0.5)
    groups = {}
    for url, html in set(pages):
        host, section = url.split("/")[2:4]
        content = html_text.page_content(html)
        for part in (host, f"{host}/{section}/"):
            groups.setdefault(part, set()).add(tuple(content))
    expected = set()
    for part, contents in groups.items():
        keys = [(key, share) for content in contents for key, share in content[1:]]
        for key in {k for k, _ in keys}:
            shares = [s for k, s in keys if k == key]
            if len(shares) >= max(4, 0.5 * len(contents)) and sum(shares) / len(shares) <= html_text.MAX_TEXT_SHARE:
                expected.add((part, key))
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_broken_pages_take_time_in_proportion():
    for page in ("<a " * 100_000, "<b>" * 50_000 + "</i>" * 50_000, "<b><h1></h1>" * 30_000, '<a ">"' * 30_000 + ">", "<i \"'>" * 30_000,
                 "<p>" * 50_000, "<!-- " * 50_000 + ">", "<script>" * 50_000 + ">", "x" * 3_000_000):
        start = time.process_time()
        html_text.main_text(page, set())
        assert time.process_time() - start < 2


def test_copies_are_no_template_and_sections_have_their_own(spark):
    page = "<body><div>{}</div><p>Own text {}</p></body>"
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"http://a.example/{i}", page.format("Copied article", "too")) for i in range(9)]
    rows += [(100 * s + i, f"http://b.example/{s}/{i}", page.format("Notice" if s == 1 else f"Intro {s} {letters[i]}" + letters[s], letters[i]))
             for s in range(1, 8) for i in range(10)]
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == "Copied article\nOwn text too" for i in range(9))
    assert texts[103] == "Own text d" and texts[203] == "Intro 2 dc\nOwn text d"


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    urls = ["http://WWW.example.com/en/1", "http://a.example.com/en/1", "http://example.com/de", "http://b.net/es/1", "http://b.net/en/1",
            "http://example.com", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1][2:] == ("example.com/en/", "block") and found[2][2:] == ("com/", "allow") and found[3][2:] == ("net/es/", "block")
    assert found[4][2] is found[5][2] is found[6][2] is None and found[6][:2] == found[7][:2] == ("", "")
    assert all(f[3] in ("allow", "block") for f in found.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_vector_search_finds_most_true_neighbours(spark):
    vectors = np.random.default_rng(5).standard_normal((3000, 32)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query in range(0, 3000, 100):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found.vec_id[found.query_id == query]))
    assert len(found) == 600 and found.vec_id.max() < 3000 and hits / 600 >= 0.9
