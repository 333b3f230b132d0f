"""Operators on web pages and vectors, against plain Python over small tables made here."""

import hashlib
import random

import numpy as np

from reviewlab.llm import main_text, vector_links, web_archive
from reviewlab.llm.vector_links import close_intervals, link_vectors


def test_archives_round_trip(spark):
    long, other = "<p>é</p>" * 200, "<p>b</p>" * 200
    rows = [(1, "http://www.b.example/x", long), (5, "http://a.example/y?q=1", long), (3, None, long), (2, "not a url [", other), (4, "http://a.example/", "short"), (6, "http://a.example/", "short")]
    rows += [(7, "http://c.example", None), (8, "http://c.example", ""), (None, "http://d.example", other), (9, "http://a.example/Z\r\nX: y", "</html>\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = web_archive.archive_pages(pages.selectExpr("*", "'x' as digest")).collect()
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got}
    original = {1: 5, 3: 5, None: 2}
    for page_id, _, html in rows:
        data = (html or "").encode()
        kind = "revisit" if page_id in original else "response"
        assert found[page_id] == (len(data), hashlib.sha1(data).hexdigest(), kind, original.get(page_id))
    assert len(got) == len(rows)
    assert web_archive.archive_pages(pages.limit(0)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    r = random.Random(4)
    for count in range(9):
        runs = [sorted((r.randint(0, 9),) for _ in range(r.randint(0, 6))) for _ in range(count)]
        assert list(web_archive.merge_runs(runs, key=lambda x: x)) == sorted(x for run in runs for x in run)


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(5)
    full = r.normal(size=(60, 8))
    near = full[:20] + r.normal(size=(20, 8)) * 0.25
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.concatenate([full, near, full[:3], 2 * full[:2]]))]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    table = spark.createDataFrame(rows + [(100 + k, v, 1) for k, v in enumerate(odd)], "vec_id long, embedding array<float>, n int")
    got = {x.id: (x.n_links, x.component_id) for x in link_vectors(table).collect()}
    vectors = np.array([x[1] for x in rows], np.float32).astype(float)
    norm = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T / np.outer(norm, norm) >= 0.9
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[row].min() for row in linked])
    assert got == {k: (int(linked[k].sum()) - 1, int(group[k])) for k in range(len(rows))} | {100 + k: (0, 100 + k) for k in range(len(odd))}
    assert link_vectors(table.limit(0)).count() == 0


def test_only_distant_intervals_are_skipped():
    r = np.random.default_rng(6)
    low = np.sort(r.random((20, 2)), axis=0)
    high = low + 0.1
    gap = np.maximum(0, np.maximum(low[:, None] - high[None], low[None] - high[:, None]))
    near = {(a, b) for a, b in np.argwhere((gap**2).sum(axis=2) <= 0.04).tolist() if a <= b}
    assert {tuple(sorted(p)) for p in close_intervals(low, high, 0.2)} == near
    assert sorted(p for k in range(20) for p in close_intervals(low, high, 0.2, k)) == sorted(near)


def test_pairs_of_intervals_stay_out_of_the_driver(spark, monkeypatch):
    r = np.random.default_rng(8)
    full = r.normal(size=(50, 6))
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([full, full + r.normal(size=full.shape) * 0.2]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = sorted(link_vectors(table).collect())
    monkeypatch.setattr(vector_links, "INTERVAL", 7)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    assert sorted(link_vectors(table).collect()) == want


ARTICLE = "<h1>Title &amp; more</h1><p>First  words\n of <b>the</b> text<br>go on.<p>Second &lt;part&gt; with an <a href='/x'>inner link</a>."
FRAME = """<!doctype html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="page"><header>Site name</header>
<nav><ul><li><a href="/a">Menu entry</a></li></ul></nav><div class="cookie-notice">We use cookies here</div><{tag}>{body}<div class="ad">Buy this thing now</div>
<p>Last words stand here.</p></{tag}><div id="comments"><p>A reader says something long about it all</p></div><aside>Other stories</aside><footer>All rights</footer>"""
TEXT = "Title & more\nFirst words of the text go on.\nSecond <part> with an inner link.\nLast words stand here."


def test_main_text(spark):
    """The pages are made up for the test."""
    pages = [FRAME.format(tag=tag, body=ARTICLE) for tag in ("article", "main", "div")]
    table = spark.createDataFrame([(k, p) for k, p in enumerate([*pages, None, "", "<p>", "<!-- open"])], "page_id long, html string")
    for weights in ({}, main_text.learn_weights(table)):
        rows = main_text.extract_main_text(table, weights).orderBy("page_id").collect()
        assert [r.text for r in rows] == [TEXT] * 3 + [""] * 4
        assert [r.n_chars for r in rows] == [len(TEXT)] * 3 + [0] * 4


def test_articles_in_odd_surroundings():
    """The pages are made up for the test."""
    story = "<p>The story has some words to read.</p>"
    pages = [
        f"<html><head><title>No</title><meta charset=utf-8><body>{story}",
        f"<html><head><title>No</title><link href=x>{story}",
        "<head><title>No</title>The story has some words to read.",
        f'<div class="content has-sidebar">{story}<div class="sidebar">Other things to look at here</div></div>',
        f'<div class="widget"><article>{story}</article></div>',
        f'<form id="page"><div id="header-wrap"><main><div class="share-row"><p>Tell your friends</p></div>{story}</main></div></form>',
        f'<article>{story}</article><div id="comments"><article class="comment-body"><p>A reader says something long about it all</p></article></div>',
        f'<article>{story}</article><aside><article><p>Another story that has many more words to read</p></article></aside>',
    ]
    assert [main_text.extract(p, {}) for p in pages] == ["The story has some words to read."] * len(pages)


def test_titles_captions_and_wrapped_articles_stay():
    """The pages are made up for the test."""
    story = "<p>The story has some words to read.</p>"
    text = "The story has some words to read."
    pages = {
        f'<article><header class="entry-header"><h1>A long title here</h1></header>{story}</article>': f"A long title here\n{text}",
        f'<article><h1 class="article-header">A long title here</h1>{story}</article>': f"A long title here\n{text}",
        f'<div><h2 class="header">A long title here</h2>{story}</div>': f"A long title here\n{text}",
        f"<article>{story}<figure><img src=x><figcaption>What the picture shows</figcaption></figure>{story}</article>": f"{text}\nWhat the picture shows\n{text}",
        f'<div class="main-nav-wrapper"><nav>Home News</nav>{story}<div class="comments">No, never</div></div>': text,
        f'<div class="comments-off"><div id="header-wrap"><news-body>{story}</news-body></div><footer>All rights</footer></div>': text,
    }
    assert {page: main_text.extract(page, {}) for page in pages} == pages


def test_surroundings_are_few(spark):
    """The pages are made up for the test."""
    pages = [(f"<article><own-{k}><p>{'word ' * 30}</p>{'more ' * 30}</own-{k}></article><nav-{k}>{'other ' * 30}</nav-{k}>",) for k in range(2000)]
    assert set(main_text.learn_weights(spark.createDataFrame(pages, "html string"))) == {"p", "div"}


def test_best_stretch_equals_brute_force():
    r = np.random.default_rng(7)
    for _ in range(50):
        x = r.integers(-5, 6, 12).astype(float)
        a, b = main_text.best_stretch(x)
        assert x[a:b].sum() == max(0, max(x[i:j].sum() for i in range(12) for j in range(i + 1, 13)))
