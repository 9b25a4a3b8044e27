"""Page and vector operators against plain recomputations over small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from entityforge.llm.bit_sliced_topk import top_k
from entityforge.llm.url_filter import judge_urls
from entityforge.llm.wrappers import extract_text, host_wrappers

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_longest_fitting_rule_wins(spark):
    expected = {
        "http://a.EXAMPLE.com/en/x": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/1?q=/es/": ("notexample.com", "/en/1", "com/", "allow"),
        "http://x.net/es/a#b": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://y?z/": ("y", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*expected, *expected]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("clash"))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for blocks in (1, 4096):
        rows = judge_urls(pages, rules, blocks=blocks).collect()
        assert len(rows) == len(urls)
        assert all(tuple(r)[1:] == expected[urls[r.page_id]] for r in rows)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def page(menu: str, body: str, comment: str) -> str:
    """An invented page with a menu, an advert, a form, reader comments and a footer."""
    return (
        f'<!doctype html><html><head><title>t</title><script>var a="<p>no</p>"</script></head><body class="comments-open">'
        f"<nav><ul><li>{menu}<li>{menu}</ul></nav><div id='cookie-notice'>Cookies!</div><div class=text>{body}</div>"
        f'<div class="ad">Buy &lt;this&gt;</div><form>Search</form><div class="comment-list"><p>{comment}</p></div><footer>&copy; x</footer>'
    )


def test_main_text_is_the_varying_text_without_what_surrounds_it(spark):
    rows = [
        (1, "http://a.org/1", page("m", "<h1>One &amp; two</h1><p>First<br>line\n  <b>bold</b>face<p>Second &eacute;", "c1")),
        (2, "http://a.org/2", page("n", "<h1>Three</h1><p>Other text</p><ul><li>x<li>y</ul>", "c2")),
        (3, "http://b.org/", "<p>bare < text &amp"), (4, "http://b.org/", None), (5, None, ""), (6, None, "<article><p>a</article>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    out = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_text(pages).collect()}
    texts = ["One & two\nFirst line boldface\nSecond é", "Three\nOther text\nx\ny", "bare < text &", "", "", "a"]
    assert out == {i: (url, t, len(t)) for (i, url, _), t in zip(rows, texts)}
    wrapper = {r.host: r.wrapper for r in host_wrappers(pages).collect()}["a.org"]
    assert "(<li>#</>)+" in wrapper and "<h1>#</>" in wrapper and "Cookies!" in wrapper


def test_an_article_stays_whatever_else_varies(spark):
    start = "The same invented opening words stand at the head of every article on this host, then it goes on"
    links = "<section><a>{0} x</a><a>{0} y</a></section>"
    rows = [
        *[(i, f"http://a.org/{i}", f"<article><p>{start} {i}</p></article>{links.format(i)}") for i in range(2)],
        *[(i, f"http://b.org/{i}", f"<div><p>{start} {i}</p></div>{links.format(i)}") for i in range(2, 4)],
        (4, "http://c.org/", f"<article><h1>Title</h1><p>{start}</p></article>{links.format(4)}"),
        *[(i, "http://d.org/", f"<div><h1>Title</h1><p>{start}</p></div>{links.format(5)}") for i in (5, 6)],
        *[(i, f"http://e.org/{i}", f"<main><p>{start}</p></main>{links.format(i)}") for i in (7, 8)],
    ]
    out = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    body = [f"{start} {i}" for i in range(4)] + [f"Title\n{start}"] * 3 + [start] * 2
    assert out == dict(enumerate(body))


def test_top_rows_equal_a_full_comparison(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(150)}
    vectors |= {200: vectors[3], 201: vectors[3], 210: [0.0] * 8, 220: None, 230: [None] * 8, 240: [float("nan")] * 8, 250: [float("inf")] * 8, 260: []}
    rows = spark.createDataFrame([*vectors.items(), (3, vectors[3])], "vec_id long, embedding array<float>").withColumn("rank", F.lit(0))
    whole = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v in vectors.items() if i <= 210}
    found = {}
    for r in top_k(rows, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == [i for i in whole if i % 10 == 0]
    for q, best in found.items():
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)
        assert best == [(i, -s) for s, i in scores[:7]]
    assert top_k(rows.limit(0), F.lit(True)).count() == 0


def texts_of(spark, pages: dict[str, str]) -> list[str]:
    rows = [(i, url, html) for i, (url, html) in enumerate(pages.items())]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_article_text_stays_whatever_words_its_names_hold(spark):
    """Invented pages: names on the list of side words mark an element only if they say what it is."""
    body = (
        "<article><div class='article-header'><h1>Title {0}</h1></div><div class='share-price'><p>Up {0} percent</p></div>"
        "<h2 id='related-work'>Work</h2><p>Text {0}</p><div class='comment-list'><p>Nice {0}</p></div><p class='ad-slot-3'>Buy {0}</p></article>"
    )
    out = texts_of(spark, {f"http://a.org/{i}": body.format(i) for i in range(3)})
    assert out == [f"Title {i}\nUp {i} percent\nWork\nText {i}" for i in range(3)]


def test_fixed_text_around_the_varying_text_is_left_out(spark):
    """Invented pages whose menu and last line are plain paragraphs beside the title."""
    body = "<p>Home<p>About<p>Contact<h1>Title {0}</h1><p>Long text number {0} of this host<h2>Sources</h2><p>More of text {0}<p>&copy; a.org"
    pages = {f"http://a.org/{i}": body.format(i) for i in range(4)} | {"http://a.org/lost": "<p>Nothing here"}
    copies = {f"http://b.org/{i}": f"<h1>Title</h1><p>The same long text on both pages</p><p>{i}</p>" for i in range(2)}
    out = texts_of(spark, pages | copies)
    assert out[:4] == [f"Title {i}\nLong text number {i} of this host\nSources\nMore of text {i}" for i in range(4)]
    assert out[4:] == ["Nothing here", "Title\nThe same long text on both pages\n0", "Title\nThe same long text on both pages\n1"]


def test_deeply_nested_pages_keep_their_text(spark):
    deep = 20_000
    out = texts_of(spark, {
        "http://a.org/1": "<span>" * deep + "open <b>text</b> goes on",
        "http://b.org/1": "<div>" * deep + "<p>one</p><nav>menu</nav>two" + "</div>" * deep + "</b>" * deep,
        "http://b.org/2": "<div><p>three</p></div>",
    })
    assert out == ["open text goes on", "one\ntwo", "three"]
