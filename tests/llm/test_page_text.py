import time
import tracemalloc

import numpy as np

from tidewater.llm import block_labeller, page_text
from tidewater.llm.page_blocks import page_blocks

#: A made-up page with all that may stand around an article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><div class="logo">Site</div></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Fish &amp; chips</h1><p>First   one,<br>with <b>two</b> lines.
<p>Second one.</p><div class="ad">Buy now!</div><ul><li>An item.</li></ul><!-- <p>no</p> --></article>
<aside><p>More of this.</p></aside><section id="comments"><p>I do not agree with this at all.</p></section>
<form><label>Mail</label><input value="x"><button>Send</button></form><footer>&copy; Site"""


def test_article_without_the_rest(spark, odd_docs):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<"), (5, "<p"), (6, PAGE)], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    text = "Fish & chips\nFirst one, with two lines.\nSecond one.\nAn item."
    assert got == {1: text, 2: "", 3: "", 4: got[4], 5: "", 6: text}
    renamed = odd_docs.withColumnRenamed("text", "html").drop("text")
    assert page_text.extract_text(renamed).count() == odd_docs.count()
    assert page_text.extract_text(pages.where("false")).count() == 0


def test_blocks_of_broken_markup():
    assert [b.text for b in page_blocks("<p>a<p>b</i>c<div>d</p>e<script>f")] == ["a", "bc", "d", "e"]
    assert page_blocks('<div class="x y"><a href=">">k</a>')[0] == ("k", ("div x y", "a"), 1)


def test_elements_left_open_do_not_hide_the_page():
    def texts(page):
        return [b.text for b in page_blocks(page)]

    assert texts("<head><title>t</title><meta charset=x><body><p>a") == ["a"]
    assert texts("<head><title>t</title><script>'<body>'</script><p>a<p>b") == ["a", "b"]
    assert texts("<head><script>'<body>'</script><title>t</head><p>a") == ["a"]
    assert texts('<p>a<svg class="x > y"/>b<p>c<svg><text>no</text></svg>d') == ["ab", "cd"]
    assert texts("<title-bar>a</title-bar><p>b") == ["a", "b"]
    for tag in ("noscript", "template", "svg", "iframe", "textarea", "select"):
        assert texts(f'<p>a<{tag} title="x > y"><p>b') == ["a", "b"]
    assert texts("<p>a<style>b<p>c") == texts("<p>a<!-- b<p>c") == texts("<p>a<title>b") == ["a"]


def test_quotes_count_only_as_values():
    texts = lambda page: [b.text for b in page_blocks(page)]
    assert texts("<p data=it's>One.</p><p>Two, don't stop.</p><p>Three.</p>") == ["One.", "Two, don't stop.", "Three."]
    assert texts("""<p title="a > b" x='>'>One.<p title="open>Two.""") == ["One.", "Two."]


def test_long_and_broken_pages_take_seconds():
    # Made-up pages of about a megabyte: tags cut off, elements left open, and many short blocks.
    start = time.monotonic()
    assert [b.text for b in page_blocks("<p>a" + "<a " * 350_000)][0].startswith("a")
    assert len(page_blocks("<b>x" * 250_000)) == 1
    assert len(page_blocks("<div>x" * 150_000)) == 150_000
    assert page_blocks("<b>" * 150_000 + "</i>" * 150_000 + "x")[0].path == ("b",)
    assert len(page_blocks("<b>" * 100_000 + "<li>x" * 100_000)) == 100_000
    long, short = (page_blocks(f"<ul>{'<li>An item.</li>' * n}</ul>") for n in (50_000, 20))
    tracemalloc.start()
    chances = block_labeller.BlockLabeller().label([block_labeller.features(b) for b in (long, *[short] * 63)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(c) for c in chances] == [50_000] + [20] * 63
    assert peak < 500e6 and time.monotonic() - start < 60


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    size = block_labeller.PATH_SIZE + block_labeller.WORD_SIZE + block_labeller.MEASURES
    weights = rng.normal(0, 0.3, (size + block_labeller.HIDDEN, 4 * block_labeller.HIDDEN))
    x, mask = rng.normal(0, 0.3, (4, 2, size)), np.array([[1, 1], [1, 1], [1, 0], [1, 0]], float)
    run = block_labeller.Direction(weights)
    slope = rng.normal(size=run.forward(x, mask).shape)
    grad = run.backward(slope)
    for at in [(0, 0), (5, 20), (size + 2, 33), (size + 9, 60)]:
        sums = []
        for change in (1e-2, -1e-2):
            moved = weights.copy()
            moved[at] += change
            sums.append((block_labeller.Direction(moved).forward(x, mask) * slope).sum())
        assert abs((sums[0] - sums[1]) / 2e-2 - grad[at]) < 1e-2 * max(1, abs(grad[at]))
