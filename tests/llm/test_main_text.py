import numpy as np
import pytest

from auditlens.llm import main_text
from auditlens.llm.page_layouts import MARK, Layout
from auditlens.llm.page_tree import Pages

# Made-up pages; the articles' sentences are "Main ..." and all else is to go.
MAIN = "Main text of the story, long enough to be read as such. It has two sentences."
PAGES = [
    ("named parts", f'<body><nav><a href="/">Home</a></nav><article><h1>Main title</h1><p>{MAIN}</p></article><footer>&copy; us</footer>', f"Main title {MAIN}"),
    ("no end tags", f"<nav><ul><li><a href=x>One<li><a href=y>Two</ul></nav><article><p>{MAIN}<p>{MAIN}", f"{MAIN} {MAIN}"),
    ("references and spaces", "<article><p>Main &amp; more,\n\t so   many <b>w</b>ords &#233;&lt;p&gt; here.<p>Main end of it.</article>", "Main & more, so many words é<p> here. Main end of it."),
    ("script and style", f'<style>p{{}}</style><script>var t="</p>Not this";</script><article><p>{MAIN}</p><script>no()</script></article>', MAIN),
    ("advert and comments", f'<article><p>{MAIN}</p><div class="ad">Buy this now.</div><p>{MAIN}</p></article><section id="comments"><div><b>Me</b><p>I like it.</p></div></section>', f"{MAIN} {MAIN}"),
]


@pytest.fixture(scope="module")
def model(spark):
    return main_text.fit(spark)


def test_articles_are_found_whole(model):
    found = main_text.extracted([html for _, html, _ in PAGES], model)
    assert dict(zip([n for n, _, _ in PAGES], found, strict=True)) == {name: text for name, _, text in PAGES}


def test_unseen_layouts(model):
    right = 0
    for seed in range(10**6, 10**6 + 300):
        html, pages = Layout(seed).html(), Pages({})
        pages.add(html)
        want = " ".join(t for t in pages.text if MARK in t).replace(MARK, "")
        right += main_text.extracted([html.replace(MARK, "")], model)[0].split() == want.split()
    assert right / 300 > 0.88


def test_choice_is_the_most_probable_one_without_contradiction():
    pages = Pages({})
    pages.add("<div><p>a</p><div>b<p>c</p></div></div><div>d</div>")
    draw, n = np.random.default_rng(5), len(pages.parent)
    for _ in range(20):
        scores = draw.normal(size=n)
        keep = main_text.chosen(pages, scores)
        allowed = [c for c in np.ndindex(*[2] * n) if all(pages.parent[i] < 0 or c[pages.parent[i]] for i in range(n) if c[i])]
        assert tuple(keep) == max(allowed, key=lambda c: np.dot(c, scores))


def test_odd_pages(spark, model):
    cut = ["", "<", "<!--", "<!", "</", '<a href="x', "<script>x", "<p", "&#xZZ;&", "<div>" * 20_000, "a<b>" * 20_000, "<button>" * 20_000]
    rows = [(1, None, None, "x"), (2, "u", "", "x"), *((3, "u", c, "x") for c in cut), (4, "u", PAGES[0][1], "x"), (4, "u", PAGES[0][1], "x"), (None, "u", PAGES[0][1], "x")]
    out = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model).collect()
    assert len(out) == len(rows) and all(r.n_chars == len(r.text) for r in out)
    assert [r.text for r in out if r.page_id in (1, 2)] == ["", ""]
    assert [r.text for r in out if r.page_id in (4, None)] == [PAGES[0][2]] * 3
    assert main_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string"), model).collect() == []
