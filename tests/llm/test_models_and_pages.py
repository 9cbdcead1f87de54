"""Toxicity, language, page text and nearest neighbours."""

import itertools
import math
import random

import numpy as np

from equilens.llm.batches import hash_bound
from equilens.llm.language import best_path, predict
from equilens.llm.language import train as train_language
from equilens.llm.main_text import extract, main_text
from equilens.llm.neighbours import nearest
from equilens.llm.toxicity import ToxicityModel, findings, score
from equilens.llm.toxicity import train as train_toxicity


def test_folding_and_exceptions():
    model = ToxicityModel({" idiot ": 3.0, " trash ": 2.0, " mor": 1.0}).automaton()
    total = lambda text: round(math.expm1(findings(model, text)[0]), 6)
    # Look-alike letters and digits, made up for the test.
    assert total("An 1d10t, аn IDIOT!") == 6 and total("idiotic") == 0 and total("morons") == 1
    assert total("take out the trash") == 0 and total("trash talk") == 2
    assert findings(model, "idiot " + "fine " * 50)[1] < findings(model, "idiot fine")[1]


def test_toxicity_learns_a_planted_word(spark, nothing):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("abcdefghij") * 3 for _ in range(20)) + (" grobble" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = train_toxicity(spark.createDataFrame([*rows, (999, None, 1), (998, "x", None)], "doc_id long, text string, toxic int"))
    got = {r.doc_id: r.score for r in score(spark.createDataFrame([(1, "so gr0bble you"), (2, "so nice"), (3, None), (4, "")], "doc_id long, text string"), model).collect()}
    assert got[1] > 0.5 > max(got[2], got[3], got[4])
    empty = train_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert empty.weights == {} and score(nothing, empty).count() == 0


def test_language_spans(spark, nothing):
    # Two made-up languages in one script and one in another.
    rng = random.Random(1)
    speak = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two, three = ["ka", "lo", "mi"], ["sch", "ung", "er"], ["да", "не", "по"]
    rows = [(3 * i + k, speak(p, 40), name) for i in range(20) for k, (p, name) in enumerate([(one, "aa"), (two, "bb"), (three, "cc")])]
    model = train_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text = speak(one, 30) + ". " + speak(two, 12)
    found = {r.doc_id: r for r in predict(spark.createDataFrame([(1, text), (2, None), (3, "12 !?"), (4, speak(three, 3))], "doc_id long, text string"), model).collect()}
    assert [s.lang for s in found[1].spans] == ["aa", "bb"] and found[1].lang_pred == "aa" and 0.5 < found[1].score < 1
    assert text[found[1].spans[0].end] == "." and found[1].spans[1].end == len(text)
    assert [found[i].lang_pred for i in (2, 3, 4)] == ["und", "und", "cc"]
    assert predict(nothing, train_language(nothing.selectExpr("*", "text as lang"))).count() == 0


def test_best_path_is_as_good_as_any():
    rng = np.random.default_rng(1)
    for _ in range(500):
        n, labels, switch = int(rng.integers(1, 8)), int(rng.integers(1, 4)), float(rng.choice([0.5, 2, 4]))
        scores = rng.normal(0, 3, (n, labels)).round(1)
        value = lambda path: scores[range(n), list(path)].sum() - switch * sum(a != b for a, b in itertools.pairwise(path))
        assert math.isclose(value(best_path(scores, switch).tolist()), max(map(value, itertools.product(range(labels), repeat=n))), abs_tol=1e-9)


def test_markup():
    page = "<header>x</header><main><h1>A&nbsp;b</h1><p>one<br>two<p>th<b>re</b>e<ul><li>i<li>j</ul><div class='comments'>no</div></main><footer>f"
    assert extract(page, set()) == "A b\none two\nthree\ni\nj"
    assert extract(None, set()) == extract("<nav>x</nav>", set()) == "" and extract("plain &amp; open <b", set()) == "plain & open"


def test_names_tell_nothing_against_an_article():
    article = "<article class='post social category-social tag-search'><p>Text</p><div class='share-buttons'>Share</div></article>"
    assert extract(article, set()) == extract(f"<div class='layout no-sidebar'>{article}</div>", set()) == "Text"
    assert extract(f"<div id=search><main class=alert>{article}</main></div><div class=widget>w</div>", set()) == "Text"
    assert extract("<div class='no-sidebar post-alert'>Text</div><div class='x sidebar'>s</div><div id=site_footer>f</div>", set()) == "Text"
    # Comments and teasers that are articles themselves, made up for the test.
    assert extract(article + "<div id=comments><article>Nice</article></div><div class=related-posts><article>More</article></div>", set()) == "Text"
    assert extract(f"<div class=comments>{article}</div>", set()) == "Text"


def test_site_template_goes_where_pages_have_no_article(spark):
    page = lambda i: f"<body><div><i>All about our site</i></div><div><p>Text number {i}</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(8)] + [(9, None, page(9)), (10, "http://b.example/", None)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == [f"Text number {i}" for i in range(8)]
    assert got[9] == "All about our site\nText number 9" and got[10] == ""


def test_passages_that_a_large_site_repeats_stay(spark):
    page = lambda i: f"<body><div>All about our site</div><div><p>Text number {i}</p>{'<p>Well said</p>' if i % 5 == 0 else ''}</div></body>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(40)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text number {i}" + ("\nWell said" if i % 5 == 0 else "") for i in range(40)}


def test_neighbours_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(12)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(30)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    usable = {r.vec_id: r.embedding for r in vectors.where("vec_id < 900").collect()}
    got = {(r.query_id, r.rank): r.vec_id for r in nearest(vectors, vectors.where("vec_id % 50 = 0"), 10).collect()}
    want = {}
    for q in (i for i in usable if i % 50 == 0):
        near = sorted((math.dist(usable[q], v), i) for i, v in usable.items() if i != q)[:10]
        want |= {(q, k + 1): i for k, (_, i) in enumerate(near)}
    assert got.keys() == want.keys() and sum(got[k] == want[k] for k in want) >= 0.97 * len(want)
    assert nearest(vectors.where("false"), vectors, 10).count() == 0


def test_layout_forms_and_teasers():
    article = "<article><p>Text</p><form>Your name</form></article>"
    assert extract(f"<form id=page><nav>n</nav>{article}</form><form>Search</form>", set()) == "Text"
    assert extract("<form><div><p>A long enough text</p></div><aside>a</aside></form>", set()) == "A long enough text"
    assert extract("<form>Your name</form><p>A long enough text</p>", set()) == "A long enough text"
    assert extract(f"<form hidden>{article}</form><p>Other</p>", set()) == "Other"
    teasers = "<article><h2>More</h2></article><article><h2>Again</h2></article>"
    assert extract(f"<div><h1>Title</h1><p>The text of <i>this</i> page</p></div>{teasers}", set()) == "Title\nThe text of this page"
    assert extract(f"<p>Two</p>{teasers}", set()) == "More\nAgain"


def test_boxes_that_every_article_of_a_site_holds_go(spark):
    page = lambda i: f"<article><p>Text number {i}</p><p>Well said</p><div>About <b>our</b> site</div><div>Box {i}</div></article>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(12)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text number {i}\nWell said\nBox {i}" for i in range(12)}


def test_samples_of_any_size():
    for n in (20_001, 10**6, 5 * 10**10, 10**15):
        below = hash_bound(20_000, n) + 2**63
        assert 0 < below < 2**64 and abs(below * n / 2**64 - 20_000) < 1
