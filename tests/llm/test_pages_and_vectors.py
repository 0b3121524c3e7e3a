"""Page, URL, vector, token and sampling operators on small inputs. All inputs are made up for these tests."""

import numpy as np
import pytest

from marketflow.llm.importance import fit_models, largest, resample
from marketflow.llm.mixing import mix
from marketflow.llm.page_text import extract_page_text, main_text, parse
from marketflow.llm.token_files import document_lengths
from marketflow.llm.url_rules import judge_urls, mine_rules
from marketflow.llm.vector_neighbours import vector_neighbours


def page(body: str) -> str:
    return f"<html><head><title>t</title></head><body><nav>Menu</nav><div>Welcome to our site</div>{body}<footer>f</footer></body></html>"


def test_page_text(spark):
    rows = [
        (1, "http://a.org/1", page("<div><p>First &amp; only<p>two\n  <b>bold</b> words</div>")),
        (2, "http://a.org/2", page("<div><p>Another text</p></div><div class='comments'>me too</div>")),
        (3, "http://a.org/3", page("<div><p>A third</div><script>var a='<p>';</script>")),
        (4, "http://b.org/", page("<article><h1>Head</h1><p>Body<br>text</p><aside>ad</aside></article>")),
        (5, None, None), (6, "http://a.org/6", ""), (7, "x", "<p>broken <b>tags &am"),
    ]
    got = {r.page_id: r for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r.text for i, r in got.items()} == {
        1: "First & only\n\ntwo bold words", 2: "Another text", 3: "A third", 4: "Head\n\nBody text", 5: "", 6: "", 7: "broken tags &am",
    }
    assert all(r.n_chars == len(r.text) for r in got.values())


def texts_of(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"http://a.org/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    found = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("html, text", [
    ('<body class="post no-sidebar"><article><p>Story</article></body>', "Story"),
    ('<div class="content with-sidebar"><p>Story</p></div><div class="left-sidebar">x</div>', "Story"),
    ('<article class="post social-policy"><p>Story</article><article class="comment">x</article>', "Story"),
    ('<div class="modal-page"><main><p>Story</main></div>', "Story"),
    ('<p title="5" tall">Hello<p title="a > b">you', "Hello\n\nyou"),
    ("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>end", "deep\n\nend"),
    ('<p>cut<!-- off', "cut"),
    ('<p a="' * 20_000 + ">end", "end"),
])
def test_names_and_broken_markup_hide_no_text(html, text):
    assert main_text(parse(html), set()) == text


def test_long_pages_find_their_template(spark):
    pages = ["<div><b>Our site</b></div>" + "".join(f"<p>{page} {i}</p>" for i in range(10_000)) + "<div>All rights reserved</div>" for page in "abc"]
    for page, text in zip("abc", texts_of(spark, pages), strict=True):
        assert text == "\n\n".join(f"{page} {i}" for i in range(10_000))


def test_page_columns_give_way_to_new_ones(spark):
    rows = spark.createDataFrame([(1, "http://a.org", "<p>new", "old", "x")], "page_id long, url string, html string, text string, N_chars string")
    got = extract_page_text(rows)
    assert got.columns == ["page_id", "url", "text", "n_chars"] and got.first().text == "new"
    assert extract_page_text(rows.limit(0)).count() == 0


NUMBERS = "one two three four five six seven eight nine ten eleven twelve".split()


def test_notices_inside_articles_are_left_out_and_copied_text_is_kept(spark):
    own = [f"{a} boats sail past {b} harbours\n\n{b} gulls watch {a} crabs" for a, b in zip(NUMBERS, NUMBERS[::-1])]
    own += ["A story that several pages copy word for word\n\nand its second part"] * 8
    articles = ["<p>" + text.replace("\n\n", "</p><p>") + "</p>" for text in own]
    bodies = [f"<article>{a}<p>Tell your friends about this page</p></article><footer>{i}</footer>" for i, a in enumerate(articles)]
    assert texts_of(spark, bodies) == own


def test_each_layout_of_a_host_has_its_own_template(spark):
    story = [f"{a} boats sail past {b} harbours" for a, b in zip(NUMBERS, NUMBERS[::-1])]
    layouts = [
        "<div class='shop'><div>All our goods</div><p>{}</p></div>",
        "<section><p>{}</p><div>Ask the editors</div></section>",
        "<table><tr><td>Board index</td><td>{}</td></tr></table>",
    ]
    assert texts_of(spark, [layouts[i % 3].format(text) for i, text in enumerate(story)]) == story


def test_urls(spark):
    urls = ["http://Sub.Example.NET/en/x?q", "http://net/", "http://net", "https://example.com/de/#a", "http://bad.org/spam/1", None, "no scheme", "http://a.org/fr/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(i, f"http://{'bad' if i % 2 else 'good'}.org/{i}") for i in range(100, 200)], "page_id long, url string")
    labels = spark.createDataFrame([(i, bool(i % 2)) for i in range(100, 200)] + [(None, True), (3, None)], "page_id long, rejected boolean")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, mine_rules(pages, labels)).collect()}
    assert [got[i] for i in range(8)] == [
        ("sub.example.net", "/en/x", "example.net/en/", "allow"), ("net", "/", "net/", "block"), ("net", "", None, "allow"),
        ("example.com", "/de/", None, "allow"), ("bad.org", "/spam/1", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/fr/", "org/fr/", "allow"),
    ]


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr("marketflow.llm.vector_neighbours.BLOCK", 20)  # crowded buckets are cut
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((5, 32))
    vectors = [(centres[i % 5] + rng.standard_normal(32) * rng.choice([0, 0.1, 0.3])) * (1 + i % 3) for i in range(200)]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None] * 32), (905, [1.0])]
    got = {r.id: r for r in vector_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(200)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert all((got[i].n_links, got[i].component) == (0, i) for i, _ in odd)


def test_token_files(spark):
    rng = np.random.default_rng(4)
    lengths = [0, 5, 0, 300, *rng.integers(0, 40, 50), 7]
    tokens = np.concatenate([np.append(np.full(n, 9), 1) for n in lengths])[:-1].astype("<u2").tobytes()
    blocks = [("f", at, tokens[at : at + 64]) for at in range(0, len(tokens), 64)] + [("empty", 0, None)]
    got = document_lengths(spark.createDataFrame(blocks, "file string, position long, content binary"), separator=1).orderBy("start").collect()
    assert [r.n_tokens for r in got] == lengths and {r.file for r in got} == {"f"}


def labelled(spark):
    rng = np.random.default_rng(5)
    words = {"good": ["sun", "tree", "river"], "poor": ["xx", "yy", "zz"]}
    kinds = [("good", "poor")[i % 4 == 0] for i in range(400)]
    rows = [(i, " ".join(rng.choice([*words[k], "and", "the"], 30)), i) for i, k in enumerate(kinds)] + [(900, None, 1), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sampled int")
    return docs, spark.createDataFrame([(i, k) for i, k in enumerate(kinds[:200])] + [(None, "good"), (5, None)], "doc_id long, kind string"), kinds


def test_resampling_takes_good_held_out_texts(spark):
    docs, labels, kinds = labelled(spark)
    got = {r.doc_id: r.sampled_ for r in resample(docs, fit_models(docs, labels, "good")).collect()}
    taken = lambda kind: np.mean([got[i] for i in range(200, 400) if kinds[i] == kind])
    assert len(got) == 402 and taken("good") > 0.95 and taken("poor") < 0.05


def test_resampling_tells_texts_apart_by_word_order(spark):
    rng = np.random.default_rng(7)
    kinds = [("good", "poor")[i % 4 == 0] for i in range(400)]
    phrase = {"good": "red boat", "poor": "boat red"}
    rows = [(i, " ".join(f"{w} {phrase[k]}" for w in rng.choice(["and", "the", "one"], 10))) for i, k in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(kinds[:200])), "doc_id long, kind string")
    got = {r.doc_id: r.sampled for r in resample(docs, fit_models(docs, labels, "good")).collect()}
    taken = lambda kind: np.mean([got[i] for i in range(200, 400) if kinds[i] == kind])
    assert taken("good") > 0.95 and taken("poor") < 0.05


def test_largest(spark):
    values = spark.createDataFrame([(float(x),) for x in [5, 5, 1, -2, 8, 3]], "x double")
    assert [largest(values, k, bins=2) for k in (1, 2, 3, 4, 6)] == [8, 5, 5, 3, -2]
    assert largest(values.limit(0), 1) == float("inf")


def test_mixture_reaches_targets(spark):
    docs, labels, kinds = labelled(spark)
    rows = mix(docs, labels, {"good": 0.5, "poor": 0.5}).collect()
    assert len(rows) == 402 and all(r.rate >= 0 for r in rows)
    tokens = {k: sum(r.rate * r.n_tokens for r in rows if r.doc_id < 400 and kinds[r.doc_id] == k) for k in ("good", "poor")}
    assert abs(tokens["good"] / sum(tokens.values()) - 0.5) < 0.02


def test_mixture_raises_a_rare_domain_to_its_target(spark):
    rng = np.random.default_rng(6)
    words = {"common": ["sun", "tree", "river"], "other": ["xx", "yy", "zz"], "rare": ["oo", "uu", "ii"]}
    kinds = ["rare" if i % 250 == 0 else "other" if i % 6 == 0 else "common" for i in range(1500)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[k], 30))) for i, k in enumerate(kinds)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, kind string")
    rows = mix(docs, labels, {"common": 0.45, "other": 0.4, "rare": 0.15}).collect()
    rare = sum(r.rate * r.n_tokens for r in rows if kinds[r.doc_id] == "rare")
    assert abs(rare / sum(r.rate * r.n_tokens for r in rows) - 0.15) < 0.01


def test_mixture_tells_which_targets_it_misses(spark):
    docs = spark.createDataFrame([(i, "the same words") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(40)], "doc_id long, kind string")
    with pytest.warns(RuntimeWarning, match="a 0.5000 instead of 0.9000"):
        assert len(mix(docs, labels, {"a": 0.9, "b": 0.1}).collect()) == 40
