"""Classifiers and extraction: held-out accuracy, and odd texts."""

import random
import time

import pytest
from pyspark.sql import functions as F

from cooccur.llm import html_text, language, quality, toxicity, url_filter
from cooccur.llm.common import store

ODD_TEXTS = [(None, None), (1, ""), (2, "   \n\t"), (3, "12 34 !!"), (3, "12 34 !!"), (4, "word " * 20_000), (5, "é́" * 5000)]


def invented_text(draw, syllables, words):
    """Made-up words for the tests."""
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words))


def odd_documents(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id bigint, text string")
    return docs.withColumns({"score": F.lit("mine"), "n_words": F.lit("mine"), "label": F.lit("mine")})


def test_toxicity_finds_insults_in_texts_it_has_not_seen():
    draw = random.Random(3)
    insults = ["idiot", "moron", "scum"]  # the words the made-up toxic texts hold
    texts, labels = [], []
    for n in range(240):
        words = invented_text(draw, ["ba", "do", "ki", "lu", "ne", "ra"], draw.randint(30, 200)).split()
        if n % 3 == 0:
            for _ in range(4):
                words[draw.randrange(len(words))] = draw.choice(insults)
        texts.append(" ".join(words))
        labels.append(int(n % 3 == 0))
    network = toxicity.train(texts[:180], labels[:180], steps=120)
    scores = toxicity.score_words(network, map(toxicity.words_of, texts[180:]), 60)
    right = sum((s >= 0.5) == bool(label) for s, label in zip(scores, labels[180:]))
    assert right >= 54
    # The vectors are learned: without the numbers they start from, they still tell toxic texts.
    network.w["words"][:, 0] = network.w["trigrams"][:, 1] = 0
    scores = toxicity.score_words(network, map(toxicity.words_of, texts[180:]), 60)
    toxic = [s for s, label in zip(scores, labels[180:]) if label]
    clean = [s for s, label in zip(scores, labels[180:]) if not label]
    assert sum(t > c for t in toxic for c in clean) >= 0.9 * len(toxic) * len(clean)


def test_toxicity_of_long_texts_with_one_toxic_passage(spark):
    draw = random.Random(6)
    insults = ["idiot", "moron", "scum"]  # the words the made-up toxic texts hold
    rows = []
    for n in range(200):
        words = invented_text(draw, ["ba", "do", "ki", "lu", "ne", "ra"], 5000 if n % 4 < 2 else 100).split()
        if n % 2:
            start = draw.randrange(len(words) - 20)
            words[start : start + 20 : 4] = draw.choices(insults, k=5)
        rows.append((n, " ".join(words), n % 2))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    network = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.col("doc_id") < 140)
    long = [r for r in rows if r[0] >= 140 and r[0] % 4 < 2]
    scores = toxicity.score_words(network, [toxicity.words_of(text) for _, text, _ in long], len(long))
    assert sum((s >= 0.5) == bool(toxic) for s, (_, _, toxic) in zip(scores, long)) >= 0.9 * len(long)


def test_toxicity_gradients_match_differences():
    import numpy as np

    words = toxicity.Words(["ab", "cde", "f"], {"ab": 1, "cde": 2})
    network = toxicity.Network({}, np.array([0, 1, 0.5], dtype=np.float32), np.ones(toxicity.TRIGRAM_SLOTS, dtype=np.float32))
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    ids, here = np.array([[0, 1], [2, 0], [1, 0]]), np.array([[1, 1], [1, 1], [1, 0]], dtype=float)[:, :, None]
    keep, trace = np.ones((3, 1)), {}
    vectors = network.vectors(words, keep)
    network.logits(vectors, ids, here, trace)
    grad = network.gradients(words, keep, vectors, ids, here, trace, np.array([1.0, -0.5]))
    loss = lambda: float(network.logits(network.vectors(words, keep), ids, here) @ np.array([1.0, -0.5]))
    for name in ("forward_state", "backward_in", "attend", "attention", "out", "words"):
        place = tuple(np.argwhere(np.abs(grad[name]) == np.abs(grad[name]).max())[0])
        network.w[name][place] += 1e-3
        up = loss()
        network.w[name][place] -= 2e-3
        slope = (up - loss()) / 2e-3
        network.w[name][place] += 1e-3
        assert grad[name][place] == pytest.approx(slope, rel=0.02, abs=1e-4), name


def test_toxicity_of_odd_texts(spark):
    scored = odd_documents(spark).select("doc_id", toxicity.toxicity_column(F.col("text"), None).alias("s")).collect()
    assert [r["s"] for r in scored] == [0.0] * len(ODD_TEXTS)
    assert toxicity.train(["a b"], [1]) is None
    assert toxicity.windows_of(0) == [0] and toxicity.windows_of(64) == [0] and toxicity.windows_of(97) == [0, 32, 64]


def test_language_of_unseen_and_mixed_texts(spark):
    draw = random.Random(1)
    speech = {"aa": ["ba", "do", "ki"], "bb": ["sche", "tz", "ung"], "cc": ["eau", "oi", "re"]}
    rows = [(lang, invented_text(draw, s, 80)) for lang, s in speech.items() for _ in range(10)] + [(None, "x")]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    mixed = invented_text(draw, speech["aa"], 70) + " " + invented_text(draw, speech["bb"], 30)
    texts = [(lang, invented_text(draw, s, 20)) for lang, s in speech.items()] + [("mixed", mixed)]
    docs = spark.createDataFrame(texts, "truth string, text string")
    found = {r["truth"]: r["g"] for r in docs.select("truth", language.language_column(F.col("text"), *model).alias("g")).collect()}
    assert all(found[lang]["lang"] == lang and found[lang]["shares"] == {lang: 1.0} for lang in speech)
    assert set(found["mixed"]["shares"]) == {"aa", "bb"} and found["mixed"]["score"] == pytest.approx(0.6, abs=0.15)
    odd = odd_documents(spark).select(language.language_column(F.col("text"), *model).alias("g")).collect()
    assert [r["g"]["lang"] == "und" for r in odd] == [True, True, True, True, True, False, False]
    signs = spark.createDataFrame([(t,) for t in ("½", "² ①", "12_3", "ª")], "text string")
    found = [r["g"]["lang"] for r in signs.select(language.language_column(F.col("text"), *model).alias("g")).collect()]
    assert found[:3] == ["und"] * 3 and found[3] != "und"
    nothing = language.learn_languages(docs.limit(0).withColumn("lang", F.lit("aa")))
    assert docs.select(language.language_column(F.col("text"), *nothing).alias("g")).first()["g"]["lang"] == "und"


def test_quality_rules_separate_junk(spark):
    draw = random.Random(2)
    good = [(1, invented_text(draw, ["ba", "do", "ki", "lu", "ne"], draw.randint(20, 90))) for _ in range(60)]
    junk = [(0, invented_text(draw, ["ba", "do", "ki"], 40).replace(" ", " $$$ ")) for _ in range(30)]
    junk += [(0, "Buy " * draw.randint(20, 90)) for _ in range(30)]
    rows = spark.createDataFrame(good + junk, "label int, text string").withColumn("part", F.xxhash64("text") % 4 == 0)
    intercept, rules = quality.fit_rules(rows.where("not part").select("text", "label"))
    assert 0 < len(rules) < 60
    scored = quality.score_quality(rows.where("part"), intercept, rules).collect()
    assert sum((r["quality"] >= 0.5) == (r["label"] == 1) for r in scored) >= 0.9 * len(scored)
    odd = quality.score_quality(odd_documents(spark), intercept, rules)
    assert odd.columns == ["doc_id", "text", "score", "n_words", "label", "quality"]
    assert all(0 <= r["quality"] <= 1 and r["n_words"] == "mine" for r in odd.collect())


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to improve this page for all of our dear readers. Agreed?</p></div>
<div><h2>Title &amp; more</h2><p>A first paragraph with many words,<br>on two lines, that
says   something about the <b>matter</b> at hand in some detail.<p>Short.<div class="ad">Buy this thing now, it is
the best of all things that you can buy today.</div><p>A last paragraph, again with a good number of words in it, to end.</div>
<section id="comments"><p>I liked this text very much and will read it again with my friends.</p></section>
<form>Name <input></form><footer>&copy; us</footer>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    expected = (
        "Title & more\nA first paragraph with many words, on two lines, that says something about the matter at hand in "
        "some detail.\nShort.\nA last paragraph, again with a good number of words in it, to end."
    )
    pages = [(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<div>" * 3000 + "x"), (6, "<!-- never closed")]
    rows = spark.createDataFrame(pages, "page_id bigint, html string")
    found = {r["page_id"]: r["t"] for r in rows.select("page_id", html_text.main_text_column(F.col("html")).alias("t")).collect()}
    assert found.pop(1) == expected
    assert found[2] == found[3] == found[6] == ""


def test_main_text_of_pages_without_the_end_of_the_head():
    whole = html_text.main_text(PAGE)
    assert whole and html_text.main_text(PAGE.replace("</head>", "")) == whole
    assert html_text.main_text(PAGE.replace("</head><body>", "")) == whole
    sentence = "A paragraph with a good number of words in it, which says something about the matter at hand."
    assert html_text.main_text(f"<head><title>T</title><meta charset=utf-8>{sentence}") == sentence
    assert html_text.main_text(f"<head><noscript><p>{sentence}</p></noscript><style>p {{}}</style></head>") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    from itertools import product

    draw = random.Random(5)
    for _ in range(60):
        n = draw.randint(1, 8)
        costs = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 1.5)) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def price(labels):
            own = sum(max(0, c) if not x else max(0, -c) for c, x in zip(costs, labels))
            return own + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert price(html_text.minimum_cut(costs, edges)) == pytest.approx(min(map(price, product([True, False], repeat=n))))


def test_url_rules_and_trees(spark):
    rules = [("good.org", "/", "allow"), ("good.org", "/spam/", "block"), ("bad.com", "/", "block")]
    urls = [f"http://a{n}.good.org/page/{n}" for n in range(40)] + [f"https://x.bad.com/p?id={n}&q=1&r=2" for n in range(40)]
    urls += ["HTTP://GOOD.org/spam/1#x", "no url", None, "http://good.org", "http://notgood.org/1", "http://new.com/p?id=7&q=1&r=2"]
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, suffix string")
    found = {r["url"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert found["HTTP://GOOD.org/spam/1#x"]["rule"] == "good.org/spam/"
    assert found["http://a1.good.org/page/1"]["verdict"] == "allow"
    assert found[None]["host"] == found["no url"]["path"] == ""
    assert found["http://notgood.org/1"]["rule"] is None and found["http://good.org"]["rule"] is None
    assert found["http://new.com/p?id=7&q=1&r=2"]["verdict"] == "block"
    assert {r["suffix"] for r in found.values()} == {"mine"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_suffixes_are_counted_over_all_labelled_urls(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(url_filter, "URLS_PER_VERDICT", 20)
    monkeypatch.setattr(url_filter, "store", lambda df, name: stored.setdefault(name, store(df, name)))
    urls = [f"http://a.{'good.org' if n % 2 else 'bad.com'}/{n}" for n in range(200)] + ["http://rare.xyz/1"]
    rules = [("good.org", "/", "allow"), ("bad.com", "/", "block"), ("rare.xyz", "/", "block")]
    url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    assert {r["suffix"]: r["n"] for r in stored["url-suffixes"].collect()} == {"org": 100, "com": 100, "xyz": 1}


def test_one_url_on_most_pages_changes_no_other_verdict(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "URLS_PER_VERDICT", 20)
    rules = [("good.org", "/", "allow"), ("bad.com", "/", "block")]
    urls = [f"http://a.good.org/page/{n}" for n in range(60)] + [f"https://x.bad.com/p?id={n}&q=1&r=2" for n in range(60)]
    urls += [f"http://new.{'com/p?id=7&q=1&r=' if n % 2 else 'org/page/'}{n}" for n in range(20)]

    def verdicts(urls):
        return {r["url"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}

    found = verdicts(urls)
    assert {found[u] for u in urls[120:]} == {"allow", "block"}
    assert verdicts(urls + urls[:1] * 400) == found == verdicts(urls + urls[60:61] * 400)


SENTENCE = "A paragraph with a good number of words in it, which says something about the matter at hand."


def test_main_text_keeps_parts_named_after_their_headings():
    article = (
        f'<article><h1>T</h1><h2 id="related-work">Related work</h2><p>{SENTENCE}</p><section id="search-methods"><h2>Search</h2><p>{SENTENCE}</p>'
        f'</section><p><a href="/x">The whole text in another place</a></p><div class="ad"><p>{SENTENCE}</p></div><p>{SENTENCE}</p>'
        f'<section id="comments"><p>{SENTENCE}</p></section><div id="share-buttons">Share this page with all</div></article>'
    )
    expected = ["T", "Related work", SENTENCE, "Search", SENTENCE, "The whole text in another place", SENTENCE]
    assert html_text.main_text(f"<body><nav><a>Menu</a></nav>{article}<footer>Us</footer>").split("\n") == expected


@pytest.mark.parametrize("page", ["<b>{n}x", "<p>a<div><b>{n}" + "<h1>x" * 300, "<b>{n}" + "<hr>text</i>" * 300, "<div>{n}x"])
def test_time_for_unclosed_tags_grows_in_proportion(page):
    """Many open elements are searched only where something ends them."""
    before, _, after = page.partition("{n}")
    tag = before[before.rindex("<") :]
    start = time.process_time()
    html_text.main_text(before + tag * 50_000 + after)
    assert time.process_time() - start < 5


def test_long_pages_and_repeated_rows_keep_their_whole_text(spark):
    page = f"<article>{''.join(f'<p>{SENTENCE} {n}</p>' for n in range(3000))}</article>"
    rows = spark.createDataFrame([(1, page), (1, page), (2, None)], "page_id bigint, html string")
    found = [r["t"] for r in rows.select(html_text.main_text_column(F.col("html")).alias("t")).collect()]
    assert sorted(found) == ["", *["\n".join(f"{SENTENCE} {n}" for n in range(3000))] * 2]
