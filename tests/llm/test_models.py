"""Learned operators: held-out accuracy on made-up data, and defined results for odd rows."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
from pyspark.sql import functions as F

from areastats.llm import boosting, html, quality, toxicity, urls

from ..conftest import data_root
from .conftest import make_text


def test_trees_learn_an_interaction_and_survive_one_class():
    pick = np.random.default_rng(1)
    x = pick.normal(size=(4000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    model = boosting.fit_trees(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert (boosting.fit_trees(x, np.ones(4000)).scores(x) > 0.9).all()
    assert boosting.fit_trees(np.empty((0, 4)), np.empty(0)).scores(x)[0] == 0.5


def test_quality_tells_prose_from_junk(spark, documents, nothing):
    junk = lambda i: "\n".join(" ".join(w + "###" for w in line.split()) for line in make_text(i).split("\n"))
    rows = [(make_text(i), 1) for i in range(100, 300)] + [(junk(i), 0) for i in range(300, 500)] + [(None, None), ("", 7)]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    unseen = spark.createDataFrame([(make_text(i), 1) for i in range(600, 650)] + [(junk(i), 0) for i in range(650, 700)], "text string, y int")
    assert all((r.score >= 0.5) == r.y for r in quality.score_quality(unseen, model).collect())
    scored = quality.score_quality(documents, model).collect()
    assert len(scored) == documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(nothing, model).count() == 0


def test_marginals_match_all_tag_sequences():
    pick = np.random.default_rng(2)
    emission, transitions = pick.normal(size=7), pick.normal(size=(2, 2))
    tagged, both, entered = toxicity.marginals(emission, np.array([3, 4]), transitions)
    for start, size in ((0, 3), (3, 4)):
        weight = {
            tags: np.exp(sum(e for e, t in zip(emission[start:], tags) if t) + sum(transitions[a, b] for a, b in zip(tags, tags[1:])))
            for tags in itertools.product((0, 1), repeat=size)
        }
        total = sum(weight.values())
        for i in range(size):
            assert np.isclose(tagged[start + i], sum(w for t, w in weight.items() if t[i]) / total)
            if i:
                assert np.isclose(both[start + i], sum(w for t, w in weight.items() if t[i] and t[i - 1]) / total)
                assert np.isclose(entered[start + i], sum(w for t, w in weight.items() if t[i] and not t[i - 1]) / total)


def test_toxic_spans(spark, documents, nothing):
    # Insults of a made-up language: two stems with changing endings.
    def insulted(i):
        pick, words = random.Random(i), make_text(i).split(" ")
        for _ in range(4):
            words.insert(pick.randrange(len(words)), pick.choice(["zorrun", "vizzek"]) + pick.choice(["a", "ok", "im", "ute"]))
        return " ".join(words)

    rows = [(make_text(i), 0) for i in range(100, 300)] + [(insulted(i), 1) for i in range(300, 400)] + [(None, 1), ("", None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    unseen = [(make_text(i), 0) for i in range(600, 650)] + [(insulted(i), 1) for i in range(650, 700)]
    found = toxicity.score_toxicity(spark.createDataFrame(unseen, "text string, y int"), model).collect()
    assert all((r.score >= 0.3) == r.y for r in found)
    for r in found:
        marked = " ".join(r.text[s.start: s.end] for s in r.spans).split()
        assert marked == [w for w in r.text.split() if w.startswith(("zorrun", "vizzek"))]
    scored = toxicity.score_toxicity(documents, model).collect()
    assert len(scored) == documents.count() and not any(r.spans for r in scored)
    assert toxicity.score_toxicity(nothing, model).count() == 0
    harmless = toxicity.fit_toxicity(spark.createDataFrame([("a b c", 0)], "text string, toxic int"))
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(documents, harmless).collect())


def test_url_rules_and_looks(spark):
    rules = [urls.Rule("com", "/", "allow"), urls.Rule("shop.com", "/en/", "block"), urls.Rule("www.shop.com", "/en/", "allow")]
    good = [f"https://{make_text(i, 1)[:-1]}.org/en/{i}" for i in range(300)]
    bad = [f"http://{make_text(i, 1)[:-1]}-casino.org/p?a={i}&b=1" for i in range(300)]
    frame = lambda values: spark.createDataFrame([(v, "x") for v in values], "url string, rule string")
    examples = frame(good[:200] + bad[:200] + [None])
    model = urls.fit_url_model(examples.withColumn("unwanted", urls.label_by_words(examples.url)))
    asked = {
        "HTTP://WWW.Shop.COM/en/1": ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        "http://a.shop.com/en/?q": ("a.shop.com", "/en/", "shop.com/en/", "block"),
        "http://workshop.com/en/#x": ("workshop.com", "/en/", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, "allow"), "http://shop.com?a://b/en/": ("shop.com", "", None, "allow"),
    }
    found = {r.url: r for r in urls.judge_urls(frame([*asked, *good[200:], *bad[200:], None, "", "no scheme"]), rules, model).collect()}
    for url, (host, path, rule, verdict) in asked.items():
        assert (found[url].host, found[url].path, found[url].rule) == (host, path, rule)
        assert rule is None or found[url].verdict == verdict
    assert all(found[u].verdict == "allow" for u in good[200:]) and all(found[u].verdict == "block" for u in bad[200:])
    assert all((found[u].host, found[u].path, found[u].rule) == ("", "", None) for u in (None, "", "no scheme"))


def test_every_kind_of_unwanted_host_is_labelled(spark):
    unwanted = ["m.casino-win", "free-bets", "m.ads-track", "www.spam-farm", "www.cheap-pills", "blog.adult-x"]
    rows = [(f"https://{host}.example{i}.org/en/", 1) for i, host in enumerate(unwanted)]
    rows += [("https://blog.better-alphabets.org/bets", 0), ("https://www.example.com/casino", 0)]
    frame = spark.createDataFrame(rows, "url string, y int")
    assert all(r.y == r.label for r in frame.withColumn("label", urls.label_by_words(frame.url)).collect())


def test_main_text_of_unseen_pages(spark):
    model = html.fit_extractor()
    pages = {
        None: "", "": "", "only text &lt;here": "only text <here",
        "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><article><h1>Title</h1><p>One&nbsp;t<b>w</b>o.<p>Three<br>four &amp; five."
        "<div class='ad'>Buy now</div><p>Last words.</article><footer>&copy; us</footer>": "Title One two. Three four & five. Last words.",
        "<body><div class=cookie-notice>We use cookies.</div><div class=sidebar><p>About me.</p></div><div class='post-content'><p>The story is told here, at length."
        "</p><script>var a='</p>';</script></div><div id=comments><p>Great story, I liked it.</p></div>": "The story is told here, at length.",
    }
    found = html.extract_main_text(spark.createDataFrame([(p, "x") for p in pages], "html string, text string"), model)
    assert {r.html: r.text for r in found.collect()} == pages


def test_only_raw_text_without_an_end_tag_hides_the_rest_of_a_page():
    def text(page):
        root = html.read_page(page)
        return html._text(root, {id(element) for element in html._elements(root)})

    for tag in ("<svg class='x'/>", "<math/>", "<button>", "<select name=a>", "<object data='a'>", "<BUTTON type=submit>"):
        assert text(f"<p>One.</p>{tag}<p>Two.</p>") == "One. Two."
    assert text("<p>One.</p><svg/><p>Two.</p><svg><text>no</text></svg><p>Three.</p>") == "One. Two. Three."
    assert text("<button><p>One.</p><button>no</button><p>Two.</p>") == "One. Two."
    assert text("<p>One.</p><svg><svg>no</svg>no</svg><script>'<svg>'</script><p>Two.</p>") == "One. Two."
    for tag in ("script", "style", "title", "textarea", "iframe"):
        assert text(f"<p>One.</p><{tag}><p>no</p>") == "One."


def test_long_chains_give_the_same_marginals(monkeypatch):
    pick = np.random.default_rng(3)
    emission, transitions, lengths = pick.normal(size=900) * 3, pick.normal(size=(2, 2)), np.array([1, 500, 2, 397])
    one_by_one = toxicity.marginals(emission, lengths, transitions)
    monkeypatch.setattr(toxicity, "LONG_CHAIN", 1)
    assert all(np.allclose(a, b, atol=1e-12) for a, b in zip(one_by_one, toxicity.marginals(emission, lengths, transitions)))


def test_texts_without_line_breaks_train_the_field(spark):
    long = lambda i: " ".join(make_text(1000 * i + k).replace("\n", " ") for k in range(8))
    rows = [(long(i), 0) for i in range(1, 40)] + [(long(i) + " zorruna zorrunok " * 3 + long(i + 1), 1) for i in range(50, 70)]
    assert min(len(text) for text, _ in rows) > toxicity.LONG_LINE
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    totals, spans = toxicity.tag_texts([long(90) + " zorruna", long(91)], model)
    assert len(spans[0]) == 1 and not spans[1]


def test_broken_pages_are_read_in_linear_time():
    pages = {
        "unclosed": lambda n: "i <n and " * n, "stray": lambda n: "<div>" * (n // 9) + "</ul>x" * n, "nested": lambda n: "<td><p><td>" + "<pre>" * n,
        "quotes": lambda n: '<b ">" ' * n, "skipped": lambda n: "<svg " * n + ">", "open quote": lambda n: "<b " * n + '">"',
    }

    def seconds(page):
        start = time.process_time()
        html.read_page(page)
        return time.process_time() - start

    for name, page in pages.items():
        # Four times the page would take sixteen times as long if each tag looked through the rest.
        assert seconds(page(40_000)) < 8 * seconds(page(10_000)) + 0.5, name
    assert "".join(html.read_page("1 < 2 <n and").content) == "1 < 2 <n and"


def test_url_trees_judge_unseen_hosts_of_given_pages(spark):
    # Smaller tables name too few kinds of unwanted hosts to learn from half of them.
    pages = spark.read.parquet(str(data_root() / "sf0.1" / "pages.parquet")).select("url")
    host, _ = urls.url_parts(pages.url)
    labelled = pages.withColumns({"host": host, "label": urls.label_by_words(pages.url)}).where("host != ''").distinct()
    judged = []
    for fold in (0, 1):
        unseen = F.crc32("host") % 2 == fold
        judged += urls.judge_urls(labelled.where(unseen), [], urls.fit_url_model(labelled.where(~unseen), label="label")).collect()
    assert np.mean([r.verdict == "allow" for r in judged if not r.label]) > 0.99
    assert np.mean([r.verdict == "block" for r in judged if r.label]) > 0.8
