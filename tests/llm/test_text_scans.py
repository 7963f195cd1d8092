"""Decontamination, licence scan, URL verdicts and HTML extraction against plain Python."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tessera.llm import decontamination, html_text, license_scan, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(8)
    vocabulary = "a b c é d1 日本".split()
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 12, 30])))) for k in range(12)] + [(90, None), (91, " "), (None, "q r s")]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(20)]
    texts += [f"É {items[k][1].upper().replace(' ', ' - ')}! end" for k in range(12)] + [None, "", "q,R;s q", "x" * 200_000]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.find_passages(docs, bench, width=10).collect():
        own, hit, found = words(row.text), set(), set()
        for key, text in items:
            item = words(text)
            for i in range(max(1, len(item) - 9) if item else 0):
                window = item[i : i + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(key)} - {"None"}
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
        assert sum(len(words(row.text[s.start : s.end])) for s in row.spans) == len(hit)
    whole = sorted(map(str, decontamination.find_passages(docs, bench, width=10).collect()))
    assert sorted(map(str, decontamination.find_passages(docs, bench, width=10, most_windows=40).collect())) == whole
    assert decontamination.find_passages(docs.limit(0), bench).count() == 0
    assert decontamination.find_passages(docs, bench.limit(0)).where("n_hit > 0").isEmpty()


def test_licenses(spark):
    notice = license_scan.NOTICES[2][1]
    edited = notice.replace("free of charge", "entirely free of any charge").replace("modify, ", "")
    texts = ["The MIT  license; Apache-License, mit license", "submit license", None, "", f"Some code. {edited} and more.", "lesser General Public License", "Licensed under CC BY-NC 4.0."]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "y"), (None, texts[4], "z")], "doc_id long, text string, labels string")
    got = {str(r.doc_id): tuple(r)[1:] for r in license_scan.find_licenses(df).collect()}
    assert license_scan.find_licenses(df).count() == 9
    assert got["0"][:5] == (7, 3, 1, 5, "apache,mit")
    assert got["1"] == (2, 0, None, None, "", "", 0.0) and got["2"] == got["3"] == (0, 0, None, None, "", "", 0.0)
    assert got["4"][4:6] == ("", "mit") and 0.7 <= got["4"][6] < 1 and got["None"] == got["4"]
    assert got["5"][1:5] == (1, 1, 1, "gpl") and got["6"][5] == "cc-by-nc"
    assert license_scan.find_licenses(df.limit(0)).count() == 0


def test_licenses_that_differ_in_one_condition(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "this work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "Licensed under CC BY-SA 3.0": "cc-by-sa", "Licensed under CC BY 4.0, see SA": "cc-by",
        "This work is licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl",
        "Text. " + license_scan._GNU_NOTICE.format("General Public License"): "gpl",
        "Some author has waived all copyright and related or neighboring rights to this work.": "cc0",
    }
    df = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.find_licenses(df).collect()}
    assert [got[k] for k in range(len(notices))] == list(notices.values())


def test_url_verdicts(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]
    urls = {
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://www.casino-poker-bonus.test/win": ("www.casino-poker-bonus.test", "/win", None, "block"),
        "https://city-library.test/en/books": ("city-library.test", "/en/books", None, "allow"),
        "x://h?a/b": ("h", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "a://b://c/" + "d" * 50_000: ("b:", "//c/" + "d" * 50_000, None, "allow"),
    }
    model = url_filter.train(url_filter.labelled_urls(spark))
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, rules, model).collect()}
    assert got == urls


def test_url_classifier_on_hosts_it_has_not_seen(spark):
    labelled = url_filter.labelled_urls(spark)
    host = url_filter.with_host_and_path(labelled).withColumn("held_out", F.xxhash64("host") % 4 == 0)
    model = url_filter.train(host.where("not held_out").select("url", "label"))
    scored = url_filter.judge_urls(host.where("held_out").select("url", "label"), [], model)
    counts = {(r.label, r.verdict): r["count"] for r in scored.groupBy("label", "verdict").count().collect()}
    assert counts[1, "block"] >= 0.9 * (counts[1, "block"] + counts.get((1, "allow"), 0))
    assert counts[0, "allow"] >= 0.95 * (counts[0, "allow"] + counts.get((0, "block"), 0))


def test_main_text_of_pages(spark):
    weights = html_text.train(html_text.labelled_pages())
    held_out, right = html_text.labelled_pages(100, seed=77), 0
    for html, text in zip(held_out, html_text.main_texts(held_out, weights)):
        page = html_text.Page(html)
        wanted = [" ".join("".join(parts).split()) for node, parts in page.texts if page.main[node]]
        right += text == "\n\n".join(filter(None, wanted))
    assert right >= 85
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a><li><a href='/b'>B</a></ul></nav>"
        "<article><h1>A &amp; B</h1><p><b>One\n two<br>three<p>Caf&eacute; &lt;x&gt; " + "word " * 50 + "</p><div class='ad'>Buy <a href='/x'>now</a></div></article>"
        "<div class='comments'><p>First!</p></div><footer>&copy; me</footer>"
    )
    rows = [(1, page, "x"), (1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<" * 1000 + "&" * 1000, "x"), (None, "<div>" * 3000, "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in html_text.extract_text(df, weights).collect()]
    text = "A & B\n\nOne two three\n\nCafé <x> " + " ".join(["word"] * 50)
    assert got[:4] == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)] and len(got) == 6
    assert html_text.extract_text(df.limit(0), weights).count() == 0


def test_formulas_stay_in_their_sentence():
    page = html_text.Page("<p>So <math><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow></math> holds.</p>")
    assert ["".join(parts) for _, parts in page.texts] == ["So a=b2 holds."]
