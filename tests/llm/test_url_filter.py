"""Hosts, paths and rules against plain expectations; the model on rules it has not seen."""

from __future__ import annotations

from inboxlens.llm.url_filter import filter_urls


def test_rules(spark):
    want = {
        "http://a.COM/x?q=1": ("a.com", "/x", "com/", "allow"),
        "https://www.example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.Example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://x.net/fr/://y": ("x.net", "/fr/://y", "net/fr/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://com?x": ("com", "", None, None),
        "no address": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(want)], "page_id long, url string, host string")
    out = {list(want)[r.page_id]: r for r in filter_urls(pages).collect()}
    assert len(out) == len(want)
    for url, (host, path, rule, verdict) in want.items():
        r = out[url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_model_judges_unknown_urls_by_their_spelling(spark):
    # Made-up URLs: short plain ones are wanted, long ones full of digits and parameters are not.
    good = [f"http://site.{'com' if i % 4 else 'org'}/news/a{i % 7}.html" for i in range(200)]
    bad = [f"http://a{i}b.{'net' if i % 4 else 'org'}/{i * 7919}/{i * 104729}?id={i}&s={i * 31}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id long, url string")
    out = filter_urls(pages, {"com/": "allow", "net/": "block"}).filter("rule IS NULL").collect()
    right = sum((r.verdict == "block") == (r.page_id >= 200) for r in out)
    assert right / len(out) > 0.9


def test_without_rules_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (1, "http://a.b/c")], "page_id long, url string")
    assert [r.verdict for r in filter_urls(pages, {}).collect()] == ["allow", "allow"]
    assert filter_urls(pages.limit(0)).count() == 0
