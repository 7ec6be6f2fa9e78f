"""URL rules and the spread of trust over links between hosts."""

from __future__ import annotations

import pytest

from kiln.llm import url_filter


def test_longest_fitting_rule_wins(spark):
    urls = {
        "https://a.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/#//": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.com/de?/de/": ("x.com", "/de", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "mailto:someone": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id BIGINT, url STRING, html STRING, host STRING")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def brute_force_scores(links, seeds):
    """The fixed point of the spread, by plain iteration: links are (from, to) with repeats."""
    scores = dict(seeds)
    for _ in range(200):
        new = {h: (1 - url_filter.DAMPING) * seeds.get(h, 0.0) for h in {*seeds, *(x for link in links for x in link)}}
        for a, b in links:
            new[b] += url_filter.DAMPING * scores.get(a, 0.0) / sum(x == a for x, _ in links)
        scores = new
    return scores


def test_trust_follows_links_and_distrust_goes_back(spark):
    links = [("a.com", "b.net"), ("b.net", "c.net"), ("spam.net", "bad.com"), ("spam.net", "bad.com"), ("spam.net", "c.net"), ("c.net", "a.com")]
    pages = [("a.com", "/fr/"), ("b.net", "/"), ("c.net", "/"), ("spam.net", "/"), ("bad.com", "/de/")]
    html = {h: "<p>" + "".join(f"<a class=x href='//{b.upper()}/x'>x</a><a href=/in>in</a>" for a, b in links if a == h) for h, _ in pages}
    rows = [(i, f"http://{h}{p}", html[h]) for i, (h, p) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    scores = {r.host: r for r in url_filter.host_trust(url_filter.with_rule(table, url_filter.RULES)).collect()}
    trust = brute_force_scores(links, {"a.com": 1.0})
    distrust = brute_force_scores([(b, a) for a, b in links], {"bad.com": 1.0})
    for host, row in scores.items():
        assert row.trust == pytest.approx(trust[host], abs=1e-3)
        assert row.distrust == pytest.approx(distrust[host], abs=1e-3)
    verdicts = {r.host: r.verdict for r in url_filter.judge_urls(table).collect()}
    assert verdicts == {"a.com": "allow", "b.net": "allow", "c.net": "allow", "spam.net": "block", "bad.com": "block"}
