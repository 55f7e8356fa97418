"""Address rules: the trie finds what comparing every rule with every address finds."""

import itertools

import pytest

from aeflow.llm import url_rules
from aeflow.llm.url_rules import Rule

# Rules made up for the test: nested hosts and paths, equal texts, equal lengths, starts of segments.
RULES = [
    *url_rules.PAGE_RULES,
    Rule("net", "", "allow"),
    Rule("a.example.net", "/en/x", "block"),
    Rule("a.example.net", "/en/x", "allow"),
    Rule("a.net", "/", "allow"),
    Rule("net", "/x/", "block"),
    Rule("com", "/de/deep/er/", "allow"),
    Rule("", "/", "block"),
]
URLS = [None, "", "no address", "mailto:a@example.net", "://", "http://", "x://y://example.net/en/"] + [
    f"{scheme}://{host}{path}{rest}"
    for scheme, host, path, rest in itertools.product(
        ["http", ""],
        ["example.net", "A.Example.NET", "badexample.net", "a.net", "b.a.net", "net", "x.org", "example.com", "a.com.", "a..net", "net:80"],
        ["", "/", "/en", "/en/", "/en/xyz/1", "/en//x", "/x/", "/de/deep/er/1", "/de/deep/er", "/fr/1", "/" + "long/" * 2000],
        ["", "?to=http://example.net/en/", "#/en/"],
    )
]


def expected(url, rules, default):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if not fits:
        return host, path, None, default
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "block"))
    return host, path, best.host + best.path, best.verdict


@pytest.mark.parametrize("trie_rules", [2, 1000])
def test_trie_equals_comparing_every_rule(spark, monkeypatch, trie_rules):
    monkeypatch.setattr(url_rules, "TRIE_RULES", trie_rules)
    urls = URLS[:7] + URLS[7::7] if trie_rules == 2 else URLS + URLS[:20]
    # An extra column with the name of a result column.
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, RULES, "block").collect()}
    assert got == {i: expected(u, RULES, "block") for i, u in enumerate(urls)}


def test_page_rules(spark):
    urls = ["http://m.example.net/en/1", "http://example.net/de/1", "http://b.example.com/de/1", "http://x.org/fr/", "http://x.org/en/", None]
    pages = spark.createDataFrame([(7, u) for u in urls], "page_id long, url string")
    got = [(r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, url_rules.PAGE_RULES).collect()]
    assert got == [("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"), (None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), url_rules.PAGE_RULES).collect() == []
    assert {r["verdict"] for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}
