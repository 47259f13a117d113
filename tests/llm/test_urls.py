"""URL parts, rules, word splitting and verdicts. All hosts are made up."""

from __future__ import annotations

from tryline.llm.urls import Rule, best_split, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("allow", "com", "/fr/")]


def test_split():
    known = {"free": 5.0, "bets": 3.0, "bet": 4.0, "s": 1.0}
    assert best_split("freebets", known, 1000.0) == ["free", "bets"]
    assert best_split("qqqfree", known, 1000.0) == ["qqq", "free"]
    assert best_split("", known, 1000.0) == []
    assert "".join(best_split("x" * 200, known, 1000.0)) == "x" * 200


def test_rules_and_words(spark):
    urls = {
        "https://a.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://news.com/fr/a\nb": ("news.com", "/fr/a\nb", "com/fr/", "allow"),
        "http://freebets.com/en/7": ("freebets.com", "/en/7", None, "block"),
        "http://free-bets.net/en/9": ("free-bets.net", "/en/9", None, "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    clean = [f"http://garden-news{k}.com/en/{k}" for k in range(30)]
    pages = spark.createDataFrame([(u, "own") for u in [*urls, *clean, clean[0]]], "url string, host string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == len(urls) + len(clean) + 1
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert {u: got[u] for u in urls} == urls
    assert all(got[u][3] == "allow" for u in clean)
    assert judge_urls(pages.limit(0), RULES).count() == 0
