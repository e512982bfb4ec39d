"""URL rules, their order of precedence, and their reach over linked addresses."""

from __future__ import annotations

from tidemark.llm.urls import judge_urls, page_links

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
URLS = {
    1: ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
    2: ("https://WWW.Example.com/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    3: ("https://x.net/es/", "x.net", "/es/", "net/es/", "block"),
    4: ("https://x.net/de/es/#top", "x.net", "/de/es/", None, "allow"),
    5: ("https://com", "com", "", None, "allow"),
    6: ("https://xcom/", "xcom", "/", None, "allow"),
    7: (None, "", "", None, "allow"),
    8: ("no scheme/en/", "", "", None, "allow"),
    9: ("http://b.org/copy", "b.org", "/copy", None, "block"),  # leads to 3
    10: ("https://b.org/copy#part", "b.org", "/copy", None, "block"),  # the same page as 9
    11: ("http://c.org/1", "c.org", "/1", None, "allow"),  # linked to a blocked and an allowed address
    12: ("http://d.org?q=http://x.net/es/", "d.org", "", None, "allow"),
    13: ("http://", "", "", None, "allow"),
    14: ("http://x.net/es/", "x.net", "/es/", "net/es/", "block"),
}
LINKS = [("http://b.org/copy", "http://e.org/"), ("http://e.org/", "http://x.net/es/"), ("http://c.org/1", "http://x.net/fr/9"),
         ("http://c.org/1", "http://shop.com/"), (None, "http://x.net/es/"), ("http://f.org", "not an address")]


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in URLS.items()], "page_id long, url string, rule string")
    links = spark.createDataFrame(LINKS, "url string, target string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES, links).collect()}
    assert got == {i: u[1:] for i, u in URLS.items()}
    assert judge_urls(pages.limit(0), RULES, links.limit(0)).collect() == []


def test_links_of_pages(spark):
    pages = spark.createDataFrame([
        ("http://a.org/1", '<head><link href="/2?a=1&amp;b=2" rel=canonical><meta http-equiv="refresh" content="0; url=https://b.org/x">'),
        ("http://a.org/3", '<link rel="stylesheet" href="/s.css">'), ("http://a.org/4", None), (None, '<link rel="canonical" href="/5">')],
        "url string, html string")
    assert sorted(map(tuple, page_links(pages).collect())) == [("http://a.org/1", "http://a.org/2?a=1&b=2"), ("http://a.org/1", "https://b.org/x")]


def test_relative_links(spark):
    targets = {
        "es/1.html": "http://a.org/x/es/1.html", "page.html": "http://a.org/x/page.html", "?id=3": "http://a.org/x/y?id=3", "#top": "http://A.org/x/y?q=/z/",
        "../es/": "http://a.org/es/", "./1": "http://a.org/x/1", "../../..": "http://a.org/", "/b/./c/../d?e=../f": "http://a.org/b/d?e=../f",
        "go?to=http://b.org/": "http://a.org/x/go?to=http://b.org/", "//b.org/1": "http://b.org/1", "https://b.org/../1": "https://b.org/../1",
        "mailto:a@b.org": "mailto:a@b.org", "/": "http://a.org/",
    }
    pages = spark.createDataFrame([("http://A.org/x/y?q=/z/", f'<link rel="canonical" href="{t}">') for t in targets]
                                  + [("http://c.org", '<meta http-equiv="refresh" content="0; url=es/1.html">')], "url string, html string")
    assert sorted(r.target for r in page_links(pages).collect()) == sorted([*targets.values(), "http://c.org/es/1.html"])


def test_relative_link_to_a_blocked_path(spark):
    pages = spark.createDataFrame([(1, "http://x.net/", '<meta http-equiv="refresh" content="0; url=es/1.html">'), (2, "http://x.net/de", "")],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, RULES, page_links(pages)).collect()} == {1: "block", 2: "allow"}
