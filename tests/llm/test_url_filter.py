"""URL rules against a plain loop over all of them."""

import re

from salesmart.llm.bloom import bloom_filter
from salesmart.llm.url_filter import filter_urls

from tests.llm.conftest import LETTERS

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.b.org/fr/x", "block")]
URLS = ["http://x.example.net/en/1", "http://example.net/en", "https://EXAMPLE.net/en/?q=http://a.org/fr/", "http://notexample.com/de/1",
        "http://www.example.com/de/1?x", "http://a.b.org/fr/xyz", "http://c.a.b.org/fr/x", "http://b.org/fr/x", "net/", "http://net", "http://net/",
        "ftp://net?x/", "://", "", None, "http://example.com/de#/", "http://org/fr/é\n/", "http://.net/", "http://listed.example/a/b", "http://listed.example/b",
        "http://" + "a." * 3000 + "net/" + "x" * 5000, "http://example.com/de/", "http://example.com/de/"]
LISTED = ["http://listed.example/a/"]


def expected(url):
    if url is None or "://" not in url:
        host, path = "", ""
    else:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = host.translate(LETTERS)
    covers = lambda rule: (host == (h := rule.partition("/")[0]) or host.endswith("." + h)) and path.startswith(rule[len(h):])
    fitting = [r for r in RULES if host and covers(r[0])]
    if fitting:
        return host, path, *max(fitting, key=lambda r: len(r[0]))
    return host, path, None, "block" if any(covers(u.split("://")[1]) for u in LISTED) else "allow"


def test_rules_match_a_plain_loop(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)], "page_id int, url string, rule string")
    rules, listed = spark.createDataFrame(RULES, "rule string, verdict string"), spark.createDataFrame([(u,) for u in LISTED], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules, listed).collect()}
    assert got == {i: expected(u) for i, u in enumerate(URLS)}


def test_lists_of_very_different_urls(spark):
    listed = [(f"http://{'s.' * (i % 7)}example.org/{'d' * i}/",) for i in range(1000)]
    pages = [(i, f"http://{'s.' * (i % 7)}example.org/{'d' * i}/{'' if i % 2 else 'page'}") for i in range(0, 1200, 7)] + [(-1, "http://example.org/d"), (-2, "http://example.org/")]
    got = filter_urls(spark.createDataFrame(pages, "page_id int, url string"), listed=spark.createDataFrame(listed, "url string")).collect()
    assert {r.page_id: r.verdict for r in got} == {i: "block" if any(u[7:].partition("/")[0].endswith(v[7:].partition("/")[0]) and u.partition("org/")[2].startswith(v.partition("org/")[2])
                                                                       for v, in listed) else "allow" for i, u in pages}


def test_empty_lists_and_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id int, url string")
    none = spark.createDataFrame([], "rule string, verdict string"), spark.createDataFrame([], "url string")
    assert [r.verdict for r in filter_urls(pages, *none).collect()] == ["allow"]
    assert filter_urls(pages.limit(0)).count() == 0


def test_a_full_filter_stays_within_its_size(spark):
    keys = spark.range(5000).selectExpr("cast(id as string) as key")
    assert bloom_filter(keys, max_blocks=4).shape == (4, 8)
