"""Address verdicts against a plain search through the whole list."""

import random

from reelfit.llm import url_filters

LISTED = [
    ("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "Shop.example.org"),
    ("allow", "example.com/de/a"), ("block", "example.com/de/ab/"), ("allow", "example.com/"), ("block", "example.com/"),
]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for mark in "#?":
        rest = rest.split(mark)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def fits(entry, host, path):
    listed, slash, start = entry.partition("/")
    return (host == listed.lower() or host.endswith("." + listed.lower())) and path.startswith(slash + start)


def expected(url):
    host, path = parts(url)
    found = [(len(e.split("/")[0]), len(e), v == "block", e, v) for v, e in LISTED if fits(e, host, path)]
    return (host, path, *max(found)[3:]) if found else (host, path, None, "allow")


def test_verdicts_match_a_search_through_the_list(spark):
    rng = random.Random(3)
    hosts = ["net", "example.net", "WWW.Example.NET", "notexample.com", "example.com", "a.b.example.com", "shop.example.org", "x.org", "xnet", "é.net", "a..net", ".net", "example.net:80"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/english/", "/de/", "/de/abc", "/de/ab/c", "/de//", "//", "/fr/1", "/EN/2"]
    urls = [None, "", "example.net/en/", "http:/example.net/", "http://", "x://y://net/z", "http://net\n/en/", "http://example.com/de/" + "a/" * 5000]
    urls += [f"{rng.choice(['http', 'https', ''])}://{h}{p}{rng.choice(['', '?a=/en/', '#top', '?x#://net/'])}" for h in hosts for p in paths]
    rows = [(i, u, "host", "rule") for i, u in enumerate([*urls, *urls[:9]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judge_urls(pages, LISTED).collect()}
    assert got == {i: expected(u) for i, u, *_ in rows}
    assert url_filters.judge_urls(pages.limit(0), LISTED).count() == 0
    assert {r.verdict for r in url_filters.judge_urls(pages, [], default="block").collect()} == {"block"}
