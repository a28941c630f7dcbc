"""Url rules against a plain loop over all rules."""

import itertools

from lakeloom.llm.url_filter import UrlTrie, judge_urls, split_url

ALLOW = ["org/", "com/fr/", "a.b.com/x"]
BLOCK = ["example.org/es/", "example.org/en/1", "com/de/", "b.com/x/y", "a.b.com/x"]


def by_loop(host, path):
    best = None
    for verdict, rules in (("allow", ALLOW), ("block", BLOCK)):
        for rule in rules:
            of, _, start = rule.partition("/")
            if (host == of or host.endswith("." + of)) and path.startswith("/" + start):
                best = max(best or ((0, 0), "", ""), ((of.count(".") + 1, len(start)), verdict, rule))
    return best and (best[2], best[1])


def test_trie_matches_loop():
    trie = UrlTrie(ALLOW, BLOCK)
    hosts = ["org", "example.org", "m.example.org", "xexample.org", "b.com", "a.b.com", "z.a.b.com", "com", "", "."]
    paths = ["", "/", "/es", "/es/", "/es/1", "/en/1", "/en/123/4", "/en/2", "/fr/", "/de/a", "/x", "/xy", "/x/y", "//es/"]
    for host, path in itertools.product(hosts, paths):
        assert trie.match(host, path) == by_loop(host, path), (host, path)


def test_split_url():
    assert split_url("HTTP://WwW.É.Org:80/A?b#c") == ("www.É.org:80", "/A")
    assert split_url("x://h#/a") == ("h", "") and split_url("no url") == ("", "") and split_url("a://b://c/d") == ("b:", "//c/d")


def test_every_row_is_judged(spark):
    rows = [(1, "http://m.example.org/es/4", "x"), (2, None, "x"), (2, "", None), (None, "http://q.net", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = [tuple(r) for r in judge_urls(pages, ALLOW, BLOCK).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (1, "m.example.org", "/es/4", "example.org/es/", "block"),
            (2, "", "", None, "allow"),
            (2, "", "", None, "allow"),
            (None, "q.net", "", None, "allow"),
        ],
        key=str,
    )
    assert judge_urls(pages.limit(0), ALLOW, BLOCK).collect() == []
