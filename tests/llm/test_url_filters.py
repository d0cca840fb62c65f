"""URL rules against trying every rule on every URL."""

from martforge.llm.url_filters import judge_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("Example.COM", "/de/x", "allow"), ("net", "", "block"),
    (None, "/", "block"), ("", "/", "block"),
]
URLS = [
    "http://example.org/es/1", "http://www.Example.ORG/en/12?x#y", "https://example.org/en/2", "https://badexample.org/es/",
    "http://example.com/de/x/1", "http://a.b.c.example.com/de/", "http://com/fr/", "http://example.com/fr", "http://x.net",
    "http://x.net?u=http://example.org/es/", "example.org/es/", "", None, "://org/", "a://b://org/", "http://org",
    "http://" + "a." * 300 + "org/" + "p" * 3000, "http://example.org/es/1",
]


def judge(url):
    upper = {c: c + 32 for c in range(65, 91)}
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].translate(upper), rest[end:].split("?")[0].split("#")[0]
    fitting = [
        (len(h + p), len(h), v, h.translate(upper) + p) for h, p, v in RULES
        if h and ("." + host).endswith("." + h.translate(upper)) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_every_url_gets_the_longest_fitting_rule(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {i: judge(u) for i, u in enumerate(URLS)}


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "http://a.org/x", "a.org", "/x", None, "allow")]
    assert judge_urls(pages.limit(0), rules).isEmpty()
