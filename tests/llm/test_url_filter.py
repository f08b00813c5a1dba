"""URL verdicts against regular expressions and plain string rules."""

import itertools
import random
import re

import pyarrow as pa

from tarmac.llm.url_filter import BLOCKED_PAGES, SITE_RULES, Globs, filter_urls


def as_expression(glob):
    parts = re.split(r"(\*\*|\*|\?)", glob)
    return re.compile("".join({"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in parts))


def test_globs_equal_regular_expressions():
    rng = random.Random(1)
    globs = ["", "*", "**", "a", "*.a/**", "a*b?c", "**/b/**", "***", "a**", *("".join(rng.choices("ab*/?.", k=rng.randint(1, 12))) for _ in range(60))]
    texts = [None, "", *("".join(t) for n in (1, 2, 3) for t in itertools.product("ab/.", repeat=n)), *("".join(rng.choices("ab/.", k=14)) for _ in range(300))]
    found = Globs.compile(globs).match(pa.array(texts))
    for column, glob in enumerate(globs):
        assert [bool(as_expression(glob).fullmatch(t or "")) for t in texts] == found[:, column].tolist(), glob


def expected(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in SITE_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if fits:
        best = max(fits, key=lambda r: len(r[0] + r[1]))
        return host, path, best[0] + best[1], best[2]
    return host, path, None, "block" if any(as_expression(g).fullmatch(host + path) for g in BLOCKED_PAGES) else "allow"


def test_verdicts(spark):
    hosts = ["org", "Example.ORG", "a.example.org", "badexample.org", "x.com", "com", "net", "x.com:80", "", "évil.net/x.org"]
    paths = ["", "/", "/es/1", "/en/1", "/en/2", "/en/12#top", "/fr/a?b=/de/", "/de/", "/DE/", "?q=/fr/", "/login.html", "/a/b.pdf", "/http://x.org/"]
    urls = [None, "", "org/", "https:/org/", *(f"{s}://{h}{p}" for s in ("http", "") for h in hosts for p in paths)]
    pages = spark.createDataFrame([(i, u, "block") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = filter_urls(pages, SITE_RULES, BLOCKED_PAGES).collect()
    assert sorted(tuple(row) for row in found) == [(i, *expected(u)) for i, u in enumerate(urls)]
    assert filter_urls(pages.limit(0), SITE_RULES, []).count() == 0
