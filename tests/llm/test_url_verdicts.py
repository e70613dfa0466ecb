"""URL verdicts against plain string rules and a set of listed URLs."""

import itertools
import re

from marquee.llm.url_filter import HostRule, judge_urls

RULES = (HostRule("block", "net", "/"), HostRule("allow", "good.net", "/en/"), HostRule("block", "site.com", "/de/"))


def plain(url, listed):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, best.host + best.path, best.verdict
    return host, path, None, "block" if host and (host.removeprefix("www."), path.rstrip("/")) in listed else "allow"


def test_verdicts(spark):
    hosts = ["good.net", "www.Good.net", "notgood.net", "site.com", "a.site.com", "mysite.com", "www.bad.org", "bad.org", "x.org", ""]
    paths = ["", "/", "/en/a", "/de/b/", "/de", "/a?q=/de/", "#/en/", "/é"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no scheme", "a://b://c/d"]
    blocked = [None, "", "http://bad.org/de/b", "HTTP://WWW.BAD.ORG/", "http://bad.org", "http://bad.org"]
    listed = {("bad.org", "/de/b"), ("bad.org", "")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, block string")
    found = judge_urls(pages, spark.createDataFrame([(u,) for u in blocked], "url string"), RULES)
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: plain(u, listed) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), pages.select("url").limit(0), RULES).count() == 0
