"""Web address rules against a direct reading of each address."""

import re

from fundlens.llm import urls
from tests.conftest import data_dir


def expected(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_tables_and_odd_addresses(spark):
    rules = spark.createDataFrame(urls.DEFAULT_RULES, "verdict string, host string, path string")
    odd = [None, "", "org/", "http://", "://Example.ORG/es/x", "http://example.org", "http://a.example.org/en/1?x=/es/", "http://xorg/fr/",
           "http://org/é#://b.com/de/", "http://b.com/de/" + "x" * 100_000, "http://a.com/de", "http://ÉX.com/fr/\n/x", "http://.com/de/", "http://com/fr/"]
    invented = spark.createDataFrame([(i, u, "h") for i, u in enumerate(odd)], "page_id long, url string, host string")
    for pages in (spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet"), spark.read.parquet(f"{data_dir('odd')}/pages.parquet"), invented):
        truth = {r.page_id: expected(r.url, urls.DEFAULT_RULES) for r in pages.collect()}
        assert {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()} == truth
    assert {r.verdict for r in urls.judge_urls(invented, rules.limit(0)).collect()} == {"allow"}
    assert urls.judge_urls(invented.limit(0), rules).collect() == []


def test_the_longer_host_decides_between_equally_long_rules(spark):
    rules = [("block", "b.net", "/"), ("allow", "net", "/x/"), ("block", "a.b.net", ""), ("allow", "b.net", "/y")]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(["s://b.net/x/", "s://a.b.net/y", "s://c.b.net/y"])], "page_id long, url string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert {r.page_id: tuple(r)[1:] for r in got.collect()} == {r.page_id: expected(r.url, rules) for r in pages.collect()}


def test_long_list(spark):
    rules = [("block", f"h{i}.net", f"/p{i % 7}") for i in range(5000)]
    pages = spark.createDataFrame([(i, f"http://www.h{i}.net/p{i % 5}/x") for i in range(6000)], "page_id long, url string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).where("verdict = 'block'")
    assert {r.page_id for r in got.collect()} == {i for i in range(5000) if i % 7 == i % 5}
