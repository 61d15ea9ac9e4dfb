import os
import re

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def plain_rule(url):
    """Host, path and rule of a url, by string methods."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fit, key=len, default=None)


def test_rules_on_odd_urls(spark):
    urls = [None, "", "x.net/a", "http://", "http://NET", "http://net/", "https://A.Example.NET/en/1?x=/", "http://a.example.net/EN/", "http://myexample.net/en/",
            "http://example.com/de/#a/b", "http://example.com?/de/", "a://b://c.org/fr/", "http://x.ORG/fr/\nmore", "http://É.org/fr", "http://x.org:80/fr/", "http://u@x.org/fr/é?"]
    df = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in url_filter.judge(df.union(df.limit(1))).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        host, path, rule = plain_rule(u)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), u
        assert got[i].verdict == RULES.get(rule, got[i].verdict)


def test_standing_equals_dense_iteration(spark):
    rng = np.random.default_rng(4)
    names = [f"h{i}.{d}" for i, d in enumerate(rng.choice(["net", "org", "com"], 40))] + ["www.h3.com", "h3.com"]
    pages, n = [], len(names)
    links = np.zeros((n, n))
    for i, name in enumerate(names):
        for p in range(3):
            to = rng.choice(n, 3)
            links[i, np.unique(to)] += 1
            tags = "".join(f'<p>x<A class=b\nHREF="//{names[j].upper()}/q">y</a><a href="/local">' for j in to)
            pages.append((i * 3 + p, f"http://{name}/{'fr' if p else 'en'}/", tags + "<a href='https://unknown.example/'>"))
    for a in range(n):
        for b in range(n):
            if names[a].partition(".")[2] == names[b]:
                links[a, b] += 1
                links[b, a] += 1
    np.fill_diagonal(links, 0)
    rules = [plain_rule(u)[2] for _, u, _ in pages]
    want = []
    for kind, way in (("allow", links), ("block", links.T)):
        seed = np.array([np.mean([RULES.get(r) == kind for r in rules[i * 3:i * 3 + 3]]) for i in range(n)])
        share, rank = way / np.maximum(way.sum(1, keepdims=True), 1), np.zeros(n)
        for _ in range(100):
            rank = 0.3 * seed + 0.7 * rank @ share
        want.append(rank)
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.host: r for r in url_filter.judge(df).where("page_id % 3 = 0").collect()}
    for name, trust, distrust in zip(names, *want):
        assert abs(got[name].trust - trust) < 0.01 and abs(got[name].distrust - distrust) < 0.01
        if got[name].rule is None and abs(distrust - trust - 0.15) > 0.01:
            assert got[name].verdict == ("block" if distrust - trust > 0.15 else "allow")


def test_host_that_links_to_blocked_hosts_is_blocked(spark):
    urls = {"a.net": "", "b.net": "", "spam.com": "//a.net //b.net", "good.com": "//fine.org", "fine.org": "//good.com"}
    pages = [(i, f"http://{host}/fr/" if host == "fine.org" else f"http://{host}/", " ".join(f'<a href="{x}">' for x in to.split()))
             for i, (host, to) in enumerate(urls.items())]
    got = {r.host: r.verdict for r in url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {"a.net": "block", "b.net": "block", "spam.com": "block", "good.com": "allow", "fine.org": "allow"}


def test_given_pages_and_empty_table(spark):
    df = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/odd/pages.parquet")
    got = {r.page_id: r for r in url_filter.judge(df).collect()}
    urls = df.select("page_id", "url").collect()
    assert len(got) == len(urls) and all((got[i].host, got[i].path, got[i].rule) == plain_rule(u) for i, u in urls)
    assert url_filter.judge(df.limit(0)).count() == 0


def test_very_long_page(spark):
    page = spark.range(1).select(F.col("id").alias("page_id"), F.lit("http://a.com/").alias("url"),
                                 F.concat(F.repeat(F.lit("<a x> < "), 400_000), F.lit("<a href=//b.com>")).alias("html"))
    assert url_filter.judge(page).first().verdict == "allow"
