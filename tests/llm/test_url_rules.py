"""URL verdicts equal a plain search through all rules."""

import random

from tests.conftest import data_dir
from tminus.llm import url_rules

PAGES = "page_id long, url string, rule string"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:]
    return host, path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]


def brute(url, rules, otherwise="allow"):
    host, path = parts(url)
    fits = [(len(h) + len(p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2], max(fits)[1]) if fits else (host, path, None, otherwise)


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "own column") for i, u in enumerate(urls)], PAGES)
    got = url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == brute(urls[r.page_id], rules), urls[r.page_id]


def test_standing_rules_on_the_tables(spark):
    root = data_dir("sf0.01")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    got = url_rules.judge_pages(spark, root).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == brute(urls[r.page_id], url_rules.RULES)


def test_nested_rules_and_odd_urls(spark):
    rng = random.Random(3)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "A.Org", ""]
    paths = ["", "/", "/a", "/a/", "/a/b", "/a/b/c", "/ab", "/é", "/a?x=/a/b", "#/a"]
    rules = [(h.lower(), p, rng.choice(["allow", "block"])) for h in hosts[:5] for p in ("/", "/a", "/a/b", "/é", "") if rng.random() < 0.7]
    urls = [f"{s}{h}{p}" for s in ("http://", "x", "://") for h in hosts for p in paths]
    check(spark, [*urls, None, "", "http://a.org/a\nb", "http://a.org/a://b.a.org/"], rules)


def test_empty_table_and_repeats(spark):
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    assert url_rules.judge(spark.createDataFrame([], PAGES), rules).count() == 0
    twice = spark.createDataFrame([(1, "http://a.org/", "x")] * 2 + [(None, None, None)], PAGES)
    assert url_rules.judge(twice, rules).count() == 2


def test_a_popular_host_is_divided(spark):
    rng = random.Random(5)
    hosts = ["a.org"] * 8 + ["b.a.org", "a.com", "org", "z.net"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['', 'a', 'b/c', 'b/c/d', 'z'])}" for _ in range(4000)]
    rules = [("org", "/", "allow"), ("a.org", "/b/", "block"), ("b.a.org", "/b/c/d", "allow"), ("com", "/a", "block")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, urls, rules)
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        keyed = pages.withColumn("key", url_rules.reversed_host(url_rules.host_of(pages.url)))
        stacks = url_rules.host_stacks(spark.createDataFrame(rules, "host string, path string, verdict string"))
        parts = url_rules.swept(keyed, stacks, ["key"]).where("key = 'org.a.'")
        assert parts.count() == sum("//a.org/" in u for u in urls)
        assert {tuple(r.stack) for r in parts.collect()} == {("org.", "org.a.")}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
