"""Given and mined rules for pages; the addresses are made up for the test."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from seatwise.llm.url_rules import judge, mined_rules

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_given_rules(spark):
    urls = [None, "", "no address", "http://A.Example.com/en/x?y", "https://www.example.com/en/", "http://example.com",
            "http://x.com/?q#f", "http://notexample.com/en/", "x://a.net/es/1#/fr/", "http://net/es/", "a\nb://c.net/es/",
            "http://a.org/b://c.com/", "://", "http://É.com/é"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    for r in judge(pages, RULES, labels).collect():
        assert (r.host, r.path, r.rule) == plain(urls[r.page_id])
        assert r.verdict == RULES.get(r.rule, "allow")
    assert judge(pages.limit(0), RULES, labels).count() == 0


def test_mined_combination(spark):
    urls = [f"http://{'ads' if i % 2 else 'www'}.site{i % 3}.org/{'offer' if i % 4 < 2 else 'news'}/{i}" for i in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    bad = F.col("url").contains("//ads.") & F.col("url").contains("/offer/")
    labels = pages.where("page_id < 200").select("page_id", bad.alias("bad"))
    found = {r.page_id: (r.verdict, r.by) for r in judge(pages, RULES, labels).collect()}
    assert found == {i: ("block", "mined") if "//ads." in u and "/offer/" in u else ("allow", "none")
                     for i, u in enumerate(urls)}


def test_rules_from_any_part_of_the_address(spark):
    """A late step, a word within a step and an outer host label can be learned."""
    def url(i):
        late = "casino" if i % 5 == 0 else "garden"
        name = f"buy-cheap-pills-{i}" if i % 5 == 1 else f"how-to-plant-{i}"
        outer = "spam" if i % 5 == 2 else "blog"
        return f"http://{outer}.a.b.c.site{i % 3}.org/x/y/z/w/{late}/{name}.html"

    pages = spark.createDataFrame([(i, url(i)) for i in range(600)], "page_id long, url string")
    labels = pages.where("page_id < 300").select("page_id", (F.col("page_id") % 5 < 3).alias("bad"))
    found = {r.page_id: r.verdict for r in judge(pages, RULES, labels).collect()}
    assert found == {i: "block" if i % 5 < 3 else "allow" for i in range(600)}


def test_mined_rules_equal_a_plain_search(spark):
    rng = random.Random(1)
    names = ["red", "blue", "green", "gold", "grey", "pink"]
    rows = []
    for i in range(400):
        words = {w for w in names if rng.random() < 0.4}
        rows.append((i, sorted(words), {"red", "gold"} <= words or "pink" in words and rng.random() < 0.95))
    fits = lambda rule: [bad for _, words, bad in rows if set(rule) <= set(words)]
    want = []
    for size in (1, 2, 3):
        for rule in combinations(sorted(names), size):
            bad = fits(rule)
            if sum(bad) >= 20 and sum(bad) >= 0.9 * len(bad) and not any(set(r) <= set(rule) for r in want):
                want.append(list(rule))
    labelled = spark.createDataFrame(rows, "page_id long, tokens array<string>, bad boolean")
    assert want and mined_rules(labelled) == sorted(want)
