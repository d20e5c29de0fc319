"""Url rules against a direct search through all rules."""

import random

import pytest
from pyspark.sql import functions as F

from roundlens.llm import url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("a.example.com", "", "allow"),
         ("net", "/es/", "block"), ("net", "/e", "allow"), ("org", "/x", "block"), ("org", "/x", "allow")]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    best = max(((len(h + p), h + p, v) for h, p, v in RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)), default=None)
    return host, path, best and best[1], best[2] if best else "allow"


@pytest.mark.parametrize("max_bits", [url_filter.MAX_FILTER_BITS, 1])
def test_verdicts(spark, max_bits):
    draw = random.Random(1)
    urls = [None, "", "no host", "http://", "http://COM/", "x://a.EXAMPLE.com?q=/en/", "http://.com/en/",
            "http://net/es", "http://net/es/", "http://notexample.com/en/", "https://a.b.example.com/en/#x://y",
            "http://org/x/y", "http://" + "a." * 3000 + "com/" + "long/" * 3000]
    urls += ["http://" + ".".join(draw.choices(["a", "b", "example", "www"], k=draw.randint(0, 3))
                                  + [draw.choice(["com", "net", "org", "io"])])
             + draw.choice(["", "/", "/en/", "/es/", "/e", "/x/1"]) for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "id int, url string, key string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for r in url_filter.judge_urls(pages, rules, max_bits=max_bits).collect():
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url)
        assert r.key == "other"


def test_cascade_is_exact_over_its_corpus(spark):
    corpus = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = corpus.where("key like '%77%'")
    cascade = url_filter.build_cascade(listed, corpus, url_filter.MAX_FILTER_BITS)
    assert len(cascade.levels) > 2
    assert corpus.where(cascade.holds(F.col("key")) != F.col("key").like("%77%")).count() == 0


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_filter.judge_urls(pages, rules.limit(0)).first().verdict == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
