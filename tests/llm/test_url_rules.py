"""URL verdicts against plain string handling over made-up URLs."""

import random

from starmart.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_verdicts_equal_plain_string_handling(spark):
    rng = random.Random(3)
    parts = ["http", "://", "/", "?", "#", ".", "net", "example", "com", "org", "EXAMPLE", "en", "de", "fr", "É", "\n", "u="]
    urls = {"http://x.net?u=http://y/z", "http://x.net#a://b/en/", "http://example.net", None, "", "example.net/en/"}
    urls |= {"http://" + "".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)}
    urls |= {f"http://{h}{p}" for h in ("a.example.net", "EXAMPLE.com", "notexample.net", "b.org") for p in ("/en/x", "/de/?", "/fr/a/b", "/de", "")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0
