"""URL parts, fixed rules and mined rules."""

from pyspark.sql import functions as F

from metroflux.llm import url_rules


def test_host_path_and_longest_rule(spark):
    cases = {
        "https://Shop.Example.org/es/7": ("shop.example.org", "/es/7", "example.org/es/", "block"),
        "http://example.org/en/12?x=1": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "http://a.com/fr/1": ("a.com", "/fr/1", "com/fr/", "allow"),
        "http://a.com/de/1": ("a.com", "/de/1", "com/de/", "block"),
        "http://a.xcom/de/1": ("a.xcom", "/de/1", None, "allow"),
        "http://ÄB.net?q=/x": ("Äb.net", "", None, "allow"),
        "no scheme/here": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate([*cases, None])],
                                  "page_id long, url string, note string, bad string")
    labels = spark.createDataFrame([], "url string, bad boolean")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, labels).orderBy("page_id").collect()]
    assert got == [*cases.values(), cases[None]]


def test_mined_rules_block_bad_combinations(spark):
    urls = [(f"https://{'spam-farm' if i % 4 == 0 else 'daily-news'}.example.net/{'en' if i % 3 else 'es'}/{i}", i % 4 == 0) for i in range(400)]
    labelled = spark.createDataFrame(urls, "url string, bad boolean")
    pages = spark.createDataFrame([(1, "http://spam-farm.example.net/fr/9"), (2, "http://daily-news.example.net/en/9"),
                                   (3, "http://farm.example.net/x"), (1, "http://spam-farm.example.net/fr/9")], "page_id long, url string")
    got = sorted((r["page_id"], r["verdict"]) for r in url_rules.judge_urls(pages, labelled).collect())
    assert got == [(1, "block"), (1, "block"), (2, "allow"), (3, "block")]


def test_empty_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(pages, pages.withColumn("bad", F.lit(True))).count() == 0


def test_mined_rules_match_brute_force(spark):
    """Every combination of words on enough pages, mostly bad ones, blocks the pages that hold it."""
    from itertools import combinations
    from random import Random

    rng = Random(2)
    words = ["ant", "bee", "cow", "dog", "elk", "fox"]
    labelled = [(tuple(sorted(rng.sample(words, rng.randint(1, 4)))), rng.random() < 0.4) for _ in range(300)]
    labelled = [(w, bad or {"ant", "fox"} <= {*w}) for w, bad in labelled] + [(("gnu", "hen", "owl"), True)] * 30
    blocking = set()
    for size in range(1, 5):
        for combo in combinations([*words, "gnu", "hen", "owl"], size):
            hits = [bad for w, bad in labelled if {*combo} <= {*w}]
            if sum(hits) >= 20 and sum(hits) / len(hits) >= 0.8:
                blocking.add(combo)
    pages = [tuple(sorted(c)) for size in (1, 2, 3) for c in combinations([*words, "hen"], size)]
    df = spark.createDataFrame([(i, "x://" + "-".join(w)) for i, w in enumerate(pages)], "page_id long, url string")
    train = spark.createDataFrame([("x://" + "/".join(w), bad) for w, bad in labelled], "url string, bad boolean")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(df, train).collect()}
    # The words of the repeated title stand for each other, so one of them is enough.
    expected = {i: "block" if any({*b} <= {*w} for b in blocking) else "allow" for i, w in enumerate(pages)}
    assert got == expected and {"allow", "block"} == {*got.values()}


def test_long_repeated_titles_stay_cheap(spark):
    title = "-".join("".join(chr(97 + int(d)) for d in str(i + 1000)) for i in range(60))
    train = spark.createDataFrame([(f"http://a.net/{title}/{i}", True) for i in range(100)], "url string, bad boolean")
    pages = spark.createDataFrame([(1, f"http://b.net/{title}"), (2, "http://b.info/other")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, train).collect()} == {1: "block", 2: "allow"}
