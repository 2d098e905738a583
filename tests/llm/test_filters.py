"""Quality scores on held-out labels, and URL rules against trying every rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm import quality, queries, url_rules
from tests.llm.helpers import ODD_TEXTS, documents


def test_held_out_accuracy(spark, sf001):
    scored = queries.document_quality(spark, sf001)
    held = scored.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").select("quality", "predicted").collect()
    assert len(held) > 50
    assert sum(r.quality == r.predicted for r in held) / len(held) > 0.95


def test_scores_of_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (5, 0), (6, 1), (None, 1), (3, None), (7, 9)], "doc_id long, quality int")
    docs = documents(spark).withColumn("quality", F.lit("other"))
    model = quality.fit_quality(docs, labels)
    rows = docs.select("text", quality.quality_score(spark, F.col("text"), model).alias("score")).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if not (r.text or "").strip()}) <= 2
    untaught = quality.fit_quality(docs, labels.limit(0))
    assert docs.select(quality.quality_score(spark, F.col("text"), untaught).alias("s")).distinct().count() >= 1


#: Made up for the test.
URLS = [
    "http://a.org/es/1", "https://example.org/es/1", "http://www.EXAMPLE.org/en/12?x=/es/", "http://example.org/en/2", "http://notexample.org/es/", "http://x.com/fr/", "http://x.com/fr", "http://x.com/de/1#top",
    "http://x.com/de", "http://spam-farm.example.net/", "http://antispammer.net/", "http://org/", "http://org", "ftp://b.org:80/es/", "no scheme org/", "", None, "http://", "http:///es/", "x://y.org?z://example.org/es/", "http://example.org/es/1",
]


def test_index_equals_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, url_verdict string")
    rules = queries.URL_RULES
    index = url_rules.RuleIndex([url_rules.UrlRule(r.name, r.pattern, (), r.verdict, r.listed) for r in rules], {})
    rows = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.url_verdict.asDict() for r in rows] == [index.judge(u, "allow") for u in URLS]
    verdicts = {u: (r.url_verdict.rule, r.url_verdict.verdict) for u, r in zip(URLS, rows)}
    assert verdicts["http://a.org/es/1"] == ("org/", "allow")
    assert verdicts["https://example.org/es/1"] == ("example.org/es/", "block")
    assert verdicts["http://www.EXAMPLE.org/en/12?x=/es/"] == ("example.org/en/1", "block")
    assert verdicts["http://notexample.org/es/"] == ("org/", "allow")
    assert verdicts["http://x.com/fr"] == (None, "allow")
    assert verdicts["http://spam-farm.example.net/"] == (None, "block")
    assert verdicts["http://antispammer.net/"] == (None, "allow")
    assert verdicts[None] == (None, "allow")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, []).count() == len(URLS)


def test_a_long_list_equals_looking_up_every_ending_of_the_host(spark):
    # made up for the test: 30,000 rules for hosts and some of their folders
    rng = random.Random(8)
    names = [f"site{i}" for i in range(4000)]
    listed = {(f"{rng.choice(names)}.{rng.choice(['org', 'com', 'co.uk'])}", rng.choice(["/", "/a/", "/a/b", "/c"])): rng.choice(["allow", "block"]) for _ in range(30_000)}
    rules = url_rules.read_rules(spark.createDataFrame([(v, h.upper(), None if p == "/" else p) for (h, p), v in listed.items()], "verdict string, host string, path string"))
    assert len(rules) == len(listed)
    urls = [f"http://{rng.choice(['', 'www.', 'my'])}{rng.choice(names)}.{rng.choice(['org', 'com', 'co.uk'])}{rng.choice(['', '/', '/a/', '/a/bc?x', '/cd', '/x'])}" for _ in range(3000)]
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    for r in rows:
        host, path = url_rules.split_url(r.url)
        parts = host.split(".")
        fits = [(len(h + p), h + p, v) for i in range(len(parts)) for p in ("/", "/a/", "/a/b", "/c") for h in [".".join(parts[i:])] if (v := listed.get((h, p))) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (r.url_verdict.rule, r.url_verdict.verdict) == best[1:], r.url
