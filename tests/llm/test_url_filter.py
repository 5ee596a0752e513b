"""Verdicts equal those of a plain look-up, and the cascade answers exactly for every host of the corpus."""

import re

import pytest
from pyspark.sql import functions as F

from slowship.llm.url_filter import RULES, cascade, is_listed, judge_pages, judge_pages_job

URLS = [
    "https://www.example.net/en/1", "http://EXAMPLE.net/fr/1?x=/en/", "https://example.com/de/9#top", "https://example.com/den",
    "https://a.b.example.org/fr/2", "https://x.org?fr/", "https://net/", "https://planet/", "https://shop.bad.com/a", "https://bad.com",
    "https://notbad.com/", "mailto:someone", "", None, "://", "https://x.net", "ftp://bad.com#://net/", "https://É.Bad.com/ß\n/x", "https://bad.com/"]


def by_hand(url, blocked):
    _, found, rest = (url or "").partition("://")
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest if found else "").groups()
    host = re.sub("[A-Z]", lambda x: x[0].lower(), host)
    below = lambda domain: host == domain or host.endswith("." + domain)
    fits = [r for r in RULES if below(r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES[rule] if rule else "block" if any(map(below, blocked)) else "allow"


@pytest.mark.parametrize("max_bits", [1 << 20, 0])
def test_verdicts(spark, max_bits):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("host", F.lit(1))
    blocked = spark.createDataFrame([("bad.com",), ("elsewhere.com",)], "host string")
    found = {r[0]: tuple(r[1:]) for r in judge_pages(pages, blocked, max_bits=max_bits).collect()}
    assert found == {i: by_hand(url, ["bad.com"]) for i, url in enumerate(URLS)}


def test_nothing_listed_and_no_pages(spark):
    blocked = spark.createDataFrame([], "host string")
    pages = spark.createDataFrame([(1, "https://bad.com/"), (1, "https://bad.com/")], "page_id long, url string")
    assert [r.verdict for r in judge_pages(pages, blocked).collect()] == ["allow"] * 2
    assert judge_pages(pages.limit(0), blocked).collect() == []


def test_cascade_is_exact(spark):
    hosts = spark.range(20000).select(F.concat(F.lit("h"), "id").alias("host"), (F.col("id") % 17 == 0).alias("listed"))
    filters = cascade(hosts.where("listed").select("host"), hosts.where("not listed").select("host"))
    assert len(filters) > 2
    assert hosts.where(is_listed(F.col("host"), filters) != F.col("listed")).isEmpty()


def test_job_blocks_hosts_by_name(spark, sf0001):
    rows = judge_pages_job(spark, sf0001).where("rule is null").collect()
    unwanted = {r.host for r in rows if r.verdict == "block"}
    assert unwanted == {r.host for r in rows if re.search(r"\b(ads|adult|bets|casino|pills|porn|spam)\b", r.host)}
