"""Verdicts on page addresses from a few rules and a list of blocked hosts.

The list is kept as a cascade of Bloom filters (Larisch et al., 2017).  The first
filter holds the listed hosts, the second those other hosts of the corpus that the
first takes for listed, the third the listed ones that the second takes for
others, until no host is mistaken.  Every host of the corpus then has an exact
answer from a few bits, so pages are judged without a join.  Every step is a
Spark SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil, log, log2
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship.llm.storage import written
from slowship.sources.tables import table_path

#: Verdicts by host and path; a rule covers the host's subdomains and all paths that begin with its own.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Parts of host names that mark a host as unwanted.
BLOCKED_NAMES = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
#: Filters of more bits than this are too large to send to every task; a longer list is joined instead.
MAX_BITS = 1 << 31


@dataclass(frozen=True)
class Filter:
    """One level: a one-row table with the bits as an array of longs, and how hosts are spread over them."""

    words: DataFrame
    bits: int
    hashes: int
    level: int

    def places(self, host: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level), F.lit(i), host), F.lit(self.bits)) for i in range(self.hashes)]

    def holds(self, host: Column) -> Column:
        words = self.words.scalar()
        return reduce(and_, [F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1
                             for place in self.places(host)])


def encode(hosts: DataFrame, bits: int, hashes: int, level: int) -> Filter:
    """Filter that holds ``hosts``."""
    empty = Filter(hosts, bits, hashes, level)
    place = F.col("place")
    set_bits = hosts.select(F.explode(F.array(*empty.places(F.col("host")))).alias("place")).select(
        F.shiftright(place, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int")).alias("bits"))
    unset = hosts.sparkSession.range(ceil(bits / 64)).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = (set_bits.unionByName(unset).groupBy("word").agg(F.bit_or("bits").alias("bits"))
             .agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words")))
    return Filter(written(words, "host-filter"), bits, hashes, level)


def cascade(listed: DataFrame, others: DataFrame, max_bits: int = MAX_BITS) -> list[Filter] | None:
    """Filters that tell the ``listed`` hosts from all ``others``; None if they would take more than ``max_bits``.

    Both tables hold different hosts, in a column ``host``.
    """
    filters, inside, outside = [], listed, others
    count, against = inside.count(), outside.count()
    while count:
        hashes = max(2, ceil(log2(max(against, 1) / count)))  # mistakes about as many as are held, or a quarter of them
        bits = ceil(count * hashes / log(2))
        if bits + sum(f.bits for f in filters) > max_bits:
            return None
        filters.append(encode(inside, bits, hashes, len(filters)))
        mistaken = written(outside.where(filters[-1].holds(F.col("host"))), "mistaken-hosts")
        inside, outside, count, against = mistaken, inside, mistaken.count(), count
    return filters


def is_listed(host: Column, filters: list[Filter]) -> Column:
    """Whether a host that the cascade was built over is one of the listed."""
    found = F.lit(len(filters) % 2 == 1)
    for level in reversed(filters):
        found = F.when(level.holds(host), found).otherwise(F.lit(level.level % 2 == 1))
    return found


def address(url: Column, part: int) -> Column:
    """Host (1), with A-Z in lower case, or path (2) of an address; empty if there is none."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, ascii_uppercase, ascii_lowercase) if part == 1 else found


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that covers the address, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def covered_hosts(hosts: DataFrame, blocked: DataFrame) -> DataFrame:
    """Those of ``hosts`` that are in ``blocked`` or below a domain there."""
    depth = blocked.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))),
                          lambda i: F.array_join(F.slice(labels, -i, i), "."))
    return (hosts.select("host", F.explode(domains).alias("domain"))
            .join(blocked.select(F.col("host").alias("domain")), "domain", "left_semi").select("host").distinct())


def judge_pages(pages: DataFrame, blocked: DataFrame, rules: dict[str, str] = RULES, max_bits: int = MAX_BITS) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url): a rule's, else 'block' if its host is listed, else 'allow'.

    ``blocked`` lists domains in lower case (host); each covers its subdomains.
    Returns page_id, host, path, rule (null if none covers the address) and
    verdict.  A null url and one without '://' have an empty host and path.
    Repeated rows are judged alike; other columns are ignored.
    """
    rows = pages.select("page_id", address(F.col("url"), 1).alias("host"), address(F.col("url"), 2).alias("path"))
    hosts = written(rows.select("host").distinct(), "hosts")
    listed = written(covered_hosts(hosts, blocked), "listed-hosts")
    filters = cascade(listed, hosts.join(listed, "host", "left_anti"), max_bits)
    if filters is None:
        rows = rows.join(listed.withColumn("listed", F.lit(True)), "host", "left")
        found = F.coalesce("listed", F.lit(False))
    else:
        found = is_listed(F.col("host"), filters)
    rule = F.col("rule")
    verdict = F.coalesce(*[F.when(rule == name, F.lit(verdict)) for name, verdict in rules.items()],
                         F.when(found, F.lit("block")).otherwise(F.lit("allow")))
    return (rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "rule", verdict.alias("verdict")))


def unwanted_hosts(pages: DataFrame, names: tuple[str, ...] = BLOCKED_NAMES) -> DataFrame:
    """Hosts of ``pages`` that have one of ``names`` between their dots and hyphens."""
    host = address(F.col("url"), 1)
    return pages.select(host.alias("host")).where(F.arrays_overlap(F.split("host", "[^a-z0-9]+"), F.array(*map(F.lit, names)))).distinct()


def judge_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the ``pages`` table under ``root``; hosts with unwanted names are the block list."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return judge_pages(pages, unwanted_hosts(pages))
