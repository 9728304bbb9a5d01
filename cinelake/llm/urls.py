"""Judge urls by explicit rules and by an exact Bloom filter cascade of blocked hosts.

The first filter of the cascade holds the blocked hosts. Some other hosts of the
corpus pass it by chance; these are the second filter's keys. The third holds the
blocked hosts that pass the second, and so on until no host passes by chance.
As every host of the corpus took part, the answer for each is exact, and judging
a url needs a few bit tests and no join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.bloom import MOST_KEYS, BloomFilter, bloom_filter
from cinelake.llm.text import keep, read_table

# Rules as (verdict, host/path), where a rule also covers the host's subdomains.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
# Words in host names of betting, adult and pill-selling sites.
BLOCKED_WORDS = ["adult", "bet", "bets", "betting", "casino", "escort", "pills", "poker", "porn", "sex", "slots",
                 "viagra", "xxx"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a url; both empty without ``://`` or for NULL."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _fitting(rules: list[tuple[str, str]], host: Column, path: Column) -> list[tuple[Column, str, str]]:
    """(condition, verdict, rule), the longest rule first."""
    out = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        covered = (host == name) | host.endswith(f".{name}")
        out.append((covered & path.startswith(slash + rest), verdict, rule))
    return out


def filter_cascade(universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the listed keys among all rows (key, listed)."""
    inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
    filters: list[BloomFilter] = []
    while count := inside.count():
        filters.append(bloom_filter(inside, count, len(filters)))
        inside, outside = keep(outside.where(filters[-1].passes(F.col("key")))), inside
    return filters


def is_listed(filters: list[BloomFilter], key: Column) -> Column:
    """Membership by the cascade; exact for every key of its universe."""
    listed = F.lit(False)
    for level in reversed(filters):
        listed = level.passes(key) & ~listed
    return listed


def _on_list(hosts: DataFrame, blocked: DataFrame) -> DataFrame:
    """Distinct ``key`` of ``hosts`` that ``blocked`` (host) names, themselves or a domain above them."""
    above = F.transform(F.sequence(F.lit(1), F.size(F.split("key", r"\."))),
                        lambda n: F.call_function("substring_index", F.col("key"), F.lit("."), -n))
    names = blocked.select(F.lower("host").alias("name")).where("name <> ''").distinct()
    return hosts.select("key", F.explode(above).alias("name")).join(names, "name", "left_semi").select("key").distinct()


def judge(pages: DataFrame, rules: list[tuple[str, str]] | None = None,
          blocked_words: list[str] | None = None, blocked_hosts: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row.

    The longest fitting rule decides. Without one, a host is blocked if ``blocked_hosts``
    (a table with a column host) has it or a domain above it, or if a part of its name is
    a blocked word, and allowed otherwise. NULL and malformed urls
    have an empty host and path and are allowed. Repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = "|".join(BLOCKED_WORDS if blocked_words is None else blocked_words)
    blocked = F.col("key").rlike(rf"(\A|[.-])({words})([.-]|\z)") if words else F.lit(False)
    universe = pages.select(F.col("host").alias("key")).distinct().withColumn("listed", blocked)
    if blocked_hosts is not None:
        found = _on_list(universe, blocked_hosts).withColumn("found", F.lit(True))
        universe = universe.join(found, "key", "left").select("key", (F.col("listed") | F.col("found").isNotNull()).alias("listed"))
    universe = keep(universe)
    if universe.where("listed").count() <= MOST_KEYS:
        listed = is_listed(filter_cascade(universe), F.col("host"))
    else:
        pages = pages.join(universe.withColumnRenamed("key", "host"), "host")
        listed = F.col("listed")
    rule, verdict = F.lit(None).cast("string"), F.when(listed, "block").otherwise("allow")
    for fits, decision, text in reversed(_fitting(RULES if rules is None else rules, F.col("host"), F.col("path"))):
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return pages.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    return judge(read_table(spark, tables_dir, "pages"))
