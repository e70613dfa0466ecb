"""Judge URLs by host rules and by a list of blocked URLs.

A rule names a host, which covers its subdomains, and the start of a path; the
longest rule that fits decides.  Other URLs are looked up in the list.  A blocked
Bloom filter of the listed canonical URLs is tested first: each URL sets one bit
in each of the four words of a single block, so one lookup by block answers it.
Only URLs that may be listed are shuffled to an exact hash join with the list,
which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

WORDS = 4
URLS_PER_BLOCK = 20
#: Bounds the broadcast filter (32 bytes a block).  A longer list fills it more,
#: which sends more URLs to the exact join and changes no verdict.
MAX_BLOCKS = 1 << 19

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class HostRule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and path without closing slashes; NULL for a URL without a host."""
    host = F.regexp_replace(url_host(url), "^www\\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")))


def _fits(rule: HostRule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bit(url: Column, word: int) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(url, F.lit(word)), F.lit(64)).cast("int"))


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """One row per block in use, with its four words, for the column ``listed``."""
    return (urls.groupBy(_block(F.col("listed"), blocks).alias("block"))
            .agg(*[F.bit_or(_bit(F.col("listed"), i)).alias(f"word{i}") for i in range(WORDS)]))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[HostRule]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``listed`` has the blocked URLs in its column ``url``, in any spelling, with
    repeats and NULLs.  ``rule`` is the deciding rule's host and path, or NULL;
    then ``verdict`` is ``block`` for a listed URL and ``allow`` otherwise.  A NULL
    URL, or one without ``://``, has an empty host and path and is allowed.
    Repeated pages are kept, and other columns are ignored.
    """
    names = materialize(listed.select(canonical_url(F.col("url")).alias("listed")).na.drop().distinct(), "listed-urls")
    blocks = min(MAX_BLOCKS, names.count() // URLS_PER_BLOCK + 1)
    host, path = F.col("host"), F.col("path")
    longest = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    fitting = F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *[
        F.when(_fits(r, host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest])
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          canonical_url(F.col("url")).alias("canonical"))
    judged = judged.withColumn("fitting", fitting).withColumn("block", _block(F.col("canonical"), blocks))
    tested = judged.join(F.broadcast(bloom_filter(names, blocks)), "block", "left")
    every_bit = F.lit(True)
    for i in range(WORDS):
        every_bit &= F.col(f"word{i}").bitwiseAND(_bit(F.col("canonical"), i)) != 0
    maybe = F.col("fitting").isNull() & F.col("canonical").isNotNull() & F.coalesce(every_bit, F.lit(False))
    found = tested.filter(maybe).join(names, F.col("canonical") == F.col("listed"), "left")
    rest = tested.filter(~maybe).withColumn("listed", F.lit(None).cast("string"))
    return found.unionByName(rest).select(
        "page_id", "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", F.when(F.col("listed").isNotNull(), "block").otherwise("allow")).alias("verdict"))
