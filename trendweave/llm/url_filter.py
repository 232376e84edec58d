"""URL filtering by host reputation, with explicit rules on top.

Labelled page outcomes give each host a share of bad pages.  A host with few
labels tells little by itself, so its share is shrunk towards that of its
registered domain, the domain's towards that of its suffix, and the suffix's
towards the overall share.  Each prior is a beta distribution whose strength is
estimated from how much the shares at that level vary (analysis of variance for
beta-binomial counts).  A host is blocked if even the lower bound of its
posterior share exceeds the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.session import broadcast_if_small, scratch_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Suffixes of two parts under which names are registered; any other suffix is the last part.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in", "com.cn", "co.za")
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``place``, a host and the start of a path, such as ``example.net/en/``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def _levels(host: Column) -> tuple[Column, Column]:
    """Suffix and registered domain of a host."""
    long_suffix = F.substring_index(host, ".", -2).isin(*TWO_PART_SUFFIXES)
    return (F.when(long_suffix, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1)),
            F.when(long_suffix, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)))


def _strength(counts: DataFrame) -> float:
    """How many pages the prior of these (``bad``, ``seen``) counts is worth."""
    share = F.col("bad") / F.col("seen")
    row = counts.agg(F.count(F.lit(1)).alias("m"), F.sum("seen").alias("n"), F.sum("bad").alias("k"),
                     F.sum(F.col("seen") * F.col("seen")).alias("squares"), F.sum(F.col("seen") * share * share).alias("q"),
                     F.sum(F.col("seen") * share * (1 - share)).alias("within")).first()
    if row.m is None or row.m < 2 or row.n <= row.m:
        return MAX_STRENGTH
    mean = row.k / row.n
    between = (row.q - row.n * mean * mean) / (row.m - 1)
    within = row.within / (row.n - row.m)
    size = (row.n - row.squares / row.n) / (row.m - 1)
    spread = between + (size - 1) * within
    correlation = (between - within) / spread if spread > 0 else 0.0
    return min(MAX_STRENGTH, max(MIN_STRENGTH, (1 - correlation) / correlation)) if correlation > 0 else MAX_STRENGTH


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, bad_share, bad_share_low`` of every host of ``pages`` (``page_id``, ``url``).

    ``outcomes`` has ``page_id`` and ``bad`` (boolean); a page labelled more than
    once is bad if any label says so, and null outcomes are ignored.
    """
    host, _ = url_parts(F.col("url"))
    judged = outcomes.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    seen = pages.select("page_id", host.alias("host")).distinct().join(judged, "page_id", "left")
    suffix, domain = _levels(F.col("host"))
    hosts = scratch_table(seen.groupBy("host").agg(
        F.count("bad").alias("seen"), F.count_if("bad").alias("bad")).select(
        "host", suffix.alias("suffix"), domain.alias("domain"), "seen", "bad"), "hosts")
    totals = hosts.agg(F.sum("seen").alias("n"), F.sum("bad").alias("k")).first()
    overall = F.lit((totals.k or 0) / totals.n if totals.n else 0.0)

    domains = hosts.groupBy("suffix", "domain").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    of_suffix, of_domain, of_host = (_strength(x.where("seen > 0")) for x in (suffixes, domains, hosts))

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad") + prior * strength) / (F.col("seen") + strength)

    suffixes = suffixes.select("suffix", shrunk(overall, of_suffix).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("suffix_share"), of_domain).alias("domain_share"))
    share = shrunk(F.col("domain_share"), of_host)
    deviation = F.sqrt(share * (1 - share) / (F.col("seen") + of_host + 1))
    return hosts.join(domains, "domain").select(
        "host", share.alias("bad_share"), F.greatest(F.lit(0.0), share - BOUND_DEVIATIONS * deviation).alias("bad_share_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = (),
               max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share, bad_share_low`` for each row of ``pages``.

    The longest fitting rule decides; without one, the host's reputation does.  A
    url that is null or has no ``://`` has an empty host, which is judged like
    any other.  Repeated rows keep a row each; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.place))]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    reputation = broadcast_if_small(scratch_table(host_reputation(pages, outcomes), "host-reputation"))
    by_host = F.when(F.col("bad_share_low") > max_bad_share, "block").otherwise("allow")
    return (parts.withColumn("ruled", F.coalesce(*fitting, none)).join(reputation, "host", "left")
            .select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                    F.coalesce("ruled.verdict", by_host).alias("verdict"), "bad_share", "bad_share_low"))
