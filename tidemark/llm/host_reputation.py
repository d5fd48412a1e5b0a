"""Filter page addresses by rules and, where none fits, by the host's reputation.

Labelled pages say how often a host's pages are bad.  A host with few labels
borrows from its registered domain, the domain from its suffix, and the suffix
from all pages: each level's rate is the prior mean of a beta distribution for
the next, and how strongly it pulls is estimated from how much the members of
that level differ.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``host`` with all its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str  # "allow" or "block"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    whole = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(whole, pattern, 1), UPPER, LOWER), F.regexp_extract(whole, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                      F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _pull(level: DataFrame, mean: Column) -> DataFrame:
    """One row: how many labels the prior of this level counts for (1 to 1000).

    The share of the variance that lies between members, beyond what chance
    gives for their numbers of labels, is the correlation ``r`` within a
    member; a beta prior with that correlation has the weight ``1 / r - 1``.
    """
    n, k = F.sum("n"), F.count(F.when(F.col("n") > 0, 1))
    rate = F.sum("bad") / n
    between = F.sum(F.when(F.col("n") > 0, F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2))) / n
    r = (between - k * rate * (1 - rate) / n) / (rate * (1 - rate) * (1 - k / n))
    return level.agg(F.coalesce(F.least(F.lit(1000.0), F.greatest(F.lit(1.0), F.when(r > 0, 1 / r - 1).otherwise(1000.0))),
                                F.lit(1000.0)).alias("pull"))


def host_reputations(hosts: DataFrame, base_rate: float = 0.2) -> DataFrame:
    """Bad rate of each host from ``host, n, bad`` (labelled and bad pages).

    Returns ``host, n, bad, bad_rate, bad_bound``: the posterior mean, and the
    rate that the host exceeds with about 95 % certainty.  Hosts without
    labels get their domain's rate; with no label at all it is ``base_rate``.
    The registered domain is the last two labels of a host, the suffix the last.
    """
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)) \
                 .withColumn("suffix", F.substring_index("host", ".", -1))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    rate = (overall.bad + base_rate) / (overall.n + 1) if overall.n else base_rate

    def shrunk(level: DataFrame, prior: Column) -> DataFrame:
        pull = _pull(level, prior).first().pull
        return level.withColumns({
            "prior": prior, "pull": F.lit(pull),
            "rate": (F.col("bad") + pull * prior) / (F.col("n") + pull)})

    suffixes = shrunk(suffixes, F.lit(rate)).select("suffix", F.col("rate").alias("above"))
    domains = shrunk(domains.join(suffixes, "suffix"), F.col("above")).select(
        "domain", F.col("rate").alias("above"))
    judged = shrunk(hosts.join(domains, "domain"), F.col("above"))
    sd = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("pull") + 1))
    return judged.select("host", "n", "bad", F.col("rate").alias("bad_rate"),
                         F.greatest(F.lit(0.0), F.col("rate") - 1.645 * sd).alias("bad_bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], most_bad: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (``page_id, url``, others are ignored).

    ``outcomes`` has ``page_id`` and ``bad`` (boolean) for labelled pages.  A
    page is blocked or allowed by the longest fitting rule; without one it is
    blocked if its host's share of bad pages exceeds ``most_bad`` with about
    95 % certainty.  Pages with no host share the reputation of the empty host.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = parsed.join(outcomes.filter(F.col("bad").isNotNull()).groupBy("page_id").agg(
        F.max("bad").alias("bad")), "page_id", "left")
    hosts = labelled.groupBy("host").agg(
        F.count("bad").alias("n"), F.count(F.when(F.col("bad"), 1)).alias("bad"))
    reputation = host_reputations(hosts).select("host", "bad_rate", "bad_bound")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return parsed.join(reputation, "host").withColumn("found", rule).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")).alias("verdict"),
        "bad_rate", "bad_bound")
