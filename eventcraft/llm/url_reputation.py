"""Filter for page addresses: fixed rules first, then the reputation of the host.

Some pages are known to be good or bad.  Most hosts have few of them, so the
share of bad pages is estimated by empirical Bayes: each host borrows from its
registered domain, the domain from its suffix and the suffix from all pages.
How much it borrows follows from how far such groups differ in the data.  A
host is blocked when its share of bad pages is too high with high probability.
Everything runs as Spark expressions, aggregates and joins.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcraft.llm.tables import stored

# Suffixes of two parts under which domains are registered.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "com.br", "co.in", "co.jp", "co.kr", "co.nz", "co.za")
# A host is blocked when more than this share of its pages is bad ...
MAX_BAD_SHARE = 0.5
# ... at a bound this many standard deviations below the estimate, which holds for about 95% of hosts.
DEVIATIONS = 1.645
# Strength of a prior, in pages, is kept between these.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0


class Rule(NamedTuple):
    """Pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], named: bool = True) -> Column:
    """The longest rule that fits, as text or as its verdict; NULL if none does."""
    ordered = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), r.host + r.path if named else r.verdict)
        for r in ordered])


def registered_domain(host: Column, suffixes: Sequence[str] = SUFFIXES) -> Column:
    """The suffix of a host and one part more; port numbers do not count."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    long = F.substring_index(name, ".", -2).isin(*suffixes)
    return F.when(long, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add ``alpha`` and ``beta`` of each group's bad share to its counts ``n`` and ``bad`` and its ``prior``.

    The strength of the prior is that of a beta-binomial distribution with the
    spread that the groups show around their priors.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    excess = F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * noise)
    spread = F.try_divide(excess, F.sum(F.col("n") * (F.col("n") - 1) * noise))
    strength = F.when(spread > 0, 1 / spread - 1).otherwise(MOST_STRENGTH)
    strength = groups.select(F.least(F.greatest(strength, F.lit(LEAST_STRENGTH)), F.lit(MOST_STRENGTH))).scalar()
    return groups.withColumn("strength", strength).withColumns({
        "alpha": F.col("prior") * F.col("strength") + F.col("bad"),
        "beta": (1 - F.col("prior")) * F.col("strength") + F.col("n") - F.col("bad")}).drop("strength")


def host_reputation(urls: DataFrame, outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``host``, ``n`` known pages, ``bad_share`` and its lower bound ``least_bad_share`` for every host of ``urls``.

    ``urls`` has a column ``url``; ``outcomes`` has ``url`` and the boolean
    ``bad``, where NULL counts for nothing.  A host without known pages has the
    share of its domain.  Repeated rows count each time.
    """
    known = outcomes.where("bad IS NOT NULL").select(host_of(F.col("url")).alias("host"), F.col("bad").cast("int").alias("bad"))
    hosts = (
        urls.select(host_of(F.col("url")).alias("host"), F.lit(None).cast("int").alias("bad")).unionAll(known)
        .groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host"), suffixes))
        .withColumn("suffix", F.expr("substring(domain, instr(domain, '.') + 1)")))
    hosts = stored(hosts, "known-pages-by-host")
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    overall = hosts.select((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1)).scalar()
    share = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    by_suffix = _shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", overall))
    by_domain = hosts.groupBy("suffix", "domain").agg(*counts).join(by_suffix.select("suffix", share.alias("prior")), "suffix")
    by_domain = stored(_shrunk(stored(by_domain, "known-pages-by-domain")).select("domain", share.alias("prior")), "domain-reputation")
    found = _shrunk(stored(hosts.join(by_domain, "domain"), "host-priors"))
    deviation = F.sqrt(share * (1 - share) / (F.col("alpha") + F.col("beta") + 1))
    return found.select("host", "n", share.alias("bad_share"),
                        F.greatest(share - DEVIATIONS * deviation, F.lit(0.0)).alias("least_bad_share"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (),
               max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to pages with a column ``url``.

    The longest rule that fits decides.  Without one the host is blocked if the
    lower bound of its share of bad pages, see :func:`host_reputation`, is
    above ``max_bad_share``.  A NULL address, or one without ``://``, has an
    empty host and path, and all such pages are one host.  Columns of the same
    names are replaced.
    """
    bad = stored(
        host_reputation(pages, outcomes).where(F.col("least_bad_share") > max_bad_share).select(F.col("host").alias("bad_host")),
        "blocked-hosts")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    found = pages.withColumns({
        "host": host, "path": path, "rule": matching_rule(host, path, rules),
        "verdict": matching_rule(host, path, rules, named=False)})
    return found.join(bad, found["host"] == bad["bad_host"], "left").withColumn("verdict", F.coalesce(
        "verdict", F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow"))).drop("bad_host")
