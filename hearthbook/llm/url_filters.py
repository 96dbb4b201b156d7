"""URL filtering by rules and by the reputation of hosts.

Explicit rules decide first.  Every other URL is judged by its host: the share of good
pages among the host's labelled pages, shrunk towards its registered domain, which is
shrunk towards its suffix, which is shrunk towards the whole table (beta-binomial, with
the strength of each prior estimated from the spread between siblings).  A host is
blocked only when even the upper bound of its share of good pages is low, so hosts with
few labels follow their relatives.  A host without labels is judged by its registered
domain, else by its suffix, and allowed where those have no labels either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AUTHORITY_AND_PATH = r"://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AUTHORITY_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _AUTHORITY_AND_PATH, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (size, rule, verdict) of the longest (verdict, rule) that fits, or null.

    A rule is a host followed by a path; it fits the host and its subdomains where the
    URL's path starts with the rule's.
    """
    fits = []
    for verdict, rule in rules:
        name, _, start = rule.partition("/")
        found = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fits.append(F.when(found, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array_compact(F.array(*fits))) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _shrunk(counts: DataFrame, parent: Column) -> DataFrame:
    """Add ``share`` and ``seen``: the posterior mean and weight of each row of ``counts``.

    ``counts`` has good and n; ``parent`` is the prior mean.  The prior's weight follows
    from how much more the shares differ between rows than chance alone would make them.
    """
    share = F.col("good") / F.col("n")
    s = counts.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("n2"), F.count("*").alias("rows"),
        F.sum(F.col("n") * F.pow(share - parent, 2)).alias("spread"), F.avg(parent * (1 - parent)).alias("chance"),
    ).first()
    weight = 10.0
    if s["rows"] and s["rows"] > 1 and s["chance"]:
        free = s["rows"] - 1
        between = (s["spread"] - free * s["chance"]) / max(1e-9, (s["n"] - s["n2"] / s["n"] - free) * s["chance"])
        weight = min(1000.0, max(1.0, 1 / min(1.0, max(1e-3, between)) - 1))
    return counts.withColumn("share", (F.col("good") + weight * parent) / (F.col("n") + weight)).withColumn(
        "seen", F.col("n") + weight
    )


def _suffix(host: Column, suffix_labels: int) -> Column:
    return F.substring_index(host, ".", -suffix_labels)


def _domain(host: Column, suffix_labels: int) -> Column:
    return F.substring_index(host, ".", -suffix_labels - 1)


def host_reputation(labelled: DataFrame, suffix_labels: int = 1) -> DataFrame:
    """Posterior share of good pages by host, domain and suffix, from rows (host, good between 0 and 1).

    Returns level (host, domain or suffix), name, n, share and upper, the mean plus two
    posterior standard deviations.  ``suffix_labels`` is the number of labels in a public
    suffix (1 for com, 2 for co.uk).
    Rows with a null or empty host or a null outcome are left out.
    """
    named = labelled.where("host <> '' and good is not null")
    by_host = stored(named.groupBy("host").agg(F.sum("good").alias("good"), F.count("*").alias("n")), "host-outcomes")
    hosts = by_host.withColumn("suffix", _suffix(F.col("host"), suffix_labels)).withColumn("domain", _domain(F.col("host"), suffix_labels))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = F.lit(float(total["good"]) / total["n"] if total["n"] else 0.5)
    sums = F.sum("good").alias("good"), F.sum("n").alias("n")
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums), overall)
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", F.col("share").alias("above")), "suffix")
    domains = _shrunk(domains, F.col("above"))
    known = _shrunk(hosts.join(domains.select("domain", F.col("share").alias("above")), "domain"), F.col("above"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("seen") + 1))
    upper = F.least(F.lit(1.0), F.col("share") + 2 * spread).alias("upper")
    levels = [t.select(F.lit(level).alias("level"), F.col(level).alias("name"), "n", "share", upper)
              for level, t in (("host", known), ("domain", domains), ("suffix", suffixes))]
    return stored(levels[0].union(levels[1]).union(levels[2]), "reputation")


def _reputation_of_hosts(hosts: DataFrame, reputation: DataFrame, suffix_labels: int) -> DataFrame:
    """Rows (_host, reputation, _upper) for each different host that it, its domain or its suffix has labels for."""

    def at(level: str) -> DataFrame:
        return reputation.where(F.col("level") == level).select(F.col("name").alias(f"_{level}"), F.struct("share", "upper").alias(f"_by_{level}"))

    asked = hosts.where("host <> ''").distinct().join(at("host"), F.col("host") == F.col("_host"), "left").drop("_host")
    asked = asked.withColumn("_domain", _domain(F.col("host"), suffix_labels)).withColumn("_suffix", _suffix(F.col("host"), suffix_labels))
    found = asked.join(at("domain"), "_domain", "left").join(at("suffix"), "_suffix", "left")
    nearest = found.select(F.col("host").alias("_host"), F.coalesce("_by_host", "_by_domain", "_by_suffix").alias("_by"))
    return nearest.where("_by is not null").select("_host", F.col("_by.share").alias("reputation"), F.col("_by.upper").alias("_upper"))


def filter_urls(
    pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", least_good: float = 0.5, suffix_labels: int = 1
) -> DataFrame:
    """Add host, path, rule, verdict and reputation.

    The reputation is that of the host, else of its domain, else of its suffix, and null
    where none has a label; ``suffix_labels`` is as in ``host_reputation``.  Every row is kept,
    and earlier columns of the added names are replaced.  A null URL, or one without ``://``,
    has an empty host and path and is allowed.
    """
    judged = (
        pages.drop("reputation").withColumn("host", host_of(F.col(url)))
        .withColumn("path", path_of(F.col(url)))
        .withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    )
    # Stored, so that the join with the pages can be split where one host has many of them.
    known = stored(_reputation_of_hosts(pages.select(host_of(F.col(url)).alias("host")), reputation, suffix_labels), "known-hosts")
    return (
        judged.join(known, F.col("host") == F.col("_host"), "left")
        .withColumn("rule", F.col("_rule.rule"))
        .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("_upper") < least_good, "block").otherwise("allow")))
        .drop("_rule", "_host", "_upper")
    )
