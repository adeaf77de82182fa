"""Judge URLs by allow and block rules and, where none applies, by the reputation of their host.

Labelled pages give each host a share of bad ones.  Few hosts have enough labels to
stand alone, so a host's share is shrunk towards its registered domain's, the
domain's towards its suffix's, and the suffix's towards that of all pages.  How far
is learned from the labels: the prior of each level is a beta distribution around
the parent's share whose weight follows from how much the shares differ beyond chance.

A suffix is what sites are registered under, such as ``net`` or ``co.uk``, by the Public
Suffix List in ``public_suffix_list.dat``; a registered domain has one label more.
"""

from __future__ import annotations

import pkgutil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.session import stored

#: (verdict, host, path): a rule holds for its host and all subdomains where the path starts with the rule's.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds host (A-Z lower-cased) and path of ``url``; both are empty for null and for text without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits host and path, as ``verdict`` and ``rule``; null without one."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, host, path in sorted(rules, key=lambda x: len(x[1] + x[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))).otherwise(found)
    return found


def public_suffixes() -> list[tuple[str, int]]:
    """Names in the Public Suffix List and how many labels the suffix of a host that ends in them has.

    The longest name that fits a host decides.  Names beyond ASCII are listed in their
    encoded form too.
    """
    sizes: dict[str, int] = {}
    for line in pkgutil.get_data(__package__, "public_suffix_list.dat").decode().splitlines():
        rule = line.split("//")[0].strip()
        if rule:
            name = rule.removeprefix("*.").removeprefix("!")
            size = rule.count(".") + (0 if rule[0] == "!" else 1)
            for spelled in {name, name.encode("idna").decode()}:
                sizes[spelled] = max(size, sizes.get(spelled, 0))
    return list(sizes.items())


def _levels(hosts: DataFrame) -> DataFrame:
    """Adds domain and suffix to distinct hosts."""
    known = public_suffixes()
    longest = max(name.count(".") + 1 for name, _ in known)
    sizes = hosts.sparkSession.createDataFrame(known, "ending string, labels int")
    endings = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, longest + 1))))
    found = (hosts.withColumn("ending", F.explode(endings)).join(F.broadcast(sizes), "ending", "left")
             .groupBy(*hosts.columns)
             .agg(F.coalesce(F.max_by("labels", F.when(F.col("labels").isNotNull(), F.length("ending"))), F.lit(1))
                  .alias("labels")))
    return (found.withColumn("domain", F.expr("substring_index(host, '.', -labels - 1)"))
            .withColumn("suffix", F.expr("substring_index(host, '.', -labels)")).drop("labels"))


def _weight(groups: DataFrame) -> float:
    """Weight of the prior, in labels, by the method of moments: small if groups differ more than chance explains."""
    n, share, mean = F.col("n"), F.col("bad") / F.col("n"), F.col("parent")
    chance = mean * (1 - mean)
    row = groups.where("n > 0").agg(F.sum(n * (share - mean) ** 2).alias("spread"), F.sum(chance).alias("noise"),
                                    F.sum(chance * (n - 1)).alias("room")).first()
    if not row.room:
        return 1.0
    overlap = min(max((row.spread - row.noise) / row.room, 0.001), 0.5)
    return (1 - overlap) / overlap


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of bad pages of every host in ``pages``: host, share, labels (the evidence behind it, prior included).

    ``pages`` has page_id and host, ``outcomes`` page_id and bad (boolean).  Hosts
    without labelled pages take their domain's share.  Without any label all shares are 0.5.
    """
    labelled = pages.select("page_id", "host").distinct().join(outcomes, "page_id", "left")
    hosts = _levels(labelled.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad")))
    hosts = stored(hosts, "hosts")  # each level reads it again
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    known = hosts.withColumn("share", F.lit((total.bad or 0) + 1) / F.lit((total.n or 0) + 2))
    for level in LEVELS:
        groups = known.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                                          F.first("share").alias("parent"))
        weight = _weight(groups)
        shrunk = groups.select(level, ((F.col("bad") + weight * F.col("parent")) / (F.col("n") + weight)).alias("share"),
                               (F.col("n") + weight).alias("labels"))
        known = known.drop("share", "labels").join(shrunk, level)
    return known.select("host", "share", "labels")


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] | None = None,
          most_bad: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """Allow or block every page.

    ``pages`` needs page_id and url; ``outcomes`` says for some page_ids whether the page
    was bad.  The longest fitting rule decides.  Without one, a page is blocked if its
    host's share of bad pages lies above ``most_bad`` even at the lower bound,
    ``deviations`` standard deviations of the posterior below its mean.  Labels are
    counted once per page_id and count as bad if any of them does.

    Returns one row per input row: page_id, host, path, rule, verdict.
    """
    split = with_host_and_path(pages.select("page_id", "url"))
    once = outcomes.where("bad is not null").groupBy("page_id").agg(F.bool_or("bad").alias("bad"))
    known = host_reputation(split, once)
    bound = F.col("share") - deviations * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labels") + 1))
    verdicts = known.select("host", F.when(bound > most_bad, "block").otherwise("allow").alias("by_host"))
    # Read from a table, the hosts' side is broadcast if it is small; else a busy host's pages can be split.
    verdicts = stored(verdicts, "verdicts")
    ruled = split.withColumn("found", matching_rule(RULES if rules is None else rules))
    return ruled.join(verdicts, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "by_host").alias("verdict"))
