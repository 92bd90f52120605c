"""URL verdicts from path rules and, where no rule fits, from the reputation of the host.

The reputation is an empirical-Bayes estimate.  Pages that a rule decides are
labelled outcomes; each host's share of blocked pages is shrunk towards that of
its registered domain, and the domain's towards that of its suffix.  How hard a
level pulls comes from how much the shares below it differ.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]
# A host is blocked once its blocked share is above one half with 95 % certainty.
BLOCKED_SHARE = 0.5
CERTAINTY = 1.645
MOST_PULL = 1000.0
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small ASCII letters."""
    return F.coalesce(F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def fitting_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict, else NULL."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host))
        found = F.when(fits & F.startswith(F.col("path"), F.lit(rule.path)),
                       F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def group_prior(children: DataFrame, parent: str) -> DataFrame:
    """Per ``parent``: pages, blocked pages, and ``pull``, the pages its share counts for below it.

    Method of moments for a beta-binomial: the spread of the children's shares
    beyond what their page numbers explain tells how alike they are.
    """
    total = children.groupBy(parent).agg(
        F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"),
        F.sum(F.when(F.col("pages") > 0, F.col("blocked") ** 2 / F.col("pages")).otherwise(0.0)).alias("squares"),
        F.count_if(F.col("pages") > 0).alias("children"))
    mean = (F.col("blocked") + 1) / (F.col("pages") + 2)
    spread = F.col("squares") - 2 * mean * F.col("blocked") + mean ** 2 * F.col("pages")
    noise = mean * (1 - mean) * F.col("children")
    excess = (spread - noise) / F.greatest(F.col("pages"), F.lit(1))
    pull = F.when(excess > 0, F.least(F.greatest(mean * (1 - mean) / excess - 1, F.lit(1.0)), F.lit(MOST_PULL)))
    return total.select(parent, "pages", "blocked", F.coalesce(pull, F.lit(MOST_PULL)).alias("pull"))


def shrunk(level: DataFrame, above: DataFrame, key: str) -> DataFrame:
    """``level`` with ``prior``, the share its parent expects, and ``prior_pull``."""
    return level.join(above.select(key, F.col("share").alias("prior"), F.col("pull").alias("prior_pull")), key)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per ``host`` the posterior blocked share, from rows of ``host`` and ``blocked`` (1, 0 or NULL: unknown).

    Returns ``host``, ``share`` and ``lower``, the bound the share exceeds with
    95 % certainty.  Hosts without outcomes get what their domain expects.
    """
    hosts = (outcomes.groupBy("host").agg(F.count("blocked").alias("pages"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
             .withColumn("domain", F.substring_index("host", ".", -2)))
    domains = group_prior(hosts, "domain").withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = group_prior(domains.drop("pull"), "suffix").withColumn("share", (F.col("blocked") + 1) / (F.col("pages") + 2))
    posterior = (F.col("blocked") + F.col("prior") * F.col("prior_pull")) / (F.col("pages") + F.col("prior_pull"))
    domains = shrunk(domains, suffixes, "suffix").withColumn("share", posterior)
    hosts = shrunk(hosts, domains, "domain").withColumn("share", posterior)
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + F.col("prior_pull") + 1))
    return hosts.select("host", "share", (F.col("share") - CERTAINTY * deviation).alias("lower"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, with the host's ``blocked_share``.

    The longest fitting rule decides; other pages follow their host's reputation.
    A NULL url, or one without ``://``, has an empty host and path and shares the
    reputation of the empty host.  Repeated rows are judged alike and kept.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", fitting_rule(rules))
    outcomes = ruled.select("host", F.when(F.col("fit.verdict") == "block", 1).when(F.col("fit").isNotNull(), 0).alias("blocked"))
    own = F.when(F.col("lower") > BLOCKED_SHARE, "block").otherwise("allow")
    return ruled.join(host_reputation(outcomes), "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), own).alias("verdict"), F.col("share").alias("blocked_share"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page judged by the rules above and the reputation they lend to hosts."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), RULES)
