"""Groups of accounts that act together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.operators.accounts import with_account
from lexiscope.session import new_output_dir

LINK = r"(?iU)https?://\S+"


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read back, so that a lost executor costs one round only."""
    folder = new_output_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group``, its first member, of everything that ``links`` (``a``, ``b``) connect.

    Members are tied to the first one known to them, first among those behind
    them, then among those before them, until every group is a star.  No task
    holds a whole group, and the rounds grow with the logarithm of its size.
    """
    # Each link runs from the later member ``a`` to the earlier ``b``.
    links = _stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()) != before:
        before = state
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("first"))
        later = both.join(first, "a").filter("b > a").select(F.col("b").alias("a"), F.col("first").alias("b")).distinct()
        first = later.groupBy("a").agg(F.min("b").alias("first"))
        earlier = later.join(first, "a").filter("b != first").select(F.col("b").alias("a"), F.col("first").alias("b"))
        links = _stored(earlier.union(first.select("a", "first")).distinct(), "links")
    return links.select(F.col("a").alias("member"), F.col("b").alias("group")).union(links.select("b", "b").distinct())


def account_links(flagged: DataFrame) -> DataFrame:
    """Posts with a ``flagged`` column as ``account, day, flagged`` and the distinct ``links`` in their text."""
    links = F.array_distinct(F.regexp_extract_all("text", F.lit(LINK), F.lit(0)))
    rows = with_account(flagged.select("userid", "username", "day", "flagged", links.alias("links")))
    return rows.select(F.coalesce("userid", F.concat(F.lit("@"), "known_as")).alias("account"), "day", "flagged", "links")


def coordinated_accounts(posts: DataFrame) -> DataFrame:
    """Accounts that share links on the same days, directly or through others, from :func:`account_links`.

    Returns ``account``, the ``group_id`` and ``members`` of its group, and how many
    ``posts`` it has and how many are ``flagged``.
    """
    shared = _stored(posts.filter("day is not null").select("account", "day", F.explode("links").alias("link")).distinct(), "shared-links")
    # Everyone is linked to the first account only, not with everyone else.
    first = shared.groupBy("link", "day").agg(F.min("account").alias("first"))
    groups = _stored(connected_groups(shared.join(first, ["link", "day"]).select(F.col("account").alias("a"), F.col("first").alias("b"))), "groups")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    counts = posts.groupBy("account").agg(F.count(F.lit(1)).alias("posts"), F.count_if("flagged").alias("flagged"))
    return (groups.join(sizes, "group").withColumnRenamed("member", "account").join(counts, "account")
            .select("account", F.col("group").alias("group_id"), "members", "posts", "flagged"))
