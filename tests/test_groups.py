"""Groups of accounts against a plain search of everything connected."""

from __future__ import annotations

import collections
import random
import re

import pytest

from lexiscope.operators import groups, matching
from lexiscope.operators.posts import ingest_all_sources
from lexiscope.plans import jobs, tables


def plain_groups(links):
    first = {}

    def top(x):
        while first.setdefault(x, x) != x:
            x = first[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        first[high] = low
    return {x: top(x) for x in first}


@pytest.mark.parametrize("links", [
    [(f"{i:03}", f"{i + 1:03}") for i in range(150)],
    [("hub", f"m{i}") for i in range(300)] + [("x", "y"), ("y", "x"), ("x", "x")],
    [tuple(random.Random(i).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=2)) for i in range(30)],
    []])
def test_connected_groups(spark, links):
    found = groups.connected_groups(spark.createDataFrame(links, "a string, b string")).collect()
    expected = plain_groups([(a, b) for a, b in links if a != b])
    assert len(found) == len(expected) and {r.member: r.group for r in found} == expected


def test_coordinated_accounts(spark, odd_dir):
    merged = ingest_all_sources(tables.posts(spark, odd_dir), tables.table(spark, odd_dir, "archive_tweets"))
    rows = matching.flag_posts(merged, tables.core_lexicon(spark, odd_dir)).select("userid", "username", "day", "text", "flagged").collect()
    owners = collections.defaultdict(set)
    for r in rows:
        if r.userid and r.username:
            owners[r.username.lower()].add(r.userid)
    posts, flagged, sharing = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for r in rows:
        ids = owners[r.username.lower()] if r.username else set()
        account = r.userid or (min(ids) if len(ids) == 1 else "@" + r.username.lower() if r.username else None)
        if account:
            posts[account] += 1
            flagged[account] += r.flagged
            for link in re.findall(r"https?://\S+", r.text or "", re.IGNORECASE) if r.day else []:
                sharing[link, r.day].add(account)
    group = plain_groups([(min(accounts), a) for accounts in sharing.values() for a in accounts if a != min(accounts)])
    sizes = collections.Counter(group.values())
    found = {tuple(r) for r in jobs.coordinated_accounts(spark, odd_dir).collect()}
    assert found == {(a, g, sizes[g], posts[a], flagged[a]) for a, g in group.items()} and found
